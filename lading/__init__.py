"""lading: a PySpark library for moving and reshaping records in batch and in streams.

It nests flat rows into per-key documents, de-duplicates and normalises records into
parent and child tables, reconciles keys between two stores, counts words over files and
live feeds, ingests paged and file-drop sources, and processes partitioned message logs
with replay, retries and dead-letter routing.  Everything is expressed with DataFrames,
Spark SQL functions and Structured Streaming.
"""

__version__ = "0.1.0"
