"""Readers: the project's Parquet tables, text and JSON files, relational and wide-column
stores, message topics (live or archived), paged services and generated inputs."""

from lading.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
