"""Column expressions: tokenisers, byte codecs, topic naming, JSON checks and key ids.

All of them are built-in Spark SQL expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""
