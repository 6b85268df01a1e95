"""Text and JSON Lines files, in batch and as folder streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of the files at ``path``."""
    return spark.read.text(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """One typed record per line; a malformed line fails the read.  Blank lines and
    unknown fields are ignored; missing fields are null."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def stream_text(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of files as they appear in ``folder``; files already there are read first."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder)
