"""File outputs written from the executors, never through the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Replace ``path`` with one text line per row of a single string column."""
    lines.write.mode("overwrite").text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one JSON document per row; null fields are written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_batches(df: DataFrame, path: str, batch_col: str = "batch", max_records_per_file: int = 0) -> None:
    """Write each batch into its own numbered folder (``batch=N``); a rerun replaces only
    the batches it writes.  One job writes all batches in parallel, and rows are first
    gathered by batch so each batch folder gets one file instead of one per task."""
    writer = (df.repartition(batch_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(batch_col))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def format_pair(word, count) -> F.Column:
    """``(word,count)`` text, nothing escaped."""
    return F.concat(F.lit("("), F.col(word), F.lit(","), F.col(count).cast("string"), F.lit(")"))
