"""Generated inputs: keyed rows for load tests and a steady feed of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.functions.codec import text_bytes, to_hex


def keyed_rows(spark: SparkSession, n: int, keys: int, seed: int = 42) -> DataFrame:
    """``n`` rows (``id``) with a ``key`` drawn from ``keys`` values by a seeded hash,
    generated on the executors."""
    return spark.range(n).withColumn("key", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(keys)))


def message_feed(spark: SparkSession, topic: str, rows_per_second: int = 10, payload: str = "counter") -> DataFrame:
    """A steady stream of messages: ``counter`` values as text, lower-case ``hex``
    counters, or random ``uuid`` text, in the message schema's topic/key/value columns."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    text = {"counter": F.col("value").cast("string"), "hex": to_hex("value"), "uuid": F.expr("uuid()")}[payload]
    return rate.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                       text_bytes(text).alias("value"), F.col("timestamp"))


def from_rows(spark: SparkSession, rows: list, schema: str, slices: int | None = None) -> DataFrame:
    """A small local list as a table, optionally spread over ``slices`` partitions."""
    df = spark.createDataFrame(rows, schema)
    return df.repartition(slices) if slices else df
