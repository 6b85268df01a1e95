"""Message topics: a live Kafka cluster or a Parquet archive in the message schema.

Both give the same columns (key, value, topic, partition, offset, timestamp), so every
message operator runs unchanged on a live topic and on its archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.operators.messages import MESSAGE_COLUMNS, MESSAGE_SCHEMA


def read_archive(spark: SparkSession, path: str, topics: list[str] | None = None) -> DataFrame:
    """Batch read of a topic archive (a table or a folder partitioned by ``topic``).

    A topic filter prunes partitions of a partitioned archive.
    """
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(path).select(*MESSAGE_COLUMNS)
    return df.where(F.col("topic").isin(topics)) if topics else df


def stream_archive(spark: SparkSession, path: str, files_per_batch: int | None = None,
                   topics: list[str] | None = None) -> DataFrame:
    """Streaming read of an archive folder (or one file): every file once, oldest first.

    A single file is read through a glob of itself, as a file stream source watches
    folders.  ``files_per_batch`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if path.endswith(".parquet"):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(path).select(*MESSAGE_COLUMNS)
    return df.where(F.col("topic").isin(topics)) if topics else df


def read_kafka(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest",
               stream: bool = True, options: dict | None = None) -> DataFrame:
    """Records of live topics.  ``starting`` is ``earliest``, ``latest`` or a JSON map of
    per-partition offsets (a replay); ``kafka.isolation.level=read_committed`` in
    ``options`` hides aborted transactions.  Needs the Kafka connector on the classpath."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*MESSAGE_COLUMNS)


def replay_offsets_json(starts: dict[tuple[str, int], int]) -> str:
    """``startingOffsets`` text for Kafka from {(topic, partition): offset}."""
    import json
    out: dict[str, dict[str, int]] = {}
    for (topic, partition), offset in starts.items():
        out.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(out)
