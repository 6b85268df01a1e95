"""Publishing records to topics: a live Kafka cluster or a Parquet topic archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lading.operators.messages import MESSAGE_COLUMNS, MESSAGE_SCHEMA, end_offsets
from lading.operators.numbering import number_rows
from lading.operators.sizing import broadcast_if_small
from lading.sinks.tables import read_if_exists


def publish_kafka(records: DataFrame, servers: str, options: dict | None = None) -> None:
    """Send (topic, key, value) rows to Kafka.  Rows of one key are sent from one task in
    their current order, so the broker keeps each key's order."""
    writer = (records.select("topic", "key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", servers))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_archive(records: DataFrame, path: str, partitions: int = 8, order_by: list[str] | None = None,
                    unique: bool = False) -> None:
    """Append (topic, key, value) rows to a topic archive partitioned by topic.

    Like a producer with a key partitioner: equal keys of a topic go to one partition
    (null keys are spread), and each partition's offsets continue from its current end
    without gaps.  Rows of a key keep the order of the ``order_by`` columns (default:
    their current order).  ``unique`` promises that no two rows agree in all of them.
    """
    spark = records.sparkSession
    src = records
    if not order_by:
        src = src.withColumn("_ld_seq", F.monotonically_increasing_id())
        order_by = ["_ld_seq"]
    spread = F.xxhash64(*[F.col(c) for c in order_by])
    part = F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(partitions))) \
        .otherwise(F.pmod(spread, F.lit(partitions))).cast("int")
    placed = number_rows(src.withColumn("partition", part), order_by, ["topic", "partition"],
                         name="offset", start=0, unique=unique)
    existing = read_if_exists(spark, path, MESSAGE_SCHEMA)
    if existing is not None:
        ends = broadcast_if_small(end_offsets(existing))
        placed = (placed.join(ends, ["topic", "partition"], "left")
                  .withColumn("offset", F.col("offset") + F.coalesce(F.col("end_offset"), F.lit(0)))
                  .drop("end_offset"))
    out = placed.withColumn("timestamp", F.current_timestamp()).select(*MESSAGE_COLUMNS)
    out.write.mode("append").partitionBy("topic").parquet(path)
