"""Recognising records that arrive again on an endless log, in one bit of state per record.

Offsets are dense, so the records seen so far are kept as one bitmap per block of
consecutive offsets.  A copy is found however late it comes, and state grows with blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BinaryType, StringType

from lading.operators.messages import MESSAGE_SCHEMA, RECORD_ID
from lading.session import run_dir, ship_package
from lading.sources.tables import table_path
from lading.streaming.common import batch_sink, drain, latest_values, read_sink, stream_files

BLOCK = 1024


class OffsetSet:
    """The offsets of one block, as state of a stateful processor."""

    def __init__(self, handle: StatefulProcessorHandle, name: str):
        self._state = handle.getValueState(name, "bits binary")

    def load(self) -> None:
        """Read the set of the current key."""
        held = self._state.get() if self._state.exists() else None
        self._bits = self._held = int.from_bytes(held[0], "little") if held else 0

    def add(self, offset: int) -> bool:
        """Whether ``offset`` is new."""
        bit = 1 << offset % BLOCK
        new = not self._bits & bit
        self._bits |= bit
        return new

    def save(self) -> None:
        if self._bits != self._held:
            self._state.update((self._bits.to_bytes(BLOCK // 8, "little"),))


class FirstDeliveries(StatefulProcessor):
    """Lets the first delivery of each record pass."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = OffsetSet(handle, "seen")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        self._seen.load()
        for row in rows:
            if self._seen.add(row["offset"]):
                yield row
        self._seen.save()

    def close(self) -> None:
        pass


class FirstDeliveriesByTable(FirstDeliveries):
    """The same for rows that come as pandas tables, with the same state."""

    def __init__(self, columns: list[str]):
        self._columns = columns

    def handleInputRows(self, key, tables: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        self._seen.load()
        for table in tables:
            new = [self._seen.add(offset) for offset in table["offset"]]
            # The block comes last.  Names are set again, as Spark changes those like "_key".
            yield table.loc[new].iloc[:, :-1].set_axis(self._columns, axis=1)
        self._seen.save()


def by_block(stream: DataFrame):
    """A stream of records grouped by topic, partition and block of offsets."""
    ship_package(stream.sparkSession)
    return stream.withColumn("_block", F.floor(F.col("offset") / BLOCK).cast("bigint")).groupBy("topic", "partition", "_block")


def once_per_record(stream: DataFrame, within: str | None = None) -> DataFrame:
    """Drop copies of a record across the stream, at any distance from the first.

    Select the columns that are needed before: rows pass through Python whole.  Record ids,
    texts and bytes pass as tables, which takes much less time than row by row; pandas would
    change other types, such as whole numbers with nulls.  With ``within`` (for example
    ``"2 days"``) copies are only looked for while the producer time of their record is within
    that delay of the watermark, and no state is kept for longer.
    """
    if within:
        return stream.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(RECORD_ID)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema)
    if all(f.name in RECORD_ID or f.dataType in (StringType(), BinaryType()) for f in stream.schema):
        return by_block(stream).transformWithStateInPandas(FirstDeliveriesByTable(stream.columns), schema, "Append", "None")
    return by_block(stream).transformWithState(FirstDeliveries(), schema + ", _block bigint", "Append", "None").drop("_block")


def delivery_counts_query(messages: DataFrame, sink: str):
    """Per block of offsets, what has arrived so far: each micro-batch hands the blocks that
    changed to ``sink``.  The bitmaps are built-in aggregates of 32,768 offsets each."""
    counts = messages.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("block")).agg(
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("offset"))).alias("n_records"),
        F.count(F.lit(1)).alias("n_deliveries"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    return counts.writeStream.outputMode("update").foreachBatch(batch_sink(sink))


def delivery_completeness(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Watch the log as a stream and count per partition the records that arrived, deliveries
    that repeat one, and offsets that never came between the first and the last."""
    run = run_dir(spark, "delivery_completeness", root)
    stream = stream_files(spark, table_path(root, "topic_messages"), MESSAGE_SCHEMA, files_per_batch=files_per_batch)
    drain(delivery_counts_query(stream.select(*RECORD_ID), run + "/blocks"), run + "/checkpoint")
    return completeness_so_far(spark, run + "/blocks")


def completeness_so_far(spark: SparkSession, sink: str) -> DataFrame:
    """The counts per partition as of the last micro-batch that `delivery_counts_query` wrote."""
    values = ["n_records", "n_deliveries", "first_offset", "last_offset"]
    updates = read_sink(spark, sink, "topic string, partition int, block bigint, " + ", ".join(f"{v} bigint" for v in values))
    missing = F.max("last_offset") - F.min("first_offset") + 1 - F.sum("n_records")
    return latest_values(updates, ["topic", "partition", "block"], values).groupBy("topic", "partition").agg(
        F.sum("n_records").alias("n_records"), (F.sum("n_deliveries") - F.sum("n_records")).alias("n_redelivered"),
        missing.alias("n_missing"))


DELIVERY_COMPLETENESS_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS n_records, count(*) - count(DISTINCT "offset") AS n_redelivered,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing
FROM topic_messages GROUP BY topic, "partition"
"""
