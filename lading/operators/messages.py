"""Bookkeeping over a partitioned message log in the message schema.

A record is identified by (topic, partition, offset).  An archive may hold copies of a
record (at-least-once delivery); every operator here counts a record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lading.operators.numbering import join_group_values, number_rows, running_max_before
from lading.operators.relational import nest
from lading.operators.sizing import broadcast_if_small

MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
RECORD_ID = ["topic", "partition", "offset"]
POSITION_KEY = ["group_id", "topic", "partition"]


def distinct_records(messages: DataFrame) -> DataFrame:
    """Exactly one row per record identity; copies are equal, so any survivor is the record."""
    return messages.dropDuplicates(RECORD_ID)


def archive_layout(messages: DataFrame) -> DataFrame:
    """Distinct records laid out for an archive partitioned by topic.

    The log moves once: a range partitioning on (topic, partition, offset) brings the
    copies of a record together and gives each task a contiguous run of one topic (about
    one file per task instead of one per task and topic), with offsets sorted, so offset
    filters skip row groups when replaying.
    """
    return distinct_records(messages.repartitionByRange(*RECORD_ID)).sortWithinPartitions(*RECORD_ID)


def archive_summary(records: DataFrame) -> DataFrame:
    """Per topic: records, partitions, null keys and values, first and last producer time."""
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("partition").alias("n_partitions"),
        F.count_if(F.col("key").isNull()).alias("n_null_keys"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"))


def group_positions(offsets: DataFrame) -> DataFrame:
    """Where each consumer group resumes per topic partition: its latest commit.

    Latest = largest ``committed_at``, ties to the larger ``commit_id``; a commit that
    moved back (a seek) still wins.  A ``max`` over a struct does this as one aggregate.
    """
    commits = offsets.dropDuplicates(["commit_id"])
    last = F.max(F.struct("committed_at", "commit_id", "committed_offset")).alias("_last")
    return (commits.groupBy(*POSITION_KEY)
            .agg(last, F.count(F.lit(1)).alias("n_commits"))
            .select(*POSITION_KEY, F.col("_last.committed_offset").alias("position"),
                    F.col("_last.committed_at").alias("committed_at"), "n_commits"))


def end_offsets(messages: DataFrame) -> DataFrame:
    """Next offset to be written per topic partition (largest offset + 1)."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(positions: DataFrame, ends: DataFrame) -> DataFrame:
    """How far each group trails each partition's end; 0 past the end, null with no records."""
    lag = F.when(F.col("end_offset").isNotNull(), F.greatest(F.col("end_offset") - F.col("position"), F.lit(0)))
    return (positions.join(ends, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "position", "end_offset", lag.cast("bigint").alias("lag")))


def subscriptions(offsets: DataFrame) -> DataFrame:
    """The (group, topic) pairs a commit log shows."""
    return offsets.select("group_id", "topic").distinct()


def records_to_redeliver(records: DataFrame, subs: DataFrame, positions: DataFrame) -> DataFrame:
    """Per group, every record at or past its committed position; all records of a
    subscribed partition the group never committed (start from earliest).

    Subscriptions are first spread over the partitions of their topics, so that the log
    is joined on topic and partition and a busy topic is never one task's work.
    """
    pos = positions.select("group_id", "topic", "partition", "position")
    wanted = (records.select("topic", "partition").distinct().join(subs, "topic")
              .join(pos, ["group_id", "topic", "partition"], "left"))
    return (records.join(wanted, ["topic", "partition"])
            .where(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
            .select("group_id", "topic", "partition", "offset", "key", "value"))


def replay_from(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Records of the listed partitions at or after their start offset (inclusive).

    ``starts`` has (topic, partition, start), one row per partition at most; partitions not
    listed are not read.  The log is filtered where it lies, and only what is replayed
    moves, to drop its copies.
    """
    wanted = (messages.join(broadcast_if_small(starts), ["topic", "partition"])
              .where(F.col("offset") >= F.col("start")))
    return distinct_records(wanted).select("topic", "partition", "offset", "key", "value", "timestamp")


def read_after_snapshot(messages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Records a subscriber that started at ``snapshot`` (topic, partition, end_offset)
    receives when it starts from the latest offset: those at or past the end it saw.
    Partitions that had no records then are read from their first record.  As in
    `replay_from`, only these records move."""
    return distinct_records(
        messages.join(broadcast_if_small(snapshot), ["topic", "partition"], "left")
        .where(F.col("end_offset").isNull() | (F.col("offset") >= F.col("end_offset")))
        .drop("end_offset"))


def records_of(messages: DataFrame, wanted: DataFrame, kept: list[str]) -> DataFrame:
    """The records listed in ``wanted`` (by record id), with ``kept`` columns of both sides.

    ``wanted`` should be a saved table: while it is small it goes to the log, and no other
    record moves; a larger one meets the log by record id, in the shuffle that also drops
    the copies.
    """
    found = messages.select(*RECORD_ID, *[c for c in kept if c not in wanted.columns]).join(
        broadcast_if_small(wanted), RECORD_ID)
    return distinct_records(found).select(*kept)


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets strictly inside each partition's offset range.

    A gap lies wherever an offset is more than one past the offset before it, which is the
    largest among the earlier ones, so no partition is ever sorted in one task.
    """
    tp = ["topic", "partition"]
    present = messages.select(*tp, "offset").distinct()
    after = running_max_before(present, "offset", ["offset"], tp, name="previous")
    return (after.where(F.col("offset") > F.col("previous") + 1)
            .select(*tp, (F.col("previous") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("previous") - 1).alias("n_missing")))


def partition_by_key(records: DataFrame, n: int) -> DataFrame:
    """Re-partition each topic into ``n`` partitions by key, with new dense offsets.

    Equal non-null keys share a partition (hash of the key bytes); null-key records are
    spread by their source position.  Offsets run 0..m-1 per new partition in source
    (partition, offset) order, so each key keeps its order.  Only record ids are numbered;
    payloads move once, to meet their new places.
    """
    src = records.select("topic", "key", "value", F.col("partition").alias("source_partition"),
                         F.col("offset").alias("source_offset"))
    source = ["topic", "source_partition", "source_offset"]
    part = F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(n))) \
        .otherwise(F.pmod(F.xxhash64("source_partition", "source_offset"), F.lit(n))).cast("int")
    places = number_rows(src.select(*source, part.alias("partition")), ["source_partition", "source_offset"],
                         ["topic", "partition"], name="offset", start=0)
    return src.join(places, source)


def messages_by_key_flat(records: DataFrame) -> DataFrame:
    """One row per keyed record with its key's totals and its place ``seq`` in log order.

    The records of a hot key never gather.  Only keys and record ids are numbered; values
    move once, by record id.
    """
    keyed = records.where(F.col("key").isNotNull())
    ids = keyed.select("topic", "key", "partition", "offset")
    numbered = number_rows(ids, ["partition", "offset"], ["topic", "key"], name="seq")
    totals = numbered.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n_messages"),
                                                  F.count_distinct("partition").alias("n_partitions"))
    return (join_group_values(numbered, totals, ["topic", "key"], "seq", "n_messages")
            .join(keyed.select(*RECORD_ID, "value"), RECORD_ID)
            .select("topic", "key", "n_messages", "n_partitions", "seq", "partition", "offset", "value"))


def key_partition_violations(records: DataFrame) -> DataFrame:
    """(topic, key) pairs whose records lie in two or more partitions."""
    return (records.where(F.col("key").isNotNull())
            .groupBy("topic", "key")
            .agg(F.array_sort(F.collect_set("partition")).alias("partitions"),
                 F.count(F.lit(1)).alias("n_messages"))
            .where(F.size("partitions") >= 2))


def messages_by_key(records: DataFrame) -> DataFrame:
    """Per (topic, key): its records in (partition, offset) order, count and partitions used."""
    nested = nest(records.where(F.col("key").isNotNull()), ["topic", "key"],
                  ["partition", "offset", "value"], ["partition", "offset"],
                  name="messages", count_name="n_messages")
    n_parts = F.size(F.array_distinct(F.transform("messages", lambda m: m["partition"])))
    return nested.select("topic", "key", "n_messages", n_parts.cast("bigint").alias("n_partitions"), "messages")
