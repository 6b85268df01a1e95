"""Streaming jobs over a message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.functions.codec import bytes_long, long_bytes, text_bytes, utf8_text
from lading.functions.text import tokens_by_word
from lading.operators.messages import MESSAGE_SCHEMA, RECORD_ID, subscriptions
from lading.operators.sizing import broadcast_if_small
from lading.sources.tables import read_table, table_path
from lading.session import run_dir
from lading.streaming.deliveries import once_per_record
from lading.streaming.common import as_batch_sink, batch_sink, drain, latest_values, read_sink, start, stream_files

TEXT_TOPIC = "text-lines"
STREAM_COUNTS_TOPIC = "word-counts"


def running_counts_query(messages: DataFrame, sink):
    """Unbounded count of records per (topic, key); each micro-batch hands the updated
    counts to ``sink``: a changelog table path, or a ``foreachBatch`` function."""
    keyed = messages.where(F.col("key").isNotNull()).select(*RECORD_ID, "key")
    counts = once_per_record(keyed).groupBy("topic", "key").count()
    return counts.writeStream.outputMode("update").foreachBatch(as_batch_sink(sink))


def running_key_counts(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the log as a stream, keep running counts per (topic, key) in checkpointed
    state and return the final counts."""
    run = run_dir(spark, "running_key_counts", root)
    stream = stream_files(spark, table_path(root, "topic_messages"), MESSAGE_SCHEMA,
                          files_per_batch=files_per_batch)
    drain(running_counts_query(stream, run + "/updates"), run + "/checkpoint")
    return latest_values(read_sink(spark, run + "/updates", "topic string, key binary, count bigint"), ["topic", "key"], ["count"])


RUNNING_KEY_COUNTS_SQL = """
SELECT topic, key, count(*) AS count
FROM (SELECT DISTINCT topic, "partition", "offset", key FROM topic_messages WHERE key IS NOT NULL)
GROUP BY topic, key
"""


def word_count_query(messages: DataFrame, sink, topic: str = STREAM_COUNTS_TOPIC):
    """Running word counts of a stream of text records, each update published as a
    record keyed by the word with the count as 8 big-endian bytes, to ``sink``: a topic
    archive path, or a ``foreachBatch`` function such as ``kafka_sink(servers)``."""
    words = (once_per_record(messages.select(*RECORD_ID, "value")).select(F.explode(tokens_by_word(utf8_text("value"))).alias("word")))
    counts = words.groupBy("word").count()
    records = counts.select(F.lit(topic).alias("topic"), text_bytes("word").alias("key"),
                            long_bytes("count").alias("value"))
    return records.writeStream.outputMode("update").foreachBatch(as_batch_sink(sink))


def streaming_word_count(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the text topic, keep running word counts in checkpointed state, publish each
    update to the counts topic, and return the final counts read from that topic."""
    run = run_dir(spark, "streaming_word_count", root)
    stream = stream_files(spark, table_path(root, "topic_messages"), MESSAGE_SCHEMA,
                          files_per_batch=files_per_batch).where(F.col("topic") == TEXT_TOPIC)
    drain(word_count_query(stream, run + "/published"), run + "/checkpoint")
    published = read_sink(spark, run + "/published", "topic string, key binary, value binary")
    last = latest_values(published, ["key"], ["value"])
    return last.select(utf8_text("key").alias("word"), bytes_long("value").alias("count"))


STREAMING_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(decode(value)), '[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]+')) AS word
      FROM (SELECT DISTINCT ON ("partition", "offset") value FROM topic_messages WHERE topic = 'text-lines'))
WHERE word <> '' GROUP BY word
"""


def atomic_publish_query(messages: DataFrame, table: str):
    """Publish each record once into a Parquet table through the file sink, whose commit
    log makes every micro-batch visible wholly or not at all."""
    out = once_per_record(messages.select(*RECORD_ID, "key", "value"))
    return out.writeStream.format("parquet").option("path", table).outputMode("append")


def read_committed_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a streamed table by its root folder, so only committed batches are seen."""
    return spark.read.parquet(table)


def publish_atomic(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the log into an output table, each micro-batch atomically; return it."""
    run = run_dir(spark, "publish_atomic", root)
    stream = stream_files(spark, table_path(root, "topic_messages"), MESSAGE_SCHEMA,
                          files_per_batch=files_per_batch)
    drain(atomic_publish_query(stream, run + "/table"), run + "/checkpoint")
    return read_committed_table(spark, run + "/table").select("topic", "partition", "offset", "key", "value")


PUBLISH_ATOMIC_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value FROM topic_messages
"""


def log_ends(spark: SparkSession, archive: str) -> DataFrame:
    """The end (last offset + 1) of every partition of an archive, as of now: the
    snapshot a subscriber that starts from the latest offsets remembers."""
    recs = spark.read.schema(MESSAGE_SCHEMA).parquet(archive)
    return recs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def from_latest(stream: DataFrame, ends: DataFrame) -> DataFrame:
    """Only records written after the snapshot ``ends`` was taken (partitions unknown to
    the snapshot are new and read from their start).  With Kafka, ``read_kafka(...,
    starting="latest")`` does the same at the broker."""
    snap = broadcast_if_small(ends)
    return (stream.join(snap, ["topic", "partition"], "left")
            .where(F.col("end_offset").isNull() | (F.col("offset") >= F.col("end_offset")))
            .drop("end_offset"))


def subscriber_query(messages: DataFrame, topics: list[str], sink: str):
    """One subscribing group: every record of its topics, from the earliest offset."""
    mine = once_per_record(messages.where(F.col("topic").isin(topics)).select(*RECORD_ID))
    return mine.writeStream.foreachBatch(batch_sink(sink))


def fan_out_subscribers(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Deliver the log to every subscribing group, each with its own query and checkpoint
    (the queries run side by side), and report per (group, topic) the records and
    partitions received."""
    run = run_dir(spark, "fan_out_subscribers", root)
    subs = subscriptions(read_table(spark, root, "group_offsets", ["group_id", "topic"]))
    plan: dict[str, list[str]] = {}
    # The subscription list is metadata (groups times topics); each group gets a query.
    for row in subs.collect():
        plan.setdefault(row["group_id"], []).append(row["topic"])
    running = []
    for i, (group, topics) in enumerate(sorted(plan.items())):
        stream = stream_files(spark, table_path(root, "topic_messages"), MESSAGE_SCHEMA,
                              files_per_batch=files_per_batch)
        sink = f"{run}/group-{i}/received"
        running.append((group, sink, start(subscriber_query(stream, topics, sink), f"{run}/group-{i}/checkpoint")))
    sinks = []
    for group, sink, query in running:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        sinks.append((group, sink))
    received = None
    for group, sink in sinks:
        got = read_sink(spark, sink, "topic string, partition int, offset bigint").select(F.lit(group).alias("group_id"), "topic", "partition", "offset")
        received = got if received is None else received.unionByName(got)
    per = (received.dropDuplicates(["group_id", *RECORD_ID]).groupBy("group_id", "topic")
           .agg(F.count(F.lit(1)).alias("n_received"), F.count_distinct("partition").alias("n_partitions")))
    return (subs.join(per, ["group_id", "topic"], "left")
            .select("group_id", "topic", F.coalesce("n_received", F.lit(0)).alias("n_received"),
                    F.coalesce("n_partitions", F.lit(0)).alias("n_partitions")))


FAN_OUT_SUBSCRIBERS_SQL = """
WITH s AS (SELECT DISTINCT group_id, topic FROM group_offsets),
r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages)
SELECT s.group_id, s.topic, count(r.topic) AS n_received, count(DISTINCT r."partition") AS n_partitions
FROM s LEFT JOIN r ON r.topic = s.topic GROUP BY s.group_id, s.topic
"""
