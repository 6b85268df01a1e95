"""Jobs over an archived message log: archive, de-duplicate, decode, group by key, check
partitioning and offsets, consumer positions, lag, replay and redelivery."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.functions.codec import hex_to_long, utf8_text
from lading.operators import messages as M
from lading.operators.balancing import share_keys
from lading.operators.intervals import join_within
from lading.operators.numbering import number_rows, running_max_before
from lading.session import job_dir, run_dir
from lading.sinks.tables import replace_table
from lading.sinks.topics import publish_archive
from lading.sources.tables import read_table
from lading.sources.topics import read_archive

TICK_TOPIC = "tick-feed"

def _records(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_records(read_table(spark, root, "topic_messages"))


def archive_topics(spark: SparkSession, root: str) -> DataFrame:
    """Write every record once into an archive partitioned by topic (a rerun replaces it)
    and report per topic what the archive holds."""
    path = job_dir(spark, "archive_topics", root) + "/archive"
    records = M.archive_layout(read_table(spark, root, "topic_messages"))
    replace_table(records.select(*M.MESSAGE_COLUMNS), path, partition_by=["topic"])
    return M.archive_summary(read_archive(spark, path))


ARCHIVE_TOPICS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
SELECT topic, count(*) AS n_records, count(DISTINCT "partition") AS n_partitions,
       count(*) FILTER (WHERE key IS NULL) AS n_null_keys,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM r GROUP BY topic
"""


def dedupe_redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Turn an at-least-once archive into one row per record, written partitioned by topic."""
    path = job_dir(spark, "dedupe_redelivered_messages", root) + "/records"
    records = M.archive_layout(read_table(spark, root, "topic_messages"))
    replace_table(records.select(*M.MESSAGE_COLUMNS), path, partition_by=["topic"])
    return read_archive(spark, path)


DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM topic_messages
"""


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Keys and values as UTF-8 text (invalid bytes become U+FFFD), and the counter of the
    tick feed as a number."""
    msgs = read_table(spark, root, "topic_messages", ["topic", "partition", "offset", "key", "value"])
    value_text = utf8_text("value")
    tick = F.when(F.col("topic") == TICK_TOPIC, hex_to_long(value_text))
    return msgs.select("topic", "partition", "offset", utf8_text("key").alias("key_text"),
                       value_text.alias("value_text"), tick.alias("tick_value"))


def messages_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Per (topic, key): its records in log order, their count and partitions used."""
    return M.messages_by_key(_records(spark, root))


MESSAGES_BY_KEY_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages WHERE key IS NOT NULL)
SELECT topic, key, count(*) AS n_messages, count(DISTINCT "partition") AS n_partitions,
       list({'partition': "partition", 'offset': "offset", 'value': value} ORDER BY "partition", "offset") AS messages
FROM r GROUP BY topic, key
"""


def messages_by_key_flat(spark: SparkSession, root: str) -> DataFrame:
    """The flat form of ``messages_by_key`` for keys too hot to nest: one row per keyed
    record with its key's totals and its 1-based place ``seq`` in the key's log order.

    Numbering is parallel within a key, so a key holding a third of the log is spread
    over many tasks instead of being gathered into one value.
    """
    return M.messages_by_key_flat(_records(spark, root))


MESSAGES_BY_KEY_FLAT_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages WHERE key IS NOT NULL)
SELECT topic, key, count(*) OVER (PARTITION BY topic, key) AS n_messages,
       CAST(count(DISTINCT "partition") OVER (PARTITION BY topic, key) AS BIGINT) AS n_partitions,
       row_number() OVER (PARTITION BY topic, key ORDER BY "partition", "offset") AS seq,
       "partition", "offset", value
FROM r
"""


def key_partition_violations(spark: SparkSession, root: str) -> DataFrame:
    """Keys found in more than one partition of a topic."""
    return M.key_partition_violations(_records(spark, root))


KEY_PARTITION_VIOLATIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages WHERE key IS NOT NULL)
SELECT topic, key, list(DISTINCT "partition" ORDER BY "partition") AS partitions, count(*) AS n_messages
FROM r GROUP BY topic, key HAVING count(DISTINCT "partition") >= 2
"""


def partition_by_key(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Each topic re-partitioned into ``n`` partitions by key, with new dense offsets."""
    recs = _records(spark, root)
    return M.partition_by_key(recs, n).select(
        "topic", "key", "value", "source_partition", "source_offset", "partition", "offset")


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing offset ranges inside each partition of the archive."""
    return M.offset_gaps(read_table(spark, root, "topic_messages", ["topic", "partition", "offset"]))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
n AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS n_missing
FROM n WHERE nxt > "offset" + 1
"""


def starts_frame(spark: SparkSession, starts: dict) -> DataFrame:
    """A replay list {(topic, partition): first offset} as a small table."""
    rows = [(t, int(p), int(o)) for (t, p), o in starts.items()]
    return spark.createDataFrame(rows, "topic string, partition int, start bigint")


def midpoint_starts(records: DataFrame) -> DataFrame:
    """Every partition of the log, replayed from the middle of its offset range."""
    return records.groupBy("topic", "partition").agg(
        F.floor((F.min("offset") + F.max("offset")) / 2).cast("bigint").alias("start"))


def replay_from_offset(spark: SparkSession, root: str, starts: dict | None = None) -> DataFrame:
    """Read partitions again from their start offsets, inclusive; partitions not listed
    are not read.  Without a list, every partition is replayed from the middle of its
    offset range."""
    log = read_table(spark, root, "topic_messages")
    if starts is None:
        return M.replay_from(log, midpoint_starts(log))
    listed = log.where(F.col("topic").isin(sorted({topic for topic, _ in starts}))
                       & (F.col("offset") >= min(starts.values(), default=0)))
    return M.replay_from(listed, starts_frame(spark, starts))


REPLAY_FROM_OFFSET_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
s AS (SELECT topic, "partition", CAST(floor((min("offset") + max("offset")) / 2) AS BIGINT) AS start
      FROM r GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM r JOIN s ON r.topic = s.topic AND r."partition" = s."partition" WHERE r."offset" >= s.start
"""


def group_positions(spark: SparkSession, root: str) -> DataFrame:
    """Resume position of each consumer group per topic partition."""
    return M.group_positions(read_table(spark, root, "group_offsets"))


GROUP_POSITIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (commit_id) * FROM group_offsets),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY committed_at DESC, commit_id DESC) AS rn,
             count(*) OVER (PARTITION BY group_id, topic, "partition") AS n_commits FROM c)
SELECT group_id, topic, "partition", committed_offset AS position, committed_at, n_commits FROM r WHERE rn = 1
"""


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each group trails the end of each partition it committed on."""
    positions = M.group_positions(read_table(spark, root, "group_offsets"))
    ends = M.end_offsets(read_table(spark, root, "topic_messages", ["topic", "partition", "offset"]))
    return M.consumer_lag(positions, ends)


CONSUMER_LAG_SQL = f"""
WITH p AS ({GROUP_POSITIONS_SQL}),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_messages GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.position, e.end_offset,
       CASE WHEN e.end_offset IS NULL THEN NULL ELSE greatest(e.end_offset - p.position, 0) END AS lag
FROM p LEFT JOIN e ON p.topic = e.topic AND p."partition" = e."partition"
"""


def resume_after_restart(spark: SparkSession, root: str) -> DataFrame:
    """Records each group must receive again after a stop: all not yet committed.

    The redelivered records are written first; only then are the groups' new positions
    (one past the last record delivered per partition) written beside them, so a crash
    between the two steps redelivers rather than skips.
    """
    offsets = read_table(spark, root, "group_offsets")
    again = M.records_to_redeliver(_records(spark, root), M.subscriptions(offsets), M.group_positions(offsets))
    out = job_dir(spark, "resume_after_restart", root)
    replace_table(again, out + "/delivered")
    delivered = spark.read.parquet(out + "/delivered")
    commits = (delivered.groupBy("group_id", "topic", "partition")
               .agg((F.max("offset") + 1).alias("committed_offset"))
               .withColumn("committed_at", F.current_timestamp()))
    replace_table(commits, out + "/commits")
    return delivered.select("group_id", "topic", "partition", "offset", "key", "value")


RESUME_AFTER_RESTART_SQL = f"""
WITH p AS ({GROUP_POSITIONS_SQL}),
s AS (SELECT DISTINCT group_id, topic FROM group_offsets),
r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
SELECT s.group_id, r.topic, r."partition", r."offset", r.key, r.value
FROM r JOIN s ON r.topic = s.topic
LEFT JOIN p ON p.group_id = s.group_id AND p.topic = r.topic AND p."partition" = r."partition"
WHERE p.position IS NULL OR r."offset" >= p.position
"""


def start_from_latest(spark: SparkSession, root: str, started_at: str | None = None) -> DataFrame:
    """What a new subscriber that starts at ``started_at`` from the latest offsets gets:
    only records written after that moment, by default the middle of the log's own time
    range.  The log end at that moment is the snapshot of offsets produced by then."""
    log = read_table(spark, root, "topic_messages")
    if started_at is None:
        times = log.select(F.unix_micros("timestamp").alias("t"))
        middle = times.agg(F.expr("min(t) + (max(t) - min(t)) div 2")).first()[0]
        start = F.timestamp_micros(F.lit(middle))
    else:
        start = F.to_timestamp(F.lit(started_at))
    snapshot = (log.where(F.col("timestamp") <= start)
                .groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset")))
    return M.read_after_snapshot(log, snapshot).select(*M.MESSAGE_COLUMNS)


START_FROM_LATEST_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
s AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r
      WHERE epoch_us("timestamp") <= (SELECT min(t) + (max(t) - min(t)) // 2
                                      FROM (SELECT epoch_us("timestamp") AS t FROM topic_messages)) GROUP BY ALL)
SELECT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp"
FROM r LEFT JOIN s ON r.topic = s.topic AND r."partition" = s."partition"
WHERE s.end_offset IS NULL OR r."offset" >= s.end_offset
"""


def publish_and_read_back(spark: SparkSession, root: str, partitions: int = 4) -> DataFrame:
    """Publish every record keyed to ``<topic>-echo``, read the echo topics back from the
    earliest offset and check every value arrived under its key."""
    sent = _records(spark, root).select("topic", "key", "value", F.col("partition").alias("source_partition"),
                                        F.col("offset").alias("source_offset"))
    path = run_dir(spark, "publish_and_read_back", root)
    publish_archive(sent.withColumn("topic", F.concat("topic", F.lit("-echo"))), path, partitions,
                    order_by=["source_partition", "source_offset"])
    received = read_archive(spark, path).select(
        F.regexp_replace("topic", "-echo$", "").alias("topic"), "key", "value")
    sent_n = sent.groupBy("topic", "key", "value").agg(F.count(F.lit(1)).alias("s"))
    recv_n = received.groupBy("topic", "key", "value").agg(F.count(F.lit(1)).alias("r"))
    cond = ((sent_n.topic == recv_n.topic) & sent_n.key.eqNullSafe(recv_n.key)
            & sent_n.value.eqNullSafe(recv_n.value))
    both = sent_n.join(recv_n, cond, "full").select(
        F.coalesce(sent_n.topic, recv_n.topic).alias("topic"),
        F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("r", F.lit(0)).alias("r"))
    return both.groupBy("topic").agg(
        F.sum("s").cast("bigint").alias("n_sent"), F.sum("r").cast("bigint").alias("n_received"),
        F.sum(F.greatest(F.col("s") - F.col("r"), F.lit(0))).cast("bigint").alias("n_mismatched"))


PUBLISH_AND_READ_BACK_SQL = """
SELECT topic, count(*) AS n_sent, count(*) AS n_received, 0::BIGINT AS n_mismatched
FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages) GROUP BY topic
"""


def approx_distinct_keys_per_topic(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null keys per topic, estimated by HyperLogLog++ (relative error ``rsd``)."""
    msgs = read_table(spark, root, "topic_messages", ["topic", "key"])
    return msgs.groupBy("topic").agg(F.approx_count_distinct("key", rsd).cast("double").alias("est_keys"))


def approx_value_size_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of value sizes per topic (rank error 1/accuracy)."""
    log = read_table(spark, root, "topic_messages", [*M.RECORD_ID, "value"])
    recs = M.distinct_records(log.where(F.col("value").isNotNull()).select(*M.RECORD_ID, F.length("value").alias("size")))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (recs.groupBy("topic").agg(q.alias("q"))
            .select("topic", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose producer time is earlier than that of some earlier offset of their
    partition, with how late they are (whole milliseconds, rounded down): what an
    event-time watermark must allow for."""
    recs = _records(spark, root).select("topic", "partition", "offset", "timestamp")
    marked = running_max_before(recs, "timestamp", ["offset"], ["topic", "partition"], name="latest_before")
    late = marked.where(F.col("timestamp") < F.col("latest_before"))
    lateness = F.floor((F.unix_micros("latest_before") - F.unix_micros("timestamp")) / 1000).cast("bigint")
    return late.select("topic", "partition", "offset", "timestamp", "latest_before", lateness.alias("lateness_ms"))


LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
m AS (SELECT topic, "partition", "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM r)
SELECT topic, "partition", "offset", "timestamp", latest_before,
       CAST(floor((epoch_us(latest_before) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM m WHERE "timestamp" < latest_before
"""


def commit_rewinds(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a group's position back (a seek or a replay), with the
    position they moved from, in commit order per group and partition."""
    commits = read_table(spark, root, "group_offsets").dropDuplicates(["commit_id"])
    key = ["group_id", "topic", "partition"]
    seq = number_rows(commits.select(*key, "commit_id", "committed_at", "committed_offset"),
                      ["committed_at", "commit_id"], key, name="seq")
    prev = seq.select(*key, (F.col("seq") + 1).alias("seq"), F.col("committed_offset").alias("previous_offset"))
    return (seq.join(prev, [*key, "seq"])
            .where(F.col("committed_offset") < F.col("previous_offset"))
            .select(*key, "commit_id", "committed_at", "previous_offset", "committed_offset"))


COMMIT_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT ON (commit_id) * FROM group_offsets),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY committed_at, commit_id) AS previous_offset FROM c)
SELECT group_id, topic, "partition", commit_id, committed_at, previous_offset, committed_offset
FROM l WHERE committed_offset < previous_offset
"""


def commits_after_failures(spark: SparkSession, root: str, within: timedelta = timedelta(hours=1)) -> DataFrame:
    """Each failed handler attempt with the commits made on its partition within an hour, and
    whether they moved past the failed record."""
    failed = read_table(spark, root, "handler_attempts").where("not ok").dropDuplicates(["attempt_id"])
    commits = read_table(spark, root, "group_offsets").dropDuplicates(["commit_id"])
    pairs = join_within(failed.select("attempt_id", "topic", "partition", "offset", "attempted_at"), commits,
                        ["topic", "partition"], "attempted_at", "committed_at", within)
    waited = F.unix_micros("committed_at") - F.unix_micros("attempted_at")
    return pairs.select("attempt_id", "commit_id", "group_id", F.floor(waited / 1000).cast("bigint").alias("after_ms"),
                        (F.col("committed_offset") > F.col("offset")).alias("passed"))


COMMITS_AFTER_FAILURES_SQL = """
SELECT a.attempt_id, c.commit_id, c.group_id,
       CAST(floor((epoch_us(c.committed_at) - epoch_us(a.attempted_at)) / 1000) AS BIGINT) AS after_ms,
       c.committed_offset > a."offset" AS passed
FROM (SELECT DISTINCT ON (attempt_id) * FROM handler_attempts WHERE NOT ok) a
JOIN (SELECT DISTINCT ON (commit_id) * FROM group_offsets) c
  ON a.topic = c.topic AND a."partition" = c."partition"
 AND c.committed_at BETWEEN a.attempted_at AND a.attempted_at + INTERVAL 1 HOUR
"""


def balanced_consumers(spark: SparkSession, root: str, consumers: int = 8) -> DataFrame:
    """Share the keys of each topic among its consumers by their number of records.

    Every keyed record is written under its topic and consumer in log order, range by range,
    so a consumer with a hot key has several files instead of one slow task."""
    keyed = M.distinct_records(read_table(spark, root, "topic_messages").where(F.col("key").isNotNull()))
    run = run_dir(spark, "balanced_consumers", root)
    replace_table(keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n_records")), run + "/counts")
    replace_table(share_keys(spark.read.parquet(run + "/counts"), consumers), run + "/keys")
    keys = spark.read.parquet(run + "/keys")
    order = ["topic", "consumer", "partition", "offset"]
    shared = keyed.join(keys.drop("n_records"), ["topic", "key"]).repartitionByRange(*order).sortWithinPartitions(*order)
    replace_table(shared, run + "/records", partition_by=["topic", "consumer"])
    return keys
