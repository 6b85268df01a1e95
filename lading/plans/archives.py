"""Jobs over stored archives of a message log: compact one, extend one from a later one,
and find keys that changed partition in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.operators import messages as M
from lading.operators.comparing import compare_ranges, differing_rows
from lading.operators.sizing import broadcast_if_small
from lading.session import job_dir, run_dir, work_root
from lading.sinks.tables import replace_table
from lading.sources.tables import read_table
from lading.sources.topics import read_archive


def latest_values(messages: DataFrame) -> DataFrame:
    """The newest record of each key per partition, unless it deletes the key (null value).

    The newest offsets are found from ids alone; values are then fetched by record id.
    """
    newest = (messages.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key")
              .agg(F.max("offset").alias("offset")).drop("key").checkpoint())
    return messages.where(F.col("value").isNotNull()).join(broadcast_if_small(newest), M.RECORD_ID)


def latest_value_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Compact the log to the newest value of each key and write it partitioned by topic.

    Order holds within a partition only, so a key used in two partitions keeps a value in each.
    """
    work_root(spark)
    path = job_dir(spark, "latest_value_per_key", root) + "/compacted"
    compacted = M.archive_layout(latest_values(read_table(spark, root, "topic_messages")))
    replace_table(compacted.select(*M.MESSAGE_COLUMNS), path, partition_by=["topic"])
    return read_archive(spark, path).select("topic", "partition", "key", "offset", "value", "timestamp")


LATEST_VALUE_PER_KEY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
           FROM topic_messages WHERE key IS NOT NULL)
SELECT topic, "partition", key, "offset", value, "timestamp" FROM r WHERE rn = 1 AND value IS NOT NULL
"""


def partition_moves(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Keys of which new records went to partitions that none of their earlier records used.

    New records are those of ``later`` that ``earlier`` lacks.  Rows are counted per key and
    partition first, so no key's records gather.
    """
    place = ["topic", "key", "partition"]
    before, after = ([log.select(*M.RECORD_ID, "key").where(F.col("key").isNotNull()) for log in (earlier, later)])
    arrived = M.distinct_records(after).join(before.select(*M.RECORD_ID), M.RECORD_ID, "left_anti")
    used = before.select(*place).distinct()
    moved = (arrived.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).join(used, place, "left_anti")
             .groupBy("topic", "key").agg(F.array_sort(F.collect_list("partition")).alias("new_partitions"),
                                          F.sum("n").alias("n_moved")))
    old = used.groupBy("topic", "key").agg(F.array_sort(F.collect_list("partition")).alias("old_partitions"))
    return old.join(moved, ["topic", "key"]).select("topic", "key", "old_partitions", "new_partitions", "n_moved")


def key_partition_moves(spark: SparkSession, root: str) -> DataFrame:
    """Find keys whose new records went to another partition between two archives of the
    log, as happens when a topic gets more partitions: their order no longer holds."""
    return partition_moves(read_table(spark, root, "topic_messages"), read_table(spark, root, "topic_messages_later"))


KEY_PARTITION_MOVES_SQL = """
WITH e AS (SELECT DISTINCT topic, key, "partition" FROM topic_messages WHERE key IS NOT NULL),
a AS (SELECT DISTINCT topic, key, "partition", "offset" FROM topic_messages_later l
      WHERE key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM topic_messages m WHERE m.topic = l.topic
                                            AND m."partition" = l."partition" AND m."offset" = l."offset")),
n AS (SELECT topic, key, list(DISTINCT "partition" ORDER BY "partition") AS new_partitions, count(*) AS n_moved
      FROM a WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.topic = a.topic AND e.key = a.key
                               AND e."partition" = a."partition") GROUP BY topic, key),
o AS (SELECT topic, key, list("partition" ORDER BY "partition") AS old_partitions FROM e GROUP BY topic, key)
SELECT o.topic, o.key, old_partitions, new_partitions, n_moved FROM o JOIN n ON o.topic = n.topic AND o.key = n.key
"""


def add_missing_records(path: str, later: DataFrame) -> None:
    """Append to the archive at ``path`` the records of ``later`` that it lacks, marked ``added``.

    Doing so again adds nothing.  Only ids of the stored records are read.
    """
    stored = later.sparkSession.read.schema(M.MESSAGE_SCHEMA).parquet(path).select(*M.RECORD_ID)
    missing = M.archive_layout(later.join(stored, M.RECORD_ID, "left_anti"))
    (missing.select(*M.MESSAGE_COLUMNS, F.lit(True).alias("added"))
     .write.mode("append").partitionBy("topic").parquet(path))


def extend_archive(spark: SparkSession, root: str) -> DataFrame:
    """Store the earlier archive and bring it up to date from the later one, in which old
    records have expired; ``added`` marks what only the later one holds."""
    path = job_dir(spark, "extend_archive", root) + "/archive"
    stored = M.archive_layout(read_table(spark, root, "topic_messages"))
    replace_table(stored.select(*M.MESSAGE_COLUMNS, F.lit(False).alias("added")), path, partition_by=["topic"])
    add_missing_records(path, read_table(spark, root, "topic_messages_later"))
    return (spark.read.schema(M.MESSAGE_SCHEMA + ", added boolean").parquet(path)
            .select(*M.MESSAGE_COLUMNS, "added"))


EXTEND_ARCHIVE_SQL = """
WITH e AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
l AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages_later)
SELECT key, value, topic, "partition", "offset", "timestamp", false AS added FROM e
UNION ALL
SELECT key, value, topic, "partition", "offset", "timestamp", true FROM l
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.topic = l.topic AND e."partition" = l."partition" AND e."offset" = l."offset")
"""


def compare_archives(spark: SparkSession, root: str) -> DataFrame:
    """Per partition, how many records two archives of the log share, and how many differ or
    are in one of them only.

    Offset ranges are compared by digest first; only records of ranges that differ are
    matched one by one.  Changed records are written in both forms."""
    sides = [read_table(spark, root, name) for name in ("topic_messages", "topic_messages_later")]
    by = dict(groups=["topic", "partition"], key="offset", values=["key", "value", "timestamp"])
    run = run_dir(spark, "compare_archives", root)
    replace_table(compare_ranges(*sides, **by), run + "/ranges")
    ranges = spark.read.parquet(run + "/ranges")
    replace_table(differing_rows(*sides, ranges, **by), run + "/records")
    records = spark.read.parquet(run + "/records")
    changed = F.col("left").isNotNull() & F.col("right").isNotNull() & ~F.col("left").eqNullSafe(F.col("right"))
    replace_table(records.where(changed).withColumnsRenamed({"left": "earlier", "right": "later"}), run + "/changed")

    same, zero = F.col("left").eqNullSafe(F.col("right")), F.lit(0)
    matched = records.select("topic", "partition", same.cast("int").alias("n_same"), changed.cast("int").alias("n_changed"),
                             F.col("right").isNull().cast("int").alias("n_earlier_only"), F.col("left").isNull().cast("int").alias("n_later_only"))
    whole = ranges.where("equal or n_left is null or n_right is null").select(
        "topic", "partition", F.when(F.col("equal"), F.col("n_left")).otherwise(zero).alias("n_same"), zero.alias("n_changed"),
        F.when(F.col("n_right").isNull(), F.col("n_left")).otherwise(zero).alias("n_earlier_only"),
        F.when(F.col("n_left").isNull(), F.col("n_right")).otherwise(zero).alias("n_later_only"))
    counts = ["n_same", "n_changed", "n_earlier_only", "n_later_only"]
    return matched.unionByName(whole).groupBy("topic", "partition").agg(*[F.sum(c).alias(c) for c in counts])


COMPARE_ARCHIVES_SQL = """
WITH a AS (SELECT DISTINCT topic, "partition", "offset", key, value, timestamp FROM topic_messages),
b AS (SELECT DISTINCT topic, "partition", "offset", key, value, timestamp FROM topic_messages_later),
m AS (SELECT coalesce(a.topic, b.topic) AS topic, coalesce(a."partition", b."partition") AS "partition", a.topic IS NULL AS no_a,
             b.topic IS NULL AS no_b, a.key IS NOT DISTINCT FROM b.key AND a.value IS NOT DISTINCT FROM b.value
             AND a.timestamp IS NOT DISTINCT FROM b.timestamp AS same
      FROM a FULL JOIN b ON a.topic = b.topic AND a."partition" = b."partition" AND a."offset" = b."offset")
SELECT topic, "partition", count(*) FILTER (WHERE same AND NOT no_a AND NOT no_b) AS n_same,
       count(*) FILTER (WHERE NOT same AND NOT no_a AND NOT no_b) AS n_changed,
       count(*) FILTER (WHERE no_b) AS n_earlier_only, count(*) FILTER (WHERE no_a) AS n_later_only
FROM m GROUP BY topic, "partition"
"""
