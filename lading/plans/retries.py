"""Jobs over consumed topics, their retry policies and the handler's attempt log:
policy lookup, topic naming, outcomes, routing to retry and dead-letter topics, skipping,
audit log, delay checks and summaries."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.functions.topics import is_dead_letter, next_topic
from lading.operators import handlers as H
from lading.operators import messages as M
from lading.operators import retry as R
from lading.operators import settling
from lading.operators.sizing import broadcast_if_small
from lading.session import job_dir, run_dir, work_root
from lading.sinks.tables import append_new, read_if_exists, replace_table
from lading.sources.tables import read_table

_log = logging.getLogger(__name__)

RESULT_COLUMNS = ["topic", "partition", "offset", "ok", "attempts", "errors", "recovery"]
ROUTE_COLUMNS = ["source_topic", "partition", "offset", "target_topic", "key", "value"]
ROUTE_SCHEMA = ("source_topic string, partition int, offset bigint, target_topic string, "
                "key binary, value binary")


def _consumed(spark: SparkSession, root: str) -> DataFrame:
    recs = M.distinct_records(read_table(spark, root, "topic_messages"))
    return R.apply_topic_policy(recs, read_table(spark, root, "topic_policies"))


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return R.message_outcomes(_consumed(spark, root), read_table(spark, root, "handler_attempts"))


def apply_topic_policy(spark: SparkSession, root: str) -> DataFrame:
    """Each consumed record with its topic's attempts, delay and recovery."""
    return _consumed(spark, root).select("topic", "partition", "offset", "max_tries", "delay_ms", "on_exhausted")


CONSUMED_SQL = """
SELECT r.topic, r."partition", r."offset", r.key, r.value, p.max_tries,
       least(p.interval_ms, coalesce(p.max_interval_ms, p.interval_ms)) AS delay_ms,
       p.on_exhausted, p.dead_letter_suffix
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages) r
JOIN topic_policies p ON r.topic = p.topic WHERE p.consumers > 0
"""

APPLY_TOPIC_POLICY_SQL = f"""
SELECT topic, "partition", "offset", max_tries, delay_ms, on_exhausted FROM ({CONSUMED_SQL})
"""


def next_topic_names(spark: SparkSession, root: str) -> DataFrame:
    """For every topic: where its exhausted records go next, and its dead-letter topic."""
    policies = read_table(spark, root, "topic_policies")
    topics = (read_table(spark, root, "topic_messages", ["topic"]).distinct()
              .union(policies.select("topic")).distinct())
    suffixes = broadcast_if_small(policies.select("topic", "dead_letter_suffix"))
    return (topics.join(suffixes, "topic", "left")
            .select("topic", next_topic("topic").alias("next_topic"),
                    F.concat("topic", "dead_letter_suffix").alias("dead_letter_topic")))


NEXT_TOPIC_NAMES_SQL = """
WITH t AS (SELECT topic FROM topic_messages UNION SELECT topic FROM topic_policies)
SELECT t.topic,
       CASE WHEN strpos(upper(t.topic), '_RETRY') > 0
            THEN substr(t.topic, 1, strpos(upper(t.topic), '_RETRY') - 1) || '_DLQ'
            ELSE t.topic || '_RETRY' END AS next_topic,
       t.topic || p.dead_letter_suffix AS dead_letter_topic
FROM t LEFT JOIN topic_policies p ON t.topic = p.topic
"""


def message_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether each consumed record was processed, exhausted its tries, or is pending."""
    return _outcomes(spark, root).select("topic", "partition", "offset", "n_attempts", "outcome", "last_error")


ATTEMPTS_SQL = """
SELECT topic, "partition", "offset", count(DISTINCT attempt) AS n_attempts, count(*) AS n_ids,
       bool_or(ok) AS any_ok,
       arg_max_null(error, attempt) FILTER (WHERE NOT ok) AS last_error
FROM (SELECT DISTINCT ON (attempt_id) * FROM handler_attempts) GROUP BY ALL
"""

OUTCOMES_SQL = f"""
SELECT c.*, coalesce(a.n_attempts, 0) AS n_attempts, coalesce(a.n_ids, 0) AS n_ids, a.last_error,
       CASE WHEN coalesce(a.any_ok, false) THEN 'processed'
            WHEN coalesce(a.n_attempts, 0) >= c.max_tries THEN 'exhausted' ELSE 'pending' END AS outcome
FROM ({CONSUMED_SQL}) c
LEFT JOIN ({ATTEMPTS_SQL}) a ON c.topic = a.topic AND c."partition" = a."partition" AND c."offset" = a."offset"
"""

MESSAGE_OUTCOMES_SQL = f"""
SELECT topic, "partition", "offset", n_attempts, outcome, last_error FROM ({OUTCOMES_SQL})
"""


def _publish_routes(spark: SparkSession, routes: DataFrame, job: str, root: str, keep_key: bool = True) -> DataFrame:
    """Append each route once to the job's outbox, a topic archive partitioned by target
    topic that remembers what it already forwarded, and return the outbox.

    Routes are found from ids, attempts and policies alone; keys and values are then
    fetched for the forwarded records only."""
    path = job_dir(spark, job, root) + "/outbox"
    work_root(spark)
    forwarded = M.records_of(read_table(spark, root, "topic_messages"), routes.checkpoint(),
                             [*M.RECORD_ID, "target_topic", "key", "value"]).withColumnRenamed("topic", "source_topic")
    if not keep_key:
        forwarded = forwarded.withColumn("key", F.lit(None).cast("binary"))
    append_new(forwarded.select(*ROUTE_COLUMNS), path, ["source_topic", "partition", "offset"],
               partition_by=["target_topic"])
    return read_if_exists(spark, path, ROUTE_SCHEMA).select(*ROUTE_COLUMNS)


def retry_routing(spark: SparkSession, root: str, keep_key: bool = True) -> DataFrame:
    """Forward exhausted records of retrying topics to their next topic, each once."""
    routes = R.retry_routes(_outcomes(spark, root))
    return _publish_routes(spark, routes, "retry_routing" + ("" if keep_key else "_unkeyed"), root, keep_key)


RETRY_ROUTING_SQL = f"""
SELECT topic AS source_topic, "partition", "offset",
       CASE WHEN strpos(upper(topic), '_RETRY') > 0
            THEN substr(topic, 1, strpos(upper(topic), '_RETRY') - 1) || '_DLQ'
            ELSE topic || '_RETRY' END AS target_topic, key, value
FROM ({OUTCOMES_SQL})
WHERE outcome = 'exhausted' AND on_exhausted = 'retry_topic' AND strpos(upper(topic), 'DLQ') = 0
"""


def dead_letter_routing(spark: SparkSession, root: str) -> DataFrame:
    """Send exhausted records of dead-letter topics to ``<topic><suffix>``, each once."""
    routes = R.dead_letter_routes(_outcomes(spark, root))
    return _publish_routes(spark, routes, "dead_letter_routing", root)


DEAD_LETTER_ROUTING_SQL = f"""
SELECT topic AS source_topic, "partition", "offset", topic || dead_letter_suffix AS target_topic, key, value
FROM ({OUTCOMES_SQL}) WHERE outcome = 'exhausted' AND on_exhausted = 'dead_letter'
"""


def skip_failures(spark: SparkSession, root: str) -> DataFrame:
    """Drop exhausted records of ``skip`` topics, pass processed ones on and report how
    many were dropped as an observed job metric (``lading.skipped``).

    Outcomes are computed once, from ids alone, and kept for the counts and for choosing
    the records to pass on."""
    from pyspark.sql import Observation
    policies = read_table(spark, root, "topic_policies")
    skip_topics = policies.where((F.col("on_exhausted") == "skip") & (F.col("consumers") > 0)).select("topic")
    skipping = broadcast_if_small(skip_topics)
    metric = Observation("lading.skipped")
    path = job_dir(spark, "skip_failures", root)
    observed = (_outcomes(spark, root).join(skipping, "topic").select(*M.RECORD_ID, "outcome")
                .observe(metric, F.count_if(F.col("outcome") == R.EXHAUSTED).alias("skipped")))
    replace_table(observed, path + "/outcomes")
    outcomes = spark.read.parquet(path + "/outcomes")
    log = read_table(spark, root, "topic_messages").join(skipping, "topic")
    passed = M.records_of(log, outcomes.where(F.col("outcome") == R.PROCESSED).drop("outcome"), M.MESSAGE_COLUMNS)
    replace_table(passed, path + "/processed", partition_by=["topic"])
    _log.info("skip_failures dropped %s exhausted records", metric.get.get("skipped", 0))
    counts = outcomes.groupBy("topic").agg(
        F.count_if(F.col("outcome") == R.PROCESSED).alias("n_processed"),
        F.count_if(F.col("outcome") == R.EXHAUSTED).alias("n_skipped"),
        F.count_if(F.col("outcome") == R.PENDING).alias("n_pending"))
    return (skip_topics.join(counts, "topic", "left")
            .select("topic", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                               for c in ["n_processed", "n_skipped", "n_pending"]]))


SKIP_FAILURES_SQL = f"""
SELECT p.topic, count(o.outcome) FILTER (WHERE o.outcome = 'processed') AS n_processed,
       count(o.outcome) FILTER (WHERE o.outcome = 'exhausted') AS n_skipped,
       count(o.outcome) FILTER (WHERE o.outcome = 'pending') AS n_pending
FROM topic_policies p LEFT JOIN ({OUTCOMES_SQL}) o ON o.topic = p.topic
WHERE p.on_exhausted = 'skip' AND p.consumers > 0 GROUP BY p.topic
"""


def failure_log(spark: SparkSession, root: str) -> DataFrame:
    """Append one audit entry per failed attempt; a rerun adds nothing twice."""
    cols = ["attempt_id", "topic", "partition", "offset", "attempt", "attempted_at", "error"]
    failed = (read_table(spark, root, "handler_attempts").where(~F.col("ok"))
              .dropDuplicates(["attempt_id"]).select(*cols))
    path = job_dir(spark, "failure_log", root) + "/audit"
    append_new(failed, path, ["attempt_id"])
    return spark.read.parquet(path).select(*cols)


FAILURE_LOG_SQL = """
SELECT DISTINCT ON (attempt_id) attempt_id, topic, "partition", "offset", attempt, attempted_at, error
FROM handler_attempts WHERE NOT ok
"""


def retry_delay_violations(spark: SparkSession, root: str) -> DataFrame:
    """Retries logged sooner than the policy delay after the previous attempt."""
    return R.retry_delay_violations(read_table(spark, root, "handler_attempts"),
                                    read_table(spark, root, "topic_policies"))


RETRY_DELAY_VIOLATIONS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM handler_attempts),
p AS (SELECT topic, least(interval_ms, coalesce(max_interval_ms, interval_ms)) AS delay_ms FROM topic_policies)
SELECT a.topic, a."partition", a."offset", a.attempt,
       CAST(floor((epoch_us(a.attempted_at) - epoch_us(b.attempted_at)) / 1000) AS BIGINT) AS gap_ms, p.delay_ms
FROM a JOIN a b ON a.topic = b.topic AND a."partition" = b."partition" AND a."offset" = b."offset"
                AND b.attempt = a.attempt - 1
JOIN p ON a.topic = p.topic
WHERE a.attempt > 1
  AND floor((epoch_us(a.attempted_at) - epoch_us(b.attempted_at)) / 1000) < p.delay_ms
"""


def retry_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per consumed topic: records by outcome, records forwarded, attempts logged."""
    policies = read_table(spark, root, "topic_policies")
    active = policies.where(F.col("consumers") > 0).select("topic")
    o = _outcomes(spark, root)
    forwarded = R.is_retry_forward() | R.is_dead_letter_forward()
    per_topic = o.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("outcome") == R.PROCESSED).alias("n_processed"),
        F.count_if(F.col("outcome") == R.EXHAUSTED).alias("n_exhausted"),
        F.count_if(F.col("outcome") == R.PENDING).alias("n_pending"),
        F.count_if(forwarded).alias("n_forwarded"),
        F.sum("n_attempt_ids").alias("n_attempts"))
    cols = ["n_records", "n_processed", "n_exhausted", "n_pending", "n_forwarded", "n_attempts"]
    return (active.join(per_topic, "topic", "left")
            .select("topic", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]))


RETRY_OUTCOME_SUMMARY_SQL = f"""
SELECT p.topic, count(o.outcome) AS n_records,
       count(o.outcome) FILTER (WHERE o.outcome = 'processed') AS n_processed,
       count(o.outcome) FILTER (WHERE o.outcome = 'exhausted') AS n_exhausted,
       count(o.outcome) FILTER (WHERE o.outcome = 'pending') AS n_pending,
       count(o.outcome) FILTER (WHERE o.outcome = 'exhausted' AND
            ((o.on_exhausted = 'retry_topic' AND strpos(upper(o.topic), 'DLQ') = 0)
             OR o.on_exhausted = 'dead_letter')) AS n_forwarded,
       CAST(coalesce(sum(o.n_ids), 0) AS BIGINT) AS n_attempts
FROM topic_policies p LEFT JOIN ({OUTCOMES_SQL}) o ON o.topic = p.topic
WHERE p.consumers > 0 GROUP BY p.topic
"""


def process_with_retry(spark: SparkSession, root: str, handler=H.reject_tombstones, **options) -> DataFrame:
    """Run a handler (default: reject records without a value) on every consumed record
    with the topic's tries and delay, and say how each record ended.

    Options are those of `lading.operators.handlers.process_with_retry`."""
    results = H.process_with_retry(_consumed(spark, root), handler, run_dir(spark, "process_with_retry", root), **options)
    return results.select(*RESULT_COLUMNS)


def retry_pipeline(spark: SparkSession, root: str, handler=H.reject_tombstones, **options) -> DataFrame:
    """Process the consumed topics, publish exhausted records to their retry or dead-letter
    topic, then consume the retry topics under their own policies, until nothing is left.

    Returns the results of every hop (from 0).  A forwarded record keeps the partition and
    offset of its source.  Naming a retry topic's successor gives a dead-letter topic, so
    the hops come to an end.
    """
    run = run_dir(spark, "retry_pipeline", root)
    policies = read_table(spark, root, "topic_policies")
    consumed, hops = _consumed(spark, root), []
    while not hops or not consumed.isEmpty():
        folder = f"{run}/hop-{len(hops)}"
        results = H.process_with_retry(consumed, handler, folder + "/tries", **options)
        hops.append(results.select(F.lit(len(hops)).alias("hop"), *RESULT_COLUMNS))
        sent = H.exhausted_records(spark, folder + "/tries").where(F.col("recovery") != "skipped")
        replace_table(sent.withColumnsRenamed({"topic": "source_topic", "recovery": "topic"}), folder + "/published")
        again = spark.read.parquet(folder + "/published").where(F.col("on_exhausted") == "retry_topic")
        consumed = R.apply_topic_policy(again.drop("on_exhausted"), policies)
    return reduce(DataFrame.unionByName, hops)


def consume_until_settled(spark: SparkSession, root: str, handler=settling.fail_first_calls, **options) -> DataFrame:
    """Consume all topics in one flow, retry and dead-letter topics included, and say where
    each record ended: processed, skipped or parked, after how many calls of the handler.

    Options are those of `lading.operators.settling.consume_until_settled`."""
    records = M.distinct_records(read_table(spark, root, "topic_messages"))
    return settling.consume_until_settled(records, read_table(spark, root, "topic_policies"),
                                          run_dir(spark, "consume_until_settled", root), handler, **options)


def handler_failure_audit(spark: SparkSession, root: str, handler=H.reject_tombstones, **options) -> DataFrame:
    """Run the handler with retries and append one audit row per failed try (record,
    try number, error) to an audit table that never takes a row twice."""
    failures = H.handler_failures(process_with_retry(spark, root, handler, **options))
    path = job_dir(spark, "handler_failure_audit", root) + "/audit"
    append_new(failures, path, ["topic", "partition", "offset", "attempt"])
    return spark.read.parquet(path).select("topic", "partition", "offset", "attempt", "error")


def handler_resume_positions(spark: SparkSession, root: str) -> DataFrame:
    """Where the handler's consumer resumes on each consumed partition after a restart:
    its first pending record, else the partition's end."""
    return R.resume_positions(_outcomes(spark, root))


HANDLER_RESUME_POSITIONS_SQL = f"""
SELECT topic, "partition",
       coalesce(min("offset") FILTER (WHERE outcome = 'pending'), max("offset") + 1) AS position,
       max("offset") + 1 AS end_offset
FROM ({OUTCOMES_SQL}) GROUP BY topic, "partition"
"""


def retry_chain_destinations(spark: SparkSession, root: str, max_hops: int = 10) -> DataFrame:
    """Follow the naming rule hop by hop from each retrying topic until a record rests:
    at a dead-letter name, a topic without a retrying policy, or after ``max_hops``."""
    policies = read_table(spark, root, "topic_policies")
    rules = broadcast_if_small(policies.select(F.col("topic").alias("_p_topic"),
                                               F.col("on_exhausted").alias("_p_rule")))
    state = (policies.where(F.col("on_exhausted") == "retry_topic")
             .select("topic", F.array("topic").alias("path"), F.col("topic").alias("cur"),
                     F.lit(False).alias("done"), F.lit(0).alias("hops")))
    for _ in range(max_hops):
        nxt = next_topic("cur")
        step = state.join(rules, nxt == F.col("_p_topic"), "left")
        stop = is_dead_letter(nxt) | F.col("_p_rule").isNull() | (F.col("_p_rule") != "retry_topic")
        live = ~F.col("done")
        state = step.select(
            "topic",
            F.when(live, F.array_append("path", nxt)).otherwise(F.col("path")).alias("path"),
            F.when(live, nxt).otherwise(F.col("cur")).alias("cur"),
            (F.col("done") | stop).alias("done"),
            F.when(live, F.col("hops") + 1).otherwise(F.col("hops")).alias("hops"))
    return state.select("topic", "path", F.col("hops").cast("int").alias("hops"),
                        F.element_at("path", -1).alias("final_topic"))


def retry_topic_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Records waiting in each retry topic by full days of age, the newest record of the log being now.

    A record waits until a try succeeds or its topic's policy allows no more tries."""
    log = read_table(spark, root, "topic_messages", ["topic", "partition", "offset", "timestamp"])
    now = log.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    limits = broadcast_if_small(read_table(spark, root, "topic_policies", ["topic", "max_tries"]))
    retried = M.distinct_records(log.where(F.upper("topic").contains("_RETRY"))).join(limits, "topic", "left")
    waiting = R.message_outcomes(retried, read_table(spark, root, "handler_attempts")).where(F.col("outcome") == R.PENDING)
    age = F.floor((F.lit(now) - F.unix_micros("timestamp")) / 86_400_000_000).alias("age_days")
    return waiting.groupBy("topic", age).agg(F.count(F.lit(1)).alias("n_records"))


RETRY_TOPIC_BACKLOG_SQL = """
WITH a AS (SELECT topic, "partition", "offset", bool_or(ok) AS done, count(DISTINCT attempt) AS n FROM handler_attempts GROUP BY ALL),
m AS (SELECT DISTINCT topic, "partition", "offset", timestamp FROM topic_messages WHERE contains(upper(topic), '_RETRY'))
SELECT m.topic, CAST(floor((epoch_us((SELECT max(timestamp) FROM topic_messages)) - epoch_us(m.timestamp)) / 86400000000) AS BIGINT) AS age_days,
       count(*) AS n_records
FROM m LEFT JOIN a USING (topic, "partition", "offset") LEFT JOIN topic_policies p USING (topic)
WHERE NOT coalesce(a.done, false) AND NOT coalesce(coalesce(a.n, 0) >= p.max_tries, false)
GROUP BY 1, 2
"""
