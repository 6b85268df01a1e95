"""Retry policies, handler outcomes and routing of exhausted records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lading.functions.topics import dead_letter_topic, is_dead_letter, next_topic
from lading.operators.sizing import broadcast_if_small

RECORD_ID = ["topic", "partition", "offset"]
PROCESSED, EXHAUSTED, PENDING = "processed", "exhausted", "pending"


def policy_delay() -> F.Column:
    """Constant delay before each retry: min(interval, max_interval), a null max meaning
    the interval itself."""
    return F.least(F.col("interval_ms"), F.coalesce(F.col("max_interval_ms"), F.col("interval_ms")))


def active_policies(policies: DataFrame) -> DataFrame:
    """Policies of consumed topics (``consumers > 0``), with their delay."""
    return (policies.where(F.col("consumers") > 0)
            .select("topic", "max_tries", policy_delay().cast("bigint").alias("delay_ms"),
                    "on_exhausted", "dead_letter_suffix"))


def apply_topic_policy(records: DataFrame, policies: DataFrame) -> DataFrame:
    """Each record of a consumed topic with its policy; other topics are left out.

    The policy table is configuration, so it is broadcast after its size is checked and
    the record stream is never shuffled for this join.
    """
    return records.join(broadcast_if_small(active_policies(policies)), "topic")


def attempt_summary(attempts: DataFrame) -> DataFrame:
    """Per record: distinct attempt numbers, attempt ids, whether any succeeded and the
    error of the highest-numbered failed attempt.  Log rows written twice count once.

    The log is shuffled once, on the record id.  Collapsing copies (by attempt id) and
    the per-record aggregate then need no further exchange, since their keys contain the
    record id, and the join with the records reuses the same partitioning.
    """
    placed = attempts.repartition(*RECORD_ID)
    per_id = placed.groupBy(*RECORD_ID, "attempt_id").agg(
        F.max("attempt").alias("attempt"), F.max(F.col("ok").cast("int")).alias("ok"),
        F.max("error").alias("error"))
    last_failure = F.max(F.when(F.col("ok") == 0, F.struct("attempt", "error")))
    return per_id.groupBy(*RECORD_ID).agg(
        F.count_distinct("attempt").alias("n_attempts"),
        F.count(F.lit(1)).alias("n_attempt_ids"),
        F.max("ok").alias("_any_ok"),
        last_failure["error"].alias("last_error"))


def message_outcomes(consumed: DataFrame, attempts: DataFrame) -> DataFrame:
    """Outcome of each consumed record (with its policy columns kept):
    ``processed`` if any attempt succeeded, else ``exhausted`` once ``max_tries``
    attempts are logged, else ``pending`` (also with no attempts yet)."""
    summary = attempt_summary(attempts)
    joined = consumed.join(summary, RECORD_ID, "left")
    n = F.coalesce(F.col("n_attempts"), F.lit(0)).cast("bigint")
    outcome = (F.when(F.col("_any_ok") == 1, F.lit(PROCESSED))
               .when(n >= F.col("max_tries"), F.lit(EXHAUSTED))
               .otherwise(F.lit(PENDING)))
    return (joined.withColumn("n_attempts", n)
            .withColumn("n_attempt_ids", F.coalesce(F.col("n_attempt_ids"), F.lit(0)).cast("bigint"))
            .withColumn("outcome", outcome).drop("_any_ok"))


def is_retry_forward() -> F.Column:
    return ((F.col("outcome") == EXHAUSTED) & (F.col("on_exhausted") == "retry_topic")
            & ~is_dead_letter(F.col("topic")))


def is_dead_letter_forward() -> F.Column:
    return (F.col("outcome") == EXHAUSTED) & (F.col("on_exhausted") == "dead_letter")


def retry_routes(outcomes: DataFrame) -> DataFrame:
    """Ids of the exhausted records of ``retry_topic`` topics, with their next topic."""
    return outcomes.where(is_retry_forward()).select(*RECORD_ID, next_topic("topic").alias("target_topic"))


def dead_letter_routes(outcomes: DataFrame) -> DataFrame:
    """Ids of the exhausted records of ``dead_letter`` topics, with their dead-letter topic."""
    return (outcomes.where(is_dead_letter_forward())
            .select(*RECORD_ID, dead_letter_topic("topic", F.col("dead_letter_suffix")).alias("target_topic")))


def retry_delay_violations(attempts: DataFrame, policies: DataFrame) -> DataFrame:
    """Retries that came sooner than the policy delay after the previous attempt."""
    logged = attempts.dropDuplicates(["attempt_id"]).select(*RECORD_ID, "attempt", "attempted_at")
    prev = logged.select(*RECORD_ID, (F.col("attempt") + 1).alias("attempt"),
                         F.col("attempted_at").alias("prev_at"))
    delays = broadcast_if_small(policies.select("topic", policy_delay().cast("bigint").alias("delay_ms")))
    gap = F.floor((F.unix_micros("attempted_at") - F.unix_micros("prev_at")) / 1000).cast("bigint")
    return (logged.where(F.col("attempt") > 1)
            .join(prev, [*RECORD_ID, "attempt"])
            .join(delays, "topic")
            .select(*RECORD_ID, "attempt", gap.alias("gap_ms"), "delay_ms")
            .where(F.col("gap_ms") < F.col("delay_ms")))


def resume_positions(outcomes: DataFrame) -> DataFrame:
    """Per consumed topic partition, where a consumer that commits in offset order
    resumes: the first record still pending, or one past the last record when every
    record was processed or recovered (forwarded or skipped)."""
    pending = F.when(F.col("outcome") == PENDING, F.col("offset"))
    return (outcomes.groupBy("topic", "partition")
            .agg(F.min(pending).alias("first_pending"), (F.max("offset") + 1).alias("end_offset"))
            .select("topic", "partition", F.coalesce("first_pending", "end_offset").alias("position"),
                    "end_offset"))
