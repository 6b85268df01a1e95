"""Running a caller's record handler with retries, on the executors."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lading.functions.topics import dead_letter_topic, is_dead_letter, next_topic
from lading.session import ship_package

RECORD_ID = ["topic", "partition", "offset"]
TRY_SCHEMA = ("topic string, partition int, offset bigint, key binary, value binary, max_tries int, delay_ms bigint, "
              "on_exhausted string, dead_letter_suffix string")


class HandlerError(Exception):
    """A handler's way of saying a record cannot be processed (any exception works)."""


def reject_tombstones(record) -> None:
    """Sample handler: a record without a value (a tombstone) cannot be processed."""
    if record.value is None:
        raise HandlerError("record has no value")


def try_each(handler: Callable, open_resource: Callable | None):
    """A `mapInPandas` function that calls the handler once per record and adds its ``error``."""
    def failure(*args) -> str | None:
        try:
            handler(*args)
        except Exception as exc:
            return f"{type(exc).__name__}: {exc}"
        return None

    def run(batches):
        held = (open_resource(),) if open_resource else ()
        try:
            for records in batches:
                errors = [failure(record, *held) for record in records.itertuples(index=False)]
                yield records.assign(error=errors)
        finally:
            for resource in held:
                if hasattr(resource, "close"):
                    resource.close()
    return run


def process_with_retry(consumed: DataFrame, handler: Callable, folder: str, open_resource: Callable | None = None,
                       wait: Callable[[float], None] = time.sleep) -> DataFrame:
    """Try ``handler(record)`` up to the policy's ``max_tries`` per record, then recover.

    ``consumed`` carries each record with its policy (``apply_topic_policy``).  All records
    are tried once and the tries written to ``folder``, a new one for each run; after the
    policy delay, the failed ones are tried again in a job of their own.  So the delay is
    waited for once per try, not per record, and holds no task slot.

    ``open_resource`` is called once per partition, for example to connect somewhere; the
    handler gets what it returns as a second argument, and it is closed at the end.
    Handlers must be idempotent, since a lost executor's task runs again.

    The result has ``ok``, ``attempts``, the error of each failed try and ``recovery``: null
    when processed, else the retry or dead-letter topic the record goes to, or ``skipped``.
    """
    spark = consumed.sparkSession
    ship_package(spark)
    columns = [field.split(" ")[0] for field in TRY_SCHEMA.split(", ")]
    left, attempt, delay = consumed.select(*columns), 1, 0
    while delay is not None:
        if attempt > 1:
            wait(delay / 1000)
        tried = left.mapInPandas(try_each(handler, open_resource), TRY_SCHEMA + ", error string")
        failed = F.col("error").isNotNull()
        # Keys and values are kept for the next try and for forwarding, so only of failed records.
        (tried.withColumns({c: F.when(failed, F.col(c)) for c in ("key", "value")})
         .write.mode("overwrite").parquet(f"{folder}/attempt={attempt}"))
        left = read_tries(spark, folder).where(failed & (F.col("attempt") == attempt) & (F.col("max_tries") > attempt))
        delay = left.agg(F.max("delay_ms")).first()[0]
        left, attempt = left.select(*columns), attempt + 1
    error = F.when(F.col("error").isNotNull(), F.struct("attempt", "error"))
    results = read_tries(spark, folder).groupBy(*RECORD_ID).agg(
        F.bool_or(F.col("error").isNull()).alias("ok"), F.count(F.lit(1)).cast("int").alias("attempts"),
        F.transform(F.array_sort(F.collect_list(error)), lambda e: e["error"]).alias("errors"),
        F.max("on_exhausted").alias("on_exhausted"), F.max("dead_letter_suffix").alias("dead_letter_suffix"))
    return results.withColumn("recovery", F.when(~F.col("ok"), _recovery())).drop("dead_letter_suffix")


def read_tries(spark: SparkSession, folder: str) -> DataFrame:
    """All tries of a run, with their number ``attempt``."""
    return spark.read.schema(TRY_SCHEMA + ", error string, attempt int").parquet(folder)


def _recovery() -> Column:
    return (F.when((F.col("on_exhausted") == "retry_topic") & ~is_dead_letter(F.col("topic")), next_topic("topic"))
            .when(F.col("on_exhausted") == "dead_letter", dead_letter_topic("topic", F.col("dead_letter_suffix")))
            .otherwise(F.lit("skipped")))


def exhausted_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a run that failed for the last time, with the topic they go to."""
    last = F.col("error").isNotNull() & (F.col("attempt") >= F.col("max_tries"))
    return (read_tries(spark, folder).where(last).withColumn("recovery", _recovery())
            .select(*RECORD_ID, "key", "value", "on_exhausted", "recovery"))


def handler_failures(results: DataFrame) -> DataFrame:
    """One audit row per failed try: record, 1-based try number and its error."""
    return results.select("topic", "partition", "offset",
                          F.posexplode("errors").alias("pos", "error")) \
        .select("topic", "partition", "offset", (F.col("pos") + 1).alias("attempt"), "error")
