"""Consuming topics through retries, retry topics and dead-letter topics until all records settle."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from lading.functions.topics import dead_letter_topic, is_dead_letter, next_topic
from lading.operators.handlers import HandlerError, try_each
from lading.operators.retry import active_policies
from lading.operators.sizing import broadcast_if_small
from lading.session import ship_package
from lading.sinks.tables import replace_table

POLICY = ["max_tries", "delay_ms", "on_exhausted", "dead_letter_suffix"]
CALL_SCHEMA = ("source_topic string, partition int, offset bigint, topic string, key binary, value binary, call bigint, "
               "topic_call bigint, max_tries int, delay_ms bigint, on_exhausted string, dead_letter_suffix string")
CALL_COLUMNS = [field.split(" ")[0] for field in CALL_SCHEMA.split(", ")]


def fail_first_calls(record) -> None:
    """Sample handler: never takes a record without a value, and takes every tenth record
    only after as many failed calls (0 to 7) as its offset says."""
    if record.value is None:
        raise HandlerError("record has no value")
    if record.offset % 10 == 0 and record.call <= record.offset // 10 % 8:
        raise HandlerError(f"call {record.call} failed")


def destination() -> Column:
    return (F.when(F.col("on_exhausted") == "retry_topic", next_topic("topic"))
            .when(F.col("on_exhausted") == "dead_letter", dead_letter_topic("topic", F.col("dead_letter_suffix"))))


def consume_until_settled(records: DataFrame, policies: DataFrame, folder: str, handler: Callable = fail_first_calls,
                          open_resource: Callable | None = None, wait: Callable[[float], None] = time.sleep) -> DataFrame:
    """Call ``handler(record)`` until every record of a consumed topic is processed, skipped or parked.

    Topics with consumers are consumed, dead-letter topics never.  Each job calls the handler
    once for every record still open, whatever topic it is in by then, and the longest delay
    among their policies is waited for between jobs, outside of any task.  A record that
    fails ``max_tries`` times in a topic is skipped, parked in a dead-letter topic, or published
    to the retry topic, where it starts anew if that topic is consumed and is parked if not.

    The handler sees the record's ``topic`` now, ``source_topic``, ``partition`` and
    ``offset`` there, ``key``, ``value`` and ``call``, its number of calls so far, this one
    included.  It must be idempotent.  ``open_resource`` is as in ``process_with_retry``.

    ``folder``, a new one for each run, gets the tables ``calls`` (all calls that settled a
    record or failed, with the error) and ``published`` (records sent on, value unchanged).
    """
    spark = records.sparkSession
    ship_package(spark)
    rules = broadcast_if_small(active_policies(policies).where(~is_dead_letter("topic")))
    call_schema = CALL_SCHEMA + ", error string"
    failed = F.col("error").isNotNull()
    exhausted = failed & (F.col("topic_call") >= F.col("max_tries"))
    open_records = (records.join(rules, "topic").withColumn("source_topic", F.col("topic"))
                    .withColumns({"call": F.lit(1).cast("bigint"), "topic_call": F.lit(1).cast("bigint")}))
    job, delay = 0, 0
    while delay is not None:
        if job:
            wait(delay / 1000)
        called = open_records.select(*CALL_COLUMNS).mapInPandas(try_each(handler, open_resource), call_schema)
        # Keys and values are kept only where they are needed again.
        replace_table(called.withColumns({c: F.when(failed, F.col(c)) for c in ("key", "value")}), f"{folder}/calls/job={job}")
        calls = spark.read.schema(call_schema).parquet(f"{folder}/calls/job={job}")
        sent = calls.where(exhausted).withColumn("next_topic", destination()).where(F.col("next_topic").isNotNull())
        replace_table(sent.drop("error"), f"{folder}/published/job={job}")
        published = spark.read.schema(CALL_SCHEMA + ", next_topic string").parquet(f"{folder}/published/job={job}")
        moved = (published.where(F.col("on_exhausted") == "retry_topic").drop("topic", *POLICY).withColumnRenamed("next_topic", "topic").join(rules, "topic")
                 .withColumn("topic_call", F.lit(0).cast("bigint")))
        again = calls.where(failed & ~exhausted).drop("error")
        # A record new to its topic needn't wait for that topic's delay.
        delay = (again.select("delay_ms").unionByName(moved.select(F.lit(0).cast("bigint").alias("delay_ms")))
                 .agg(F.max("delay_ms")).first()[0])
        open_records = again.unionByName(moved.select(*again.columns)).withColumns(
            {c: F.col(c) + 1 for c in ("call", "topic_call")})
        job += 1
    ended = spark.read.schema(call_schema).parquet(f"{folder}/calls").where(~failed | exhausted)
    target = F.when(failed, destination())
    consumed_next = broadcast_if_small(rules.select(F.col("topic").alias("target"), F.lit("retry_topic").alias("on_exhausted")))
    outcome = F.when(~failed, "processed").when(F.col("target").isNull(), "skipped").otherwise("parked")
    return (ended.withColumn("target", target).join(consumed_next, ["target", "on_exhausted"], "left_anti")
            .select(F.col("source_topic").alias("topic"), "partition", "offset", outcome.alias("outcome"),
                    F.coalesce("target", "topic").alias("final_topic"), F.col("call").alias("n_tries")))
