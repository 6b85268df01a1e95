"""A continuous router that forwards exhausted records as messages and attempts arrive."""

from __future__ import annotations

import pickle
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lading.functions.topics import dead_letter_topic, is_dead_letter, next_topic
from lading.operators.sizing import broadcast_if_small
from lading.plans.retries import DEAD_LETTER_ROUTING_SQL, RETRY_ROUTING_SQL
from lading.session import ship_package
from lading.sources.tables import read_table, table_path
from lading.session import run_dir
from lading.streaming.common import drain, stream_files

ATTEMPT_SCHEMA = ("attempt_id bigint, topic string, partition int, offset bigint, attempt int, "
                  "attempted_at timestamp, ok boolean, error string")
MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
ROUTE_SCHEMA = ("source_topic string, partition int, offset bigint, target_topic string, "
                "key binary, value binary")
# Records are grouped into blocks of consecutive offsets, so one call of the state
# function serves up to BLOCK records and a block's state stays bounded.
BLOCK = 1024
STATE_SCHEMA = "blob binary"


def routing_rules(policies: DataFrame) -> DataFrame:
    """Consumed topics whose exhausted records are forwarded, with their target topic."""
    retrying = (F.col("on_exhausted") == "retry_topic") & ~is_dead_letter(F.col("topic"))
    dead = F.col("on_exhausted") == "dead_letter"
    target = F.when(retrying, next_topic("topic")).otherwise(dead_letter_topic("topic", F.col("dead_letter_suffix")))
    return (policies.where((F.col("consumers") > 0) & (retrying | dead))
            .select("topic", "max_tries", target.alias("target_topic")))


def router_events(messages: DataFrame, attempts: DataFrame, rules: DataFrame) -> DataFrame:
    """Messages and attempts of routed topics as one stream of events."""
    msg = messages.select("topic", "partition", "offset", F.lit(True).alias("is_message"), "key", "value",
                          F.lit(None).cast("int").alias("attempt"), F.lit(None).cast("boolean").alias("ok"))
    att = attempts.select("topic", "partition", "offset", F.lit(False).alias("is_message"),
                          F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"),
                          "attempt", "ok")
    events = msg.unionByName(att).join(broadcast_if_small(rules), "topic")
    return events.withColumn("block", F.floor(F.col("offset") / BLOCK).cast("bigint"))


def _present(x) -> bool:
    """Not null (None or NaN) in a pandas column."""
    return x is not None and x == x


def route_block(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """State of one block of records: per pending record its message (once it arrived),
    the attempt numbers seen and whether one succeeded; and the offsets already routed.

    A record is forwarded once, in the micro-batch where both its message and its last
    permitted attempt have arrived, in whichever order.  Records that succeeded or were
    forwarded keep no message bytes, and late copies are not forwarded again.
    """
    topic, partition, _ = key
    pending, done = pickle.loads(state.get[0]) if state.exists else ({}, set())
    touched = set()
    max_tries, target = None, None
    for pdf in events:
        max_tries, target = int(pdf["max_tries"].iloc[0]), pdf["target_topic"].iloc[0]
        for off, is_msg, k, v, att, ok in zip(pdf["offset"], pdf["is_message"], pdf["key"], pdf["value"],
                                              pdf["attempt"], pdf["ok"]):
            off = int(off)
            if off in done:
                continue
            rec = pending.setdefault(off, [False, None, None, set(), False])
            if is_msg:
                if not rec[0]:
                    rec[0], rec[1], rec[2] = True, k, v
            else:
                if _present(att):
                    rec[3].add(int(att))
                rec[4] = rec[4] or (_present(ok) and bool(ok))
            touched.add(off)
    out = []
    for off in sorted(touched):
        rec = pending[off]
        if rec[4]:
            rec[1] = rec[2] = None
        elif rec[0] and len(rec[3]) >= max_tries:
            out.append((topic, partition, off, target, rec[1], rec[2]))
            done.add(off)
            del pending[off]
    state.update((pickle.dumps((pending, done)),))
    yield pd.DataFrame(out, columns=["source_topic", "partition", "offset", "target_topic", "key", "value"])


def router_query(messages: DataFrame, attempts: DataFrame, policies: DataFrame, sink: str):
    """Route exhausted records into the outbox table at ``sink`` (file sink: each batch
    commits once, so a replayed batch is not published twice)."""
    ship_package(messages.sparkSession)
    routed = (router_events(messages, attempts, routing_rules(policies))
              .groupBy("topic", "partition", "block")
              .applyInPandasWithState(route_block, ROUTE_SCHEMA, STATE_SCHEMA, "append",
                                      GroupStateTimeout.NoTimeout))
    return routed.writeStream.format("parquet").option("path", sink).outputMode("append")


def streaming_retry_router(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the log and the attempt log as streams, route exhausted records continuously
    and return every forward published."""
    run = run_dir(spark, "streaming_retry_router", root)
    messages = stream_files(spark, table_path(root, "topic_messages"), MESSAGE_SCHEMA, files_per_batch=files_per_batch)
    attempts = stream_files(spark, table_path(root, "handler_attempts"), ATTEMPT_SCHEMA,
                            files_per_batch=files_per_batch)
    policies = read_table(spark, root, "topic_policies")
    drain(router_query(messages, attempts, policies, run + "/outbox"), run + "/checkpoint")
    return spark.read.parquet(run + "/outbox").select(
        "source_topic", "partition", "offset", "target_topic", "key", "value")


STREAMING_RETRY_ROUTER_SQL = f"""
{RETRY_ROUTING_SQL}
UNION ALL
{DEAD_LETTER_ROUTING_SQL}
"""
