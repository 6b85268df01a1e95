"""Retries inside a running stream: every failed record waits for its own delay and no other's."""

from __future__ import annotations

import time
from collections import namedtuple
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lading.functions.topics import is_dead_letter
from lading.operators.messages import MESSAGE_SCHEMA
from lading.operators.retry import active_policies
from lading.operators.settling import destination, fail_first_calls
from lading.session import run_dir
from lading.sources.tables import read_table, table_path
from lading.streaming.common import start, stream_files
from lading.streaming.deliveries import OffsetSet, by_block

# Policies are configuration and go to every task; a table with more topics is refused.
MAX_POLICIES = 100_000

Record = namedtuple("Record", "topic source_topic partition offset key value call")
WAITING = "offset bigint, key binary, value binary, topic string, call bigint, topic_call bigint, tried_at bigint, due_ms bigint"
# kind: "settled", "published" (a record sent to its next topic) or "waiting" (its first failure).
EVENT_SCHEMA = ("kind string, topic string, partition int, offset bigint, outcome string, n_tries bigint, "
                "settled_at timestamp, next_topic string, key binary, value binary")
_EVENT = [field.split(" ")[0] for field in EVENT_SCHEMA.split(", ")]


class TimedRetries(StatefulProcessor):
    """Tries new records at once and failed ones when their timers expire.

    State per block of offsets: which records were seen, in one bit each, and those waiting.
    """

    def __init__(self, handler: Callable, policies: dict[str, Row], speed: float):
        self._handler, self._policies, self._speed = handler, policies, speed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._seen = OffsetSet(handle, "seen")
        self._waiting = handle.getListState("waiting", WAITING)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        self._seen.load()
        now = timerValues.getCurrentProcessingTimeInMs()
        for frame in rows:
            columns = [frame[name].tolist() for name in ("offset", "key", "value", "topic", "tried_at")]
            fresh = [(offset, held, value, topic, 0, 0, at, 0) for offset, held, value, topic, at in zip(*columns) if self._seen.add(offset)]
            events, again = self._try_all(key, fresh, now)
            if again:
                self._waiting.appendList(again)
            yield events
        self._seen.save()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        waiting = [tuple(record) for record in self._waiting.get()] if self._waiting.exists() else []
        due = sorted((record for record in waiting if record[-1] <= now), key=lambda record: record[0])
        # Another timer of the same micro-batch may have woken them all.
        if due:
            events, again = self._try_all(key, due, now)
            left = [record for record in waiting if record[-1] > now] + again
            if left:
                self._waiting.put(left)
            else:
                self._waiting.clear()
            yield events

    def _try_all(self, key, records: list[tuple], now: int) -> tuple[pd.DataFrame, list[tuple]]:
        """What happens to the records, and those that have to wait, with their timers set."""
        events, again = [], []
        for record in records:
            self._try(key, record, now, events, again)
        for due in {record[-1] for record in again}:
            self._handle.registerTimer(due)
        return pd.DataFrame(events, columns=_EVENT, dtype=object), again

    def _try(self, key, record: tuple, now: int, events: list[tuple], again: list[tuple]) -> None:
        """Call the handler until the record settles or has to wait."""
        source, partition, _ = key
        offset, held, value, topic, call, topic_call, at, due = record
        while True:
            call, topic_call, policy = call + 1, topic_call + 1, self._policies[topic]
            outcome = None
            try:
                self._handler(Record(topic, source, partition, offset, held, value, call))
                outcome = "processed"
            except Exception:
                if topic_call < policy.max_tries:
                    if not due:
                        events.append(("waiting", source, partition, offset, None, call, None, None, None, None))
                    due = now + max(1, round(policy.delay_ms / self._speed))
                    again.append((offset, held, value, topic, call, topic_call, at + 1000 * policy.delay_ms, due))
                    return
                if policy.target is None:
                    outcome = "skipped"
                else:
                    events.append(("published", source, partition, offset, None, call, None, policy.target, held, value))
                    if policy.on_exhausted == "retry_topic" and policy.target in self._policies:
                        topic, topic_call = policy.target, 0
                    else:
                        outcome = "parked"
            if outcome:
                events.append(("settled", source, partition, offset, outcome, call, at, None, None, None))
                return

    def close(self) -> None:
        pass


def timed_retries_query(messages: DataFrame, policies: DataFrame, sink: str, handler: Callable = fail_first_calls, speed: float = 1.0):
    """Consume a stream of messages with retries; what happens goes to the table ``sink``.

    A new record is tried in the micro-batch that brings it.  If the handler fails, a timer
    wakes the record after its topic's delay, while other records go on.  One that fails
    ``max_tries`` times is skipped, parked in a dead-letter topic, or published to its retry
    topic and, if that is consumed, tried there at once.  Waiting records are checkpointed
    state: after a restart they go on with the tries they have left.

    Times in the results are those of the records: the first try is at a record's timestamp,
    each further one a delay later.  An archive may be replayed at ``speed`` times the pace.
    The handler is as in ``consume_until_settled``.  It has to be idempotent.
    """
    rules = active_policies(policies).where(~is_dead_letter("topic")).withColumn("target", destination()).limit(MAX_POLICIES + 1).collect()
    if len(rules) > MAX_POLICIES:
        raise ValueError(f"more than {MAX_POLICIES} policies")
    consumed = messages.join(F.broadcast(active_policies(policies).where(~is_dead_letter("topic")).select("topic")), "topic", "left_semi")
    processor = TimedRetries(handler, {rule.topic: rule for rule in rules}, speed)
    # Times go through Python as microseconds, free of any time zone.
    events = by_block(consumed.withColumn("tried_at", F.unix_micros("timestamp"))).transformWithStateInPandas(
        processor, EVENT_SCHEMA.replace("settled_at timestamp", "settled_at bigint"), "Append", "ProcessingTime").withColumn(
        "settled_at", F.timestamp_micros("settled_at"))
    return events.writeStream.outputMode("append").format("parquet").option("path", sink).partitionBy("kind")


def read_events(spark: SparkSession, sink: str, kind: str) -> DataFrame:
    """What finished micro-batches wrote, of one kind."""
    return spark.read.schema(EVENT_SCHEMA).parquet(sink).where(F.col("kind") == kind)


def run_until_settled(writer, sink: str, checkpoint: str, poll: str = "200 milliseconds") -> None:
    """Run the query until it has read all there is and no record waits, then stop it."""
    spark = SparkSession.getActiveSession()
    query = start(writer, checkpoint, once=False, poll=poll)
    try:
        idle = -1
        while query.exception() is None:
            progress = query.lastProgress
            # A micro-batch without input had nothing left to read; look once after each.
            if progress and progress.numInputRows == 0 and progress.batchId != idle:
                idle = progress.batchId
                again = read_events(spark, sink, "waiting").select("topic", "partition", "offset")
                # Who waited was tried more than once; most records settle at their first try.
                retried = read_events(spark, sink, "settled").where("n_tries > 1")
                if again.join(retried, ["topic", "partition", "offset"], "left_anti").isEmpty():
                    return
            time.sleep(0.1)
        raise query.exception()
    finally:
        query.stop()


def timed_retries(spark: SparkSession, root: str, handler: Callable = fail_first_calls, files_per_batch: int | None = None,
                  speed: float = 10.0) -> DataFrame:
    """Consume the log as a stream until all records have settled: how, after how many tries and when.

    The archive is replayed at ten times its pace, so a delay of 4 seconds passes in 0.4."""
    run = run_dir(spark, "timed_retries", root)
    stream = stream_files(spark, table_path(root, "topic_messages"), MESSAGE_SCHEMA, files_per_batch=files_per_batch)
    writer = timed_retries_query(stream, read_table(spark, root, "topic_policies"), run + "/events", handler, speed)
    run_until_settled(writer, run + "/events", run + "/checkpoint")
    return read_events(spark, run + "/events", "settled").select("topic", "partition", "offset", "outcome", "n_tries", "settled_at")
