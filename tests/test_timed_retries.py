"""Retries with timers inside a stream, and recognising repeated deliveries, against plain loops."""

import os
import time
from datetime import datetime, timedelta
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import Row, functions as F

from lading.operators.messages import MESSAGE_SCHEMA
from lading.sources.tables import read_table
from lading.streaming import deliveries, timed_retries as T
from lading.streaming.common import drain, start, stream_files
from tests.oracle import assert_same, duck

POLICY_SCHEMA = ("topic string, consumers int, interval_ms bigint, max_interval_ms bigint, max_tries int, on_exhausted string, "
                 "dead_letter_suffix string")
START = datetime(2026, 3, 1)


def _settled_at(policies, row):
    """When the last try of a record is due on the record's clock, call by call."""
    topic, at, left = row.topic, row.timestamp, row.n_tries
    while True:
        rule = policies[topic]
        tries = min(left, rule.max_tries)
        at += timedelta(milliseconds=(tries - 1) * min(rule.interval_ms, rule.max_interval_ms or rule.interval_ms))
        left -= tries
        if not left:
            return at
        cut = topic.upper().find("_RETRY")
        topic = topic[:cut] + "_DLQ" if cut >= 0 else topic + "_RETRY"


def test_timed_outcomes_equal_the_batch_flow(spark, data_dir):
    from lading.plans.retries import consume_until_settled
    root = os.path.join(data_dir, "sf0.001")
    got = T.timed_retries(spark, root, files_per_batch=1)
    columns = ["topic", "partition", "offset", "outcome", "n_tries"]
    want = {tuple(r) for r in consume_until_settled(spark, root, wait=lambda seconds: None).select(columns).collect()}
    assert {tuple(r) for r in got.select(columns).collect()} == want and got.count() == len(want)
    policies = {r.topic: r for r in read_table(spark, root, "topic_policies").collect()}
    log = read_table(spark, root, "topic_messages", ["topic", "partition", "offset", "timestamp"]).distinct()
    rows = got.join(log, ["topic", "partition", "offset"]).collect()
    assert [r for r in rows if r.settled_at != _settled_at(policies, r)] == []
    assert max(r.n_tries for r in rows) > 4


def test_waiting_records_survive_a_restart(spark, scratch):
    # Records and policies made up for the test; "slow" waits much longer than "quick".
    policies = spark.createDataFrame([("slow", 1, 6000, None, 2, "retry_topic", None), ("slow_RETRY", 1, 100, None, 1, "retry_topic", None),
                                      ("quick", 1, 100, None, 3, "skip", None), ("off", 0, 1, None, 1, "skip", None)], POLICY_SCHEMA)

    def add(*rows):
        (spark.createDataFrame([(b"k", value, topic, 0, offset, START) for topic, offset, value in rows], MESSAGE_SCHEMA)
         .coalesce(1).write.mode("append").parquet(scratch + "/log"))

    def handler(record):
        if record.value == b"bad":
            raise ValueError(record.topic)

    def query():
        stream = stream_files(spark, scratch + "/log", MESSAGE_SCHEMA)
        return T.timed_retries_query(stream, policies, scratch + "/events", handler)

    def settled():
        return {(r.topic, r.offset): (r.outcome, r.n_tries, r.settled_at) for r in T.read_events(spark, scratch + "/events", "settled").collect()}

    add(("slow", 1, b"bad"), ("quick", 1, b"bad"), ("quick", 2, b"good"), ("off", 1, b"bad"))
    running = start(query(), scratch + "/checkpoint", once=False, poll="200 milliseconds")
    deadline = time.time() + 60
    while not (running.lastProgress and len(settled()) >= 2) and time.time() < deadline:
        time.sleep(0.1)
    running.stop()
    assert settled() == {("quick", 1): ("skipped", 3, START + timedelta(milliseconds=200)), ("quick", 2): ("processed", 1, START)}

    add(("slow", 1, b"bad"), ("quick", 3, b"good"))  # the first is an old record delivered again
    T.run_until_settled(query(), scratch + "/events", scratch + "/checkpoint")
    assert settled() == {("quick", 1): ("skipped", 3, START + timedelta(milliseconds=200)), ("quick", 2): ("processed", 1, START),
                         ("quick", 3): ("processed", 1, START), ("slow", 1): ("parked", 3, START + timedelta(seconds=6))}
    sent = T.read_events(spark, scratch + "/events", "published").collect()
    assert sorted((r.topic, r.next_topic, r.key, r.value) for r in sent) == [("slow", "slow_DLQ", b"k", b"bad"), ("slow", "slow_RETRY", b"k", b"bad")]


class _Handle:
    """Stands in for the state of one block and counts what is asked of it."""

    def __init__(self):
        self.calls, self.timers, self.held = 0, set(), {}

    def getValueState(self, name, schema):
        return _State(self, name)

    getListState = getValueState

    def registerTimer(self, due):
        self.calls += 1
        self.timers.add(due)


class _State:
    def __init__(self, handle, name):
        self._handle, self._name = handle, name

    def _called(self, value=None):
        self._handle.calls += 1
        if value is not None:
            self._handle.held[self._name] = value
        return self._handle.held.get(self._name)

    def exists(self):
        return bool(self._called())

    def get(self):
        return self._called()

    def update(self, value):
        self._called(value)

    def put(self, values):
        self._called(list(values))

    def appendList(self, values):
        self._called(self._handle.held.get(self._name, []) + list(values))

    def clear(self):
        self._called([])


def test_state_is_asked_once_for_all_records_of_a_block():
    rule = Row(topic="T", max_tries=2, delay_ms=500, on_exhausted="skip", target=None)

    def handler(record):
        if record.call == 1:
            raise ValueError("first call")

    def clock(now):
        return SimpleNamespace(getCurrentProcessingTimeInMs=lambda: now)

    handle, block = _Handle(), T.TimedRetries(handler, {"T": rule}, 1.0)
    block.init(handle)
    rows = pd.DataFrame({"topic": "T", "partition": 0, "offset": range(1000), "key": b"k", "value": b"v", "tried_at": 7})
    events = pd.concat(block.handleInputRows(("T", 0, 0), iter([rows, rows]), clock(1000)))
    assert events["kind"].tolist() == ["waiting"] * 1000 and handle.timers == {1500} and handle.calls < 10
    expired = SimpleNamespace(getExpiryTimeInMs=lambda: 1500)
    events = pd.concat(block.handleExpiredTimer(("T", 0, 0), clock(1501), expired))
    assert events[["kind", "outcome", "n_tries", "settled_at"]].drop_duplicates().values.tolist() == [["settled", "processed", 2, 500_007]]
    assert events["offset"].tolist() == list(range(1000)) and handle.held["waiting"] == [] and handle.calls < 20


def test_delivery_counts_equal_sql(spark, data_dir):
    for name in ("sf0.001", "odd"):
        root = os.path.join(data_dir, name)
        if os.path.isdir(root):
            assert_same(deliveries.delivery_completeness(spark, root), duck(root), deliveries.DELIVERY_COMPLETENESS_SQL)


def test_copies_are_recognised_after_any_time(spark, scratch):
    offsets = [[0, 1, 5, 5, 70_000], [1, 5, 1023, 1024, 70_000], [0, 3, 1024, 69_999]]
    got = []
    for delivered in offsets:  # a restart for each delivery
        rows = [(None, None, "T", partition, offset, START) for offset in delivered for partition in (0, 1)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/log")
        stream = stream_files(spark, scratch + "/log", MESSAGE_SCHEMA)
        once = deliveries.once_per_record(stream.select("topic", "partition", "offset", "value"))
        drain(once.writeStream.format("parquet").option("path", scratch + "/once"), scratch + "/once-checkpoint")
        drain(deliveries.delivery_counts_query(stream, scratch + "/blocks"), scratch + "/blocks-checkpoint")
        got.append(sorted(r.offset for r in spark.read.parquet(scratch + "/once").where("partition = 1").collect()))
    assert got == [sorted({o for delivered in offsets[:n] for o in delivered}) for n in (1, 2, 3)]
    counts = deliveries.completeness_so_far(spark, scratch + "/blocks").where(F.col("partition") == 0).first()
    assert (counts.n_records, counts.n_redelivered, counts.n_missing) == (8, 6, 70_001 - 8)


def test_record_ids_pass_as_tables(spark, scratch):
    waves = [[("T", 0, 1), ("T", 0, 1), ("T", 0, 1024), ("U", 0, 1), (None, 0, 1), (None, 0, 1)], [("T", 0, 1), ("T", 1, 1), ("U", 0, 1)], [("T", 0, 2)]]
    for wave in waves:  # a restart for each
        spark.createDataFrame([(None, None, *record, START) for record in wave], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/log")
        once = deliveries.once_per_record(stream_files(spark, scratch + "/log", MESSAGE_SCHEMA).select("offset", "topic", "partition"))
        assert "python_row" not in once._jdf.queryExecution().analyzed().toString()
        drain(once.writeStream.format("parquet").option("path", scratch + "/once"), scratch + "/checkpoint")
    got = [(r.topic, r.partition, r.offset) for r in spark.read.parquet(scratch + "/once").collect()]
    assert sorted(got, key=repr) == sorted({record for wave in waves for record in wave}, key=repr)


def test_payload_passes_unchanged(spark, scratch):
    # Made up for the test: missing and damaged texts, a copy, and a whole number that a float cannot hold.
    payload = [(None, None), (b"", b"\xff\xfe"), (b"k", None), (None, b"v"), (b"k", b"v")]
    rows = [(*p, "T", 0, i, START, None if i else 2 ** 53 + 1) for i, p in enumerate(payload)]
    spark.createDataFrame(rows + rows[1:2], MESSAGE_SCHEMA + ", size bigint").coalesce(1).write.parquet(scratch + "/log")
    stream = stream_files(spark, scratch + "/log", MESSAGE_SCHEMA + ", size bigint").withColumnRenamed("key", "_key")
    for columns, by_row in ((["value", "topic", "_key", "partition", "offset"], False), (["topic", "partition", "offset", "size", "timestamp"], True)):
        once = deliveries.once_per_record(stream.select(columns))
        assert ("python_row" in once._jdf.queryExecution().analyzed().toString()) == by_row
        out = f"{scratch}/once-{by_row}"
        drain(once.writeStream.format("parquet").option("path", out), out + "-checkpoint")
        got = spark.read.parquet(out).select(columns).collect()
        want = spark.read.parquet(scratch + "/log").withColumnRenamed("key", "_key").select(columns).distinct().collect()
        assert sorted(got, key=repr) == sorted(want, key=repr) and len(got) == len(payload)
