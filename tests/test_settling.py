"""Consuming until settled, landing order events and even partitions, by brute force and by their laws."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lading.operators.settling import consume_until_settled
from lading.plans import archives, retries, sales, statements, users
from lading.session import job_dir
from lading.sources.tables import read_table
from lading.streaming import orders
from lading.streaming.common import drain, stream_files


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _follow(policies, topic, offset, value):
    """What becomes of one record under the sample handler, call by call."""
    call, needed = 0, offset // 10 % 8 if offset % 10 == 0 else 0
    while True:
        rule = policies[topic]
        for _ in range(rule.max_tries):
            call += 1
            if value is not None and call > needed:
                return "processed", topic, call
        if rule.on_exhausted == "skip":
            return "skipped", topic, call
        if rule.on_exhausted == "dead_letter":
            return "parked", topic + rule.dead_letter_suffix, call
        cut = topic.upper().find("_RETRY")
        topic = topic[:cut] + "_DLQ" if cut >= 0 else topic + "_RETRY"
        if topic not in policies:
            return "parked", topic, call


def test_every_record_settles_as_when_followed_alone(spark, root):
    waits = []
    got = retries.consume_until_settled(spark, root, wait=waits.append).collect()
    policies = {r.topic: r for r in read_table(spark, root, "topic_policies").collect()
                if r.consumers > 0 and "DLQ" not in r.topic.upper()}
    log = {(r.topic, r.partition, r.offset): r.value for r in read_table(spark, root, "topic_messages").collect()}
    want = {k: _follow(policies, k[0], k[2], v) for k, v in log.items() if k[0] in policies}
    assert len(got) == len(want)
    assert {(r.topic, r.partition, r.offset): (r.outcome, r.final_topic, r.n_tries) for r in got} == want
    assert {outcome for outcome, _, _ in want.values()} == {"processed", "skipped", "parked"}
    assert max(waits) > 0


def test_exhausted_records_are_published_unchanged(spark, scratch):
    # Records and policies made up for the test.
    log = spark.createDataFrame([("a", 0, 1, b"k", b"v"), ("a", 0, 2, b"k", b"w"), ("b", 0, 1, None, b"v"), ("c", 0, 1, None, b"v")],
                                "topic string, partition int, offset bigint, key binary, value binary")
    policies = spark.createDataFrame(
        [("a", 1, 10, None, 2, "retry_topic", None), ("a_RETRY", 1, 5, 3, 1, "retry_topic", None),
         ("b", 1, 0, None, 1, "dead_letter", "_RETRY"), ("b_RETRY", 1, 0, None, 1, "skip", None), ("c", 0, 0, None, 1, "skip", None)],
        "topic string, consumers int, interval_ms bigint, max_interval_ms bigint, max_tries int, on_exhausted string, "
        "dead_letter_suffix string")

    def handler(record):
        if record.value == b"v":
            raise ValueError(record.topic)

    waits = []
    got = consume_until_settled(log, policies, scratch + "/run", handler, wait=waits.append)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", 0, 1, "parked", "a_DLQ", 3), ("a", 0, 2, "processed", "a", 1), ("b", 0, 1, "parked", "b_RETRY", 1)]
    published = spark.read.parquet(scratch + "/run/published")
    assert sorted((r.source_topic, r.next_topic, r.key, r.value) for r in published.collect()) == [
        ("a", "a_DLQ", b"k", b"v"), ("a", "a_RETRY", b"k", b"v"), ("b", "b_RETRY", None, b"v")]
    calls = spark.read.parquet(scratch + "/run/calls").where("error is not null")
    assert sorted((r.source_topic, r.call, r.error) for r in calls.collect()) == [
        ("a", 1, "ValueError: a"), ("a", 2, "ValueError: a"), ("a", 3, "ValueError: a_RETRY"), ("b", 1, "ValueError: b")]
    assert waits == [0.01, 0.0]


# Order events made up for the test, most of them deliberately broken.
EVENTS = {
    b'{"orderId":7,"status":" New ","amount":12.50}': (7, " New ", Decimal("12.50")),
    b' {"amount":1.5e1,"x":[{}],"status":"","orderId":-9223372036854775808}\n': (-2 ** 63, "", Decimal("15.00")),
    b'{"orderId":1,"orderId":2,"status":"a","amount":0.100}': (2, "a", Decimal("0.10")),
    b'{"orderId":1,"status":"a","amount":9999999999999999.99}': (1, "a", Decimal("9999999999999999.99")),
    b'{"orderId":1,"status":"a","amount":10000000000000000}': None,
    b'{"orderId":9007199254740993,"status":"a","amount":1}': (9007199254740993, "a", Decimal("1.00")),
    b'{"orderId":1,"status":"a","amount":0.125}': None,
    b'{"orderId":1,"status":"a","amount":"1"}': None,
    b'{"orderId":1,"status":"a","amount":NaN}': None,
    b'{"orderId":9223372036854775808,"status":"a","amount":1}': None,
    b'{"orderId":1.0,"status":"a","amount":1}': None,
    b'{"orderId":true,"status":"a","amount":1}': None,
    b'{"orderId":1,"status":null,"amount":1}': None,
    b'{"orderid":1,"status":"a","amount":1}': None,
    b'{"orderId":1,"status":"a","amount":1} {}': None,
    b'[{"orderId":1,"status":"a","amount":1}]': None,
    b'{"orderId":1,"status":"\xff","amount":1}': None,
    b'{"orderId":1,"status":"\\ud800","amount":1}': None,
    b"": None,
    None: None,
}


def test_order_events_are_landed_or_set_aside(spark, scratch):
    rows = [(b"acct", value, "ORDER_EVENT", 0, i) for i, value in enumerate(EVENTS)]
    log = spark.createDataFrame(rows + rows[:3] + [(None, rows[0][1], "OTHER", 0, 0)],
                                "key binary, value binary, topic string, partition int, offset bigint")
    log = log.withColumn("timestamp", F.current_timestamp())
    want = [(0, i, "acct", *event) for i, event in enumerate(EVENTS.values()) if event]
    for _ in range(2):  # the second start finds the same records again in new files
        log.repartition(2).write.mode("append").parquet(scratch + "/log")
        stream = stream_files(spark, scratch + "/log", orders.MESSAGE_SCHEMA, files_per_batch=1)
        drain(orders.landing_query(stream, scratch + "/orders", scratch + "/rejected"), scratch + "/checkpoint")
        landed = spark.read.parquet(scratch + "/orders").drop("batch_id")
        assert sorted(tuple(r) for r in landed.collect()) == want
        rejected = spark.read.parquet(scratch + "/rejected")
        assert sorted((r.offset, r.value) for r in rejected.collect()) == [
            (i, value) for i, (value, event) in enumerate(EVENTS.items()) if event is None]


def test_all_order_events_of_the_log_are_accounted_for(spark, root):
    got = orders.land_order_events(spark, root)
    log = read_table(spark, root, "topic_messages").where("topic = 'ORDER_EVENT'").dropDuplicates(["partition", "offset"])
    want = {(r.partition, r.offset): orders.parse_order(r.value) for r in log.collect()}
    assert {(r.partition, r.offset): (r.order_id, r.status, r.amount) for r in got.collect()} == {k: v for k, v in want.items() if v}
    assert got.schema.simpleString() == "struct<partition:int,offset:bigint,account:string,order_id:bigint,status:string,amount:decimal(18,2)>"


def test_sales_are_spread_evenly_over_partitions(spark, root):
    total = read_table(spark, root, "till_sales").count()
    rows = sales.records_per_partition(spark, root).collect()
    assert sorted(r.partition_no for r in rows) == list(range(50)) and sum(r.n_rows for r in rows) == total
    assert all(abs(r.n_rows - total / 50) <= total / 500 + 10 for r in rows)
    written = spark.read.parquet(job_dir(spark, "records_per_partition", root) + "/sales")
    assert written.select(F.input_file_name()).distinct().count() <= 50


def test_statements_without_repeats_have_none(spark, root):
    found = statements.repeated_statements(spark, root)
    rest = spark.read.parquet(job_dir(spark, "repeated_statements", root) + "/statements")
    n_repeats = found.agg(F.sum(F.size("repeat_ids"))).first()[0]
    assert n_repeats and rest.count() == read_table(spark, root, "statement_rows").count() - n_repeats
    assert statements.find_repeats(rest).isEmpty()


def test_a_repaired_replica_leaves_only_conflicts(spark, root):
    found = users.repair_user_replica(spark, root)
    repaired = spark.read.parquet(job_dir(spark, "repair_user_replica", root) + "/replica")
    again = users.compare_stores(read_table(spark, root, "user_accounts"), repaired).where("action is not null")
    assert {r.action for r in again.collect()} == {"conflict"}
    assert again.count() == found.where("action = 'conflict'").count()


def test_extending_an_archive_again_adds_nothing(spark, root):
    n = archives.extend_archive(spark, root).count()
    path = job_dir(spark, "extend_archive", root) + "/archive"
    archives.add_missing_records(path, read_table(spark, root, "topic_messages_later"))
    assert spark.read.parquet(path).count() == n


def test_compacting_a_compacted_log_changes_nothing(spark, root):
    once = archives.latest_value_per_key(spark, root)
    again = archives.latest_values(once.select(*archives.M.MESSAGE_COLUMNS))
    assert again.count() == once.count() > 0
