"""Functions, sources and targets that a caller supplies, against plain loops.

All rows here are made up for the tests.
"""

import math
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lading.operators.balancing import share_keys
from lading.operators.comparing import compare_ranges, differing_rows
from lading.operators.groups import merge_by_key, through_groups
from lading.operators.intervals import join_within
from lading.plans import messages, typed_messages
from lading.session import job_dir
from lading.sinks.targets import ListedFiles, save_to_target
from lading.sources.tables import read_table


def test_groups_are_gone_through_in_order(spark):
    rows = [(k, i, f"{k}{i}") for i in range(50) for k in ("a", "b", None)] + [("c", None, "last"), ("c", 1, "first")]
    df = spark.createDataFrame(rows, "key string, `place no` int, text string").repartition(7)

    def first_three(key, found):
        yield key[0], "".join(row.text for _, row in zip(range(3), found))
    got = through_groups(df, ["key"], [F.col("`place no`").asc_nulls_last()], first_three, "key string, text string")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([("a", "a0a1a2"), ("b", "b0b1b2"), (None, "None0None1None2"), ("c", "firstlast")], key=str)
    assert through_groups(df.limit(0), ["key"], [], first_three, "key string, text string").count() == 0


def test_merging_equals_a_plain_loop(spark):
    rnd = random.Random(1)
    keys = [1.5, float("nan"), None, *map(float, range(20, 40))]
    rows = [(keys[min(int(rnd.expovariate(0.5)), len(keys) - 1)], rnd.randrange(-50, 50)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "key double, n int").repartition(90)

    # The widest step between neighbours can't be had from partial sums, counts or extremes.
    def merge(a, b):
        return sorted({*a, *b})
    got = merge_by_key(df, ["key"], lambda held, row: merge(held or [], [row.n]), merge, "array<int>")
    want = defaultdict(set)
    for key, n in rows:
        want[str(key)].add(n)
    assert {str(r.key): r.merged for r in got.collect()} == {key: sorted(found) for key, found in want.items()}
    assert got.count() == len(want)


def test_keys_are_shared_evenly(spark):
    rnd = random.Random(2)
    sizes = {"skewed": [5000, 900, *(rnd.randrange(1, 60) for _ in range(400))], "even": [1] * 1000, "lone": [7], "few": [3, 3, 3]}
    counts = spark.createDataFrame([(t, str(i).encode(), n) for t, found in sizes.items() for i, n in enumerate(found)],
                                   "topic string, key binary, n_records bigint").cache()
    got = share_keys(counts, 8).collect()
    assert len(got) == counts.count()
    for topic, rows in groupby(sorted(got, key=lambda r: (r.topic, r.consumer)), key=lambda r: r.topic):
        mean = sum(sizes[topic]) / 8
        for consumer, held in groupby(rows, key=lambda r: r.consumer):
            held = [r.n_records for r in held]
            assert 0 <= consumer < 8 and (held == [max(held)] if max(held) > mean else sum(held) <= mean + max(held))


def test_keyed_records_are_written_under_their_consumer(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    keys = {(r.topic, bytes(r.key)): r for r in messages.balanced_consumers(spark, root).collect()}
    runs = job_dir(spark, "balanced_consumers", root)
    written = spark.read.parquet(f"{runs}/run-*/records").groupBy("topic", "consumer", "key").count().collect()
    assert {(r.topic, bytes(r.key)): (r.consumer, r["count"]) for r in written} == {k: (r.consumer, r.n_records) for k, r in keys.items()}


def test_only_ranges_that_differ_are_matched(spark, scratch):
    left = [("g", i, f"v{i}", None) for i in range(5000)]
    right = [("g", i, "changed" if i == 2100 else f"v{i}", "" if i == 2101 else None) for i in range(1000, 7000) if i != 2102]
    schema = "topic string, offset bigint, value string, note string"
    sides = [spark.createDataFrame(rows + rows[:2000:7], schema).repartition(5) for rows in (left, right)]
    by = dict(groups=["topic"], key="offset", values=["value", "note"])
    compare_ranges(*sides, **by).write.parquet(scratch + "/ranges")
    ranges = spark.read.parquet(scratch + "/ranges")
    assert {r.key_range: r.equal for r in ranges.collect()} == {0: False, 1: True, 2: False, 3: True, 4: False, 5: False, 6: False}
    found = differing_rows(*sides, ranges, **by)
    rows = {r.offset: (r.left, r.right) for r in found.collect()}
    assert rows.keys() == {i for i in range(5120) if i // 1024 in (0, 2, 4)}
    assert {i for i, (a, b) in rows.items() if a and b and a != b} == {2100, 2101}
    assert {i for i, (a, b) in rows.items() if not b} == {*range(1000), 2102}
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Rows of equal ranges are dropped before the exchange.
    assert plan.count("BroadcastHashJoin") >= 2


def test_pairs_within_a_time_equal_all_pairs(spark):
    rnd, start, within = random.Random(4), datetime(2026, 3, 1), timedelta(minutes=5)
    times = [[start + timedelta(seconds=rnd.choice([0, 300, 600, rnd.randrange(4000)])) for _ in range(120)] for _ in range(2)]
    first = [(i, i % 3, t) for i, t in enumerate(times[0])] + [(-1, 0, None)]
    second = [(i, i % 3, t) for i, t in enumerate(times[1])] + [(-1, 0, None)]
    pairs = join_within(spark.createDataFrame(first, "a int, k int, at timestamp"), spark.createDataFrame(second, "b int, k int, after timestamp"),
                        ["k"], "at", "after", within)
    want = sorted((a, b) for a, k, at in first for b, j, after in second if k == j and at and after and at <= after <= at + within)
    assert sorted((r.a, r.b) for r in pairs.collect()) == want and want
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


class BreaksDown(ListedFiles):
    def stage(self, run, batches):
        from pyspark import TaskContext
        name = super().stage(run, batches)
        if TaskContext.get().partitionId() == 1:
            raise OSError("the writer broke down")
        return name


def test_a_failed_save_leaves_nothing(spark, scratch):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("text"))
    folder = scratch + "/target"
    with pytest.raises(Exception, match="the writer broke down"):
        save_to_target(rows, BreaksDown(folder), writers=3)
    assert ListedFiles(folder).read(spark, rows.schema).count() == 0
    for times in (1, 2):
        save_to_target(rows, ListedFiles(folder), writers=3)
        got = ListedFiles(folder).read(spark, rows.schema)
        assert got.exceptAll(rows).count() == (times - 1) * 1000 and got.count() == times * 1000
    assert len([name for name in os.listdir(folder) if name.endswith(".parquet")]) == 6


def test_message_values_become_typed_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = typed_messages.message_table_function(spark, root).collect()
    log = read_table(spark, root, "topic_messages").where("topic = 'tick-feed' and string(value) rlike '^[0-9a-f]+$'").dropDuplicates(["partition", "offset"])
    ticks = {(r.partition, r.offset): int(r.value, 16) for r in log.collect()}
    assert {(r.partition, r.offset): r.tick for r in got if r.topic == "tick-feed"} == ticks
    for _, found in groupby(sorted((r.partition, r.offset, r.tick, r.step) for r in got if r.tick is not None), key=lambda r: r[0]):
        found = list(found)
        assert found[0][3] is None and all(b[3] == b[2] - a[2] for a, b in zip(found, found[1:]))
    assert all(math.isfinite(r.amount) and r.status is not None for r in got if r.order_id is not None)
    assert {r.topic for r in got} == {"ORDER_EVENT", "NOTICE", "tick-feed"}
