"""Operators against brute-force versions on small rows built here."""

import random

from pyspark.sql import Window, functions as F

from lading.operators.messages import offset_gaps, partition_by_key
from lading.operators.numbering import number_rows
from lading.operators.relational import first_per_key, nest, subtract_rows


def test_number_rows_matches_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None, "hot", "hot", "hot"]), rnd.randint(0, 50), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = number_rows(df, ["v", "id"], ["g"], name="n").select("id", "n").collect()
    w = Window.partitionBy("g").orderBy("v", "id")
    want = df.select("id", F.row_number().over(w).alias("n")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_number_rows_global_with_start_and_many_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    got = number_rows(df, ["k"], name="n", start=11, num_partitions=13).orderBy("k").collect()
    assert [r.n for r in got] == list(range(11, 1011))


def test_subtract_keeps_left_duplicates(spark):
    left = spark.createDataFrame([(1,), (1,), (3,), (3,), (None,)], "a bigint")
    right = spark.createDataFrame([(1,), (None,)], "b bigint")
    got = sorted(r.a for r in subtract_rows(left, right, ["a"], ["b"]).collect())
    assert got == [3, 3]


def test_nest_then_flatten_is_identity(spark):
    rows = [("x", 3, "c"), ("x", 1, "a"), (None, 2, "b"), ("y", 5, None), ("x", 1, "a")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    nested = nest(df, ["k"], ["o", "v"], ["o"], name="items", count_name="n")
    flat = nested.select("k", F.inline("items")).collect()
    assert sorted(map(tuple, flat), key=repr) == sorted(rows, key=repr)
    x = nested.where(F.col("k") == "x").first()
    assert x.n == 3 and [i.o for i in x["items"]] == [1, 1, 3]


def test_first_per_key_takes_smallest_order(spark):
    df = spark.createDataFrame([("m", 5, "B"), ("m", 2, "A"), ("n", 9, None)], "name string, line_id int, s string")
    got = {r.name: (r.line_id, r.s) for r in first_per_key(df, ["name"], ["line_id"]).collect()}
    assert got == {"m": (2, "A"), "n": (9, None)}


def test_offset_gaps_brute_force(spark):
    present = {("t", 0): [0, 1, 2, 5, 6, 9, 10, 10], ("t", 1): [3, 4, 5], ("u", 0): [0, 2, 4, 100]}
    rows = [(t, p, o) for (t, p), offs in present.items() for o in offs]
    got = sorted(map(tuple, offset_gaps(spark.createDataFrame(rows, "topic string, partition int, offset bigint"))
                     .collect()))
    want = []
    for (t, p), offs in present.items():
        s = sorted(set(offs))
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                want.append((t, p, a + 1, b - 1, b - a - 1))
    assert got == sorted(want)


def test_partition_by_key_laws(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        key = None if i % 17 == 0 else f"k{rnd.randint(0, 20)}".encode()
        rows.append(("T" if i % 2 else "U", key, str(i).encode(), i % 3, i))
    df = spark.createDataFrame(rows, "topic string, key binary, value binary, partition int, offset bigint")
    out = partition_by_key(df, 4).collect()
    assert len(out) == 300
    by_part = {}
    key_part = {}
    for r in out:
        assert 0 <= r.partition < 4
        by_part.setdefault((r.topic, r.partition), []).append(r)
        if r.key is not None:
            assert key_part.setdefault((r.topic, bytes(r.key)), r.partition) == r.partition
    for recs in by_part.values():
        assert sorted(r.offset for r in recs) == list(range(len(recs)))
        for key in {bytes(r.key) for r in recs if r.key is not None}:
            mine = sorted((r for r in recs if r.key is not None and bytes(r.key) == key), key=lambda r: r.offset)
            src = [(r.source_partition, r.source_offset) for r in mine]
            assert src == sorted(src)


def test_number_rows_spreads_a_hot_tie(spark):
    # A third of the rows share one order key.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id")).alias("k"))
    out = number_rows(df, ["k"], name="n", num_partitions=6).withColumn("pid", F.spark_partition_id())
    rows = out.collect()
    assert sorted(r.n for r in rows) == list(range(1, 3001))
    ordered = sorted(rows, key=lambda r: r.n)
    assert [r.k for r in ordered] == sorted(r.k for r in rows)
    assert len({r.pid for r in rows if r.k == 5}) > 1


def test_running_max_before_brute_force(spark):
    from lading.operators.numbering import running_max_before
    rnd = random.Random(11)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", None]), i, rnd.randint(0, 1000)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, o int, v int").repartition(5)
    got = {(r.g, r.o): r.m for r in running_max_before(df, "v", ["o"], ["g"], name="m").collect()}
    best = {}
    for g, o, v in sorted(rows, key=lambda r: r[1]):
        assert got[(g, o)] == best.get(g)
        best[g] = v if best.get(g) is None else max(best[g], v)


def test_bounded_writer_uses_at_most_n_writers(spark, scratch):
    from lading.sinks.tables import write_bounded
    df = spark.range(0, 5000).repartition(20)
    report = write_bounded(df, scratch + "/t", 5).collect()
    assert len(report) <= 5 and sum(r.rows for r in report) == 5000
    assert max(r.rows for r in report) - min(r.rows for r in report) <= 1
