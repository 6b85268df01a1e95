"""Properties on generated rows: nesting and numbering against plain definitions."""

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import Window, functions as F

from lading.operators.numbering import number_rows
from lading.operators.relational import nest, subtract_rows

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "hot", None]), st.integers(-5, 5),
                          st.one_of(st.none(), st.text(max_size=3))), max_size=60)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(ROWS)
def test_nest_then_flatten_returns_every_row(spark, rows):
    df = spark.createDataFrame(rows, "k string, o int, v string")
    flat = nest(df, ["k"], ["o", "v"], ["o", "v"], name="items").select("k", F.inline("items")).collect()
    assert sorted(map(tuple, flat), key=repr) == sorted(rows, key=repr)


@SLOW
@given(ROWS)
def test_numbering_matches_row_number(spark, rows):
    df = spark.createDataFrame([(k, o, i) for i, (k, o, _) in enumerate(rows)], "k string, o int, i int")
    got = number_rows(df, ["o", "i"], ["k"], name="n").select("i", "n").collect()
    want = df.select("i", F.row_number().over(Window.partitionBy("k").orderBy("o", "i")).alias("n")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


@SLOW
@given(ROWS, ROWS)
def test_subtract_is_a_multiset_anti_join(spark, left, right):
    l_rows = [(k, v) for k, _, v in left]
    r_rows = [(k, v) for k, _, v in right]
    got = subtract_rows(spark.createDataFrame(l_rows, "k string, v string"),
                        spark.createDataFrame(r_rows, "a string, b string"), ["k", "v"], ["a", "b"]).collect()
    assert sorted(map(tuple, got), key=repr) == sorted((r for r in l_rows if r not in set(r_rows)), key=repr)
