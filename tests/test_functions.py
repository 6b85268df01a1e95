"""Column expressions on small rows built here, odd rows included."""

import struct

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from lading.functions.codec import bytes_int, bytes_long, hex_to_long, int_bytes, long_bytes, to_hex, utf8_text
from lading.functions.json import is_blank, json_object, string_field
from lading.functions.paging import page_batch, pages_per_batch
from lading.functions.topics import dead_letter_topic, next_topic


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def java_split(line):
    """String.split(" ") in Java: trailing empty strings removed."""
    parts = line.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if line and all(p == "" for p in parts):
        return []
    return parts


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-2 ** 63, max_value=2 ** 63 - 1), min_size=1, max_size=20))
def test_long_bytes_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    rows = df.select(long_bytes("n").alias("b"), bytes_long(long_bytes("n")).alias("back")).collect()
    assert [bytes(r.b) for r in rows] == [struct.pack(">q", v) for v in values]
    assert [r.back for r in rows] == values


def test_int_bytes_round_trip(spark):
    values = [0, 1, -1, 2 ** 31 - 1, -2 ** 31, 20000]
    rows = spark.createDataFrame([(v,) for v in values], "n int").select(
        int_bytes("n").alias("b"), bytes_int(int_bytes("n")).alias("back")).collect()
    assert [bytes(r.b) for r in rows] == [struct.pack(">i", v) for v in values]
    assert [r.back for r in rows] == values


def test_utf8_text_replaces_invalid_bytes(spark):
    # Byte strings made up for the test, some deliberately broken UTF-8.
    raw = [b"ok", b"a\xffb", b"\xe2\x82", "é".encode(), None]
    got = _one(spark, [(x,) for x in raw], "b binary", utf8_text("b"))
    assert got == [x.decode("utf-8", "replace") if x is not None else None for x in raw]


def test_hex_to_long(spark):
    texts = ["ff", "FF", "0", "00000000000000000001", "7fffffffffffffff", "8000000000000000", "xyz", "", None, "1a2B"]
    got = _one(spark, [(x,) for x in texts], "s string", hex_to_long("s"))
    assert got == [255, 255, 0, 1, 2 ** 63 - 1, None, None, None, None, 0x1A2B]
    assert _one(spark, [(255,), (0,)], "n bigint", to_hex("n")) == ["ff", "0"]


def test_next_topic_rule(spark):
    names = ["ORDER_EVENT", "ORDER_EVENT_RETRY", "audit_Retry_2", "NOTICE.DLQ", "A_DLQ", "a_retry_2", "A"]
    got = _one(spark, [(x,) for x in names], "t string", next_topic("t"))
    assert got == ["ORDER_EVENT_RETRY", "ORDER_EVENT_DLQ", "audit_DLQ", "NOTICE.DLQ_RETRY", "A_DLQ_RETRY",
                   "a_DLQ", "A_RETRY"]
    assert _one(spark, [("NOTICE", ".DLQ"), ("X", None)], "t string, s string",
                dead_letter_topic("t", F.col("s"))) == ["NOTICE.DLQ", None]


def test_json_object_checks(spark):
    # Feed lines made up for the test, good and deliberately broken.
    lines = ['{"name":"Mark","schoolName":"A"}', '{"name":"Mark","schoolName":"A"} trailing',
             "{'name':'Mark'}", '{"name":"Ma', '[{"name":"Mark"}]', '"text"', '  {"schoolName":"A"}  ',
             '{"name":5,"schoolName":"A"}', '{"name":"\\u00e9","schoolName":null}', '{"a":1}{"b":2}', "   ", ""]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(
        is_blank("line").alias("blank"), json_object("line").isNotNull().alias("obj"),
        string_field(json_object("line"), "name").alias("name"),
        string_field(json_object("line"), "schoolName").alias("school")).collect()
    assert [r.obj for r in rows] == [True, False, False, False, False, False, True, True, True, False, False, False]
    assert [r.blank for r in rows][-2:] == [True, True]
    assert [r.name for r in rows][0] == "Mark" and rows[7].name is None and rows[8].name == "é"
    assert rows[6].school == "A" and rows[8].school is None


def test_page_batches(spark):
    per = pages_per_batch(100, 10)
    assert per == 10 and pages_per_batch(95, 10) == 10 and pages_per_batch(5, 10) == 1
    got = _one(spark, [(p,) for p in [1, 9, 10, 11, 20, 100, 101]], "p bigint", page_batch("p", per))
    assert got == [1, 1, 1, 2, 2, 10, 11]


def test_read_pages_fetches_each_page_once(spark):
    def fetch(page):
        # A paged service made up for the test: page 3 is empty, 7 is partial.
        if page == 3:
            return []
        return [(f"p{page}-{i}", float(i)) for i in range(2 if page == 7 else 10)]

    from lading.sources.pages import read_pages
    rows = read_pages(spark, fetch, 7, "name string, value double", slices=3).collect()
    assert len(rows) == 10 * 5 + 2
    assert {(r.page, r.position) for r in rows} == {(p, i) for p in range(1, 8) if p != 3
                                                   for i in range(2 if p == 7 else 10)}


def test_generated_keys_and_json_lines(spark, scratch):
    from lading.sources.files import read_json_lines
    from lading.sources.generated import keyed_rows
    rows = keyed_rows(spark, 1000, 50).collect()
    assert len(rows) == 1000 and all(0 <= r.key < 50 for r in rows)
    spark.createDataFrame([('{"name":"a","n":1}',), ("",), ('{"name":"b","extra":true}',)], "value string") \
        .coalesce(1).write.text(scratch + "/j")
    got = read_json_lines(spark, scratch + "/j", "name string, n int").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([("a", 1), ("b", None)], key=repr)


def test_replay_offsets_json_for_kafka():
    import json

    from lading.sources.topics import replay_offsets_json
    text = replay_offsets_json({("ORDER_EVENT", 0): 5, ("ORDER_EVENT", 3): 0, ("NOTICE", 1): 42})
    assert json.loads(text) == {"ORDER_EVENT": {"0": 5, "3": 0}, "NOTICE": {"1": 42}}


def test_time_and_random_helpers(spark):
    import datetime
    import uuid

    from lading.functions.codec import bounded_random, iso_timestamp, random_id
    ts = datetime.datetime(2026, 3, 5, 7, 8, 9, 123456)
    df = spark.createDataFrame([(ts,)] * 50, "t timestamp")
    rows = df.select(iso_timestamp("t").alias("iso"), random_id().alias("u"), bounded_random(7, 3).alias("r")).collect()
    assert {r.iso for r in rows} == {"2026-03-05T07:08:09.123"}
    assert len({r.u for r in rows}) == 50 and all(uuid.UUID(r.u) for r in rows)
    assert all(0 <= r.r < 7 for r in rows)


def test_text_sources(spark, scratch):
    from lading.sources.files import read_text, stream_text
    from lading.streaming.common import drain
    spark.createDataFrame([("one two",), ("",)], "value string").coalesce(1).write.text(scratch + "/t")
    assert sorted(r.value for r in read_text(spark, scratch + "/t").collect()) == ["", "one two"]
    drain(stream_text(spark, scratch + "/t").writeStream.format("parquet").option("path", scratch + "/o"),
          scratch + "/ck")
    assert sorted(r.value for r in spark.read.parquet(scratch + "/o").collect()) == ["", "one two"]
