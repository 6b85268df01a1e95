"""Streams over several micro-batches and restarts equal the batch results."""

import os

from pyspark.sql import functions as F

from lading.operators.messages import MESSAGE_SCHEMA
from lading.plans import retries
from lading.sources.tables import table_path
from lading.streaming import messages as MS
from lading.streaming import retry as RS
from lading.streaming.common import drain, latest_values, stream_files


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files, one write per part so file times follow part order."""
    n = df.count()
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    for i in range(parts):
        chunk = ordered.where((F.col("_i") % parts) == i).drop("_i")
        chunk.coalesce(1).write.mode("append").parquet(folder)
    return n


def test_running_counts_survive_restarts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    msgs = spark.read.parquet(table_path(root, "topic_messages"))
    inbox, sink, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    copies = msgs.limit(50)
    for wave in (msgs.where(F.col("offset") % 2 == 0), msgs.where(F.col("offset") % 2 == 1).unionByName(copies)):
        _split(spark, wave, inbox, 3)
        stream = stream_files(spark, inbox, MESSAGE_SCHEMA, files_per_batch=1)
        drain(MS.running_counts_query(stream, sink), ck)
    got = sorted(map(tuple, latest_values(spark.read.parquet(sink), ["topic", "key"], ["count"]).collect()),
                 key=repr)
    want = (msgs.dropDuplicates(["topic", "partition", "offset"]).where(F.col("key").isNotNull())
            .groupBy("topic", "key").count())
    assert got == sorted(map(tuple, want.collect()), key=repr)
    assert spark.read.parquet(sink).select("batch_id").distinct().count() >= 6


def test_atomic_publish_restart_and_read_committed(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    msgs = spark.read.parquet(table_path(root, "topic_messages"))
    inbox, table, ck = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck"
    _split(spark, msgs, inbox, 2)
    drain(MS.atomic_publish_query(stream_files(spark, inbox, MESSAGE_SCHEMA, files_per_batch=1), table), ck)
    drain(MS.atomic_publish_query(stream_files(spark, inbox, MESSAGE_SCHEMA, files_per_batch=1), table), ck)
    # A stray file that no batch committed, as a crashed writer would leave it.
    msgs.limit(5).select("topic", "partition", "offset", "key", "value").coalesce(1) \
        .write.parquet(f"{scratch}/stray")
    stray = [f for f in os.listdir(f"{scratch}/stray") if f.endswith(".parquet")][0]
    os.link(f"{scratch}/stray/{stray}", f"{table}/uncommitted-{stray}")
    seen = MS.read_committed_table(spark, table)
    assert seen.count() == msgs.dropDuplicates(["topic", "partition", "offset"]).count()
    assert seen.dropDuplicates(["topic", "partition", "offset"]).count() == seen.count()


def test_router_independent_of_arrival_order(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    att_in, msg_in, out, ck = f"{scratch}/att", f"{scratch}/msg", f"{scratch}/out", f"{scratch}/ck"
    attempts = spark.read.parquet(table_path(root, "handler_attempts"))
    msgs = spark.read.parquet(table_path(root, "topic_messages"))
    policies = spark.read.parquet(table_path(root, "topic_policies"))
    _split(spark, attempts, att_in, 2)
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(msg_in)
    for step in range(2):
        m = stream_files(spark, msg_in, MESSAGE_SCHEMA, files_per_batch=1)
        a = stream_files(spark, att_in, RS.ATTEMPT_SCHEMA, files_per_batch=1)
        drain(RS.router_query(m, a, policies, out), ck)
        if step == 0:
            _split(spark, msgs, msg_in, 3)
    got = sorted(map(tuple, spark.read.parquet(out).select(*retries.ROUTE_COLUMNS).collect()), key=repr)
    want = retries.retry_routing(spark, root).unionByName(retries.dead_letter_routing(spark, root))
    assert got == sorted(map(tuple, want.collect()), key=repr)


def test_changelog_stream_counts_every_occurrence(spark, data_dir, scratch):
    from lading.plans import words
    from lading.streaming import changelog as CL
    root = os.path.join(data_dir, "sf0.001")
    msgs = spark.read.parquet(table_path(root, "topic_messages")).where(F.col("topic") == "text-lines")
    inbox, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    for part in range(3):
        msgs.where(F.col("partition") == part).coalesce(1).write.mode("append").parquet(inbox)
    for _ in range(2):
        drain(CL.changelog_query(stream_files(spark, inbox, MESSAGE_SCHEMA, files_per_batch=1), out), ck)
    got = spark.read.parquet(out).collect()
    batch = words.word_count_changelog(spark, root).collect()
    assert sorted((r.partition, r.offset, r.position, r.word) for r in got) == \
        sorted((r.partition, r.offset, r.position, r.word) for r in batch)
    per = {}
    for r in got:
        per.setdefault(r.word, []).append(r)
    for rs in per.values():
        assert sorted(r.running_count for r in rs) == list(range(1, len(rs) + 1))
        for p in {r.partition for r in rs}:
            mine = sorted((r for r in rs if r.partition == p), key=lambda r: (r.offset, r.position))
            assert [r.running_count for r in mine] == sorted(r.running_count for r in mine)


def test_router_attempts_only_batches_see_success(spark, scratch):
    # Attempt and message rows made up for the test: record 0 succeeds on its last try,
    # record 1 fails every try, and all attempts arrive before any message.
    policies = spark.createDataFrame([("T", 1, 0, None, 2, "retry_topic", "_DLQ")],
                                     "topic string, consumers int, interval_ms bigint, max_interval_ms bigint, "
                                     "max_tries int, on_exhausted string, dead_letter_suffix string")
    att_rows = [(1, "T", 0, 0, 1, None, False, "e"), (2, "T", 0, 0, 2, None, True, None),
                (3, "T", 0, 1, 1, None, False, "e"), (4, "T", 0, 1, 2, None, False, "e")]
    spark.createDataFrame(att_rows, RS.ATTEMPT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/att")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{scratch}/msg")
    for step in range(2):
        m = stream_files(spark, f"{scratch}/msg", MESSAGE_SCHEMA)
        a = stream_files(spark, f"{scratch}/att", RS.ATTEMPT_SCHEMA)
        drain(RS.router_query(m, a, policies, f"{scratch}/out"), f"{scratch}/ck")
        if step == 0:
            spark.createDataFrame([(b"k", b"v0", "T", 0, 0, None), (b"k", b"v1", "T", 0, 1, None)],
                                  MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/msg")
    got = [tuple(r) for r in spark.read.parquet(f"{scratch}/out").select(*retries.ROUTE_COLUMNS).collect()]
    assert got == [("T", 0, 1, "T_RETRY", b"k", b"v1")]


def test_bounded_dedupe_drops_close_copies(spark, scratch):
    # Message rows made up for the test: record (T, 0, 1) is archived twice.
    rows = [(b"k", b"a", "T", 0, 0, None), (b"k", b"b", "T", 0, 1, None), (b"k", b"b", "T", 0, 1, None),
            (None, b"c", "T", 1, 0, None)]
    import datetime
    t0 = datetime.datetime(2026, 3, 1)
    rows = [r[:5] + (t0 + datetime.timedelta(minutes=i),) for i, r in enumerate(rows)]
    rows[2] = rows[1]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in")
    stream = MS.once_per_record(stream_files(spark, f"{scratch}/in", MESSAGE_SCHEMA), within="1 hour")
    drain(stream.writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/ck")
    got = sorted((r.topic, r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("T", 0, 0), ("T", 0, 1), ("T", 1, 0)]


def test_subscriber_restarted_alone_resumes(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    msgs = spark.read.parquet(table_path(root, "topic_messages"))
    inbox = f"{scratch}/in"
    msgs.where(F.col("offset") < 100).coalesce(1).write.parquet(inbox)

    def run(group):
        stream = stream_files(spark, inbox, MESSAGE_SCHEMA)
        drain(MS.subscriber_query(stream, ["ORDER_EVENT", "NOTICE"], f"{scratch}/{group}/out"), f"{scratch}/{group}/ck")
        return spark.read.parquet(f"{scratch}/{group}/out").count()

    first_a, first_b = run("a"), run("b")
    assert first_a == first_b > 0
    msgs.where(F.col("offset") >= 100).coalesce(1).write.mode("append").parquet(inbox)
    later_a = run("a")
    assert later_a > first_a
    assert spark.read.parquet(f"{scratch}/b/out").count() == first_b
    assert run("b") == later_a


def test_message_feed_payloads(spark, scratch):
    import time

    from lading.sources.generated import message_feed
    feed = message_feed(spark, "tick-feed", rows_per_second=20, payload="hex")
    query = (feed.writeStream.format("memory").queryName("feed_check")
             .option("checkpointLocation", f"{scratch}/ck").trigger(processingTime="500 milliseconds").start())
    try:
        deadline = time.time() + 30
        while time.time() < deadline and spark.table("feed_check").count() < 5:
            time.sleep(0.5)
    finally:
        query.stop()
    rows = spark.table("feed_check").collect()
    assert len(rows) >= 5 and all(r.topic == "tick-feed" and r.key is None for r in rows)
    values = sorted(int(bytes(r.value).decode(), 16) for r in rows)
    assert values == list(range(len(values)))


def test_new_subscriber_reads_only_later_records(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    msgs = spark.read.parquet(table_path(root, "topic_messages")).dropDuplicates(["topic", "partition", "offset"])
    inbox = f"{scratch}/log"
    msgs.where(F.col("offset") < 150).coalesce(1).write.parquet(inbox)
    ends = MS.log_ends(spark, inbox).checkpoint()
    msgs.where(F.col("offset") >= 150).coalesce(1).write.mode("append").parquet(inbox)
    stream = MS.from_latest(stream_files(spark, inbox, MESSAGE_SCHEMA), ends)
    drain(stream.select("topic", "partition", "offset").writeStream.format("parquet")
          .option("path", f"{scratch}/out"), f"{scratch}/ck")
    got = {tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()}
    early = msgs.where(F.col("offset") < 150).groupBy("topic", "partition").agg(F.max("offset").alias("m"))
    want = {(r.topic, r.partition, r.offset) for r in msgs.join(early, ["topic", "partition"], "left")
            .where(F.col("m").isNull() | (F.col("offset") > F.col("m"))).collect()}
    assert got == want and len(got) > 0


def test_word_counts_to_a_batch_function(spark, data_dir, scratch):
    from lading.functions.codec import bytes_long, utf8_text
    root = os.path.join(data_dir, "sf0.001")
    seen = {}

    def publish(df, batch_id):
        for r in df.select(utf8_text("key").alias("w"), bytes_long("value").alias("n")).collect():
            seen[r.w] = r.n

    stream = stream_files(spark, table_path(root, "topic_messages"), MESSAGE_SCHEMA).where(F.col("topic") == "text-lines")
    drain(MS.word_count_query(stream, publish), f"{scratch}/ck")
    from lading.streaming.messages import streaming_word_count
    assert seen == {r.word: r["count"] for r in streaming_word_count(spark, root).collect()}
