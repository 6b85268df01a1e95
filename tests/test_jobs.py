"""Jobs whose ids or estimates are open, checked by their laws and by brute force."""

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from lading.functions.codec import hex_to_long
from lading.plans import messages, movies, retries, sales, statements, students, words
from lading.sources.tables import table_path
from lading.streaming import messages as streams


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _q(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ["topic_messages", "till_sales", "movie_titles", "enrolment_lines", "text_lines", "statement_rows"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con.execute(sql).fetchall()


def test_sales_group_ids_follow_pairs(spark, root):
    lines = sales.sales_by_store_product(spark, root).collect()
    assert len(lines) == _q(root, "SELECT count(*) FROM till_sales")[0][0]
    by_pair, by_id = {}, {}
    for r in lines:
        assert by_pair.setdefault((r.store, r.product), r.group_id) == r.group_id
        assert by_id.setdefault(r.group_id, (r.store, r.product)) == (r.store, r.product)


def test_movie_strategies_agree(spark, root):
    results = [sorted(map(tuple, movies.movies_with_year_ids(spark, root, s).collect()), key=repr)
               for s in movies.STRATEGIES]
    assert results[0] == results[1] == results[2]
    rows = results[0]
    assert len(rows) == _q(root, "SELECT count(*) FROM movie_titles")[0][0]
    years = {}
    for _, _, year, year_id in rows:
        assert (year is None) == (year_id is None)
        if year is not None:
            assert years.setdefault(year, year_id) == year_id
    assert len(set(years.values())) == len(years)


def test_incremental_load_keeps_loaded_rows(spark, root):
    paths = students._paths(spark, "incremental_check", root)
    first, rest = students.split_feed_files(spark.read.parquet(table_path(root, "enrolment_lines")))
    students.load_students(students.classify_lines(first), paths)
    before = {r.student_name: tuple(r) for r in students.read_loaded(spark, paths).collect()}
    after = students.incremental_student_load(spark, root).collect()
    names = [r.student_name for r in after]
    assert len(names) == len(set(names))
    top = max(r[0] for r in before.values())
    for r in after:
        if r.student_name in before:
            assert tuple(r) == before[r.student_name]
        else:
            assert r.student_id > top
    full = {r.student_name for r in students.normalize_and_load_students(spark, root).collect()}
    assert set(names) == full


def test_reload_equals_first_load(spark, root):
    first = {(r.student_name, r.school_name) for r in students.normalize_and_load_students(spark, root).collect()}
    again = {(r.student_name, r.school_name) for r in students.reload_students(spark, root).collect()}
    assert first == again


def test_fail_mode_loads_nothing(spark, scratch):
    # Feed lines made up for the test; the third is deliberately truncated.
    lines = spark.createDataFrame(
        [(1, "f", 1, '{"id":0,"name":"Mark","schoolId":0,"schoolName":"A"}'),
         (2, "f", 2, '{"id":0,"name":"Maria","schoolId":0,"schoolName":"B"}'),
         (3, "f", 3, '{"id":0,"name":"Bad'), (4, "f", 4, "  ")],
        "line_id bigint, source_file string, line_no int, line string")
    paths = {t: f"{scratch}/{t}" for t in ("schools", "students", "quarantine")}
    with pytest.raises(students.BadFeedError):
        students.load_students(students.classify_lines(lines), paths, on_bad="fail")
    assert not os.path.exists(paths["students"])
    students.load_students(students.classify_lines(lines), paths, on_bad="quarantine")
    got = sorted((r.student_name, r.school_name) for r in students.read_loaded(spark, paths).collect())
    assert got == [("Maria", "B"), ("Mark", "A")]
    assert [r.status for r in spark.read.parquet(paths["quarantine"]).collect()] == ["malformed"]


def _feed(spark, *students, first=1):
    # Names and schools are made up for the test.
    rows = [(i, "feed", i, json.dumps({"name": n, "schoolName": s})) for i, (n, s) in enumerate(students, first)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no int, line string")


def test_student_names_are_exact_text_and_the_first_line_wins(spark, scratch):
    paths = {t: f"{scratch}/{t}" for t in ("schools", "students", "quarantine")}
    feed = _feed(spark, ("Ines Prado", "North"), ("ines prado", "North"), ("Ines Prado ", "Lake"), ("Ines Prado", "Harbour"))
    want = [("Ines Prado", "North"), ("Ines Prado ", "Lake"), ("ines prado", "North")]
    for _ in range(2):
        students.load_students(students.classify_lines(feed.orderBy(F.desc("line_id"))), paths)
        assert sorted((r.student_name, r.school_name) for r in students.read_loaded(spark, paths).collect()) == want
    # Only the dropped fourth line names the harbour school.
    assert sorted(r.school_name for r in spark.read.parquet(paths["schools"]).collect()) == ["Lake", "North"]


def test_student_results_stay_readable_after_another_job(spark, root):
    held = students.normalize_and_load_students(spark, root)
    n = held.count()
    students.school_rosters(spark, root).count()
    assert held.count() == n


def test_lines_with_anything_after_the_object_are_malformed(spark):
    # Deliberately broken lines, made up for the test.
    lines = {'{"name":"x","schoolName":"A"}] }': "malformed", '{"name":"x","schoolName":"A"}, {}': "malformed",
             '{"name":"x","schoolName":"A"} ': "ok", '{"name":"x","schoolName":"A"},"y"]': "malformed", "\u00a0\u3000": "blank"}
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    assert {r.line_id: r.status for r in students.classify_lines(rows).collect()} == dict(enumerate(lines.values()))


def _log(spark, folder, rows):
    """A message log made up for the test: (topic, partition, offset, time) rows."""
    made = spark.createDataFrame([(b"k", b"v", t, p, o, at) for t, p, o, at in rows],
                                 "key binary, value binary, topic string, partition int, offset bigint, at string")
    made.withColumn("timestamp", F.to_timestamp("at")).drop("at").write.parquet(f"{folder}/topic_messages.parquet")


def test_latest_start_follows_the_logs_own_time_range(spark, scratch):
    _log(spark, scratch, [("t", 0, i, f"2031-07-{i + 1:02d} 00:00:00") for i in range(10)])
    assert sorted(r.offset for r in messages.start_from_latest(spark, scratch).collect()) == [5, 6, 7, 8, 9]


def test_streams_without_matching_records_return_no_rows(spark, scratch):
    made = spark.createDataFrame([(None, b"v", "t", 0, 0)], "key binary, value binary, topic string, partition int, offset bigint")
    made.withColumn("timestamp", F.current_timestamp()).write.parquet(f"{scratch}/topic_messages.parquet")
    spark.createDataFrame([("g", "silent")], "group_id string, topic string").write.parquet(f"{scratch}/group_offsets.parquet")
    assert streams.running_key_counts(spark, scratch).count() == 0
    assert streams.streaming_word_count(spark, scratch).count() == 0
    assert [tuple(r) for r in streams.fan_out_subscribers(spark, scratch).collect()] == [("g", "silent", 0, 0)]


def test_sale_group_ids_and_pairs_match_one_to_one(spark, root):
    lines = sales.sales_by_store_product(spark, root).select("store", "product", "group_id").distinct()
    assert lines.count() == lines.select("group_id").distinct().count() == lines.select("store", "product").distinct().count()


def test_hexadecimal_text_has_no_line_end(spark):
    row = spark.createDataFrame([("ff", "ff\n")], "a string, b string").select(hex_to_long("a"), hex_to_long("b")).first()
    assert tuple(row) == (255, None)


def test_approx_distinct_keys_within_bound(spark, root):
    exact = dict(_q(root, """SELECT topic, count(DISTINCT key) FROM topic_messages GROUP BY topic"""))
    for r in messages.approx_distinct_keys_per_topic(spark, root).collect():
        n = exact[r.topic]
        assert (r.est_keys == 0) if n == 0 else abs(r.est_keys - n) <= 0.05 * n


def test_value_size_quantiles_within_rank_bound(spark, root):
    sizes = {}
    for t, n in _q(root, """SELECT topic, octet_length(value) FROM (SELECT DISTINCT ON (topic, "partition", "offset")
                            * FROM topic_messages) WHERE value IS NOT NULL"""):
        sizes.setdefault(t, []).append(n)
    for r in messages.approx_value_size_quantiles(spark, root).collect():
        s = sorted(sizes[r.topic])
        n = len(s)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_words_are_the_most_frequent(spark, root):
    exact = {r.word: r["count"] for r in words.word_count_by_word(spark, root).collect()}
    top = words.approx_top_words(spark, root, k=20).collect()
    kth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert len(top) == min(20, len(exact))
    assert all(r.est_count == exact[r.word] for r in top)
    assert {w for w, c in exact.items() if c > kth * 1.01} <= {r.word for r in top}


def test_changelog_counts_run_one_to_n(spark, root):
    rows = words.word_count_changelog(spark, root).collect()
    per = {}
    for r in rows:
        per.setdefault(r.word, []).append(r)
    totals = {r.word: r["count"] for r in words.count_words(
        words.text_records(spark, root).withColumnRenamed("text", "value"), words.tokens_by_word).collect()}
    for w, rs in per.items():
        assert sorted(r.running_count for r in rs) == list(range(1, totals[w] + 1))
        for p in {r.partition for r in rs}:
            mine = sorted((r for r in rs if r.partition == p), key=lambda r: (r.offset, r.position))
            assert [r.running_count for r in mine] == sorted(r.running_count for r in mine)


def test_decode_messages_brute_force(spark, root):
    got = messages.decode_messages(spark, root).collect()
    raw = spark.read.parquet(table_path(root, "topic_messages")).collect()
    assert len(got) == len(raw)
    want = sorted(((r.topic, r.partition, r.offset,
                    None if r.key is None else bytes(r.key).decode("utf-8", "replace"),
                    None if r.value is None else bytes(r.value).decode("utf-8", "replace")) for r in raw), key=repr)
    assert sorted(((r.topic, r.partition, r.offset, r.key_text, r.value_text) for r in got), key=repr) == want
    for r in got:
        if r.topic == messages.TICK_TOPIC and r.value_text is not None:
            try:
                v = int(r.value_text, 16)
                ok = v < 2 ** 63 and all(c in "0123456789abcdefABCDEF" for c in r.value_text)
            except ValueError:
                ok = False
            assert r.tick_value == (v if ok else None)
        elif r.topic != messages.TICK_TOPIC:
            assert r.tick_value is None


def test_process_with_retry_outcomes(spark, root):
    waits = []
    res = retries.process_with_retry(spark, root, wait=waits.append).collect()
    assert waits and max(waits) <= 9  # the longest policy delay, once for each further try
    assert len(res) == len(retries.apply_topic_policy(spark, root).collect())
    pol = {r.topic: r for r in spark.read.parquet(table_path(root, "topic_policies")).collect()}
    for r in res:
        p = pol[r.topic]
        assert r.ok == (r.attempts == 1 and not r.errors)
        if not r.ok:
            assert r.attempts == p.max_tries == len(r.errors)
            assert r.recovery is not None


def test_handler_retries_after_the_delay_with_one_resource_per_partition(spark, scratch):
    # Records and policies made up for the test: one works at once, one on its second try, one never.
    from lading.operators.handlers import exhausted_records, process_with_retry
    rows = [("t", 0, o, b"k", name, 3, 500 + o, "retry_topic", None) for o, name in enumerate([b"good", b"late", b"bad"])]
    consumed = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary, "
                                     "max_tries int, delay_ms bigint, on_exhausted string, dead_letter_suffix string")

    def open_folder():
        import tempfile
        return tempfile.mkdtemp(prefix="opened-", dir=scratch)

    def handler(record, folder):
        assert os.path.isdir(folder)
        seen = f"{scratch}/seen-{record.offset}"
        if record.value == b"bad" or record.value == b"late" and not os.path.exists(seen):
            open(seen, "w").close()
            raise ValueError("not yet")

    waits = []
    got = process_with_retry(consumed.coalesce(1), handler, scratch + "/tries", open_folder, waits.append)
    got = {r.offset: (r.ok, r.attempts, r.errors, r.recovery) for r in got.collect()}
    error = "ValueError: not yet"
    assert got == {0: (True, 1, [], None), 1: (True, 2, [error], None), 2: (False, 3, [error] * 3, "t_RETRY")}
    assert waits == [0.502, 0.502]
    assert len([f for f in os.listdir(scratch) if f.startswith("opened-")]) == 3
    (sent,) = exhausted_records(spark, scratch + "/tries").collect()
    assert (sent.offset, sent.key, sent.value, sent.recovery) == (2, b"k", b"bad", "t_RETRY")


def test_retry_pipeline_consumes_the_retry_topics(spark, root):
    def reject_tenth(record):
        if record.offset % 10 == 0:
            raise ValueError("every tenth record")

    rows = retries.retry_pipeline(spark, root, reject_tenth, wait=lambda seconds: None).collect()
    policies = {r.topic: r for r in spark.read.parquet(table_path(root, "topic_policies")).collect()}
    sent = {(r.recovery, r.partition, r.offset) for r in rows
            if r.hop == 0 and r.recovery in policies and policies[r.topic].on_exhausted == "retry_topic"}
    again = [r for r in rows if r.hop == 1]
    assert sent and {(r.topic, r.partition, r.offset) for r in again} == sent
    assert all(r.attempts == policies[r.topic].max_tries and r.recovery.endswith("_DLQ") for r in again)
    assert max(r.hop for r in rows) == 1


def test_for_each_notify_reaches_every_row(spark, root):
    seen = spark.sparkContext.accumulator(0)

    def action(rows):
        seen.add(sum(1 for _ in rows))

    sizes = statements.for_each_notify(spark, root, action)
    total = spark.read.parquet(table_path(root, "statement_rows")).count()
    assert seen.value == total
    assert sizes.agg(F.sum("rows")).first()[0] == total


def test_start_from_latest_reads_only_later_offsets(spark, root):
    got = {(r.topic, r.partition, r.offset) for r in messages.start_from_latest(spark, root, "2026-03-16 00:00:00").collect()}
    want = set(_q(root, """
        WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
        s AS (SELECT topic, "partition", max("offset") + 1 AS e FROM r
              WHERE "timestamp" <= TIMESTAMPTZ '2026-03-16 00:00:00+00' GROUP BY ALL)
        SELECT r.topic, r."partition", r."offset" FROM r LEFT JOIN s USING (topic, "partition")
        WHERE s.e IS NULL OR r."offset" >= s.e"""))
    assert got == want


def test_retry_chains(spark, root):
    got = {r.topic: (list(r.path), r.hops, r.final_topic) for r in retries.retry_chain_destinations(spark, root).collect()}
    assert got["ORDER_EVENT"] == (["ORDER_EVENT", "ORDER_EVENT_RETRY", "ORDER_EVENT_DLQ"], 2, "ORDER_EVENT_DLQ")
    assert got["audit_Retry_2"] == (["audit_Retry_2", "audit_DLQ"], 1, "audit_DLQ")


def test_handler_failure_audit_once_per_failed_try(spark, root):
    at_once = {"wait": lambda seconds: None}
    first = retries.handler_failure_audit(spark, root, **at_once).collect()
    again = retries.handler_failure_audit(spark, root, **at_once).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    results = retries.process_with_retry(spark, root, **at_once).collect()
    assert len(first) == sum(len(r.errors) for r in results)


def test_reruns_add_no_duplicates(spark, root):
    for job, ids in ((retries.retry_routing, ["source_topic", "partition", "offset"]),
                     (retries.dead_letter_routing, ["source_topic", "partition", "offset"]),
                     (retries.failure_log, ["attempt_id"])):
        first = job(spark, root).count()
        again = job(spark, root)
        assert again.count() == first == again.dropDuplicates(ids).count()


def test_statement_export_keeps_nulls_and_replaces_folder(spark, root):
    from lading.session import job_dir
    statements.customer_statements(spark, root)
    docs = statements.customer_statements(spark, root)
    path = job_dir(spark, "customer_statements", root) + "/documents"
    text = [r.value for r in spark.read.text(path).collect()]
    assert len(text) == docs.count()
    assert any('"description":null' in t for t in text)


def test_word_count_files_replaces_output(spark, root):
    first = sorted(r.line for r in words.word_count_files(spark, root).collect())
    again = sorted(r.line for r in words.word_count_files(spark, root).collect())
    assert first == again and len(first) == words.word_count_by_space(spark, root).count()


def test_command_line_runner_writes_a_job_result(spark, root, scratch):
    from lading.__main__ import main
    main(["lading.plans.words:word_count_by_word", root, "--out", scratch + "/counts"])
    assert spark.read.parquet(scratch + "/counts").count() == words.word_count_by_word(spark, root).count()


def test_repeated_json_keys_keep_the_last_value(spark):
    # Feed lines made up for the test.
    lines = spark.createDataFrame(
        [(1, '{"name":"first","name":"last","schoolName":"A"}'), (2, '{"name":"x","schoolName":"A","schoolName":5}')],
        "line_id bigint, line string")
    got = {r.line_id: (r.status, r.name, r.school_name) for r in students.classify_lines(lines).collect()}
    assert got == {1: ("ok", "last", "A"), 2: ("no_school", "x", None)}
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") == "false"
    kept = students.survivors(students.classify_lines(lines).where("line_id > 0")).collect()
    assert [(r.name, r.school_name) for r in kept] == [("last", "A")]


def test_replay_from_listed_offsets(spark, root):
    starts = {("ORDER_EVENT", 1): 10, ("NOTICE", 0): 10 ** 9, ("PALETTE", 2): -5}
    got = {(r.topic, r.partition, r.offset) for r in messages.replay_from_offset(spark, root, starts).collect()}
    want = set(_q(root, """SELECT DISTINCT topic, "partition", "offset" FROM topic_messages
                           WHERE (topic = 'ORDER_EVENT' AND "partition" = 1 AND "offset" >= 10)
                              OR (topic = 'PALETTE' AND "partition" = 2)"""))
    assert got == want
