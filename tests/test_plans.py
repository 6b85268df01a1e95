"""Physical plans: filters reach the scan, no cartesian products, no single-task steps."""

import os

import pytest

from lading.operators.messages import MESSAGE_SCHEMA
from lading.plans import messages, retries, sales, statements, users, words

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", [
    statements.statement_totals_per_customer, sales.sales_totals_by_store_product, sales.sale_groups_nested,
    users.missing_user_keys_listed, users.replica_orphans, users.replica_name_drift, users.account_row_subtract,
    words.word_count_by_word, words.word_count_by_space, messages.messages_by_key, messages.consumer_lag,
    messages.key_partition_violations, messages.replay_from_offset, messages.resume_after_restart,
    retries.message_outcomes, retries.apply_topic_policy, retries.retry_delay_violations,
    retries.retry_outcome_summary,
], ids=lambda f: f.__name__)
def test_no_cartesian_or_single_partition(spark, root, job):
    plan = _plan(job(spark, root))
    assert not any(b in plan for b in BANNED), plan


def test_age_filter_reaches_the_scan(spark, root):
    from lading.operators.relational import exclude_keys
    from lading.sources.tables import read_table
    left = users.adults(read_table(spark, root, "user_accounts", ["idt_user", "num_age"]), 10)
    plan = _plan(exclude_keys(left, "idt_user", [1, 2]))
    assert "GreaterThan(num_age,10)" in plan


def test_scans_read_only_needed_columns(spark, root):
    plan = _plan(words.word_count_by_word(spark, root))
    assert "ReadSchema: struct<value:string>" in plan
    plan = _plan(retries.message_outcomes(spark, root))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


def test_policy_table_is_broadcast_not_the_log(spark, root):
    plan = _plan(retries.apply_topic_policy(spark, root))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_attempt_log_is_shuffled_once(spark, root):
    from lading.operators.retry import attempt_summary
    from lading.sources.tables import read_table
    plan = _plan(attempt_summary(read_table(spark, root, "handler_attempts")))
    assert plan.count("Exchange") == 1, plan


def test_archive_layout_moves_the_log_once(spark, root):
    from lading.operators.messages import archive_layout
    from lading.sources.tables import read_table
    plan = _plan(archive_layout(read_table(spark, root, "topic_messages")))
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning" in plan, plan


@pytest.mark.parametrize("job", [messages.replay_from_offset, messages.start_from_latest], ids=lambda f: f.__name__)
def test_the_log_is_filtered_before_it_moves(spark, root, job):
    plan = _plan(job(spark, root))
    moved = plan.index("Exchange hashpartitioning(topic")
    assert plan.index("BroadcastHashJoin") > moved, plan


def test_sale_lines_get_group_ids_without_a_shuffle(spark, root):
    from lading.sources.tables import read_table
    plan = _plan(sales.attach_group_ids(read_table(spark, root, "till_sales")))
    assert "Exchange" not in plan, plan


def test_numbered_rows_are_joined_to_a_broadcast_slice_list(spark):
    from lading.operators.numbering import number_rows
    plan = _plan(number_rows(spark.range(0, 500), ["id"], name="n"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan and "Window" not in plan, plan


def test_changelog_moves_word_occurrences_once_to_number_them(spark, scratch, monkeypatch):
    texts = {(0, 0): b"b a b", (0, 1): None, (0, 2): b" ", (1, 0): b"a, B"}
    rows = [(None, text, "text-lines", *place, None) for place, text in texts.items()] + [(b"k", b"a", "other", 0, 3, None)]
    spark.createDataFrame(rows + rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/topic_messages.parquet")
    frame, plans = type(spark.range(0)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: plans.append(_plan(df)) or checkpoint(df))
    got = [tuple(r) for r in words.word_count_changelog(spark, scratch).collect()]
    assert sorted(got) == [(0, 0, 0, "b", 1), (0, 0, 1, "a", 1), (0, 0, 2, "b", 2), (1, 0, 0, "a", 2), (1, 0, 1, "b", 3)]
    # One exchange removes copies of records, one sorts the occurrences.
    assert plans[0].count("Exchange ") == 2, plans[0]
