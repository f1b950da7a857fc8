"""Plan properties that matter at scale: filters reach the scan, columns
are pruned, and small position tables are broadcast after their check."""

import re

from recordflow.plans import archive, histories, positions, purchases, text_lines
from tests.conftest import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_pruning_reach_the_scan(spark):
    plan = plan_of(text_lines.word_count(spark, data_dir("0.001")))
    assert "EqualTo(topic,text_lines)" in plan
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "key" not in schema and "headers" not in schema and "timestamp" not in schema


def test_counts_aggregate_before_the_shuffle(spark):
    plan = plan_of(purchases.customer_bill_totals(spark, data_dir("0.001")))
    assert "partial_count" in plan and "partial_sum" in plan


def test_sessions_sum_blocks_before_the_shuffle(spark):
    """Grouping by a session window would shuffle every purchase."""
    plan = plan_of(histories.purchase_sessions(spark, data_dir("0.001")))
    assert "partial_sum(price" in plan and "session_window" not in plan


def test_sessions_do_not_read_record_keys(spark):
    plan = plan_of(histories.purchase_sessions(spark, data_dir("0.001")))
    assert "value:binary" in plan and "key:binary" not in plan


def test_position_tables_are_broadcast(spark):
    plan = plan_of(positions.last_n_records(spark, data_dir("0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_copy_removal_shuffles_on_the_record_id(spark):
    plan = plan_of(text_lines.word_count(spark, data_dir("0.001")))
    parts = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    ids = [p for p in parts if "offset" in p]
    assert ids and all("topic" in p and "partition" in p for p in ids)


def test_ordered_scans_read_their_input_once(spark):
    """Rows and block totals come from the stored input, so the plan that joins them opens no archive file."""
    for job in (archive.late_records, archive.duplicate_delivery_audit, purchases.running_total):
        assert "FileScan" not in plan_of(job(spark, data_dir("0.001")))
