"""Physical-plan properties: filters reach the scan, no nested-loop joins,
no row-at-a-time Python in the hot queries."""

from __future__ import annotations

import pytest
from applause.plans import fanout as FO
from applause.plans import reactions as R
from applause.plans import topic as TP


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_offset_filter_reaches_the_scan(spark, sf001):
    plan = _plan(R.summary_from_offsets(spark, sf001))
    assert "PushedFilters: [IsNotNull(offset), GreaterThanOrEqual(offset,1000)]" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    from applause.plans.common import counted_records

    plan = _plan(counted_records(spark, sf001, ["emoji_type", "event_time"]))
    assert "ReadSchema: struct<partition:int,offset:bigint,value:binary>" in plan


@pytest.mark.parametrize(
    "fn",
    [R.reaction_summary_backfill, R.unique_reactors_per_minute, TP.late_record_audit, FO.deliveries, FO.feed_rows, FO.delivery_counts],
)
def test_no_python_udf_or_nested_loop(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_json_parsed_once_per_record(spark, sf001):
    from applause.plans.common import counted_records

    plan = _plan(counted_records(spark, sf001, ["emoji_type", "event_time"]))
    assert plan.count("from_json(") == 1


def test_records_are_not_gathered_to_meet_subscriptions(spark, sf001):
    # The left side of the join holds the records.
    assert "BuildLeft" not in _plan(FO.deliveries(spark, sf001))


def _below_lowest_exchange(df) -> str:
    return _plan(df).rsplit("Exchange hashpartitioning", 1)[1]


def test_records_are_shuffled_before_copies_are_sought(spark, sf001):
    assert "Aggregate" not in _below_lowest_exchange(R.typed_reactions(spark, sf001))


def test_records_are_dealt_out_before_they_are_decoded(spark, sf001):
    plan = _plan(TP.future_event_records(spark, sf001))
    assert "Generate" not in plan.rsplit("REPARTITION_BY_COL", 1)[1]
    assert plan.count("Exchange hashpartitioning") == 1


def test_time_texts_are_not_shuffled_to_count_their_shapes(spark, sf001):
    assert "Aggregate" not in _below_lowest_exchange(TP.timestamp_shape_census(spark, sf001))


def test_payloads_that_come_once_are_not_ordered_to_find_resends(spark, sf001):
    assert "Window" not in _plan(TP._without_resends(spark, sf001))


def test_clock_skew_decodes_records_once(spark, sf001):
    assert "reaction_topic" not in _plan(TP.producer_clock_skew(spark, sf001))


def test_delivery_counts_decode_records_once(spark, sf001):
    assert "reaction_topic" not in _plan(FO.delivery_counts(spark, sf001))


def test_feed_lines_are_numbered_without_a_shuffle(spark, sf001):
    plan = _plan(FO.feed_rows(spark, sf001))
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan
