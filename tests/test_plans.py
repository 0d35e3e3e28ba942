"""Physical plans: broadcast zone joins, bounded top-k, no Python evaluation, pruned and filtered scans."""

from __future__ import annotations

import pytest

from farebox.plans import load_requests, trip_operations, trip_questions


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [trip_operations.join_pickup_zone_job, trip_operations.join_both_zones_job,
                                 trip_questions.top_pickup_zone_job, trip_questions.top_tip_dropoff_zone_job,
                                 trip_questions.monthly_zone_revenue_job])
def test_zone_joins_broadcast_the_lookup(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [trip_operations.top_k_rows_job, trip_questions.longest_trip_day_job,
                                 trip_questions.top_pickup_zone_job])
def test_top_k_is_bounded(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [trip_questions.daily_trip_summary_job, trip_questions.monthly_zone_revenue_job,
                                 
                                 load_requests.validate_load_requests_job, trip_operations.dedupe_trip_rows_job])
def test_queries_stay_in_the_jvm(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_pickup_range_and_columns_reach_the_scan(spark, sf001):
    plan = executed(trip_questions.top_pickup_zone_job(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "green_trips" in line][0]
    assert "PushedFilters" in scan and "11-18T00:00" in scan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,PULocationID:int,total_amount:double>" in scan


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = executed(trip_operations.group_sum_job(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan
