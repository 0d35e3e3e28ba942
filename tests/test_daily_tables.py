"""Tables laid out by pickup date, keys of rows, and the quality report's totals."""

from __future__ import annotations

import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import normalized
from farebox.functions.hashes import row_key
from farebox.operators.days import picked_up_between, picked_up_on, replace_daily_table
from farebox.plans.trip_operations import PICKUP, filter_daily_table_job, filter_time_range_job
from farebox.session import run_database


@pytest.fixture(scope="module")
def daily(spark):
    times = ["2024-11-17 23:59:59.999999", "2024-11-18 00:00:00", "2024-11-18 23:59:59.999999", "2024-11-19 00:00:00", None, "2024-11-18 00:00:00"]
    trips = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, at string").withColumn("at", F.col("at").cast("timestamp_ntz"))
    name = f"{run_database(spark, 'days')}.trips"
    assert replace_daily_table(spark, trips, name, "at") == 6
    return trips, spark.table(name)


def folders_read(df) -> int:
    return len({os.path.dirname(f) for f in df.inputFiles()})


def test_a_day_is_read_from_its_own_folder(daily):
    trips, table = daily
    assert table.columns == ["id", "at", "pickup_date"] and table.count() == 6
    found = picked_up_on(table, "at", "2024-11-18")
    assert sorted(r.id for r in found.collect()) == [1, 2, 5]
    assert folders_read(found) == 1
    assert sorted(r.id for r in picked_up_on(trips, "at", "2024-11-18").collect()) == [1, 2, 5]


@pytest.mark.parametrize("lo, hi, ids, folders", [
    ("2024-11-18", "2024-11-19", [1, 2, 5], 1), ("2024-11-17", "2024-11-18", [0], 1), ("2024-11-18", "2024-11-20", [1, 2, 3, 5], 2),
    (datetime(2024, 11, 17, 12), datetime(2024, 11, 18, 0, 0, 1), [0, 1, 5], 2)])
def test_ranges_read_the_days_they_touch(daily, lo, hi, ids, folders):
    trips, table = daily
    found = picked_up_between(table, "at", lo, hi)
    assert sorted(r.id for r in found.collect()) == ids
    assert sorted(r.id for r in picked_up_between(trips, "at", lo, hi).collect()) == ids
    assert folders_read(found) == folders


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_a_month_of_a_daily_table_equals_the_plain_filter(spark, folder, request):
    data = request.getfixturevalue(folder)
    found, plain = filter_daily_table_job(spark, data), filter_time_range_job(spark, data)
    assert found.schema.simpleString() == plain.schema.simpleString()
    assert normalized(found.collect()) == normalized(plain.collect())
    assert re.search(r"PartitionFilters: \[[^\]]*pickup_date", found._jdf.queryExecution().executedPlan().toString()) and PICKUP in found.columns


def test_row_keys_tell_nulls_apart_and_join_equal_numbers(spark):
    rows = [(None, 1.0, "a"), (1.0, None, "a"), (0.0, 1.0, None), (-0.0, 1.0, None), (0.0, 1.0, ""), (float("nan"), 1.0, "a"), (float("nan"), 1.0, "a")]
    df = spark.createDataFrame(rows, "x double, y double, z string")
    assert df.select(row_key(df.columns)).distinct().count() == df.distinct().count() == 5
