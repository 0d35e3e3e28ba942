"""Table writers, month partitions, JDBC round trips and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from farebox.sinks import files as file_sinks
from farebox.sinks import tables

SCHEMA = "VendorID int, lpep_pickup_datetime timestamp_ntz, trip_distance double, total_amount double, ehail_fee double"
ROWS = [
    (1, dt.datetime(2024, 6, 1, 8), 0.5, 10.0, None),
    (2, dt.datetime(2024, 6, 2, 9), 2.5, 20.0, None),
    (2, dt.datetime(2024, 6, 2, 9), 2.5, 20.0, None),
    (1, dt.datetime(2024, 7, 1, 0), None, None, None),
]


@pytest.fixture()
def green(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_append_aligns_by_name_and_rejects_narrowing(spark, green):
    tables.create_empty_table(spark, green, "append_target")
    tables.append_to_table(spark, green, "append_target")
    reordered = green.select(*[c for c in reversed(green.columns) if c != "ehail_fee"])
    tables.append_to_table(spark, reordered, "append_target")
    assert spark.table("append_target").count() == 8
    with pytest.raises(ValueError):
        tables.append_to_table(spark, green.withColumn("extra_col", F.lit(1)), "append_target")
    narrowing = green.withColumn("VendorID", F.lit(2.7))
    with pytest.raises(Exception, match="would narrow"):
        tables.append_to_table(spark, narrowing, "append_target")
    assert spark.table("append_target").count() == 8


def test_failed_replace_keeps_old_rows(spark, green):
    tables.replace_table(spark, green, "replace_target")
    broken = green.withColumn("total_amount", F.raise_error(F.lit("boom")).cast("double"))
    with pytest.raises(Exception):
        tables.replace_table(spark, broken, "replace_target")
    assert spark.table("replace_target").count() == 4


def test_month_overwrite_keeps_other_months(spark, green, scratch_dir):
    path = os.path.join(scratch_dir, "by_month")
    pickup = F.col("lpep_pickup_datetime")
    file_sinks.overwrite_partitions(green.withColumns({"source_year": F.year(pickup), "source_month": F.month(pickup)}),
                                    path)
    june = green.where((F.month(pickup) == 6) & (F.col("trip_distance") >= 1))
    for _ in range(2):
        file_sinks.overwrite_month(june, path, 2024, 6)
    result = file_sinks.read_month_partitioned(spark, path)
    assert result.where("source_month = 6").count() == 2
    assert result.where("source_month = 7").count() == 1


def test_create_insert_select_keeps_text_and_rejects_long_names(spark):
    zones = spark.createDataFrame([(1, "King's Quay"), (2, "NA"), (3, "Slate / Basin"), (4, "Café")],
                                  "LocationID long, Zone string")
    rows = tables.create_insert_select(spark, zones, "typed_zones").collect()
    assert sorted(tuple(r) for r in rows) == [(1, "King's Quay"), (2, "NA"), (3, "Slate / Basin"), (4, "Café")]
    too_long = zones.union(spark.createDataFrame([(5, "x" * 51)], "LocationID long, Zone string"))
    assert tables.create_insert_select(spark, too_long, "typed_zones").count() == 0
    exact = spark.createDataFrame([(6, "é" * 50)], "LocationID long, Zone string")
    assert tables.create_insert_select(spark, exact, "typed_zones").count() == 1
