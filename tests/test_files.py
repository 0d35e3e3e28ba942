"""Monthly reads, Parquet outputs and the month-stamping job on files made by the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from farebox.plans import loads
from farebox.schemas import YELLOW_COLUMNS
from farebox.sinks.files import write_parquet


def month_file(folder, year, month, pickups):
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/yellow_tripdata_{year:04d}-{month:02d}.csv.gz"
    lines = [",".join(["1", p, p, "1", "1.0", "1", "N", "1", "2", "1", "5", "0", "0.5", "1", "0", "1", "7.5", "0"])
             for p in pickups]
    with gzip.open(path, "wt") as f:
        f.write("\n".join([",".join(YELLOW_COLUMNS), *lines]) + "\n")
    return path


def test_parquet_output_is_replaced_and_other_paths_kept(spark, scratch_dir):
    a, b = f"{scratch_dir}/run_1.parquet", f"{scratch_dir}/run_2.parquet"
    write_parquet(spark.range(5), a)
    write_parquet(spark.range(3), b)
    write_parquet(spark.range(2), a)
    assert spark.read.parquet(a).count() == 2 and spark.read.parquet(b).count() == 3


def test_month_stamp_job_writes_an_empty_file_for_an_empty_month(spark, scratch_dir):
    trips = spark.createDataFrame(
        [(dt.datetime(2024, 6, 3, 8), 2.9), (dt.datetime(2024, 6, 30, 23), None), (dt.datetime(2023, 6, 3, 8), 1.0)],
        "lpep_pickup_datetime timestamp_ntz, passenger_count double")
    june = loads.demo_month_job(spark, trips, "6", scratch_dir).collect()
    got = sorted(((r.day, r.no_pssngr, r.month) for r in june), key=repr)
    assert got == sorted([(3, 2, 6), (30, None, 6)], key=repr)
    empty = loads.demo_month_job(spark, trips, "7", scratch_dir)
    assert empty.count() == 0 and empty.columns == ["day", "no_pssngr", "month"]
    assert os.path.exists(f"{scratch_dir}/output_day_7.parquet")
    with pytest.raises(ValueError):
        loads.demo_month_job(spark, trips, "13", scratch_dir)
