"""Load jobs end to end on small delivery files made by the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from farebox.plans import loads, web_loads
from farebox.schemas import YELLOW_COLUMNS
from farebox.sinks.files import read_month_partitioned

HEADER = ",".join(YELLOW_COLUMNS)


def line(i, pickup="2024-01-05 10:00:00", passengers="1"):
    cells = ["2", pickup, "2024-01-05 10:20:00", passengers, "1.25", "1", "N", "161", "236", "1",
             "9.30", "1.00", "0.50", "1.00", "0.00", "1.00", f"{i}.00", "2.50"]
    return ",".join(cells)


def gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", newline="") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")
    return path


def test_backfill_commits_good_months_and_reports_bad_ones(spark, scratch_dir):
    # Made-up monthly files; February holds a deliberately malformed cell.
    jan = gz(f"{scratch_dir}/files/yellow_tripdata_2024-01.csv.gz",
             [line(i) for i in range(3)] + [line(9, pickup="2023-12-31 23:00:00")])
    feb = gz(f"{scratch_dir}/files/yellow_tripdata_2024-02.csv.gz", [line(1), line(2, passengers="two")])
    dataset = f"{scratch_dir}/by_month"
    for _ in range(2):
        report = loads.backfill_months(spark, [(2024, 1, jan), (2024, 2, feb)], dataset)
        assert [(r.rows, r.error) for r in report] == [(4, None), (None, "unparseable cell")]
    table = read_month_partitioned(spark, dataset)
    assert table.count() == 4
    assert {(r.source_year, r.source_month) for r in table.collect()} == {(2024, 1)}


def test_trial_sample_takes_the_first_lines_in_pieces(spark, scratch_dir):
    path = gz(f"{scratch_dir}/yellow_tripdata_2024-01.csv.gz", [line(i) for i in range(1234)])
    for _ in range(2):
        assert loads.ingest_sample(spark, path, "trial_sample") == 1000
    rows = spark.table("trial_sample").collect()
    assert sorted(r["index"] for r in rows) == list(range(1000))
    assert all(r.total_amount == r["index"] for r in rows)


def test_web_ingest_loads_final_monthly_requests_and_reports_the_rest(spark, scratch_dir):
    # Made-up files and requests; the February file holds a deliberately malformed cell.
    served = f"{scratch_dir}/served"
    gz(f"{served}/yellow_tripdata_2024-01.csv.gz", [line(i) for i in range(3)])
    gz(f"{served}/yellow_tripdata_2024-02.csv.gz", [line(1), line(2, passengers="zz")])
    at = dt.datetime(2024, 5, 1)
    rows = [
        (1, at, "monthly", "yellow", 2024, 1, None, "Yellow-Jan", None),
        (2, at + dt.timedelta(days=1), "monthly", "yellow", 2023, 1, None, "yellow_jan", None),  # cannot be reached, so the one before loads
        (7, at - dt.timedelta(days=1), "monthly", "yellow", 2024, 2, None, "jan_copy", None),
        (8, at, "monthly", "yellow", 2024, 1, None, "from_file", None),  # a file load comes later
        (3, at, "monthly", "yellow", 2024, 1, None, "jan_copy", 100),
        (4, at, "monthly", "yellow", 2024, 2, None, "feb", None),
        (5, at, "monthly", "yellow", 2024, 13, None, "bad_period", None),
        (9, at + dt.timedelta(days=1), "file", "yellow", None, None, "/x.csv", "from_file", None),
    ]
    schema = ("run_id long, requested_at timestamp_ntz, loader string, color string, year int, month int, "
              "file_path string, target_table string, chunksize long")
    requests = spark.createDataFrame(rows, schema)
    report = {r.run_id: (r.table_name, r.rows_loaded, r.error)
              for r in web_loads.ingest_from_web(spark, requests, f"file://{served}").collect()}
    assert report == {2: ("yellow_jan", None, "unreachable"), 1: ("yellow_jan", 3, None), 3: ("jan_copy", 3, None),
                      4: ("feb", None, "unparseable_cell"), 7: ("jan_copy", None, "superseded")}
    assert sorted(r["index"] for r in spark.table("yellow_jan").collect()) == [0, 1, 2]
