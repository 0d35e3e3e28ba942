"""Queries without a fixed SQL answer, checked against brute force or their stated laws."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from farebox import session
from farebox.operators.relational import sort_rows
from farebox.plans import load_requests, trip_questions
from farebox.schemas import YELLOW_COLUMNS
from farebox.sources.dataset import read_table


def test_distance_quantiles_meet_the_rank_bounds(spark, sf001):
    got = trip_questions.approx_trip_distance_quantiles_job(spark, sf001).collect()
    rows = read_table(spark, sf001, "green_trips").select("lpep_pickup_datetime", "trip_distance").collect()
    by_month = defaultdict(list)
    for r in rows:
        if r.trip_distance is not None and r.lpep_pickup_datetime is not None:
            by_month[r.lpep_pickup_datetime.date().replace(day=1)].append(r.trip_distance)
    assert {g.pickup_month for g in got} == set(by_month)
    for g in got:
        values = by_month[g.pickup_month]
        n = len(values)
        assert g.n_trips == n
        for q, v in ((0.5, g.median_distance), (0.9, g.p90_distance)):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_distinct_routes_are_close_and_never_exceed_trips(spark, sf001):
    got = trip_questions.approx_distinct_routes_per_day_job(spark, sf001).collect()
    rows = read_table(spark, sf001, "green_trips").select("lpep_pickup_datetime", "PULocationID",
                                                          "DOLocationID").collect()
    routes, trips = defaultdict(set), Counter()
    for r in rows:
        if r.lpep_pickup_datetime is not None:
            day = r.lpep_pickup_datetime.date()
            routes[day].add((r.PULocationID, r.DOLocationID))
            trips[day] += 1
    assert {g.pickup_date for g in got} == set(trips)
    close = 0
    for g in got:
        exact = len(routes[g.pickup_date])
        assert g.trips == trips[g.pickup_date] and g.routes <= g.trips
        close += abs(g.routes - exact) <= 0.05 * exact
    assert close >= 0.95 * len(got)


def _lines(spark, rows):
    schema = ", ".join(["source_file string", "received_at timestamp_ntz"] + [f"{c} string" for c in YELLOW_COLUMNS])
    return spark.createDataFrame(rows, schema)


def _line(source, received, vendor, tip, total):
    cells = [vendor, "2024-03-02 10:00:00", "2024-03-02 10:10:00", "1", "1.10", "1", "N", "161", "236", "1",
             "8.00", "0.00", "0.50", tip, "0.00", "1.00", total, "2.50"]
    return (source, received, *cells)


def test_request_checks_in_order(spark):
    rows = [
        (1, "file", "yellow", None, None, "/a/x.CSV", "t", 0),        # csv: chunk size used and bad
        (2, "file", "green", None, None, "/a/x.parquet", "t", -5),    # parquet ignores chunk size
        (3, "file", "yellow", None, None, "/a/x.csv.gz", "t", None),  # last suffix .gz
        (4, "file", "yellow", None, None, None, "t", None),
        (5, "monthly", "yellow", 2024, 13, None, "t", 0),             # period checked before chunks
        (6, "monthly", "yellow", 2024, 1, None, "t", None),
        (7, "file", "yellow", None, None, "/a.b/noext", "t", 10),
    ]
    schema = ("run_id long, loader string, color string, year int, month int, file_path string, "
              "target_table string, chunksize long")
    requests = spark.createDataFrame(rows, schema).withColumn("requested_at", F.current_timestamp())
    got = {r.run_id: (r.accepted, r.reason, r.effective_chunksize)
           for r in load_requests.validate_load_requests(requests).collect()}
    assert got == {1: (False, "bad_chunksize", None), 2: (True, None, -5), 3: (False, "unsupported_format", None),
                   4: (False, "unsupported_format", None), 5: (False, "bad_period", None),
                   6: (True, None, 100000), 7: (False, "unsupported_format", None)}


def test_auto_format_reports_missing_and_unsupported(spark, scratch_dir):
    import os
    os.makedirs(os.path.join(scratch_dir, "landing"))
    spark.range(3).write.parquet(os.path.join(scratch_dir, "landing", "ok.parquet"))
    with open(os.path.join(scratch_dir, "landing", "ok.csv"), "w") as f:
        f.write("a\n1\n")
    rows = [(1, "file", "/landing/ok.csv"), (2, "file", "/landing/gone.parquet"), (3, "file", "/landing/x.json"),
            (4, "monthly", None)]
    requests = spark.createDataFrame(rows, "run_id long, loader string, file_path string")
    got = {r.run_id: (r.format, r.error) for r in load_requests.scan_auto_format(requests, scratch_dir).collect()}
    assert got == {1: ("csv", None), 2: ("parquet", "missing_file"), 3: (None, "unsupported_format")}


def test_sort_splits_a_value_shared_by_many_rows(spark):
    df = spark.range(90000).select(
        F.when(F.col("id") % 3 == 0, F.lit(5.0)).otherwise(F.col("id").cast("double")).alias("total_amount"))
    out = sort_rows(df.repartition(8), "total_amount")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 30000
    values = [r.total_amount for r in out.collect()]
    assert values == sorted(values)


def test_daily_summary_ignores_the_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(trip_questions.daily_trip_summary_job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
