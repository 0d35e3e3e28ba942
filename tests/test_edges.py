"""Hand-written trips that separate < from <=, sum from count and max from sum."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.plans import trip_questions as tq

TRIPS_SCHEMA = ("trip_id long, lpep_pickup_datetime timestamp_ntz, trip_distance double, PULocationID long, "
                "DOLocationID long, tip_amount double, total_amount double")


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


TRIPS = [
    (1, ts("2023-12-31 23:59:59"), 0.5, 1, 2, 99.0, 110.0),
    (2, ts("2024-01-01 00:00:00"), 1.0, 1, 2, 6.0, 16.0),
    (3, ts("2024-01-18 00:00:00"), 1.01, 1, 3, 6.0, 20.0),
    (4, ts("2024-01-18 08:00:00"), 0.0, 1, 4, 10.0, 15.0),
    (5, ts("2024-01-18 09:00:00"), None, 1, 5, None, None),
    (6, ts("2024-01-18 10:00:00"), 99.9, 2, 1, 0.0, 25.0),
    (7, ts("2024-01-18 23:59:59"), 100.0, 3, 1, 0.0, 25.0),
    (8, ts("2024-01-18 12:00:00"), 3.0, 999, 1, 0.0, 500.0),
    (9, ts("2024-01-19 00:00:00"), 99.9, 1, 999, 50.0, -5.0),
    (10, ts("2024-02-01 00:00:00"), 0.2, 1, 2, 77.0, 80.0),
    (11, None, 0.3, None, 1, 1.0, 4.0),
]
ZONES = [(1, "A", "Alpha", "x"), (2, "A", "Twin", "x"), (3, "A", "Twin", "x"), (4, "A", "King's Quay", "x"),
         (5, "A", None, "x")]


@pytest.fixture()
def trips(spark):
    return spark.createDataFrame(TRIPS, TRIPS_SCHEMA)


@pytest.fixture()
def zones(spark):
    return spark.createDataFrame(ZONES, "LocationID long, Borough string, Zone string, service_zone string")


def test_daily_summary_counts_null_totals_and_puts_null_date_last(trips):
    rows = tq.daily_trip_summary(tq.green_daily_input(trips)).collect()
    assert len(rows) == 6
    day = [r for r in rows if r.pickup_date == dt.date(2024, 1, 18)][0]
    assert day.trips_count == 6 and day.avg_amount == pytest.approx(117.0)
    assert rows[-1].pickup_date is None


def test_short_trip_range_is_half_open_and_bound_inclusive(trips):
    rows = tq.short_trip_count(trips, "lpep_pickup_datetime", "2024-01-01", "2024-02-01").collect()
    assert rows[0].trips == 2


def test_longest_trip_excludes_the_limit_and_prefers_the_earlier_tie(trips):
    row = tq.longest_trip_day(trips, "lpep_pickup_datetime").collect()[0]
    assert (row.pickup_date, row.trip_distance) == (dt.date(2024, 1, 18), 99.9)


def test_top_pickup_zone_merges_shared_names_and_drops_unmatched_ids(trips, zones):
    row = tq.top_pickup_zone(trips, zones, "lpep_pickup_datetime", "2024-01-18").collect()[0]
    assert (row.zone, row.total_amount, row.trips) == ("Twin", 50.0, 2)
    by_trips = tq.top_pickup_zone(trips, zones, "lpep_pickup_datetime", "2024-01-18", rank_by="trips").collect()[0]
    assert (by_trips.zone, by_trips.trips) == ("Alpha", 3)


def test_top_tip_dropoff_zone_max_and_sum_differ(trips, zones):
    top = tq.top_tip_dropoff_zone(trips, zones, "lpep_pickup_datetime", "Alpha", "2024-01-01", "2024-02-01").collect()
    assert (top[0].dropoff_zone, top[0].tip_amount) == ("King's Quay", 10.0)
    total = tq.top_tip_dropoff_zone(trips, zones, "lpep_pickup_datetime", "Alpha", "2024-01-01", "2024-02-01",
                                    measure="sum").collect()
    assert (total[0].dropoff_zone, total[0].tip_amount) == ("Twin", 12.0)


def test_no_qualifying_trip_gives_no_row(trips, zones):
    assert tq.top_pickup_zone(trips, zones, "lpep_pickup_datetime", "2030-01-01").count() == 0
    assert tq.longest_trip_day(trips.where("trip_distance >= 100"), "lpep_pickup_datetime").count() == 0


def test_results_do_not_depend_on_partitioning(trips, zones):
    spread = trips.repartition(7)
    a = tq.daily_trip_summary(tq.green_daily_input(trips)).collect()
    b = tq.daily_trip_summary(tq.green_daily_input(spread)).collect()
    assert a == b


def test_money_measures_leave_no_amount_out(spark):
    from pyspark.sql import functions as F

    from farebox.functions.measures import money_avg, money_sum

    df = spark.createDataFrame([(1, 10.0), (1, 20.0), (1, None), (2, None), (3, 1e18), (3, 2e18), (4, 1.0), (4, float("inf"))],
                               "k int, amount double")
    rows = {r.k: (r.total, r.mean) for r in df.groupBy("k").agg(money_sum(F.col("amount")).alias("total"),
                                                                 money_avg(F.col("amount")).alias("mean")).collect()}
    assert rows == {1: (30.0, 15.0), 2: (None, None), 3: (3e18, 1.5e18), 4: (float("inf"), float("inf"))}
