"""The analytical questions asked of the trip tables.

Each question is a function of DataFrames (parameters are arguments), plus a
``*_job(spark, data_dir)`` entry point that reads a dataset folder and asks the
question with the standard parameters.  ``*_SQL`` constants state the same
question in plain SQL over tables named like the dataset files; the tests run
them on DuckDB to check the Spark plans.

Yellow questions use each monthly file's latest delivery, typed leniently: a
cell that does not parse counts as missing rather than failing the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.measures import money_avg, money_sum, month_start, pickup_date
from farebox.functions.parse import NULL, parse_cell
from farebox.operators.days import picked_up_between, picked_up_on
from farebox.operators.deliveries import latest_delivery_rows
from farebox.operators.relational import attach_zone, filter_zone_name, winner
from farebox.schemas import DOUBLE, TIMESTAMP
from farebox.sources.dataset import read_table

# Standard parameters of the questions.
SHORT_TRIP_RANGE = ("2024-11-01", "2024-12-01")
SHORT_TRIP_BOUND = 1.0
LONG_TRIP_LIMIT = 100.0
TOP_ZONE_DAY = "2024-11-18"
TIP_PICKUP_ZONE = "Heron Flats North"
TIP_MONTH_RANGE = ("2024-11-01", "2024-12-01")


def yellow_daily_input(yellow_text: DataFrame) -> DataFrame:
    """Latest-delivery yellow lines as (pickup_datetime, total_amount), parsed leniently."""
    latest = latest_delivery_rows(yellow_text)
    return latest.select(
        parse_cell(F.col("tpep_pickup_datetime"), TIMESTAMP, "tpep_pickup_datetime", NULL).alias("pickup_datetime"),
        parse_cell(F.col("total_amount"), DOUBLE, "total_amount", NULL).alias("total_amount"),
    )


def green_daily_input(green: DataFrame) -> DataFrame:
    return green.select(F.col("lpep_pickup_datetime").alias("pickup_datetime"), "total_amount")


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Trip count and mean total per pickup date, date order, the null date last.

    `trips` has pickup_datetime and total_amount.  Every row counts as a trip;
    the mean is over non-null totals.
    """
    return (trips.groupBy(pickup_date(F.col("pickup_datetime")).alias("pickup_date"))
                 .agg(F.count(F.lit(1)).alias("trips_count"),
                      money_avg(F.col("total_amount")).alias("avg_amount"))
                 .orderBy(F.col("pickup_date").asc_nulls_last()))


def daily_trip_summary_by_color(yellow_text: DataFrame, green: DataFrame) -> DataFrame:
    """Daily trip count and mean total for yellow (latest deliveries) and green trips together."""
    both = (yellow_daily_input(yellow_text).withColumn("color", F.lit("yellow"))
            .unionByName(green_daily_input(green).withColumn("color", F.lit("green"))))
    return (both.groupBy("color", pickup_date(F.col("pickup_datetime")).alias("pickup_date"))
                .agg(F.count(F.lit(1)).alias("trips_count"),
                     money_avg(F.col("total_amount")).alias("avg_amount")))


def short_trip_count(trips: DataFrame, pickup: str, lo, hi, bound: float = SHORT_TRIP_BOUND) -> DataFrame:
    """Trips picked up in [lo, hi) whose distance is at most `bound`."""
    hits = picked_up_between(trips, pickup, lo, hi).where(F.col("trip_distance") <= F.lit(bound))
    return hits.agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_day(trips: DataFrame, pickup: str, limit: float = LONG_TRIP_LIMIT) -> DataFrame:
    """Date and distance of the longest trip strictly under `limit`; ties go to the earliest pickup."""
    under = trips.where(F.col("trip_distance") < F.lit(limit))
    top = under.orderBy(F.col("trip_distance").desc(), F.col(pickup).asc_nulls_last()).limit(1)
    return top.select(pickup_date(F.col(pickup)).alias("pickup_date"), "trip_distance")


def _pickup_zone_totals(trips: DataFrame, zones: DataFrame, pickup: str, day) -> DataFrame:
    on_that_day = picked_up_on(trips, pickup, day).select("PULocationID", "total_amount")
    named = attach_zone(on_that_day, zones, "PULocationID", attributes=("Zone",))
    return (named.groupBy(F.col("Zone").alias("zone"))
                 .agg(money_sum(F.col("total_amount")).alias("total_amount"),
                      F.count(F.lit(1)).alias("trips")))


def top_pickup_zone(trips: DataFrame, zones: DataFrame, pickup: str, day, rank_by: str = "amount") -> DataFrame:
    """The pickup zone name with the largest summed total (or most trips) on one day.

    IDs sharing a name merge; ties go to the smaller name.
    """
    measure = {"amount": "total_amount", "trips": "trips"}[rank_by]
    return winner(_pickup_zone_totals(trips, zones, pickup, day), measure, "zone") \
        .select("zone", "total_amount", "trips")


def top_tip_dropoff_zone(trips: DataFrame, zones: DataFrame, pickup: str, pickup_zone: str,
                         lo, hi, measure: str = "max") -> DataFrame:
    """Drop-off zone name with the largest tip (or summed tips) for trips from one pickup zone in [lo, hi)."""
    in_month = picked_up_between(trips, pickup, lo, hi).select("PULocationID", "DOLocationID", "tip_amount")
    from_zone = filter_zone_name(in_month, zones, pickup_zone, "PULocationID")
    named = attach_zone(from_zone, zones, "DOLocationID", attributes=("Zone",))
    agg = F.max("tip_amount") if measure == "max" else money_sum(F.col("tip_amount"))
    grouped = named.groupBy(F.col("Zone").alias("dropoff_zone")).agg(agg.alias("tip_amount"))
    return winner(grouped, "tip_amount", "dropoff_zone")


def monthly_zone_revenue(trips: DataFrame, zones: DataFrame, pickup: str) -> DataFrame:
    """Trips and summed total per pickup month and pickup borough."""
    named = attach_zone(trips.select(pickup, "PULocationID", "total_amount"), zones, "PULocationID",
                        attributes=("Borough",))
    return (named.groupBy(month_start(F.col(pickup)).alias("pickup_month"), F.col("Borough").alias("borough"))
                 .agg(F.count(F.lit(1)).alias("trips"),
                      money_sum(F.col("total_amount")).alias("total_amount")))


def approx_trip_distance_quantiles(trips: DataFrame, pickup: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile distance per pickup month (mergeable sketches)."""
    known = trips.where(F.col("trip_distance").isNotNull())
    q = F.percentile_approx("trip_distance", [0.5, 0.9], accuracy)
    return (known.groupBy(month_start(F.col(pickup)).alias("pickup_month"))
                 .agg(F.count(F.lit(1)).alias("n_trips"), q.alias("q"))
                 .select("pickup_month", "n_trips",
                         F.col("q")[0].alias("median_distance"), F.col("q")[1].alias("p90_distance")))


def approx_distinct_routes_per_day(trips: DataFrame, pickup: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct (pickup zone, drop-off zone) pairs per pickup date (HyperLogLog++).

    With a 2% relative standard error, a 5% error is 2.5 standard errors: about
    99% of dates land within 5% of the exact count.  Small counts use linear
    counting and are nearly exact.  The estimate never exceeds the day's trips.
    """
    dated = trips.where(F.col(pickup).isNotNull())
    route = F.struct("PULocationID", "DOLocationID")
    return (dated.groupBy(pickup_date(F.col(pickup)).alias("pickup_date"))
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.approx_count_distinct(route, rsd).alias("routes"))
                 .select("pickup_date", "trips", F.least("routes", "trips").alias("routes")))


# ---------------------------------------------------------------- dataset jobs

def daily_trip_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trip_summary(yellow_daily_input(read_table(spark, data_dir, "yellow_trip_text")))


def daily_trip_summary_by_color_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trip_summary_by_color(read_table(spark, data_dir, "yellow_trip_text"),
                                       read_table(spark, data_dir, "green_trips"))


def short_trip_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return short_trip_count(read_table(spark, data_dir, "green_trips"), "lpep_pickup_datetime", *SHORT_TRIP_RANGE)


def longest_trip_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_trip_day(read_table(spark, data_dir, "green_trips"), "lpep_pickup_datetime")


def top_pickup_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pickup_zone(read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "taxi_zones"),
                           "lpep_pickup_datetime", TOP_ZONE_DAY)


def top_pickup_zone_by_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pickup_zone(read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "taxi_zones"),
                           "lpep_pickup_datetime", TOP_ZONE_DAY, rank_by="trips")


def top_tip_dropoff_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tip_dropoff_zone(read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "taxi_zones"),
                                "lpep_pickup_datetime", TIP_PICKUP_ZONE, *TIP_MONTH_RANGE)


def top_tip_dropoff_zone_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tip_dropoff_zone(read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "taxi_zones"),
                                "lpep_pickup_datetime", TIP_PICKUP_ZONE, *TIP_MONTH_RANGE, measure="sum")


def monthly_zone_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_zone_revenue(read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "taxi_zones"),
                                "lpep_pickup_datetime")


def approx_trip_distance_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_trip_distance_quantiles(read_table(spark, data_dir, "green_trips"), "lpep_pickup_datetime")


def approx_distinct_routes_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_routes_per_day(read_table(spark, data_dir, "green_trips"), "lpep_pickup_datetime")


# ------------------------------------------------------- the same results in SQL

# Latest delivery of each yellow file, with pickup and total parsed leniently.
YELLOW_LATEST_DAILY_SQL = r"""
WITH latest AS (
  SELECT source_file, max(received_at) AS received_at FROM yellow_trip_text GROUP BY source_file
), yellow AS (
  SELECT t.* FROM yellow_trip_text t JOIN latest l
    ON t.source_file = l.source_file AND t.received_at = l.received_at
), yellow_daily AS (
  SELECT
    CASE WHEN regexp_full_match(tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) END AS pickup_datetime,
    CASE WHEN regexp_full_match(total_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(total_amount AS DOUBLE) END AS total_amount
  FROM yellow
)"""

DAILY_TRIP_SUMMARY_SQL = YELLOW_LATEST_DAILY_SQL + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips_count,
       CAST(sum(CAST(total_amount AS DECIMAL(24,6))) AS DOUBLE) / count(total_amount) AS avg_amount
FROM yellow_daily GROUP BY 1 ORDER BY 1 NULLS LAST
"""

DAILY_TRIP_SUMMARY_BY_COLOR_SQL = YELLOW_LATEST_DAILY_SQL + """
, both_colors AS (
  SELECT 'yellow' AS color, pickup_datetime, total_amount FROM yellow_daily
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, total_amount FROM green_trips
)
SELECT color, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips_count,
       CAST(sum(CAST(total_amount AS DECIMAL(24,6))) AS DOUBLE) / count(total_amount) AS avg_amount
FROM both_colors GROUP BY 1, 2
"""

SHORT_TRIP_COUNT_SQL = """
SELECT count(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND trip_distance <= 1
"""

LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance FROM green_trips
WHERE trip_distance < 100
ORDER BY trip_distance DESC, lpep_pickup_datetime ASC NULLS LAST LIMIT 1
"""

_PICKUP_ZONE_TOTALS_SQL = """
WITH totals AS (
  SELECT z.Zone AS zone, CAST(sum(CAST(g.total_amount AS DECIMAL(24,6))) AS DOUBLE) AS total_amount,
         count(*) AS trips
  FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID
  WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2024-11-18' AND z.Zone IS NOT NULL
  GROUP BY z.Zone
)"""

TOP_PICKUP_ZONE_SQL = _PICKUP_ZONE_TOTALS_SQL + """
SELECT zone, total_amount, trips FROM totals WHERE total_amount IS NOT NULL
ORDER BY total_amount DESC, zone ASC LIMIT 1
"""

TOP_PICKUP_ZONE_BY_TRIPS_SQL = _PICKUP_ZONE_TOTALS_SQL + """
SELECT zone, total_amount, trips FROM totals ORDER BY trips DESC, zone ASC LIMIT 1
"""

_TIP_TRIPS_SQL = """
WITH tips AS (
  SELECT d.Zone AS dropoff_zone, g.tip_amount
  FROM green_trips g
  JOIN taxi_zones d ON g.DOLocationID = d.LocationID
  WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND g.lpep_pickup_datetime < TIMESTAMP '2024-12-01'
    AND g.PULocationID IN (SELECT LocationID FROM taxi_zones WHERE Zone = 'Heron Flats North')
    AND d.Zone IS NOT NULL
)"""

TOP_TIP_DROPOFF_ZONE_SQL = _TIP_TRIPS_SQL + """
SELECT dropoff_zone, max(tip_amount) AS tip_amount FROM tips GROUP BY dropoff_zone
HAVING max(tip_amount) IS NOT NULL ORDER BY tip_amount DESC, dropoff_zone ASC LIMIT 1
"""

TOP_TIP_DROPOFF_ZONE_TOTAL_SQL = _TIP_TRIPS_SQL + """
SELECT dropoff_zone, CAST(sum(CAST(tip_amount AS DECIMAL(24,6))) AS DOUBLE) AS tip_amount FROM tips
GROUP BY dropoff_zone HAVING sum(tip_amount) IS NOT NULL
ORDER BY tip_amount DESC, dropoff_zone ASC LIMIT 1
"""

MONTHLY_ZONE_REVENUE_SQL = """
SELECT CAST(date_trunc('month', g.lpep_pickup_datetime) AS DATE) AS pickup_month, z.Borough AS borough,
       count(*) AS trips, CAST(sum(CAST(g.total_amount AS DECIMAL(24,6))) AS DOUBLE) AS total_amount
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID
GROUP BY 1, 2
"""
