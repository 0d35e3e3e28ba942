"""Everyday operations on typed trip tables, as dataset entry points.

Each ``*_job(spark, data_dir)`` applies one operator from
``farebox.operators.relational`` (or a plain projection or filter) to the green
trips of a dataset folder with fixed, documented parameters.  ``*_SQL``
constants give the same result in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.measures import money_sum, pickup_date
from farebox.operators import relational as rel
from farebox.operators.days import PICKUP_DAY, picked_up_between, picked_up_on, replace_daily_table
from farebox.sources.dataset import read_table
from farebox.session import broadcast_if_small, run_database
from farebox.sources.inline import payment_types

PICKUP = "lpep_pickup_datetime"

# Standard parameters of the operations.
TIME_RANGE = ("2024-11-01", "2024-12-01")
DISTANCE_BOUND = 1.0
FILTER_DAY = "2024-11-18"
FILTER_ZONE = "Island Commons"
PREVIEW_ROWS = 10
TOP_K = 5
RUN_MONTH = 11


def _green(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_trips")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def scan_parquet_job(spark, data_dir):
    """Green trips with the embedded schema unchanged."""
    return _green(spark, data_dir)


def count_rows_job(spark, data_dir):
    return rel.count_rows(_green(spark, data_dir), "trips")


def group_count_job(spark, data_dir):
    return rel.group_count(_green(spark, data_dir), pickup_date(F.col(PICKUP)).alias("pickup_date"), "trips")


def group_avg_job(spark, data_dir):
    return rel.group_avg(_green(spark, data_dir), pickup_date(F.col(PICKUP)).alias("pickup_date"), "total_amount")


def group_sum_job(spark, data_dir):
    return rel.group_sum(_green(spark, data_dir), F.col("PULocationID"), "total_amount")


def group_max_job(spark, data_dir):
    return rel.group_max(_green(spark, data_dir), F.col("PULocationID"), "tip_amount", "max_tip")


def table_profile_job(spark, data_dir):
    return rel.table_profile(_green(spark, data_dir))


def sort_rows_job(spark, data_dir):
    return rel.sort_rows(_green(spark, data_dir), "total_amount")


def limit_rows_job(spark, data_dir):
    return rel.limit_rows(_green(spark, data_dir), PREVIEW_ROWS)


def top_k_rows_job(spark, data_dir):
    return rel.top_k_rows(_green(spark, data_dir), "tip_amount", TOP_K, [F.col(PICKUP).asc_nulls_last()])


def top_k_groups_job(spark, data_dir):
    return rel.top_k_groups(_green(spark, data_dir), "PULocationID", money_sum(F.col("total_amount")),
                            "total_amount", TOP_K)


def dedupe_trip_rows_job(spark, data_dir):
    return rel.dedupe_rows(_green(spark, data_dir))


def project_columns_job(spark, data_dir):
    return _green(spark, data_dir).select(
        F.col(PICKUP).alias("pickup_datetime"), pickup_date(F.col(PICKUP)).alias("pickup_date"),
        "trip_distance", "total_amount")


def add_constant_column_job(spark, data_dir, month: int = RUN_MONTH):
    return _green(spark, data_dir).withColumn("month", F.lit(month).cast("long"))


def timestamp_to_date_job(spark, data_dir):
    return _green(spark, data_dir).select(
        F.col(PICKUP).alias("pickup_datetime"), pickup_date(F.col(PICKUP)).alias("pickup_date"))


def filter_time_range_job(spark, data_dir):
    return picked_up_between(_green(spark, data_dir), PICKUP, *TIME_RANGE)


def filter_threshold_job(spark, data_dir, bound: float = DISTANCE_BOUND, inclusive: bool = True):
    distance = F.col("trip_distance")
    return _green(spark, data_dir).where(distance <= bound if inclusive else distance < bound)


def filter_day_job(spark, data_dir):
    return picked_up_on(_green(spark, data_dir), PICKUP, FILTER_DAY)


def filter_daily_table_job(spark, data_dir):
    """Lay all green trips out by pickup date, then read one month of them from its own folders."""
    table = f"{run_database(spark, 'daily')}.green_trips"
    replace_daily_table(spark, _green(spark, data_dir), table, PICKUP)
    return picked_up_between(spark.table(table), PICKUP, *TIME_RANGE).drop(PICKUP_DAY)


def filter_zone_name_job(spark, data_dir):
    return rel.filter_zone_name(_green(spark, data_dir), _zones(spark, data_dir), FILTER_ZONE)


def join_pickup_zone_job(spark, data_dir):
    return rel.attach_zone(_green(spark, data_dir), _zones(spark, data_dir), "PULocationID")


def join_both_zones_job(spark, data_dir):
    return rel.attach_both_zones(_green(spark, data_dir), _zones(spark, data_dir))


def payment_type_counts(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips per row of a payment-type lookup, plus one row for every other or missing code.

    Trips are first counted per code (a partial aggregate), so only the small
    count table meets the lookup.
    """
    known = lookup.select(F.col("payment_type").alias("code"))
    counts = trips.groupBy(F.col("payment_type").alias("code")).agg(F.count(F.lit(1)).alias("trips"))
    matched = counts.join(broadcast_if_small(known), "code", "left_semi")
    other = (counts.join(broadcast_if_small(known), "code", "left_anti")
                   .agg(F.coalesce(F.sum("trips"), F.lit(0)).cast("long").alias("trips"))
                   .select(F.lit(None).cast("long").alias("payment_type"),
                           F.lit(None).cast("string").alias("label"), "trips"))
    listed = (lookup.join(matched, lookup["payment_type"] == matched["code"], "left")
                    .select(lookup["payment_type"], lookup["label"],
                            F.coalesce(matched["trips"], F.lit(0)).cast("long").alias("trips")))
    return listed.unionByName(other)


def scan_inline_job(spark, data_dir):
    return payment_type_counts(_green(spark, data_dir), payment_types(spark))


def shared_zone_names(zones: DataFrame) -> DataFrame:
    """Zone names carried by more than one zone ID, names compared exactly."""
    return (zones.groupBy(F.col("Zone").alias("zone"))
                 .agg(F.count_distinct("LocationID").alias("ids"),
                      F.min("LocationID").alias("min_id"), F.max("LocationID").alias("max_id"))
                 .where(F.col("ids") > 1))


def unmatched_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per role and zone ID absent from the lookup, the trips that carry it.

    Trips are counted per ID first; only the small per-ID counts meet the lookup.
    """
    ids = broadcast_if_small(zones.select(F.col("LocationID").alias("zone_key")))
    parts = []
    for role, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        counts = trips.groupBy(F.col(column).alias("zone_id")).agg(F.count(F.lit(1)).alias("trips"))
        missing = counts.join(ids, counts["zone_id"] == ids["zone_key"], "left_anti")
        parts.append(missing.select(F.lit(role).alias("role"), F.col("zone_id").cast("int"), "trips"))
    return parts[0].unionByName(parts[1])


def shared_zone_names_job(spark, data_dir):
    return shared_zone_names(_zones(spark, data_dir))


def unmatched_zone_trips_job(spark, data_dir):
    return unmatched_zone_trips(_green(spark, data_dir), _zones(spark, data_dir))


# ------------------------------------------------------- the same results in SQL

_GREEN_COLUMNS_SQL = ("VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, "
                      "PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, "
                      "tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, "
                      "trip_type, congestion_surcharge, cbd_congestion_fee")

SCAN_PARQUET_SQL = f"SELECT {_GREEN_COLUMNS_SQL} FROM green_trips"
COUNT_ROWS_SQL = "SELECT count(*) AS trips FROM green_trips"
GROUP_COUNT_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM green_trips GROUP BY 1
"""
GROUP_AVG_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(sum(CAST(total_amount AS DECIMAL(24,6))) AS DOUBLE) / count(total_amount) AS avg_amount
FROM green_trips GROUP BY 1
"""
GROUP_SUM_SQL = """
SELECT PULocationID, CAST(sum(CAST(total_amount AS DECIMAL(24,6))) AS DOUBLE) AS total_amount, count(*) AS trips
FROM green_trips GROUP BY 1
"""
GROUP_MAX_SQL = "SELECT PULocationID, max(tip_amount) AS max_tip FROM green_trips GROUP BY 1"
SORT_ROWS_SQL = f"SELECT {_GREEN_COLUMNS_SQL} FROM green_trips ORDER BY total_amount ASC NULLS LAST"
TOP_K_ROWS_SQL = f"""
SELECT {_GREEN_COLUMNS_SQL} FROM green_trips WHERE tip_amount IS NOT NULL
ORDER BY tip_amount DESC, lpep_pickup_datetime ASC NULLS LAST LIMIT 5
"""
TOP_K_GROUPS_SQL = """
WITH sums AS (
  SELECT PULocationID, CAST(sum(CAST(total_amount AS DECIMAL(24,6))) AS DOUBLE) AS total_amount
  FROM green_trips GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, PULocationID ASC) AS INTEGER) AS rank,
       PULocationID, total_amount
FROM sums WHERE total_amount IS NOT NULL ORDER BY total_amount DESC, PULocationID ASC LIMIT 5
"""
DEDUPE_TRIP_ROWS_SQL = f"SELECT DISTINCT {_GREEN_COLUMNS_SQL} FROM green_trips"
PROJECT_COLUMNS_SQL = """
SELECT lpep_pickup_datetime AS pickup_datetime, CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
       trip_distance, total_amount FROM green_trips
"""
ADD_CONSTANT_COLUMN_SQL = f"SELECT {_GREEN_COLUMNS_SQL}, CAST(11 AS BIGINT) AS month FROM green_trips"
TIMESTAMP_TO_DATE_SQL = """
SELECT lpep_pickup_datetime AS pickup_datetime, CAST(lpep_pickup_datetime AS DATE) AS pickup_date FROM green_trips
"""
FILTER_TIME_RANGE_SQL = f"""
SELECT {_GREEN_COLUMNS_SQL} FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2024-12-01'
"""
FILTER_THRESHOLD_SQL = f"SELECT {_GREEN_COLUMNS_SQL} FROM green_trips WHERE trip_distance <= 1"
FILTER_DAY_SQL = f"""
SELECT {_GREEN_COLUMNS_SQL} FROM green_trips WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2024-11-18'
"""
FILTER_ZONE_NAME_SQL = f"""
SELECT {_GREEN_COLUMNS_SQL} FROM green_trips
WHERE PULocationID IN (SELECT LocationID FROM taxi_zones WHERE Zone = 'Island Commons')
"""
JOIN_PICKUP_ZONE_SQL = f"""
SELECT {', '.join('g.' + c for c in _GREEN_COLUMNS_SQL.split(', '))}, z.Borough, z.Zone, z.service_zone
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID
"""
JOIN_BOTH_ZONES_SQL = f"""
SELECT {', '.join('g.' + c for c in _GREEN_COLUMNS_SQL.split(', '))},
       p.Borough AS pickup_borough, p.Zone AS pickup_zone, p.service_zone AS pickup_service_zone,
       d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM green_trips g JOIN taxi_zones p ON g.PULocationID = p.LocationID
JOIN taxi_zones d ON g.DOLocationID = d.LocationID
"""
TABLE_PROFILE_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BIGINT' THEN 'bigint' ELSE lower(column_type) END
         AS column_type,
       (SELECT count(*) FROM green_trips) AS row_count
FROM (DESCRIBE green_trips)
"""
SCAN_INLINE_SQL = """
WITH lookup(payment_type, label) AS (
  VALUES (CAST(1 AS BIGINT), 'card'), (CAST(2 AS BIGINT), 'cash'), (CAST(3 AS BIGINT), 'no charge'),
         (CAST(4 AS BIGINT), 'dispute')
)
SELECT l.payment_type, l.label, count(g.payment_type) AS trips
FROM lookup l LEFT JOIN green_trips g ON g.payment_type = l.payment_type
GROUP BY 1, 2
UNION ALL
SELECT NULL, NULL, count(*) FROM green_trips
WHERE payment_type IS NULL OR payment_type NOT IN (1, 2, 3, 4)
"""
SHARED_ZONE_NAMES_SQL = """
SELECT Zone AS zone, count(DISTINCT LocationID) AS ids, min(LocationID) AS min_id, max(LocationID) AS max_id
FROM taxi_zones GROUP BY Zone HAVING count(DISTINCT LocationID) > 1
"""
UNMATCHED_ZONE_TRIPS_SQL = """
SELECT 'pickup' AS role, PULocationID AS zone_id, count(*) AS trips FROM green_trips
WHERE PULocationID NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY 2
UNION ALL
SELECT 'dropoff', DOLocationID, count(*) FROM green_trips
WHERE DOLocationID NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY 2
"""
