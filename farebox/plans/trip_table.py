"""One clean table of all trips, and questions over it.

Yellow trips come from the latest delivery of each monthly file, without lines
that do not parse; green trips as they are.  Repeated records are one trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.parse import parse_and_flag
from farebox.operators.deliveries import latest_delivery_rows
from farebox.schemas import DOUBLE, LONG, NULL_TOKENS, TIMESTAMP, YELLOW_COLUMNS, YELLOW_DECLARED
from farebox.session import broadcast_if_small, grouped_in_tasks, run_database
from farebox.sinks.tables import replace_table
from farebox.sources.dataset import read_table

SHARED = {"PULocationID": "long", "DOLocationID": "long", "passenger_count": "double", "trip_distance": "double",
          "payment_type": "double", "fare_amount": "double", "tip_amount": "double", "total_amount": "double"}


def all_trips(yellow_text: DataFrame, green: DataFrame) -> DataFrame:
    """Every yellow and green trip once, with the columns that both colors share."""
    parsed = parse_and_flag(latest_delivery_rows(yellow_text), YELLOW_DECLARED).where("bad_column IS NULL")
    parts = []
    for color, prefix, trips, source in (("yellow", "tpep", parsed.select(*YELLOW_COLUMNS), yellow_text), ("green", "lpep", green, green)):
        keys = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime", "PULocationID", "DOLocationID"
        trips = grouped_in_tasks(trips, source.count(), *keys)
        times = [F.col(f"{prefix}_{end}_datetime").cast("timestamp_ntz").alias(f"{end}_datetime") for end in ("pickup", "dropoff")]
        parts.append(trips.distinct().select(F.lit(color).alias("color"), *times, *[F.col(c).cast(t) for c, t in SHARED.items()]))
    return parts[0].unionByName(parts[1])


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Name both zones of each trip; a null or unknown ID leaves them null."""
    for end, key in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        names = zones.select(F.col("LocationID").alias(key), F.col("Borough").alias(f"{end}_borough"), F.col("Zone").alias(f"{end}_zone"))
        trips = trips.join(broadcast_if_small(names), key, "left")
    return trips.select("color", "pickup_datetime", "dropoff_datetime", "PULocationID", "pickup_borough", "pickup_zone",
                        "DOLocationID", "dropoff_borough", "dropoff_zone", *list(SHARED)[2:])


def daily_zone_demand(trips: DataFrame, zones: DataFrame, source_files: DataFrame) -> DataFrame:
    """Pickups per zone and day over all days of the files' months, with a seven-day mean and the change on the week before."""
    month = F.to_date(F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), F.lit("-01")))
    first, last = source_files.agg(F.min(month), F.last_day(F.max(month))).first()
    if first is None:
        first, last, zones = "2000-01-01", "2000-01-01", zones.limit(0)
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    calendar = zones.select("LocationID", F.col("Zone").alias("zone"), days.alias("pickup_date"))
    counts = (trips.groupBy(F.col("PULocationID").alias("LocationID"), F.to_date("pickup_datetime").alias("pickup_date"))
                   .agg(F.count("*").alias("trips")))
    full = calendar.join(counts, ["LocationID", "pickup_date"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    by_day = Window.partitionBy("LocationID").orderBy("pickup_date")
    return full.select("LocationID", "pickup_date", "zone", "trips", F.avg("trips").over(by_day.rowsBetween(-6, 0)).alias("avg_7d"),
                       (F.col("trips") - F.lag("trips", 7).over(by_day)).alias("week_change"))


def typical_route_fares(trips: DataFrame) -> DataFrame:
    """Exact median total and duration for each ordered pair of zones.

    The aggregate counts equal values, so a busy route costs no more than its different fares.
    """
    seconds = F.expr("CAST(CAST(dropoff_datetime - pickup_datetime AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
    return (trips.where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL").groupBy("PULocationID", "DOLocationID")
                 .agg(F.count("*").alias("trips"), F.median("total_amount").alias("median_total"), F.median(seconds / 60).alias("median_minutes")))


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_trips(read_table(spark, data_dir, "yellow_trip_text"), read_table(spark, data_dir, "green_trips"))


def build_trip_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of all trips with their zones named, and read it back."""
    target = f"{run_database(spark, 'trips')}.trips"
    replace_table(spark, with_zone_names(_trips(spark, data_dir), read_table(spark, data_dir, "taxi_zones")), target)
    return spark.table(target)


def daily_zone_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_zone_demand(_trips(spark, data_dir), read_table(spark, data_dir, "taxi_zones"),
                             read_table(spark, data_dir, "yellow_trip_text").select("source_file"))


def typical_route_fares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return typical_route_fares(_trips(spark, data_dir))


# ------------------------------------------------------- the same results in SQL

_TRIPS_SQL_HEAD = """
WITH latest AS (SELECT source_file, max(received_at) AS received_at FROM yellow_trip_text GROUP BY 1),
parsed AS ({parsed}),
trips AS (
  SELECT 'yellow' AS color, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, PULocationID, DOLocationID,
         total_amount FROM (SELECT DISTINCT * FROM parsed)
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
  FROM (SELECT DISTINCT * FROM green_trips)
)
"""


def _parsed_sql() -> str:
    """The lines of the latest deliveries whose cells all parse, typed."""
    tokens = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    cells, tests = [], []
    for name, kind in YELLOW_DECLARED:
        cell = f"CASE WHEN {name} NOT IN ({tokens}) THEN {name} END"
        typed = {LONG: f"TRY_CAST(regexp_extract({cell}, '^([+-]?[0-9]+)(\\.0*)?$', 1) AS BIGINT)", DOUBLE: f"TRY_CAST({cell} AS DOUBLE)",
                 TIMESTAMP: f"TRY_CAST({cell} AS TIMESTAMP)"}.get(kind, cell)
        cells.append(f"{typed} AS {name}")
        tests.append(f"(({cell}) IS NULL OR ({typed}) IS NOT NULL)")
    return f"SELECT {', '.join(cells)} FROM yellow_trip_text SEMI JOIN latest USING (source_file, received_at) WHERE {' AND '.join(tests)}"


TRIPS_SQL = _TRIPS_SQL_HEAD.format(parsed=_parsed_sql())

TYPICAL_ROUTE_FARES_SQL = TRIPS_SQL + """
SELECT CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID, count(*) AS trips, median(total_amount) AS median_total,
       median(epoch_us(dropoff_datetime - pickup_datetime) / 60e6) AS median_minutes
FROM trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2
"""

DAILY_ZONE_DEMAND_SQL = TRIPS_SQL + """
, months AS (SELECT min(m) AS first, last_day(max(m)) AS last FROM (
    SELECT CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS DATE) AS m FROM yellow_trip_text)),
calendar AS (SELECT LocationID, Zone AS zone, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS pickup_date
             FROM taxi_zones, months),
counts AS (SELECT PULocationID AS LocationID, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n FROM trips GROUP BY 1, 2),
filled AS (SELECT LocationID, pickup_date, zone, coalesce(n, 0) AS trips FROM calendar LEFT JOIN counts USING (LocationID, pickup_date))
SELECT LocationID, pickup_date, zone, trips,
       avg(trips) OVER (PARTITION BY LocationID ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d,
       trips - lag(trips, 7) OVER (PARTITION BY LocationID ORDER BY pickup_date) AS week_change
FROM filled
"""

BUILD_TRIP_TABLE_COUNTS_SQL = TRIPS_SQL + "SELECT color, count(*) AS trips, count(Zone) AS named FROM trips LEFT JOIN taxi_zones ON PULocationID = LocationID GROUP BY 1"
