"""Declared layouts of the trip, zone and request data.

Yellow trip files arrive as text; their declared types are applied by column
name (never by position).  Green trip files arrive as typed Parquet and keep
their own schema.  The zone lookup is a small dimension joined to trips twice,
once for the pickup and once for the drop-off zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Cell texts that count as a missing value: the default missing-value tokens
# of the pandas CSV reader, matched exactly and case-sensitively.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

LONG = "long"
DOUBLE = "double"
TIMESTAMP = "timestamp"
STRING = "string"

# Yellow trip columns in declared order, with the kind of value each holds.
YELLOW_DECLARED: tuple[tuple[str, str], ...] = (
    ("VendorID", LONG),
    ("tpep_pickup_datetime", TIMESTAMP),
    ("tpep_dropoff_datetime", TIMESTAMP),
    ("passenger_count", LONG),
    ("trip_distance", DOUBLE),
    ("RatecodeID", LONG),
    ("store_and_fwd_flag", STRING),
    ("PULocationID", LONG),
    ("DOLocationID", LONG),
    ("payment_type", LONG),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("congestion_surcharge", DOUBLE),
)

YELLOW_COLUMNS: tuple[str, ...] = tuple(name for name, _ in YELLOW_DECLARED)

# Green trip columns in file order, with the kind of value each holds when
# green trips arrive as text (codes are whole numbers, amounts decimals).
GREEN_DECLARED: tuple[tuple[str, str], ...] = (
    ("VendorID", LONG),
    ("lpep_pickup_datetime", TIMESTAMP),
    ("lpep_dropoff_datetime", TIMESTAMP),
    ("store_and_fwd_flag", STRING),
    ("RatecodeID", LONG),
    ("PULocationID", LONG),
    ("DOLocationID", LONG),
    ("passenger_count", LONG),
    ("trip_distance", DOUBLE),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("ehail_fee", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("payment_type", LONG),
    ("trip_type", LONG),
    ("congestion_surcharge", DOUBLE),
    ("cbd_congestion_fee", DOUBLE),
)

DECLARED_BY_COLOR = {"yellow": YELLOW_DECLARED, "green": GREEN_DECLARED}

# Columns that identify a delivery of a monthly yellow file.
DELIVERY_COLUMNS: tuple[str, str] = ("source_file", "received_at")

_SPARK_TYPES = {
    LONG: T.LongType(),
    DOUBLE: T.DoubleType(),
    TIMESTAMP: T.TimestampNTZType(),
    STRING: T.StringType(),
}


def spark_type(kind: str) -> T.DataType:
    return _SPARK_TYPES[kind]


def yellow_schema() -> T.StructType:
    """Typed yellow trip schema in declared order."""
    return T.StructType([T.StructField(n, spark_type(k), True) for n, k in YELLOW_DECLARED])


def yellow_text_schema(names=YELLOW_COLUMNS) -> T.StructType:
    """All-text schema for reading yellow CSV cells verbatim."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# Pickup and drop-off time columns of each trip color.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}

ZONE_ATTRIBUTES: tuple[str, ...] = ("Borough", "Zone", "service_zone")

# File name pattern of the monthly trip files, by color, year and zero-padded month.
MONTHLY_FILE_NAME = "{color}_tripdata_{year:04d}-{month:02d}.csv.gz"

# Rows per write batch when a load request names no chunk size.
DEFAULT_CHUNKSIZE = 100_000
