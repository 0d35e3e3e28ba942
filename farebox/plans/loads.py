"""Load jobs: trip and zone files into tables, Parquet paths and month partitions.

Every load is one read-to-write Spark plan.  Validation (extension, path,
header) happens before anything is written; a cell that does not parse fails
the write job, so the target keeps its previous rows.  Loads report the rows
they wrote through an observation on the written plan, not a second count.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from farebox.functions.parse import FAIL, PARSE_ERROR_MARKER, parse_and_flag, typed_frame
from farebox.functions.nulls import nan_to_null
from farebox.operators.deliveries import landed_deliveries
from farebox.schemas import DEFAULT_CHUNKSIZE, LONG, STRING, YELLOW_COLUMNS, YELLOW_DECLARED
from farebox.session import files_kept_open, local_table, output_root, run_database, spread, unique_suffix
from farebox.sinks.files import overwrite_month, write_parquet
from farebox.sinks.jdbc import write_jdbc
from farebox.sinks.tables import append_to_table, create_empty_table, create_insert_select, point_table, replace_table, version_folder
from farebox.sources.csv import (
    HEADER_MISMATCH,
    check_header,
    header_names,
    read_csv_first_rows,
    read_csv_lines,
    read_csv_text,
    with_row_index,
)
from farebox.sources.dataset import read_table, table_path
from farebox.sources.files import detect_format, read_auto
from farebox.sources.url import MALFORMED_FILE

log = logging.getLogger(__name__)

# Declared zone lookup columns, bound by header name.
ZONE_DECLARED = (("LocationID", LONG), ("Borough", STRING), ("Zone", STRING), ("service_zone", STRING))


def is_parse_failure(error: BaseException) -> bool:
    """True when a job failed on the data (a cell, a line or a header that does not parse), not on infrastructure."""
    return any(sign in str(error) for sign in (PARSE_ERROR_MARKER, "MALFORMED_RECORD_IN_PARSING", HEADER_MISMATCH, MALFORMED_FILE))


@dataclass
class LoadResult:
    target: str
    rows: int | None
    error: str | None = None


def read_month_file(spark: SparkSession, path: str, with_index: bool = True) -> DataFrame:
    """Typed rows of one monthly yellow file, optionally with each line's 0-based position.

    Positions are fixed on the scan; the rows are then spread over the
    cluster's cores before typing, since a gzipped month is read by one task.
    """
    names = header_names(spark, path)
    check_header(names, YELLOW_COLUMNS)
    text = read_csv_text(spark, path, names)
    if not with_index:
        return typed_frame(spread(text), YELLOW_DECLARED, FAIL)
    return typed_frame(spread(with_row_index(text)), YELLOW_DECLARED, FAIL, keep=["index"])


def ingest_monthly_trips(spark: SparkSession, path: str, target_table: str, with_index: bool = True) -> int:
    """Replace `target_table` with one month's typed trips (and line positions); return rows loaded."""
    return replace_table(spark, read_month_file(spark, path, with_index), target_table)


def ingest_monthly_trips_to_database(spark: SparkSession, path: str, url: str, table: str,
                                     chunksize: int = DEFAULT_CHUNKSIZE, with_index: bool = True,
                                     writers: int | None = None, properties: dict | None = None) -> int:
    """Replace a database table with one month's typed trips, inserted in batches of `chunksize` rows.

    The new rows take the table's place when all of them are in the database,
    so a load that fails, on a bad cell or on a lost connection, leaves the old
    ones.  Each Spark task inserts its share over its own connection.
    """
    return write_jdbc(read_month_file(spark, path, with_index), url, table, chunksize=chunksize, writers=writers, properties=properties)


def ingest_file(spark: SparkSession, path: str, target_table: str, chunksize: int | None = None) -> int:
    """Replace `target_table` with any CSV (types inferred) or Parquet file (own schema).

    The extension and the path are checked before the target is touched.
    `chunksize` bounds write batches only for database targets; table writes
    are split by Spark partitions, so it has no effect here.
    """
    detect_format(path)
    return replace_table(spark, read_auto(spark, path), target_table)


def ingest_file_to_database(spark: SparkSession, path: str, url: str, table: str, chunksize: int = DEFAULT_CHUNKSIZE,
                            writers: int | None = None, properties: dict | None = None) -> int:
    """Replace a database table with any CSV (types inferred) or Parquet file, in batches of `chunksize` rows.

    The extension and the path are checked before the database is touched, and
    the old rows stay until all new ones are in it, also if the load fails.
    NaN becomes null.  Returns the rows loaded.
    """
    detect_format(path)
    return write_jdbc(nan_to_null(read_auto(spark, path)), url, table, chunksize=chunksize, writers=writers, properties=properties)


def ingest_zone_lookup(spark: SparkSession, path: str, target_table: str = "zones", with_index: bool = False) -> int:
    """Replace the zone dimension from the lookup CSV; missing-value tokens become null.

    With `with_index`, each zone also keeps its 0-based line position as ``index``.
    """
    names = header_names(spark, path)
    check_header(names, [n for n, _ in ZONE_DECLARED])
    text = read_csv_text(spark, path, names)
    if with_index:
        zones = typed_frame(with_row_index(text), ZONE_DECLARED, FAIL, keep=["index"])
    else:
        zones = typed_frame(text, ZONE_DECLARED, FAIL)
    return replace_table(spark, zones, target_table)


def ingest_sample(spark: SparkSession, path: str, target_table: str, probe_rows: int = 100,
                  sample_rows: int = 1000, piece_rows: int = 100) -> int:
    """Trial load: recreate the table empty from a probe's schema, then append the first lines in pieces.

    The file's first lines are read and typed once and cached (they are few);
    the probe is their first `probe_rows`, and each piece of `piece_rows`
    lines is appended as its own job.  Rerunning recreates the table, so it
    never doubles.
    """
    sample = read_csv_first_rows(spark, path, max(sample_rows, probe_rows)).cache()
    try:
        probe = sample.where(F.col("index") < probe_rows)
        create_empty_table(spark, probe, target_table)
        loaded = 0
        for start in range(0, sample_rows, piece_rows):
            piece = sample.where((F.col("index") >= start) & (F.col("index") < min(start + piece_rows, sample_rows)))
            added = append_to_table(spark, piece, target_table)
            loaded += added
            if added < piece_rows:
                break
    finally:
        sample.unpersist()
    return loaded


def load_audit(spark: SparkSession, landing_dir: str, target_table: str) -> DataFrame:
    """Load every delivered yellow file of a landing folder and report rows loaded per delivery and in total.

    Files are named ``<received yyyyMMddTHHmmss>_<source file>``.  Every cell is
    parsed once, and every line is written once, to a folder of its delivery
    together with the verdict on it.  The table then shows the folders without
    a bad line; for these, lenient typing equals strict typing.  A delivery
    that fails reports no row and is not in the total: one with an unparseable
    cell, a line of the wrong length or other column names.
    """
    files = [r.path for r in spark.read.format("binaryFile").load(landing_dir).select("path").collect()]
    landed = F.broadcast(landed_deliveries(spark, landing_dir))  # one row for each file
    lines = spread(read_csv_lines(spark, files, YELLOW_COLUMNS).join(landed, "file_path"))
    typed = parse_and_flag(lines, YELLOW_DECLARED, keep=["source_file", "received_at", "delivery", "malformed"])
    bad = (F.col("malformed") | F.col("bad_column").isNotNull()).alias("bad")
    flagged = typed.select("source_file", "received_at", *YELLOW_COLUMNS, bad, "delivery")
    folder = version_folder(spark, target_table)
    with files_kept_open(spark):
        flagged.write.partitionBy("delivery").parquet(folder)
    # One row per delivered file: a small table, kept for the load and the report.
    verdicts = spark.read.schema(flagged.schema).parquet(folder).groupBy("source_file", "received_at", "delivery")
    good = local_table(verdicts.agg(F.count(F.lit(1)).alias("rows_loaded"), F.count_if("bad").alias("bad_lines")).where("bad_lines = 0"))
    point_table(spark, target_table, folder, flagged.drop("bad").schema, ("delivery",), [{"delivery": r.delivery} for r in good.collect()])
    per_delivery = good.select("source_file", "received_at", "rows_loaded")
    total = per_delivery.agg(F.coalesce(F.sum("rows_loaded"), F.lit(0))).first()[0]
    total_row = spark.range(1).select(F.lit(None).cast("string").alias("source_file"),
                                      F.lit(None).cast("timestamp_ntz").alias("received_at"),
                                      F.lit(total).cast("long").alias("rows_loaded"))
    return per_delivery.unionByName(total_row)


def load_month(spark: SparkSession, path: str, dataset_path: str, year: int, month: int) -> LoadResult:
    """Replace one month's partition with a monthly file's typed lines; report instead of raising on bad data."""
    target = f"{dataset_path}#{year:04d}-{month:02d}"
    try:
        rows = overwrite_month(read_month_file(spark, path, with_index=False), dataset_path, year, month)
        return LoadResult(target, rows)
    except (Py4JJavaError, PySparkException, ValueError) as error:
        if not is_parse_failure(error):
            raise
        reason = "unparseable cell" if PARSE_ERROR_MARKER in str(error) else "malformed file"
        log.warning("month %04d-%02d not loaded: %s", year, month, reason)
        return LoadResult(target, None, reason)


def backfill_months(spark: SparkSession, files: Iterable[tuple[int, int, str]], dataset_path: str,
                    parallel_months: int = 4) -> list[LoadResult]:
    """Load each (year, month, path) into its own partition, each month committed on its own.

    Months run as concurrent Spark jobs (a gzipped month file is read by a
    single task, so loading months one after another would leave the
    cluster idle).  Each job replaces only its own partition.  A month whose
    file fails to parse is reported and skipped; the others are still
    committed.  Rerunning replaces each month with the same rows.
    """
    work = list(files)
    with files_kept_open(spark), ThreadPoolExecutor(max_workers=max(1, min(parallel_months, len(work) or 1))) as pool:
        futures = [pool.submit(load_month, spark, path, dataset_path, y, m) for y, m, path in work]
        return [f.result() for f in futures]


def demo_month_job(spark: SparkSession, trips: DataFrame, month: str, output_dir: str, year: int = 2024) -> DataFrame:
    """Stamp one month's green trips with the month argument and write them as Parquet.

    Output columns: day of month, whole passengers (truncated), and the month;
    written to ``output_day_{month}.parquet`` under `output_dir`, replacing it.
    """
    m = int(month)
    if not 1 <= m <= 12:
        raise ValueError(f"month must be 1 to 12, got {month!r}")
    start = F.make_timestamp_ntz(F.lit(year), F.lit(m), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    pickup = F.col("lpep_pickup_datetime")
    rows = trips.where((pickup >= start) & (pickup < start + F.expr("INTERVAL 1 MONTH")))
    stamped = rows.select(
        F.dayofmonth(pickup).cast("long").alias("day"),
        F.col("passenger_count").try_cast("long").alias("no_pssngr"),
        F.lit(m).cast("long").alias("month"),
    )
    path = f"{output_dir.rstrip('/')}/output_day_{month}.parquet"
    write_parquet(stamped, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- dataset jobs

DEMO_MONTH = "6"


def demo_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{output_root(spark)}/demo_{unique_suffix()}"
    return demo_month_job(spark, read_table(spark, data_dir, "green_trips"), DEMO_MONTH, out)


def write_parquet_job(spark: SparkSession, data_dir: str, label: str = "2024-11") -> DataFrame:
    """Green trips written to a Parquet path named after the label, read back."""
    path = f"{output_root(spark)}/runs_{unique_suffix()}/green_{label}.parquet"
    write_parquet(read_table(spark, data_dir, "green_trips"), path)
    return spark.read.parquet(path)


def ingest_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{run_database(spark, 'ingest')}.green_tripdata_2024"
    ingest_file(spark, table_path(data_dir, "green_trips"), target)
    return spark.table(target)


def create_empty_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{run_database(spark, 'empty')}.green_trips"
    create_empty_table(spark, read_table(spark, data_dir, "green_trips"), target)
    return spark.table(target)


def create_insert_select_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{run_database(spark, 'typed')}.test"
    return create_insert_select(spark, read_table(spark, data_dir, "taxi_zones"), target)


# ------------------------------------------------------- the same results in SQL

DEMO_PARQUET_SQL = """
SELECT CAST(day(lpep_pickup_datetime) AS BIGINT) AS day, CAST(trunc(passenger_count) AS BIGINT) AS no_pssngr,
       CAST(6 AS BIGINT) AS month
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2024-06-01' AND lpep_pickup_datetime < TIMESTAMP '2024-07-01'
"""

CREATE_INSERT_SELECT_SQL = "SELECT CAST(LocationID AS INTEGER) AS id, Zone AS name FROM taxi_zones"
