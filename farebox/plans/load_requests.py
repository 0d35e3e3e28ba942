"""Checks on requested loader runs, made before any data is read or written.

A request names a loader (``monthly``: one month by color, year and month;
``file``: a local CSV or Parquet file), a target table and a chunk size.
Checks run in order and the first failure is the refusal reason:

1. a file load's path must end in ``.csv`` or ``.parquet`` (last suffix, any case);
2. a monthly load needs a year and a month from 1 to 12;
3. a chunk size, where given and used (every load but a Parquet file load), must be positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import DEFAULT_CHUNKSIZE
from farebox.sources.dataset import read_table
from farebox.sources.files import probe_files

UNSUPPORTED_FORMAT = "unsupported_format"
BAD_PERIOD = "bad_period"
BAD_CHUNKSIZE = "bad_chunksize"
MISSING_FILE = "missing_file"
UNREADABLE_FILE = "unreadable_file"


def path_suffix(path: Column) -> Column:
    """Lower-cased last suffix of a path's final name ('' when there is none)."""
    name = F.regexp_extract(path, r"([^/\\]*)$", 1)
    return F.lower(F.regexp_extract(name, r"^.+(\.[^.]+)$", 1))


def file_format(path: Column) -> Column:
    """'csv' or 'parquet' from a path's last suffix, else null."""
    suffix = path_suffix(path)
    return F.when(suffix == ".csv", F.lit("csv")).when(suffix == ".parquet", F.lit("parquet"))


def refusal_reason(requests: DataFrame) -> Column:
    loader = F.col("loader")
    fmt = file_format(F.col("file_path"))
    bad_format = (loader == "file") & fmt.isNull()
    bad_period = (loader == "monthly") & (
        F.col("year").isNull() | F.col("month").isNull() | ~F.col("month").between(1, 12))
    uses_chunks = ~((loader == "file") & (F.coalesce(fmt, F.lit("")) == "parquet"))
    bad_chunks = uses_chunks & F.col("chunksize").isNotNull() & (F.col("chunksize") <= 0)
    return (F.when(bad_format, F.lit(UNSUPPORTED_FORMAT))
             .when(bad_period, F.lit(BAD_PERIOD))
             .when(bad_chunks, F.lit(BAD_CHUNKSIZE)))


def validate_load_requests(requests: DataFrame) -> DataFrame:
    """One verdict per request: accepted, refusal reason, and the chunk size the run will use."""
    judged = requests.withColumn("reason", refusal_reason(requests))
    accepted = F.col("reason").isNull()
    effective = F.when(accepted, F.coalesce(F.col("chunksize"), F.lit(DEFAULT_CHUNKSIZE)).cast("long"))
    return judged.select("run_id", accepted.alias("accepted"), "reason", effective.alias("effective_chunksize"))


def accepted_requests(requests: DataFrame) -> DataFrame:
    """The requests that pass every check (a filter on the same rows, no join)."""
    return requests.where(refusal_reason(requests).isNull())


def final_table_sources(requests: DataFrame) -> DataFrame:
    """For each target table, the accepted request whose data it finally holds.

    Every accepted load replaces its target, so the latest requested_at wins,
    ties going to the larger run_id.  Targets are compared in catalog form.
    """
    accepted = accepted_requests(requests)
    table = F.regexp_replace(F.lower(F.col("target_table")), "-", "_")
    latest = F.max(F.struct("requested_at", "run_id"))
    return (accepted.groupBy(table.alias("table_name"))
                    .agg(latest.alias("latest"), F.count(F.lit(1)).alias("requests"))
                    .select("table_name", F.col("latest.run_id").alias("run_id"),
                            F.col("latest.requested_at").alias("requested_at"), "requests"))


def validate_load_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_load_requests(read_table(spark, data_dir, "load_requests"))


def final_table_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return final_table_sources(read_table(spark, data_dir, "load_requests"))


# ------------------------------------------------------- the same results in SQL

_VERDICTS_SQL = r"""
WITH s AS (
  SELECT *, lower(regexp_extract(regexp_extract(file_path, '([^/\\]*)$', 1), '^.+(\.[^.]+)$', 1)) AS suffix
  FROM load_requests
), r AS (
  SELECT *,
    CASE
      WHEN loader = 'file' AND coalesce(suffix NOT IN ('.csv', '.parquet'), TRUE) THEN 'unsupported_format'
      WHEN loader = 'monthly' AND (year IS NULL OR month IS NULL OR month NOT BETWEEN 1 AND 12) THEN 'bad_period'
      WHEN NOT (loader = 'file' AND coalesce(suffix, '') = '.parquet') AND chunksize IS NOT NULL
           AND chunksize <= 0 THEN 'bad_chunksize'
    END AS reason
  FROM s
)"""

VALIDATE_LOAD_REQUESTS_SQL = _VERDICTS_SQL + """
SELECT run_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN coalesce(chunksize, 100000) END AS effective_chunksize
FROM r
"""

FINAL_TABLE_SOURCES_SQL = _VERDICTS_SQL + """
SELECT replace(lower(target_table), '-', '_') AS table_name,
       arg_max(run_id, (requested_at, run_id)) AS run_id, max(requested_at) AS requested_at,
       count(*) AS requests
FROM r WHERE reason IS NULL GROUP BY 1
"""


def scan_auto_format(requests: DataFrame, root: str) -> DataFrame:
    """For each file-load request: the reader its extension selects, and why it cannot run.

    Paths resolve under `root`.  format is 'csv' or 'parquet' by last suffix
    (any case), else null; error is 'unsupported_format' for other suffixes,
    'missing_file' when nothing is at a supported path, 'unreadable_file' when
    what is there does not open, else null.
    The file probes run on the executors; nothing is written.
    """
    file_loads = requests.where(F.col("loader") == "file").select(
        "run_id", file_format(F.col("file_path")).alias("format"), "file_path")
    located = file_loads.where(F.col("format").isNotNull()).select(
        F.col("run_id").alias("key"),
        F.concat(F.lit(root.rstrip("/") + "/"), F.regexp_replace("file_path", "^/+", "")).alias("path"),
        "format")
    probed = probe_files(located)
    joined = file_loads.join(probed, file_loads["run_id"] == probed["key"], "left")
    error = (F.when(F.col("format").isNull(), F.lit(UNSUPPORTED_FORMAT))
              .when(~F.coalesce("exists", F.lit(False)), F.lit(MISSING_FILE))
              .when(~F.coalesce("readable", F.lit(False)), F.lit(UNREADABLE_FILE)))
    return joined.select("run_id", "format", error.alias("error"))
