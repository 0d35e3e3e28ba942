"""Session-level helpers: shared folders, size-checked broadcasts, table names."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a dimension or key table that may be broadcast to every
# executor.  Above it, joins fall back to a shuffle on the join key.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_ROWS_CONF = "farebox.broadcast.maxRows"
OUTPUT_DIR_CONF = "farebox.output.dir"
# Rows that one task of a grouping or a sort should hold, so that they fit in its memory.
TASK_ROWS = 500_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Raises when the session has none; jobs never fall back to a machine-local
    folder, since executors on other hosts could not read it.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared checkpoint folder")
    return path


def output_root(spark: SparkSession) -> str:
    """Root folder for files written by the jobs: `farebox.output.dir`, else the warehouse."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def unique_suffix() -> str:
    """A sortable, collision-free suffix for versioned folders and per-run names."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{stamp}_{uuid.uuid4().hex[:8]}"


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS_CONF, str(DEFAULT_BROADCAST_MAX_ROWS)))


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark a computed table for broadcast only after counting it, on every call.

    If it holds more than `max_rows` rows it is returned unmarked and the join
    shuffles on its key instead.  The count reads at most `max_rows` + 1 rows.
    A plain file scan is returned unmarked as well, since Spark knows the size
    of the files and broadcasts small ones by itself.
    """
    spark = df.sparkSession
    limit = broadcast_max_rows(spark) if max_rows is None else max_rows
    if max_rows is None and _scan_below_threshold(df):
        return df
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def _scan_below_threshold(df: DataFrame) -> bool:
    """Whether `df` only filters or projects files that Spark's own rule broadcasts."""
    plan = df._jdf.queryExecution().optimizedPlan()
    steps = {line.strip(" +-:").split(" ")[0] for line in plan.toString().strip().split("\n")}
    threshold = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return steps <= {"Project", "Filter", "Relation", "LogicalRelation"} and int(plan.stats().sizeInBytes()) <= threshold


def local_table(df: DataFrame) -> DataFrame:
    """Materialize a small metadata table (one row per split, file or delivery) as a local relation.

    Used for tables whose size is bounded by the number of input files or
    splits, never by the number of rows, so that the plans joining them back
    neither recompute them nor depend on a cache.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def catalog_name(name: str) -> str:
    """Catalog form of a table name: lower case, every '-' turned into '_'."""
    return name.lower().replace("-", "_")


def quote_identifier(name: str) -> str:
    """Double-quote a table name for a relational database."""
    return '"' + name.replace('"', '""') + '"'


_SAFE_NAME = re.compile(r"^[a-z_][a-z0-9_]*$")


def check_catalog_name(name: str) -> str:
    if not _SAFE_NAME.match(name):
        raise ValueError(f"not a usable catalog table name: {name!r}")
    return name


def run_database(spark: SparkSession, label: str) -> str:
    """Create a fresh database for one run, stored under the output root."""
    name = check_catalog_name(f"farebox_{label}_{unique_suffix()}".lower())
    location = f"{output_root(spark)}/databases/{name}.db"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def files_kept_open(spark: SparkSession, files: int = 16) -> Iterator[None]:
    """While this lasts, a task that writes by partition keeps up to `files` files open and does not sort its rows first.

    Such a sort holds all rows of a task in memory.  Rows for further partitions are still sorted.
    """
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, str(files))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows over at least `partitions` tasks (default: the cluster's cores).

    A gzipped file is read by one task; spreading its rows before heavy
    per-row work (typing, Parquet encoding) lets every core share it.  Inputs
    that already have enough partitions are returned unchanged, so large
    splittable inputs pay no extra shuffle.  Rows are dealt by their place in
    the input: dealing them in turn would make the reading task sort them all.
    """
    want = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.withColumn("__place", F.monotonically_increasing_id()).repartition(want, "__place").drop("__place")


def grouped_in_tasks(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """Bring rows with equal `columns` together, in as many tasks as `rows` rows need at `TASK_ROWS` each.

    Grouping by these columns and more needs no further shuffle then, and what
    a task holds does not grow with the table.  Without this, tasks first group
    all rows of their own part of the input, however many these are.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
    return df.repartition(tasks, *columns)
