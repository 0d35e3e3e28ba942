"""Path-based Parquet outputs: named by a run parameter, or partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farebox.session import unique_suffix

MONTH_PARTITIONS = ("source_year", "source_month")


def write_parquet(df: DataFrame, path: str) -> int:
    """Write `df` as Parquet at `path`, replacing what was there; return rows written.

    A plain path overwrite clears the path before writing, so a failed write
    leaves it empty; catalog tables (`sinks.tables.replace_table`) keep the old
    rows readable instead.
    """
    observed = Observation(f"parquet_{unique_suffix()}")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(observed.get["rows"])


def overwrite_partitions(df: DataFrame, path: str, partition_by=MONTH_PARTITIONS) -> int:
    """Replace exactly the partitions present in `df`, leaving every other partition intact.

    Dynamic partition overwrite writes into a staging area and swaps the
    touched partition folders at job commit, so a failed job changes nothing.
    """
    observed = Observation(f"partitions_{unique_suffix()}")
    (df.observe(observed, F.count(F.lit(1)).alias("rows"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))
    return int(observed.get["rows"])


def month_partition_path(path: str, year: int, month: int) -> str:
    return f"{path.rstrip('/')}/source_year={year}/source_month={month}"


def overwrite_month(df: DataFrame, path: str, year: int, month: int) -> int:
    """Replace one (source_year, source_month) partition of a month-partitioned dataset with `df`.

    `df` has the data columns only; every row goes to the named month, whatever
    its pickup time.  A month replaced by no rows ends up empty.
    """
    stamped = df.withColumns({"source_year": F.lit(year).cast("int"), "source_month": F.lit(month).cast("int")})
    rows = overwrite_partitions(stamped, path)
    if rows == 0:
        df.limit(0).write.mode("overwrite").parquet(month_partition_path(path, year, month))
    return rows


def read_month_partitioned(spark, path: str) -> DataFrame:
    """A month-partitioned dataset with source_year and source_month first."""
    df = spark.read.parquet(path)
    rest = [c for c in df.columns if c not in MONTH_PARTITIONS]
    return df.select(F.col("source_year").cast("int"), F.col("source_month").cast("int"), *rest)
