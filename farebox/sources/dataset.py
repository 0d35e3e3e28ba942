"""Access to a dataset folder holding one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` of a dataset folder with its embedded schema."""
    return spark.read.parquet(table_path(data_dir, name))
