"""Small lookup tables written as literal rows in the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Payment-type codes of the trip records and their labels.
PAYMENT_TYPES = [(1, "card"), (2, "cash"), (3, "no charge"), (4, "dispute")]


def inline_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A table built from literal rows (a local relation in the plan, no file read)."""
    return spark.createDataFrame(rows, schema)


def payment_types(spark: SparkSession) -> DataFrame:
    return inline_table(spark, PAYMENT_TYPES, "payment_type long, label string")
