"""Trip tables laid out by pickup date, and time filters that read only the days they need.

Trips arrive by month of delivery, so every file of a plain table may hold any
pickup time of its month, and a filter on one day has to look into all of them.
A daily table has a folder for each pickup date instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.measures import in_range, ntz_literal, on_day, pickup_date
from farebox.sinks.tables import replace_table

PICKUP_DAY = "pickup_date"


def replace_daily_table(spark: SparkSession, trips: DataFrame, name: str, pickup: str, root: str | None = None) -> int:
    """Replace the table `name` by `trips` with a folder for each date of the time in column `pickup`; return the rows written.

    The table has the columns of `trips` and then `pickup_date`.  Trips without
    a pickup time are kept, in a folder of their own.  Rows are gathered by date
    before they are written, so that a day has few files; a very busy day is
    split among several tasks, and quiet days share one.
    """
    dated = trips.withColumn(PICKUP_DAY, pickup_date(F.col(pickup)))
    return replace_table(spark, dated.hint("rebalance", F.col(PICKUP_DAY)), name, root, partition_by=(PICKUP_DAY,))


def picked_up_between(trips: DataFrame, pickup: str, lo, hi) -> DataFrame:
    """Trips with lo <= pickup < hi; dates and date strings mean midnight.

    If the trips have the column `pickup_date` of a daily table, only the
    folders of the days in between are read.
    """
    found = trips.where(in_range(F.col(pickup), lo, hi))
    if PICKUP_DAY not in trips.columns:
        return found
    first = ntz_literal(lo).cast("date")
    last = (ntz_literal(hi) - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    return found.where(F.col(PICKUP_DAY).between(first, last))


def picked_up_on(trips: DataFrame, pickup: str, day) -> DataFrame:
    """Trips picked up on the calendar day `day`; of a daily table, only that day's folder is read."""
    found = trips.where(on_day(F.col(pickup), day))
    return found.where(F.col(PICKUP_DAY) == F.lit(day).cast("date")) if PICKUP_DAY in trips.columns else found
