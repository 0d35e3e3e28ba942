"""Money measures and calendar keys.

Money is stored as double, but sums are taken in fixed-point decimal and
converted back, so a sum or mean does not depend on the order in which
partitions are combined.  Averages divide that exact sum by the count of
non-null values and are null for a group with none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point type used to add money: six decimals keep cents exact and leave
# room for sub-cent values; 24 digits of precision hold any realistic total.
MONEY_SUM_TYPE = "decimal(24,6)"


def money_sum(amount: Column) -> Column:
    """Sum of the non-null amounts as double; null when there are none.

    The sum is exact unless the group holds a NaN, an infinity or an amount
    beyond the fixed-point range; such a group is added up in floating point,
    so that no amount is left out.
    """
    fixed = amount.try_cast(MONEY_SUM_TYPE)
    inexact = F.count(amount) > F.count(fixed)
    return F.when(inexact, F.sum(amount.cast("double"))).otherwise(F.sum(fixed).cast("double"))


def money_avg(amount: Column) -> Column:
    """Mean of the non-null amounts, from the same sum; null when there are none."""
    return F.try_divide(money_sum(amount), F.count(amount))


def pickup_date(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp, as written."""
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a zone-less timestamp."""
    return F.trunc(F.to_date(ts), "month")


def in_range(ts: Column, lo, hi) -> Column:
    """Half-open range lo <= ts < hi on zone-less timestamps; dates and date strings mean midnight."""
    return (ts >= ntz_literal(lo)) & (ts < ntz_literal(hi))


def on_day(ts: Column, day) -> Column:
    """ts falls on the calendar day `day`, from midnight inclusive to the next exclusive.

    Written as a range on the timestamp itself so the filter reaches the scan.
    """
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    return (ts >= start) & (ts < start + F.expr("INTERVAL 1 DAY"))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a naive datetime, a date or text, unaffected by the session time zone."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")
