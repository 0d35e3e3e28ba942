"""Relational building blocks over trip frames: zone lookups, aggregates, sorts and top-k.

Zone lookups are many-to-one equi-joins against a small dimension, broadcast
after a row-count check so the trip side never shuffles.  Aggregates rely on
Spark's partial (map-side) aggregation, so a hot key such as a busy pickup zone
is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.measures import money_avg, money_sum
from farebox.schemas import ZONE_ATTRIBUTES
from farebox.session import broadcast_if_small

_ZONE_KEY = "__zone_id"


def zone_dimension(zones: DataFrame, prefix: str = "", attributes: Sequence[str] = ZONE_ATTRIBUTES) -> DataFrame:
    """Zone lookup keyed by LocationID, attributes optionally prefixed."""
    return zones.select(
        F.col("LocationID").alias(_ZONE_KEY), *[F.col(a).alias(prefix + a) for a in attributes]
    )


def attach_zone(trips: DataFrame, zones: DataFrame, id_column: str, prefix: str = "",
                attributes: Sequence[str] = ZONE_ATTRIBUTES, how: str = "inner") -> DataFrame:
    """Add the zone attributes of `id_column` to each trip (inner join drops unmatched IDs).

    Zones that share a name stay separate: the join is on the ID only.
    """
    dim = broadcast_if_small(zone_dimension(zones, prefix, attributes))
    joined = trips.join(dim, trips[id_column] == dim[_ZONE_KEY], how)
    return joined.select(*[trips[c] for c in trips.columns], *[dim[prefix + a] for a in attributes])


def attach_both_zones(trips: DataFrame, zones: DataFrame, pickup_id: str = "PULocationID",
                      dropoff_id: str = "DOLocationID") -> DataFrame:
    """Add pickup_* and dropoff_* zone attributes from the same lookup."""
    with_pickup = attach_zone(trips, zones, pickup_id, prefix="pickup_")
    both = attach_zone(with_pickup, zones, dropoff_id, prefix="dropoff_")
    names = [a.lower() if a != "service_zone" else a for a in ZONE_ATTRIBUTES]
    renames = {f"pickup_{a}": f"pickup_{n}" for a, n in zip(ZONE_ATTRIBUTES, names)}
    renames.update({f"dropoff_{a}": f"dropoff_{n}" for a, n in zip(ZONE_ATTRIBUTES, names)})
    return both.withColumnsRenamed(renames)


def zone_ids_named(zones: DataFrame, name: str) -> DataFrame:
    """IDs of every zone whose name equals `name` exactly."""
    return zones.where(F.col("Zone") == F.lit(name)).select(F.col("LocationID").alias(_ZONE_KEY))


def filter_zone_name(trips: DataFrame, zones: DataFrame, name: str, id_column: str = "PULocationID") -> DataFrame:
    """Keep trips whose zone ID belongs to any zone with that exact name; adds no column."""
    ids = broadcast_if_small(zone_ids_named(zones, name))
    return trips.join(ids, trips[id_column] == ids[_ZONE_KEY], "left_semi")


def count_rows(df: DataFrame, alias: str = "trips") -> DataFrame:
    """One row holding the number of rows (0 on an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def group_count(df: DataFrame, key: Column, alias: str = "trips") -> DataFrame:
    """Rows per key value; null is a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def group_avg(df: DataFrame, key: Column, amount: str, alias: str = "avg_amount") -> DataFrame:
    """Mean of the non-null amounts per key; null for a group with none."""
    return df.groupBy(key).agg(money_avg(F.col(amount)).alias(alias))


def group_sum(df: DataFrame, key: Column, amount: str, alias: str = "total_amount",
              count_alias: str | None = "trips") -> DataFrame:
    """Sum of the non-null amounts per key (null if none), with the group's row count."""
    aggs = [money_sum(F.col(amount)).alias(alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(key).agg(*aggs)


def group_max(df: DataFrame, key: Column, value: str, alias: str) -> DataFrame:
    """Largest non-null value per key; null for a group with none."""
    return df.groupBy(key).agg(F.max(value).alias(alias))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark type name and the table's row count."""
    fields = [
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("column_type"))
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*fields)), "row_count")


def sort_rows(df: DataFrame, column: str) -> DataFrame:
    """All rows ascending by `column`, nulls last.

    Rows with equal values may come in any order, so a row ID breaks ties:
    the range partitioner can then split a value that very many rows share
    across several tasks instead of sending all of them to one.
    """
    tie = "__sort_tie"
    return (df.withColumn(tie, F.monotonically_increasing_id())
              .orderBy(F.col(column).asc_nulls_last(), F.col(tie))
              .drop(tie))


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any n rows (all if fewer); no order is promised."""
    return df.limit(n)


def top_k_rows(df: DataFrame, measure: str, k: int, tiebreak: Iterable[Column] = ()) -> DataFrame:
    """The k rows with the largest non-null `measure`, ties broken by `tiebreak`.

    Planned as a bounded top-k (TakeOrderedAndProject): no full sort.
    """
    return (df.where(F.col(measure).isNotNull())
              .orderBy(F.col(measure).desc(), *tiebreak)
              .limit(k))


def top_k_groups(df: DataFrame, key: str, measure: Column, alias: str, k: int) -> DataFrame:
    """The k groups with the largest non-null aggregate, ties by smaller key, ranked 1..k."""
    grouped = df.groupBy(key).agg(measure.alias(alias)).where(F.col(alias).isNotNull())
    order = [F.col(alias).desc(), F.col(key).asc()]
    top = grouped.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", key, alias)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, nulls equal to nulls.

    Distinct is planned as a partial plus final hash aggregate, so copies of a
    row collapse inside each task before the shuffle even when one row is
    repeated very many times.
    """
    return df.distinct()


def winner(grouped: DataFrame, measure: str, name: str) -> DataFrame:
    """The single group with the largest non-null measure, ties broken by name ascending."""
    return (grouped.where(F.col(measure).isNotNull() & F.col(name).isNotNull())
                   .orderBy(F.col(measure).desc(), F.col(name).asc())
                   .limit(1))
