"""Session helpers: size-checked broadcasts, spreading, local metadata tables, table names."""

from __future__ import annotations

from farebox.operators.relational import attach_zone
from farebox.session import (
    BROADCAST_MAX_ROWS_CONF,
    OPEN_FILES_CONF,
    broadcast_if_small,
    catalog_name,
    files_kept_open,
    local_table,
    quote_identifier,
    spread,
)


def test_above_the_row_limit_the_join_shuffles_with_the_same_result(spark):
    trips = spark.createDataFrame([(1, 10.0), (2, 5.0), (3, 1.0), (9, 2.0)], "PULocationID int, total_amount double")
    zones = spark.createDataFrame([(1, "A", "Alpha", "x"), (2, "A", "Twin", "x"), (3, "A", "Twin", "x")],
                                  "LocationID long, Borough string, Zone string, service_zone string")
    small = attach_zone(trips, zones, "PULocationID")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(BROADCAST_MAX_ROWS_CONF, "2")
    try:
        large = attach_zone(trips, zones, "PULocationID")
        initial = large._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in initial or "ShuffledHashJoin" in initial
        assert sorted(large.collect()) == sorted(small.collect())
    finally:
        spark.conf.unset(BROADCAST_MAX_ROWS_CONF)


def test_broadcast_hint_only_below_the_limit(spark):
    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert not hinted(broadcast_if_small(spark.range(1000), max_rows=10))
    assert hinted(broadcast_if_small(spark.range(5), max_rows=10))


def test_spread_only_repartitions_narrow_inputs(spark):
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(6)
    assert spread(wide, 4).rdd.getNumPartitions() == 6


def test_local_table_keeps_rows_and_schema(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    local = local_table(df)
    assert local.schema == df.schema and sorted(local.collect()) == sorted(df.collect())


def test_table_names():
    assert catalog_name("GREEN_Tripdata_2024-11") == "green_tripdata_2024_11"
    assert quote_identifier('green_tripdata_2024-11') == '"green_tripdata_2024-11"'
    assert quote_identifier('we"ird') == '"we""ird"'


def test_partitioned_writes_do_not_sort_while_files_are_kept_open(spark):
    spark.sql("CREATE TABLE IF NOT EXISTS by_part (n BIGINT, part INT) USING parquet PARTITIONED BY (part)")

    def plan():
        return spark.sql("EXPLAIN INSERT INTO by_part SELECT id, CAST(id % 3 AS INT) FROM range(9)").first()[0]
    before = spark.conf.get(OPEN_FILES_CONF)
    with files_kept_open(spark):
        assert "Sort" not in plan()
    assert "Sort" in plan() and spark.conf.get(OPEN_FILES_CONF) == before


def test_spread_rows_are_dealt_by_place_and_kept_whole(spark):
    rows = spread(spark.range(0, 1000, 1, 1).selectExpr("id", "id % 2 AS twice"), 4)
    assert "RoundRobinPartitioning" not in rows._jdf.queryExecution().toString()
    assert rows.columns == ["id", "twice"] and sorted(r.id for r in rows.collect()) == list(range(1000))
