"""Loads of files that differ from the tidy case: made-up files with deliberately bad or unusual lines."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import loads
from farebox.plans.load_requests import scan_auto_format
from farebox.schemas import YELLOW_COLUMNS
from farebox.session import broadcast_if_small
from farebox.sinks import tables
from farebox.sources.csv import read_csv_first_rows, read_csv_indexed, read_csv_inferred
from farebox.sources.url import read_url_csv

CELLS = dict(zip(YELLOW_COLUMNS, ["2", "2024-01-05 10:00:00", "2024-01-05 10:20:00", "1", "1.25", "1", "N", "161", "236", "1",
                                  "9.30", "1.00", "0.50", "1.00", "0.00", "1.00", "15.00", "2.50"]))


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    return path


def yellow(path, rows=2, order=YELLOW_COLUMNS, extra=()):
    return write(path, [",".join(order), *[",".join(CELLS[c] for c in order)] * rows, *extra])


@pytest.fixture()
def landing(scratch_dir):
    """Three good deliveries, one of them with its columns in another order, one with a short line, one with other columns."""
    folder = f"{scratch_dir}/landing"
    yellow(f"{folder}/20240201T000000_yellow_tripdata_2024-01.csv", 2)
    yellow(f"{folder}/20240301T000000_yellow_tripdata_2024-02.csv", 3, YELLOW_COLUMNS[::-1])
    yellow(f"{folder}/20240401T000000_yellow_tripdata_2024-03.csv", 4, extra=["1,2,3"])
    yellow(f"{folder}/20240501T000000_yellow_tripdata_2024-04.csv", 5, YELLOW_COLUMNS[1:])
    yellow(f"{folder}/20240601T000000_yellow_tripdata_2024-05.csv", 6)
    return folder


def test_audit_reports_good_deliveries_beside_bad_ones(spark, landing):
    report = {r.source_file: r.rows_loaded for r in loads.load_audit(spark, landing, "audited").collect()}
    assert report == {"yellow_tripdata_2024-01.csv": 2, "yellow_tripdata_2024-02.csv": 3, "yellow_tripdata_2024-05.csv": 6, None: 11}
    assert spark.table("audited").where("PULocationID = 161 AND total_amount = 15").count() == 11


def test_positions_survive_a_change_of_the_split_size(spark, scratch_dir):
    path = write(f"{scratch_dir}/long.csv", ["n", *map(str, range(20_000))])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        rows = read_csv_indexed(spark, path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        assert rows.where("index = cast(n AS long)").count() == 20_000
        assert read_csv_indexed(spark, path).where("index = cast(n AS long)").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_inference_keeps_long_integers_and_odd_names(spark, scratch_dir):
    path = write(f"{scratch_dir}/odd.csv", [',trip.distance,"a,b",x,x,big,mixed', "0,1.5,u,1,2,1234567890123456789,12345678901234567891",
                                            "1,2,v,3,4,1234567890123456790,1", ""])
    for df in (read_csv_inferred(spark, path), read_url_csv(spark, [f"file://{path}"])):
        assert [t for _, t in df.dtypes] == ["bigint", "double", "string", "bigint", "bigint", "bigint", "string"]
        assert df.columns == ["_c0", "trip.distance", "a,b", "x3", "x4", "big", "mixed"]
        assert sorted(r.big for r in df.collect()) == [1234567890123456789, 1234567890123456790]
    assert loads.ingest_file(spark, path, "odd_names") == 2
    assert spark.table("odd_names").where("`trip.distance` = 1.5").count() == 1


def test_first_lines_come_from_the_first_splits_alone(spark, scratch_dir):
    """The end of the file is no text at all, so reading it would fail."""
    path = write(f"{scratch_dir}/long.csv", ["a,n", *(f"x,{i}" for i in range(200_000))])
    with open(path, "ab") as f:
        f.write(b'"a,b,c\n' * 50_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
        first = read_csv_first_rows(spark, path, 30_000, (("a", "string"), ("n", "long")))
        assert sorted(map(tuple, first.select("index", "n").collect())) == [(i, i) for i in range(30_000)]
        with pytest.raises(Exception):
            read_csv_first_rows(spark, path, 250_000, (("a", "string"), ("n", "long"))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_replace_stopped_at_any_statement_leaves_a_whole_table(spark, monkeypatch):
    """Stop the replace after each of its catalog statements in turn, as if the process had died there."""
    run, done = type(spark).sql, []

    def stop_after(n):
        def sql(session, query, *args, **kwargs):
            if query.split()[0] in ("CREATE", "ALTER", "DROP"):
                if len(done) == n:
                    raise RuntimeError("stopped")
                done.append(query)
            return run(session, query, *args, **kwargs)
        return sql

    tables.replace_table(spark, spark.range(3), "kept_table")
    seen = []
    for n in range(9):
        done.clear()
        monkeypatch.setattr(type(spark), "sql", stop_after(n))
        try:
            tables.replace_table(spark, spark.range(10 * n + 10).toDF("odd`name"), "kept_table")
            stopped = False
        except RuntimeError:
            stopped = True
        monkeypatch.undo()
        seen.append(spark.table("kept_table").count())
        if not stopped:
            break
    assert not stopped and seen[:2] == [3, 3] and seen[-1] == 10 * n + 10
    assert all(rows in (before, 10 * i + 10) for i, (before, rows) in enumerate(zip([3, *seen], seen)))
    assert spark.table("kept_table").columns == ["odd`name"]


def test_a_reader_with_an_old_plan_finishes_and_a_plain_table_gives_way(spark):
    spark.range(5).write.saveAsTable("plain_table")
    reader = spark.table("plain_table")
    for rows in (2, 7):
        assert tables.replace_table(spark, spark.range(rows), "plain_table") == rows
        assert spark.table("plain_table").count() == rows
    tables.append_to_table(spark, spark.range(1), "plain_table")
    assert spark.table("plain_table").count() == 8
    reader = spark.table("plain_table")
    tables.replace_table(spark, spark.range(1), "plain_table")
    assert reader.count() == 8


def test_appends_refuse_numbers_that_would_change(spark):
    narrow = lambda value, have, want: tables.align_to_schema(
        spark.range(1).select(F.lit(value).cast(have).alias("v")), spark.range(1).select(F.lit(0).cast(want).alias("v")).schema).first().v
    assert narrow(2**53, "bigint", "double") == 2.0**53 and narrow(2.0, "double", "int") == 2
    assert narrow(None, "bigint", "double") is None
    for bad in ((2**53 + 1, "bigint", "double"), (2**63 - 1, "bigint", "double"), (2.0000000001, "double", "bigint"), (3e9, "double", "int"),
                (2.0**63, "double", "bigint"), (float("nan"), "double", "int")):
        with pytest.raises(Exception, match="would narrow"):
            narrow(*bad)


def test_appends_accept_every_safe_widening(spark):
    kinds = ["tinyint", "smallint", "int", "bigint", "double"]
    for i, have in enumerate(kinds):
        for want in kinds[i:]:
            target = spark.range(1).select(F.col("id").cast(want).alias("v"))
            got = tables.align_to_schema(spark.range(5, 6).select(F.col("id").cast(have).alias("v")), target.schema)
            assert got.dtypes == [("v", want)] and got.first().v == 5
    with pytest.raises(ValueError):
        tables.align_to_schema(spark.range(1).toDF("v"), spark.range(1).select(F.col("id").cast("int").alias("v")).schema)


def test_typed_insert_refuses_long_text_and_raises_other_failures(spark):
    fits = spark.createDataFrame([(1, "x" * 50)], "LocationID long, Zone string")
    assert tables.create_insert_select(spark, fits, "typed_zones").count() == 1
    for row in ((1, "x" * 50 + "  "), (1 << 40, "x")):
        assert tables.create_insert_select(spark, spark.createDataFrame([row], fits.schema), "typed_zones").count() == 0
    broken = fits.withColumn("Zone", F.when(F.length("Zone") > 1, F.raise_error(F.lit("storage is gone"))).otherwise("x"))
    with pytest.raises(Exception, match="storage is gone"):
        tables.create_insert_select(spark, broken, "typed_zones").count()


def test_existing_folders_and_broken_files_are_not_missing(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/in/folder.parquet")
    write(f"{scratch_dir}/in/broken.parquet", ["not Parquet"])
    requests = spark.createDataFrame([(1, "file", "in/folder.parquet"), (2, "file", "in/broken.parquet"), (3, "file", "in/none.csv")],
                                     "run_id long, loader string, file_path string")
    for root in (scratch_dir, f"file://{scratch_dir}"):
        errors = {r.run_id: r.error for r in scan_auto_format(requests, root).collect()}
        assert errors == {1: None, 2: "unreadable_file", 3: "missing_file"}


def test_a_table_that_grows_is_not_broadcast_any_more(spark, scratch_dir):
    path = f"{scratch_dir}/grown"

    def marked():
        return "ResolvedHint" in broadcast_if_small(spark.read.parquet(path), 10)._jdf.queryExecution().analyzed().toString()
    spark.range(5).write.parquet(path)
    assert marked()
    spark.range(1000).write.mode("overwrite").parquet(path)
    assert not marked()
