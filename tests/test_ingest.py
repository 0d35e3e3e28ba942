"""Readers and loaders on small files written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from farebox.functions.parse import FAIL, NULL, parse_columns
from farebox.plans import loads
from farebox.schemas import NULL_TOKENS, YELLOW_COLUMNS
from farebox.sinks import tables
from farebox.sources import csv

HEADER = ",".join(YELLOW_COLUMNS)


def yellow_line(vendor="2", pickup="2024-01-05 10:00:00", passengers="1.0", distance="1.25", total="12.50"):
    cells = [vendor, pickup, "2024-01-05 10:20:00", passengers, distance, "1", "N", "161", "236", "1",
             "9.30", "1.00", "0.50", "1.00", "0.00", "1.00", total, "2.50"]
    return ",".join(cells)


def write(path, lines, header=HEADER, compress=False, crlf=False):
    end = "\r\n" if crlf else "\n"
    text = end.join([header, *lines]) + end
    if compress:
        with gzip.open(path, "wt", newline="") as f:
            f.write(text)
    else:
        with open(path, "w", newline="") as f:
            f.write(text)
    return path


def test_header_binds_by_name_not_position(spark, scratch_dir):
    names = list(reversed(YELLOW_COLUMNS))
    cells = yellow_line().split(",")
    line = ",".join(reversed(cells))
    path = write(os.path.join(scratch_dir, "rev.csv"), [line], header=",".join(names))
    row = csv.read_csv_typed(spark, path).collect()[0]
    assert row.VendorID == 2 and row.PULocationID == 161 and row.total_amount == 12.5


def test_every_null_token_becomes_null_and_lookalikes_stay_text(spark):
    # Made-up cells: the 19 tokens plus near misses.
    values = list(NULL_TOKENS) + ["NV", "Unknown", " NA", "na"]
    df = spark.createDataFrame([(v,) for v in values], "flag string")
    got = [r.flag for r in parse_columns(df, {"flag": "string"}, FAIL).collect()]
    assert got[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == ["NV", "Unknown", " NA", "na"]


def test_integers_accept_whole_fractions_and_reject_others(spark):
    # Made-up cells, some deliberately malformed.
    df = spark.createDataFrame([("1",), ("1.0",), ("",), ("1.5",), ("zz",)], "v string")
    lenient = [r.v for r in parse_columns(df, {"v": "long"}, NULL).collect()]
    assert lenient == [1, 1, None, None, None]
    with pytest.raises(Exception, match="unparseable cell"):
        parse_columns(df, {"v": "long"}, FAIL).collect()


def test_times_are_wall_clock_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2021-03-14 02:30:00",)], "t string")
    row = parse_columns(df, {"t": "timestamp"}, FAIL).collect()[0]
    assert row.t == dt.datetime(2021, 3, 14, 2, 30)


def test_quoted_fields_crlf_and_gzip_match_plain(spark, scratch_dir):
    quoted = yellow_line().replace("N", '"say ""N"", ok"', 1)
    lines = [yellow_line(vendor=str(i % 2 + 1)) for i in range(50)] + [quoted]
    plain = write(os.path.join(scratch_dir, "m.csv"), lines, crlf=True)
    packed = write(os.path.join(scratch_dir, "m.csv.gz"), lines, compress=True)
    a = csv.read_csv_typed(spark, plain).collect()
    b = csv.read_csv_typed(spark, packed).collect()
    assert sorted(a) == sorted(b) and len(a) == 51
    assert any(r.store_and_fwd_flag == 'say "N", ok' for r in a)


def test_row_index_is_dense_and_in_file_order_across_splits(spark, scratch_dir):
    lines = [yellow_line(total=f"{i}.00") for i in range(20000)]
    path = write(os.path.join(scratch_dir, "big.csv"), lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = csv.read_csv_indexed(spark, path).select("index", "total_amount").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r["index"] for r in rows) == list(range(20000))
    assert all(float(r.total_amount) == r["index"] for r in rows)


def test_first_rows_never_parse_later_lines(spark, scratch_dir):
    # Made-up lines; the last one is deliberately malformed.
    lines = [yellow_line(total=f"{i}.00") for i in range(150)] + [yellow_line(vendor="zz")]
    path = write(os.path.join(scratch_dir, "first.csv"), lines)
    rows = csv.read_csv_first_rows(spark, path, 100).collect()
    assert sorted(r["index"] for r in rows) == list(range(100))


def test_inferred_types_keep_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "z.csv")
    with open(path, "w") as f:
        f.write('"id","ratio","when","name"\n1,1,2024-01-01,"a"\n2,NA,2024-01-02,"NA"\n3,2.5,,"b,c"\n')
    df = csv.read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"id": "bigint", "ratio": "double", "when": "string", "name": "string"}
    assert [tuple(r) for r in df.orderBy("id").collect()] == [
        (1, 1.0, "2024-01-01", "a"), (2, None, "2024-01-02", None), (3, 2.5, None, "b,c")]


def test_missing_file_fails_before_the_target_is_touched(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        loads.ingest_file(spark, os.path.join(scratch_dir, "nope.csv"), "never_created")
    assert not spark.catalog.tableExists("never_created")


def test_failed_monthly_load_keeps_previous_rows(spark, scratch_dir):
    # Made-up files; the second holds a deliberately malformed cell.
    good = write(os.path.join(scratch_dir, "good.csv.gz"), [yellow_line() for _ in range(5)], compress=True)
    bad = write(os.path.join(scratch_dir, "bad.csv.gz"), [yellow_line(), yellow_line(passengers="1.5")],
                compress=True)
    assert loads.ingest_monthly_trips(spark, good, "monthly_target") == 5
    with pytest.raises(Exception, match="unparseable cell"):
        loads.ingest_monthly_trips(spark, bad, "monthly_target")
    assert spark.table("monthly_target").count() == 5
    assert sorted(r["index"] for r in spark.table("monthly_target").collect()) == list(range(5))


def test_header_only_csv_loads_an_empty_table(spark, scratch_dir):
    path = write(os.path.join(scratch_dir, "empty.csv"), [])
    assert loads.ingest_file(spark, path, "empty_target") == 0
    assert spark.table("empty_target").count() == 0
    assert spark.table("empty_target").columns == list(YELLOW_COLUMNS)


def test_replace_twice_equals_replace_once(spark):
    df = spark.range(10).withColumnRenamed("id", "x")
    tables.replace_table(spark, df, "twice")
    tables.replace_table(spark, df, "twice")
    assert spark.table("twice").count() == 10


def test_zero_byte_csv_fails_before_the_target_is_touched(spark, scratch_dir):
    path = os.path.join(scratch_dir, "zero.csv")
    open(path, "w").close()
    with pytest.raises(ValueError):
        loads.ingest_file(spark, path, "zero_target")
    assert not spark.catalog.tableExists("zero_target")


def test_quoted_tokens_are_missing_and_last_line_needs_no_newline(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tokens.csv")
    with open(path, "w", newline="") as f:
        f.write('code,label\n"NA","N/A"\nNA,Unknown\n"7","NV"')
    rows = [tuple(r) for r in csv.read_csv_inferred(spark, path).collect()]
    assert sorted(rows, key=repr) == sorted([(None, None), (None, "Unknown"), (7, "NV")], key=repr)


def test_positions_follow_a_file_replaced_in_the_same_session(spark, scratch_dir):
    path = os.path.join(scratch_dir, "again.csv")
    write(path, [yellow_line(total=f"{i}.00") for i in range(3)])
    assert sorted(r["index"] for r in csv.read_csv_indexed(spark, path).collect()) == [0, 1, 2]
    write(path, [yellow_line(total=f"{i}.00") for i in range(5)])
    rows = csv.read_csv_indexed(spark, path).collect()
    assert sorted((r["index"], r.total_amount) for r in rows) == [(i, f"{i}.00") for i in range(5)]


def test_strict_parsing_fails_whatever_the_ansi_setting(spark):
    # Made-up cells; '1.5' is deliberately not a whole number.
    df = spark.createDataFrame([("1",), ("1.5",)], "v string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            with pytest.raises(Exception, match="unparseable cell"):
                parse_columns(df, {"v": "long"}, FAIL).collect()
            assert [r.v for r in parse_columns(df, {"v": "long"}, NULL).collect()] == [1, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
