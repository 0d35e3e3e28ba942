"""Monthly files from web addresses: damaged ones are reported, and all others load."""

import gzip
import os

from farebox.plans import web_loads
from farebox.plans.web_loads import UNPARSEABLE, UNREACHABLE, load_months_from_web
from farebox.schemas import YELLOW_COLUMNS
from farebox.session import checkpoint_dir
from farebox.sources.url import read_url_text


def test_months_with_damaged_files_do_not_stop_the_others(spark, scratch_dir):
    header = ",".join(YELLOW_COLUMNS)
    line = ",".join("2024-01-01 00:00:00" if "datetime" in c else "N" if c == "store_and_fwd_flag" else "1" for c in YELLOW_COLUMNS)
    good = gzip.compress("\n".join([header, line, line, ""]).encode())
    served = {
        1: good,
        2: gzip.compress(f"{header}\n{line}\n1,2\n".encode()),  # a short line
        3: b"",                                                # an empty file
        4: good[:-20],                                          # a download that broke off
        5: b"not a gzip file",
        6: gzip.compress(b"a,b\n1,2\n"),                        # other columns
        7: gzip.compress(f"{header}\n{line.replace('1,', 'zz,', 1)}\n".encode()),
        8: gzip.compress(f"{header}\n".encode()),               # no lines
        10: good,
    }
    os.makedirs(f"{scratch_dir}/yellow")
    for month, data in served.items():
        with open(f"{scratch_dir}/yellow/yellow_tripdata_2024-{month:02d}.csv.gz", "wb") as f:
            f.write(data)
    report = load_months_from_web(spark, f"file://{scratch_dir}", [(2024, m) for m in range(1, 11)], "web_months").collect()
    errors = {int(r.source_file[-9:-7]): r.error for r in report}
    assert errors == {1: None, **dict.fromkeys(range(2, 8), UNPARSEABLE), 8: None, 9: UNREACHABLE, 10: None}
    rows = spark.table("web_months").select("source_file", "index").collect()
    assert sorted((r[0][-9:-7], r[1]) for r in rows) == [("01", 0), ("01", 1), ("10", 0), ("10", 1)]


def test_lines_of_one_address_are_typed_by_many_tasks_and_keep_their_positions(spark, scratch_dir):
    lines = [",".join("2024-01-01 00:00:00" if "datetime" in c else str(i) if c == "VendorID" else "1" for c in YELLOW_COLUMNS) for i in range(5000)]
    with open(f"{scratch_dir}/month.csv.gz", "wb") as f:
        f.write(gzip.compress("\n".join([",".join(YELLOW_COLUMNS), *lines, ""]).encode()))
    checkpoint_dir(spark)
    rows = web_loads._download(spark, f"file://{scratch_dir}/month.csv.gz", "yellow")
    assert sum(n > 0 for n in rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()) > 1
    assert sorted((r["index"], r.VendorID) for r in rows.collect()) == [(i, i) for i in range(5000)]


def test_quoted_empty_and_blank_lines_from_an_address(spark, scratch_dir):
    with open(f"{scratch_dir}/odd.csv", "w", encoding="utf-8", newline="") as f:
        f.write('a,b\r\n"x,""y""","two\nlines"\r\n\r\n,""\né, z')
    rows = read_url_text(spark, [f"file://{scratch_dir}/odd.csv"]).collect()
    assert [tuple(r) for r in rows] == [('x,"y"', "two\nlines"), (None, None), ("é", " z")]
