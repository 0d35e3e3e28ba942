"""CSV files with line breaks in quoted cells, against Python's reader and at every way to split them."""

import csv
import io
import random

import pytest

from farebox.plans import loads
from farebox.sources.csv import read_csv_inferred
from farebox.sources.quoted_lines import SPLIT_BYTES, has_quoted_line_breaks

# Made-up cells that look like headers, records or ends of records.
CELLS = ["", "plain", "a,b", '"', '""', 'say "hi"', "one\ntwo", "\n", "\r", "\r\n", "x\r\ny\rz\n", "id,text,n", '1,"a",2', "\n\n\n", " padded ", "back\\slash\\", "é\n日本", "'", '",\n"']


@pytest.fixture()
def split_bytes(spark):
    before = spark.conf.get(SPLIT_BYTES)
    yield lambda n: spark.conf.set(SPLIT_BYTES, str(n))
    spark.conf.set(SPLIT_BYTES, before)


def write_csv(path, rows, ending):
    text = io.StringIO(newline="")
    writer = csv.writer(text, lineterminator=ending, quoting=csv.QUOTE_NONNUMERIC)
    writer.writerow(["id", "text", "n"])
    writer.writerows(rows)
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(text.getvalue())
    return path


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_survive_every_split(spark, scratch_dir, split_bytes, ending):
    rng = random.Random(7)
    rows = [(i, rng.choice(CELLS) + rng.choice(CELLS), rng.choice(CELLS)) for i in range(400)]
    rows += [(400, "long\n" * 900, "x"), (401, "same\ntext", "x"), (401, "same\ntext", "x")]
    path = write_csv(f"{scratch_dir}/cells.csv", rows, ending)
    want = sorted((i, t or None, n or None) for i, t, n in rows)
    for n in (1 << 27, 3000, 701, 97):
        split_bytes(n)
        df = read_csv_inferred(spark, path)
        assert df.dtypes == [("id", "bigint"), ("text", "string"), ("n", "string")]
        assert sorted(map(tuple, df.collect()), key=repr) == sorted(want, key=repr)


def test_load_of_a_file_with_line_breaks(spark, scratch_dir):
    path = write_csv(f"{scratch_dir}/notes.csv", [(1, "a\nb", "NA"), (2, "c", "d\r\ne")], "\n")
    for _ in range(2):
        assert loads.ingest_file(spark, path, "notes") == 2
    assert sorted(map(tuple, spark.table("notes").collect())) == [(1, "a\nb", None), (2, "c", "d\r\ne")]
    with open(path, "a") as f:
        f.write('3,"one cell too many","x",4\n')
    with pytest.raises(Exception):
        loads.ingest_file(spark, path, "notes")
    assert spark.table("notes").count() == 2


def test_missing_cells_leave_whole_numbers_whole(spark, scratch_dir):
    path = write_csv(f"{scratch_dir}/gaps.csv", [(1, "5", "1.5"), (2, "NA", ""), (3, "", "2")], "\n")
    assert read_csv_inferred(spark, path).dtypes == [("id", "bigint"), ("text", "bigint"), ("n", "double")]


def test_only_breaks_inside_quotes_count(spark, scratch_dir):
    for text, want in (('a,b\r\n"1",2\r\n', False), ('a,b\n"x\ny",2\n', True), ('a,b\n"x\ry",2\n', True), ('a,b\r"1",2\r', False)):
        with open(f"{scratch_dir}/probe.csv", "w", newline="") as f:
            f.write(text)
        assert has_quoted_line_breaks(spark, [f"{scratch_dir}/probe.csv"]) is want
