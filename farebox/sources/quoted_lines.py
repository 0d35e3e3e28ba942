"""CSV files whose quoted cells hold line breaks, read by many tasks.

A line break ends a record only where an even number of quotes stands before
it.  One pass counts the quotes of every split of a file, so that each task
knows whether its split begins inside a cell.  A second pass joins lines into
records.  The pieces of records that reach over the border of a split are few,
and are put together afterwards.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import checkpoint_dir, unique_suffix

# The function that joins lines travels with its tasks, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECES = "file string, block long, opens boolean, whole boolean, first boolean, record string"
SPLIT_BYTES, LEAST_SPLITS = "spark.sql.files.maxPartitionBytes", "spark.sql.files.minPartitionNum"


def _quotes(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def _lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """Lines between line feeds; carriage returns stay."""
    return spark.read.option("lineSep", "\n").text(files)


def has_quoted_line_breaks(spark: SparkSession, files: list[str]) -> bool:
    """Whether a quoted cell of any file holds a line feed or a carriage return.  Stops at the first one."""
    value = F.col("value")
    quoted = F.filter(F.split(value, '"', -1), lambda _, i: i % 2 == 1)
    inner_return = F.contains(value, F.lit("\r")) & F.contains(value, F.lit('"')) & F.exists(quoted, lambda x: F.contains(x, F.lit("\r")))
    return not _lines(spark, files).where((_quotes(value) % 2 == 1) | inner_return).isEmpty()


def _join_lines(begins_inside: dict[tuple[str, int], bool]):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, inside, held = None, False, []
        opens = first = True  # of the record at hand: whether it began in this split, and whether it is the file's first

        def rows(records: list | pa.Array, opened: bool, done: bool) -> pa.RecordBatch:
            n, later = len(records), [True] * (len(records) - 1)
            return pa.RecordBatch.from_arrays(
                [pa.array([place[0]] * n, pa.string()), pa.array([place[1]] * n, pa.int64()), pa.array([opened, *later]),
                 pa.array([opened and done, *later]), pa.array([first, *[False] * (n - 1)]), pa.array(records, pa.string())],
                [f.split()[0] for f in PIECES.split(", ")])

        for batch in batches:
            files, blocks = (batch.column(i) for i in (1, 2))
            new = np.flatnonzero(np.append(True, np.diff(blocks.to_numpy()) != 0) | np.append(
                True, pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)))
            for a, b in zip(new.tolist(), [*new[1:].tolist(), len(batch)]):
                own = files[a].as_py(), blocks[a].as_py()
                if own != place:
                    if held:  # the record goes on in the next split
                        yield rows(["\n".join(held)], opens, False)
                    place, inside, held = own, begins_inside[own], []
                    opens, first = not inside, own[1] == 0
                lines = batch.column(0).slice(a, b - a)
                odd = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside) % 2
                ends = np.flatnonzero(odd == 0)
                if len(ends):
                    records = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends + 1), pa.int32()), lines.slice(0, ends[-1] + 1)), "\n")
                    if held:
                        records = pa.concat_arrays([pa.array(["\n".join([*held, records[0].as_py()])], pa.string()), records.slice(1)])
                    yield rows(records, opens, True)
                    held, opens, first = [], True, False
                    lines = lines.slice(ends[-1] + 1)
                held += lines.to_pylist()
                inside = bool(odd[-1])
        if held:
            yield rows(["\n".join(held)], opens, False)
    return join


def read_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """The records of CSV files after their headers, as text in the column `record`; blank lines are left out.

    All records are written to the checkpoint folder once.  How files are split
    is fixed for both passes, and has no effect on the result.
    """
    fixed = spark.newSession()
    fixed.conf.set(SPLIT_BYTES, spark.conf.get(SPLIT_BYTES))
    fixed.conf.set(LEAST_SPLITS, str(spark.sparkContext.defaultParallelism))
    lines = _lines(fixed, files).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "block").agg(F.sum(_quotes(F.col("value"))).alias("quotes"))
    inside = {(r.file, r.block): r.inside for r in splits.select(  # one row for each split
        "file", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside")).collect()}
    folder = f"{checkpoint_dir(spark).rstrip('/')}/records-{unique_suffix()}"
    lines.mapInArrow(_join_lines(inside), PIECES).write.parquet(folder)

    found = spark.read.schema(PIECES).parquet(folder)
    order = Window.partitionBy("file").orderBy("block", "opens")  # a split's last piece opens a record, its first may end one
    pieces = found.where("NOT whole").withColumn("n", F.sum(F.col("opens").cast("int")).over(order))
    joined = pieces.groupBy("file", "n").agg(F.bool_or("first").alias("first"), F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("block", "opens", "record"))), lambda x: x["record"]), "\n").alias("record"))
    records = found.where("whole").select("first", "record").unionByName(joined.select("first", "record")).where("NOT first")
    text = F.col("record")
    ended = F.when(F.endswith(text, F.lit("\r")), F.left(text, F.length(text) - 1)).otherwise(text)
    return records.select(ended.alias("record")).where("record <> ''")


def read_quoted_csv(spark: SparkSession, files: list[str], schema: T.StructType, options: dict[str, str]) -> DataFrame:
    """Cells of CSV files with line breaks in quoted cells, all as text, kept as they are written."""
    plain = ", ".join(f"c{i} string" for i in range(len(schema)))
    wanted = {k: v for k, v in options.items() if k != "header"} | {"multiLine": "true", "lineSep": "\n"}
    cells = read_records(spark, files).select(F.from_csv("record", plain, wanted).alias("cells"))
    return cells.select("cells.*").toDF(*schema.names)
