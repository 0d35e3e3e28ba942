"""CSV readers: declared types bound by header name, inferred types, row positions.

All readers read cells as text first, with a doubled quote as the escape of a
quote (so a quoted cell holding a comma or a quote stays one field), then type
the cells with Spark column expressions.  A declared schema is matched to the
header by name: every file's header is checked against the names read from
the first file, so a file whose header differs fails the read instead of
silently shifting values between columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.nulls import normalize_nulls
from farebox.functions.parse import DECIMAL_TEXT, FAIL, typed_frame
from farebox.schemas import YELLOW_DECLARED
from farebox.session import broadcast_if_small, checkpoint_dir
from farebox.sources.quoted_lines import has_quoted_line_breaks, read_quoted_csv

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "FAILFAST"}

HEADER_MISMATCH = "CSV header does not match the declared columns"

WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+$"


def _paths(paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def column_names(header: Sequence[str]) -> list[str]:
    """Names for the cells of a header as Spark gives them: `_c<position>` for an empty one, a position after a repeated one."""
    lower = [h.lower() for h in header]
    return [f"_c{i}" if not h else f"{h}{i}" if lower.count(h.lower()) > 1 else h for i, h in enumerate(header)]


def header_names(spark: SparkSession, paths) -> list[str]:
    """Column names from the header of the first file (reads one line); an empty file has none and fails.

    An empty name becomes `_c` and its position; a repeated one gets its position as a suffix.
    """
    names = spark.read.options(**CSV_OPTIONS).csv(_paths(paths)[0]).columns
    if not names:
        raise ValueError(f"no header line in {paths}")
    return names


def read_csv_text(spark: SparkSession, paths, names: Sequence[str] | None = None, line_breaks: bool = False) -> DataFrame:
    """Every cell as text under the header's names; an empty cell is null.

    With `line_breaks`, quoted cells may hold line breaks.

    With several files, each is read under its own header and the columns are
    matched by name, so their order may differ; a file with other names fails.
    `names` gives the order of the result (default: the first file's).
    """
    files = _paths(paths)
    by_header: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(max_workers=8) as pool:
        for path, own in zip(files, pool.map(lambda f: tuple(header_names(spark, f)), files)):
            by_header.setdefault(own, []).append(path)
    names = list(names or next(iter(by_header)))
    parts = []
    for own, same in by_header.items():
        check_header(own, names)
        schema = T.StructType([T.StructField(n, T.StringType(), True) for n in own])
        part = read_quoted_csv(spark, same, schema, CSV_OPTIONS) if line_breaks else spark.read.schema(schema).options(**CSV_OPTIONS).csv(same)
        parts.append(part if len(by_header) == 1 and list(own) == names else
                     part.select(*[F.col(f"`{n}`") for n in names]))
    return reduce(DataFrame.unionByName, parts)


def read_csv_lines(spark: SparkSession, paths, names: Sequence[str], flag: str = "malformed") -> DataFrame:
    """Like `read_csv_text`, but a bad line or file is marked in the boolean column `flag` instead of failing the read.

    Marked are lines with too few or too many fields, and every line of a file
    whose header lacks one of `names` or has others.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    files = _paths(paths)
    with ThreadPoolExecutor(max_workers=8) as pool:
        for path, own in zip(files, pool.map(lambda f: tuple(spark.read.options(**CSV_OPTIONS).csv(f).columns), files)):
            by_header.setdefault(own if sorted(own) == sorted(names) else (), []).append(path)
    parts = []
    for own, same in by_header.items():
        if own:
            schema = T.StructType([T.StructField(n, T.StringType(), True) for n in (*own, "__line")])
            part = (spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
                         .option("columnNameOfCorruptRecord", "__line").option("columnPruning", "false").csv(same))
            cells, bad = [F.col(f"`{n}`") for n in names], F.col("__line").isNotNull()
        else:
            part, cells, bad = spark.read.text(same), [F.lit(None).cast("string").alias(n) for n in names], F.lit(True)
        parts.append(part.select(*cells, bad.alias(flag), F.col("_metadata.file_path").alias("file_path")))
    return reduce(DataFrame.unionByName, parts)


def check_header(names: Sequence[str], declared: Sequence[str]) -> None:
    if sorted(names) != sorted(declared):
        missing = sorted(set(declared) - set(names))
        extra = sorted(set(names) - set(declared))
        raise ValueError(f"{HEADER_MISMATCH} (missing {missing}, unexpected {extra})")


def read_csv_typed(spark: SparkSession, paths, declared=YELLOW_DECLARED, on_error: str = FAIL) -> DataFrame:
    """Read CSV files with declared types, bound by header name, in declared order.

    Missing-value tokens become null; integer columns accept '2' and '2.0';
    times are zone-less.  With ``on_error="fail"`` an unparseable cell fails
    the job when the rows are written or collected.
    """
    names = header_names(spark, paths)
    check_header(names, [n for n, _ in declared])
    return typed_frame(read_csv_text(spark, paths, names), declared, on_error)


def with_row_index(raw: DataFrame, name: str = "index") -> DataFrame:
    """Add each line's 0-based position within its file, continuous across splits.

    `raw` must come straight from a file scan.  The lines are first written to
    the checkpoint folder with their split and their place in it, in one scan,
    so that the counts of the splits and the lines can never come from
    different layouts.  A small table of row counts per (file, split start)
    then gives each split's offset in its file by a running sum.  A line whose
    split has no offset fails the job.  No global sort or single-partition
    window over the rows is involved.
    """
    columns = raw.columns
    checkpoint_dir(raw.sparkSession)
    tagged = raw.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
    ).checkpoint()
    splits = tagged.groupBy("__file", "__block").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("__file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("__file", "__block", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__offset"))
    joined = tagged.join(broadcast_if_small(offsets), ["__file", "__block"], "left")
    lost = F.raise_error(F.concat(F.lit("no offset for a split of "), F.col("__file")))
    position = F.when(F.col("__offset").isNull(), lost).otherwise(F.col("__offset") + F.col("__id")).cast("long")
    return joined.select(position.alias(name), *[F.col(f"`{c}`") for c in columns])


def read_csv_indexed(spark: SparkSession, path: str, name: str = "index") -> DataFrame:
    """Text cells of one CSV file (plain or gzipped) with each line's 0-based position."""
    return with_row_index(read_csv_text(spark, path), name)


def read_csv_first_rows(spark: SparkSession, path: str, n: int = 100, declared=YELLOW_DECLARED,
                        on_error: str = FAIL) -> DataFrame:
    """Exactly the first `n` data lines of a CSV file in file order, typed, with their position.

    For previews and trial loads: the lines are fetched to the driver, and
    Spark reads a file's splits from the first on only until it has them.
    Cells after them are never parsed.
    """
    names = header_names(spark, path)
    check_header(names, [c for c, _ in declared])
    lines = read_csv_text(spark, path, names).limit(n).collect()
    numbered = spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], "index long, " + ", ".join(f"`{c}` string" for c in names))
    return typed_frame(numbered, declared, on_error, keep=["index"])


def infer_column_types(text: DataFrame) -> list[str]:
    """Type of each text column, in order, from all its non-missing values (one aggregate pass).

    All whole numbers that fit in 64 bits: long, even if some cells are missing.
    All numbers that a double holds as written: double.  Anything else,
    date-like text and longer whole numbers included: string.
    """
    checks = []
    for i, c in enumerate(text.columns):
        value = F.col(f"`{c}`")
        whole = value.rlike(WHOLE_NUMBER_TEXT)
        exact = value.try_cast("double").try_cast("decimal(38,0)") == value.try_cast("decimal(38,0)")
        checks.append(F.bool_and(F.when(value.isNotNull(), whole & value.try_cast("long").isNotNull())).alias(f"long{i}"))
        checks.append(F.bool_and(value.rlike(DECIMAL_TEXT) & (~whole | F.coalesce(exact, F.lit(False)))).alias(f"double{i}"))
    verdict = text.agg(*checks).first()
    return ["long" if verdict[f"long{i}"] is not False else "double" if verdict[f"double{i}"] else "string"
            for i in range(len(text.columns))]


def apply_inferred_types(text: DataFrame) -> DataFrame:
    """Normalize missing-value tokens, infer types over the whole input and cast to them."""
    names = text.columns
    safe = text.toDF(*[f"c{i}" for i in range(len(names))])  # a name may hold dots or quotes
    normalized = normalize_nulls(safe, safe.columns)
    kinds = infer_column_types(normalized)
    return normalized.select(*[F.col(c).cast(k).alias(c) for c, k in zip(safe.columns, kinds)]).toDF(*names)


def read_csv_inferred(spark: SparkSession, paths) -> DataFrame:
    """Read CSV files with a header, types inferred from all values, missing-value tokens null.

    Quoted cells may hold line breaks; files without any are read in the plain, cheaper way.
    """
    return apply_inferred_types(read_csv_text(spark, paths, line_breaks=has_quoted_line_breaks(spark, _paths(paths))))
