"""Parsing of trip text cells into typed values.

Every parser first turns missing-value tokens into null.  A cell that is not
missing and does not parse is handled by `on_error`:

* ``"fail"``: the task raises, so the job fails and nothing is committed;
* ``"null"``: the cell becomes null.

The grammar is deliberately narrow and identical in both modes:

* integer codes are whole numbers, written with or without a ``.0`` fraction;
* money and distances are decimal numbers, optionally with an exponent;
* times are zone-less wall-clock ``YYYY-MM-DD HH:MM:SS``, so the session time
  zone never shifts them and a time that a daylight-saving change skips stays
  as written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.nulls import null_if_missing
from farebox.schemas import DOUBLE, LONG, NULL_TOKENS, STRING, TIMESTAMP, YELLOW_DECLARED

INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Prefix of the message a strict parse raises; loaders look for it to tell a
# data error apart from an infrastructure failure.
PARSE_ERROR_MARKER = "farebox: unparseable cell"

FAIL = "fail"
NULL = "null"


def _parsed(kind: str, cell: Column) -> Column:
    """Typed value of a non-missing cell, or null if it does not parse."""
    if kind == LONG:
        whole = F.substring_index(cell, ".", 1)
        return F.when(cell.rlike(INTEGER_TEXT), whole.try_cast("long"))
    if kind == DOUBLE:
        return F.when(cell.rlike(DECIMAL_TEXT), cell.try_cast("double"))
    if kind == TIMESTAMP:
        return F.when(cell.rlike(TIMESTAMP_TEXT), cell.try_cast("timestamp_ntz"))
    if kind == STRING:
        return cell
    raise ValueError(f"unknown value kind {kind!r}")


def parse_cell(cell: Column, kind: str, name: str, on_error: str = FAIL) -> Column:
    """Parse one text cell into `kind`, after turning missing-value tokens into null."""
    value = null_if_missing(cell)
    parsed = _parsed(kind, value)
    if kind == STRING or on_error == NULL:
        return parsed
    if on_error != FAIL:
        raise ValueError(f"on_error must be {FAIL!r} or {NULL!r}")
    message = F.concat(F.lit(f"{PARSE_ERROR_MARKER} in {name} ({kind}): '"), value, F.lit("'"))
    return F.when(value.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def canonical_text(cell: Column, kind: str) -> Column:
    """One text for all ways to write a value: null if missing, the cell as it is if it does not parse."""
    value = null_if_missing(cell)
    return F.coalesce(_parsed(kind, value).cast("string"), value)


def cell_is_bad(cell: Column, kind: str) -> Column:
    """True where a cell is neither missing nor parseable as `kind`."""
    value = null_if_missing(cell)
    return value.isNotNull() & _parsed(kind, value).isNull()


def parse_columns(df: DataFrame, kinds: dict[str, str], on_error: str = FAIL) -> DataFrame:
    """Parse the named text columns in place; other columns pass through unchanged.

    Three projections, each reading the one before: the cell with missing
    tokens turned into null, its parsed value, and (strict mode) the check
    that a present cell parsed.  Catalyst keeps them apart because the
    expressions are not cheap, so each cell is tested and parsed once.
    """
    if on_error not in (FAIL, NULL):
        raise ValueError(f"on_error must be {FAIL!r} or {NULL!r}")
    present = {c: f"__present_{i}" for i, c in enumerate(kinds)}
    parsed = {c: f"__parsed_{i}" for i, c in enumerate(kinds)}
    cells = df.select("*", *[null_if_missing(F.col(c)).alias(present[c]) for c in kinds])
    values = cells.select("*", *[_parsed(kinds[c], F.col(present[c])).alias(parsed[c]) for c in kinds])
    out = []
    for c in df.columns:
        if c not in kinds:
            out.append(F.col(c))
            continue
        value = F.col(parsed[c])
        if on_error == FAIL and kinds[c] != STRING:
            message = F.concat(F.lit(f"{PARSE_ERROR_MARKER} in {c} ({kinds[c]}): '"), F.col(c), F.lit("'"))
            bad = F.col(present[c]).isNotNull() & value.isNull()
            value = F.when(bad, F.raise_error(message)).otherwise(value)
        out.append(value.alias(c))
    return values.select(*out)


def typed_frame(df: DataFrame, declared=YELLOW_DECLARED, on_error: str = FAIL, keep: Iterable[str] = ()) -> DataFrame:
    """`keep` columns unchanged, then the declared columns typed, in declared order."""
    names = [n for n, _ in declared]
    return parse_columns(df.select(*keep, *names), dict(declared), on_error)


def parse_timestamps(df: DataFrame, columns: Iterable[str], on_error: str = FAIL) -> DataFrame:
    """Turn the named text columns into zone-less timestamps."""
    return parse_columns(df, {c: TIMESTAMP for c in columns}, on_error)


def cast_columns(df: DataFrame, kinds: dict[str, str], on_error: str = FAIL) -> DataFrame:
    """Cast the named text columns to nullable long or double (text columns stay text)."""
    return parse_columns(df, kinds, on_error)


def yellow_kinds(include_times: bool = True) -> dict[str, str]:
    """Declared kind of each yellow column, optionally leaving the time columns as text."""
    return {n: k for n, k in YELLOW_DECLARED if include_times or k != TIMESTAMP}


def typed_yellow(df: DataFrame, on_error: str = FAIL, keep: Iterable[str] = ()) -> DataFrame:
    """Project yellow text columns to their declared types, in declared order.

    Columns listed in `keep` come first, unchanged.
    """
    return typed_frame(df, YELLOW_DECLARED, on_error, keep)


def parse_and_flag(df: DataFrame, declared=YELLOW_DECLARED, keep: Iterable[str] = ()) -> DataFrame:
    """Typed declared columns (lenient) plus bad_column and bad_value, parsing each cell once.

    bad_column names the first declared column whose cell is neither missing
    nor parseable, and bad_value holds that cell's text; both are null for a
    good line.
    """
    pairs = list(declared)
    keep = list(keep)
    typed = [f"__typed_{i}" for i in range(len(pairs))]
    staged = df.select(*keep, *[n for n, _ in pairs],
                       *[_parsed(k, null_if_missing(F.col(n))).alias(t) for (n, k), t in zip(pairs, typed)])
    flags = [F.col(t).isNull() & ~F.col(n).isNull() & ~F.col(n).isin(*NULL_TOKENS) if k != STRING else F.lit(False)
             for (n, k), t in zip(pairs, typed)]
    bad_column = F.coalesce(*[F.when(f, F.lit(n)) for (n, _), f in zip(pairs, flags)])
    bad_value = F.coalesce(*[F.when(f, F.col(n)) for (n, _), f in zip(pairs, flags)])
    return staged.select(*keep, *[F.col(t).alias(n) for (n, _), t in zip(pairs, typed)],
                         bad_column.alias("bad_column"), bad_value.alias("bad_value"))
