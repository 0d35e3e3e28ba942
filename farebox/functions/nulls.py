"""Missing-value handling for text cells and floating-point values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schemas import NULL_TOKENS


def is_missing(cell: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True where a text cell is null or exactly one of the missing-value tokens."""
    return cell.isNull() | cell.isin(*tokens)


def null_if_missing(cell: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The cell, or null where it holds a missing-value token (exact, case-sensitive)."""
    return F.when(~cell.isin(*tokens), cell)


def normalize_nulls(df: DataFrame, columns: Iterable[str], tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Turn missing-value tokens in the named text columns into nulls, keeping column order."""
    names = set(columns)
    tokens = tuple(tokens)
    return df.select(
        *[null_if_missing(F.col(c), tokens).alias(c) if c in names else F.col(c) for c in df.columns]
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating-point column; text is never touched."""
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    return df.select(
        *[F.nanvl(F.col(f"`{c}`"), F.lit(None).cast("double")).alias(c) if c in floats else F.col(f"`{c}`")
          for c in df.columns]
    )
