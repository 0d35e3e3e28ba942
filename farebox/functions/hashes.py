"""Short keys for whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(columns: Sequence[str]) -> Column:
    """A 128-bit key of the cells in `columns`, as a struct of two longs.

    Rows have the same key if all their cells are equal, nulls included.  The
    hash itself skips nulls, so each cell goes in with a mark of whether it is one.
    """
    cells = [part for c in columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return F.struct(F.xxhash64(*cells).alias("a"), F.xxhash64(*reversed(cells)).alias("b"))
