"""Column-level functions: missing values, parsing, money measures and calendar keys."""

from farebox.functions.measures import in_range, money_avg, money_sum, month_start, ntz_literal, on_day, pickup_date
from farebox.functions.nulls import is_missing, nan_to_null, normalize_nulls, null_if_missing
from farebox.functions.parse import (
    FAIL,
    NULL,
    PARSE_ERROR_MARKER,
    cast_columns,
    cell_is_bad,
    parse_and_flag,
    parse_cell,
    parse_columns,
    parse_timestamps,
    typed_yellow,
    yellow_kinds,
)

__all__ = [
    "FAIL", "NULL", "PARSE_ERROR_MARKER", "cell_is_bad",
    "in_range", "is_missing", "money_avg", "money_sum", "month_start", "nan_to_null", "ntz_literal",
    "null_if_missing", "on_day", "parse_and_flag", "parse_cell", "parse_columns",
    "pickup_date", "typed_yellow", "yellow_kinds",
]
