"""Parsers that convert text cells to numbers, dates and timestamps.

Spark's casts accept values that are invalid in the sources: ``NaN``, ``1e3``, ``7d``, a bare year.
Each parser therefore validates the format before casting. Spaces around a value are ignored and
empty cells become null. Unparseable cells become null, or raise an error if ``strict`` is set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnan,
    lit,
    raise_error,
    replace,
    when,
)

from hydrospark.functions import ColumnOrName, as_column

# Rain depths are decimals so that their sums are exact and independent of row order. Spark's
# maximum precision is 38, which leaves five digits of headroom for those sums.
DEPTH_TYPE = "decimal(33,18)"
DEPTH_SUM_TYPE = "decimal(38,18)"

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*|\.\d+)"
_COMMA_NUMBER_PATTERN = r"[+-]?(?:\d++[.,]?\d*|[.,]\d+)"
# As above, but limited to the digits that fit `DEPTH_TYPE`, ignoring leading and trailing zeros.
_DEPTH_PATTERN = r"[+-]?(?=[.,]?\d)0*+\d{0,15}+(?:[.,]\d{0,18}+0*+)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d(?:\.\d{1,6})?"

# Gauges report this in dry weather, so it is by far the most common value.
_NO_RAIN = "0,0"


def text(cell: ColumnOrName) -> Column:
    """Return the cell unchanged, or null if it is empty."""
    cell = as_column(cell)
    return when(cell != "", cell)


def is_non_empty(cell: ColumnOrName) -> Column:
    """Check whether the cell is neither null nor empty. Never returns null."""
    cell = as_column(cell)
    return cell.isNotNull() & (cell != "")


def is_unparseable(cell: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Check whether the cell is non-empty but failed to parse. Never returns null."""
    return is_non_empty(cell) & as_column(parsed).isNull()


def without_nan(number: ColumnOrName) -> Column:
    """Replace NaN with null in a double column."""
    return when(~isnan(number), as_column(number))


def is_number(cell: ColumnOrName) -> Column:
    """Check whether the cell is an optional sign and digits with at most one decimal point."""
    return _matches_pattern(as_column(cell), _NUMBER_PATTERN)


def parse_number(cell: ColumnOrName, strict: bool = False) -> Column:
    """Parse a cell that satisfies `is_number` as a double."""
    cell = as_column(cell)
    parsed = when(is_number(cell), cell.try_cast("double"))
    return _require_parsed(cell, parsed, "number") if strict else parsed


def parse_comma_number(cell: ColumnOrName) -> Column:
    """Parse a number with a decimal comma or point to the nearest double."""
    cell = as_column(cell)
    return when(
        _matches_pattern(cell, _COMMA_NUMBER_PATTERN),
        _normalize_decimal_separator(cell).cast("double"),
    )


def is_negative(cell: ColumnOrName) -> Column:
    """Check whether a valid number is negative, using its text so tiny values are not missed."""
    return as_column(cell).rlike(r"^ *-[0.,]*[1-9]")


def parse_decimal_comma(cell: ColumnOrName, strict: bool = False) -> Column:
    """Parse a rain depth with a decimal comma or point as an exact decimal.

    A valid number with too many digits for `DEPTH_TYPE` fails the job instead of losing precision.
    """
    cell = as_column(cell)
    error_message = concat(
        lit("rain depth beyond 15 whole digits or 18 decimals: "), cell
    )
    parsed = (
        when(cell == _NO_RAIN, lit(0).cast(DEPTH_TYPE))
        .when(
            _matches_pattern(cell, _DEPTH_PATTERN),
            _normalize_decimal_separator(cell).cast(DEPTH_TYPE),
        )
        .when(_matches_pattern(cell, _COMMA_NUMBER_PATTERN), raise_error(error_message))
    )
    return _require_parsed(cell, parsed, "rain depth") if strict else parsed


def parse_date(cell: ColumnOrName, strict: bool = False) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    cell = as_column(cell)
    parsed = when(_matches_pattern(cell, _DATE_PATTERN), cell.try_cast("date"))
    return _require_parsed(cell, parsed, "date") if strict else parsed


def parse_time(cell: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits as ``timestamp_ntz``."""
    cell = as_column(cell)
    parsed = when(
        _matches_pattern(cell, _TIMESTAMP_PATTERN), cell.try_cast("timestamp_ntz")
    )
    return _require_parsed(cell, parsed, "time") if strict else parsed


def reading_date(cell: ColumnOrName, strict: bool = False) -> Column:
    """Parse a timestamp and return its date in the gauge's local time."""
    return parse_time(cell, strict).cast("date")


def _matches_pattern(cell: Column, pattern: str) -> Column:
    return cell.rlike(rf"^ *{pattern} *\z")


def _normalize_decimal_separator(cell: Column) -> Column:
    return replace(cell, lit(","), lit("."))


def _require_parsed(cell: Column, parsed: Column, type_name: str) -> Column:
    parse_error = raise_error(concat(lit(f"unreadable {type_name}: "), cell))
    return coalesce(parsed, when(is_non_empty(cell), parse_error))
