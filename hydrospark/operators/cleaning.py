"""From source text to typed rows. Nothing is imputed, corrected or dropped."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when

from hydrospark.functions import cells, prevent_pushdown
from hydrospark.operators.fields import count_true
from hydrospark.schemas import (
    DEPTH,
    FIELD_SOURCE,
    INGESTED_AT,
    MEASURES,
    RAW_DEPTH,
    RAW_TIME,
    READING_TIME,
    SAMPLE_DATE,
    SHEET_CELLS,
    SOURCE,
    STATION,
)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Turn empty text and NaN, the sources' other ways of saying "nothing", into null."""
    cleaners = {"string": cells.text, "double": cells.without_nan}
    return df.withColumns(
        {name: cleaners[kind](name) for name, kind in df.dtypes if kind in cleaners}
    )


def parse_sheet_column(name: str) -> Column:
    """A sheet column read as its declared type."""
    if name == SAMPLE_DATE:
        return cells.parse_date(name)
    return cells.parse_number(name) if name in MEASURES else cells.text(name)


def parse_samples(sheets: DataFrame) -> DataFrame:
    """Sheet lines with a date and double measures; empty and unreadable cells become null."""
    return sheets.withColumns({name: parse_sheet_column(name) for name in SHEET_CELLS})


def parse_samples_with_error_counts(sheets: DataFrame) -> DataFrame:
    """`typed_samples`, with each line's number of ``unreadable_cells``."""
    parsed = (SAMPLE_DATE, *MEASURES)
    written = count_true(cells.is_non_empty(name) for name in parsed)
    read = count_true(col(name).isNotNull() for name in parsed)
    return parse_samples(sheets.withColumn("unreadable_cells", written)).withColumn(
        "unreadable_cells", col("unreadable_cells") - read
    )


def parse_readings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """The gauge lines that name a station, with ``reading_time`` and an exact ``rain_mm``.

    An unreadable cell becomes null, or fails the job if ``strict``.
    """
    named = _with_reading_time(lines.filter(col(STATION) != ""), strict)
    depth = cells.parse_decimal_comma(RAW_DEPTH, strict)
    return named.withColumn(DEPTH, depth).drop(RAW_TIME, RAW_DEPTH)


def drop_null_timestamps(readings: DataFrame) -> DataFrame:
    """The readings whose time is known."""
    return readings.filter(col(READING_TIME).isNotNull())


def validate_readings(lines: DataFrame) -> DataFrame:
    """All gauge lines, as written and typed, with the first ``reason`` not to use each, if any.

    An empty value is no fault: the gauge reported, but had nothing to say. Nothing is added up
    here, so ``rain_mm`` is a double and a number may have any length.
    """
    reason = (
        when(col(STATION).isNull(), "no_station")
        .when(col(READING_TIME).isNull(), "bad_time")
        .when(cells.is_unparseable(RAW_DEPTH, DEPTH), "bad_value")
        .when(cells.is_negative(RAW_DEPTH), "negative_value")
    )
    typed = _with_reading_time(lines, strict=False).withColumn(
        DEPTH, cells.parse_comma_number(RAW_DEPTH)
    )
    return blanks_to_null(typed).withColumn("reason", prevent_pushdown(reason))


def cast_measures(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """Widen measures to double; inference makes whole numbers int and empty columns text."""
    return df.withColumns({name: col(name).cast("double") for name in cols})


def add_provenance(
    df: DataFrame, source: str = FIELD_SOURCE, at: datetime | None = None
) -> DataFrame:
    """Stamp every row with its source and one load time, by default that of the query."""
    return df.withColumns(
        {
            SOURCE: lit(source),
            INGESTED_AT: current_timestamp() if at is None else lit(at),
        }
    )


def filter_stations(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The rows of the named stations. Case, padding and Unicode form must match."""
    return df.filter(col(STATION).isin(list(names)))


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """The columns in ``keep``, by default all, without those in ``drop``."""
    return df.select(
        *(name for name in (df.columns if keep is None else keep) if name not in drop)
    )


def _with_reading_time(lines: DataFrame, strict: bool) -> DataFrame:
    return lines.withColumn(
        READING_TIME, prevent_pushdown(cells.parse_time(RAW_TIME, strict))
    )
