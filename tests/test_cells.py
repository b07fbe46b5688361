"""Test the cell parsers against a pure Python reference. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from hydrospark.functions import cells, clock, rain

HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"cell {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(column_fn("cell")).collect()]


def parse_plain_decimal(text: str) -> Decimal | None:
    trimmed = text.strip(" ")
    digits = (trimmed[1:] if trimmed.startswith(("+", "-")) else trimmed).replace(
        ".", "", 1
    )
    return Decimal(trimmed) if digits.isascii() and digits.isdigit() else None


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("0112579.,+- \t\ned٣", max_size=6), min_size=150, max_size=150))
def test_number_parsers_accept_only_sign_digits_and_one_decimal_separator(
    spark, raw_values
):
    expected_doubles = [
        None if (n := parse_plain_decimal(text)) is None else float(n)
        for text in raw_values
    ]
    assert apply_to_values(spark, cells.parse_number, raw_values) == expected_doubles
    expected_decimals = [
        parse_plain_decimal(text.replace(",", ".")) for text in raw_values
    ]
    assert (
        apply_to_values(spark, cells.parse_decimal_comma, raw_values)
        == expected_decimals
    )


def test_parsers_return_null_for_malformed_values_even_if_castable(spark):
    numbers = ["NaN", "Infinity", "1e3", "7d", "0x1p3", "1.638,4", "7\n", "", None]
    dates = [
        "2025",
        "2025-3-1",
        "2025-02-29",
        "2025-03-01T",
        "2025-03-01 x",
        "0000-01-01",
    ]
    timestamps = [
        "2025-03-01",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-03-01 10:00:00Z",
    ]
    for parser, raw_values in [
        (cells.parse_number, numbers),
        (cells.parse_decimal_comma, numbers),
        (cells.parse_date, dates),
        (cells.parse_time, timestamps),
    ]:
        assert set(apply_to_values(spark, parser, raw_values)) == {None}


def test_rain_depth_parses_losslessly_or_raises(spark):
    boundary_values = [
        "-999999999999999,999999999999999999",
        "0" * 40 + "1,5" + "0" * 40,
    ]
    expected = [Decimal(text.replace(",", ".")) for text in boundary_values]
    assert (
        apply_to_values(spark, cells.parse_decimal_comma, boundary_values) == expected
    )
    for text in ("1000000000000000", "0,0499999999999999999", "-0,0000000000000000001"):
        with pytest.raises(
            SparkRuntimeException, match=f"rain depth beyond .*: {text}"
        ):
            apply_to_values(spark, cells.parse_decimal_comma, [text])


def test_timestamps_parse_without_timezone_conversion(spark):
    raw_values = [" 2025-03-09 02:30:00.000001 ", "2024-02-29 23:59:59.9"]
    assert apply_to_values(spark, cells.parse_time, raw_values) == [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2024, 2, 29, 23, 59, 59, 900_000),
    ]
    assert apply_to_values(spark, cells.reading_date, raw_values) == [
        date(2025, 3, 9),
        date(2024, 2, 29),
    ]


@pytest.mark.parametrize(
    "parser",
    [
        cells.parse_number,
        cells.parse_decimal_comma,
        cells.parse_date,
        cells.reading_date,
    ],
)
def test_strict_parsers_raise_on_malformed_values_but_allow_empty(spark, parser):
    def parse_strict(column):
        return parser(column, strict=True)

    assert apply_to_values(spark, parse_strict, ["", None]) == [None, None]
    with pytest.raises(SparkRuntimeException, match="unreadable .*: 1.234,5"):
        apply_to_values(spark, parse_strict, ["1.234,5"])


def test_totals_round_half_away_from_zero(spark):
    totals = map(Decimal, ["0.04", "0.05", "-0.05", "0.25", "0.0499999999"])
    assert apply_to_values(spark, rain.round_total, totals, cells.DEPTH_TYPE) == [
        0,
        0.1,
        -0.1,
        0.3,
        0,
    ]


def test_time_buckets_handle_dst_and_pre_epoch_timestamps(spark):
    interval = timedelta(minutes=10)
    timestamps = [
        datetime(2025, 3, 9, 2, 39, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]

    def floor_to_bucket(timestamp):
        return clock.time_bucket_start(
            clock.time_bucket_index(timestamp, interval), interval
        )

    assert apply_to_values(spark, floor_to_bucket, timestamps, "timestamp_ntz") == [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 50),
    ]
