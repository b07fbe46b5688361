"""Date and time arithmetic on the gauges' ``timestamp_ntz`` values.

Functions such as ``date_trunc`` and ``unix_timestamp`` convert these values using the session time
zone, which shifts them at daylight-saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, month, unix_date, year

from hydrospark.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Create an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def time_bucket_index(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return a timestamp's fixed-width bucket index. ``duration`` must be in whole seconds."""
    timestamp = as_column(timestamp)
    day = timestamp.cast("date")
    seconds_since_midnight = (timestamp - day.cast("timestamp_ntz")).cast("long")
    epoch_seconds = unix_date(day).cast("long") * 86_400 + seconds_since_midnight
    return floor(epoch_seconds / duration.total_seconds())


def time_bucket_start(bucket_index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp of a bucket identified by `time_bucket_index`."""
    return timestamp_ntz_literal(EPOCH) + interval_literal(duration) * as_column(
        bucket_index
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast(
        "double"
    ) / 3600


def month_index(day: ColumnOrName) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(day) * 12 + month(day)
