"""Point-in-time rain features per gauge, using only data available by the end of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    log1p,
    unix_date,
    when,
    zeroifnull,
)

from hydrospark.functions.rain import is_wet, round_total
from hydrospark.operators.cleaning import drop_null_timestamps
from hydrospark.operators.rainfall import with_day
from hydrospark.schemas import DAILY_MM, DAY, DEPTH, READING_TIME, STATION, STATION_DAY

# The fraction of wet days in the past month is a proxy for seasonality. Unlike an annual cycle, it
# can be learned from a history of any length.
RAIN_FEATURES = (
    "wet_today",
    "rain_today",
    "rain_today_squared",
    "rain_since_noon",
    "rain_late_evening",
    "rain_yesterday",
    "rain_two_days_ago",
    "wet_share_of_month",
)


def build_rain_features(readings: DataFrame) -> DataFrame:
    """Compute the daily total and `RAIN_FEATURES` for each station-day with a non-null total."""

    def sum_rain_since(hour: int) -> Column:
        return round_total(F.sum(when(F.hour(READING_TIME) >= hour, col(DEPTH))))

    daily = (
        with_day(drop_null_timestamps(readings))
        .groupBy(*STATION_DAY)
        .agg(
            round_total(F.sum(DEPTH)).alias(DAILY_MM),
            _log_scale_depth(sum_rain_since(12)).alias("rain_since_noon"),
            _log_scale_depth(sum_rain_since(20)).alias("rain_late_evening"),
        )
        .filter(col(DAILY_MM).isNotNull())
        .withColumns(
            {
                "rain_today": _log_scale_depth(col(DAILY_MM)),
                "wet_today": is_wet(DAILY_MM).cast("double"),
            }
        )
        .withColumn("day_number", unix_date(DAY))
    )
    window = Window.partitionBy(STATION).orderBy("day_number")

    def get_lagged_rain(days_ago: int) -> Column:
        return zeroifnull(
            F.max("rain_today").over(window.rangeBetween(-days_ago, -days_ago))
        )

    derived_features = {
        "rain_today_squared": col("rain_today") ** 2,
        "rain_yesterday": get_lagged_rain(1),
        "rain_two_days_ago": get_lagged_rain(2),
        "wet_share_of_month": avg("wet_today").over(window.rangeBetween(-29, 0)),
    }
    return daily.withColumns(derived_features).select(
        *STATION_DAY, DAILY_MM, *RAIN_FEATURES
    )


def _log_scale_depth(depth: Column) -> Column:
    """Return ``ln(1 + depth)``, treating null and negative depths as zero."""
    return log1p(greatest(depth, lit(0.0)))
