"""Column expressions for rainfall totals, flags and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit, when

from hydrospark.functions import ColumnOrName, as_column
from hydrospark.schemas import ADEQUATE, DRY, LOW, RAINY

MIN_READINGS = 5
RECENT_DAYS = 5


def round_total(total: ColumnOrName, scale: int = 1) -> Column:
    """Round an exact total half away from zero and cast it to double for output."""
    return F.round(total, scale).cast("double")


def to_decimal_total(rounded_total: ColumnOrName) -> Column:
    """Cast a rounded daily total back to decimal so that sums across days are exact."""
    return as_column(rounded_total).cast("decimal(22,1)")


def coverage(reading_count: ColumnOrName, min_readings: int = MIN_READINGS) -> Column:
    """Label a day's coverage as low or adequate based on its reading count."""
    return when(as_column(reading_count) < min_readings, LOW).otherwise(ADEQUATE)


def is_wet(total: ColumnOrName, threshold: float = 0.0) -> Column:
    """Check whether a total exceeds the threshold. Returns false for a null total."""
    return coalesce(as_column(total) > threshold, lit(False))


def days_since_rain(day: ColumnOrName, last_wet_day: ColumnOrName) -> Column:
    """Return calendar days since the last wet day: 0 on that day, null if there has been none."""
    return datediff(day, last_wet_day)


def classify_recency(days: ColumnOrName, recent_days: int = RECENT_DAYS) -> Column:
    """Classify days since rain as ``same_day``, ``recent``, ``dry`` or ``unknown``."""
    days = as_column(days)
    return (
        when(days.isNull(), "unknown")
        .when(days == 0, "same_day")
        .when(days <= recent_days, "recent")
        .otherwise("dry")
    )


def parse_rain_label(weather: ColumnOrName) -> Column:
    """Convert a weather label to a boolean, or null if it is missing or not an exact match."""
    weather = as_column(weather)
    return when(weather == RAINY, True).when(weather == DRY, False)
