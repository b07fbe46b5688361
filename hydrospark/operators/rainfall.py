"""Daily and monthly rainfall.

Readings are aggregated map-side, so even a high-volume station shuffles one row per day per task.
All windows here run over daily rows, so partition size is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from hydrospark.distributed.joins import dispatch_by_group_size
from hydrospark.functions import rain
from hydrospark.operators.cleaning import drop_null_timestamps
from hydrospark.operators.fields import explode_records
from hydrospark.schemas import (
    COVERAGE,
    DAILY_COLUMNS,
    DAILY_MM,
    DAY,
    DAYS_SINCE_RAIN,
    DEPTH,
    LAST_RAIN_DATE,
    LOW,
    READING_COUNT,
    READING_TIME,
    STATION,
    STATION_DAY,
    WET,
)

# A day's readings are sorted rather than collected into a single row, so one task can handle many.
MAX_DAY_READINGS = 500_000


def with_day(readings: DataFrame) -> DataFrame:
    """Add the date of each reading, without time zone conversion."""
    return readings.withColumn(DAY, col(READING_TIME).cast("date"))


def filter_dated_rows(daily: DataFrame) -> DataFrame:
    """Drop daily rows with a null date, which aggregate readings that have no timestamp."""
    return daily.filter(col(DAY).isNotNull())


def compute_daily_sums(
    readings: DataFrame, keys: Sequence[str] = (STATION,)
) -> DataFrame:
    """Compute each day's exact, unrounded ``rain_mm`` and reading count; both are additive."""
    return (
        with_day(readings)
        .groupBy(*keys, DAY)
        .agg(F.sum(DEPTH).alias(DEPTH), count("*").alias(READING_COUNT))
    )


def finalize_daily_sums(sums: DataFrame) -> DataFrame:
    """Convert the output of `compute_daily_sums` to rounded totals with a coverage flag."""
    rounded = sums.withColumn(DEPTH, rain.round_total(DEPTH)).withColumnRenamed(
        DEPTH, DAILY_MM
    )
    return classify_coverage(rounded)


def compute_daily_totals(
    readings: DataFrame, keys: Sequence[str] = (STATION,)
) -> DataFrame:
    """Compute rainfall per station and day, rounded to 0.1 mm, with reading count and coverage.

    Days without readings are omitted rather than zero-filled. Duplicate and null-valued readings
    are counted, and readings without a timestamp are grouped into one row with a null day.
    """
    return finalize_daily_sums(compute_daily_sums(readings, keys))


def classify_coverage(
    daily: DataFrame, min_readings: int = rain.MIN_READINGS
) -> DataFrame:
    """Flag each day's coverage as low or adequate."""
    return daily.withColumn(COVERAGE, rain.coverage(READING_COUNT, min_readings))


def flag_rain(daily: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Flag the days whose rounded total exceeds the threshold, regardless of coverage."""
    return daily.withColumn(WET, rain.is_wet(DAILY_MM, threshold))


def with_last_rain_date(
    flagged_days: DataFrame, keys: Sequence[str] = (STATION,)
) -> DataFrame:
    """Forward-fill each station's latest wet date, including the current day."""
    cumulative_window = (
        Window.partitionBy(*keys).orderBy(DAY).rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged_days.withColumn(
        LAST_RAIN_DATE, F.max(when(col(WET), col(DAY))).over(cumulative_window)
    )


def build_rain_context(daily: DataFrame, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Return dated daily rows with a wet flag, last rain date and calendar days since rain.

    Across missing days the count is an upper bound, since rain may have gone unrecorded.
    """
    return with_last_rain_date(flag_rain(filter_dated_rows(daily)), keys).withColumn(
        DAYS_SINCE_RAIN, rain.days_since_rain(DAY, LAST_RAIN_DATE)
    )


def compute_deduplicated_daily_totals(
    readings: DataFrame, max_rows: int = MAX_DAY_READINGS
) -> DataFrame:
    """Compute deduplicated daily totals alongside the raw totals as delivered.

    Keeps the last received reading per station and timestamp, breaking ties by greatest depth.

    A station-day with at most ``max_rows`` readings is deduplicated and summed in a single task.
    Larger ones are also partitioned by timestamp, at the cost of a second shuffle.
    """

    def deduplicate_and_sum(df: DataFrame) -> DataFrame:
        deduplicated = df.groupBy(*STATION_DAY, READING_TIME).agg(
            F.max(struct("received_at", DEPTH))[DEPTH].alias("latest_mm"),
            F.sum(DEPTH).alias("delivered_mm"),
            count("*").alias("copies"),
        )
        return deduplicated.groupBy(*STATION_DAY).agg(
            rain.round_total(F.sum("latest_mm")).alias(DAILY_MM),
            count("*").alias(READING_COUNT),
            rain.round_total(F.sum("delivered_mm")).alias("delivered_mm"),
            F.sum("copies").alias("delivered_readings"),
        )

    def aggregate_small_groups(df: DataFrame) -> DataFrame:
        return deduplicate_and_sum(df.repartition(*STATION_DAY))

    daily = dispatch_by_group_size(
        with_day(drop_null_timestamps(readings)),
        STATION_DAY,
        aggregate_small_groups,
        deduplicate_and_sum,
        max_rows,
    )
    return classify_coverage(daily).select(
        *DAILY_COLUMNS, "delivered_mm", "delivered_readings"
    )


def compute_file_totals(lines: DataFrame) -> DataFrame:
    """Compute daily totals from bulletin lines, separately for each delivered file."""
    valid_lines = drop_null_timestamps(lines).filter(col(STATION).isNotNull())
    return compute_daily_totals(valid_lines, (STATION, "received_at", "file_name"))


def apply_revisions(daily: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revised totals into the daily table by station and day."""
    updates = revisions.select(*DAILY_COLUMNS)
    return daily.join(updates, list(STATION_DAY), "left_anti").unionByName(updates)


def get_latest_file_totals(file_totals: DataFrame) -> DataFrame:
    """Return each station-day's `compute_file_totals` row from the most recently received file."""
    latest_record = F.max(
        struct("received_at", "file_name", DAILY_MM, READING_COUNT, COVERAGE)
    )
    return (
        file_totals.groupBy(*STATION_DAY)
        .agg(latest_record.alias("newest"))
        .select(*STATION_DAY, "newest.*")
        .select(*DAILY_COLUMNS, "file_name")
    )


def compute_monthly_rollup(daily: DataFrame, gauges: DataFrame) -> DataFrame:
    """Roll up monthly rainfall and coverage at station, municipality and network level.

    Unregistered stations are grouped under a null municipality. Missing days are not zero-filled.
    """
    station_months = (
        filter_dated_rows(daily)
        .groupBy(STATION, trunc(DAY, "month").alias("month_start"))
        .agg(
            count("*").alias("station_days"),
            count_if(rain.is_wet(DAILY_MM)).alias("wet_days"),
            count_if(col(COVERAGE) == LOW).alias("low_days"),
            count(DAILY_MM).alias("known_days"),
            F.sum(rain.to_decimal_total(DAILY_MM)).alias("total_mm"),
            F.max(DAILY_MM).alias("max_daily_mm"),
        )
    )
    area_by_scope = {
        "station": col(STATION),
        "municipality": col("municipality"),
        "network": lit(None).cast("string"),
    }
    return (
        station_months.join(gauges.select(STATION, "municipality"), STATION, "left")
        .select(
            "*",
            explode_records(
                {"scope": lit(scope), "area": area}
                for scope, area in area_by_scope.items()
            ),
        )
        .groupBy("month_start", "scope", "area")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("station_days", "wet_days", "low_days")
            ),
            try_divide(F.sum("total_mm").cast("double"), F.sum("known_days")).alias(
                "mean_daily_mm"
            ),
            F.max("max_daily_mm").alias("max_daily_mm"),
        )
    )
