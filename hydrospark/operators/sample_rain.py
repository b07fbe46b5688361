"""Enrich samples with the rainfall on and before each sampling day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from hydrospark.distributed.joins import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    dispatch_by_group_size,
    disable_broadcast,
)
from hydrospark.functions import rain
from hydrospark.operators.rainfall import filter_dated_rows, build_rain_context
from hydrospark.schemas import (
    ADEQUATE,
    COVERAGE,
    DAILY_MM,
    DAY,
    DAYS_SINCE_RAIN,
    RAIN_CONTEXT,
    SAMPLE_DATE,
    SITE,
    STATION,
    WEATHER,
    WET,
)

STATION_DATE = [STATION, SAMPLE_DATE]

REPORT_COLUMNS = (
    SAMPLE_DATE,
    WEATHER,
    "ph_kit",
    "ph_sonda",
    "od",
    "turbidez",
    "turbidez_qualitativa",
    "condutividade",
    "salinidade",
    DAILY_MM,
    WET,
    COVERAGE,
)


def join_rain_context(
    samples: DataFrame,
    context: DataFrame,
    keys: Sequence[str] = (STATION,),
    cols: Sequence[str] = RAIN_CONTEXT,
) -> DataFrame:
    """Left join samples to the output of `build_rain_context` on station and exact sample date.

    If the gauge has no readings for that date, all rain columns are null, even after a wet day.
    """
    rain_by_date = disable_broadcast(
        context.select(*keys, col(DAY).alias(SAMPLE_DATE), *cols)
    )
    return samples.join(rain_by_date, [*keys, SAMPLE_DATE], "left").select(
        *samples.columns, *cols
    )


def build_quality_fact(
    samples: DataFrame, daily: DataFrame, keys: Sequence[str] = (STATION,)
) -> DataFrame:
    """Build the fact table by joining samples to the rain context derived from daily totals."""
    return join_rain_context(samples, build_rain_context(daily, keys), keys)


def build_quality_fact_by_station(
    samples: DataFrame, daily: DataFrame, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Skew-aware `build_quality_fact` for sessions that may join a whole station in one task.

    Stations with more than ``max_rows`` samples are joined separately, so their rows stay
    distributed across tasks.
    """

    def join_skewed_stations(df: DataFrame) -> DataFrame:
        stations = broadcast_if_small(df.select(STATION).distinct())
        context = build_rain_context(daily.join(stations, STATION, "semi"))
        return join_rain_context(df, context.hint("rebalance"))

    return dispatch_by_group_size(
        samples,
        [STATION],
        lambda df: build_quality_fact(df, daily),
        join_skewed_stations,
        max_rows,
    )


def build_sample_report(fact: DataFrame, keys: Sequence[str] = (SITE,)) -> DataFrame:
    """Select the main water parameters and daily rainfall, sorted by site and date.

    The input partition ID breaks ties, which lets the sort split a skewed visit key across tasks.
    """
    return fact.select(*keys, *REPORT_COLUMNS).orderBy(
        *keys, SAMPLE_DATE, spark_partition_id()
    )


def build_station_calendar(samples: DataFrame, daily: DataFrame) -> DataFrame:
    """Build one row per station and ``observed`` or ``sampled`` date, with its rainfall total.

    Window functions over the days around a sample run on this calendar, once per date regardless
    of how many samples share it. The results are then joined back on station and date.
    """
    flags = {"observed": lit(True), "sampled": lit(False)}
    observed = filter_dated_rows(daily).select(
        STATION, col(DAY).alias(SAMPLE_DATE), DAILY_MM
    )
    sampled = samples.select(*STATION_DATE).dropna().withColumn("sampled", lit(True))
    return (
        observed.withColumns(flags)
        .unionByName(
            sampled.withColumn("observed", lit(False)), allowMissingColumns=True
        )
        .groupBy(*STATION_DATE)
        .agg(*(F.max(name).alias(name) for name in (DAILY_MM, *flags)))
    )


def build_calendar_window(
    start: int = Window.unboundedPreceding, end: int = 0
) -> WindowSpec:
    """Build a station calendar range window from day offset ``start`` to ``end``, inclusive."""
    return (
        Window.partitionBy(STATION)
        .orderBy(unix_date(SAMPLE_DATE))
        .rangeBetween(start, end)
    )


def find_unmatched_samples(samples: DataFrame, daily: DataFrame) -> DataFrame:
    """Return samples with no matching rain data, and the ``reason``. A 0 mm day is a match."""
    calendar = (
        build_station_calendar(samples, daily)
        .withColumn("known", F.max("observed").over(Window.partitionBy(STATION)))
        .filter("sampled")
        .select(*STATION_DATE, "known", "observed")
    )
    reason = (
        when(col(SAMPLE_DATE).isNull(), "no_date")
        .when(col(STATION).isNull(), "no_station")
        .when(~col("known"), "unknown_station")
        .when(~col("observed"), "gauge_silent")
    )
    return (
        samples.join(calendar, STATION_DATE, "left")
        .select(*samples.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def join_asof_rain_context(samples: DataFrame, daily: DataFrame) -> DataFrame:
    """As-of join each sample to the last known wet day, even if its own date has no readings.

    ``silent_days`` counts the days since then with no readings, when rain may have gone unrecorded.
    """
    running_window = build_calendar_window()
    wet_day = when(
        rain.is_wet(DAILY_MM), struct(SAMPLE_DATE, DAILY_MM, "days_observed")
    )
    last_wet = col("last_wet")
    days_since = rain.days_since_rain(SAMPLE_DATE, last_wet[SAMPLE_DATE])
    observed_days_since = col("days_observed") - last_wet["days_observed"]
    context = (
        build_station_calendar(samples, daily)
        .withColumns(
            {
                "days_observed": count_if("observed").over(running_window),
                "last_observed": F.max(when(col("observed"), col(SAMPLE_DATE))).over(
                    running_window
                ),
            }
        )
        .withColumn("last_wet", F.max(wet_day).over(running_window))
        .filter("sampled")
        .select(
            *STATION_DATE,
            col("last_observed").alias("last_observed_date"),
            last_wet[SAMPLE_DATE].alias("last_wet_date"),
            last_wet[DAILY_MM].alias("last_wet_mm"),
            days_since.alias("days_since_rain"),
            (days_since - observed_days_since).cast("int").alias("silent_days"),
        )
    )
    return _join_to_samples(samples, context)


def with_antecedent_rainfall(
    samples: DataFrame, daily: DataFrame, lookback_days: Sequence[int] = (3, 5)
) -> DataFrame:
    """Add total rainfall and the count of days with data for each window preceding a sample."""
    window_aggs = []
    for days in lookback_days:
        window = build_calendar_window(-days, -1)
        window_aggs += [
            F.sum("exact_mm").over(window).cast("double").alias(f"rain_{days}d_mm"),
            count("exact_mm").over(window).cast("int").alias(f"known_days_{days}d"),
        ]
    context = (
        build_station_calendar(samples, daily)
        .withColumn("exact_mm", rain.to_decimal_total(DAILY_MM))
        .select(*STATION_DATE, "sampled", *window_aggs)
        .filter("sampled")
        .drop("sampled")
    )
    return _join_to_samples(samples, context).fillna(
        {f"known_days_{days}d": 0 for days in lookback_days}
    )


def flag_source_disagreement(fact: DataFrame) -> DataFrame:
    """Add a ``verdict`` on whether the field label and gauge agree on rain. Neither is modified."""
    field_rain = rain.parse_rain_label(WEATHER)
    gauge_rain = col(WET)
    return fact.withColumn(
        "verdict",
        when(field_rain == gauge_rain, "agree")
        .when(field_rain & ~gauge_rain, "field_only")
        .when(~field_rain & gauge_rain, "gauge_only")
        .otherwise("unknown"),
    )


def classify_rain_recency(
    fact: DataFrame, recent_days: int = rain.RECENT_DAYS
) -> DataFrame:
    """Add each sample's ``recency`` from gauge data: same-day rain, recent rain or a dry spell."""
    return fact.withColumn(
        "recency", rain.classify_recency(DAYS_SINCE_RAIN, recent_days)
    )


def reconcile_rain(fact: DataFrame, recent_days: int = rain.RECENT_DAYS) -> DataFrame:
    """Add ``rained``, using the gauge if its coverage is adequate and the field label otherwise."""
    use_gauge = col(COVERAGE) == ADEQUATE
    field_rain = rain.parse_rain_label(WEATHER)
    rained = when(use_gauge, col(WET)).otherwise(field_rain)
    decided_by = (
        when(use_gauge, "gauge").when(field_rain.isNotNull(), "field").otherwise("none")
    )
    recency = when(rained, "same_day").otherwise(
        rain.classify_recency(DAYS_SINCE_RAIN, recent_days)
    )
    return fact.withColumns(
        {"rained": rained, "decided_by": decided_by, "recency": recency}
    )


def _join_to_samples(samples: DataFrame, context: DataFrame) -> DataFrame:
    context_cols = [name for name in context.columns if name not in STATION_DATE]
    return samples.join(context, STATION_DATE, "left").select(
        *samples.columns, *context_cols
    )
