"""Analyze water supply closures and the rainfall preceding them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hydrospark.distributed.execution import materialize
from hydrospark.distributed.joins import join_aggregate
from hydrospark.functions.clock import hours_between, interval_literal, month_index
from hydrospark.operators.fields import explode_records
from hydrospark.operators.intensity import compute_trailing_rain
from hydrospark.operators.rainfall import filter_dated_rows
from hydrospark.schemas import (
    DAILY_MM,
    DAY,
    DEPTH,
    SAMPLE_DATE,
    SITE,
    STATION,
    STATION_DAY,
    TURBIDITY,
    VISIT_KEYS,
)

ALERT_THRESHOLDS_MM = (5, 10, 20, 30, 50)
TURBIDITY_BANDS_NTU = (0, 5, 10, 25, 50, 100, 250)

_PERIOD_KEYS = [SITE, "first_day", "last_day"]


def get_public_gauges(sites: DataFrame) -> DataFrame:
    """Return each site with the public station that serves it."""
    return sites.select(SITE, col("public_gauge").alias(STATION))


def deduplicate_closures(announcements: DataFrame) -> DataFrame:
    """Deduplicate by site and ``closed_at``, keeping the latest reopening not before it, if any."""
    valid_reopened_at = when(col("reopened_at") >= col("closed_at"), col("reopened_at"))
    return announcements.groupBy(SITE, "closed_at").agg(
        F.max(valid_reopened_at).alias("reopened_at")
    )


def supply_outages(announcements: DataFrame) -> DataFrame:
    """Merge each site's overlapping or adjacent closures into outage intervals.

    A closure with no reopening time is merged into the outage it falls within. If there is none,
    it becomes a separate outage with a null end time and duration.
    """
    closures = _with_preceding_max(
        deduplicate_closures(announcements), "reopened_at", "shut_until"
    )
    outage_start = when(col("closed_at") <= col("shut_until"), None).otherwise(
        col("closed_at")
    )
    return (
        _with_preceding_max(
            closures.withColumn("opening", outage_start), "opening", "last_opening"
        )
        .groupBy(SITE, coalesce("opening", "last_opening").alias("closed_at"))
        .agg(F.max("reopened_at").alias("reopened_at"), F.count("*").alias("closures"))
        .withColumn("hours", hours_between("closed_at", "reopened_at"))
    )


def compute_closure_rate_by_turbidity(
    announcements: DataFrame,
    samples: DataFrame,
    bands: Sequence[int] = TURBIDITY_BANDS_NTU,
) -> DataFrame:
    """Compute the fraction of visits that fell on a closure day, per turbidity band.

    Each band runs from its ``from_ntu`` to the next. A visit counts once, at its maximum turbidity.
    A closure day is any day that overlaps an outage from `supply_outages`; if the outage
    has no known end, only its first day counts. Visits and closure start dates are unioned and
    sorted, with one row per site and day, to avoid exploding intervals into individual days.
    """
    inclusive_end = greatest(
        "closed_at", col("reopened_at") - interval_literal(timedelta.resolution)
    )
    periods = announcements.select(
        SITE,
        col("closed_at").cast("date").alias(SAMPLE_DATE),
        inclusive_end.cast("date").alias("last_day"),
    )
    measurements = (
        samples.select(*VISIT_KEYS, TURBIDITY)
        .dropna()
        .filter(col(TURBIDITY) >= min(bands))
    )
    closed_until = F.max("last_day").over(Window.partitionBy(SITE).orderBy(SAMPLE_DATE))
    band = array_max(
        F.filter(lit(list(bands)), lambda lower_bound: lower_bound <= col(TURBIDITY))
    )
    return (
        measurements.unionByName(periods, allowMissingColumns=True)
        .groupBy(*VISIT_KEYS)
        .agg(F.max(TURBIDITY).alias(TURBIDITY), F.max("last_day").alias("last_day"))
        .withColumn("closed", closed_until >= col(SAMPLE_DATE))
        .dropna(subset=TURBIDITY)
        .groupBy(band.alias("from_ntu"))
        .agg(F.count("*").alias("visits"), count_if("closed").alias("closed_visits"))
        .withColumn("closure_rate", col("closed_visits") / col("visits"))
    )


def build_closure_rain_context(
    announcements: DataFrame,
    sites: DataFrame,
    samples: DataFrame,
    readings: DataFrame,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Enrich each closure with the preceding rainfall and the peak turbidity in its date range."""
    closures = deduplicate_closures(announcements).withColumns(
        {
            "moment": col("closed_at"),
            "first_day": col("closed_at").cast("date"),
            "last_day": coalesce("reopened_at", "closed_at").cast("date"),
        }
    )
    with_gauge = materialize(closures.join(get_public_gauges(sites), SITE, "left"))
    with_rain = join_aggregate(
        with_gauge,
        compute_trailing_rain(readings, with_gauge, lookback),
        [STATION, "moment"],
    )
    return join_aggregate(
        with_rain, _compute_peak_turbidity(with_gauge, samples), _PERIOD_KEYS
    ).select(
        SITE,
        "closed_at",
        "reopened_at",
        zeroifnull("readings").alias("readings"),
        col(DEPTH).cast("double").alias(f"rain_{lookback // timedelta(hours=1)}h_mm"),
        "max_turbidez",
    )


def backtest_thresholds(
    announcements: DataFrame,
    sites: DataFrame,
    daily: DataFrame,
    thresholds: Sequence[int] = ALERT_THRESHOLDS_MM,
) -> DataFrame:
    """Evaluate each daily rainfall threshold as a predictor of a same-day or next-day closure.

    A case is a site and a day on which its public gauge has a total. Sites that share a gauge get
    the same alerts, so cases are counted per gauge and day instead of expanded to one row each.
    """
    site_gauges = get_public_gauges(sites)
    closure_date = col("closed_at").cast("date")
    events = (
        announcements.select(
            SITE, explode(array(closure_date, date_sub(closure_date, 1))).alias(DAY)
        )
        .distinct()
        .join(site_gauges, SITE)
        .groupBy(*STATION_DAY)
        .agg(F.count("*").alias("events"))
    )
    cases = (
        filter_dated_rows(daily)
        .filter(col(DAILY_MM).isNotNull())
        .join(events, list(STATION_DAY), "left")
        .join(site_gauges.groupBy(STATION).agg(F.count("*").alias("sites")), STATION)
    )

    def build_metrics(threshold: int) -> dict[str, Column]:
        is_alert = col(DAILY_MM) >= threshold
        event_count = zeroifnull("events")
        hits, false_alarms, misses, true_negatives = (
            zeroifnull(F.sum(when(condition, count)))
            for condition in (is_alert, ~is_alert)
            for count in (event_count, col("sites") - event_count)
        )
        return {
            "threshold_mm": lit(threshold),
            "hits": hits,
            "false_alarms": false_alarms,
            "misses": misses,
            "quiet": true_negatives,
            "hit_rate": try_divide(hits, hits + misses),
            "false_alarm_ratio": try_divide(false_alarms, hits + false_alarms),
        }

    return cases.agg(explode_records(map(build_metrics, thresholds)))


def _with_preceding_max(
    closures: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum ``value_col`` over the site's earlier closures, sorting one day at a time."""

    def preceding_max(partition_keys: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(order_col)
        return F.max(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    dated_closures = closures.withColumn(DAY, col("closed_at").cast("date"))
    prior_days_max = (
        dated_closures.groupBy(SITE, DAY)
        .agg(F.max(value_col).alias(value_col))
        .select(SITE, DAY, preceding_max([SITE], DAY).alias(output_col))
    )
    return dated_closures.join(prior_days_max, [SITE, DAY]).withColumn(
        output_col, greatest(output_col, preceding_max([SITE, DAY], "closed_at"))
    )


def _compute_peak_turbidity(closures: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute the maximum turbidity for each distinct site and period.

    Daily peaks are collected into one array per site and month. Each period joins only to the
    months that it overlaps within the site's sampled date range.
    """
    peaks_by_month = (
        samples.select(*VISIT_KEYS, TURBIDITY)
        .dropna()
        .groupBy(*VISIT_KEYS)
        .agg(F.max(TURBIDITY).alias("peak"))
        .groupBy(SITE, month_index(SAMPLE_DATE).alias("month"))
        .agg(collect_list(struct(SAMPLE_DATE, "peak")).alias("days"))
    )
    month_ranges = peaks_by_month.groupBy(SITE).agg(
        F.min("month").alias("since"), F.max("month").alias("until")
    )
    first_month = greatest(month_index("first_day"), "since")
    last_month = least(month_index("last_day"), "until")
    peaks_in_period = F.filter(
        "days", lambda day: day[SAMPLE_DATE].between(col("first_day"), col("last_day"))
    )
    period_months = (
        join_aggregate(
            closures.select(*_PERIOD_KEYS).distinct(), month_ranges, [SITE], "inner"
        )
        .filter(first_month <= last_month)
        .select(
            *_PERIOD_KEYS, explode(sequence(first_month, last_month)).alias("month")
        )
    )
    return (
        join_aggregate(period_months, peaks_by_month, [SITE, "month"], "inner")
        .groupBy(*_PERIOD_KEYS)
        .agg(F.max(array_max(peaks_in_period["peak"])).alias("max_turbidez"))
    )
