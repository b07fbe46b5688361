"""Measure the sampling schedule's coverage of wet days and plan visits to improve it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    median,
    month,
    sequence,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from hydrospark.distributed.execution import materialize
from hydrospark.distributed.joins import disable_broadcast
from hydrospark.functions.rain import is_wet
from hydrospark.operators.rainfall import filter_dated_rows
from hydrospark.operators.sample_rain import (
    STATION_DATE,
    build_calendar_window,
    build_station_calendar,
)
from hydrospark.schemas import DAILY_MM, DAY, SAMPLE_DATE, SITE, STATION

FLEXIBLE_DAYS = 3

_DEFAULT_SPACING_DAYS = 30
# A gauge's own rate and the network prior have equal weight at this many observed days for a month.
_PRIOR_DAYS = 30
_RATE_COLUMNS = {
    "wet_chance": ("wet_days", "days"),
    "onset_chance": ("onsets", "days_after_dry"),
}


def summarize_sampling_coverage(samples: DataFrame, daily: DataFrame) -> DataFrame:
    """Summarize total wet days, sampled wet days and visit spacing for each site and station.

    Wet days are counted from the first visit to the last, by differencing a per-station running
    count.
    """
    wet = is_wet(DAILY_MM)
    calendar = build_station_calendar(samples, daily).select(
        *STATION_DATE,
        "sampled",
        wet.cast("int").alias("wet"),
        count_if(wet).over(build_calendar_window()).alias("wet_so_far"),
    )
    previous_date = lag(SAMPLE_DATE).over(
        Window.partitionBy(SITE, STATION).orderBy(SAMPLE_DATE)
    )
    wet_days = F.max("wet_so_far") - F.min(col("wet_so_far") - col("wet"))
    return (
        _get_distinct_visits(samples)
        .join(calendar.filter("sampled"), STATION_DATE)
        .withColumn("spacing", datediff(SAMPLE_DATE, previous_date))
        .groupBy(SITE, STATION)
        .agg(
            count("*").alias("visits"),
            wet_days.alias("wet_days"),
            F.sum("wet").alias("wet_days_sampled"),
            try_divide(F.sum("wet"), wet_days).alias("capture_ratio"),
            avg("spacing").alias("mean_spacing_days"),
            F.max("spacing").alias("max_spacing_days"),
        )
    )


def rain_targeted_visits(
    samples: DataFrame, daily: DataFrame, flexible_days: int = FLEXIBLE_DAYS
) -> DataFrame:
    """Find the wettest day near each visit, breaking ties by nearest and then earliest date."""
    window = build_calendar_window(-flexible_days, flexible_days)
    wet_day = when(is_wet(DAILY_MM), struct(SAMPLE_DATE, DAILY_MM))

    def build_sort_key(day: Column) -> Column:
        shift = datediff(day[SAMPLE_DATE], SAMPLE_DATE)
        return struct(
            (-day[DAILY_MM]).alias("negated_mm"), F.abs(shift), shift.alias("shift")
        )

    wettest_days = (
        build_station_calendar(samples, daily)
        .withColumn("near", collect_list(wet_day).over(window))
        .filter("sampled")
        .select(
            *STATION_DATE,
            DAILY_MM,
            array_min(transform("near", build_sort_key)).alias("best"),
        )
    )
    return (
        _get_distinct_visits(samples)
        .join(disable_broadcast(wettest_days), STATION_DATE)
        .select(
            SITE,
            *STATION_DATE,
            col(DAILY_MM).alias("actual_mm"),
            date_add(SAMPLE_DATE, col("best.shift")).alias("best_date"),
            (-col("best.negated_mm")).alias("best_mm"),
            col("best.shift").alias("shift_days"),
        )
    )


def build_sampling_plan(
    samples: DataFrame,
    daily: DataFrame,
    sites: DataFrame,
    start: date,
    horizon_days: int = 182,
    wet_share: float = 0.5,
    flexible_days: int = FLEXIBLE_DAYS,
) -> DataFrame:
    """Schedule each site's upcoming visits so that about ``wet_share`` of them fall on wet days.

    Visits begin at ``start`` and follow the site's historical spacing, with at least one per site.
    Rain cannot be forecast months ahead, so a visit is either ``fixed`` on its ``planned_date`` or
    ``on_call``: made on the first wet day of its window, or on the last day if none is wet. A window
    extends ``flexible_days`` to either side, or less if it would overlap the next. The fewest visits
    needed to meet the target are put on call, starting with the largest probability gain.

    ``wet_probability`` comes from a wet/dry Markov chain for the site's gauge and calendar month.
    """
    spacing = col("spacing")
    window_days = least(spacing, lit(2 * flexible_days + 1))
    window_start = date_add(lit(start), (col("visit_no") - 1) * spacing)
    visit_count = greatest(
        ((horizon_days - window_days) / spacing).cast("int") + 1, lit(1)
    )
    visits = (
        _build_site_profiles(samples, sites)
        .withColumn("visit_no", explode(sequence(lit(1), visit_count)))
        .withColumn(
            "planned_date", date_add(window_start, (window_days / 2).cast("int"))
        )
        .withColumn("month", month("planned_date"))
    )

    base_probability = col("wet_chance")
    gain = (1 - base_probability) * (1 - (1 - col("onset_chance")) ** (window_days - 1))
    site_window = Window.partitionBy(SITE)
    shortfall = F.sum(wet_share - base_probability).over(site_window)
    preceding_gain = F.sum("gain").over(
        site_window.orderBy(desc("gain"), "visit_no")
    ) - col("gain")
    on_call = col("on_call")
    probability = base_probability + when(on_call, col("gain")).otherwise(0.0)
    return (
        _with_rain_chances(visits, daily)
        .withColumn("gain", gain)
        .withColumn("on_call", (col("gain") > 0) & (preceding_gain < shortfall))
        .select(
            SITE,
            "visit_no",
            STATION,
            "planned_date",
            when(on_call, "on_call").otherwise("fixed").alias("mode"),
            when(on_call, window_start).alias("window_start"),
            when(on_call, date_add(window_start, window_days - 1)).alias("window_end"),
            probability.alias("wet_probability"),
            avg(probability).over(site_window).alias("expected_wet_share"),
        )
    )


def _get_distinct_visits(samples: DataFrame) -> DataFrame:
    return samples.select(SITE, *STATION_DATE).dropna().distinct()


def _build_site_profiles(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the gauge and median days between visits for every registered or sampled site.

    A site with no gauge in the register falls back to the most frequent station in its samples.
    """
    previous_date = lag(SAMPLE_DATE).over(Window.partitionBy(SITE).orderBy(SAMPLE_DATE))
    spacings = (
        samples.select(SITE, SAMPLE_DATE)
        .distinct()
        .withColumn("gap", datediff(SAMPLE_DATE, previous_date))
        .groupBy(SITE)
        .agg(F.round(median("gap")).cast("int").alias("spacing"))
    )
    fallback_stations = (
        samples.filter(col(STATION).isNotNull())
        .groupBy(SITE, STATION)
        .count()
        .groupBy(SITE)
        .agg(F.min(struct(-col("count"), STATION))[STATION].alias("named"))
    )
    return sites.join(
        spacings.join(fallback_stations, SITE, "left"), SITE, "full"
    ).select(
        SITE,
        coalesce("public_gauge", "own_gauge", "named").alias(STATION),
        coalesce("spacing", lit(_DEFAULT_SPACING_DAYS)).alias("spacing"),
    )


def _with_rain_chances(visits: DataFrame, daily: DataFrame) -> DataFrame:
    """Add P(wet) and P(wet | previous day dry), estimated by station and month.

    Station rates are shrunk towards the network's monthly rates, which are in turn shrunk towards
    its annual rates, so a new gauge or an unobserved month still gets an estimate.
    """
    wet = is_wet(DAILY_MM)
    previous_day_window = (
        Window.partitionBy(STATION).orderBy(unix_date(DAY)).rangeBetween(-1, -1)
    )
    station_counts = materialize(
        filter_dated_rows(daily)
        .filter(col(DAILY_MM).isNotNull())
        .withColumn("after_dry", ~F.max(wet).over(previous_day_window))
        .groupBy(STATION, month(DAY).alias("month"))
        .agg(
            count("*").alias("days"),
            count_if(wet).alias("wet_days"),
            count_if("after_dry").alias("days_after_dry"),
            count_if(col("after_dry") & wet).alias("onsets"),
        )
    )
    count_cols = [name for pair in _RATE_COLUMNS.values() for name in pair]
    monthly_totals = (
        station_counts.groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .collect()
    )

    def estimate_rate(successes_col: str, trials_col: str) -> Column:
        annual_rate = sum(row[successes_col] for row in monthly_totals) / max(
            sum(row[trials_col] for row in monthly_totals), 1
        )
        network_rates = [annual_rate] * 12
        for row in monthly_totals:
            network_rates[row.month - 1] = _shrink_to_prior(
                row[successes_col], row[trials_col], annual_rate
            )
        prior = get(lit(network_rates), col("month") - 1)
        return _shrink_to_prior(
            zeroifnull(successes_col), zeroifnull(trials_col), prior
        )

    return visits.join(station_counts, [STATION, "month"], "left").select(
        *visits.columns,
        *(estimate_rate(*pair).alias(name) for name, pair in _RATE_COLUMNS.items()),
    )


def _shrink_to_prior(
    successes: Column | int, trials: Column | int, prior: Column | float
) -> Column | float:
    return (successes + _PRIOR_DAYS * prior) / (trials + _PRIOR_DAYS)
