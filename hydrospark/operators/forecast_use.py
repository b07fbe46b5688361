"""Evaluate the skill of published rain forecasts and the benefit of scheduling visits by them.

Forecasts are first deduplicated by station, issue date and forecast date, so the number of dates
bounds the rows that any one station contributes to a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lit,
    struct,
    try_divide,
    when,
)

from hydrospark.distributed.joins import join_aggregate
from hydrospark.functions import cells, rain
from hydrospark.operators.fields import explode_records
from hydrospark.schemas import (
    ADEQUATE,
    COVERAGE,
    DAILY_MM,
    DAY,
    SAMPLE_DATE,
    STATION,
    STATION_DAY,
    VISIT_KEYS,
    WET,
)

RAIN_CHANCE_THRESHOLD = 50


def standing_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid forecast for each station, day and ``lead_days``.

    A valid forecast is issued before its forecast date and has a rain chance from 0 to 100.
    Negative or NaN totals become null. Ties on issue time go to the highest chance, then total.
    """
    forecast_mm = when(col("forecast_mm") >= 0, cells.without_nan("forecast_mm"))
    lead_days = datediff("forecast_date", col("issued_at").cast("date"))
    return (
        forecasts.withColumns({"forecast_mm": forecast_mm, "lead_days": lead_days})
        .filter(
            (col(STATION) != "") & col("rain_chance").between(0, 100) & (lead_days > 0)
        )
        .groupBy(STATION, col("forecast_date").alias(DAY), "lead_days")
        .agg(F.max(struct("issued_at", "rain_chance", "forecast_mm")).alias("last"))
        .select(*STATION_DAY, "lead_days", "last.rain_chance", "last.forecast_mm")
    )


def compute_forecast_skill(
    forecasts: DataFrame,
    daily: DataFrame,
    chance_threshold: int = RAIN_CHANCE_THRESHOLD,
) -> DataFrame:
    """Score forecasts against days with adequate coverage, per station and lead time.

    ``calls`` counts days with a rain chance of at least ``chance_threshold``, and ``wet_calls``
    counts the true positives among them. ``brier_skill`` is 1 for a perfect forecast and 0 for one
    no better than the station's wet-day base rate; it is null if the days were all wet or all dry.
    """
    observed = col(WET).cast("double")
    predicts_rain = col("rain_chance") >= chance_threshold
    brier_score = avg((col("rain_chance") / 100 - observed) ** 2)
    return (
        standing_forecasts(forecasts)
        .join(_get_observed_outcomes(daily), list(STATION_DAY))
        .groupBy(STATION, "lead_days")
        .agg(
            count("*").alias("days"),
            count_if(WET).alias("wet_days"),
            count_if(predicts_rain).alias("calls"),
            count_if(predicts_rain & col(WET)).alias("wet_calls"),
            brier_score.alias("brier_score"),
            (1 - try_divide(brier_score, avg(observed) * (1 - avg(observed)))).alias(
                "brier_skill"
            ),
            avg(F.abs(col("forecast_mm") - col(DAILY_MM))).alias("mean_error_mm"),
        )
    )


def forecast_guided_visits(
    samples: DataFrame, forecasts: DataFrame, daily: DataFrame
) -> DataFrame:
    """Recommend a date for each visit from forecasts issued the day before, and report the outcome.

    ``advised_date`` is the earliest date with the highest rain chance; forecasts issued later are
    not used. ``wet_as_visited`` and ``wet_as_advised`` are null on days with inadequate coverage.
    Returns one row per distinct dated visit and station, with null advice if there was no forecast.
    """
    join_keys = [STATION, SAMPLE_DATE]
    rain_chance = col("rain_chance")
    # Emit each day twice: as a candidate for visits the day after its forecast was issued, and as
    # the observed outcome for visits on the day itself.
    roles = explode_records(
        [
            {SAMPLE_DATE: date_sub(DAY, col("lead_days") - 1), "option": lit(True)},
            {SAMPLE_DATE: col(DAY), "option": lit(False)},
        ]
    )
    recommendations = (
        standing_forecasts(forecasts)
        .join(_get_observed_outcomes(daily), list(STATION_DAY), "full")
        .select("*", roles)
        .groupBy(*join_keys)
        .agg(
            F.min(
                when(col("option"), struct(-rain_chance, DAY, rain_chance, WET))
            ).alias("best"),
            F.max(when(~col("option"), col(WET))).alias("wet_as_visited"),
        )
    )
    visits = samples.select(*VISIT_KEYS, STATION).dropna(subset=SAMPLE_DATE).distinct()
    return join_aggregate(visits, recommendations, join_keys).select(
        *VISIT_KEYS,
        STATION,
        col("best")[DAY].alias("advised_date"),
        "best.rain_chance",
        "wet_as_visited",
        col("best")[WET].alias("wet_as_advised"),
    )


def _get_observed_outcomes(daily: DataFrame) -> DataFrame:
    """Return non-null daily totals that have adequate coverage, with a wet-day flag."""
    reliable_days = daily.filter(col(COVERAGE) == ADEQUATE).dropna(
        subset=[DAY, DAILY_MM]
    )
    return reliable_days.select(
        *STATION_DAY, DAILY_MM, rain.is_wet(DAILY_MM).alias(WET)
    )
