"""Queries on rainfall around sampling visits and on scheduling more visits on wet days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add

from hydrospark.operators import forecast_use, sample_rain, sampling
from hydrospark.plans.network import Network
from hydrospark.schemas import DAYS_SINCE_RAIN, SAMPLE_DATE, SITE, VISIT_KEYS, WET


def samples_without_rain_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List samples with no matching rainfall data and the reason for each."""
    return sample_rain.find_unmatched_samples(*_load_visits_and_daily(spark, data_dir))


def rain_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify samples as taken during rain, shortly after rain or in a dry spell."""
    classified = sample_rain.classify_rain_recency(Network(spark, data_dir).fact())
    return classified.select(*VISIT_KEYS, DAYS_SINCE_RAIN, "recency")


def reconciled_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rain on each sample date using gauge data, falling back to field observations."""
    reconciled = sample_rain.reconcile_rain(Network(spark, data_dir).fact())
    return reconciled.select(*VISIT_KEYS, WET, "rained", "decided_by", "recency")


def asof_rain_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each sample to its last known wet day, even if its date has no gauge data."""
    return sample_rain.join_asof_rain_context(*_load_visits_and_daily(spark, data_dir))


def antecedent_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rainfall totals for the three and five days before each sample."""
    return sample_rain.with_antecedent_rainfall(
        *_load_visits_and_daily(spark, data_dir)
    )


def sampling_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's sampling coverage of wet days."""
    return sampling.summarize_sampling_coverage(
        *_load_visits_and_daily(spark, data_dir)
    )


def rain_targeted_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wettest day within a few days of each visit."""
    return sampling.rain_targeted_visits(*_load_visits_and_daily(spark, data_dir))


def forecast_sampling_plan(
    spark: SparkSession, data_dir: str, start: date | None = None
) -> DataFrame:
    """Plan six months of visits, half in rain, starting by default after the last recorded date."""
    network = Network(spark, data_dir)
    (visits, daily), sites = _load_visits_and_daily(spark, data_dir), network.table(
        "sampling_sites"
    )
    if start is None:
        received_dates = network.raw("rain_readings").select(
            col("received_at").cast("date")
        )
        recorded_dates = visits.select(SAMPLE_DATE).union(received_dates)
        start = recorded_dates.agg(date_add(F.max(SAMPLE_DATE), 1)).first()[0]
    return sampling.build_sampling_plan(visits, daily, sites, start)


def rain_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate which forecast lead times are reliable enough to plan visits at each station."""
    network = Network(spark, data_dir)
    return forecast_use.compute_forecast_skill(
        network.raw("rain_forecasts"), network.daily()
    )


def forecast_guided_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether visits rescheduled using the previous day's forecast fall on wet days."""
    network = Network(spark, data_dir)
    forecasts = network.raw("rain_forecasts")
    return forecast_use.forecast_guided_visits(
        network.samples(), forecasts, network.daily()
    )


def _load_visits_and_daily(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    network = Network(spark, data_dir)
    return network.samples().select(SITE, *sample_rain.STATION_DATE), network.daily()
