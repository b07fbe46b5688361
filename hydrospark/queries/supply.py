"""Queries on water supply closures and early-warning forecast models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hydrospark.distributed.execution import create_scratch_dir
from hydrospark.models import forecasts
from hydrospark.operators import closures
from hydrospark.plans.network import Network

FIRST_TEST_DAY = date(2025, 10, 1)


def supply_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping closure announcements into outage intervals for each site."""
    return closures.supply_outages(Network(spark, data_dir).raw("supply_closures"))


def turbidity_closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supply closure rate by measured turbidity."""
    network = Network(spark, data_dir)
    return closures.compute_closure_rate_by_turbidity(
        network.raw("supply_closures"), network.samples()
    )


def closure_rain_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each closure with rainfall in the preceding 24 hours and turbidity while closed."""
    network = Network(spark, data_dir)
    return closures.build_closure_rain_context(
        network.raw("supply_closures"),
        network.raw("sampling_sites"),
        network.samples(),
        network.readings(),
    )


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily rainfall alert thresholds against historical closures."""
    network = Network(spark, data_dir)
    return closures.backtest_thresholds(
        network.raw("supply_closures"), network.raw("sampling_sites"), network.daily()
    )


def closure_risk_model(
    spark: SparkSession, data_dir: str, split: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train a model of each site's next-day closure probability and score the test period."""
    network = Network(spark, data_dir)
    return forecasts.predict_closure_risk(
        network.raw("supply_closures"),
        network.raw("sampling_sites"),
        network.readings(),
        split,
        create_scratch_dir(spark, "closure-risk"),
    )


def turbidity_model(
    spark: SparkSession, data_dir: str, split: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train a model to predict turbidity from rainfall and score the test-period samples."""
    network = Network(spark, data_dir)
    return forecasts.predict_turbidity_from_rain(
        network.samples(),
        network.readings(),
        split,
        create_scratch_dir(spark, "turbidity"),
    )


def next_day_rain_model(
    spark: SparkSession, data_dir: str, split: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train a model to predict next-day rain at each gauge and score the test period."""
    readings = Network(spark, data_dir).readings()
    return forecasts.predict_next_day_rain(
        readings, split, create_scratch_dir(spark, "next-day-rain")
    )
