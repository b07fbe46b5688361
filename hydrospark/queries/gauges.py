"""Queries on rainfall and gauge reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrospark.operators import (
    gauge_choice,
    gauge_quality,
    intensity,
    rainfall,
    storms,
)
from hydrospark.plans.network import Network
from hydrospark.schemas import COVERAGE, READING_COUNT
from hydrospark.sources import bulletins


def bulletin_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered gauge file contains usable data, and the period it covers."""
    return bulletins.audit(Network(spark, data_dir).raw("rain_bulletins"))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings and flag those with conflicting values."""
    return gauge_quality.duplicate_readings(Network(spark, data_dir).readings())


def deduplicated_daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rainfall totals before and after deduplicating readings."""
    return rainfall.compute_deduplicated_daily_totals(
        Network(spark, data_dir).readings()
    )


def rain_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wet flag, last rain date and days since rain for each station-day."""
    return rainfall.build_rain_context(Network(spark, data_dir).daily()).drop(
        READING_COUNT, COVERAGE
    )


def rain_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive days without readings for each gauge."""
    return gauge_quality.find_series_gaps(Network(spark, data_dir).daily())


def gauge_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each gauge's adequate, low-coverage and missing days."""
    return gauge_quality.summarize_coverage(Network(spark, data_dir).daily())


def suspect_gauge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes and blocked gauges by comparing each day with the municipality's other gauges."""
    network = Network(spark, data_dir)
    return gauge_quality.find_suspect_days(network.daily(), network.table("gauges"))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unregistered station names with their most likely match in the gauge register."""
    network = Network(spark, data_dir)
    return gauge_quality.find_unregistered_stations(
        network.raw("rain_readings"),
        network.raw("water_samples"),
        network.raw("gauges"),
    )


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings into rain events with a start time, end time and total depth."""
    return intensity.rain_events(Network(spark, data_dir).readings())


def peak_hourly_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak hourly rainfall for each station-day."""
    return intensity.peak_hourly_rain(Network(spark, data_dir).readings())


def monthly_rainfall_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly rainfall and coverage at station, municipality and network level."""
    network = Network(spark, data_dir)
    return rainfall.compute_monthly_rollup(network.daily(), network.table("gauges"))


def preferred_gauge_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each site's daily rainfall from its own gauge, falling back to the public gauge."""
    network = Network(spark, data_dir)
    return gauge_choice.select_preferred_gauge_rainfall(
        network.table("sampling_sites"), network.daily()
    )


def own_gauge_changeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's own gauge with the public gauge for reliability and agreement."""
    network = Network(spark, data_dir)
    return gauge_choice.compare_gauges(network.table("sampling_sites"), network.daily())


def nearest_reporting_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest gauge with adequate coverage for visits whose assigned gauge lacked it."""
    network = Network(spark, data_dir)
    return gauge_choice.nearest_reporting_gauge(
        network.samples(),
        network.daily(),
        network.raw("sampling_sites"),
        network.raw("gauges"),
    )


def regional_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster heavy-rain days at neighbouring gauges into regional storms."""
    network = Network(spark, data_dir)
    return storms.regional_storms(network.daily(), network.raw("gauges"))


def approx_heavy_rain_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical, heavy and extreme hourly rainfall thresholds per gauge to tune alerts."""
    return intensity.estimate_hourly_rain_thresholds(
        Network(spark, data_dir).readings()
    )


def approx_monthly_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of stations, station-days and readings, by month and overall."""
    return gauge_quality.estimate_network_size(Network(spark, data_dir).readings())
