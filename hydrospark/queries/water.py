"""Queries on range compliance and rainfall response of water quality parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrospark.operators import (
    baselines,
    bootstrap,
    distributions,
    limits,
    parameters,
    rain_response,
    robust_fit,
    trends,
)
from hydrospark.plans.network import Network


def wet_dry_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each parameter between wet and dry sampling days, per site."""
    return parameters.compare_wet_dry(Network(spark, data_dir).samples())


def parameter_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each parameter's minimum and maximum per site, with date, weather and rainfall."""
    return parameters.find_parameter_extremes(Network(spark, data_dir).fact())


def usual_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of each label and measure per site."""
    return parameters.compute_modes(Network(spark, data_dir).samples())


def dry_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether samples taken a few days after rain are back in the dry-weather range."""
    return parameters.check_dry_range(Network(spark, data_dir).fact())


def ph_instrument_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pH from the colour kit with pH from the probe at each site."""
    return parameters.compare_instruments(Network(spark, data_dir).samples())


def range_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's values below, within and above their expected ranges."""
    network = Network(spark, data_dir)
    return limits.summarize_range_compliance(
        network.samples(), network.table("parameter_limits")
    )


def limit_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive visits in which a parameter was out of range, and when it recovered."""
    network = Network(spark, data_dir)
    return limits.find_breach_episodes(
        network.samples(), network.table("parameter_limits")
    )


def baseline_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's baseline ranges by iteratively removing outliers until none remain."""
    return baselines.baseline_ranges(Network(spark, data_dir).samples())


def parameter_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an outlier-robust trend for each site and parameter."""
    return trends.parameter_trends(Network(spark, data_dir).samples())


def approx_parameter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each parameter's network-wide quantiles for dry weather, wet weather and overall."""
    return distributions.estimate_parameter_quantiles(
        Network(spark, data_dir).samples()
    )


def rain_parameter_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each parameter and same-day rainfall, per site."""
    return rain_response.compute_rain_correlation(Network(spark, data_dir).fact())


def rain_lag_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each parameter's correlation with same-day and lagged rainfall."""
    network = Network(spark, data_dir)
    return rain_response.compute_lagged_correlation(network.samples(), network.daily())


def wet_dry_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per site whether a parameter differs significantly between wet and dry sampling days."""
    return rain_response.wet_dry_significance(Network(spark, data_dir).samples())


def wet_dry_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the network-wide effect of rain on each parameter."""
    return bootstrap.bootstrap_wet_dry_effect(Network(spark, data_dir).samples())


def robust_turbidity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust regression of turbidity on rainfall per site to limit outlier influence."""
    return robust_fit.robust_turbidity_fit(Network(spark, data_dir).fact())
