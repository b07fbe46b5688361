"""Data quality checks for the water samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrospark.operators import (
    cleaning,
    double_entry,
    outliers,
    sample_quality,
    sample_rain,
    scorecard,
    triage,
)
from hydrospark.plans.network import Network
from hydrospark.schemas import COVERAGE, READING_COUNT, VISIT_KEYS, WEATHER, WET


def data_quality_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site on completeness, consistency, uniqueness, accuracy and outliers."""
    network = Network(spark, data_dir)
    samples = cleaning.parse_samples_with_error_counts(network.raw("water_samples"))
    return scorecard.build_quality_scorecard(
        sample_rain.build_quality_fact(samples, network.daily())
    )


def sample_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type that schema inference would assign to each measure in a site's sheet."""
    return sample_quality.infer_measure_types(
        Network(spark, data_dir).raw("water_samples")
    )


def sample_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample completeness by site and field."""
    return sample_quality.compute_completeness(Network(spark, data_dir).samples())


def sample_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing fields for each sample."""
    return sample_quality.find_missing_fields(Network(spark, data_dir).samples())


def parameter_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish values missing before a site began measuring a parameter from later gaps."""
    return sample_quality.compute_parameter_availability(
        Network(spark, data_dir).samples()
    )


def sample_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that fail to parse as their type or fall outside their allowed domain."""
    return sample_quality.check_conformance(
        Network(spark, data_dir).raw("water_samples")
    )


def duplicate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate visits and distinguish exact duplicates from conflicting records."""
    return sample_quality.duplicate_visits(Network(spark, data_dir).samples())


def field_gauge_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare field weather observations with gauge data."""
    compared = sample_rain.flag_source_disagreement(Network(spark, data_dir).fact())
    return compared.select(
        *VISIT_KEYS, WEATHER, WET, READING_COUNT, COVERAGE, "verdict"
    )


def parameter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's outliers with the rainfall on the sample date."""
    return outliers.find_outliers(Network(spark, data_dir).fact())


def transposition_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples whose salinity and dissolved solids look transposed, reported or not."""
    network = Network(spark, data_dir)
    return outliers.find_suspected_transpositions(
        network.samples(), network.raw("swap_reports")
    )


def notebook_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mismatches between the sample sheets and re-entered field notebooks, by error type."""
    network = Network(spark, data_dir)
    return double_entry.notebook_discrepancies(
        network.samples(), network.raw("notebook_entries")
    )


def outlier_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify outliers as transcription errors, rain responses or natural, and rate confidence."""
    network = Network(spark, data_dir)
    return triage.triage_outliers(
        network.fact(), network.raw("field_notes"), network.raw("swap_reports")
    )
