"""Queries on sample corrections and load history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hydrospark.operators import cleaning, corrections, versions
from hydrospark.plans.network import Network
from hydrospark.schemas import DISSOLVED_SOLIDS, LABELS, SALINITY, TURBIDITY, VISIT_KEYS

START_OF_2026 = datetime(2026, 1, 1)


def swap_transposed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap salinity and dissolved solids for visits reported as transposed."""
    network = Network(spark, data_dir)
    swapped = corrections.swap_values(network.samples(), network.raw("swap_reports"))
    return swapped.select(*VISIT_KEYS, SALINITY, DISSOLVED_SOLIDS, "swapped")


def backfill_field_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing weather, colour and clarity labels from later field notes."""
    network = Network(spark, data_dir)
    backfilled = corrections.backfill_labels(
        network.samples(), network.raw("field_notes")
    )
    return backfilled.select(*VISIT_KEYS, *LABELS, TURBIDITY, "backfilled")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sample loads with their timestamp, note and size."""
    network = Network(spark, data_dir)
    return versions.load_history(network.raw("sample_loads"), network.table("load_log"))


def samples_as_of(
    spark: SparkSession, data_dir: str, when: datetime | int | None = START_OF_2026
) -> DataFrame:
    """Read the sample snapshot as of a timestamp or load ID, or the latest if ``when`` is None."""
    network = Network(spark, data_dir)
    as_of_kwargs = {"load_id": when} if isinstance(when, int) else {"at": when}
    return cleaning.parse_samples(
        versions.snapshot_as_of(
            network.raw("sample_loads"), network.raw("load_log"), **as_of_kwargs
        )
    )


def load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List added visits, removed visits and changed cells between consecutive loads."""
    return versions.load_diff(Network(spark, data_dir).table("sample_loads"))


def sample_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a sample row with the range of loads in which it was valid."""
    return versions.version_history(Network(spark, data_dir).table("sample_loads"))
