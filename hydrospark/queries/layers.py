"""Queries that build and maintain the medallion tables, using a new scratch warehouse per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hydrospark.distributed.execution import run_concurrently
from hydrospark.operators import cleaning, lineage, rainfall, sample_rain
from hydrospark.plans import (
    documentation,
    intake,
    late_rain,
    medallion,
    reloads,
    tables,
)
from hydrospark.plans.network import Network
from hydrospark.schemas import DEPTH
from hydrospark.sources import bulletins
from hydrospark.sources.warehouse import Warehouse


def silver_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the parsed samples as a documented silver table, with source and ingestion time."""
    network = Network(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    medallion.load_bronze_samples(warehouse, network.raw("water_samples"))
    medallion.publish_silver_samples(warehouse)
    documentation.apply_comments(warehouse, network.raw("catalog_comments"))
    return warehouse.read_table(tables.SILVER_SAMPLES)


def gold_quality_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold fact table: samples joined to their gauge's rainfall on the sample date."""
    return _build_warehouse(Network(spark, data_dir)).read_table(tables.GOLD_FACT)


def sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key parameters and daily rainfall from the gold table, by site and date."""
    return sample_rain.build_sample_report(gold_quality_fact(spark, data_dir))


def gold_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each gold row to the load that introduced it and its source gauge files."""
    network = Network(spark, data_dir)
    return lineage.trace_sample_lineage(
        network.table("water_samples"),
        network.readings(),
        network.table("sample_loads"),
        network.raw("load_log"),
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document the published tables in the catalog and list their columns and comments."""
    network = Network(spark, data_dir)
    warehouse = _build_warehouse(network)
    documentation.apply_comments(warehouse, network.raw("catalog_comments"))
    return documentation.data_dictionary(warehouse)


def correction_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload corrected samples as a new version, rebuild all layers and list the changed cells."""
    network = Network(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    original_samples = cleaning.parse_samples_with_error_counts(
        network.raw("water_samples")
    )
    versions = medallion.sample_versions(warehouse)
    run_concurrently(
        spark,
        lambda: versions.reload_snapshot(original_samples, 1, note="as delivered"),
        lambda: medallion.publish_daily_rainfall(
            warehouse, network.raw("rain_readings")
        ),
    )
    return reloads.reload_corrected(
        warehouse, 1, network.raw("swap_reports"), network.raw("field_notes")
    )


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid gauge readings and return the quarantined ones with their rejection reason."""
    raw_readings = Network(spark, data_dir).raw("rain_readings")
    return intake.quarantine_readings(Warehouse.scratch(spark), raw_readings)


def bulletin_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid lines of new gauge files and quarantine the rest."""
    raw_bulletins = Network(spark, data_dir).raw("rain_bulletins")
    lines = intake.ingest_bulletins(Warehouse.scratch(spark), raw_bulletins)
    return lines.drop("received_at", "cells").withColumn(
        DEPTH, col(DEPTH).cast("double")
    )


def gauge_register_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest gauge files with all their columns and use them to backfill the gauge register."""
    network = Network(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    intake.ingest_bulletins(warehouse, network.raw("rain_bulletins"))
    return intake.refresh_register(warehouse, network.raw("gauges"))


def daily_rainfall_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and reissued gauge files into the daily table and report each row's action."""
    network = Network(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    medallion.publish_daily_rainfall(warehouse, network.raw("rain_readings"))
    _merge_bulletins(network, warehouse)
    return rainfall.filter_dated_rows(
        late_rain.read_daily_with_merge_actions(warehouse)
    )


def gold_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the gold table with late-arriving rainfall data and return the changed samples."""
    network = Network(spark, data_dir)
    warehouse = _build_warehouse(network)
    return late_rain.refresh_gold(warehouse, _merge_bulletins(network, warehouse))


def _build_warehouse(network: Network) -> Warehouse:
    warehouse = Warehouse.scratch(network.spark)
    medallion.publish_layers(
        warehouse, network.raw("water_samples"), network.raw("rain_readings")
    )
    return warehouse


def _merge_bulletins(network: Network, warehouse: Warehouse) -> DataFrame:
    lines = bulletins.accepted_lines(network.raw("rain_bulletins"))
    return late_rain.upsert_daily_rainfall(warehouse, lines)
