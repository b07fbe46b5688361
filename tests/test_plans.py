"""Tests for the output and idempotency of jobs that write tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from hydrospark.operators.cleaning import parse_samples_with_error_counts
from hydrospark.operators.rainfall import filter_dated_rows
from hydrospark.operators.sample_rain import build_quality_fact
from hydrospark.plans import intake, reloads, tables
from hydrospark.queries import history, layers, with_shared_views
from hydrospark.sources.warehouse import Table
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows

LINEAGE_COLUMNS = ("fonte_dado", "data_ingestao")


@pytest.mark.parametrize(
    ("query", "view"),
    [(layers.silver_samples, "samples"), (layers.gold_quality_fact, "fact")],
)
def test_published_samples_match_sql_and_share_ingestion_timestamp(
    spark, awkward_dir, query, view
):
    published_df = query(spark, awkward_dir)
    reference_sql = with_shared_views(f"SELECT * EXCLUDE unreadable_cells FROM {view}")
    assert_matches_sql(published_df.drop(*LINEAGE_COLUMNS), awkward_dir, reference_sql)
    [(source, ingested_at)] = published_df.select(*LINEAGE_COLUMNS).distinct().collect()
    assert source == "Coleta de campo" and ingested_at is not None


def test_sample_report_is_sorted_by_site_and_date(spark, awkward_dir):
    rows = layers.sample_report(spark, awkward_dir).collect()
    sort_keys = [(row.site_id, str(row.data_coleta or "")) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_every_reading_is_either_valid_or_quarantined(warehouse, awkward):
    raw_df = awkward.raw("rain_readings")
    with pytest.raises(intake.UnreadableReadingError):
        intake.quarantine_readings(warehouse, raw_df, strict=True)
    assert not warehouse.exists(tables.VALIDATED_READINGS)

    quarantine_df = intake.quarantine_readings(warehouse, raw_df)
    valid_df = intake.read_valid_readings(warehouse)
    assert valid_df.count() + quarantine_df.count() == raw_df.count()
    assert_same_rows(
        valid_df.select("nomeestacao", "reading_time", "rain_mm"),
        fetch_sql_rows(
            awkward.folder,
            "SELECT nomeestacao, reading_time, mm::DOUBLE FROM readings "
            "WHERE mm >= 0 OR valormedida IS NULL",
        ),
    )


def test_overwrite_with_schema_check_reports_each_outcome(warehouse, awkward):
    samples_df = awkward.raw("water_samples").filter("site_id = 92")
    table = Table("bronze.sheets")
    old_schema_df = samples_df.drop("turbidez")
    assert [
        reloads.overwrite_with_schema_check(warehouse, old_schema_df, table),
        reloads.overwrite_with_schema_check(warehouse, old_schema_df.limit(2), table),
        reloads.overwrite_with_schema_check(warehouse, samples_df, table),
        reloads.overwrite_with_schema_check(
            warehouse, samples_df, table, replace_schema=True
        ),
    ] == [
        reloads.WriteReport("created", 7, 18, 1),
        reloads.WriteReport("overwritten", 2, 18, 1),
        reloads.WriteReport("refused", 2, 18, 1),
        reloads.WriteReport("replaced", 7, 19, 1),
    ]


@pytest.mark.parametrize(
    ("when", "loads"), [(None, [9]), (7, [7]), (datetime(2000, 1, 1), [])]
)
def test_samples_as_of_selects_by_timestamp_or_load_id(spark, awkward_dir, when, loads):
    load_ids_df = (
        history.samples_as_of(spark, awkward_dir, when).select("load_id").distinct()
    )
    assert [row.load_id for row in load_ids_df.collect()] == loads
