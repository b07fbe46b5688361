"""Test shuffle volume, broadcasts and per-task resource usage. All test data is synthetic."""

from __future__ import annotations

import re

import pytest
from hydrospark.operators import rainfall, sample_rain
from hydrospark.plans.network import Network
from hydrospark.queries import get_all_queries, get_reference_sql
from hydrospark.session import setting
from tests.compare import assert_matches_sql, assert_same_rows
from tests.events import recorded
from tests.made_up import make_reading, sample, write_network


def test_skewed_station_path_matches_default_fact_table(awkward):
    fact_df = sample_rain.build_quality_fact_by_station(
        awkward.samples(), awkward.daily(), max_rows=10
    )
    assert_same_rows(fact_df, awkward.fact())


def measure_query_execution(name, spark, data_dir, tmp_dir):
    with recorded(spark, tmp_dir) as metrics:
        assert get_all_queries()[name](spark, data_dir).collect()
    return metrics


def broadcasts_station_days(metrics):
    return bool(
        re.search(
            r"BroadcastExchange\nInput .*nomeestacao.*data", "".join(metrics.plans)
        )
    )


def test_turbidity_model_does_not_broadcast_samples_or_station_days(
    spark, half_year_dir, tmp_path
):
    assert not broadcasts_station_days(
        measure_query_execution("turbidity_model", spark, half_year_dir, tmp_path)
    )


def test_daily_aggregation_bounds_rows_per_task(busy_spark, tmp_path):
    num_station_days = 240_000
    busy_spark.range(num_station_days, numPartitions=16).selectExpr(
        "sha2(string(id), 512) AS nomeestacao", "'2025-03-01 08:00:00' AS datahora"
    ).write.parquet(str(tmp_path / "rain_readings.parquet"))
    with recorded(busy_spark, tmp_path) as metrics:
        assert Network(busy_spark, tmp_path).daily().count() == num_station_days
    assert metrics.most_rows_in_a_task < num_station_days / 2


def test_sample_stream_does_not_cache_readings(spark, awkward_dir, tmp_path):
    metrics = measure_query_execution(
        "stream_sample_rain_join", spark, awkward_dir, tmp_path
    )
    cached_schemas = re.findall(
        r"InMemoryRelation\nArguments: \[(.*?)\]", "".join(metrics.plans)
    )
    assert cached_schemas and not [
        columns for columns in cached_schemas if "reading_time" in columns
    ]


def test_targeted_visits_query_does_not_broadcast_visits_or_station_days(
    spark, awkward_dir, tmp_path
):
    metrics = measure_query_execution(
        "rain_targeted_visits", spark, awkward_dir, tmp_path
    )
    assert not broadcasts_station_days(metrics)


def test_deduplication_shuffles_readings_once(spark, tmp_path):
    readings = [
        make_reading(str(n // 5), f"2025-03-01 0{n % 5}:00:00", "1")
        for n in range(1000)
    ]
    data_dir = write_network(tmp_path, rain_readings=readings)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        metrics = measure_query_execution(
            "deduplicated_daily_rainfall", spark, data_dir, tmp_path
        )
    assert metrics.rows_shuffled < 1.3 * len(readings)


def test_deduplication_of_skewed_days_matches_reference_sql(awkward):
    daily_df = rainfall.compute_deduplicated_daily_totals(
        awkward.readings(), max_rows=3
    )
    assert assert_matches_sql(
        daily_df, awkward.folder, get_reference_sql("deduplicated_daily_rainfall")
    )


def test_quarantine_does_not_buffer_rows_in_memory(spark, awkward_dir, tmp_path):
    assert (
        measure_query_execution(
            "reading_quarantine", spark, awkward_dir, tmp_path
        ).most_memory_in_a_task
        == 0
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_robust_fit_does_not_broadcast_samples_or_station_days(
    spark, half_year_dir, tmp_path
):
    metrics = measure_query_execution(
        "robust_turbidity_fit", spark, half_year_dir, tmp_path
    )
    assert not broadcasts_station_days(metrics)
