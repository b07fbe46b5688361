"""Force the skew-handling code paths with low thresholds and verify that results are unchanged."""

from __future__ import annotations

import random
from contextlib import contextmanager
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    percentile,
    sort_array,
    spark_partition_id,
    when,
)

from hydrospark.distributed import execution, joins
from hydrospark.distributed.components import connected_components
from hydrospark.operators import (
    baselines,
    distributions,
    gauge_choice,
    outliers,
    rain_response,
    storms,
    trends,
)
from hydrospark.plans.network import Network
from hydrospark.queries import get_reference_sql, history
from tests.compare import assert_matches_sql, assert_same_rows
from tests.events import recorded
from tests.made_up import make_reading, sample, write_network

SKEW_RESISTANT_QUERIES = {
    "parameter_outliers": lambda network: outliers.find_outliers(
        network.fact(), max_rows=40
    ),
    "baseline_ranges": lambda network: baselines.baseline_ranges(
        network.samples(), max_rows=0
    ),
    "parameter_trends": lambda network: trends.parameter_trends(
        network.samples(), max_rows=3
    ),
    "wet_dry_significance": lambda network: rain_response.wet_dry_significance(
        network.samples(), max_rows=40
    ),
}


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def largest_task_share(df):
    """Return the fraction of rows in the largest partition, forcing evaluation of all columns."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    row_counts = [row[1] for row in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


@pytest.fixture
def as_if_large(spark):
    """Lower Spark's size thresholds so that test data is treated as too large to broadcast."""
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "48",
        },
    ):
        yield


@pytest.mark.parametrize("name", SKEW_RESISTANT_QUERIES)
def test_skew_handling_paths_match_reference_sql(awkward, name):
    assert_matches_sql(
        SKEW_RESISTANT_QUERIES[name](awkward), awkward.folder, get_reference_sql(name)
    )


def test_distributed_quantiles_are_exact_at_any_magnitude_and_for_null_keys(spark):
    rng = random.Random(0)
    values = [rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)]
    rows = [(None, value) for value in values] + [
        ("close", 7 + n * 1e-9) for n in range(100)
    ]
    df = spark.createDataFrame([*rows, ("none", None)], "river string, od double")
    quantiles_df = distributions.compute_exact_quantiles(
        df, ["river"], ["od"], max_rows=0, low=0.1, high=0.9
    )
    non_null_df = df.dropna(subset="od")
    expected_df = non_null_df.groupBy("river").agg(
        percentile("od", 0.1), percentile("od", 0.9)
    )
    assert_same_rows(quantiles_df.drop("parameter"), expected_df, tolerance=1e-14)


def test_long_series_trend_matches_reference_sql_without_materializing_slopes(
    spark, tmp_path
):
    rng = random.Random(0)
    samples = [
        sample(site, date(1900 + n // 12, n % 12 + 1, 1), od=rng.randrange(9) + n // 99)
        for site, num_months in ((1, 600), (2, 602))
        for n in rng.sample(range(1000), num_months)
    ]
    network = Network(spark, write_network(tmp_path, water_samples=samples))
    trends_df = trends.parameter_trends(network.samples())
    assert (
        assert_matches_sql(
            trends_df, network.folder, get_reference_sql("parameter_trends")
        )
        == 2
    )


@pytest.mark.parametrize("query", [history.load_diff, history.sample_version_history])
def test_history_supports_more_loads_than_fit_in_64_bit_mask(spark, tmp_path, query):
    rng = random.Random(0)
    loads = [
        sample(site, "2025-01-01", od=rng.choice([7, 7, 7, 8]))
        | {"load_id": 2**40 + 3 * load}
        for load in range(130)
        for site in rng.sample(range(6), 5)
    ]
    loads += [
        sample(9, None, od=value) | {"load_id": 2**40 + 3 * load}
        for load in range(130)
        for value in ("steady", *([load] if load % 2 else []))
    ]
    data_dir = write_network(tmp_path, sample_loads=loads)
    assert_matches_sql(
        query(spark, data_dir), data_dir, get_reference_sql(query.__name__)
    )


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Build dense clusters of synthetic gauges and sites, spaced near the distance threshold."""
    rng = random.Random(0)

    def generate_coordinates():
        longitude_offset, jitter = rng.choice(
            [(0, 0.002), (0.138, 0.002), (0.3, 0.05), (0.6, 0)]
        )
        return {
            "latitude": 5 + rng.uniform(-jitter, jitter),
            "longitude": 30 + longitude_offset + rng.uniform(-jitter, jitter),
        }

    gauges = [{"nomeestacao": f"G{n}", **generate_coordinates()} for n in range(90)]
    days = [1, 2, *range(4, 29, 2)]
    readings = [
        make_reading(gauge["nomeestacao"], datetime(2025, 1, day), "4,0")
        for day in days
        for gauge in rng.sample(gauges, 25)
    ]
    data_dir = write_network(
        tmp_path_factory.mktemp("crowded"),
        gauges=gauges,
        rain_readings=readings * 5,
        sampling_sites=[{"site_id": n, **generate_coordinates()} for n in range(30)],
        water_samples=[
            sample(n, date(2025, 1, day)) for n in range(30) for day in days[:4]
        ],
    )
    return Network(spark, data_dir)


def test_finds_nearest_gauge_in_subdivided_grid_cells(crowded):
    sites_df = crowded.raw("sampling_sites")
    gauges_df = crowded.raw("gauges")
    nearest_df = gauge_choice.nearest_reporting_gauge(
        crowded.samples(), crowded.daily(), sites_df, gauges_df, max_gauges_per_cell=4
    )
    assert_matches_sql(
        nearest_df, crowded.folder, get_reference_sql("nearest_reporting_gauge")
    )


def test_clusters_storms_across_subdivided_grid_cells_and_tasks(crowded):
    storms_df = storms.regional_storms(
        crowded.daily(), crowded.raw("gauges"), max_gauges_per_cell=4, links_per_task=12
    )
    assert_matches_sql(storms_df, crowded.folder, get_reference_sql("regional_storms"))


def test_connected_components_handles_long_chains_and_hubs_across_tasks(spark):
    rng = random.Random(0)
    nodes = [f"{number:04}" for number in rng.sample(range(10_000), 1500)]
    chain = nodes[:1000]
    star = nodes[1000:1498]
    pair = nodes[1498:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        tuple(pair),
        tuple(pair),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), 100
    )
    components = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in components) == sorted(
        map(sorted, (chain, star, pair))
    )


def test_join_aggregate_splits_hot_key_across_tasks(spark, as_if_large):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(300_000, numPartitions=16).withColumn("key", skewed_key)
    counts_df = df.groupBy("key").count()
    assert largest_task_share(df.join(counts_df, "key", "left")) > 1 / 3
    assert largest_task_share(joins.join_aggregate(df, counts_df, ["key"])) < 0.05


def test_fan_out_join_splits_hot_key_across_tasks(spark, as_if_large):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 100)
    sites_df = spark.range(9000).select(
        col("id").alias("site"), skewed_key.alias("gauge")
    )
    days_df = spark.range(1000).select(
        (col("id") % 100).alias("gauge"), col("id").alias("day")
    )
    joined_df = joins.fan_out_join(sites_df, days_df, "gauge", "site")
    assert largest_task_share(joined_df) < 0.1
    assert_same_rows(
        joined_df.groupBy("site").count(), sites_df.select("site", lit(10))
    )


def test_broadcast_if_small_respects_row_limit(spark, as_if_large, capsys):
    for max_rows, expect_broadcast in ((10, True), (9, False)):
        joined_df = spark.range(100).join(
            joins.broadcast_if_small(spark.range(10), max_rows), "id"
        )
        joined_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast
        assert joined_df.count() == 10


def test_materialize_small_scans_oversized_input_once(awkward, tmp_path):
    readings_df = awkward.raw("rain_readings")
    with recorded(awkward.spark, tmp_path) as metrics:
        materialized_df = joins.materialize_small(readings_df, max_rows=10)
    assert metrics.rows_scanned == materialized_df.count() == readings_df.count()


def test_readings_are_pruned_filtered_and_parsed_once_before_shuffle(awkward, capsys):
    with configured(awkward.spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        awkward.fact().select("site_id", "choveu").explain()
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<nomeestacao:string,datahora:string,valormedida:string>"
        in plan
    )
    assert (
        "ReadSchema: struct<site_id:bigint,nomeestacao:string,data_coleta:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(nomeestacao), Not(EqualTo(nomeestacao,))]" in plan
    assert plan.count("RLIKE(datahora") == 1
    assert "partial_sum" in plan and "SinglePartition" not in plan


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert execution.get_shared_dir(mock_spark) == "hdfs:///shared"
