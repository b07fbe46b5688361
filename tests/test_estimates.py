"""Test approximate aggregates, bootstrapping and regression against brute-force references."""

from __future__ import annotations

import itertools
from datetime import date

import numpy as np
import pytest

from hydrospark.operators.bootstrap import bootstrap_wet_dry_effect
from hydrospark.operators.robust_fit import robust_turbidity_fit
from hydrospark.plans.network import Network
from hydrospark.queries import gauges, water
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.made_up import sample, write_network


@pytest.fixture(params=["awkward_dir", "realistic_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles_within_rank_error(
    estimates, probabilities, values, relative_error
):
    values = np.sort(np.round(values, 9))
    for estimate, probability in zip(
        np.round(estimates, 9), probabilities, strict=True
    ):
        ranks = np.flatnonzero(values == estimate) + 1
        assert (
            np.abs(ranks - probability * len(values)).min()
            <= relative_error * len(values) + 1
        )


def test_parameter_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT parameter, weather, list(value)
        FROM (SELECT *, unnest([condicao_tempo, 'all']) AS weather FROM measurements)
        WHERE value IS NOT NULL AND weather IN ('seco', 'chuvoso', 'all') GROUP BY ALL ORDER BY ALL
        """,
    )
    approx_rows = sorted(water.approx_parameter_quantiles(spark, data_dir).collect())
    for row, (*group_key, values) in zip(approx_rows, exact_rows, strict=True):
        assert list(row[:3]) == [*group_key, len(values)]
        assert_quantiles_within_rank_error(
            row[3:], (0.05, 0.25, 0.5, 0.75, 0.95), values, 0.005
        )


def test_hourly_threshold_rank_error_is_within_a_fifth_of_a_percent(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT nomeestacao, list(mm) FROM (
            SELECT nomeestacao, sum(mm)::DOUBLE AS mm FROM wet_readings
            GROUP BY nomeestacao, date_trunc('hour', reading_time)
        ) GROUP BY ALL ORDER BY ALL
        """,
    )
    approx_rows = sorted(gauges.approx_heavy_rain_thresholds(spark, data_dir).collect())
    for row, (station, hourly_totals) in zip(approx_rows, exact_rows, strict=True):
        assert row[:2] == (station, len(hourly_totals))
        assert_quantiles_within_rank_error(
            row[2:], (0.5, 0.9, 0.99), hourly_totals, 0.002
        )


def test_network_size_is_within_five_percent(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT date_trunc('month', data)::DATE AS month, count(*), count(DISTINCT nomeestacao),
               count(DISTINCT (nomeestacao, data)), count(DISTINCT (nomeestacao, reading_time))
        FROM readings GROUP BY ROLLUP (month)
        """,
    )
    approx_rows = gauges.approx_monthly_network_size(spark, data_dir).collect()
    approx_by_month = {row[0]: row[1:] for row in approx_rows}
    assert len(approx_by_month) == len(exact_rows)
    for month, row_count, *distinct_counts in exact_rows:
        assert approx_by_month[month][0] == row_count
        assert list(approx_by_month[month][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def assert_confidence_interval_in_bounds(row, means):
    bounds = np.quantile(means, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf")
    assert bounds[0] - 1e-9 <= row.ci_low <= bounds[1] + 1e-9
    assert bounds[2] - 1e-9 <= row.ci_high <= bounds[3] + 1e-9


@pytest.mark.parametrize("sites_per_block", [1000, 3])
def test_bootstrap_matches_numpy_resampling(spark, data_dir, sites_per_block):
    effects = dict(
        fetch_sql_rows(
            data_dir,
            """
            SELECT parameter, list(effect) FROM (
                SELECT parameter, avg(value) FILTER (condicao_tempo = 'chuvoso')
                                  - avg(value) FILTER (condicao_tempo = 'seco') AS effect
                FROM measurements GROUP BY site_id, parameter
            ) WHERE effect IS NOT NULL GROUP BY ALL
            """,
        )
    )
    samples_df = Network(spark, data_dir).samples()
    results = bootstrap_wet_dry_effect(
        samples_df, sites_per_block=sites_per_block
    ).collect()
    assert len(results) == len(effects)
    for row in results:
        values = effects[row.parameter]
        assert (row.sites, row.mean_effect) == (
            len(values),
            pytest.approx(np.mean(values)),
        )
        resamples = np.random.default_rng(1).choice(values, (20_000, len(values)))
        assert_confidence_interval_in_bounds(row, resamples.mean(axis=1))


def test_small_bootstrap_matches_exhaustive_resampling_and_is_deterministic(
    spark, tmp_path
):
    effects = {
        "od": [1],
        "tds": [1, 5],
        "amonia": [1, 2, 40],
        "nitrato": [-9, 0, 1, 30],
    }
    samples = [
        sample(site, date(2025, 1, 1), condicao_tempo=weather, **{parameter: value})
        for parameter, values in effects.items()
        for site, effect in enumerate(values)
        for weather, value in (("seco", 0), ("chuvoso", effect), ("Chuvoso", 999))
    ]
    samples_df = Network(
        spark, write_network(tmp_path, water_samples=samples)
    ).samples()
    results = bootstrap_wet_dry_effect(samples_df, sites_per_block=2).collect()
    assert {row.parameter for row in results} == {"tds", "amonia", "nitrato"}
    for row in results:
        values = effects[row.parameter]
        assert_confidence_interval_in_bounds(
            row, np.mean(list(itertools.product(values, repeat=len(values))), 1)
        )
    assert_same_rows(
        bootstrap_wet_dry_effect(samples_df.repartition(5), sites_per_block=2), results
    )


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 0.5, abs_residuals**2 / 2, 0.5 * (abs_residuals - 0.25)
    ).sum()


def find_min_huber_loss(x, y):
    """Return the minimum Huber loss using nested searches that rely only on convexity."""

    def min_loss_for_slope(slope):
        residuals = y - slope * x
        low, high = residuals.min(), residuals.max()
        for _ in range(55):
            mid = (low + high) / 2
            intercept_too_low = np.clip(residuals - mid, -0.5, 0.5).sum() > 0
            low, high = (mid, high) if intercept_too_low else (low, mid)
        return huber_loss(residuals - low)

    low, high = -1e5, 1e5
    for _ in range(90):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (low, right)
            if min_loss_for_slope(left) < min_loss_for_slope(right)
            else (left, high)
        )
    return min_loss_for_slope(low)


def assert_fits_minimize_loss(fits, fact_df):
    points = fact_df.where("precipitacao_mm >= 0 AND turbidez >= 0").toPandas()
    points_by_site = {
        site: (
            np.log1p(rows.precipitacao_mm.to_numpy()),
            np.log1p(rows.turbidez.to_numpy()),
        )
        for site, rows in points.groupby("site_id")
        if len(rows) >= 10 and rows.precipitacao_mm.nunique() > 1
    }
    assert sorted(fit.site_id for fit in fits) == sorted(points_by_site) != []
    for fit in fits:
        x, y = points_by_site[fit.site_id]
        assert fit.points == len(x)
        assert fit.loss == pytest.approx(
            huber_loss(y - fit.intercept - fit.slope * x), abs=1e-9
        )
        assert fit.loss <= find_min_huber_loss(x, y) + 1e-9


def test_robust_fit_minimizes_huber_loss(spark, data_dir):
    fits = water.robust_turbidity_fit(spark, data_dir).collect()
    assert_fits_minimize_loss(fits, Network(spark, data_dir).fact())


@pytest.mark.parametrize("max_rows", [1000, 0])
def test_robust_fit_minimizes_huber_loss_on_degenerate_data(spark, max_rows):
    rng = np.random.default_rng(0)
    point_sets = [
        [(0, 5), (3, 5)] * 5,
        [(0, 0), (0, 999), (9, 0), (9, 999)] * 3,
        [(0, 4)] * 9 + [(0.1, 9000)],
        [(200, 1)] * 5 + [(200.1, 50)] * 5,
        [(1, 1)] * 12,
        [(0, 1), (1, 2), (None, 3), (-1, 4), (1, None)] * 3,
        *(
            np.exp(rng.uniform(0, [5, 12], (10, 2))).round(1).tolist()
            for _ in range(12)
        ),
    ]
    fact_df = spark.createDataFrame(
        [
            (site, *(None if value is None else float(value) for value in point))
            for site, points in enumerate(point_sets)
            for point in points
        ],
        "site_id bigint, precipitacao_mm double, turbidez double",
    )
    assert_fits_minimize_loss(
        robust_turbidity_fit(fact_df, max_rows=max_rows).collect(), fact_df
    )
