"""Tests for outlier triage using injected errors and for sampling plans using held-out rainfall."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, pmod, when

from hydrospark.functions.cells import parse_comma_number
from hydrospark.operators.fields import unpivot_parameters
from hydrospark.operators.sampling import build_sampling_plan
from hydrospark.operators.triage import triage_outliers
from hydrospark.plans.network import Network
from hydrospark.queries import quality, visits
from hydrospark.schemas import MEASURES, VISIT_KEYS
from tests.compare import assert_same_rows
from tests.made_up import make_reading, sample, write_network


def test_triage_covers_exactly_the_detected_outliers(spark, awkward_dir):
    columns = (
        "site_id",
        "data_coleta",
        "parameter",
        "value",
        "low_fence",
        "high_fence",
    )
    assert_same_rows(
        quality.outlier_triage(spark, awkward_dir).select(*columns),
        quality.parameter_outliers(spark, awkward_dir).select(*columns),
    )


def test_triage_distinguishes_injected_errors_from_rain_response(spark, tmp_path):
    def day(offset):
        return date(2025, 1, 1) + timedelta(days=offset)

    # The transcription errors are synthetic.
    injected_outliers = {
        10: {"turbidez": 300},
        11: {"turbidez": 90},
        20: {"turbidez": 250, "temperatura_agua_c": 215},
        30: {"turbidez": 200, "condicao_tempo": None},
        40: {"salinidade": 50, "tds": 5},
        41: {"salinidade": 51, "tds": 6},
        42: {"salinidade": 52, "tds": None},
        43: {"ph_sonda": 741},
        44: {"turbidez": 20},
        45: {"temperatura_agua_c": 26},
        50: {"turbidez": 55, "condicao_tempo": None},
    }
    rng = random.Random(0)
    baselines = {
        "turbidez": 5,
        "salinidade": 5,
        "tds": 50,
        "ph_sonda": 7,
        "temperatura_agua_c": 21,
    }
    samples = []
    for offset in range(60):
        fields = {
            name: round(baseline + rng.uniform(-2, 2), 1)
            for name, baseline in baselines.items()
        }
        fields |= {"condicao_tempo": "seco"} | injected_outliers.get(offset, {})
        samples.append(sample(1, day(offset), "A", **fields))
    readings = [
        make_reading(
            "A", f"{day(offset)} 12:00:00", "8,0" if offset in (10, 20) else "0,0"
        )
        for offset in range(60)
        if offset not in (30, 50)
    ]
    data_dir = write_network(
        tmp_path,
        water_samples=samples,
        rain_readings=readings * 5,
        field_notes=[
            {"site_id": 1, "data_coleta": day(30), "condicao_tempo": "chuvoso"}
        ],
        swap_reports=[
            {"site_id": 1, "data_coleta": day(offset)} for offset in (40, 40, 44)
        ],
    )
    assert_same_rows(
        quality.outlier_triage(spark, data_dir).select(
            "data_coleta", "parameter", "verdict", "evidence", "suggested_value"
        ),
        [
            (day(10), "turbidez", "rain_response", "gauge_rain", None),
            (day(11), "turbidez", "rain_response", "rain_the_day_before", None),
            (day(20), "turbidez", "rain_response", "gauge_rain", None),
            (
                day(20),
                "temperatura_agua_c",
                "transcription_error",
                "decimal_slip",
                21.5,
            ),
            (day(30), "turbidez", "rain_response", "field_rain", None),
            (day(40), "salinidade", "transcription_error", "reported_swap", 5.0),
            (day(40), "tds", "transcription_error", "reported_swap", 50.0),
            (day(41), "salinidade", "transcription_error", "unreported_swap", 6.0),
            (day(41), "tds", "transcription_error", "unreported_swap", 51.0),
            (day(42), "salinidade", "transcription_error", "unreported_swap", None),
            (day(43), "ph_sonda", "transcription_error", "impossible_value", 7.41),
            (day(44), "turbidez", "natural_variation", "far_out", None),
            (day(45), "temperatura_agua_c", "natural_variation", "mild_tail", None),
            (day(50), "turbidez", "natural_variation", "far_out", None),
        ],
    )


def compute_precision_recall(triaged_df, is_error):
    predicted_error = triaged_df.verdict == "transcription_error"
    return is_error[predicted_error].mean(), predicted_error[is_error].mean()


def test_triage_detects_errors_injected_into_realistic_data(spark, realistic_dir):
    # Inject synthetic errors: dropped decimal points and swapped columns.
    network = Network(spark, realistic_dir)
    bucket = pmod(F.hash(*VISIT_KEYS), 50)
    error_specs = {
        "temperatura_agua_c": (0, col("temperatura_agua_c") * 10),
        "condutividade": (1, col("condutividade") * 100),
        "salinidade": (2, col("tds")),
        "tds": (2, col("salinidade")),
    }
    fact_df = network.fact()
    evidence_dfs = (network.raw("field_notes"), network.raw("swap_reports"))
    corrupted_cols = {
        name: when(bucket == n, expr).otherwise(col(name))
        for name, (n, expr) in error_specs.items()
    }
    triaged_df = triage_outliers(
        fact_df.withColumns(corrupted_cols), *evidence_dfs
    ).withColumn("draw", bucket)
    existing_errors_df = triage_outliers(fact_df, *evidence_dfs).where(
        "verdict = 'transcription_error'"
    )
    triaged_df = (
        triaged_df.dropna(subset=VISIT_KEYS)
        .join(existing_errors_df, list(VISIT_KEYS), "anti")
        .toPandas()
    )
    is_injected = triaged_df.draw == triaged_df.parameter.map(
        {name: n for name, (n, _) in error_specs.items()}
    )
    precision, recall = compute_precision_recall(triaged_df, is_injected)
    assert is_injected.sum() > 150 and precision >= 0.9 and recall >= 0.8


def test_triage_agrees_with_held_out_notebook_entries(spark, realistic_dir):
    entries_df = spark.read.parquet(f"{realistic_dir}/notebook_entries.parquet")
    unpivoted_df = unpivot_parameters(
        entries_df.withColumns({m: parse_comma_number(m) for m in MEASURES}), VISIT_KEYS
    )
    ground_truth_df = unpivoted_df.groupBy(*VISIT_KEYS, "parameter").agg(
        collect_set("value").alias("on_paper")
    )
    triaged_df = (
        quality.outlier_triage(spark, realistic_dir)
        .join(ground_truth_df, [*VISIT_KEYS, "parameter"])
        .withColumn("wrong", ~array_contains("on_paper", col("value")))
        .toPandas()
    )
    precision, recall = compute_precision_recall(triaged_df, triaged_df.wrong)
    assert precision >= 0.75 and recall >= 0.7
    assert triaged_df.confidence.between(0.25, 1).all()
    assert triaged_df.error_chance.mean() == pytest.approx(
        triaged_df.wrong.mean(), abs=0.02
    )


def test_plan_starts_after_latest_visit_and_preserves_site_cadence(spark, tmp_path):
    samples = [
        sample(1, date(2023, 1, 1) + timedelta(days=2 * n), "A") for n in range(100)
    ]
    samples += [sample(2, day, "A") for day in ("2024-06-10", "2025-06-10")]
    readings = [
        make_reading(
            "A",
            timestamp,
            "5" if timestamp.day % 9 == 0 else "0",
            received_at=timestamp,
        )
        for timestamp in (datetime(2023, 1, 1) + timedelta(days=n) for n in range(90))
    ]
    data_dir = write_network(tmp_path, water_samples=samples, rain_readings=readings)
    plan = (
        visits.forecast_sampling_plan(spark, data_dir)
        .orderBy("site_id", "visit_no")
        .toPandas()
    )
    frequent_plan, infrequent_plan = (
        site_plan for _, site_plan in plan.groupby("site_id")
    )
    assert plan.window_start.fillna(plan.planned_date).min() == date(2025, 6, 11)
    assert (
        set(np.diff(frequent_plan.planned_date)) == {timedelta(days=2)}
        and len(infrequent_plan) == 1
    )
    on_call_visits = frequent_plan.dropna()
    assert set(on_call_visits.window_end - on_call_visits.window_start) == {
        timedelta(days=1)
    }


def test_plan_schedules_non_overlapping_future_visits_for_all_sites(spark, awkward):
    samples = awkward.samples().select("site_id", "data_coleta").toPandas()
    *_, last_visit, mistyped_date = sorted(set(samples.data_coleta.dropna()))
    start = last_visit + timedelta(days=1)
    plan = visits.forecast_sampling_plan(spark, awkward.folder, start).toPandas()
    registered_sites = awkward.raw("sampling_sites").toPandas()
    assert set(plan.site_id) == {*samples.site_id, *registered_sites.site_id}
    assert plan.wet_probability.between(0, 1).all()
    assert last_visit < plan.window_start.fillna(plan.planned_date).min()
    assert plan.planned_date.max() <= last_visit + timedelta(days=182) < mistyped_date
    for _, site_plan in plan.sort_values("visit_no").groupby("site_id"):
        window_bounds = site_plan.window_start, site_plan.window_end
        starts, ends = (
            bound.fillna(site_plan.planned_date).to_numpy() for bound in window_bounds
        )
        assert (starts[1:] > ends[:-1]).all()
        assert site_plan.expected_wet_share.iloc[0] == pytest.approx(
            site_plan.wet_probability.mean()
        )
        is_at_capacity = (site_plan["mode"] == "on_call").all() or len(site_plan) == 182
        assert site_plan.wet_probability.mean() >= 0.5 or is_at_capacity


def test_plan_backtest_beats_baseline_and_matches_predicted_wet_rate(
    spark, realistic_dir
):
    network = Network(spark, realistic_dir)
    start = date(2025, 5, 1)
    plan = build_sampling_plan(
        network.samples().where(col("data_coleta") < start),
        network.daily().where(col("data") < start),
        network.table("sampling_sites"),
        start,
    ).collect()
    daily_totals = {
        row[:2]: row.precipitacao_mm for row in network.daily().dropna().collect()
    }

    def has_rain(station, start_date, end_date):
        days = (
            start_date + timedelta(days=n)
            for n in range((end_date - start_date).days + 1)
        )
        return any(daily_totals.get((station, day), 0) > 0 for day in days)

    evaluated_visits = [
        visit
        for visit in plan
        if (visit.nomeestacao, visit.planned_date) in daily_totals
    ]
    baseline_wet_rate = np.mean(
        [
            has_rain(v.nomeestacao, v.planned_date, v.planned_date)
            for v in evaluated_visits
        ]
    )
    plan_wet_rate = np.mean(
        [
            has_rain(
                v.nomeestacao,
                v.window_start or v.planned_date,
                v.window_end or v.planned_date,
            )
            for v in evaluated_visits
        ]
    )
    assert plan_wet_rate > baseline_wet_rate + 0.1
    assert plan_wet_rate == pytest.approx(
        np.mean([v.wet_probability for v in evaluated_visits]), abs=0.1
    )
