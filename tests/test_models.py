"""Test the forecast models for correct case selection, holdout accuracy and no data leakage."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from hydrospark.functions.clock import timestamp_ntz_literal
from hydrospark.models import forecasts
from hydrospark.plans.network import Network
from hydrospark.queries import supply
from tests.compare import assert_same_rows, fetch_sql_rows

SPLIT_DATE = supply.FIRST_TEST_DAY

EXPECTED_CASES_SQL = {
    "closure": """
        SELECT site_id, data, EXISTS (
            SELECT 1 FROM supply_closures AS c
            WHERE c.site_id = s.site_id AND closed_at::DATE = data + 1
        )
        FROM sampling_sites AS s JOIN context ON nomeestacao = public_gauge
        WHERE precipitacao_mm IS NOT NULL
    """,
    "turbidity": """
        SELECT site_id, data_coleta, precipitacao_mm, turbidez
        FROM fact WHERE precipitacao_mm IS NOT NULL
    """,
    "rain": """
        SELECT today.nomeestacao, today.data, tomorrow.precipitacao_mm > 0
        FROM context AS today LEFT JOIN context AS tomorrow
            ON today.nomeestacao = tomorrow.nomeestacao AND tomorrow.data = today.data + 1
        WHERE today.precipitacao_mm IS NOT NULL
    """,
}


def run_forecast(
    kind, network, split_date, output_dir, readings=None, closures=None, samples=None
):
    readings = readings or network.readings()
    if kind == "closure":
        closures = closures or network.raw("supply_closures")
        sites = network.raw("sampling_sites")
        return forecasts.predict_closure_risk(
            closures, sites, readings, split_date, str(output_dir)
        )
    if kind == "turbidity":
        samples = samples or network.samples()
        return forecasts.predict_turbidity_from_rain(
            samples, readings, split_date, str(output_dir)
        )
    return forecasts.predict_next_day_rain(readings, split_date, str(output_dir))


def get_labels_and_predictions(kind, data_dir, scored_rows, split_date=SPLIT_DATE):
    """Validate the scored rows, then return the training labels, test labels and predictions."""
    expected_cases = fetch_sql_rows(data_dir, EXPECTED_CASES_SQL[kind])
    assert_same_rows(
        [row[:-1] for row in scored_rows],
        [case for case in expected_cases if case[1] >= split_date],
    )
    assert all(
        0 <= row[-1] <= (1e9 if kind == "turbidity" else 1) for row in scored_rows
    )
    train_labels = np.array(
        [case[-1] for case in expected_cases if case[1] < split_date], float
    )
    test_labels, predictions = np.array([row[-2:] for row in scored_rows], float).T
    return (
        train_labels[train_labels >= 0],
        test_labels[test_labels >= 0],
        predictions[test_labels >= 0],
    )


def auc(actual, predicted):
    return (
        np.sign(predicted[actual == 1][:, None] - predicted[actual == 0]).mean() + 1
    ) / 2


def mse(actual, predicted):
    return np.mean((actual - predicted) ** 2)


@pytest.fixture(params=["realistic_dir", "half_year_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("kind", "query", "least_auc"),
    [
        ("closure", supply.closure_risk_model, 0.75),
        ("rain", supply.next_day_rain_model, 0.62),
    ],
)
def test_classifiers_outperform_training_base_rate(
    spark, data_dir, kind, query, least_auc
):
    train_labels, test_labels, predictions = get_labels_and_predictions(
        kind, data_dir, query(spark, data_dir).collect()
    )
    assert auc(test_labels, predictions) >= least_auc
    assert mse(test_labels, predictions) < mse(test_labels, train_labels.mean())


def test_turbidity_model_outperforms_training_mean(spark, data_dir):
    scored_rows = supply.turbidity_model(spark, data_dir).collect()
    train_labels, test_labels, predictions = map(
        np.log1p, get_labels_and_predictions("turbidity", data_dir, scored_rows)
    )
    assert (
        mse(test_labels, predictions) ** 0.5
        <= 0.85 * mse(test_labels, train_labels.mean()) ** 0.5
    )


def test_saved_quality_report_matches_recomputed_metrics(
    spark, half_year_dir, tmp_path
):
    scored_rows = run_forecast(
        "rain", Network(spark, half_year_dir), SPLIT_DATE, tmp_path
    ).collect()
    train_labels, test_labels, predictions = get_labels_and_predictions(
        "rain", half_year_dir, scored_rows
    )
    assert spark.read.json(str(tmp_path / "quality")).first().asDict() == {
        "cases": len(test_labels),
        "mse": pytest.approx(mse(test_labels, predictions)),
        "baseline_mse": pytest.approx(mse(test_labels, train_labels.mean())),
        "auc": pytest.approx(auc(test_labels, predictions), abs=1e-12),
    }


@pytest.mark.parametrize("kind", EXPECTED_CASES_SQL)
def test_future_data_does_not_leak_into_predictions(awkward, tmp_path, kind):
    split_date = date(2025, 3, 6)
    as_of_date = date(2025, 3, 10)
    scored_rows = run_forecast(kind, awkward, split_date, tmp_path / "plain").collect()
    get_labels_and_predictions(kind, awkward.folder, scored_rows, split_date)

    cutoff = timestamp_ntz_literal(datetime(2025, 3, 11))
    masked_turbidity = when(col("data_coleta") < split_date, col("turbidez"))
    point_in_time_rows = run_forecast(
        kind,
        awkward,
        split_date,
        tmp_path / "blind",
        readings=awkward.readings().filter(col("reading_time") < cutoff),
        closures=awkward.raw("supply_closures").filter(col("closed_at") < cutoff),
        samples=awkward.samples().withColumn("turbidez", masked_turbidity),
    ).collect()
    assert point_in_time_rows
    assert_same_rows(
        [(*row[:2], row[-1]) for row in point_in_time_rows],
        [(*row[:2], row[-1]) for row in scored_rows if row[1] <= as_of_date],
        tolerance=1e-6,
    )


def test_closure_model_handles_no_closures_and_empty_training_set(awkward, tmp_path):
    empty_closures_df = awkward.raw("supply_closures").limit(0)
    no_closures_risk_df = run_forecast(
        "closure",
        awkward,
        date(2025, 3, 6),
        tmp_path / "calm",
        closures=empty_closures_df,
    )
    assert {round(row.risk, 6) for row in no_closures_risk_df.collect()} == {0}
    untrained_risk_df = run_forecast(
        "closure", awkward, date(1900, 1, 1), tmp_path / "untrained"
    )
    assert {row.risk for row in untrained_risk_df.collect()} == {0.5}


def test_turbidity_model_predicts_constant_training_label(awkward, tmp_path):
    constant_turbidity_df = awkward.samples().withColumn("turbidez", lit(0.0))
    scored_df = run_forecast(
        "turbidity", awkward, date(2025, 3, 6), tmp_path, samples=constant_turbidity_df
    )
    assert {row.predicted_turbidez for row in scored_df.collect()} == {0}
