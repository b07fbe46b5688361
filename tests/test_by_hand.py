"""Boundary cases with manually calculated expected results. All test data is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from hydrospark.queries import get_all_queries
from tests.compare import assert_same_rows
from tests.made_up import make_reading, sample, write_network


def day(day_of_month):
    return date(2025, 1, day_of_month)


def make_timestamp(day_of_month, *time_parts):
    return datetime(2025, 1, day_of_month, *time_parts)


def make_closure(site_id, closed_at, reopened_at=None):
    return {"site_id": site_id, "closed_at": closed_at, "reopened_at": reopened_at}


def pad_to_adequate_coverage(readings):
    return readings + [reading | {"valormedida": None} for reading in readings] * 4


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: get_all_queries()[name](
        spark, write_network(tmp_path, **tables)
    )


def test_reading_without_value_ends_gap(run):
    readings = [
        make_reading("A", make_timestamp(n), depth)
        for n, depth in [(1, "1"), (2, "1"), (4, None), (8, "?")]
    ]
    readings += [
        make_reading("A", "2025-01-06", "1"),
        make_reading("a", make_timestamp(3), "1"),
    ]
    assert_same_rows(
        run("rain_series_gaps", rain_readings=readings),
        [("A", day(3), day(3), 1), ("A", day(5), day(7), 3)],
    )


def test_adequate_coverage_requires_five_readings(run):
    readings = [make_reading("A", make_timestamp(1), None)] * 5 + [
        make_reading("A", make_timestamp(4), "1")
    ] * 4
    summary_df = run("gauge_coverage_summary", rain_readings=readings)
    assert summary_df.collect() == [("A", day(1), day(4), 1, 1, 2, 0.25)]


def test_ph_range_bounds_are_inclusive(run):
    raw_values = ["0", " 14 ", "14.01", "-0.1", "7,2", "", None]
    samples = [
        sample(1, day(1), ph_kit=value, condicao_tempo="Seco") for value in raw_values
    ]
    assert_same_rows(
        run("sample_conformance", water_samples=samples).filter("filled > 0"),
        [
            (1, "data_coleta", 7, 0, 0, None),
            (1, "condicao_tempo", 7, 0, 7, "Seco"),
            (1, "ph_kit", 5, 1, 2, "-0.1"),
        ],
    )


def test_duplicate_visits_are_compared_by_parsed_value(run):
    samples = [sample(1, day(1), od=value) for value in ("7", "7.0", "7.1")]
    samples += [sample(1, day(2), od="NaN"), sample(1, day(2)), sample(2, day(2))]
    assert_same_rows(
        run("duplicate_visits", water_samples=samples + [sample(1, None)] * 2),
        [(1, day(1), 3, 2), (1, day(2), 2, 1)],
    )


def test_duplicate_readings_match_on_timestamp_and_conflict_on_value(run):
    readings = [
        make_reading("A", make_timestamp(1), "0,2"),
        make_reading("A", make_timestamp(1), "-1"),
        make_reading("A", make_timestamp(1, 1), "5"),
    ]
    readings += [
        make_reading("A", f"{make_timestamp(1)}.0", "0.20", source_file="data_2.csv")
    ]
    readings += [
        make_reading("A", make_timestamp(2), None),
        make_reading("A", make_timestamp(2), "?"),
    ]
    assert_same_rows(
        run("duplicate_readings", rain_readings=readings),
        [
            ("A", make_timestamp(1), 3, 2, 2, -1.0, 0.2),
            ("A", make_timestamp(2), 2, 1, 0, None, None),
        ],
    )


def test_backfill_uses_latest_non_empty_value_per_label(run):
    notes = [
        {"noted_at": None, "cor": "a", "turbidez_qualitativa": "undated"},
        {"noted_at": make_timestamp(5), "cor": "c", "condicao_tempo": "chuvoso"},
        {"noted_at": make_timestamp(5), "cor": "b"},
        {"noted_at": make_timestamp(6), "cor": ""},
    ]
    backfilled_df = run(
        "backfill_field_labels",
        water_samples=[sample(1, day(1), condicao_tempo="seco"), sample(1, day(2))],
        field_notes=[{"site_id": 1, "data_coleta": day(1)} | note for note in notes],
    )
    assert_same_rows(
        backfilled_df,
        [
            (1, day(1), "seco", "b", "undated", None, True),
            (1, day(2), *[None] * 4, False),
        ],
    )


def test_load_history_includes_empty_and_unlogged_loads(run):
    loads = [
        sample(site, None) | {"load_id": n}
        for n, site in [(1, 1), (1, 1), (1, 2), (7, 1)]
    ]
    log = [
        {"load_id": 1, "loaded_at": make_timestamp(1), "note": "first"},
        {"load_id": 3, "note": ""},
    ]
    assert_same_rows(
        run("load_history", sample_loads=loads, load_log=log),
        [
            (1, make_timestamp(1), "first", 3, 2, None),
            (3, None, None, 0, 0, -3),
            (7, None, None, 1, 1, 1),
        ],
    )


def test_gap_of_exactly_six_hours_ends_rain_event(run):
    first_end = make_timestamp(2, 1, 59, 59)
    second_start = make_timestamp(2, 7, 59, 59)
    depths = [
        (make_timestamp(1, 20), "1"),
        (make_timestamp(1, 20), "2"),
        (first_end, "0,5"),
        (make_timestamp(2, 5), "0"),
        (second_start, "3"),
    ]
    assert_same_rows(
        run("rain_events", rain_readings=[make_reading("A", *pair) for pair in depths]),
        [
            ("A", make_timestamp(1, 20), first_end, 2, 2.5, 2.0),
            ("A", second_start, second_start, 1, 3.0, 3.0),
        ],
    )


def test_hourly_window_excludes_start_and_can_span_midnight(run):
    depths = [
        (make_timestamp(1, 23, 30), "4"),
        (make_timestamp(2, 0, 10), "1"),
        (make_timestamp(2, 0, 30), "4"),
    ]
    assert_same_rows(
        run(
            "peak_hourly_rain",
            rain_readings=[make_reading("A", *pair) for pair in depths],
        ),
        [
            ("A", day(1), 4.0, make_timestamp(1, 23, 30)),
            ("A", day(2), 5.0, make_timestamp(2, 0, 10)),
        ],
    )


def test_rain_lag_response_uses_average_rank_for_ties(run):
    response_df = run(
        "rain_lag_response",
        water_samples=[
            sample(1, day(n), "A", od=od) for n, od in [(2, 1), (3, 2), (4, 30)]
        ],
        rain_readings=[
            make_reading("A", make_timestamp(n), mm)
            for n, mm in enumerate(["9", "0", "0", "5"], 1)
        ],
    )
    assert_same_rows(
        response_df.filter("pairs > 0").drop("parameter"),
        [(0, 3, 0.75**0.5), (1, 3, -(0.75**0.5)), (2, 2, -1.0), (3, 1, None)],
    )


CLOSURES = [
    make_closure(1, make_timestamp(1, 22), make_timestamp(3, 6)),
    make_closure(1, make_timestamp(2, 9), make_timestamp(2, 10)),
    make_closure(1, make_timestamp(2, 11)),
    make_closure(1, make_timestamp(3, 6), make_timestamp(5)),
    make_closure(1, make_timestamp(10, 8)),
    make_closure(1, make_timestamp(20, 8), make_timestamp(19)),
]


def test_overlapping_or_adjacent_closures_merge_into_one_outage(run):
    assert_same_rows(
        run("supply_outages", supply_closures=CLOSURES * 2),
        [
            (1, make_timestamp(1, 22), make_timestamp(5), 4, 74.0),
            *((1, make_timestamp(n, 8), None, 1, None) for n in (10, 20)),
        ],
    )


def test_visit_on_any_outage_day_counts_as_closed(run):
    samples = [sample(1, day(n), turbidez=50) for n in (1, 2, 3, 4, 10, 20)]
    samples += [sample(1, day(n), turbidez=49.9) for n in (2, 5, 11, 19)]
    samples += [
        sample(2, day(2), turbidez=0),
        sample(1, day(6)),
        sample(1, None, turbidez=50),
    ]
    assert_same_rows(
        run("turbidity_closure_rates", supply_closures=CLOSURES, water_samples=samples),
        [(50, 6, 6, 1.0), (25, 3, 0, 0.0), (0, 1, 0, 0.0)],
    )


def test_flags_spikes_and_blocked_gauges_at_thresholds(run):
    depths_by_day = {
        1: ("50", "4", "6"),
        2: ("50", "4", "6,1"),
        3: ("0", "10", "10"),
        4: ("0", "9,9", "90"),
    }
    readings = [
        make_reading(name, make_timestamp(n), mm)
        for n in depths_by_day
        for name, mm in zip("ABC", depths_by_day[n])
    ]
    gauges = [{"nomeestacao": name, "municipality": "M"} for name in "ABC"]
    assert_same_rows(
        run(
            "suspect_gauge_days",
            rain_readings=pad_to_adequate_coverage(readings),
            gauges=gauges,
        ),
        [
            ("A", day(1), 50.0, "M", 2, 5.0, "spike"),
            ("A", day(3), 0.0, "M", 2, 10.0, "blocked"),
            ("C", day(4), 90.0, "M", 2, 4.95, "spike"),
        ],
    )


def test_station_name_variant_is_matched_only_if_unambiguous(run):
    variants_df = run(
        "station_name_variants",
        rain_readings=[
            make_reading(name, None, "")
            for name in (" SAO  JOAO", "São João", "rio", "X")
        ],
        water_samples=[sample(1, None, "rio")] * 2,
        gauges=[{"nomeestacao": name} for name in ("São João", "Rio", "RIO")],
    )
    assert_same_rows(
        variants_df,
        [(" SAO  JOAO", 1, 0, "São João"), ("rio", 1, 2, None), ("X", 1, 0, None)],
    )


def test_quarantine_validates_numbers_of_any_length_as_text(run):
    tiny_negative = "-0,0000000000000000001"
    raw_values = [
        "1000000000000000",
        "0,0499999999999999999",
        tiny_negative,
        "-0,0",
        "1e3",
        "",
    ]
    quarantine_df = run(
        "reading_quarantine",
        rain_readings=[
            make_reading("A", make_timestamp(1), value) for value in raw_values
        ],
    )
    assert_same_rows(
        quarantine_df.select("valormedida", "reason"),
        [(tiny_negative, "negative_value"), ("1e3", "bad_value")],
    )


def test_lineage_traces_sample_to_first_load_with_same_raw_values(run):
    original = sample(1, day(1), "A", od="7", cor="")
    reformatted = sample(1, day(1), "A", od="7.0")
    readings = [
        make_reading("A", make_timestamp(1), "0,04"),
        make_reading("A", make_timestamp(1, 23), None, received_at=make_timestamp(9)),
    ]
    lineage_df = run(
        "gold_lineage",
        water_samples=[original, sample(2, None)],
        sample_loads=[
            reformatted | {"load_id": 1},
            original | {"load_id": 2, "cor": None},
        ],
        load_log=[{"load_id": 2, "loaded_at": make_timestamp(3)}],
        rain_readings=[
            *readings,
            make_reading("A", make_timestamp(1), "?", source_file="data_2.csv"),
        ],
    )
    sample_lineage = (1, "A", day(1), 2, make_timestamp(3))
    received_at = readings[0]["received_at"]
    assert_same_rows(
        lineage_df,
        [
            (*sample_lineage, "data_1.csv", 2, 0.04, received_at),
            (*sample_lineage, "data_2.csv", 1, None, received_at),
            (2, *[None] * 5, 0, None, None),
        ],
    )


def test_changeover_compares_gauges_only_during_own_gauge_reporting_period(run):
    totals = {
        "Own": {2: "3", 3: "1", 5: "0"},
        "Public": {1: "9", 2: "2", 3: None, 4: "0", 5: "2"},
    }
    readings = [
        make_reading(name, make_timestamp(n), mm)
        for name in totals
        for n, mm in totals[name].items()
    ]
    sites = [
        {"site_id": n, "own_gauge": own_gauge, "public_gauge": "Public"}
        for n, own_gauge in enumerate(["Own", "Own", "Silent", ""])
    ]
    assert_same_rows(
        run(
            "own_gauge_changeover",
            rain_readings=pad_to_adequate_coverage(readings),
            sampling_sites=sites,
        ),
        [
            ("Own", "Public", 2, day(2), day(5), 2, 1, 1, 0.5, 1.5, 0.75),
            ("Silent", "Public", 1, None, None, 0, 0, 0, None, None, None),
        ],
    )


def test_register_refresh_takes_both_coordinates_from_same_record(run):
    csv_text = (
        "nomeEstacao;datahora;valorMedida; Municipio;LATITUDE;longitude;latitude\n"
    )
    csv_text += "A;;;Old;1,5;180;9\nA;;;New;91;0;9\nA;;;;;0;9\nB;;;Town;2;3;\nC;;;;;;"
    register_df = run(
        "gauge_register_refresh",
        rain_bulletins=[
            {
                "file_name": "data_1.csv",
                "received_at": make_timestamp(1),
                "file_text": csv_text,
            }
        ],
        gauges=[
            {"nomeestacao": "A", "municipality": "", "latitude": 7.0},
            {
                "nomeestacao": "B",
                "municipality": "Kept",
                "latitude": -90.0,
                "longitude": 0.0,
            },
        ],
    )
    assert_same_rows(
        register_df,
        [
            ("A", True, "New", 1.5, 180.0, "New", 1.5, 180.0),
            ("B", True, "Town", 2.0, 3.0, "Kept", -90.0, 0.0),
            ("C", False, *[None] * 6),
        ],
    )


def make_forecast(issued_at, day_of_month, rain_chance, forecast_mm=None):
    key_fields = {
        "nomeestacao": "A",
        "issued_at": issued_at,
        "forecast_date": day(day_of_month),
    }
    return key_fields | {"rain_chance": rain_chance, "forecast_mm": forecast_mm}


def test_forecast_skill_scores_latest_forecast_issued_before_target_day(run):
    readings = pad_to_adequate_coverage(
        [
            make_reading("A", make_timestamp(2), "3"),
            make_reading("A", make_timestamp(3), "0"),
        ]
    )
    forecasts = [
        make_forecast(make_timestamp(1, 6), 2, 10),
        make_forecast(make_timestamp(1, 18), 2, 50, 1.0),
        make_forecast(make_timestamp(2), 2, 100),
    ]
    forecasts += [
        make_forecast(make_timestamp(2, 6), 3, 0, -99.0),
        make_forecast(make_timestamp(2, 18), 3, 999),
        make_forecast(make_timestamp(3), 4, 90),
    ]
    readings.append(make_reading("A", make_timestamp(4), "1"))
    skill_df = run(
        "rain_forecast_skill", rain_readings=readings, rain_forecasts=forecasts
    )
    assert skill_df.collect() == [("A", 1, 2, 1, 1, 1, 0.125, 0.5, 2.0)]


def test_reschedules_visit_to_earliest_peak_rain_chance_as_of_previous_day(run):
    readings = pad_to_adequate_coverage(
        [
            make_reading("A", make_timestamp(2), "0"),
            make_reading("A", make_timestamp(3), "5"),
        ]
    )
    forecasts = [
        make_forecast(make_timestamp(1, 18), day_of_month, chance)
        for day_of_month, chance in [(2, 20), (3, 70), (4, 70)]
    ]
    forecasts.append(make_forecast(make_timestamp(2), 4, 100))
    samples = [sample(1, day(2), "A")] * 2 + [
        sample(1, day(9), "A"),
        sample(1, None, "A"),
    ]
    tables = {
        "rain_readings": readings,
        "rain_forecasts": forecasts,
        "water_samples": samples,
    }
    assert_same_rows(
        run("forecast_guided_visits", **tables),
        [
            (1, day(2), "A", day(3), 70, False, True),
            (1, day(9), "A", None, None, None, None),
        ],
    )


def test_classifies_discrepancies_against_latest_notebook_entry(run):
    sample_row = sample(
        1, day(1), od="72", ph_kit="7,1", amonia=1, nitrato=2, salinidade=20, tds=2
    )
    first_entry = {
        "site_id": 1,
        "data_coleta": day(1),
        "typed_at": make_timestamp(2),
        "nitrato": "9",
    }
    notebook_values = {
        "od": "7.2",
        "ph_kit": "7.1",
        "amonia": "4",
        "salinidade": "2",
        "tds": "20",
    }
    latest_entry = (
        first_entry
        | notebook_values
        | {"typed_at": make_timestamp(3), "nitrato": " 2.00"}
    )
    discrepancies_df = run(
        "notebook_discrepancies",
        water_samples=[sample_row] * 2,
        notebook_entries=[latest_entry, first_entry],
    )
    assert_same_rows(
        discrepancies_df.drop("site_id", "data_coleta"),
        [
            ("od", 72.0, 7.2, "decimal_shift", 2),
            ("ph_kit", None, 7.1, "missing", 2),
            ("amonia", 1.0, 4.0, "different", 2),
            ("salinidade", 20.0, 2.0, "transposed", 2),
            ("tds", 2.0, 20.0, "transposed", 2),
        ],
    )
