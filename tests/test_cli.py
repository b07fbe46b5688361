"""Test the command-line interface with synthetic input files."""

from __future__ import annotations

import uuid

from hydrospark.cli import main
from hydrospark.queries import get_all_queries, get_reference_sql
from hydrospark.schemas import OBSERVATIONS
from tests.compare import assert_matches_sql

HEADER = "nomeEstacao;datahora;valorMedida"


def run(*args, **options):
    main([*args, *(f"--{name}={value}" for name, value in options.items())])


def test_list_prints_all_query_names(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )


def test_query_and_stream_commands_write_complete_results(spark, awkward_dir, tmp_path):
    run("query", "rain_events", data=awkward_dir, output=tmp_path / "events")
    run(
        "stream",
        "daily_rainfall",
        data=awkward_dir,
        folder=tmp_path,
        output=tmp_path / "daily",
    )
    for output, name in (("events", "rain_events"), ("daily", "stream_daily_rainfall")):
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / output)),
            awkward_dir,
            get_reference_sql(name),
        )


def test_late_arriving_file_backfills_pipeline_gap(spark, tmp_path):
    samples_csv = tmp_path / "sheet.csv"
    gauges_dir = tmp_path / "gauges"
    delivery_dir = tmp_path / "delivery"
    samples_csv.write_text(f"data_coleta,{','.join(OBSERVATIONS)}\n2026-02-02,seco\n")
    lines_by_dir = {
        gauges_dir: "A;2026-01-30 08:00:00;2,5",
        delivery_dir: "A;2026-02-02 08:00:00;0",
    }
    for directory, line in lines_by_dir.items():
        directory.mkdir()
        (directory / "data_1.csv").write_text(f"{HEADER}\n{line}\n")

    warehouse_options = {
        "warehouse": tmp_path / "warehouse",
        "prefix": f"test_{uuid.uuid4().hex}",
    }
    source_options = {"sheets": samples_csv, "gauges": gauges_dir, "station": "A"}
    run(
        "pipeline",
        "--all-columns",
        output=tmp_path / "rows",
        **source_options,
        **warehouse_options,
    )
    assert spark.read.parquet(str(tmp_path / "rows")).first().gold_unmatched_rows == 1
    run(
        "bulletins",
        delivery=delivery_dir,
        output=tmp_path / "changes",
        **warehouse_options,
    )
    [change] = spark.read.parquet(str(tmp_path / "changes")).collect()
    assert (change.old_dias_desde_ultima_chuva, change.dias_desde_ultima_chuva) == (
        None,
        3,
    )

    run("versions", "--changes-of=1", output=tmp_path / "first", **warehouse_options)
    assert spark.read.parquet(str(tmp_path / "first")).select("change").collect() == [
        ("added",)
    ]
