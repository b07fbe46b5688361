"""Tests that streaming jobs match batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from hydrospark.plans.network import Network
from hydrospark.queries import get_reference_sql
from hydrospark.sources.batch_table import ROWS_PER_PAGE
from hydrospark.streaming.jobs import JOBS, create_job
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.events import recorded
from tests.faults import stop_within_batch
from tests.made_up import (
    generate_edge_case_tables,
    make_reading,
    write_network,
    write_table,
)

# The table that each job writes last, when the others are already up to date.
LAST_WRITTEN_TABLES = {
    "daily_rainfall": "days",
    "reading_dedup": "readings",
    "heavy_rain_alerts": "alerts",
    "gauge_silence": "spans",
    "station_status": "status",
    "sample_rain_join": "samples",
    "limit_alerts": "alerts",
}

SIDE_OUTPUT_TABLES = {
    "reading_dedup": (
        "quarantine",
        "FROM gauge_lines WHERE nomeestacao IS NULL OR reading_time IS NULL",
    ),
    "heavy_rain_alerts": (
        "stale",
        "FROM readings WHERE mm > 0 AND received_at > reading_time + INTERVAL 2 HOUR",
    ),
}


class StreamingJobHarness:
    """Writes source files to a network dataset and restarts a job from its checkpoint."""

    def __init__(self, spark, folder, job_name, **static_tables):
        self.source = folder / "source"
        self.network = Network(spark, write_network(self.source, **static_tables))
        self.job_name = job_name
        self.job_folder = str(folder / "job")
        self.files = 0

    def deliver(self, **tables):
        self.files += 1
        for name, rows in tables.items():
            write_table(
                self.source / f"{name}.parquet" / f"part-{self.files}.parquet",
                name,
                rows,
            )

    def catch_up(self, files_per_batch=None):
        self.job, streams = create_job(
            self.job_name, self.network, self.job_folder, files_per_batch
        )
        return self.job.catch_up(*streams)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_out_of_order_data_failure_and_restarts(spark, tmp_path, name):
    tables = generate_edge_case_tables()
    streamed_tables = {table: tables.pop(table) for table in JOBS[name].STREAMED_TABLES}
    harness = StreamingJobHarness(spark, tmp_path, name, **tables)

    def deliver_chunk(index):
        harness.deliver(
            **{table: rows[index::3] for table, rows in streamed_tables.items()}
        )

    deliver_chunk(0)
    harness.catch_up()
    deliver_chunk(1)
    injected_failure = stop_within_batch(LAST_WRITTEN_TABLES[name])
    with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
        harness.catch_up()
    deliver_chunk(2)
    assert_matches_sql(
        harness.catch_up(), harness.network.folder, get_reference_sql(f"stream_{name}")
    )

    if name in SIDE_OUTPUT_TABLES:
        side_table, from_clause = SIDE_OUTPUT_TABLES[name]
        [(expected,)] = fetch_sql_rows(
            harness.network.folder, f"SELECT count(*) {from_clause}"
        )
        assert getattr(harness.job, side_table)().count() == expected


@pytest.mark.parametrize("name", [name for name in JOBS if name != "limit_alerts"])
def test_single_reading_has_bounded_io_in_large_month_partition(spark, tmp_path, name):
    def make_daily_reading(station, day):
        time = datetime(2025, 1, day, 12)
        return make_reading(f"gauge {station}", time, "25,0", received_at=time)

    readings = [
        make_daily_reading(station, day)
        for station in range(2000)
        for day in range(1, 31)
    ]
    harness = StreamingJobHarness(spark, tmp_path, name, rain_readings=readings)
    with recorded(spark, tmp_path) as backlog_metrics:
        harness.catch_up()
    # In addition to one scan of the source, station_status reads back the rows it just wrote.
    rereads_output = name == "station_status"
    assert (
        len(readings)
        <= backlog_metrics.rows_scanned
        < (1.1 + rereads_output) * len(readings)
    )

    harness.deliver(rain_readings=[make_daily_reading(7, 15) | {"valormedida": "30,0"}])
    with recorded(spark, tmp_path) as incremental_metrics:
        harness.catch_up()
    assert incremental_metrics.rows_scanned <= 4 * ROWS_PER_PAGE + 10
    assert 1 <= incremental_metrics.rows_written <= 10


def test_open_gap_is_closed_by_new_reading_and_filled_by_late_reading(spark, tmp_path):
    def make_batch(station, day):
        return [make_reading(station, None, None, received_at=datetime(2025, 1, day))]

    harness = StreamingJobHarness(spark, tmp_path, "gauge_silence")
    harness.deliver(rain_readings=make_batch("A", 1) + make_batch("B", 3))
    assert harness.catch_up().collect() == [("A", datetime(2025, 1, 1), None, 48.0)]
    harness.deliver(rain_readings=make_batch("A", 3))
    assert harness.catch_up().collect() == [
        ("A", datetime(2025, 1, 1), datetime(2025, 1, 3), 48.0)
    ]
    harness.deliver(rain_readings=make_batch("A", 2))
    assert harness.catch_up().collect() == []


def test_window_spanning_month_boundary_sums_readings_across_batches(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "heavy_rain_alerts")
    for time in (datetime(2025, 1, 31, 23, 30), datetime(2025, 2, 1, 0, 29, 59)):
        harness.deliver(
            rain_readings=[make_reading("A", time, "10,0", received_at=time)]
        )
    assert harness.catch_up(files_per_batch=1).collect() == [
        ("A", datetime(2025, 1, 31, 23, 30), datetime(2025, 2, 1, 0, 30), 20.0, 2)
    ]


def test_backlog_is_ingested_without_extra_cache_or_sampling_stage(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "reading_dedup", **generate_edge_case_tables()
    )
    with recorded(spark, tmp_path) as metrics:
        harness.catch_up()
    # One stage for the quarantine, two for deduplication, and one for the write.
    assert metrics.stages == 4


def test_deduplicates_edge_case_readings_across_batches_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hydrospark.sources.batch_table.FAN_IN", 2)
    time = datetime(2025, 1, 31, 12)
    # The malformed values are synthetic.
    invalid_rows = [
        make_reading(None, time, "1"),
        make_reading("", time, "1"),
        make_reading("A", "noon", "1"),
    ]
    harness = StreamingJobHarness(spark, tmp_path, "reading_dedup")
    for depths in (["0,2", "0.20", None, "x"], ["", "0,2", "0,0"], ["-0", "0,4", None]):
        harness.deliver(
            rain_readings=2
            * (invalid_rows + [make_reading("A", time, mm) for mm in depths])
        )
        deduplicated_df = harness.catch_up()
    expected = [("A", time, mm) for mm in (None, 0.0, 0.2, 0.4)]
    assert_same_rows(deduplicated_df, expected)
    harness.deliver(rain_readings=[])
    assert_same_rows(harness.catch_up(), expected)
    assert harness.job.quarantine().count() == 6 * len(invalid_rows)


def test_alerts_deduplicate_readings_within_and_across_batches(spark, tmp_path):
    def make_timestamp(minute):
        return datetime(2025, 1, 1, 12, minute)

    def make_row(minute, depth, station="A"):
        return make_reading(
            station, make_timestamp(minute), depth, received_at=make_timestamp(minute)
        )

    stale_row = make_reading("A", make_timestamp(20), "50")
    # The malformed values are synthetic.
    ignored_rows = [
        make_row(0, "50", None),
        make_row(0, "50", ""),
        make_row(10, "x"),
        stale_row | {"received_at": None},
    ]
    harness = StreamingJobHarness(spark, tmp_path, "heavy_rain_alerts")
    for rows, expected_mm in [
        (
            [make_row(0, "9"), make_row(0, "12"), make_row(0, "12"), make_row(50, "8")],
            20.0,
        ),
        ([make_row(50, "9"), make_row(50, "10")], 22.0),
        ([make_row(0, "1"), make_row(50, "11")], 23.0),
        ([], 23.0),
    ]:
        harness.deliver(rain_readings=[*rows, *ignored_rows, stale_row, stale_row])
        assert harness.catch_up().collect() == [
            ("A", make_timestamp(0), datetime(2025, 1, 1, 13), expected_mm, 2)
        ]
    assert harness.job.stale().count() == 8


def test_deduplicates_readings_before_shuffle(spark, tmp_path):
    time = datetime(2025, 1, 1, 12)
    duplicates = 5000 * [make_reading("A", time, "25,0", received_at=time)]
    harness = StreamingJobHarness(
        spark, tmp_path, "heavy_rain_alerts", rain_readings=duplicates
    )
    with recorded(spark, tmp_path) as metrics:
        alerts_df = harness.catch_up()
    assert metrics.rows_shuffled < 10
    assert alerts_df.select("rain_mm", "readings").collect() == 6 * [(25.0, 1)]
