"""Streaming jobs, each run in a new scratch directory until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrospark.distributed.execution import create_scratch_dir
from hydrospark.plans.network import Network
from hydrospark.streaming.jobs import create_job


def stream_daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily rainfall table from streaming readings, including late arrivals."""
    return _run_stream_job("daily_rainfall", spark, data_dir)


def stream_reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streaming readings exactly once, deduplicating overlapping files and resent lines."""
    return _run_stream_job("reading_dedup", spark, data_dir)


def stream_heavy_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a gauge reports 20 mm or more within an hour, while still actionable."""
    return _run_stream_job("heavy_rain_alerts", spark, data_dir)


def stream_gauge_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when gauges stop reporting for more than a day, and when they resume."""
    return _run_stream_job("gauge_silence", spark, data_dir)


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each gauge's latest reading, that day's rainfall and days since rain."""
    return _run_stream_job("station_status", spark, data_dir)


def stream_sample_rain_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming samples to daily rainfall, regardless of arrival order."""
    return _run_stream_job("sample_rain_join", spark, data_dir)


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each incoming sample value outside its expected range."""
    return _run_stream_job("limit_alerts", spark, data_dir)


def _run_stream_job(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    job, streams = create_job(
        name, Network(spark, data_dir), create_scratch_dir(spark, name)
    )
    return job.catch_up(*streams)
