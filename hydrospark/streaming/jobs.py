"""Registry of streaming jobs, and a factory that connects them to a network's source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hydrospark.plans.network import Network
from hydrospark.streaming.alerts import HeavyRainAlerts, LimitAlerts
from hydrospark.streaming.base import StreamJob
from hydrospark.streaming.gauges import GaugeOutages, StationStatus
from hydrospark.streaming.rainfall import (
    DailyRainfall,
    DistinctReadings,
    SampleRainJoin,
)

JOBS: dict[str, type[StreamJob]] = {
    "daily_rainfall": DailyRainfall,
    "reading_dedup": DistinctReadings,
    "heavy_rain_alerts": HeavyRainAlerts,
    "gauge_silence": GaugeOutages,
    "station_status": StationStatus,
    "sample_rain_join": SampleRainJoin,
    "limit_alerts": LimitAlerts,
}


def create_job(
    name: str, network: Network, folder: str, files_per_batch: int | None = None
) -> tuple[StreamJob, list[DataFrame]]:
    """Return the named job and its input streams. Its tables and checkpoint go in ``folder``."""
    job_class = JOBS[name]
    static_dfs = [network.table(table) for table in job_class.STATIC_TABLES]
    streams = [
        network.stream(table, files_per_batch) for table in job_class.STREAMED_TABLES
    ]
    return job_class(network.spark, folder, *static_dfs), streams
