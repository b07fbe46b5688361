"""Alerts on heavy rain and on samples outside their expected ranges."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from hydrospark.distributed.execution import cached
from hydrospark.functions.cells import DEPTH_TYPE
from hydrospark.functions.clock import (
    interval_literal,
    time_bucket_index,
    time_bucket_start,
)
from hydrospark.operators import cleaning, intensity
from hydrospark.operators.limits import find_breaches
from hydrospark.schemas import (
    DEPTH,
    READING_TIME,
    SAMPLE_DATE,
    SITE,
    STATION,
    VISIT_KEYS,
)
from hydrospark.sources.batch_table import PartitionLayout
from hydrospark.streaming.base import StreamJob, insert_new_keys, merge_aggregates


class HeavyRainAlerts(StreamJob):
    """Emit one heavy rain alert per station and one-hour window, sliding every ten minutes.

    Readings delayed by more than ``stale_after`` are too late to act on and go to a side table.
    Duplicate readings are deduplicated by keeping the maximum value. A window's total can
    therefore only increase, so alerts are never retracted and are merged by taking the maximum.
    """

    WINDOW = timedelta(hours=1)
    STEP = timedelta(minutes=10)

    _READING = f"{STATION} string, {READING_TIME} timestamp_ntz, {DEPTH} {DEPTH_TYPE}"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold_mm: float = 20,
        stale_after: timedelta = timedelta(hours=2),
    ):
        super().__init__(spark, folder)
        self.heavy_mm = Decimal(str(threshold_mm))
        self.stale_after = stale_after
        daily_layout = PartitionLayout(STATION, col(READING_TIME).cast("date"))
        self.readings = self.table(
            "readings", self._READING, intensity.distinct_depths, daily_layout
        )
        self.too_late = self.table(
            "stale", f"{self._READING}, received_at timestamp_ntz"
        )
        self.alerts = self.table(
            "alerts",
            f"{STATION} string, window_start timestamp_ntz, window_end timestamp_ntz, "
            f"{DEPTH} double, readings bigint",
            merge_aggregates(
                (STATION, "window_start", "window_end"),
                **{DEPTH: F.max, "readings": F.max},
            ),
        )

    def prepare(self, raw_readings_df: DataFrame) -> DataFrame:
        wet_readings_df = cleaning.drop_null_timestamps(
            cleaning.parse_readings(raw_readings_df)
        ).filter(col(DEPTH) > 0)
        return wet_readings_df.select(STATION, READING_TIME, DEPTH, "received_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_stale = col("received_at") - col(READING_TIME) > interval_literal(
            self.stale_after
        )
        on_time_df = batch_df.filter(~is_stale)
        with cached(batch_df), cached(
            intensity.distinct_depths(on_time_df)
        ) as deduplicated_df:
            self.too_late.add(batch_df.filter(is_stale), batch_id)
            self.readings.add(deduplicated_df, batch_id)
            depths_df = self._stored_around(on_time_df, deduplicated_df, batch_id)
            alerts_df = (
                intensity.compute_sliding_window_totals(
                    depths_df, self.WINDOW, self.STEP
                )
                .filter(col(DEPTH) >= self.heavy_mm)
                .withColumn(DEPTH, col(DEPTH).cast("double"))
            )
            self.alerts.add(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def stale(self) -> DataFrame:
        """Return the positive rainfall readings that arrived too late for alerting."""
        return self.too_late.read()

    def _stored_around(
        self, on_time_df: DataFrame, deduplicated_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return readings in the hourly buckets that can share a window with ``on_time_df``.

        ``deduplicated_df`` already holds this batch's readings, so only earlier batches are read.
        """
        if batch_id == 0:
            return deduplicated_df
        hour = time_bucket_index(READING_TIME, self.WINDOW)
        station_hours_df = on_time_df.select(
            STATION, explode(sequence(hour - 1, hour + 1)).alias("hour")
        )
        lookup_keys_df = station_hours_df.withColumn(
            READING_TIME, time_bucket_start("hour", self.WINDOW)
        )
        existing_df = self.readings.read(lookup_keys_df, before=batch_id).withColumn(
            "hour", hour
        )
        matched_df = existing_df.join(
            station_hours_df.distinct(), [STATION, "hour"], "semi"
        ).drop("hour")
        return intensity.distinct_depths(matched_df.unionByName(deduplicated_df))


class LimitAlerts(StreamJob):
    """Emit one alert per visit, parameter and out-of-range value, including the site's river."""

    STREAMED_TABLES = ("water_samples",)
    STATIC_TABLES = ("parameter_limits", "sampling_sites")

    _KEY = (*VISIT_KEYS, "parameter", "value")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits_df: DataFrame,
        sites_df: DataFrame,
    ):
        super().__init__(spark, folder)
        self.limits = limits_df
        self.rivers = sites_df.select(SITE, "river")
        self.alerts = self.table(
            "alerts",
            f"{SITE} bigint, {SAMPLE_DATE} date, parameter string, value double, side string, "
            "limit_value double, river string",
            layout=PartitionLayout(SITE, col(SAMPLE_DATE)),
        )

    def prepare(self, raw_samples_df: DataFrame) -> DataFrame:
        return find_breaches(cleaning.parse_samples(raw_samples_df), self.limits)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = batch_df.distinct().join(self.rivers, SITE, "left")
        insert_new_keys(self.alerts, alerts_df, self._KEY, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
