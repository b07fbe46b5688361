"""Gauge monitoring: outage detection and the latest status of each station."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, max_by, trunc, when

from hydrospark.distributed.execution import cached
from hydrospark.functions import rain
from hydrospark.functions.cells import DEPTH_SUM_TYPE, text
from hydrospark.functions.clock import (
    hours_between,
    interval_literal,
    time_bucket_index,
)
from hydrospark.operators import cleaning
from hydrospark.operators.rainfall import with_day
from hydrospark.schemas import (
    DAY,
    DAYS_SINCE_RAIN,
    DEPTH,
    LAST_RAIN_DATE,
    READING_TIME,
    STATION,
    STATION_DAY,
)
from hydrospark.sources.batch_table import PartitionLayout
from hydrospark.streaming.base import StreamJob, merge_latest, merge_aggregates

ONE_DAY = timedelta(hours=24)


class GaugeOutages(StreamJob):
    """Detect periods longer than ``outage_threshold`` in which no data arrived from a gauge.

    Arrivals are sessionized into spans of continuous activity, and outages are the gaps between
    spans, so the history holds about one row per outage. An outage stays open until the gauge
    reports again and is measured against the network's latest arrival, not the wall clock.
    """

    def __init__(
        self, spark: SparkSession, folder: str, outage_threshold: timedelta = ONE_DAY
    ):
        super().__init__(spark, folder)
        self.patience = outage_threshold
        span_schema = f"{STATION} string, first_at timestamp_ntz, last_at timestamp_ntz"
        self.spans = self.table("spans", span_schema, self._join_up)

    def prepare(self, raw_readings_df: DataFrame) -> DataFrame:
        # Rows with a null station count toward no gauge, but still advance the latest arrival time.
        return raw_readings_df.select(text(STATION).alias(STATION), "received_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregation is safe: an outage cannot fit in a time bucket as long as the threshold.
        time_buckets_df = batch_df.groupBy(
            STATION, time_bucket_index("received_at", self.patience)
        ).agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        self.spans.add(self._join_up(time_buckets_df), batch_id)

    def result(self) -> DataFrame:
        return self._silences(self.spans.read())

    def _join_up(self, spans_df: DataFrame) -> DataFrame:
        """Merge spans that overlap or are separated by no more than the outage threshold."""
        station_window = Window.partitionBy(STATION).orderBy("first_at", "last_at")
        previous_max_end = F.max("last_at").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_continuation = col("first_at") - previous_max_end <= interval_literal(
            self.patience
        )
        return (
            spans_df.withColumn(
                "opened_at", when(is_continuation, None).otherwise(col("first_at"))
            )
            .withColumn("first_at", F.max("opened_at").over(station_window))
            .groupBy(STATION, "first_at")
            .agg(F.max("last_at").alias("last_at"))
        )

    def _silences(self, spans_df: DataFrame) -> DataFrame:
        gap_end = coalesce("back_at", spans_df.agg(F.max("last_at")).scalar())
        next_span_start = lead("first_at").over(
            Window.partitionBy(STATION).orderBy("first_at")
        )
        return (
            spans_df.filter(col(STATION).isNotNull())
            .select(
                STATION,
                col("last_at").alias("silent_since"),
                next_span_start.alias("back_at"),
            )
            .filter(gap_end - col("silent_since") > interval_literal(self.patience))
            .withColumn("silent_hours", hours_between("silent_since", gap_end))
        )


class StationStatus(StreamJob):
    """Maintain one row per gauge: latest reading time, that day's rainfall and days since rain.

    A late correction can turn the last wet day dry, so the new status cannot be derived from the
    previous one. Instead it is rolled up from days to months to stations, and each batch recomputes
    only the affected station-months.
    """

    _SUMMARY = (
        f"{STATION} string, last_reading_at timestamp_ntz, latest_day_mm double, "
        f"{LAST_RAIN_DATE} date, {DAYS_SINCE_RAIN} int, readings bigint, late_readings bigint, "
        "batch_id bigint"
    )
    _STATION_MONTH = (STATION, "month")

    def __init__(
        self, spark: SparkSession, folder: str, late_after: timedelta = ONE_DAY
    ):
        super().__init__(spark, folder)
        self.late_after = late_after
        self.days = self.table(
            "days",
            f"{STATION} string, month date, {DAY} date, last_reading_at timestamp_ntz, "
            f"{DEPTH} {DEPTH_SUM_TYPE}, readings bigint, late_readings bigint",
            merge_aggregates(
                (*self._STATION_MONTH, DAY),
                last_reading_at=F.max,
                **dict.fromkeys((DEPTH, "readings", "late_readings"), F.sum),
            ),
            PartitionLayout(STATION, col("month")),
        )
        self.months = self.table(
            "months",
            f"{self._SUMMARY}, month date",
            merge_latest(self._STATION_MONTH),
            PartitionLayout(STATION, lit(None).cast("date")),
        )
        self.status = self.table("status", self._SUMMARY, merge_latest([STATION]))

    def prepare(self, raw_readings_df: DataFrame) -> DataFrame:
        is_late = col("received_at") - col(READING_TIME) > interval_literal(
            self.late_after
        )
        return with_day(
            cleaning.drop_null_timestamps(cleaning.parse_readings(raw_readings_df))
        ).select(
            *STATION_DAY,
            trunc(DAY, "month").alias("month"),
            col(READING_TIME).alias("last_reading_at"),
            DEPTH,
            lit(1).alias("readings"),
            is_late.cast("int").alias("late_readings"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.days.merge(batch_df)) as updates_df:
            self.days.add(updates_df, batch_id)
            daily_total = rain.round_total(DEPTH)
            daily_df = self.days.read(updates_df).join(
                updates_df, list(self._STATION_MONTH), "semi"
            )
            daily_df = daily_df.withColumns(
                {
                    "latest_day_mm": daily_total,
                    LAST_RAIN_DATE: when(rain.is_wet(daily_total), col(DAY)),
                }
            )
            self.months.add(
                self._roll_up(daily_df, self._STATION_MONTH, batch_id), batch_id
            )
            monthly_df = self.months.read(updates_df).join(updates_df, STATION, "semi")
            self.status.add(self._roll_up(monthly_df, [STATION], batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.status.read().drop("batch_id")

    @staticmethod
    def _roll_up(
        periods_df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> DataFrame:
        last_reading = F.max("last_reading_at")
        last_rain = F.max(LAST_RAIN_DATE)
        return periods_df.groupBy(*keys).agg(
            last_reading.alias("last_reading_at"),
            max_by("latest_day_mm", "last_reading_at").alias("latest_day_mm"),
            last_rain.alias(LAST_RAIN_DATE),
            rain.days_since_rain(last_reading.cast("date"), last_rain).alias(
                DAYS_SINCE_RAIN
            ),
            F.sum("readings").alias("readings"),
            F.sum("late_readings").alias("late_readings"),
            lit(batch_id).alias("batch_id"),
        )
