"""Streaming jobs that incrementally maintain rainfall tables from gauge readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when

from hydrospark.distributed.execution import cached
from hydrospark.functions.cells import DEPTH_SUM_TYPE
from hydrospark.operators import cleaning, rainfall
from hydrospark.operators.sample_rain import join_rain_context
from hydrospark.schemas import (
    COVERAGE,
    DAILY_MM,
    DAY,
    DEPTH,
    GAUGE_FILE_COLUMNS,
    READING_COUNT,
    READING_TIME,
    SAMPLE_DATE,
    SITE,
    SOURCE_TABLES,
    STATION,
    STATION_DAY,
    TURBIDITY,
    WET,
)
from hydrospark.sources.batch_table import PartitionLayout
from hydrospark.streaming.base import StreamJob, insert_new_keys, merge_aggregates


class DailyRainfall(StreamJob):
    """Aggregate daily rainfall per station, storing exact sums so totals are rounded only once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = self.table(
            "days",
            f"{STATION} string, {DAY} date, {DEPTH} {DEPTH_SUM_TYPE}, {READING_COUNT} bigint",
            merge_aggregates(STATION_DAY, **{DEPTH: F.sum, READING_COUNT: F.sum}),
        )

    def prepare(self, raw_readings: DataFrame) -> DataFrame:
        readings = cleaning.drop_null_timestamps(cleaning.parse_readings(raw_readings))
        return readings.select(STATION, READING_TIME, DEPTH)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.days.add(rainfall.compute_daily_sums(batch), batch_id)

    def result(self) -> DataFrame:
        return rainfall.finalize_daily_sums(self.days.read())


class SampleRainJoin(StreamJob):
    """Join each sample to its daily rainfall, regardless of arrival order.

    A stream-stream join would buffer every reading and could not update rows already emitted.
    Instead, both streams feed one query that stores the samples and the daily sums. The join runs
    at read time, so late-arriving readings are reflected without rewriting any samples.
    """

    STREAMED_TABLES = ("water_samples", "rain_readings")

    _SAMPLE = (SITE, STATION, SAMPLE_DATE, TURBIDITY)
    _RAIN = (DAILY_MM, WET, READING_COUNT, COVERAGE)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rain = DailyRainfall(spark, folder)
        self.samples = self.table(
            "samples",
            f"{SITE} bigint, {STATION} string, {SAMPLE_DATE} date, {TURBIDITY} double",
        )

    def prepare(self, raw_samples: DataFrame, raw_readings: DataFrame) -> DataFrame:
        samples = cleaning.parse_samples(raw_samples).select(*self._SAMPLE)
        return samples.unionByName(
            self.rain.prepare(raw_readings), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Aggregate readings by day in one pass, so only the daily sums and samples are cached.
        # Each sample gets its own group; casting turbidity to string preserves signed zeros.
        sample_id = when(col(READING_TIME).isNull(), monotonically_increasing_id())
        keyed = batch.withColumns(
            {"line": sample_id, TURBIDITY: col(TURBIDITY).cast("string")}
        )
        with cached(
            rainfall.compute_daily_sums(keyed, (*self._SAMPLE, "line")).drop("line")
        ) as sums:
            daily_sums = rainfall.filter_dated_rows(sums).select(
                *STATION_DAY, DEPTH, READING_COUNT
            )
            self.rain.days.add(daily_sums, batch_id)
            samples = sums.filter(col(DAY).isNull()).select(*self._SAMPLE)
            self.samples.add(cleaning.cast_measures(samples, [TURBIDITY]), batch_id)

    def result(self) -> DataFrame:
        daily_rainfall = rainfall.flag_rain(self.rain.result())
        return join_rain_context(self.samples.read(), daily_rainfall, cols=self._RAIN)


class DistinctReadings(StreamJob):
    """Deduplicate readings by station, timestamp and depth, however late a duplicate arrives."""

    _KEY = (STATION, READING_TIME, DEPTH)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = self.table(
            "readings",
            f"{STATION} string, {READING_TIME} timestamp_ntz, {DEPTH} double",
            layout=PartitionLayout(STATION, col(READING_TIME).cast("date")),
        )
        self.unusable = self.table(
            "quarantine", f"{SOURCE_TABLES['rain_readings']}, reason string"
        )

    def prepare(self, raw_readings: DataFrame) -> DataFrame:
        is_unusable = col("reason").isin("no_station", "bad_time")
        raw_record = struct(*GAUGE_FILE_COLUMNS, "source_file", "received_at", "reason")
        return cleaning.validate_readings(raw_readings).select(
            *self._KEY, when(is_unusable, raw_record).alias("unusable")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.unusable.add(
                batch.dropna(subset="unusable").select("unusable.*"), batch_id
            )
            usable = batch.filter(col("unusable").isNull())
            insert_new_keys(
                self.readings, usable.select(*self._KEY).distinct(), self._KEY, batch_id
            )

    def result(self) -> DataFrame:
        return self.readings.read()

    def quarantine(self) -> DataFrame:
        """Return raw records lacking a station or a valid timestamp, with the rejection reason."""
        return self.unusable.read()
