"""Sub-daily rainfall: rain events, peak hourly rain, and totals over arbitrary windows.

Readings can be heavily skewed towards one station, so they are never partitioned by station alone.
They are split into time buckets, and each station's buckets are processed independently.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    lag,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    zeroifnull,
)

from hydrospark.distributed.joins import broadcast_if_small
from hydrospark.functions.clock import (
    interval_literal,
    time_bucket_index,
    time_bucket_start,
)
from hydrospark.operators.cleaning import drop_null_timestamps
from hydrospark.operators.fields import explode_records
from hydrospark.operators.rainfall import with_day
from hydrospark.schemas import DEPTH, READING_TIME, STATION, STATION_DAY

HOUR = timedelta(hours=1)
EVENT_GAP = timedelta(hours=6)

_BUCKET_DURATION = timedelta(hours=6)
_SKETCH_ACCURACY = 5_000


def distinct_depths(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by station and timestamp, keeping the maximum non-null depth."""
    return (
        drop_null_timestamps(readings)
        .groupBy(STATION, READING_TIME)
        .agg(F.max(DEPTH).alias(DEPTH))
        .filter(col(DEPTH).isNotNull())
    )


def wet_readings(readings: DataFrame) -> DataFrame:
    """Return positive `distinct_depths`, dropping dry readings (most rows) before the shuffle."""
    return distinct_depths(readings.filter(col(DEPTH) > 0))


def rain_events(readings: DataFrame, gap: timedelta = EVENT_GAP) -> DataFrame:
    """Group wet readings into events at least ``gap`` apart, with their total and peak depth.

    Readings in a time bucket of length ``gap`` always belong to the same event, so each bucket is
    pre-aggregated to one row before the per-station window is applied.
    """
    buckets = (
        wet_readings(readings)
        .groupBy(STATION, time_bucket_index(READING_TIME, gap))
        .agg(
            F.min(READING_TIME).alias("first_at"),
            F.max(READING_TIME).alias("last_at"),
            count("*").alias("readings"),
            F.sum(DEPTH).alias("total_mm"),
            F.max(DEPTH).alias("peak_mm"),
        )
    )
    station_window = Window.partitionBy(STATION).orderBy("first_at")
    time_since_previous = col("first_at") - lag("last_at").over(station_window)
    event_start = when(
        time_since_previous.isNull() | (time_since_previous >= interval_literal(gap)),
        col("first_at"),
    )
    return (
        buckets.withColumn("opened_at", event_start)
        .withColumn("started_at", F.max("opened_at").over(station_window))
        .groupBy(STATION, "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.sum("total_mm").cast("double").alias("total_mm"),
            F.max("peak_mm").cast("double").alias("peak_mm"),
        )
    )


def peak_hourly_rain(readings: DataFrame) -> DataFrame:
    """Return each station-day's peak 60-minute total and its end time; ties go to the earliest.

    The last hour of each bucket is replicated into the next bucket. An hourly total is then the
    difference of two running sums, so the cost stays linear at any logging frequency.
    """
    reading_bucket = time_bucket_index(READING_TIME, _BUCKET_DURATION)
    last_bucket = time_bucket_index(
        col(READING_TIME) + interval_literal(HOUR), _BUCKET_DURATION
    )

    def running_sum(frame_end: str) -> Column:
        return expr(
            f"sum({DEPTH}) OVER (PARTITION BY {STATION}, slice ORDER BY {READING_TIME} "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        )

    hour_mm = running_sum("CURRENT ROW") - zeroifnull(
        running_sum("INTERVAL 1 HOUR PRECEDING")
    )
    hourly_totals = (
        wet_readings(readings)
        .withColumn("slice", explode(sequence(reading_bucket, last_bucket)))
        .withColumn("hour_mm", hour_mm)
        .filter(col("slice") == reading_bucket)
    )
    return (
        with_day(hourly_totals)
        .groupBy(*STATION_DAY)
        .agg(F.min(struct(-col("hour_mm"), READING_TIME, "hour_mm")).alias("peak"))
        .select(
            *STATION_DAY,
            col("peak.hour_mm").cast("double").alias("peak_hour_mm"),
            col("peak")[READING_TIME].alias("peak_ended_at"),
        )
    )


def compute_trailing_rain(
    readings: DataFrame, query_times: DataFrame, lookback: timedelta
) -> DataFrame:
    """Compute ``rain_mm`` and ``readings`` over ``lookback`` per distinct station and ``moment``.

    To avoid a range join, marker rows are unioned with the readings and take their bucket's running
    sum: a positive marker in every bucket that the lookback overlaps, and a negative one at its
    start. The cost is linear in the number of readings plus query times.
    """
    window_start = col("moment") - interval_literal(lookback)
    first_bucket = time_bucket_index(window_start, _BUCKET_DURATION)
    last_bucket = time_bucket_index("moment", _BUCKET_DURATION)
    queries = query_times.select(STATION, "moment").dropna().distinct()
    query_buckets = queries.withColumn(
        "slice", explode(sequence(first_bucket, last_bucket))
    )
    markers = query_buckets.withColumns(
        {READING_TIME: col("moment"), "sign": lit(1)}
    ).unionByName(
        queries.withColumns(
            {"slice": first_bucket, READING_TIME: window_start, "sign": lit(-1)}
        )
    )
    reading_bucket = time_bucket_index(READING_TIME, _BUCKET_DURATION)
    required_buckets = broadcast_if_small(
        query_buckets.select(STATION, "slice").distinct()
    )
    matched_readings = readings.withColumn("slice", reading_bucket).join(
        required_buckets, [STATION, "slice"], "semi"
    )
    # Including the bucket in the grouping keys reuses the join's partitioning.
    depths = matched_readings.groupBy(STATION, "slice", READING_TIME).agg(
        F.max(DEPTH).alias(DEPTH)
    )
    # The default range frame includes readings with the same timestamp as a marker.
    cumulative_window = Window.partitionBy(STATION, "slice").orderBy(READING_TIME)
    return (
        depths.unionByName(markers, allowMissingColumns=True)
        .withColumns(
            {
                "sum": F.sum(DEPTH).over(cumulative_window),
                "count": count(DEPTH).over(cumulative_window),
            }
        )
        .filter(col("sign").isNotNull())
        .groupBy(STATION, "moment")
        .agg(
            F.sum(col("sign") * col("count")).alias("readings"),
            F.sum(when(col("sign") > 0, col("sum")).otherwise(-col("sum"))).alias(
                DEPTH
            ),
        )
        .withColumn(DEPTH, when(col("readings") > 0, col(DEPTH)))
    )


def compute_sliding_window_totals(
    depths: DataFrame, length: timedelta, step: timedelta
) -> DataFrame:
    """Sum rainfall over sliding windows of ``length``, aligned to multiples of ``step``.

    Windows starting in the same time bucket of size ``length`` are aggregated together, so a
    reading is replicated to two buckets rather than to each of its windows. Repartitioning comes
    before aggregation because a reading is far narrower to shuffle than a row of partial sums.
    """
    if length % step:
        raise ValueError(
            f"a window of {length} is not a whole number of steps of {step}"
        )
    steps_per_window = length // step
    reading_bucket = floor(col("step") / steps_per_window)

    def build_window_aggs(start_offset: int) -> dict[str, Column]:
        depth = when(
            col("offset").between(start_offset, start_offset + steps_per_window - 1),
            col(DEPTH),
        )
        return {
            "first": lit(start_offset),
            DEPTH: F.sum(depth),
            "readings": count(depth),
        }

    window_start = time_bucket_start(
        col("slot") * steps_per_window + col("first"), step
    )
    return (
        depths.withColumn("step", time_bucket_index(READING_TIME, step))
        .withColumn("slot", explode(array(reading_bucket - 1, reading_bucket)))
        .withColumn("offset", col("step") - col("slot") * steps_per_window)
        .repartition(STATION, "slot")
        .groupBy(STATION, "slot")
        .agg(explode_records(map(build_window_aggs, range(steps_per_window))))
        .filter(col("readings") > 0)
        .withColumns(
            {
                "window_start": window_start,
                "window_end": window_start + interval_literal(length),
            }
        )
        .select(STATION, "window_start", "window_end", DEPTH, "readings")
    )


def estimate_hourly_rain_thresholds(readings: DataFrame) -> DataFrame:
    """Estimate each station's 50th, 90th and 99th percentile of rainfall per wet clock hour.

    The quantiles come from a mergeable sketch with a rank error of 0.02 %.
    """
    quantiles = {"p50_mm": 0.5, "p90_mm": 0.9, "p99_mm": 0.99}
    estimates = percentile_approx("hour_mm", list(quantiles.values()), _SKETCH_ACCURACY)
    return (
        wet_readings(readings)
        .groupBy(STATION, time_bucket_index(READING_TIME, HOUR))
        .agg(F.sum(DEPTH).cast("double").alias("hour_mm"))
        .groupBy(STATION)
        .agg(
            count("*").alias("wet_hours"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
