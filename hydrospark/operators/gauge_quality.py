"""Data quality checks for gauges: gaps, coverage, duplicates and network size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    regexp_replace,
    size,
    trim,
    trunc,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hydrospark.distributed.joins import join_aggregate
from hydrospark.functions.rain import to_decimal_total
from hydrospark.operators.cleaning import drop_null_timestamps
from hydrospark.operators.rainfall import filter_dated_rows, with_day
from hydrospark.schemas import (
    ADEQUATE,
    COVERAGE,
    DAILY_MM,
    DAY,
    DEPTH,
    LOW,
    READING_TIME,
    STATION,
)

# 2^14 registers give a standard error of 0.8 %.
_HLL_LG_CONFIG_K = 14


def find_series_gaps(daily: DataFrame, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Find runs of days with no readings between two observed days."""
    previous_day = lag(DAY).over(Window.partitionBy(*keys).orderBy(DAY))
    return (
        filter_dated_rows(daily)
        .withColumn("previous", previous_day)
        .select(
            *keys,
            date_add("previous", 1).alias("gap_start"),
            date_sub(DAY, 1).alias("gap_end"),
            (datediff(DAY, "previous") - 1).alias("gap_days"),
        )
        .filter(col("gap_days") > 0)
    )


def summarize_coverage(daily: DataFrame, keys: Sequence[str] = (STATION,)) -> DataFrame:
    """Count each gauge's adequate, low-coverage and absent days from its first to last reading."""
    total_days = datediff(F.max(DAY), F.min(DAY)) + 1
    adequate_days = count_if(col(COVERAGE) == ADEQUATE)
    return (
        filter_dated_rows(daily)
        .groupBy(*keys)
        .agg(
            F.min(DAY).alias("first_date"),
            F.max(DAY).alias("last_date"),
            adequate_days.alias("adequate_days"),
            count_if(col(COVERAGE) == LOW).alias("low_days"),
            (total_days - count("*")).alias("absent_days"),
            (adequate_days / total_days).alias("adequate_share"),
        )
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Report duplicate readings, their source file counts and whether their values conflict.

    Rows are pre-aggregated by file and value to reduce skew from hot timestamps before any shuffle.
    Distinct files and values are then collected only for the few duplicated keys.
    """
    keys = [STATION, READING_TIME]
    return (
        drop_null_timestamps(readings)
        .groupBy(*keys, "source_file", DEPTH)
        .count()
        .withColumn("copies", F.sum("count").over(Window.partitionBy(*keys)))
        .filter(col("copies") > 1)
        .groupBy(*keys, "copies")
        .agg(
            size(collect_set("source_file")).cast("long").alias("files"),
            size(collect_set(DEPTH)).cast("long").alias("distinct_values"),
            F.min(DEPTH).cast("double").alias("min_mm"),
            F.max(DEPTH).cast("double").alias("max_mm"),
        )
    )


def find_suspect_days(
    daily: DataFrame,
    gauges: DataFrame,
    spike_mm: float = 50.0,
    spike_ratio: float = 10.0,
    heavy_rain_mm: float = 10.0,
    min_peers: int = 2,
) -> DataFrame:
    """Find daily totals that are outliers among a municipality's gauges with adequate coverage.

    A ``spike`` is at least ``spike_mm`` and at least ``spike_ratio`` times the peer mean. A gauge
    is flagged ``blocked`` if it recorded no rain while every peer had at least ``heavy_rain_mm``.
    Peer statistics subtract the gauge from the daily aggregate, avoiding a pairwise self-join.
    """
    group_keys = ["municipality", DAY]
    total_mm = to_decimal_total(DAILY_MM)
    is_heavy_rain = col(DAILY_MM) >= heavy_rain_mm
    reliable_days = (
        filter_dated_rows(daily)
        .filter((col(COVERAGE) == ADEQUATE) & col(DAILY_MM).isNotNull())
        .join(gauges.select(STATION, "municipality").dropna(), STATION)
    )
    area_stats = reliable_days.groupBy(*group_keys).agg(
        (count("*") - 1).alias("peers"),
        F.sum(total_mm).alias("area_mm"),
        count_if(is_heavy_rain).alias("soaked"),
    )
    peer_count = col("peers")
    peer_total_mm = (col("area_mm") - total_mm).cast("double")
    meets_spike_ratio = (total_mm * peer_count).cast(
        "double"
    ) >= spike_ratio * peer_total_mm
    finding = when((total_mm >= spike_mm) & meets_spike_ratio, "spike").when(
        (total_mm <= 0) & (col("soaked") == peer_count), "blocked"
    )
    return (
        join_aggregate(
            reliable_days,
            area_stats.filter(peer_count >= min_peers),
            group_keys,
            "inner",
        )
        .withColumns(
            {"peer_mean_mm": try_divide(peer_total_mm, peer_count), "finding": finding}
        )
        .dropna(subset="finding")
        .select(
            STATION, DAY, DAILY_MM, "municipality", "peers", "peer_mean_mm", "finding"
        )
    )


def find_unregistered_stations(
    raw_readings: DataFrame, sheets: DataFrame, gauges: DataFrame
) -> DataFrame:
    """Find station names missing from the gauge registry and count the affected rows.

    Other operators match names exactly, so a case mismatch splits a gauge's series or leaves a
    sample without rainfall data. ``registered_name`` is the registry name that differs only in
    case, accents or whitespace, or null if there is no unique match.
    """
    station_refs = raw_readings.select(STATION, lit(True).alias("is_reading")).union(
        sheets.select(STATION, lit(False))
    )
    normalized_name = collate(
        trim(regexp_replace(STATION, r"\s+", " ")), "UNICODE_CI_AI"
    )
    name_lookup = gauges.groupBy(normalized_name.alias("spelling")).agg(
        when(count("*") == 1, F.min(STATION)).alias("registered_name")
    )
    return (
        station_refs.filter(col(STATION) != "")
        .groupBy(STATION)
        .agg(
            count_if("is_reading").alias("readings"),
            count_if(~col("is_reading")).alias("samples"),
        )
        .withColumn("spelling", normalized_name)
        .join(name_lookup, "spelling", "left")
        .join(gauges.select(STATION, lit(True).alias("listed")), STATION, "left")
        .filter(col("listed").isNull())
        .select(STATION, "readings", "samples", "registered_name")
    )


def estimate_network_size(readings: DataFrame) -> DataFrame:
    """Estimate distinct stations, station-days and readings per month and overall (null month).

    Each task emits one HyperLogLog sketch per month; the overall row merges the monthly sketches.
    """
    keys_by_metric = {
        "stations": [STATION],
        "station_days": [STATION, DAY],
        "distinct_readings": [STATION, READING_TIME],
    }
    monthly = (
        with_day(drop_null_timestamps(readings))
        .groupBy(trunc(DAY, "month").alias("month_start"))
        .agg(
            count("*").alias("delivered_rows"),
            *(
                hll_sketch_agg(xxhash64(*keys), _HLL_LG_CONFIG_K).alias(name)
                for name, keys in keys_by_metric.items()
            ),
        )
    )
    overall = monthly.agg(
        zeroifnull(F.sum("delivered_rows")).alias("delivered_rows"),
        *(hll_union_agg(name).alias(name) for name in keys_by_metric),
    )
    return monthly.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: hll_sketch_estimate(name) for name in keys_by_metric}
    )
