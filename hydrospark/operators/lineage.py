"""Row-level lineage from the fact table to its source uploads and gauge files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from hydrospark.distributed.joins import join_aggregate
from hydrospark.operators.cleaning import parse_sheet_column, drop_null_timestamps
from hydrospark.operators.sample_rain import STATION_DATE
from hydrospark.schemas import (
    DEPTH,
    READING_TIME,
    SAMPLE_DATE,
    SHEET_COLUMNS,
    SITE,
    STATION,
)


def trace_sample_lineage(
    sheets: DataFrame, readings: DataFrame, loads: DataFrame, load_log: DataFrame
) -> DataFrame:
    """Return one row per sheet row and gauge file contributing to that day's rainfall.

    Sheet rows with no matching file appear once. ``first_load_id`` is the earliest upload that
    contained the row with exactly its current values. Uploads and readings are both pre-aggregated
    to one row per key before they are joined to the sheet rows.
    """
    # Use a struct as the join key for null-safe equality.
    row_key = struct(*SHEET_COLUMNS).alias("line")
    load_times = load_log.select("load_id", "loaded_at").toDF(
        "first_load_id", "first_loaded_at"
    )
    first_loads = (
        loads.groupBy(*SHEET_COLUMNS)
        .agg(F.min("load_id").alias("first_load_id"))
        .join(load_times, "first_load_id", "left")
        .select(row_key, "first_load_id", "first_loaded_at")
    )
    file_totals = (
        drop_null_timestamps(readings)
        .groupBy(
            STATION, col(READING_TIME).cast("date").alias(SAMPLE_DATE), "source_file"
        )
        .agg(
            count("*").alias("readings"),
            F.sum(DEPTH).cast("double").alias("file_mm"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    samples = sheets.select(
        row_key, SITE, STATION, parse_sheet_column(SAMPLE_DATE).alias(SAMPLE_DATE)
    )
    samples_with_loads = join_aggregate(samples, first_loads, ["line"]).drop("line")
    lineage = samples_with_loads.join(file_totals, STATION_DATE, "left").fillna(
        {"readings": 0}
    )
    return lineage.select(
        *samples_with_loads.columns, *file_totals.drop(*STATION_DATE).columns
    )
