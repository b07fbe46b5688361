"""Correct the sample sheets using reports and field notes instead of manual edits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from hydrospark.distributed.joins import join_aggregate
from hydrospark.functions.cells import is_non_empty
from hydrospark.functions.clock import EPOCH, timestamp_ntz_literal
from hydrospark.operators.fields import explode_records, count_true
from hydrospark.schemas import DISSOLVED_SOLIDS, LABELS, SALINITY, STATION, VISIT_KEYS


def flag_matching_rows(
    df: DataFrame, lookup: DataFrame, flag_col: str, keys: Sequence[str] = VISIT_KEYS
) -> DataFrame:
    """Flag rows whose ``keys`` appear in ``lookup``, ignoring duplicate matches."""
    flagged_keys = lookup.select(*keys).distinct().withColumn(flag_col, lit(True))
    return join_aggregate(df, flagged_keys, keys).select(
        *df.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def swap_values(
    samples: DataFrame,
    reports: DataFrame,
    col_a: str = SALINITY,
    col_b: str = DISSOLVED_SOLIDS,
    keys: Sequence[str] = VISIT_KEYS,
) -> DataFrame:
    """Swap two columns, including nulls, for reported visits and flag those rows as ``swapped``."""
    is_swapped = col("swapped")
    return flag_matching_rows(
        samples.drop("swapped"), reports, "swapped", keys
    ).withColumns(
        {
            col_a: when(is_swapped, col(col_b)).otherwise(col(col_a)),
            col_b: when(is_swapped, col(col_a)).otherwise(col(col_b)),
        }
    )


def backfill_labels(
    samples: DataFrame,
    notes: DataFrame,
    cols: Sequence[str] = LABELS,
    keys: Sequence[str] = VISIT_KEYS,
) -> DataFrame:
    """Fill null labels from the visit's notes and flag the changed rows as ``backfilled``.

    Each label uses the latest non-empty value in the notes. Notes with a null timestamp rank as
    oldest, and ties go to the lexicographically smallest value. Existing labels are preserved.
    """
    age = timestamp_ntz_literal(EPOCH) - col("noted_at")

    def get_latest_label(name: str) -> Column:
        sort_key = struct(col("noted_at").isNull(), age, name)
        return F.min(when(is_non_empty(name), sort_key))[name].alias(name)

    latest_notes = notes.groupBy(*keys).agg(
        struct(*map(get_latest_label, cols)).alias("noted")
    )
    note = col("noted")
    filled_count = count_true(
        col(name).isNull() & note[name].isNotNull() for name in cols
    )
    output_cols = (
        coalesce(name, note[name]).alias(name) if name in cols else name
        for name in samples.drop("backfilled").columns
    )
    return join_aggregate(samples, latest_notes, keys).select(
        *output_cols, (filled_count > 0).alias("backfilled")
    )


def apply_corrections(
    samples: DataFrame, reports: DataFrame, notes: DataFrame
) -> DataFrame:
    """Swap reported values and backfill labels, returning only the original columns."""
    return backfill_labels(swap_values(samples, reports), notes).select(
        *samples.columns
    )


def get_corrected_cells(
    samples: DataFrame, reports: DataFrame, notes: DataFrame
) -> DataFrame:
    """Return one row per sample and field changed by `apply_corrections`, with old and new values.

    Each row carries its original values in a struct, so no row ID or join between the two versions
    is needed.
    """
    fields = (SALINITY, DISSOLVED_SOLIDS, *LABELS)
    null_double = lit(None).cast("double")
    null_string = lit(None).cast("string")
    comparisons = explode_records(
        {
            "field": lit(name),
            "old_number": null_double if name in LABELS else col("old")[name],
            "new_number": null_double if name in LABELS else col(name),
            "new_label": col(name) if name in LABELS else null_string,
            "same": col(name).eqNullSafe(col("old")[name]),
        }
        for name in fields
    )
    return (
        apply_corrections(samples.withColumn("old", struct(*fields)), reports, notes)
        .select(*VISIT_KEYS, STATION, comparisons)
        .filter(~col("same"))
        .drop("same")
    )
