"""Exact ranks and quantiles within groups of any size.

Both ``percentile`` and a window ordered by value process an entire group in one task. This module
first aggregates values into counts, collapsing duplicates before any shuffle, then assigns them to
narrow buckets. Each bucket is sorted independently, and the group-level window sees only one row
per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    rint,
    signum,
    when,
)

_BUCKETS_PER_OCTAVE = 1024
_EXPONENT_OFFSET = 1075


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` per group."""
    return (
        df.filter(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(count("*").alias("n"))
    )


def add_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], weight_cols: Sequence[str] = ("n",)
) -> DataFrame:
    """Add cumulative and total counts within each group, ordered by value.

    ``counts`` has one row per group and non-null ``value``. For every weight column ``w`` the
    result adds ``w_below``, its sum over the group's smaller values, and ``w_total``.
    """
    bucketed = counts.withColumn("_band", _log_bucket(col("value")))
    bucket_totals = bucketed.groupBy(*keys, "_band").agg(
        *(F.sum(w).alias(w) for w in weight_cols)
    )
    # One null-valued offset row per bucket seeds its running sum with the total of lower buckets.
    bucket_offsets = _add_cumulative_sums(
        bucket_totals, keys, "_band", weight_cols
    ).select(
        *keys,
        "_band",
        *(col(f"{w}_below").alias(w) for w in weight_cols),
        *(f"{w}_total" for w in weight_cols),
    )
    running_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(asc_nulls_first("value"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        f"{w}_below": F.sum(w).over(running_window) - col(w) for w in weight_cols
    }
    totals = {
        f"{w}_total": F.max(f"{w}_total").over(running_window) for w in weight_cols
    }
    return (
        bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(prefix_sums | totals)
        .filter(col("value").isNotNull())
        .drop("_band")
    )


def add_cumulative_counts_single_window(
    counts: DataFrame, keys: Sequence[str], weight_cols: Sequence[str] = ("n",)
) -> DataFrame:
    """Compute `add_cumulative_counts` with a single window, for groups known to be small."""
    return _add_cumulative_sums(counts, keys, "value", weight_cols)


def value_at_position(position: Column) -> Column:
    """Aggregate `add_cumulative_counts` output to the value at a zero-based sorted position.

    A fractional position is interpolated linearly between its two neighbours.
    """
    lower = F.max(when(col("n_below") <= floor(position), col("value")))
    upper = F.max(when(col("n_below") <= ceil(position), col("value")))
    return interpolate(lower, upper, F.max(position % 1))


def interpolate(lower: Column, upper: Column, fraction: Column) -> Column:
    """Interpolate linearly between two values. The result is exact if they are equal."""
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def centred_rank() -> Column:
    """Return rank minus the group's mean rank in `add_cumulative_counts` output, averaging ties."""
    return col("n_below") + (col("n") - col("n_total")) / 2


def _add_cumulative_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = {
        f"{w}_below": F.sum(w).over(running_window) - col(w) for w in weight_cols
    }
    return df.withColumns(
        prefix_sums | {f"{w}_total": F.sum(w).over(full_window) for w in weight_cols}
    )


def _log_bucket(value: Column) -> Column:
    """Return a non-decreasing log-scale bucket ID. Buckets are about 0.07% wide in any unit."""
    magnitude = rint((log2(F.abs(value)) + _EXPONENT_OFFSET) * _BUCKETS_PER_OCTAVE)
    return coalesce(signum(value) * magnitude, lit(0.0))
