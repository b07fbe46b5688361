"""Estimate monthly parameter trends with the Mann-Kendall S statistic and the Theil-Sen slope."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    struct,
)

from hydrospark.distributed.execution import register_module_by_value
from hydrospark.distributed.joins import MAX_GROUP_ROWS
from hydrospark.functions.clock import month_index
from hydrospark.operators.distributions import compute_exact_quantiles
from hydrospark.schemas import MEASURES, SAMPLE_DATE, SITE

register_module_by_value(__name__)

# Up to this many months, all pairwise slopes fit in a small array. For longer series they are
# counted without being materialized.
_SHORT_SERIES_THRESHOLD = 256


def parameter_trends(
    samples: DataFrame, min_months: int = 4, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute the trend for each site and parameter from its monthly medians.

    Spark aggregates the samples to medians first, so a series has at most one point per month.
    Pairs of months are never expanded into rows.
    """
    dated_samples = samples.withColumn("month", month_index(SAMPLE_DATE)).dropna(
        subset="month"
    )
    medians = compute_exact_quantiles(
        dated_samples, [SITE, "month"], MEASURES, max_rows, median=0.5
    )
    point = struct("month", F.round("median", 6).alias("median"))
    trend_udf = pandas_udf(
        _compute_trend_batch, "kendall_s bigint, slope_per_month double"
    )
    return (
        medians.groupBy(SITE, "parameter")
        .agg(
            count("*").alias("months"), sort_array(collect_list(point)).alias("series")
        )
        .where(col("months") >= min_months)
        .withColumn("trend", trend_udf("series.month", "series.median"))
        .select(SITE, "parameter", "months", "trend.*")
    )


def _compute_trend_batch(months: pd.Series, medians: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(_compute_trend, months, medians), columns=["kendall_s", "slope_per_month"]
    )


def _compute_trend(months: np.ndarray, values: np.ndarray) -> tuple[int, float]:
    if len(values) <= _SHORT_SERIES_THRESHOLD:
        month_diffs = months - months[:, None]
        pair_mask = month_diffs > 0
        value_diffs = (values - values[:, None])[pair_mask]
        slopes = np.sort(value_diffs / month_diffs[pair_mask])
        middle = len(slopes) // 2
        return int(np.sign(value_diffs).sum()), (slopes[middle] + slopes[~middle]) / 2
    pair_count = len(values) * (len(values) - 1) // 2
    middle = [
        _find_nth_slope(months - months[0], values, n)
        for n in {(pair_count - 1) // 2, pair_count // 2}
    ]
    return _count_inversions(-values) - _count_inversions(values), float(
        np.mean(middle)
    )


def _find_nth_slope(months: np.ndarray, values: np.ndarray, n: int) -> float:
    """Find the ``n``-th smallest pairwise slope (zero-based) by bisection.

    Detrending by a candidate slope turns every pair with a smaller slope into an inversion.
    """
    high = np.ptp(values) + 1
    low = -high
    while high - low > 1e-14 * max(1.0, abs(low)):
        slope = (low + high) / 2
        low, high = (
            (slope, high)
            if _count_inversions(values - slope * months) <= n
            else (low, slope)
        )
    return low


def _count_inversions(values: np.ndarray) -> int:
    """Count the pairs in which the later value is smaller than the earlier one."""
    if len(values) <= _SHORT_SERIES_THRESHOLD:
        return int(np.triu(values[:, None] > values).sum())
    left, right = np.array_split(values, 2)
    return (
        _count_inversions(left)
        + _count_inversions(right)
        + int(np.sort(right).searchsorted(left).sum())
    )
