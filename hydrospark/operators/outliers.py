"""Per-site outlier detection. Outliers are flagged with context, never deleted.

Detection uses Tukey's fences, based on the interquartile range (IQR). With few samples, a single
extreme value inflates the standard deviation enough to go undetected by a z-score rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, least, lit, size, when

from hydrospark.distributed.joins import MAX_GROUP_ROWS, join_aggregate
from hydrospark.operators.corrections import flag_matching_rows
from hydrospark.operators.distributions import compute_exact_quantiles
from hydrospark.operators.fields import collect_parameter_map, unpivot_parameters
from hydrospark.schemas import (
    DAILY_MM,
    DAYS_SINCE_RAIN,
    DISSOLVED_SOLIDS,
    MEASURES,
    SALINITY,
    SAMPLE_DATE,
    SITE,
    VISIT_KEYS,
    WEATHER,
)

IQR_MULTIPLIER = 1.5
# Round fences and distances so that floating-point error does not affect comparisons.
FENCE_DECIMALS = 6


def compute_fence_bounds(
    q1: Column, q3: Column, k: float = IQR_MULTIPLIER
) -> dict[str, Column]:
    """Return Tukey's fences, ``k`` interquartile ranges below ``q1`` and above ``q3``."""
    margin = k * (q3 - q1)
    return {
        "low_fence": F.round(q1 - margin, FENCE_DECIMALS),
        "high_fence": F.round(q3 + margin, FENCE_DECIMALS),
    }


def with_fences(
    samples: DataFrame,
    cols: Sequence[str] = MEASURES,
    keys: Sequence[str] = (SITE,),
    k: float = IQR_MULTIPLIER,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``fences``, a map from each measure to its site-level `compute_fence_bounds`."""
    bounds = compute_fence_bounds(col("lower"), col("upper"), k)
    quartiles = compute_exact_quantiles(
        samples, keys, cols, max_rows, lower=0.25, upper=0.75
    )
    fences = collect_parameter_map(
        quartiles.withColumns(bounds), keys, "fences", *bounds
    )
    return join_aggregate(samples, fences, keys)


def find_outliers(
    fact: DataFrame,
    cols: Sequence[str] = MEASURES,
    keys: Sequence[str] = (SITE,),
    k: float = IQR_MULTIPLIER,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return values strictly outside their site's fences, with that day's weather and rainfall."""
    context_cols = (WEATHER, DAILY_MM, DAYS_SINCE_RAIN)
    fact_with_fences = with_fences(fact, cols, keys, k, max_rows)
    return (
        unpivot_parameters(
            fact_with_fences, [*keys, SAMPLE_DATE, *context_cols, "fences"], cols
        )
        .withColumn("own", col("fences")[col("parameter")])
        .select(*keys, SAMPLE_DATE, "parameter", "value", "own.*", *context_cols)
        .filter(~col("value").between(col("low_fence"), col("high_fence")))
    )


def count_outliers(cols: Sequence[str] = MEASURES) -> Column:
    """Count the outliers in each row. Requires the ``fences`` column added by `with_fences`."""

    def is_outlier(measurement: Column) -> Column:
        bounds = col("fences")[measurement["parameter"]]
        return ~measurement["value"].between(bounds["low_fence"], bounds["high_fence"])

    measurements = arrays_zip(
        lit(list(cols)).alias("parameter"), array(*cols).alias("value")
    )
    return size(F.filter(measurements, is_outlier))


def find_suspected_transpositions(
    samples: DataFrame,
    reports: DataFrame,
    col_a: str = SALINITY,
    col_b: str = DISSOLVED_SOLIDS,
) -> DataFrame:
    """Find likely column swaps: each non-null value is closer to the other column's site median."""
    medians = (
        compute_exact_quantiles(samples, [SITE], (col_a, col_b), median=0.5)
        .groupBy(SITE)
        .agg(
            *(
                F.max(when(col("parameter") == name, col("median"))).alias(
                    f"median_{name}"
                )
                for name in (col_a, col_b)
            )
        )
        .dropna()
    )

    def is_closer_to_other_median(value_col: str, other_col: str) -> Column:
        own_distance, other_distance = (
            F.round(F.abs(col(value_col) - col(f"median_{name}")), FENCE_DECIMALS)
            for name in (value_col, other_col)
        )
        return other_distance < own_distance

    # ``least`` skips nulls, so if one value is missing, only the other is checked.
    candidates = join_aggregate(
        samples.select(*VISIT_KEYS, col_a, col_b), medians, [SITE], "inner"
    ).filter(
        least(
            is_closer_to_other_median(col_a, col_b),
            is_closer_to_other_median(col_b, col_a),
        )
    )
    return flag_matching_rows(candidates, reports, "reported")
