"""Compute each site's baseline range by iteratively removing outliers until none remain."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, pandas_udf, when

from hydrospark.distributed.execution import materialize, register_module_by_value
from hydrospark.distributed.joins import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    dispatch_by_group_size,
    materialize_small,
)
from hydrospark.distributed.ranks import value_at_position
from hydrospark.operators.distributions import (
    compute_cumulative_value_counts,
    collect_sorted_values,
)
from hydrospark.operators.outliers import (
    FENCE_DECIMALS,
    IQR_MULTIPLIER,
    compute_fence_bounds,
)
from hydrospark.schemas import SITE

register_module_by_value(__name__)

_SERIES_KEYS = [SITE, "parameter"]
_RESULT_SCHEMA = {
    "baseline_min": "double",
    "baseline_max": "double",
    "kept": "bigint",
    "removed": "bigint",
    "rounds": "int",
}


def baseline_ranges(samples: DataFrame, max_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return the value range per site and parameter once iterative IQR trimming converges.

    Sites with at most ``max_rows`` samples run all iterations within a single task.
    """
    return dispatch_by_group_size(
        samples, [SITE], _trim_outliers_local, _trim_outliers_distributed, max_rows
    )


def _trim_outliers_local(samples: DataFrame) -> DataFrame:
    trim_udf = pandas_udf(
        _trim_outliers_batch,
        ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_SCHEMA.items()),
    )
    trimmed = collect_sorted_values(samples, [SITE]).withColumn(
        "range", trim_udf("values")
    )
    return trimmed.select(*_SERIES_KEYS, "range.*")


def _trim_outliers_distributed(samples: DataFrame) -> DataFrame:
    """Trim outliers for large sites without reshuffling their values after ranking.

    The retained values of a series always form a contiguous range of sorted positions. Each
    iteration computes the quartiles of that range and narrows it to the values within the fences.
    """
    ranked = materialize(compute_cumulative_value_counts(samples, [SITE]))
    value = col("value")
    within_range = value.between(col("baseline_min"), col("baseline_max"))

    def build_range_aggs(condition: Column) -> list[Column]:
        retained_count = F.sum(when(condition, col("n")).otherwise(0))
        return [
            F.min(when(condition, value)).alias("baseline_min"),
            F.max(when(condition, value)).alias("baseline_max"),
            retained_count.alias("kept"),
            (F.max("n_total") - retained_count).alias("removed"),
            F.min(when(condition, col("n_below"))).alias("first"),
        ]

    quartiles = (
        value_at_position(col("first") + (col("kept") - 1) * q) for q in (0.25, 0.75)
    )
    bounds = [
        bound.alias(name) for name, bound in compute_fence_bounds(*quartiles).items()
    ]
    within_fences = value.between(col("low_fence"), col("high_fence"))
    has_outliers = bool_or(~within_fences)

    pending = ranked.groupBy(*_SERIES_KEYS).agg(
        *build_range_aggs(lit(True)), lit(0).alias("rounds")
    )
    converged = []
    while not (pending := materialize_small(pending)).isEmpty():
        retained = ranked.join(broadcast_if_small(pending), _SERIES_KEYS).where(
            within_range
        )
        fences = broadcast_if_small(retained.groupBy(*_SERIES_KEYS).agg(*bounds))
        trimmed = materialize_small(
            retained.join(fences, _SERIES_KEYS)
            .groupBy(*_SERIES_KEYS)
            .agg(
                *build_range_aggs(within_fences),
                (F.max("rounds") + has_outliers.cast("int")).alias("rounds"),
                (has_outliers & bool_or(within_fences)).alias("again"),
            )
        )
        converged.append(
            trimmed.where(~col("again")).select(*_SERIES_KEYS, *_RESULT_SCHEMA)
        )
        pending = trimmed.where("again").drop("again")
    return reduce(
        DataFrame.unionByName,
        converged or [pending.select(*_SERIES_KEYS, *_RESULT_SCHEMA)],
    )


def _trim_outliers_batch(values: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(_trim_outliers, values), columns=list(_RESULT_SCHEMA))


def _trim_outliers(values: np.ndarray) -> tuple:
    retained, iterations = values, 0
    while len(retained):
        q1 = _quantile(retained, 0.25)
        q3 = _quantile(retained, 0.75)
        margin = IQR_MULTIPLIER * (q3 - q1)
        start = retained.searchsorted(_round_half_up(q1 - margin), "left")
        stop = retained.searchsorted(_round_half_up(q3 + margin), "right")
        if stop - start == len(retained):
            return (
                retained[0],
                retained[-1],
                len(retained),
                len(values) - len(retained),
                iterations,
            )
        retained = retained[start:stop]
        iterations = iterations + 1
    return None, None, 0, len(values), iterations


def _quantile(values: np.ndarray, q: float) -> float:
    position = (len(values) - 1) * q
    lower = values.item(math.floor(position))
    upper = values.item(math.ceil(position))
    return (
        lower if lower == upper else (1 - position % 1) * lower + position % 1 * upper
    )


def _round_half_up(fence: float) -> float:
    """Round the double's shortest decimal representation half away from zero, matching Spark."""
    if not abs(fence) < 2**52:
        return fence
    return float(
        Decimal(repr(fence)).quantize(Decimal(10) ** -FENCE_DECIMALS, ROUND_HALF_UP)
    )
