"""Per-site Huber regression of turbidity on rainfall, robust to outliers.

The loss is piecewise quadratic. A Newton step reaches the minimum once the inlier set is correct
but can overshoot before then; a reweighted least-squares step always reduces the loss but converges
slowly. Each iteration tries several damping factors between the two and keeps the best step. The
same arithmetic runs on NumPy arrays for typical sites and on Spark columns for very large ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    min_by,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from hydrospark.distributed.execution import materialize, register_module_by_value
from hydrospark.distributed.joins import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    dispatch_by_group_size,
    materialize_small,
)
from hydrospark.schemas import DAILY_MM, SITE, TURBIDITY

register_module_by_value(__name__)

HUBER_DELTA = 0.5

# Scale the outliers' contribution to the Hessian: 1 is reweighted least squares, 0 would be Newton.
_DAMPING_FACTORS = [1.0, 0.3, 0.1, 1e-2, 1e-3, 1e-4, 1e-6, 1e-9]
_MIN_IMPROVEMENT = 1e-13

Values = TypeVar("Values", Column, np.ndarray)


def robust_turbidity_fit(
    fact: DataFrame, min_points: int = 10, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Fit a Huber regression of ``ln(1 + turbidity)`` on ``ln(1 + rain)`` for each site.

    Returns the coefficients and loss. A site with at most ``max_rows`` distinct points is fitted
    in a single task. Larger sites use a distributed fit with one aggregation per iteration.
    """
    points = materialize(
        fact.where((col(DAILY_MM) >= 0) & (col(TURBIDITY) >= 0))
        .groupBy(SITE, log1p(DAILY_MM).alias("x"), log1p(TURBIDITY).alias("y"))
        .agg(count("*").alias("n"))
    )

    def get_eligible_sites(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return (
            df.groupBy(SITE)
            .agg(
                F.sum("n").alias("points"),
                (F.min("x") < F.max("x")).alias("varies"),
                *extra_aggs,
            )
            .where((col("points") >= min_points) & col("varies"))
            .drop("varies")
        )

    def fit_small_groups(df: DataFrame) -> DataFrame:
        fit_udf = pandas_udf(
            _fit_huber_batch, "intercept double, slope double, loss double"
        )
        return (
            get_eligible_sites(
                df, sort_array(collect_list(struct("x", "y", "n"))).alias("cloud")
            )
            .withColumn("line", fit_udf("cloud.x", "cloud.y", "cloud.n"))
            .select(SITE, "points", "line.*")
        )

    def fit_large_groups(df: DataFrame) -> DataFrame:
        return _fit_huber_distributed(materialize(df), get_eligible_sites(df))

    return dispatch_by_group_size(
        points, [SITE], fit_small_groups, fit_large_groups, max_rows
    )


def _compute_huber_terms(
    x: Values, n: Values, residual: Values, weight: Values, inlier_mask: Values
) -> dict:
    """Compute each point's contribution to the Huber loss, negative gradient and Hessian.

    ``weight`` is 1 for inliers and ``delta / |residual|`` for outliers; ``inlier_mask`` is 1 or 0.
    """
    clipped_residual = weight * residual
    terms = {
        "loss": n * clipped_residual * (residual - clipped_residual / 2),
        "pull0": n * clipped_residual,
        "pull1": n * clipped_residual * x,
    }
    for name, hessian_weight in (
        ("inner", n * inlier_mask),
        ("outer", n * (weight - inlier_mask)),
    ):
        terms |= {
            f"{name}0": hessian_weight,
            f"{name}1": hessian_weight * x,
            f"{name}2": hessian_weight * x * x,
        }
    return terms


def _compute_newton_step(
    sums: Mapping[str, Values], damping: Values
) -> tuple[Values, Values, Values]:
    """Return the numerators of the intercept and slope updates, and the Hessian determinant."""
    h0, h1, h2 = (
        sums[f"inner{power}"] + damping * sums[f"outer{power}"] for power in range(3)
    )
    g0, g1 = sums["pull0"], sums["pull1"]
    return h2 * g0 - h1 * g1, h0 * g1 - h1 * g0, h0 * h2 - h1 * h1


def _fit_huber_batch(x: pd.Series, y: pd.Series, n: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(_fit_huber_local, x, y, n), columns=["intercept", "slope", "loss"]
    )


def _fit_huber_local(
    x: np.ndarray, y: np.ndarray, n: np.ndarray
) -> tuple[float, float, float]:
    best_fit = (0.0, 0.0, np.inf)
    intercepts = np.array([np.average(y, weights=n)])
    slopes = np.zeros(1)
    while True:
        residual = y - intercepts[:, None] - slopes[:, None] * x
        weight = HUBER_DELTA / np.maximum(np.abs(residual), HUBER_DELTA)
        terms = _compute_huber_terms(x, n, residual, weight, np.floor(weight))
        best_index = terms["loss"].sum(axis=1).argmin()
        sums = {name: term[best_index].sum() for name, term in terms.items()}
        if not sums["loss"] < best_fit[2] * (1 - _MIN_IMPROVEMENT):
            return best_fit
        best_fit = (intercepts[best_index], slopes[best_index], sums["loss"])
        intercept_numerator, slope_numerator, determinant = _compute_newton_step(
            sums, np.array(_DAMPING_FACTORS)
        )
        determinant = np.where(determinant > 0, determinant, np.inf)
        intercepts = best_fit[0] + intercept_numerator / determinant
        slopes = best_fit[1] + slope_numerator / determinant


def _fit_huber_distributed(points: DataFrame, sites: DataFrame) -> DataFrame:
    residual = col("y") - col("intercept") - col("slope") * col("x")
    weight = HUBER_DELTA / greatest(F.abs(residual), lit(HUBER_DELTA))
    terms = _compute_huber_terms(col("x"), col("n"), residual, weight, floor(weight))
    intercept_numerator, slope_numerator, determinant = _compute_newton_step(
        {name: col(name) for name in terms}, col("blend")
    )
    determinant = when(determinant > 0, determinant).otherwise(np.inf)
    is_improving = col("loss") < col("previous") * (1 - _MIN_IMPROVEMENT)

    initial_state = {"blend": 1.0, "intercept": 0.0, "slope": 0.0, "previous": np.inf}
    candidates = sites.withColumns(
        {name: lit(value) for name, value in initial_state.items()}
    )
    converged_fits = []
    while True:
        best_fits = materialize_small(
            points.join(broadcast_if_small(candidates), SITE)
            .groupBy(*candidates.columns)
            .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
            .groupBy(SITE)
            .agg(min_by(struct(*candidates.columns, *terms), "loss").alias("best"))
            .select("best.*")
        )
        converged_fits.append(
            best_fits.where(~is_improving).select(
                SITE, "points", "intercept", "slope", "loss"
            )
        )
        if best_fits.where(is_improving).isEmpty():
            return reduce(DataFrame.unionByName, converged_fits)
        updates = {
            "intercept": col("intercept") + intercept_numerator / determinant,
            "slope": col("slope") + slope_numerator / determinant,
            "previous": col("loss"),
        }
        candidates = (
            best_fits.where(is_improving)
            .withColumn("blend", explode(lit(_DAMPING_FACTORS)))
            .withColumns(updates)
            .select(*candidates.columns)
        )
