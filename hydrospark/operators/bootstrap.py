"""Bootstrap a confidence interval for the network-wide effect of rain by resampling sites."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    pandas_udf,
    percentile,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hydrospark.distributed.execution import materialize, register_module_by_value
from hydrospark.distributed.joins import MAX_GROUP_ROWS, broadcast_if_small
from hydrospark.operators.fields import aggregate_per_field
from hydrospark.schemas import DRY, MEASURES, RAINY, SITE, WEATHER

register_module_by_value(__name__)


def compute_site_effects(samples: DataFrame) -> DataFrame:
    """Compute the rainy-day minus dry-day mean per site and parameter, where both means exist."""

    def build_effect_agg(name: str) -> dict[str, Column]:
        wet_mean, dry_mean = (
            avg(when(col(WEATHER) == label, col(name))) for label in (RAINY, DRY)
        )
        return {"effect": wet_mean - dry_mean}

    return aggregate_per_field(
        samples, [SITE], MEASURES, build_effect_agg, "parameter"
    ).dropna(subset="effect")


def bootstrap_wet_dry_effect(
    samples: DataFrame,
    n_resamples: int = 2000,
    confidence_level: float = 0.95,
    seed: int = 0,
    sites_per_block: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the mean of `compute_site_effects` per parameter with a percentile bootstrap interval.

    Sites are hashed into blocks of bounded size. For each resample, a block computes its number of
    draws, samples that many values and returns their partial sum. This is the exact bootstrap
    rather than the Poisson approximation, whose intervals are too wide when there are few sites.
    The result depends on the seed but not on the partitioning.
    """
    effects = materialize(compute_site_effects(samples))
    # One row per measure, so this is safe to broadcast.
    totals = effects.groupBy("parameter").agg(
        count("*").alias("sites"), avg("effect").alias("mean_effect")
    )
    block_members = effects.join(
        broadcast(totals.where(col("sites") >= 2)), "parameter"
    ).withColumn("block", pmod(xxhash64(SITE), ceil(col("sites") / sites_per_block)))
    block_layout = (
        block_members.groupBy("parameter", "block")
        .count()
        .groupBy("parameter")
        .agg(sort_array(collect_list(struct("block", "count"))).alias("layout"))
    )

    @pandas_udf("array<double>")
    def compute_partial_sums(
        values: pd.Series, block_index: pd.Series, block_sizes: pd.Series
    ) -> pd.Series:
        blocks = zip(values, block_index, block_sizes)
        return pd.Series(
            [_resample_block(*block, n_resamples, seed) for block in blocks]
        )

    partial_sums = compute_partial_sums(
        "members.effect",
        array_position("layout.block", col("block")) - 1,
        "layout.count",
    )
    interval = percentile(
        col("sum") / col("sites"),
        [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
    )
    return (
        block_members.groupBy(*totals.columns, "block")
        .agg(sort_array(collect_list(struct(SITE, "effect"))).alias("members"))
        .join(broadcast_if_small(block_layout), "parameter")
        .select(*totals.columns, posexplode(partial_sums).alias("resample", "sum"))
        .groupBy(*totals.columns, "resample")
        .agg(F.sum("sum").alias("sum"))
        .groupBy(*totals.columns)
        .agg(interval[0].alias("ci_low"), interval[1].alias("ci_high"))
    )


def _resample_block(
    values: np.ndarray,
    block_index: int,
    block_sizes: np.ndarray,
    n_resamples: int,
    seed: int,
) -> np.ndarray:
    """Return one block's partial sum for each resample.

    Draws are allocated by repeatedly halving the block range with a binomial split. Each split is
    seeded by its range, so all blocks compute the same allocation without coordination.
    """
    start, stop = 0, len(block_sizes)
    draws = np.full(n_resamples, block_sizes.sum())
    while True:
        rng = np.random.default_rng([seed, start, stop])
        if stop - start == 1:
            return np.array(
                [values[rng.integers(len(values), size=n)].sum() for n in draws]
            )
        mid = (start + stop) // 2
        left_draws = rng.binomial(
            draws, block_sizes[start:mid].sum() / block_sizes[start:stop].sum()
        )
        if block_index < mid:
            stop, draws = mid, left_draws
        else:
            start, draws = mid, draws - left_draws
