"""Parameter quantiles: exact within sites, approximate across the network."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    percentile_approx,
    size,
    sort_array,
    when,
)

from hydrospark.distributed import ranks
from hydrospark.distributed.joins import MAX_GROUP_ROWS, dispatch_by_group_size
from hydrospark.operators.fields import unpivot_parameters, aggregate_per_field
from hydrospark.schemas import DRY, MEASURES, RAINY, WEATHER

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def collect_sorted_values(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str] = MEASURES
) -> DataFrame:
    """Collect sorted non-null ``values`` per small group and ``parameter``; drop empty arrays."""

    def collect_values(name: str) -> dict[str, Column]:
        return {"values": collect_list(name)}

    return (
        aggregate_per_field(df, keys, cols, collect_values, "parameter")
        .filter(size("values") > 0)
        .withColumn("values", sort_array("values"))
    )


def compute_cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str] = MEASURES
) -> DataFrame:
    """Apply `add_cumulative_counts` per group and ``parameter``, for groups of any size."""
    group_keys = [*keys, "parameter"]
    return ranks.add_cumulative_counts(
        ranks.value_counts(unpivot_parameters(df, keys, cols), group_keys), group_keys
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    max_rows: int = MAX_GROUP_ROWS,
    **quantiles: float,
) -> DataFrame:
    """Return one row per group and ``parameter`` with data, and one column per named quantile.

    Quantile ``q`` lies at zero-based position ``q * (n - 1)`` in the sorted values and is linearly
    interpolated between the two adjacent values.
    """

    def interpolate_quantile(q: float) -> Column:
        position = (size("values") - 1) * q
        lower, upper = (
            get("values", round_fn(position).cast("int")) for round_fn in (floor, ceil)
        )
        return ranks.interpolate(lower, upper, position % 1)

    def aggregate_small_groups(groups: DataFrame) -> DataFrame:
        quantile_cols = (
            interpolate_quantile(q).alias(name) for name, q in quantiles.items()
        )
        return collect_sorted_values(groups, keys, cols).select(
            *keys, "parameter", *quantile_cols
        )

    def aggregate_large_groups(groups: DataFrame) -> DataFrame:
        last_index = col("n_total") - 1
        quantile_cols = (
            ranks.value_at_position(last_index * q).alias(name)
            for name, q in quantiles.items()
        )
        return (
            compute_cumulative_value_counts(groups, keys, cols)
            .groupBy(*keys, "parameter")
            .agg(*quantile_cols)
        )

    return dispatch_by_group_size(
        df, keys, aggregate_small_groups, aggregate_large_groups, max_rows
    )


def estimate_parameter_quantiles(
    samples: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate each parameter's quantiles for dry weather, rainy weather and ``all`` samples.

    Each task emits one mergeable sketch per group, with a rank error of ``1 / accuracy``.
    """
    weather_label = when(col(WEATHER).isin(DRY, RAINY), col(WEATHER))
    with_weather = samples.withColumn(
        "weather", explode(array(weather_label, lit("all")))
    )

    def build_aggregates(name: str) -> dict[str, Column]:
        estimates = percentile_approx(name, list(_QUANTILES.values()), accuracy)
        return {"measured": count(name), "estimates": estimates}

    return (
        aggregate_per_field(
            with_weather.dropna(subset="weather"),
            ["weather"],
            MEASURES,
            build_aggregates,
            "parameter",
        )
        .filter(col("measured") > 0)
        .select(
            "parameter",
            "weather",
            "measured",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )
