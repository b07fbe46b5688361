"""Parameter response to rainfall: correlation, lagged correlation and significance tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    datediff,
    explode,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from hydrospark.distributed import ranks
from hydrospark.distributed.execution import materialize
from hydrospark.distributed.joins import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    dispatch_by_group_size,
    repartition_evenly,
)
from hydrospark.operators.fields import (
    explode_records,
    unpivot_parameters,
    aggregate_per_field,
)
from hydrospark.operators.sample_rain import (
    STATION_DATE,
    build_calendar_window,
    build_station_calendar,
)
from hydrospark.schemas import (
    DAILY_MM,
    DRY,
    MEASURES,
    RAINY,
    SAMPLE_DATE,
    SITE,
    WEATHER,
)

_LAG_SERIES_KEYS = ["parameter", "lag_days"]
_LAGGED_RAIN_KEYS = ["lag_days", DAILY_MM]


def compute_rain_correlation(
    fact: DataFrame, keys: Sequence[str] = (SITE,), min_pairs: int = 3
) -> DataFrame:
    """Compute each parameter's Pearson correlation and least-squares fit against daily rainfall."""

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    covariance = covar_pop("value", DAILY_MM)
    slope = when(has_variance(DAILY_MM), try_divide(covariance, var_pop(DAILY_MM)))
    correlation = try_divide(covariance, sqrt(var_pop("value") * var_pop(DAILY_MM)))
    return (
        unpivot_parameters(fact.filter(col(DAILY_MM).isNotNull()), [*keys, DAILY_MM])
        .groupBy(*keys, "parameter")
        .agg(
            count("*").alias("pairs"),
            when(has_variance(DAILY_MM) & has_variance("value"), correlation).alias(
                "correlation"
            ),
            slope.alias("slope"),
            (avg("value") - slope * avg(DAILY_MM)).alias("intercept"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def compute_lagged_correlation(
    samples: DataFrame, daily: DataFrame, max_lag: int = 5
) -> DataFrame:
    """Compute each parameter's Spearman correlation with rainfall 0 to ``max_lag`` days earlier.

    All sites are pooled, so every group spans the whole network. Rainfall totals are ranked from
    their value counts and joined to the samples. Those ranks are then summed per measured value,
    so ranking the measurements needs only one row per distinct value.
    """
    lagged_samples = _with_lagged_rain(samples, daily, max_lag)
    measurements = explode_records(
        {"parameter": lit(name), "value": col(name), "y": col(f"{name}_y")}
        for name in MEASURES
    )
    n = col("n")
    x = ranks.centred_rank()
    y = col("y")
    rank_sums = (
        lagged_samples.join(
            broadcast_if_small(_compute_rain_ranks(lagged_samples)), _LAGGED_RAIN_KEYS
        )
        .select("lag_days", measurements)
        .dropna(subset="value")
        .groupBy(*_LAG_SERIES_KEYS, "value")
        .agg(count("*").alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"))
    )
    correlation = try_divide(F.sum(x * y), sqrt(F.sum(n * x * x) * F.sum("yy")))
    correlations = (
        ranks.add_cumulative_counts(materialize(rank_sums), _LAG_SERIES_KEYS)
        .groupBy(*_LAG_SERIES_KEYS)
        .agg(F.sum(n).alias("pairs"), correlation.alias("rank_correlation"))
    )
    parameter_lag_grid = samples.sparkSession.tvf.explode(lit(list(MEASURES))).select(
        col("col").alias("parameter"),
        explode(sequence(lit(0), lit(max_lag))).alias("lag_days"),
    )
    return parameter_lag_grid.join(correlations, _LAG_SERIES_KEYS, "left").fillna(
        {"pairs": 0}
    )


def wet_dry_significance(
    samples: DataFrame,
    keys: Sequence[str] = (SITE,),
    critical_z: float = 1.96,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Run a Mann-Whitney U test for each parameter, comparing rainy and dry sampling days.

    U is computed from cumulative counts rather than pairwise comparisons. The z-score is corrected
    for ties but not for continuity, and is null if all values are equal.
    """
    series_keys = [*keys, "parameter"]
    labels = {"wet": RAINY, "dry": DRY}

    def count_by_weather(df: DataFrame) -> DataFrame:
        counts = (
            count_if(col(WEATHER) == label).alias(name)
            for name, label in labels.items()
        )
        return (
            unpivot_parameters(df, [*keys, WEATHER])
            .groupBy(*series_keys, "value")
            .agg(*counts)
        )

    def rank_small_groups(df: DataFrame) -> DataFrame:
        # Repartition before unpivoting so that small sites need only one shuffle.
        counts = count_by_weather(df.repartition(*keys))
        return ranks.add_cumulative_counts_single_window(
            counts, series_keys, list(labels)
        )

    def rank_large_groups(df: DataFrame) -> DataFrame:
        return ranks.add_cumulative_counts(
            count_by_weather(df), series_keys, list(labels)
        )

    labelled_samples = samples.filter(col(WEATHER).isin(DRY, RAINY))
    cumulative_counts = dispatch_by_group_size(
        labelled_samples, keys, rank_small_groups, rank_large_groups, max_rows
    )
    tie_count = (col("wet") + col("dry")).cast("double")
    stats = (
        cumulative_counts.groupBy(*series_keys)
        .agg(
            F.max("wet_total").alias("wet_values"),
            F.max("dry_total").alias("dry_values"),
            F.sum(col("wet") * (col("dry_below") + col("dry") / 2)).alias(
                "u_statistic"
            ),
            F.sum(tie_count**3 - tie_count).alias("ties"),
            count("*").alias("distinct_values"),
        )
        .filter((col("wet_values") > 0) & (col("dry_values") > 0))
    )
    n = (col("wet_values") + col("dry_values")).cast("double")
    pair_count = col("wet_values").cast("double") * col("dry_values")
    variance = pair_count / 12 * (n + 1 - col("ties") / (n * (n - 1)))
    z_score = when(
        col("distinct_values") > 1,
        try_divide(col("u_statistic") - pair_count / 2, sqrt(variance)),
    )
    return stats.select(
        *series_keys,
        "wet_values",
        "dry_values",
        "u_statistic",
        z_score.alias("z_score"),
        coalesce(F.abs(z_score) > critical_z, lit(False)).alias("significant"),
    )


def _with_lagged_rain(samples: DataFrame, daily: DataFrame, max_lag: int) -> DataFrame:
    """Return one row of measures per sample and lag with a non-null station rainfall total."""
    daily_record = struct(col(SAMPLE_DATE).alias("day"), DAILY_MM)
    non_null_totals = collect_list(when(col(DAILY_MM).isNotNull(), daily_record))
    recent_rain = (
        build_station_calendar(samples, daily)
        .withColumn("recent", non_null_totals.over(build_calendar_window(-max_lag, 0)))
        .filter("sampled")
        .select(*STATION_DATE, "recent")
    )
    return (
        materialize(
            repartition_evenly(
                samples.select(*STATION_DATE, *MEASURES).join(recent_rain, STATION_DATE)
            )
        )
        .select(SAMPLE_DATE, *MEASURES, inline("recent"))
        .withColumn("lag_days", datediff(SAMPLE_DATE, "day"))
    )


def _compute_rain_ranks(lagged_samples: DataFrame) -> DataFrame:
    """Compute the centred rank ``<measure>_y`` of each rainfall total, per lag and measure."""
    counts = aggregate_per_field(
        lagged_samples,
        _LAGGED_RAIN_KEYS,
        MEASURES,
        lambda name: {"n": count(name)},
        "parameter",
    )
    rank_aggs = (
        F.max(when(col("parameter") == name, ranks.centred_rank())).alias(f"{name}_y")
        for name in MEASURES
    )
    return (
        ranks.add_cumulative_counts(
            counts.withColumn("value", col(DAILY_MM)), _LAG_SERIES_KEYS
        )
        .groupBy(*_LAGGED_RAIN_KEYS)
        .agg(*rank_aggs)
    )
