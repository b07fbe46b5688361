"""Skew-resistant joins that avoid sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hydrospark.distributed.execution import cached, materialize

MAX_BROADCAST_ROWS = 100_000
MAX_GROUP_ROWS = 50_000
MEMBERS_PER_SLICE = 32
PREFILTER_BUCKETS = 2**20


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition rows evenly before an expensive per-row operation."""
    return df.hint("repartition")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so neither side is broadcast, for tables that grow with the network.

    Spark estimates size from compressed files and could otherwise broadcast millions of rows.
    """
    return df.hint("merge")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame to an aggregate that was just grouped by the join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. The aggregate is already partitioned by its keys and would not be
    shuffled again, so it is rebalanced first. This shuffles one row per key.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


def fan_out_join(
    members: DataFrame,
    series: DataFrame,
    key: str,
    member_id_col: str,
    members_per_slice: int = MEMBERS_PER_SLICE,
) -> DataFrame:
    """Join each member to the full series for its key, e.g. each site to its gauge's daily rows.

    Small inputs can produce a very large output, so AQE does not detect the skew. Each key's
    members are therefore salted into a number of slices proportional to their count, and the
    key's series is replicated to each slice.
    """
    slice_counts = members.groupBy(key).agg(
        ceil(count("*") / members_per_slice).alias("_slices")
    )
    salted = join_aggregate(members, slice_counts, [key], "inner").select(
        *members.columns, pmod(xxhash64(member_id_col), "_slices").alias("_slice")
    )
    # Repartition the series first so that a single task does not replicate all of a hot key.
    replicated = repartition_evenly(
        join_aggregate(series, slice_counts, [key], "inner")
    ).select(
        *series.columns, explode(sequence(lit(0), col("_slices") - 1)).alias("_slice")
    )
    # A broadcast join would skip the shuffle on the salt and expand the hot key in place.
    return salted.hint("merge").join(replicated, [key, "_slice"]).drop("_slice")


def materialize_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a DataFrame expected to have few, narrow rows, truncating its lineage.

    Results of up to ``max_rows`` rows are collected to the driver. Larger results are checkpointed
    to the shared directory.
    """
    if df.isLocal():
        return df
    with cached(df):
        head = df.limit(max_rows + 1).toArrow()
        if head.num_rows > max_rows:
            return materialize(df.select("*"))
    return df.sparkSession.createDataFrame(head, df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Apply `materialize_small` and add a broadcast hint if the result is a local DataFrame."""
    materialized = materialize_small(df, max_rows)
    return broadcast(materialized) if materialized.isLocal() else materialized


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter rows with a null-safe ``semi`` or ``anti`` join."""
    renamed = keys_df.select(*(col(key).alias(f"_listed_{key}") for key in keys))
    return df.join(
        renamed, [col(key).eqNullSafe(col(f"_listed_{key}")) for key in keys], how
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches without shuffling it.

    Only the hash buckets of ``keys_df`` are broadcast, at most `PREFILTER_BUCKETS` values.
    Collisions cause false positives, so the possible matches still need an exact join.
    """
    bucket = pmod(xxhash64(*keys), PREFILTER_BUCKETS)
    buckets = broadcast(keys_df.select(bucket.alias("_listed_bucket")).distinct())
    join_condition = bucket == col("_listed_bucket")
    return df.join(buckets, join_condition, "semi"), df.join(
        buckets, join_condition, "anti"
    )


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, using null-safe equality.

    ``df`` should be `cached` so that Spark knows its actual size. If it is small, Spark can then
    broadcast it to filter the existing rows without shuffling them.
    """
    return filter_by_keys(
        df, filter_by_keys(existing_df, df, keys, "semi"), keys, "anti"
    )


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small_group_fn: Callable[[DataFrame], DataFrame],
    large_group_fn: Callable[[DataFrame], DataFrame],
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Route each group to a transform based on its size, and union the results.

    Group sizes are computed first, reading only the key columns. Groups with at most ``max_rows``
    rows go to ``small_group_fn``, which may process each in a single task. Any larger groups go
    to ``large_group_fn``.
    """
    group_sizes = df.groupBy(*keys).count()
    hot_keys = materialize_small(
        group_sizes.filter(col("count") > max_rows).select(*keys)
    )
    if hot_keys.isEmpty():
        return small_group_fn(df)
    hot_keys = broadcast_if_small(hot_keys)
    return small_group_fn(filter_by_keys(df, hot_keys, keys, "anti")).unionByName(
        large_group_fn(filter_by_keys(df, hot_keys, keys, "semi"))
    )
