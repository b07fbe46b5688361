"""Helpers for applying the same operation to multiple columns of a wide table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    inline,
    lit,
    map_from_entries,
    stack,
    struct,
    when,
)

from hydrospark.schemas import MEASURES


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator expression that emits one row per record; records must share a schema."""
    structs = (
        struct(*(col.alias(name) for name, col in record.items())) for record in records
    )
    return inline(array(*structs))


def unpivot_parameters(
    df: DataFrame, id_cols: Sequence[str], cols: Sequence[str] = MEASURES
) -> DataFrame:
    """Unpivot the given columns into ``parameter`` and ``value`` rows, dropping null values."""
    stack_args = [arg for name in cols for arg in (lit(name), F.col(name))]
    stacked = stack(lit(len(cols)), *stack_args).alias("parameter", "value")
    return df.select(*id_cols, stacked).filter(F.col("value").isNotNull())


def aggregate_per_field(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    agg_fn: Callable[[str], Mapping[str, Column]],
    label_col: str = "field",
) -> DataFrame:
    """Return one row per group and column, with the aggregates from ``agg_fn(column_name)``.

    The table is aggregated in wide format and only the result is unpivoted, so each input row is
    hashed once rather than once per column.
    """
    records = ({label_col: lit(name), **agg_fn(name)} for name in cols)
    return df.groupBy(*keys).agg(explode_records(records))


def collect_parameter_map(
    df: DataFrame, keys: Sequence[str], output_col: str, *cols: str
) -> DataFrame:
    """Aggregate one row per group and ``parameter`` into one row per group, with a map of structs.

    This lets samples be joined once in wide format instead of once per measure.
    """
    entries = collect_list(struct("parameter", struct(*cols)))
    return df.groupBy(*keys).agg(map_from_entries(entries).alias(output_col))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))
