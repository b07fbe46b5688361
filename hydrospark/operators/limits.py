"""Range checks for parameters. Bounds are inclusive, and a null bound means unbounded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, count_if, desc, when

from hydrospark.operators.fields import unpivot_parameters
from hydrospark.schemas import MEASURES, SAMPLE_DATE, SITE, VISIT_KEYS


def summarize_range_compliance(
    samples: DataFrame, limits: DataFrame, keys: Sequence[str] = (SITE,)
) -> DataFrame:
    """Return min, max and below/within/above/missing counts per site and measure with limits."""
    measurements = samples.unpivot(list(keys), list(MEASURES), "parameter", "value")
    side = col("side")
    return (
        _join_limits(measurements, limits)
        .groupBy(*keys, "parameter")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count_if(side == "below").alias("below_range"),
            (count("value") - count(side)).alias("within_range"),
            count_if(side == "above").alias("above_range"),
            (count("*") - count("value")).alias("missing"),
        )
    )


def find_breaches(samples: DataFrame, limits: DataFrame) -> DataFrame:
    """Return out-of-range values with their ``side`` and breached limit. Supports streaming."""
    breached_limit = when(col("side") == "below", col("lo")).otherwise(col("hi"))
    return (
        _join_limits(unpivot_parameters(samples, VISIT_KEYS), limits)
        .filter(col("side").isNotNull())
        .select(
            *VISIT_KEYS,
            "parameter",
            "value",
            "side",
            breached_limit.alias("limit_value"),
        )
    )


def find_breach_episodes(
    samples: DataFrame, limits: DataFrame, keys: Sequence[str] = (SITE,)
) -> DataFrame:
    """Group consecutive sampling dates in breach into episodes, each with its recovery date.

    Dates without a value neither end nor extend an episode. All dates in an episode share the same
    next in-range date, which serves as the grouping key.
    """
    series_keys = [*keys, "parameter"]
    measurements = unpivot_parameters(
        samples.filter(col(SAMPLE_DATE).isNotNull()), [*keys, SAMPLE_DATE]
    )
    lookahead_window = Window.partitionBy(*series_keys).orderBy(desc(SAMPLE_DATE))
    next_in_range_date = F.min(when(~col("in_breach"), col(SAMPLE_DATE))).over(
        lookahead_window
    )
    return (
        _join_limits(measurements, limits)
        .groupBy(*series_keys, SAMPLE_DATE)
        .agg(bool_or(col("side").isNotNull()).alias("in_breach"))
        .withColumn("recovered_on", next_in_range_date)
        .filter("in_breach")
        .groupBy(*series_keys, "recovered_on")
        .agg(
            F.min(SAMPLE_DATE).alias("first_date"),
            F.max(SAMPLE_DATE).alias("last_date"),
            count("*").alias("breach_dates"),
        )
        .select(*series_keys, "first_date", "last_date", "breach_dates", "recovered_on")
    )


def _join_limits(measurements: DataFrame, limits: DataFrame) -> DataFrame:
    """Inner-join measurements to their bounds and add the breach ``side`` (null if in range).

    Limits are aggregated to the strictest bounds per measure before they are broadcast.
    """
    bounds = (
        limits.filter(col("parametro").isin(*MEASURES))
        .groupBy(col("parametro").alias("parameter"))
        .agg(F.max("lo").alias("lo"), F.min("hi").alias("hi"))
    )
    return measurements.join(broadcast(bounds), "parameter").withColumn(
        "side", _classify_breach_side(col("value"))
    )


def _classify_breach_side(value: Column) -> Column:
    return when(value < col("lo"), "below").when(value > col("hi"), "above")
