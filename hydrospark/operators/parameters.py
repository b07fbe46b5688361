"""Summary statistics for each parameter by site and by wet or dry weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, struct, when

from hydrospark.distributed.joins import join_aggregate
from hydrospark.distributed.ranks import value_counts
from hydrospark.functions.rain import RECENT_DAYS
from hydrospark.operators.fields import (
    explode_records,
    unpivot_parameters,
    aggregate_per_field,
)
from hydrospark.schemas import (
    DAILY_MM,
    DAYS_SINCE_RAIN,
    DRY,
    LABELS,
    MEASURES,
    RAINY,
    SAMPLE_DATE,
    SITE,
    WEATHER,
)


def compare_wet_dry(
    samples: DataFrame,
    cols: Sequence[str] = MEASURES,
    keys: Sequence[str] = (SITE,),
    by: str = WEATHER,
    groups: Sequence[object] = (DRY, RAINY),
) -> DataFrame:
    """Compute each parameter's count, min, max and mean for the ``groups`` in column ``by``.

    Groups by the field weather label by default; pass ``by="choveu", groups=(False, True)`` to use
    the gauge's rain flag instead.
    """

    def build_summary_aggs(name: str) -> dict[str, Column]:
        return {
            "measured": count(name),
            "min_value": F.min(name),
            "max_value": F.max(name),
            "mean_value": avg(name),
        }

    return (
        aggregate_per_field(
            samples.filter(col(by).isin(*groups)),
            [*keys, by],
            cols,
            build_summary_aggs,
            "parameter",
        )
        .filter(col("measured") > 0)
        .select(
            *keys, "parameter", by, "measured", "min_value", "max_value", "mean_value"
        )
    )


def find_parameter_extremes(
    fact: DataFrame, cols: Sequence[str] = MEASURES, keys: Sequence[str] = (SITE,)
) -> DataFrame:
    """Return each parameter's min and max among dated samples, with their weather and rainfall.

    Ties are broken by date, then weather label, then rainfall, all ascending with nulls last.
    """
    context = struct(
        SAMPLE_DATE, col(WEATHER).isNull(), WEATHER, col(DAILY_MM).isNull(), DAILY_MM
    )

    def get_extreme_record(name: str, sign: int) -> Column:
        sort_key = struct(col(name) * sign, "context", col(name).alias("value"))
        return F.min(when(col(name).isNotNull(), sort_key))

    extremes = explode_records(
        {
            "parameter": lit(name),
            "extreme": lit(extreme),
            "holder": get_extreme_record(name, sign),
        }
        for name in cols
        for extreme, sign in (("min", 1), ("max", -1))
    )
    return (
        fact.filter(col(SAMPLE_DATE).isNotNull())
        .withColumn("context", context)
        .groupBy(*keys)
        .agg(extremes)
        .filter(col("holder").isNotNull())
        .select(*keys, "parameter", "extreme", "holder.value", "holder.context.*")
        .select(*keys, "parameter", "extreme", "value", SAMPLE_DATE, WEATHER, DAILY_MM)
    )


def compute_modes(
    samples: DataFrame,
    labels: Sequence[str] = LABELS,
    measures: Sequence[str] = MEASURES,
    keys: Sequence[str] = (SITE,),
) -> DataFrame:
    """Return the mode of each label and measure, and its share. Ties go to the smallest value."""
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    field_values = explode_records(
        {
            "field": lit(name),
            "usual_label": col(name) if name in labels else null_string,
            "usual_number": null_double if name in labels else col(name),
        }
        for name in (*labels, *measures)
    )
    sort_key = struct(-col("occurrences"), "usual_label", "usual_number", "occurrences")
    return (
        samples.select(*keys, field_values)
        .dropna("all", subset=["usual_label", "usual_number"])
        .groupBy(*keys, "field", "usual_label", "usual_number")
        .agg(count("*").alias("occurrences"))
        .groupBy(*keys, "field")
        .agg(F.min(sort_key).alias("usual"), F.sum("occurrences").alias("filled"))
        .select(
            *keys,
            "field",
            "usual.usual_label",
            "usual.usual_number",
            "usual.occurrences",
            (col("usual.occurrences") / col("filled")).alias("share"),
        )
    )


def check_dry_range(
    fact: DataFrame,
    cols: Sequence[str] = MEASURES,
    keys: Sequence[str] = (SITE,),
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Check values sampled a few days after rain against the site's leave-one-out dry-day range.

    Excluding a sample changes the range only if it is the minimum or maximum, so only the two
    lowest and two highest values are needed per site and parameter.
    """
    series_keys = [*keys, "parameter"]
    value = col("value")

    def get_leave_one_out_bound(bound_col: str) -> Column:
        is_dry_extreme = (col(WEATHER) == DRY) & (value == col(bound_col))
        return when(is_dry_extreme, col(f"next_{bound_col}")).otherwise(col(bound_col))

    post_rain_values = unpivot_parameters(
        fact.filter(col(DAYS_SINCE_RAIN).between(1, recent_days)),
        [*keys, SAMPLE_DATE, DAYS_SINCE_RAIN, WEATHER],
        cols,
    )
    dry_bounds = _compute_leave_one_out_bounds(
        unpivot_parameters(fact.filter(col(WEATHER) == DRY), keys, cols), series_keys
    )
    low = get_leave_one_out_bound("lowest")
    high = get_leave_one_out_bound("highest")
    return join_aggregate(post_rain_values, dry_bounds, series_keys).select(
        *keys,
        SAMPLE_DATE,
        DAYS_SINCE_RAIN,
        "parameter",
        "value",
        low.alias("dry_min"),
        high.alias("dry_max"),
        value.between(low, high).alias("within_range"),
    )


def compare_instruments(
    samples: DataFrame,
    kit_col: str = "ph_kit",
    probe_col: str = "ph_sonda",
    keys: Sequence[str] = (SITE,),
) -> DataFrame:
    """Return the range of two instruments and their mean signed and absolute paired differences."""
    difference = col(probe_col) - col(kit_col)
    return samples.groupBy(*keys).agg(
        F.min(kit_col).alias("kit_min"),
        F.max(kit_col).alias("kit_max"),
        F.min(probe_col).alias("probe_min"),
        F.max(probe_col).alias("probe_max"),
        count(difference).alias("pairs"),
        avg(difference).alias("mean_difference"),
        avg(F.abs(difference)).alias("mean_abs_difference"),
    )


def _compute_leave_one_out_bounds(
    measurements: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Return each series' min and max, both before and after excluding one occurrence of each.

    Spark applies the row-number filter within each task before the shuffle, so each task shuffles
    at most four rows per series, regardless of the series' size.
    """
    value = col("value")
    is_ascending = col("sign") == 1
    row_number = F.row_number().over(
        Window.partitionBy(*series_keys, "sign").orderBy("signed")
    )
    remains_after_exclusion = (col("place") == 2) | (col("n") > 1)
    return (
        value_counts(measurements, series_keys)
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn("signed", col("sign") * value)
        .withColumn("place", row_number)
        .filter(col("place") <= 2)
        .groupBy(*series_keys)
        .agg(
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.min(when(is_ascending & remains_after_exclusion, value)).alias(
                "next_lowest"
            ),
            F.max(when(~is_ascending & remains_after_exclusion, value)).alias(
                "next_highest"
            ),
        )
    )
