"""Completeness, consistency and uniqueness checks for the sample sheets. All are read-only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from hydrospark.distributed.joins import join_aggregate
from hydrospark.functions import cells
from hydrospark.operators.cleaning import parse_sheet_column
from hydrospark.operators.fields import aggregate_per_field
from hydrospark.schemas import (
    LABEL_DOMAINS,
    MEASURES,
    NUMBER_DOMAINS,
    OBSERVATIONS,
    SAMPLE_DATE,
    SITE,
    STATION,
    VISIT_KEYS,
    WEATHER,
)


def compute_completeness(
    samples: DataFrame,
    cols: Sequence[str] = (SAMPLE_DATE, *OBSERVATIONS),
    keys: Sequence[str] = (SITE,),
) -> DataFrame:
    """Compute the sample count, null count and non-null fraction for each site and field."""

    def build_aggs(name: str) -> dict[str, Column]:
        return {
            "samples": count("*"),
            "missing": count("*") - count(name),
            "share_present": try_divide(count(name), count("*")),
        }

    return aggregate_per_field(samples, keys, cols, build_aggs)


def find_missing_fields(
    samples: DataFrame,
    id_cols: Sequence[str] = VISIT_KEYS,
    cols: Sequence[str] = OBSERVATIONS,
) -> DataFrame:
    """Return the count and comma-separated names of the null fields in each sample."""
    missing_names = concat_ws(",", *(when(col(name).isNull(), name) for name in cols))
    return samples.withColumn("missing_fields", missing_names).select(
        *id_cols,
        regexp_count("missing_fields", lit("[^,]+")).alias("missing_count"),
        "missing_fields",
    )


def compute_parameter_availability(
    samples: DataFrame, cols: Sequence[str] = MEASURES, keys: Sequence[str] = (SITE,)
) -> DataFrame:
    """Count each parameter's missing values before and after a site first measured it."""
    dated_samples = samples.filter(col(SAMPLE_DATE).isNotNull())

    def get_measured_date(name: str) -> Column:
        return when(col(name).isNotNull(), col(SAMPLE_DATE))

    def build_aggs(name: str) -> dict[str, Column]:
        count_since_start = count_if(col(SAMPLE_DATE) >= col("starts")[name])
        return {
            "first_date": F.min(get_measured_date(name)),
            "last_date": F.max(get_measured_date(name)),
            "measured": count(name),
            "not_yet_measured": count("*") - count_since_start,
            "missed": count_since_start - count(name),
        }

    start_dates = dated_samples.groupBy(*keys).agg(
        struct(*(F.min(get_measured_date(name)).alias(name) for name in cols)).alias(
            "starts"
        )
    )
    return aggregate_per_field(
        join_aggregate(dated_samples, start_dates, keys),
        keys,
        cols,
        build_aggs,
        "parameter",
    )


def is_outside_domain(
    name: str,
    value: Column,
    ranges: Mapping[str, tuple[float, float]] = NUMBER_DOMAINS,
    labels: Mapping[str, Sequence[str]] = LABEL_DOMAINS,
) -> Column:
    """Return whether a parsed value is outside its column's allowed range or label set."""
    if name in ranges:
        return ~value.between(*ranges[name])
    return ~value.isin(*labels[name]) if name in labels else lit(False)


def check_conformance(
    sheets: DataFrame,
    cols: Sequence[str] = (SAMPLE_DATE, WEATHER, *MEASURES),
    keys: Sequence[str] = (SITE,),
    ranges: Mapping[str, tuple[float, float]] = NUMBER_DOMAINS,
    labels: Mapping[str, Sequence[str]] = LABEL_DOMAINS,
) -> DataFrame:
    """Count unparseable and out-of-domain cells for each site and field."""
    parsed = sheets.withColumns(
        {f"{name}_value": parse_sheet_column(name) for name in cols}
    )

    def build_aggs(name: str) -> dict[str, Column]:
        value = col(f"{name}_value")
        unparseable = cells.is_unparseable(name, value)
        out_of_domain = is_outside_domain(name, value, ranges, labels)
        return {
            "filled": count_if(cells.is_non_empty(name)),
            "unreadable": count_if(unparseable),
            "out_of_domain": count_if(out_of_domain),
            "example": F.min(when(unparseable | out_of_domain, col(name))),
        }

    return aggregate_per_field(parsed, keys, cols, build_aggs)


def infer_measure_types(
    sheets: DataFrame, cols: Sequence[str] = MEASURES, keys: Sequence[str] = (SITE,)
) -> DataFrame:
    """Infer each measure's data type separately for each site's sheet."""

    def build_aggs(name: str) -> dict[str, Column]:
        is_numeric = cells.is_number(name)
        has_decimal_point = col(name).contains(".")
        return {
            "filled": count_if(cells.is_non_empty(name)),
            "whole_cells": count_if(~has_decimal_point & is_numeric),
            "decimal_cells": count_if(has_decimal_point & is_numeric),
        }

    return aggregate_per_field(sheets, keys, cols, build_aggs).withColumn(
        "inferred_type",
        when(col("filled") == 0, "empty")
        .when(col("filled") > col("whole_cells") + col("decimal_cells"), "string")
        .when(col("decimal_cells") > 0, "double")
        .otherwise("int"),
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``copies``."""
    return (
        df.groupBy(*key_cols).agg(count("*").alias("copies")).filter(col("copies") > 1)
    )


def duplicate_visits(samples: DataFrame) -> DataFrame:
    """Return duplicated visits. ``variants`` is 1 for exact duplicates and higher for conflicts."""
    return (
        samples.filter(col(SAMPLE_DATE).isNotNull())
        .groupBy(*VISIT_KEYS, STATION, *OBSERVATIONS)
        .count()
        .groupBy(*VISIT_KEYS)
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .filter(col("copies") > 1)
    )
