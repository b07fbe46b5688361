"""Summarize all sample data-quality checks in one row per site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, size

from hydrospark.functions.rain import parse_rain_label
from hydrospark.operators.fields import count_true
from hydrospark.operators.outliers import count_outliers, with_fences
from hydrospark.operators.sample_quality import is_outside_domain
from hydrospark.schemas import (
    OBSERVATIONS,
    READING_COUNT,
    SAMPLE_DATE,
    SITE,
    WEATHER,
    WET,
)


def build_quality_scorecard(fact: DataFrame) -> DataFrame:
    """Compute completeness, consistency, uniqueness, accuracy and outlier metrics for each site.

    ``fact`` must be built from `parse_samples_with_error_counts`, which counts unparseable cells.
    """
    issue_counts = {
        "null_cells": count_true(col(name).isNull() for name in OBSERVATIONS),
        "unreadable_cells": col("unreadable_cells"),
        "out_of_domain_cells": count_true(
            is_outside_domain(name, col(name)) for name in OBSERVATIONS
        ),
    }
    # collect_set is safe here because it holds at most one entry per calendar day for each site.
    duplicate_count = F.count(SAMPLE_DATE) - size(collect_set(SAMPLE_DATE))
    return (
        with_fences(fact)
        .groupBy(SITE)
        .agg(
            F.count("*").alias("samples"),
            *(F.sum(count).alias(name) for name, count in issue_counts.items()),
            duplicate_count.alias("surplus_rows"),
            count_if(col(READING_COUNT).isNull()).alias("without_rain_data"),
            count_if(parse_rain_label(WEATHER) != col(WET)).alias("weather_conflicts"),
            F.sum(count_outliers()).alias("outlier_cells"),
        )
    )
