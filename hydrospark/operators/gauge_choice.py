"""Select a fallback gauge for a site when its primary gauge has no reliable data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    rint,
    struct,
    when,
)

from hydrospark.distributed.execution import materialize
from hydrospark.distributed.joins import fan_out_join, join_aggregate
from hydrospark.distributed.proximity import (
    MAX_PLACES_PER_CELL,
    find_nearest_candidates,
)
from hydrospark.functions import geo
from hydrospark.functions.rain import to_decimal_total
from hydrospark.operators.rainfall import filter_dated_rows
from hydrospark.operators.sample_rain import STATION_DATE
from hydrospark.schemas import (
    ADEQUATE,
    COVERAGE,
    DAILY_MM,
    DAY,
    LOW,
    SAMPLE_DATE,
    SITE,
    STATION,
    VISIT_KEYS,
)

_MM_PER_KM = 1e6


def select_preferred_gauge_rainfall(sites: DataFrame, daily: DataFrame) -> DataFrame:
    """Select daily rainfall from each site's own gauge, unless the public one has better coverage.

    Totals are never averaged or imputed; ``other_mm`` holds the unselected gauge's total.
    """
    gauge_cols = ("own_gauge", "public_gauge")
    site_gauges = sites.select(
        SITE, *gauge_cols, explode(array(*gauge_cols)).alias(STATION)
    )
    measured_days = filter_dated_rows(daily).filter(col(DAILY_MM).isNotNull())
    series = measured_days.select(
        STATION, DAY, DAILY_MM, (col(COVERAGE) == ADEQUATE).alias("adequate")
    )

    def get_gauge_value(role: str, name: str) -> Column:
        return F.max(when(col(STATION) == col(f"{role}_gauge"), col(name)))

    own_mm = get_gauge_value("own", DAILY_MM)
    public_mm = get_gauge_value("public", DAILY_MM)
    use_own = get_gauge_value("own", "adequate") == F.max("adequate")

    def select_preferred(if_own: Column | str, if_public: Column | str) -> Column:
        return when(use_own, if_own).otherwise(if_public)

    return (
        fan_out_join(site_gauges, series, STATION, SITE)
        .groupBy(SITE, DAY, *gauge_cols)
        .agg(
            select_preferred("own", "public").alias("gauge_role"),
            select_preferred(*map(col, gauge_cols)).alias(STATION),
            select_preferred(own_mm, public_mm).alias(DAILY_MM),
            when(F.max("adequate"), ADEQUATE).otherwise(LOW).alias(COVERAGE),
            select_preferred(public_mm, own_mm).alias("other_mm"),
        )
        .drop(*gauge_cols)
    )


def compare_gauges(sites: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare each own/public gauge pair between the own gauge's first and last reliable days.

    Counts the days on which both or only one are reliable, and compares rainfall when both are.
    """
    gauge_cols = ["own_gauge", "public_gauge"]
    reliable_days = materialize(
        _filter_reliable_days(daily).select(
            STATION, DAY, to_decimal_total(DAILY_MM).alias("mm")
        )
    )
    date_ranges = reliable_days.groupBy(col(STATION).alias("own_gauge")).agg(
        F.min(DAY).alias("first_date"), F.max(DAY).alias("last_date")
    )
    site_counts = (
        sites.dropna(subset=gauge_cols)
        .groupBy(*gauge_cols)
        .agg(count("*").alias("sites"))
    )
    pairs = join_aggregate(site_counts, date_ranges, ["own_gauge"])
    pair_stations = pairs.withColumns(
        {"pair": array(*gauge_cols), STATION: explode(array(*gauge_cols))}
    )
    paired_totals = (
        fan_out_join(pair_stations, reliable_days, STATION, "pair")
        .filter(col(DAY).between(col("first_date"), col("last_date")))
        .groupBy(*gauge_cols, DAY)
        .agg(
            *(
                F.max(when(col(STATION) == col(gauge_col), col("mm")))
                for gauge_col in gauge_cols
            )
        )
        .toDF(*gauge_cols, DAY, "own", "public")
    )
    own_mm, public_mm = col("own"), col("public")
    both_reliable = own_mm.isNotNull() & public_mm.isNotNull()
    own_sum, public_sum = (
        F.sum(when(both_reliable, mm)).cast("double") for mm in (own_mm, public_mm)
    )
    count_conditions = {
        "shared_days": both_reliable,
        "own_only_days": public_mm.isNull(),
        "public_only_days": own_mm.isNull(),
    }
    metrics = paired_totals.groupBy(*gauge_cols).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        avg(((own_mm > 0) == (public_mm > 0)).cast("int")).alias("wet_agreement"),
        avg(F.abs(own_mm - public_mm).cast("double")).alias("mean_abs_difference_mm"),
        when(public_sum > 0, own_sum / public_sum).alias("catch_ratio"),
    )
    return pairs.join(metrics, gauge_cols, "left").fillna(0, list(count_conditions))


def nearest_reporting_gauge(
    samples: DataFrame,
    daily: DataFrame,
    sites: DataFrame,
    gauges: DataFrame,
    radius_km: float = 20.0,
    max_gauges_per_cell: int = MAX_PLACES_PER_CELL,
) -> DataFrame:
    """For each visit without a reliable gauge, find the nearest one that was reliable that day.

    Reliable means adequate coverage and a non-null total. Distances are rounded to a millimetre
    before they are compared, and ties go to the lexicographically smallest station name.
    """
    reliable_days = materialize(
        _filter_reliable_days(daily)
        .select(STATION, col(DAY).alias(SAMPLE_DATE), DAILY_MM)
        .join(
            gauges.select(STATION, geo.make_position().alias("position")),
            STATION,
            "left",
        )
    )
    uncovered_visits = materialize(
        samples.join(reliable_days, STATION_DATE, "left")
        .filter(col(SAMPLE_DATE).isNotNull())
        .groupBy(*VISIT_KEYS)
        .agg(count(DAILY_MM).alias("covered"))
        .filter(col("covered") == 0)
        .select(*VISIT_KEYS)
    )
    # Deduplicate co-located gauges, since only the smallest station name can win the tie-break.
    candidates = (
        reliable_days.filter(col("position").isNotNull())
        .groupBy(SAMPLE_DATE, "position")
        .agg(F.min(struct(STATION, DAILY_MM)).alias("gauge"))
    )
    cell_size_km = 2 * radius_km
    origins = sites.select(SITE, geo.make_position().alias("origin")).dropna()
    probes = uncovered_visits.join(origins, SITE).withColumn(
        "cell", explode(geo.cells_within_radius("origin", radius_km, cell_size_km))
    )
    nearest_gauges = (
        find_nearest_candidates(
            probes,
            candidates,
            [SAMPLE_DATE],
            cell_size_km,
            radius_km,
            max_gauges_per_cell,
        )
        .withColumn("distance_km", rint(col("distance_km") * _MM_PER_KM) / _MM_PER_KM)
        .filter(col("distance_km") <= radius_km)
        .groupBy(*VISIT_KEYS)
        .agg(F.min(struct("distance_km", "gauge.*")).alias("best"))
    )
    return uncovered_visits.join(nearest_gauges, list(VISIT_KEYS), "left").select(
        *VISIT_KEYS, *(f"best.{name}" for name in (STATION, "distance_km", DAILY_MM))
    )


def _filter_reliable_days(daily: DataFrame) -> DataFrame:
    return filter_dated_rows(daily).filter(
        (col(COVERAGE) == ADEQUATE) & col(DAILY_MM).isNotNull()
    )
