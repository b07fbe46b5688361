"""Classify outliers as transcription errors, responses to rain or natural variation.

Each cause is scored by its odds relative to natural variation. An error's odds are its prior odds
times the likelihood ratio of the corrected value to the recorded one at that site. The odds of rain
come from how much more frequent such outliers are after rain than otherwise, across the network.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    asinh,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hydrospark.distributed.execution import materialize
from hydrospark.operators.corrections import backfill_labels, flag_matching_rows
from hydrospark.operators.fields import explode_records, unpivot_parameters
from hydrospark.operators.outliers import IQR_MULTIPLIER, with_fences
from hydrospark.operators.sample_quality import is_outside_domain
from hydrospark.operators.sample_rain import reconcile_rain
from hydrospark.schemas import (
    DAILY_MM,
    DAYS_SINCE_RAIN,
    DISSOLVED_SOLIDS,
    MEASURES,
    NUMBER_DOMAINS,
    SALINITY,
    VISIT_KEYS,
)

# Prior odds of each error type. These are assumed values for careful manual data entry.
ERROR_ODDS = {
    "reported_swap": 3.0,
    "unreported_swap": 0.02,
    "decimal_slip": 3e-4,
    "stray_value": 3e-4,
}

_SWAP_COUNTERPARTS = {SALINITY: DISSOLVED_SOLIDS, DISSOLVED_SOLIDS: SALINITY}
_TEMPERATURES = ("temperatura_agua_c", "temperatura_ar_c")
# Prior lift, updated by the network's data: rain is assumed to make high outliers this many times
# as frequent for runoff-related measures, and to have no effect on the other measures.
_RUNOFF_LIFT = 4.0
_NON_RUNOFF_MEASURES = (*_TEMPERATURES, "od", *NUMBER_DOMAINS)
# A random error is modelled as log-uniform over three orders of magnitude.
_RANDOM_ERROR_DENSITY = 1 / 7


def triage_outliers(fact: DataFrame, notes: DataFrame, reports: DataFrame) -> DataFrame:
    """Label each outlier with its most likely cause as ``verdict`` and the supporting ``evidence``.

    ``transcription_error``
        Salinity and dissolved solids appear swapped, whether reported or not; the value is
        impossible; its decimal point is misplaced; or it is too extreme for natural variation.
        ``suggested_value`` is the likely correction, where one can be inferred.
    ``rain_response``
        It rained that day (per the gauge or the field team's labels and later notes) or the day
        before, which makes such outliers (same measure, same side) ``rain_lift`` times as frequent.
        ``rain_unknown`` means no weather was recorded, but such outliers are rare without rain.
    ``natural_variation``
        ``mild_tail`` is within twice the quartile-to-fence distance, and ``coarse_scale`` means the
        site's IQR is zero. A ``far_out`` value is unexplained and should be reviewed.

    ``confidence`` is the probability of the verdict, and ``error_chance`` that of any error.
    """
    rain_evidence = (
        when(col("rained") & (col("decided_by") == "gauge"), "gauge_rain")
        .when(col("rained"), "field_rain")
        .when(col(DAYS_SINCE_RAIN) == 1, "rain_the_day_before")
    )
    enriched = reconcile_rain(backfill_labels(with_fences(fact), notes)).withColumn(
        "rain", rain_evidence
    )
    context_cols = [*VISIT_KEYS, DAILY_MM, "rained", "rain", "reported", "fences"]
    samples = materialize(
        flag_matching_rows(enriched, reports, "reported").select(
            *context_cols, *MEASURES
        )
    )
    value = col("value")
    side = when(value < col("low_fence"), "low").when(value > col("high_fence"), "high")
    measurements = (
        unpivot_parameters(samples, [*context_cols, *_SWAP_COUNTERPARTS])
        .withColumn("own", col("fences")[col("parameter")])
        .select("*", "own.*")
        .withColumn("side", side)
    )
    # Safe to broadcast because there are only two rows per measure.
    lifts = broadcast(_compute_rain_lift(measurements))
    outliers = _with_error_candidates(
        measurements.dropna(subset="side").join(lifts, ["parameter", "side"])
    )

    wet_probability = when(col("rain").isNotNull(), 1).when(
        col("rained").isNull(), col("wet_share")
    )
    rain_odds = greatest(wet_probability * (col("rain_lift") - 1), lit(0.0))
    error_odds = aggregate("errors.odds", lit(0.0), lambda total, odds: total + odds)
    impossible = _is_impossible(col("parameter"), value)
    valid_probability = when(impossible, 0.0).otherwise(
        (1 + rain_odds) / (1 + rain_odds + error_odds)
    )
    scored = outliers.withColumns(
        {
            "error_chance": 1 - valid_probability,
            "rain_odds": rain_odds,
            "error": array_max("errors"),
        }
    )

    error_probability, rain_odds, top_error = map(
        col, ("error_chance", "rain_odds", "error")
    )

    def select_by_verdict(
        if_error: Column | str, if_rain: Column | str, if_natural: Column | str
    ) -> Column:
        return (
            when(error_probability > 0.5, if_error)
            .when(rain_odds > 1, if_rain)
            .otherwise(if_natural)
        )

    natural_probability = (1 - error_probability) / (1 + rain_odds)
    return scored.select(
        *VISIT_KEYS,
        "parameter",
        "value",
        "low_fence",
        "high_fence",
        DAILY_MM,
        "rain_lift",
        select_by_verdict(
            "transcription_error", "rain_response", "natural_variation"
        ).alias("verdict"),
        select_by_verdict(
            error_probability, natural_probability * rain_odds, natural_probability
        ).alias("confidence"),
        "error_chance",
        select_by_verdict(
            when(impossible, "impossible_value").otherwise(top_error["evidence"]),
            coalesce("rain", lit("rain_unknown")),
            _classify_tail(value, col("own")),
        ).alias("evidence"),
        when(error_probability > 0.5, F.round(top_error["meant"], 6)).alias(
            "suggested_value"
        ),
    )


def _with_error_candidates(outliers: DataFrame) -> DataFrame:
    """Add candidate ``errors``, each with ``odds``, type (``evidence``) and correction (``meant``)."""
    parameter = col("parameter")
    value = col("value")
    fences = col("own")

    def get_counterpart(to_column: Callable[[str], Column]) -> Column:
        return coalesce(
            *(when(parameter == a, to_column(b)) for a, b in _SWAP_COUNTERPARTS.items())
        )

    def build_candidate(name: str, density: Column, corrected_value: Column) -> Column:
        odds = zeroifnull(ERROR_ODDS[name] * try_divide(density, "density"))
        return struct(
            odds.alias("odds"),
            lit(name).alias("evidence"),
            corrected_value.alias("meant"),
        )

    decimal_shifts = array(*(value / 10.0**places for places in (1, 2, 3, -1, -2)))
    in_range_shifts = F.filter(
        decimal_shifts, lambda x: x.between(fences["low_fence"], fences["high_fence"])
    )
    features = outliers.withColumns(
        {
            "density": _compute_density(value, fences),
            "partner": get_counterpart(col),
            "theirs": col("fences")[get_counterpart(lit)],
            "shifted": get(in_range_shifts, 0),
        }
    )
    counterpart = col("partner")
    counterpart_fences = col("theirs")
    reported = col("reported")
    counterpart_likelihood_ratio = try_divide(
        _compute_density(counterpart, fences),
        _compute_density(counterpart, counterpart_fences),
    )
    swap_density = _compute_density(value, counterpart_fences) * coalesce(
        counterpart_likelihood_ratio, lit(1.0)
    )
    errors = array(
        build_candidate("reported_swap", when(reported, col("exchanged")), counterpart),
        build_candidate(
            "unreported_swap", when(~reported, col("exchanged")), counterpart
        ),
        build_candidate(
            "decimal_slip", _compute_density(col("shifted"), fences), col("shifted")
        ),
        build_candidate(
            "stray_value", lit(_RANDOM_ERROR_DENSITY), lit(None).cast("double")
        ),
    )
    return features.withColumn("exchanged", swap_density).withColumn("errors", errors)


def _derive_quartiles(fences: Column) -> tuple[Column, Column]:
    low = fences["low_fence"]
    high = fences["high_fence"]
    margin = (high - low) * (IQR_MULTIPLIER / (1 + 2 * IQR_MULTIPLIER))
    return low + margin, high - margin


def _compute_density(value: Column, fences: Column) -> Column:
    """Compute a value's density at a site: Student's t (3 degrees of freedom) on an asinh scale."""
    q1, q3 = _derive_quartiles(fences)
    unit = (q3 - q1) / 2 + 1e-3
    scaled_value, scaled_q1, scaled_q3 = (asinh(x / unit) for x in (value, q1, q3))
    # A zero IQR means the instrument's resolution is too coarse to show the spread.
    spread = when(
        q3 > q1, greatest((scaled_q3 - scaled_q1) / 1.35, lit(0.05))
    ).otherwise(1.0)
    return (
        0.3676
        / spread
        * (1 + ((scaled_value - (scaled_q1 + scaled_q3) / 2) / spread) ** 2 / 3) ** -2
    )


def _classify_tail(value: Column, fences: Column) -> Column:
    q1, q3 = _derive_quartiles(fences)
    margin = 2 * IQR_MULTIPLIER * (q3 - q1)
    return (
        when(q1 == q3, "coarse_scale")
        .when(value.between(q1 - margin, q3 + margin), "mild_tail")
        .otherwise("far_out")
    )


def _compute_rain_lift(measurements: DataFrame) -> DataFrame:
    """Compute the ratio of wet to dry outlier rates for each measure and side.

    One outlier is moved from the wet count to the dry count, so that no outlier counts as evidence
    for itself. The prior lift has the weight of one expected outlier.
    """
    wet = col("rain").isNotNull()

    def build_lift_aggs(side: str, prior_lift: Column) -> dict[str, Column]:
        is_outlier = col("side") == side
        other_wet_outliers = greatest(count_if(wet & is_outlier) - 1, lit(0))
        expected = (
            count_if(wet) * (count_if(~wet & is_outlier) + 1) / (count_if(~wet) + 1)
        )
        return {
            "side": lit(side),
            "rain_lift": (other_wet_outliers + prior_lift) / (expected + 1),
            "wet_share": count_if(wet) / count("*"),
        }

    runoff_prior = when(col("parameter").isin(*_NON_RUNOFF_MEASURES), 1.0).otherwise(
        _RUNOFF_LIFT
    )
    side_aggs = [
        build_lift_aggs("low", lit(1.0)),
        build_lift_aggs("high", runoff_prior),
    ]
    return measurements.groupBy("parameter").agg(explode_records(side_aggs))


def _is_impossible(parameter: Column, value: Column) -> Column:
    impossible = (value < 0) & ~parameter.isin(*_TEMPERATURES)
    for name in NUMBER_DOMAINS:
        impossible |= (parameter == name) & is_outside_domain(name, value)
    return impossible
