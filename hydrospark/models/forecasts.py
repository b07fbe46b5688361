"""Closure risk, turbidity and next-day rain forecasts.

Each forecast saves its model, predictions and test metrics to a new folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    unix_date,
    when,
    zeroifnull,
)

from hydrospark.distributed.joins import (
    repartition_evenly,
    fan_out_join,
    disable_broadcast,
)
from hydrospark.models.features import RAIN_FEATURES, build_rain_features
from hydrospark.models.training import GroupedModel, train_and_score
from hydrospark.operators.closures import get_public_gauges
from hydrospark.operators.sample_rain import STATION_DATE
from hydrospark.schemas import (
    DAILY_MM,
    DAY,
    SAMPLE_DATE,
    SITE,
    STATION,
    STATION_DAY,
    TURBIDITY,
    VISIT_KEYS,
)

# exp() overflows a double slightly above this value.
_MAX_EXPONENT = 709.0


def predict_closure_risk(
    announcements: DataFrame,
    sites: DataFrame,
    readings: DataFrame,
    split_date: date,
    folder: str,
) -> DataFrame:
    """Predict the risk of a next-day supply closure per site and day, from ``split_date`` on."""
    labels = announcements.select(
        SITE,
        date_sub(col("closed_at").cast("date"), 1).alias(DAY),
        lit(1.0).alias("label"),
    ).distinct()
    dataset = (
        fan_out_join(
            get_public_gauges(sites), build_rain_features(readings), STATION, SITE
        )
        .join(labels, [SITE, DAY], "left")
        .select(SITE, DAY, zeroifnull("label").alias("label"), *RAIN_FEATURES)
    )
    model = GroupedModel(folder, SITE, RAIN_FEATURES, logistic=True, prior_cases=100)
    return train_and_score(model, dataset, DAY, split_date).select(
        SITE,
        DAY,
        (col("label") == 1).alias("closed_next_day"),
        col("prediction").alias("risk"),
    )


def predict_turbidity_from_rain(
    samples: DataFrame, readings: DataFrame, split_date: date, folder: str
) -> DataFrame:
    """Predict turbidity from rainfall for each sample with rain data, from ``split_date`` on.

    The model is trained on ``ln(1 + turbidity)``, and its metrics are reported on that scale.
    """
    label = when(col(TURBIDITY) >= 0, log1p(TURBIDITY))
    rain_by_date = build_rain_features(readings).withColumnRenamed(DAY, SAMPLE_DATE)
    dataset = samples.join(disable_broadcast(rain_by_date), STATION_DATE).select(
        *VISIT_KEYS, DAILY_MM, TURBIDITY, label.alias("label"), *RAIN_FEATURES
    )
    model = GroupedModel(folder, SITE, RAIN_FEATURES, logistic=False, prior_cases=3)
    estimate = expm1(least(greatest("prediction", lit(0.0)), lit(_MAX_EXPONENT)))
    return train_and_score(
        model, repartition_evenly(dataset), SAMPLE_DATE, split_date
    ).select(*VISIT_KEYS, DAILY_MM, TURBIDITY, estimate.alias("predicted_turbidez"))


def predict_next_day_rain(
    readings: DataFrame, split_date: date, folder: str
) -> DataFrame:
    """Predict the probability of a wet next day per station and day, from ``split_date`` on."""
    next_day = Window.partitionBy(STATION).orderBy(unix_date(DAY)).rangeBetween(1, 1)
    dataset = build_rain_features(readings).withColumn(
        "label", F.max("wet_today").over(next_day)
    )
    model = GroupedModel(folder, STATION, RAIN_FEATURES, logistic=True, prior_cases=200)
    return train_and_score(model, dataset, DAY, split_date).select(
        *STATION_DAY,
        (col("label") == 1).alias("wet_next_day"),
        col("prediction").alias("probability"),
    )
