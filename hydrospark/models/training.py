"""Train, save, score and evaluate models using a time-based train/test split."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, log, try_divide, zeroifnull

from hydrospark.distributed.execution import cached, materialize
from hydrospark.distributed.ranks import add_cumulative_counts
from hydrospark.sources import files

logger = logging.getLogger(__name__)

_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class GroupedModel:
    """A regression of ``label`` on the feature columns and a target-encoded group column.

    The target encoding (level) is the group's mean training label, smoothed towards the global mean
    with a weight of ``prior_cases`` observations. It replaces per-site or per-station coefficients,
    which would not fit in a model for a large network. Unseen groups get the global mean.
    """

    folder: str
    group: str
    features: tuple[str, ...]
    logistic: bool
    prior_cases: float

    def fit(self, train_df: DataFrame) -> None:
        """Fit the model on labelled rows and save it to the model folder."""
        label_stats = train_df.groupBy(self.group).agg(
            F.sum("label").alias("label_sum"), count("*").alias("label_count")
        )
        label_stats.write.parquet(self.path("levels"))
        saved_stats = self._levels(train_df)
        mean = saved_stats.agg(
            try_divide(F.sum("label_sum"), F.sum("label_count"))
        ).first()[0]
        files.write_text(
            train_df.sparkSession, self.path("mean.json"), json.dumps(mean)
        )
        if mean is None:
            return
        # Leave-one-out encoding: a row's own label is not available at prediction time.
        encoding = self._level(
            col("label_sum") - col("label"), col("label_count") - 1, mean
        )
        examples = train_df.join(saved_stats, self.group).select(
            "label", self._vector(encoding)
        )
        family = "binomial" if self.logistic else "gaussian"
        estimator = GeneralizedLinearRegression(family=family, regParam=_RIDGE_PENALTY)
        with cached(examples):
            estimator.fit(examples).save(self.path("regression"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the saved model's ``prediction``, and the mean training label as a ``baseline``.

        If the training set was empty, both default to 0.5 for a logistic model and 0 otherwise.
        """
        mean = json.loads(files.read_text(df.sparkSession, self.path("mean.json")))
        if mean is None:
            fallback = lit(0.5 if self.logistic else 0.0)
            return df.withColumns({"prediction": fallback, "baseline": fallback})
        encoding = self._level(zeroifnull("label_sum"), zeroifnull("label_count"), mean)
        with_stats = df.join(self._levels(df), self.group, "left")
        examples = with_stats.select(*df.columns, self._vector(encoding))
        model = GeneralizedLinearRegressionModel.load(self.path("regression"))
        return (
            model.transform(examples).drop("features").withColumn("baseline", lit(mean))
        )

    def path(self, artifact: str) -> str:
        """Return the path of a model or evaluation artifact."""
        return files.join_path(self.folder, artifact)

    def _levels(self, df: DataFrame) -> DataFrame:
        group_type = dict(df.dtypes)[self.group]
        schema = f"{self.group} {group_type}, label_sum double, label_count bigint"
        return df.sparkSession.read.schema(schema).parquet(self.path("levels"))

    def _level(self, label_sum: Column, label_count: Column, mean: float) -> Column:
        encoding = (label_sum + self.prior_cases * mean) / (
            label_count + self.prior_cases
        )
        return (
            log((encoding + 1e-6) / (1 - encoding + 1e-6))
            if self.logistic
            else encoding
        )

    def _vector(self, encoding: Column) -> Column:
        return array_to_vector(array(encoding, *self.features)).alias("features")


def train_and_score(
    model: GroupedModel, df: DataFrame, date_col: str, split_date: date
) -> DataFrame:
    """Train on labelled rows before ``split_date`` and score all rows on or after it.

    The predictions and their `evaluate_predictions` metrics are saved with the model, and the
    metrics are logged. The model folder must be new: a trained model is never overwritten.
    """
    spark = df.sparkSession
    df = materialize(df)
    model.fit(df.filter((col(date_col) < split_date) & col("label").isNotNull()))
    scored = model.predict(df.filter(col(date_col) >= split_date)).drop(*model.features)
    scored.write.parquet(model.path("predictions"))
    scored = spark.read.schema(scored.schema).parquet(model.path("predictions"))

    metrics_json = json.dumps(
        evaluate_predictions(scored, model.logistic).first().asDict()
    )
    files.write_text(spark, model.path("quality"), metrics_json)
    logger.info("model %s, tested from %s: %s", model.folder, split_date, metrics_json)
    return scored


def evaluate_predictions(scored: DataFrame, with_auc: bool) -> DataFrame:
    """Return one row with the mean squared errors of the predictions and the constant baseline.

    ``with_auc`` adds the exact area under the ROC curve, on which the baseline scores 0.5.
    """
    label = col("label")
    score_stats = (
        scored.filter(label.isNotNull())
        .groupBy((col("prediction") if with_auc else lit(0.0)).alias("value"))
        .agg(
            count("*").alias("cases"),
            F.sum(label).alias("positive"),
            F.sum(1 - label).alias("negative"),
            F.sum((label - col("prediction")) ** 2).alias("error"),
            F.sum((label - col("baseline")) ** 2).alias("baseline_error"),
        )
    )
    metrics = [
        zeroifnull(F.sum("cases")).alias("cases"),
        try_divide(F.sum("error"), F.sum("cases")).alias("mse"),
        try_divide(F.sum("baseline_error"), F.sum("cases")).alias("baseline_mse"),
    ]
    if with_auc:
        score_stats = add_cumulative_counts(score_stats, [], ["negative"])
        u_statistic = F.sum(
            col("positive") * (col("negative_below") + col("negative") / 2)
        )
        metrics.append(
            try_divide(u_statistic, F.sum("positive") * F.sum("negative")).alias("auc")
        )
    return score_stats.agg(*metrics)
