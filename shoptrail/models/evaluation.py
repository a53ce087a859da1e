"""Holdout evaluation metrics that models report alongside their predictions."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.session import materialize

log = logging.getLogger(__name__)

# Scores are rounded to this many decimal places to bound the number of rows to rank.
SCORE_DECIMALS = 5


@dataclass(frozen=True)
class Evaluation:
    """Predictions on the holdout set and their evaluation metrics."""

    predictions: DataFrame
    quality: dict[str, float | None]


def _report_evaluation(
    model_name: str, predictions: DataFrame, metrics: DataFrame
) -> Evaluation:
    quality = metrics.first().asDict()
    log.info("Held-out quality of %s: %s", model_name, quality)
    return Evaluation(predictions, quality)


def evaluate_ranking(
    model_name: str, predictions: DataFrame, label_col: str, score_col: str
) -> Evaluation:
    """Compute ROC AUC, counting ties as half. The AUC is null if either class is absent."""
    predictions = materialize(predictions)
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_bins = predictions.groupBy(
        F.round(score_col, SCORE_DECIMALS).alias("level")
    ).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    metrics = score_bins.withColumn("wins", positives * negatives_below).agg(
        F.sum(positives + negatives).alias("rows"),
        F.sum(positives).alias("positives"),
        F.try_divide(F.sum("wins"), pair_count).alias("roc_auc"),
    )
    return _report_evaluation(model_name, predictions, metrics)


def evaluate_error(
    model_name: str,
    predictions: DataFrame,
    actual: Column,
    prediction_col: str,
    baseline_col: str,
) -> Evaluation:
    """Compute the mean absolute error of the model and the baseline, then drop ``baseline_col``."""
    predictions = materialize(predictions)
    metrics = predictions.agg(
        F.count(actual).alias("rows"),
        F.avg(F.abs(actual - F.col(prediction_col))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.col(baseline_col))).alias("baseline_error"),
    )
    return _report_evaluation(model_name, predictions.drop(baseline_col), metrics)
