"""Predict the probability that a transaction has null revenue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.timestamps import timestamp_lit
from shoptrail.models.evaluation import Evaluation, evaluate_ranking
from shoptrail.models.log_odds import LogOddsModel


def score_null_revenue_risk(transactions: DataFrame, cutoff: datetime) -> Evaluation:
    """Train on transactions before ``cutoff`` and score null-revenue risk from then on."""
    txn_time = F.col("transaction_time")
    is_missing = F.col("revenue").isNull()
    features = {
        "channel": F.col("channel"),
        "device": F.col("device"),
        "hour": F.hour(txn_time),
        "client": F.col("client_id"),
        "has_id": F.col("transaction_id").isNotNull(),
    }
    model = LogOddsModel.fit(
        transactions.filter(txn_time < timestamp_lit(cutoff)), is_missing, features
    )
    scored = model.with_probability(
        transactions.filter(txn_time >= timestamp_lit(cutoff)), "risk"
    )
    predictions = scored.select("row_id", is_missing.alias("revenue_is_null"), "risk")
    return evaluate_ranking(
        "the null-revenue risk", predictions, "revenue_is_null", "risk"
    )
