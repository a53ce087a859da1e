"""A classifier for categorical features that is fitted with one aggregation.

As in naive Bayes, each feature value shifts the log-odds according to how its positive rate differs
from the base rate. Rates are shrunk towards the base rate with a prior strength estimated per
feature (empirical Bayes), so rare values get little weight and features that vary no more than
chance are dropped. The model is built from counts, so the fit is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shoptrail.functions.reshaping import stack_columns
from shoptrail.session import materialize

# Each weight is a 64-bit hash and a double, so this limit corresponds to 16 MB.
MAX_BROADCAST_WEIGHTS = 1_000_000
MIN_PRIOR_ROWS = 2.0


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _estimate_prior_strength(stats: Row) -> float | None:
    """Return a feature's prior strength as a pseudo-count, or None if it shows no excess variance.

    This is the method-of-moments estimate of a beta prior on the per-value positive rates.
    """
    rate = stats.positives / stats.rows
    variance = rate * (1 - rate)
    excess_variation = (
        float(stats.rate_squares) - stats.positives * rate - (stats.size - 1) * variance
    )
    effective_rows = stats.rows - float(stats.row_squares) / stats.rows
    if min(variance, excess_variation, effective_rows) <= 0:
        return None
    return max(variance * effective_rows / excess_variation - 1, MIN_PRIOR_ROWS)


@dataclass(frozen=True)
class LogOddsModel:
    """A base rate and a lookup table of log-odds weights for each informative feature."""

    features: Mapping[str, Column]
    base_rate: float
    weights: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, label: Column, features: Mapping[str, Column]
    ) -> LogOddsModel:
        """Fit the model to the boolean ``label``. A null feature value is its own category."""
        hashes = {name: F.xxhash64(value) for name, value in features.items()}
        n, positives = F.col("n"), F.col("hits")
        counts = materialize(
            df.select(label.alias("label"), stack_columns(hashes, "feature", "_value"))
            .groupBy("feature", "_value")
            .agg(F.count("*").alias("n"), F.count_if("label").alias("hits"))
        )
        # Cast to decimal so that the sums do not depend on row order.
        feature_stats = (
            counts.groupBy("feature")
            .agg(
                F.count("*").alias("size"),
                F.sum(n).alias("rows"),
                F.sum(positives).alias("positives"),
                F.sum((positives / n * positives).cast("decimal(28,9)")).alias(
                    "rate_squares"
                ),
                F.sum(n.cast("decimal(18,0)") * n).alias("row_squares"),
            )
            .collect()
        )
        base_rate = (
            feature_stats[0].positives / feature_stats[0].rows if feature_stats else 0.0
        )

        weights = {}
        for stats in sorted(feature_stats):
            prior = _estimate_prior_strength(stats)
            if prior is not None:
                weight = _logit((positives + prior * base_rate) / (n + prior)) - _logit(
                    F.lit(base_rate)
                )
                lookup = counts.filter(F.col("feature") == stats.feature)
                lookup = lookup.select("_value", weight.alias("_weight"))
                can_broadcast = stats.size <= MAX_BROADCAST_WEIGHTS
                weights[stats.feature] = (
                    F.broadcast(lookup) if can_broadcast else lookup
                )
        return cls(features, base_rate, weights)

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability. Feature values unseen in training have no effect."""
        if not self.weights:
            return df.withColumn(output_col, F.lit(self.base_rate))
        scored = df.withColumn(output_col, _logit(F.lit(self.base_rate)))
        for feature, lookup in self.weights.items():
            scored = (
                scored.withColumn("_value", F.xxhash64(self.features[feature]))
                .join(lookup, "_value", "left")
                .withColumn(
                    output_col, F.col(output_col) + F.coalesce("_weight", F.lit(0.0))
                )
                .drop("_value", "_weight")
            )
        return scored.withColumn(output_col, 1 / (1 + F.exp(-F.col(output_col))))
