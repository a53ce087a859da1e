"""Byte-level context-tree weighting (CTW), with one DataFrame per tree level.

A byte is encoded as eight binary decisions. A *node* is a context of preceding bytes together with
the bits of the current byte seen so far. Each node mixes its own Krichevsky-Trofimov (KT) estimate
with the product of its children's probabilities, whose contexts are one byte longer. This yields a
mixture of all context trees up to the full depth. A ``gram`` is an n-gram packed into an integer,
with the predicted byte in the lowest eight bits and its context in the higher bits.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import store

MAX_DEPTH = 6


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifted to ``x + 6`` for 9-digit accuracy."""
    z = x + 6
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (z * z)) / (z * z)) / z
    rising_factorial = reduce(mul, (x + i for i in range(6)))
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )


def _kt_log_probability(zeros: Column, ones: Column) -> Column:
    """Return the KT log probability of a bit string with the given counts of zeros and ones."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _ancestor_node(depth: int) -> Column:
    """Return the ancestor of ``node`` by truncating its context to the last ``depth`` bytes."""
    return F.col("node").bitwiseAND((1 << 8 * depth + 8) - 1)


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows, each with a ``node`` and the next ``bit``.

    The lowest byte of ``node`` holds the bits seen so far, prefixed with a sentinel 1 bit.
    """
    byte = F.col("gram").bitwiseAND(0xFF)
    decisions = [
        F.struct(
            (F.col("gram") - byte + F.shiftright(byte + 256, bit_index + 1)).alias(
                "node"
            ),
            F.getbit(byte, F.lit(bit_index)).alias("bit"),
        )
        for bit_index in range(8)
    ]
    return ngrams.select("gram", "count", F.inline(F.array(*decisions)))


def _build_tree_levels(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return the nodes of each level, root first, with bit counts and KT estimate ``weight``."""
    own_log_prob = F.col("own")
    children_log_prob = F.col("children")
    kt_log_prob = _kt_log_probability(F.col("zeros"), F.col("ones"))
    leaves = decisions.groupBy("node").agg(
        F.sum(F.col("count") * (1 - F.col("bit"))).alias("zeros"),
        F.sum(F.col("count") * F.col("bit")).alias("ones"),
    )
    levels = [store(leaves).withColumns({"mixture": kt_log_prob, "weight": F.lit(1.0)})]
    for parent_depth in reversed(range(depth)):
        log_sum_exp = F.greatest(own_log_prob, children_log_prob) + F.log1p(
            F.exp(-F.abs(own_log_prob - children_log_prob))
        )
        parents = (
            levels[0]
            .groupBy(_ancestor_node(parent_depth).alias("node"))
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("mixture").alias("children"),
            )
            .withColumn("own", kt_log_prob)
            .withColumns(
                {
                    "mixture": log_sum_exp - math.log(2),
                    "weight": F.exp(own_log_prob - log_sum_exp),
                }
            )
        )
        levels.insert(0, store(parents.drop("own", "children")))
    return levels


def compute_ngram_log_probs(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute the ``log10`` probability of each distinct ``gram``'s last byte given its context.

    ``count`` is the n-gram's frequency in the training text, or 0 if it only needs to be scored.
    The probabilities are the weighted tree's predictions after training on the entire text.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}.")
    decisions = _explode_bit_decisions(ngrams)
    kt_prob_one = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    mixture_weight = F.col("undecided") * F.col("weight")
    mixture_df = None
    # Top-down pass: each node takes its weighted share of the mass its ancestors left unassigned.
    for parent_depth, level in enumerate(
        _build_tree_levels(decisions, depth), start=-1
    ):
        if mixture_df is None:
            level = level.withColumns({"p_one": F.lit(0.0), "undecided": F.lit(1.0)})
        else:
            parents = mixture_df.withColumnRenamed("node", "parent")
            level = level.withColumn("parent", _ancestor_node(parent_depth)).join(
                parents, "parent"
            )
        mixture_df = level.select(
            "node",
            (F.col("p_one") + mixture_weight * kt_prob_one).alias("p_one"),
            (F.col("undecided") - mixture_weight).alias("undecided"),
        )
    probability = F.when(F.col("bit") == 1, F.col("p_one")).otherwise(
        1 - F.col("p_one")
    )
    scored_df = decisions.drop("count").join(mixture_df, "node")
    return scored_df.groupBy("gram").agg(F.sum(F.log10(probability)).alias("log10"))
