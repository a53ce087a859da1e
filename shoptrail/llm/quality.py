"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's *strength* is a weighted sum of its text features, and the odds that one document is
preferred to another are the exponential of their strength difference. The model only ranks
documents. The accept/reject cutoff is fitted afterwards, as a quantile of the corpus's strengths.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.frames import apply_text_udf, store, text_bytes
from shoptrail.llm.logistic import minimise_logistic_loss
from shoptrail.llm.text_arrays import (
    NON_ALPHANUMERIC,
    TextArray,
    mix64,
    lengths_to_run_ids,
    run_start_mask,
    run_sums,
)

# Byte classes whose relative frequency in a text is used as a feature.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\r\n",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
}
WORD_FEATURES = (
    "log_words",
    "few_words",
    "log_word_length",
    "short_words",
    "repeated_words",
    "repeated_word_triples",
    "doubled_words",
    "repeated_lines",
)
FEATURES = (*BYTE_CLASSES, *WORD_FEATURES)

# The cutoff is chosen from a fixed grid of strengths (in log odds) to bound the histogram size.
GRID_STEPS_PER_UNIT = 128
MAX_STRENGTH = 256


@dataclass(frozen=True)
class QualityRanker:
    """Linear model with strength ``(features - centre) @ weights``, in ``FEATURES`` order."""

    centre: np.ndarray
    weights: np.ndarray


class QualityCutoff(NamedTuple):
    """The minimum accepted ``strength``, which is the corpus quantile at ``rejected_share``."""

    strength: float
    rejected_share: float


def _duplicate_fraction(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in that text."""
    id_bits = np.uint64(num_texts.bit_length())
    keys = np.sort(
        text_ids.astype(np.uint64) << np.uint64(64) - id_bits | hashes >> id_bits
    )
    counts = np.bincount(text_ids, minlength=num_texts)
    return run_sums(~run_start_mask(keys), counts) / np.maximum(counts, 1)


def extract_text_features(texts: TextArray) -> np.ndarray:
    """Return one row of language-independent ``FEATURES`` per text, computed on the full text."""
    num_texts = len(texts)
    byte_counts = np.bincount(
        lengths_to_run_ids(texts.lengths) * 256 + texts.data, minlength=256 * num_texts
    )
    byte_freqs = (
        byte_counts.reshape(num_texts, 256) / np.maximum(texts.lengths, 1)[:, None]
    )
    features = {
        name: np.sqrt(byte_freqs[:, list(byte_class)].sum(axis=1))
        for name, byte_class in BYTE_CLASSES.items()
    }

    words = texts.lowered().words(NON_ALPHANUMERIC)
    lines = texts.words(b"\r\n")
    hashes = words.spellings.hashes()
    text_ids = lengths_to_run_ids(words.counts)
    lengths = words.spellings.lengths
    in_same_text = text_ids[:-2] == text_ids[2:]
    trigram_hashes = (mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])[
        in_same_text
    ]
    line_codes = lines.spellings.to_arrow().dictionary_encode().indices.to_numpy()

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return run_sums(values, words.counts) / np.maximum(words.counts, 1)

    features |= {
        "log_words": np.log1p(words.counts),
        "few_words": 1 / np.sqrt(words.counts + 1),
        "log_word_length": np.log1p(mean_over_words(lengths)),
        "short_words": np.sqrt(mean_over_words(lengths <= 3)),
        "repeated_words": _duplicate_fraction(hashes, text_ids, num_texts),
        "repeated_word_triples": _duplicate_fraction(
            trigram_hashes, text_ids[2:][in_same_text], num_texts
        ),
        "doubled_words": mean_over_words(~run_start_mask(hashes, text_ids)),
        "repeated_lines": _duplicate_fraction(
            mix64(line_codes), lengths_to_run_ids(lines.counts), num_texts
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _min_label_per_document(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by keeping the minimum ``label`` for each document."""
    valid_labels = labels.select("doc_id", "label").dropna()
    return valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))


def build_preference_pairs(
    labels: DataFrame, max_documents: int = 20_000, partners: int = 16
) -> DataFrame:
    """Build (``winner_id``, ``loser_id``) pairs from a numeric ``label`` per ``doc_id``.

    Up to ``max_documents`` documents are sampled and ordered by a hash of the id. Each is paired
    with the next ``partners`` documents, and the higher label wins. Ties and null labels produce
    no pair.
    """
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    left, right = F.col("one"), F.col("other")
    partner_window = Window.orderBy(*sort_keys).rowsBetween(1, partners)
    return (
        _min_label_per_document(labels)
        .orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn("one", F.struct("label", "doc_id"))
        .withColumn("others", F.collect_list(left).over(partner_window))
        .select(left, F.explode("others").alias("other"))
        .filter(left["label"] != right["label"])
        .select(
            F.greatest(left, right)["doc_id"].alias("winner_id"),
            F.least(left, right)["doc_id"].alias("loser_id"),
        )
    )


def fit_quality_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    penalty: float = 1.0,
) -> QualityRanker:
    """Fit a ranker by minimising logistic loss on winner-minus-loser feature differences.

    Up to ``max_pairs`` preferences are sampled by a hash of ``winner_id`` and ``loser_id``. Pairs
    with a null or unknown id are ignored. If several texts share an id, the one with the smallest
    hash is used. With no valid pairs, the ranker gives every document the same strength.
    """
    id_cols = ["winner_id", "loser_id"]
    pairs = store(
        preferences.select(id_cols)
        .dropna()
        .orderBy(F.xxhash64(*id_cols))
        .limit(max_pairs)
    )
    sampled_ids = pairs.select(F.explode(F.array(*id_cols)).alias("doc_id"))
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features = apply_text_udf(
        lambda texts: extract_text_features(texts).T, schema, text_bytes()
    )
    feature_table = (
        docs.join(F.broadcast(sampled_ids.distinct()), "doc_id", "left_semi")
        .select("doc_id", F.xxhash64("text").alias("tie"), features.alias("features"))
        .groupBy("doc_id")
        .agg(F.min_by("features", "tie").alias("features"))
        .select("doc_id", "features.*")
        .toArrow()
        .sort_by("doc_id")
    )
    row_by_id = {
        doc_id: row for row, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    valid_pairs = sorted(
        (row_by_id[a], row_by_id[b])
        for a, b in pairs.collect()
        if {a, b} <= row_by_id.keys()
    )
    if not valid_pairs:
        return QualityRanker(np.zeros(len(FEATURES)), np.zeros(len(FEATURES)))

    matrix = np.column_stack([feature_table[name].to_numpy() for name in FEATURES])
    scale = np.maximum(matrix.std(axis=0), 0.01)
    winners, losers = np.array(valid_pairs).T
    weights = minimise_logistic_loss(
        (matrix[winners] - matrix[losers]) / scale, penalty
    )
    return QualityRanker(matrix.mean(axis=0), weights / scale)


def strength(ranker: QualityRanker, text: str | Column = "text") -> Column:
    """Return the log odds that a text is preferred to one with average features.

    Null text is treated as empty.
    """

    def compute_strengths(texts: TextArray) -> tuple[np.ndarray]:
        terms = (extract_text_features(texts) - ranker.centre) * ranker.weights
        return (terms.sum(axis=1).clip(-MAX_STRENGTH, MAX_STRENGTH),)

    return apply_text_udf(compute_strengths, "strength double", text_bytes(text))[
        "strength"
    ]


def _cumulative_grid_totals(df: DataFrame, weight: Column) -> np.ndarray:
    """Return, for each grid point, the sum of ``weight`` over rows with a lower strength."""
    bin_col = F.floor((F.col("strength") + MAX_STRENGTH) * GRID_STEPS_PER_UNIT)
    histogram = np.zeros(2 * MAX_STRENGTH * GRID_STEPS_PER_UNIT + 2, np.int64)
    for bin_index, total in df.groupBy(bin_col).agg(F.sum(weight)).collect():
        histogram[bin_index + 1] = total
    return np.cumsum(histogram)


def _select_median_cutoff(
    candidates: np.ndarray, counts_below: np.ndarray
) -> QualityCutoff:
    """Break a tie between candidate grid points by choosing the median."""
    index = int(candidates[len(candidates) // 2])
    return QualityCutoff(
        index / GRID_STEPS_PER_UNIT - MAX_STRENGTH,
        float(counts_below[index] / max(counts_below[-1], 1)),
    )


def fit_cutoff_by_quantile(ranked: DataFrame, rejected_share: float) -> QualityCutoff:
    """Find the ``strength`` cutoff that rejects the most rows without exceeding ``rejected_share``.

    Documents with equal strength always fall on the same side of the cutoff.
    """
    counts_below = _cumulative_grid_totals(ranked, F.lit(1))
    max_rejected = counts_below[counts_below <= rejected_share * counts_below[-1]].max()
    return _select_median_cutoff(
        np.flatnonzero(counts_below == max_rejected), counts_below
    )


def fit_cutoff_by_labels(ranked: DataFrame, labels: DataFrame) -> QualityCutoff:
    """Find the ``strength`` quantile that best separates label 0 from the higher labels.

    Use this when the fraction of low-quality documents is unknown. All labelled documents are
    used; if none has label 0, nothing is rejected. ``ranked`` is scanned twice, so pass the output
    of ``materialize_strengths`` for a large corpus.
    """
    strengths = ranked.select("doc_id", "strength")
    counts_below = _cumulative_grid_totals(strengths, F.lit(1))
    labelled = strengths.distinct().join(_min_label_per_document(labels), "doc_id")
    gain = _cumulative_grid_totals(
        labelled, F.when(F.col("label") > 0, -1).otherwise(1)
    )
    return _select_median_cutoff(
        np.flatnonzero(gain == gain.max() if gain.max() else counts_below == 0),
        counts_below,
    )


def rank_documents(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Add or replace the ``strength`` column, computed on each document's full text."""
    return docs.withColumn("strength", strength(ranker))


def materialize_strengths(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Materialize the ``doc_id`` and ``strength`` of every row in the shared directory.

    The output is much smaller than the texts, so it is rebalanced first to avoid small files.
    """
    return store(
        rank_documents(docs, ranker).select("doc_id", "strength").hint("rebalance")
    )


def classify_quality(
    ranked: DataFrame, cutoff: QualityCutoff, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a binary ``predicted`` label.

    The score equals ``threshold`` at the cutoff, and ``predicted`` is 1 at or above it.

    Null and empty texts are scored like any text without words, and long texts are not truncated.
    Each row's score depends only on its text, so null and duplicate ids have no effect. Input
    columns are preserved, except that existing ``score`` and ``predicted`` columns are replaced.
    Empty input returns an empty result.
    """
    margin = F.col("strength") - cutoff.strength + math.log(threshold / (1 - threshold))
    scored = ranked.withColumn("score", 1 / (1 + F.exp(-margin)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
