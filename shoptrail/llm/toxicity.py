"""Toxicity scoring with two class-conditional Kneser-Ney language models.

One interpolated word n-gram model is trained on toxic documents and one on ordinary documents. A
text is scored by the difference between its per-word log-likelihoods under the two models.

- An n-gram's count is its Kneser-Ney continuation count: the number of distinct preceding words.
  Using it at every order stops duplicated text and repeated words from counting more than once.
- A class retains that count, minus a discount, only if the n-gram's usage differs significantly
  between the classes. Otherwise the whole count backs off to the next lower order.
  Order 0, below unigrams, is the word stem, so that inflected forms share evidence.
- The counts that both classes back off at the lowest orders are pooled. A rare n-gram is
  therefore equally likely in both classes and adds no noise, regardless of text length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.frames import (
    broadcast_model,
    apply_text_udf,
    store,
    text_bytes,
    with_struct_fields,
)
from shoptrail.llm.logistic import minimise_logistic_loss, sigmoid
from shoptrail.llm.text_arrays import (
    NON_ALPHANUMERIC,
    PrefixHashes,
    TextArray,
    mix64,
    lengths_to_run_ids,
    run_sums,
)

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
STEM_BYTES = 6
# Multiple-testing correction: each of n tested n-grams needs a likelihood ratio of n to this power.
EVIDENCE_POWER = 0.75
# A distinctive n-gram is at least this many times as frequent in one class as in the other.
MIN_RATE_RATIO = 2.0
MIN_SPREAD = 1e-3

# Sorted keys and one row of values per key.
LookupTable = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the calibration that maps their log ratio to a score.

    For each order from 0, ``kept`` holds the per-class probability mass of the distinctive
    n-grams and ``backoffs`` the backoff weights of their contexts. The ``shared_*`` fields pool
    both classes' backed-off counts: per word, per stem and all its words, and in total.
    """

    kept: list[LookupTable]
    backoffs: list[LookupTable]
    shared_words: LookupTable
    shared_stems: LookupTable
    shared_total: float
    centre: float = 0.0
    spread: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0


def _hash_ngrams(
    texts: TextArray, order: int
) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Hash the n-gram ending at each word, and its context, for each order from 0.

    Also returns each text's word count. The empty context and the start of a text hash to 0.
    """
    words = texts.lowered().words(NON_ALPHANUMERIC)
    prefix_hashes = PrefixHashes(words.spellings.data)
    offsets = words.spellings.offsets
    stem_hashes = mix64(
        prefix_hashes.of(
            offsets[:-1], np.minimum(offsets[1:], offsets[:-1] + STEM_BYTES)
        )
    )
    word_hashes = mix64(prefix_hashes.of(offsets[:-1], offsets[1:]))
    text_starts = words.offsets[:-1][words.counts > 0]
    ngrams = [stem_hashes.view(np.int64), word_hashes.view(np.int64)]
    contexts = [np.zeros(len(word_hashes), np.int64)] * 2
    for _ in range(1, order):
        contexts.append(np.roll(ngrams[-1], 1))
        contexts[-1][text_starts] = 0
        ngrams.append((mix64(contexts[-1]) + word_hashes).view(np.int64))
    return ngrams, contexts, words.counts


def _extract_document_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's n-grams of one order. ``extended`` also includes the preceding word."""
    for batch in batches:
        for rows, texts in TextArray.of(batch["text"]).slices():
            ngrams, contexts, word_counts = _hash_ngrams(texts, max(order, 1) + 1)
            yield pa.record_batch(
                {
                    "content": batch["content"][rows].take(
                        lengths_to_run_ids(word_counts)
                    ),
                    "label": batch["label"][rows].take(lengths_to_run_ids(word_counts)),
                    "stem": ngrams[0],
                    "context": contexts[order],
                    "expression": ngrams[order],
                    "extended": ngrams[-1],
                }
            )


def _sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample deduplicated labelled texts by ``content`` hash, within both per-class limits."""
    texts = docs.select("doc_id", text_bytes().alias("text"))
    texts = texts.withColumn("content", F.xxhash64("text"))
    binary_labels = labels.select(
        "doc_id", (F.col("label") > 0).cast("int").alias("label")
    ).dropna()
    candidates = store(
        texts.select("doc_id", "content", F.length("text").alias("size"))
        .filter(F.col("size").between(1, max_bytes))
        .distinct()
        .join(binary_labels.distinct(), "doc_id")
        .groupBy("content", "size")
        .agg(F.max("label").alias("label"))
    )
    ordinary, toxic = (
        candidates.filter(F.col("label") == label)
        .orderBy("content")
        .limit(max_documents)
        for label in (0, 1)
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("label").orderBy("content"))
    selected = (
        ordinary.union(toxic)
        .withColumn("size", cumulative_size)
        .filter(F.col("size") <= max_bytes)
    )
    sample = texts.join(F.broadcast(selected), "content").select(
        "content", "label", "text"
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return store(sample.dropDuplicates(["content"]).repartition(num_partitions))


def _continuation_counts(sample: DataFrame, order: int) -> DataFrame:
    """Count each n-gram's continuations and contributing documents (``*_sources``) per class."""
    schema = "content bigint, label int, stem bigint, context bigint, expression bigint, extended bigint"
    ngram_cols = ["stem", "context", "expression"]
    class_aggs = [
        agg_expr
        for label, name in enumerate(CLASSES)
        for agg_expr in (
            F.sum(F.col("count") * (F.col("label") == label).cast("int")).alias(name),
            F.count_if(F.col("label") == label).alias(f"{name}_sources"),
        )
    ]
    return store(
        sample.mapInArrow(partial(_extract_document_ngrams, order=order), schema)
        .groupBy(*ngram_cols, "label", "extended")
        .agg(F.min("content").alias("source"))
        .groupBy(*ngram_cols, "label", "source")
        .count()
        .groupBy(*ngram_cols)
        .agg(*class_aggs)
    )


def _is_distinctive(counts: DataFrame) -> Column:
    """Test whether an n-gram's document counts differ significantly between the classes."""
    doc_counts = [F.col(f"{name}_sources") for name in CLASSES]
    combined_count = doc_counts[0] + doc_counts[1]
    *totals, num_tests = counts.agg(
        *map(F.sum, doc_counts), F.count_if(combined_count > 2)
    ).first()
    if not all(totals):
        return F.lit(False)
    log_likelihood_ratio = sum(
        F.when(
            observed > 0,
            observed * F.log(observed / combined_count * (sum(totals) / total)),
        ).otherwise(0)
        for observed, total in zip(doc_counts, totals)
    )
    rates = [observed / total for observed, total in zip(doc_counts, totals)]
    meets_rate_ratio = F.greatest(*rates) >= MIN_RATE_RATIO * F.least(*rates)
    return meets_rate_ratio & (
        log_likelihood_ratio > EVIDENCE_POWER * math.log(num_tests + 2)
    )


def _collect_lookup_table(df: DataFrame) -> LookupTable:
    keys, *values = (column.to_numpy() for column in df.toArrow().columns)
    order = np.argsort(keys)
    return keys[order], np.column_stack(values)[order]


def _apply_discount(counts: DataFrame) -> DataFrame:
    """Add ``*_kept``: each class's discounted count for distinctive n-grams, otherwise 0."""
    distinctive_flag = _is_distinctive(counts).cast("int")
    return counts.withColumns(
        {
            f"{name}_kept": distinctive_flag
            * F.greatest(F.col(name) - DISCOUNT, F.lit(0))
            for name in CLASSES
        }
    )


def _compute_probability_masses(level: DataFrame) -> tuple[LookupTable, LookupTable]:
    """Return each class's discounted probability per n-gram and backoff weight per context."""
    has_mass = F.col("ordinary_kept") + F.col("toxic_kept") > 0
    masses = [
        F.col(f"{name}_kept") / F.greatest(f"{name}_total", F.lit(1))
        for name in CLASSES
    ]
    contexts = level.groupBy("context").agg(
        *(F.sum(name).alias(f"{name}_total") for name in CLASSES),
        *(F.sum(f"{name}_kept").alias(f"{name}_kept") for name in CLASSES),
    )
    contexts = store(contexts.filter(has_mass))
    totals = contexts.drop("ordinary_kept", "toxic_kept")
    ngram_masses = (
        level.filter(has_mass).join(totals, "context").select("expression", *masses)
    )
    return _collect_lookup_table(ngram_masses), _collect_lookup_table(
        contexts.select("context", *(1 - mass for mass in masses))
    )


def _fit_language_models(sample: DataFrame, order: int) -> ToxicityModel:
    levels = [
        _apply_discount(_continuation_counts(sample, n)) for n in range(order + 1)
    ]
    ngram_masses, backoffs = map(list, zip(*map(_compute_probability_masses, levels)))
    backoff_count = sum(F.col(name) - F.col(f"{name}_kept") for name in CLASSES)
    stems, words = levels[:2]
    word_totals = words.groupBy("stem").agg(F.sum(backoff_count))
    shared_stems = _collect_lookup_table(
        stems.select("stem", backoff_count).join(word_totals, "stem")
    )
    shared_words = _collect_lookup_table(words.select("expression", backoff_count))
    return ToxicityModel(
        ngram_masses, backoffs, shared_words, shared_stems, shared_stems[1][:, 0].sum()
    )


def _lookup_values(
    table: LookupTable, query_keys: np.ndarray, default: float | list[float]
) -> np.ndarray:
    keys, values = table
    if not len(keys):
        return np.full((len(query_keys), values.shape[1]), default)
    encoded = pa.array(query_keys).dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy()
    positions = np.minimum(np.searchsorted(keys, distinct_keys), len(keys) - 1)
    distinct_values = np.where(
        (keys[positions] == distinct_keys)[:, None], values[positions], default
    )
    return distinct_values.take(encoded.indices.to_numpy(), axis=0)


def word_probabilities(
    texts: TextArray, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's per-class probability given its context, and each text's word count."""
    ngrams, contexts, word_counts = _hash_ngrams(texts, len(model.kept) - 1)

    def interpolate(order: int, lower_order_probs: np.ndarray) -> np.ndarray:
        backoff_weights = _lookup_values(model.backoffs[order], contexts[order], 1.0)
        return (
            _lookup_values(model.kept[order], ngrams[order], 0.0)
            + backoff_weights * lower_order_probs
        )

    # Unseen stems, and unseen words within a stem, get a pseudo-count of DISCOUNT.
    stem_counts, word_totals = np.hsplit(
        _lookup_values(model.shared_stems, ngrams[0], [DISCOUNT, 0]), 2
    )
    prob_given_stem = _lookup_values(model.shared_words, ngrams[1], DISCOUNT) / (
        word_totals + DISCOUNT
    )
    probabilities = (
        interpolate(0, stem_counts / (model.shared_total + DISCOUNT)) * prob_given_stem
    )
    for order in range(1, len(model.kept)):
        probabilities = interpolate(order, probabilities)
    return probabilities, word_counts


def _standardise_ratios(log_ratios: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Standardise log ratios against those of ordinary texts, compressing outliers with arcsinh."""
    return np.arcsinh((log_ratios - model.centre) / model.spread)


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Calibrate the score on the sample's labels with class-balanced logistic regression."""
    scored = score_toxicity(sample, model).filter(F.col("n_words") > 0)
    log_ratio = F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
    log_ratios, labels = _collect_lookup_table(scored.select(log_ratio, "label"))
    is_toxic = labels.ravel() == 1
    if is_toxic.all() or not is_toxic.any():
        return model
    median, p90 = np.quantile(log_ratios[~is_toxic], [0.5, 0.9]).tolist()
    # A text must not be penalised just for lacking n-grams distinctive of the ordinary class.
    backoff_log_ratio = sum(
        np.diff(np.log(backoff_weights)).sum()
        for _, backoff_weights in model.backoffs[:2]
    )
    centre = max(median, float(backoff_log_ratio))
    model = replace(model, centre=centre, spread=max(p90 - median, MIN_SPREAD))
    features = np.column_stack(
        [_standardise_ratios(log_ratios, model), np.ones(len(log_ratios))]
    )
    weights = 0.5 / np.where(is_toxic, is_toxic.mean(), 1 - is_toxic.mean())
    signed_features = features * np.where(is_toxic, 1, -1)[:, None]
    slope, intercept = minimise_logistic_loss(
        signed_features, penalty=0.1, weights=weights
    )
    return replace(model, slope=float(slope), intercept=float(intercept))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 2,
    max_documents: int = 20_000,
    max_bytes: int = 1 << 23,
) -> ToxicityModel:
    """Fit a model on the documents that have a ``label``: 0 for ordinary, above 0 for toxic.

    Whole texts are sampled by hash, up to ``max_documents`` and ``max_bytes`` per class, which
    also bounds the size of the broadcast model. Null labels, null ids and empty texts are
    ignored. Identical texts are deduplicated and count as toxic if any copy is labelled toxic.
    If either class has no examples, the model scores every text 0.5.
    """
    if order < 1:
        raise ValueError("order must be at least 1.")
    sample = _sample_training_documents(docs, labels, max_documents, max_bytes)
    return _calibrate_model(_fit_language_models(sample, order), sample)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if the score is at least ``threshold``.

    Also adds ``n_words`` and the per-word ``ordinary_log_likelihood`` and ``toxic_log_likelihood``.
    Null texts and texts without words score like a typical ordinary text. Long texts are not
    truncated. Rows are scored on their text alone, so null and duplicate ids have no effect. Input
    columns are preserved, except that those named above are replaced. Empty input returns no rows.
    """
    get_model = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: TextArray) -> tuple[np.ndarray, ...]:
        fitted_model = get_model()
        probabilities, word_counts = word_probabilities(texts, fitted_model)
        ordinary_ll, toxic_ll = (
            run_sums(log_probs, word_counts) / np.maximum(word_counts, 1)
            for log_probs in np.log(probabilities).T
        )
        standardised = np.where(
            word_counts > 0,
            _standardise_ratios(toxic_ll - ordinary_ll, fitted_model),
            0,
        )
        return (
            word_counts,
            ordinary_ll,
            toxic_ll,
            sigmoid(fitted_model.slope * standardised + fitted_model.intercept),
        )

    schema = (
        "n_words bigint, ordinary_log_likelihood double, toxic_log_likelihood double"
    )
    scored = with_struct_fields(
        docs, apply_text_udf(score_batch, f"{schema}, score double", text_bytes())
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
