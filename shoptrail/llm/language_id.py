"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its n-grams. All filters use the same hash functions and are
interleaved, with one bit per language in each slot, so a few lookups give the bitmask of all
languages containing an n-gram. The predicted language is the one that contains the largest
fraction of a text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.frames import (
    broadcast_model,
    apply_text_udf,
    store,
    with_struct_fields,
)
from shoptrail.llm.text_arrays import (
    BYTE_BITS,
    NON_ALPHANUMERIC,
    SPACE,
    TextArray,
    mix64,
    lengths_to_run_ids,
)

UNDETERMINED = "und"
NON_LETTERS = NON_ALPHANUMERIC + b"0123456789"
NUM_HASHES = 3
SLOTS_PER_NGRAM = 8
COUNT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters: bit ``i % 8`` of ``slices[i // 8]`` is for ``languages[i]``."""

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    orders: tuple[int, ...]


def _extract_ngrams(texts: TextArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the lowercased words, and the count per text."""
    lowered = TextArray.of(pc.utf8_lower(texts.to_arrow().view(pa.large_string())))
    normalised = lowered.words(NON_LETTERS).joined()
    return normalised.grams(length, SPACE), normalised.lengths


def _ngram_suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (1 << 8 * order) - 1


def _hash_slots(ngrams: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    """Compute each n-gram's slots by double hashing. ``num_slots`` must be a power of two."""
    hashes = mix64(ngrams).view(np.int64)
    stride = hashes >> 32 | 1
    return ((hashes + probe * stride) & num_slots - 1 for probe in range(NUM_HASHES))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = TextArray.of(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            partial_counts = [
                np.unique(_extract_ngrams(chunk, max(orders))[0], return_counts=True)
                for _, chunk in texts.slices(COUNT_BATCH_SIZE)
            ]
            longest_ngrams, counts = map(np.concatenate, zip(*partial_counts))
            for order in orders:
                ngrams, inverse = np.unique(
                    _ngram_suffixes(longest_ngrams, order), return_inverse=True
                )
                totals = np.bincount(inverse, counts, len(ngrams)).astype(np.int64)
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": languages, "gram": ngrams, "count": totals}
                )


def _build_language_filter(ngrams: pa.Table, num_slots: int) -> pa.Table:
    bits = np.zeros(num_slots, bool)
    for slots in _hash_slots(ngrams["gram"].to_numpy(), num_slots):
        bits[slots] = True
    return pa.table({"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]})


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (3, 4, 5),
    min_rate: float = 1e-6,
    max_rate_ratio: float = 4.0,
    max_bytes: int = 1 << 26,
) -> LanguageBloomFilters:
    """Fit one Bloom filter per ``lang`` on the full ``text`` of all labelled documents.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_rate``,
    unless it is more than ``max_rate_ratio`` times as frequent in another language. This stops
    quotations and noise from saturating the filters as the corpus grows, and limits each filter to
    ``1 / min_rate`` n-grams. The filters use at most ``max_bytes`` in total; smaller filters have
    a higher false positive rate.

    Rows with a null ``lang`` or no words are ignored, and duplicate rows are counted each time.
    Empty input returns a model with no languages.
    """
    if not all(1 <= order <= 7 for order in orders):
        raise ValueError("N-grams must be 1 to 7 bytes long.")
    labelled_df = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    counts_df = store(
        labelled_df.mapInArrow(
            partial(_count_ngrams, orders=orders),
            "lang string, gram bigint, count bigint",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    totals_df = store(counts_df.groupBy("lang").agg(F.sum("count").alias("total")))
    num_slices = (totals_df.count() + 7) // 8
    max_slots = max_bytes // max(1, num_slices)
    if max_slots < 1024:
        raise ValueError(
            f"{max_bytes} bytes cannot hold filters for so many languages."
        )

    rate = F.col("count") / F.col("total")
    selected_df = store(
        counts_df.join(F.broadcast(totals_df), "lang")
        .filter(rate >= min_rate)
        .withColumn("top_rate", F.max(rate).over(Window.partitionBy("gram")))
        .filter(rate * max_rate_ratio >= F.col("top_rate"))
        .select("lang", "gram")
    )
    max_ngrams = selected_df.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    num_slots = 1 << min(
        (SLOTS_PER_NGRAM * max_ngrams).bit_length(), max_slots.bit_length() - 1
    )
    filters_df = selected_df.groupBy("lang").applyInArrow(
        lambda ngrams: _build_language_filter(ngrams, num_slots),
        "lang string, bits binary",
    )

    languages = []
    fp_rates = []
    slices = np.zeros((num_slices, num_slots), np.uint8)
    for i, (language, packed) in enumerate(sorted(filters_df.collect())):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        slices[i // 8] |= bits << i % 8
        languages.append(language)
        fp_rates.append(bits.mean() ** NUM_HASHES)
    return LanguageBloomFilters(languages, slices, np.array(fp_rates), tuple(orders))


def compute_language_scores(
    texts: TextArray, filters: LanguageBloomFilters
) -> np.ndarray:
    """Estimate the fraction of each text's n-grams that each language contains."""
    longest_ngrams, counts = _extract_ngrams(texts, max(filters.orders))
    row_offsets = lengths_to_run_ids(counts) * 256
    mask_histograms = np.zeros((len(filters.slices), len(texts) * 256))
    for order in filters.orders:
        slots = list(
            _hash_slots(_ngram_suffixes(longest_ngrams, order), filters.slices.shape[1])
        )
        for histogram, filter_slice in zip(mask_histograms, filters.slices):
            masks = np.bitwise_and.reduce([filter_slice[probe] for probe in slots])
            histogram += np.bincount(row_offsets + masks, minlength=len(histogram))
    hits = np.hstack(
        [histogram.reshape(-1, 256) @ BYTE_BITS for histogram in mask_histograms]
    )
    num_lookups = np.maximum(counts * len(filters.orders), 1)[:, None]
    fp_rates = filters.false_positive_rates
    return (hits[:, : len(fp_rates)] / num_lookups - fp_rates) / np.maximum(
        1 - fp_rates, 1e-9
    )


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams found in that language.

    Null texts and texts with no letters get ``und`` and a score of 0, as do all texts if the model
    has no languages. Long texts are not truncated, and ties go to the language that sorts first.
    Each prediction depends only on the row's text. Input columns are preserved, except that
    existing ``lang_pred`` and ``score`` columns are replaced. Empty input returns an empty
    DataFrame.
    """
    get_filters = broadcast_model(docs.sparkSession, filters)

    def predict(
        texts: TextArray, has_letter: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        model = get_filters()
        if not model.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        scores = compute_language_scores(texts, model)
        is_scorable = np.asarray(has_letter)
        predictions = np.array(model.languages, object)[scores.argmax(axis=1)]
        return (
            np.where(is_scorable, predictions, UNDETERMINED),
            scores.max(axis=1).clip(0, 1) * is_scorable,
        )

    text = F.make_valid_utf8("text")
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return with_struct_fields(
        docs,
        apply_text_udf(predict, "lang_pred string, score double", text, has_letter),
    )
