"""Similarity digests built from a text's statistically improbable features.

A *feature* is a window of bytes. Under any memoryless source, a window of ``n`` bytes with
empirical entropy ``H`` has probability at most ``2 ** (-n * H)``, so windows are ranked by entropy.
Each sliding group of consecutive windows awards a point to its least probable window, and windows
with enough points are selected. Selection is local, so a passage has the same features wherever it
appears. Features are inserted into a sequence of small Bloom filters, and two digests are compared
by the bit overlap of their filters.

Digests depend only on the text, so they are comparable across corpora and runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from shoptrail.llm.frames import apply_text_udf, text_bytes
from shoptrail.llm.text_arrays import (
    TextArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    sliding_argmin,
)

SLOT_BITS = 11
FILTER_BITS = 1 << SLOT_BITS
FILTER_BYTES = FILTER_BITS // 8
NUM_HASHES = 5
FEATURES_PER_FILTER = 160

ENTROPY_SCALE = 1 << 12
EXCLUDED_RANK = (1 << 32) - 1
# An overlap is significant only if it is this many standard deviations above the chance overlap.
SIGNIFICANCE_THRESHOLD = 4
FILTER_PAIR_BATCH_SIZE = 1 << 14


def _rolling_entropy_scores(data: np.ndarray, width: int) -> np.ndarray:
    """Return the sum of ``c * log2(c)`` over each window's byte counts (lower is higher entropy).

    The rolling sum uses integer arithmetic, so a window's score is independent of preceding bytes.
    """
    counts = np.arange(width + 1)
    terms = np.rint(counts * np.log2(np.maximum(counts, 1)) * ENTROPY_SCALE).astype(
        np.int64
    )
    padded = np.concatenate([np.zeros(width, np.uint8), data])
    outgoing_matches, incoming_matches = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, width):
        is_match = (padded[lag:] == padded[:-lag]).view(np.uint8)
        outgoing_matches += is_match[: len(data)]
        incoming_matches += is_match[width - lag :]
    deltas = np.diff(terms)
    return (
        terms[width]
        + np.cumsum(deltas[incoming_matches] - deltas[outgoing_matches])[width - 1 :]
    )


def _select_feature_windows(
    texts: TextArray, width: int, min_points: int
) -> np.ndarray:
    """Return the start offsets of the windows selected as features.

    A window must be the least probable in at least ``min_points`` groups of ``width`` windows.
    """
    ranks = np.full(len(texts.data) + width - 1, EXCLUDED_RANK)
    ranks[width - 1 : len(texts.data)] = _rolling_entropy_scores(texts.data, width)
    ranks[concat_ranges(texts.offsets, np.full(len(texts.offsets), width - 1))] = (
        EXCLUDED_RANK
    )
    argmins = sliding_argmin(ranks, width)
    run_starts = np.flatnonzero(run_start_mask(argmins))
    return argmins[
        run_starts[np.diff(run_starts, append=len(argmins)) >= min_points]
    ] - (width - 1)


def _compute_digests(texts: TextArray, width: int, min_points: int) -> pa.Array:
    if not len(texts.data):
        return texts.to_arrow()
    pad_lengths = np.where(texts.lengths > 0, np.maximum(width - texts.lengths, 0), 0)
    padded = np.insert(texts.data, np.repeat(texts.offsets[1:], pad_lengths), 0)
    texts = TextArray(padded, texts.offsets + lengths_to_offsets(pad_lengths))

    starts = _select_feature_windows(texts, width, min_points)
    hashes = np.zeros(len(starts), np.uint64)
    text_idx = texts.owner_of(starts)
    for chunk in sliding_window_view(texts.data, width)[starts].view("<u8").T:
        hashes = mix64(hashes + chunk + np.uint64(1))
    sort_order = np.lexsort((hashes, text_idx))
    unique_idx = np.sort(
        sort_order[run_start_mask(text_idx[sort_order], hashes[sort_order])]
    )
    hashes = hashes[unique_idx]
    text_idx = text_idx[unique_idx]

    feature_counts = np.bincount(text_idx, minlength=len(texts))
    filter_offsets = lengths_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_idx = (
        filter_offsets[text_idx]
        + concat_ranges(0, feature_counts) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for probe in range(NUM_HASHES):
        bits[
            filter_idx, hashes.view(np.int64) >> probe * SLOT_BITS & FILTER_BITS - 1
        ] = True
    return TextArray(np.packbits(bits), filter_offsets * FILTER_BYTES).to_arrow()


def _make_digest_fn(width: int, min_points: int) -> Callable[[TextArray], pa.Array]:
    if width % 8 or not 1 <= min_points <= width <= 256:
        raise ValueError(
            "width must be a multiple of 8 up to 256, and min_points 1 to width."
        )
    return partial(_compute_digests, width=width, min_points=min_points)


def similarity_digest(
    text: str | Column = "text", width: int = 32, min_points: int = 8
) -> Column:
    """Return the digest of the full text as concatenated 256-byte Bloom filters.

    For long texts, the digest is about a tenth of the input size. Features are ``width`` bytes
    long. A null or empty text has an empty digest; any other text has at least one feature, which
    is the text itself if it is shorter than ``width``. Ties between windows go to the earlier one,
    and features are deduplicated within each text.
    """
    digest_fn = _make_digest_fn(width, min_points)
    return apply_text_udf(
        lambda texts: [digest_fn(texts)], "digest binary", text_bytes(text)
    )["digest"]


def _unpack_filters(digest: bytes) -> np.ndarray:
    return np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BYTES // 8)


def _popcount(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=-1, dtype=np.float64)


def compare_digests(one: bytes, other: bytes) -> float:
    """Return the fraction of both digests' set bits found in the other's best-matching filter.

    The overlap expected by chance between unrelated filters is subtracted. Identical digests score
    1, even if empty, and an empty digest scores 0 against any non-empty one.
    """
    if one == other or not (one and other):
        return float(one == other)
    left = _unpack_filters(one)
    right = _unpack_filters(other)
    right_bits, left_matched = _popcount(right), 0.0
    right_best = np.zeros(len(right))
    right_fill = right_bits / FILTER_BITS
    batch_size = max(1, FILTER_PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), batch_size):
        batch = left[start : start + batch_size, None]
        left_fill = _popcount(batch) / FILTER_BITS
        expected = left_fill * right_bits
        excess = _popcount(batch & right) - expected
        is_significant = (
            excess
            > SIGNIFICANCE_THRESHOLD
            * np.sqrt(expected * (1 - left_fill) * (1 - right_fill))
            + 1
        )
        overlap = excess * is_significant / (1 - np.maximum(left_fill, right_fill))
        left_matched += overlap.max(axis=1).sum()
        right_best = np.maximum(right_best, overlap.max(axis=0))
    return min(
        1.0,
        (left_matched + right_best.sum()) / (_popcount(left).sum() + right_bits.sum()),
    )


def digest_similarity(one: Column, other: Column) -> Column:
    """Return the similarity of two digest columns, from 0 to 1.

    The score approximates the fraction of shared text. It is symmetric, and a null digest is
    treated as empty.
    """

    def compare_batch(left: TextArray, right: pa.Array) -> tuple[list[float]]:
        return (
            list(map(compare_digests, left.to_arrow().to_pylist(), right.to_pylist())),
        )

    return apply_text_udf(compare_batch, "likeness double", one, text_bytes(other))[
        "likeness"
    ]


def compare_texts(
    text: str | Column, *others: str | Column, width: int = 32, min_points: int = 8
) -> Column:
    """Return a struct of all ``digests`` and the first text's similarity to each of the others.

    The similarities are in the ``likenesses`` field. Equivalent to ``similarity_digest`` followed
    by ``digest_similarity``, but uses one Python worker instead of a chain of them.
    """
    digest_fn = _make_digest_fn(width, min_points)

    def compare_batch(texts: TextArray, *other_texts: pa.Array) -> tuple[list, list]:
        rows = list(
            zip(
                *(
                    digest_fn(array).to_pylist()
                    for array in (texts, *map(TextArray.of, other_texts))
                )
            )
        )
        return rows, [
            [compare_digests(first, other) for other in rest] for first, *rest in rows
        ]

    schema = "digests array<binary>, likenesses array<double>"
    return apply_text_udf(compare_batch, schema, *map(text_bytes, (text, *others)))


def with_digests(docs: DataFrame, width: int = 32, min_points: int = 8) -> DataFrame:
    """Add or replace the ``digest`` column with each text's digest, without a shuffle.

    Rows are processed independently, so null and duplicate IDs have no effect. Empty input returns
    an empty DataFrame.
    """
    return docs.withColumn("digest", similarity_digest("text", width, min_points))
