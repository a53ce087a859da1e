from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.fingerprints import (
    ENTROPY_SCALE,
    compare_texts,
    similarity_digest,
    digest_similarity,
    with_digests,
)
from shoptrail.llm.text_arrays import mix64
from tests.helpers import values
from tests.llm import corpus


def reference_digest(text: str | None) -> bytes:
    data = text.encode().ljust(32, b"\0") if text else b""
    windows = [data[start : start + 32] for start in range(len(data) - 31)]
    redundancy_scores = [
        sum(
            round(count * math.log2(count) * ENTROPY_SCALE)
            for count in Counter(window).values()
        )
        for window in windows
    ]
    window_ranges = (
        range(max(0, pos - 31), min(pos + 1, len(windows))) for pos in range(len(data))
    )
    votes = Counter(
        min(window_range, key=redundancy_scores.__getitem__)
        for window_range in window_ranges
    )
    features = list(
        dict.fromkeys(windows[start] for start in sorted(votes) if votes[start] >= 8)
    )
    bloom_filters = np.zeros((math.ceil(len(features) / 160), 2048), bool)
    for i, feature in enumerate(features):
        feature_hash = np.zeros(1, np.uint64)
        for chunk in np.frombuffer(feature, "<u8"):
            feature_hash = mix64(feature_hash + chunk + np.uint64(1))
        bloom_filters[
            i // 160, [int(feature_hash[0]) >> 11 * probe & 2047 for probe in range(5)]
        ] = True
    return np.packbits(bloom_filters).tobytes()


def compute_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = corpus.make_df(spark, pairs, one=pa.string(), other=pa.string())
    similarities = values(
        pairs_df.select(
            digest_similarity(similarity_digest("one"), similarity_digest("other"))
        ),
        "*",
    )
    assert (
        values(pairs_df.select(compare_texts("one", "other")["likenesses"][0]), "*")
        == similarities
    )
    return similarities


def test_digests_match_reference(spark):
    rng = Random(1)
    texts = [*corpus.EDGE_CASE_TEXTS, "a" * 31, "a" * 32, "a" * 33, "ho " * 200]
    texts += [corpus.prose(rng, n_words) for n_words in (2000, *range(1, 40))]
    rows = [(None, text) for text in texts] + [(1, texts[-1])] * 2
    docs = corpus.with_colliding_columns(corpus.make_documents(spark, rows), "digest")
    records = corpus.collect_records(with_digests(docs))
    corpus.assert_colliding_columns_preserved(records)
    assert [row["digest"] for row in records] == [
        reference_digest(text) for _, text in rows
    ]


@pytest.mark.parametrize("words", [400, 5_000, 200_000])
def test_similarity_approximates_overlap_fraction(spark, words):
    text = corpus.prose(Random(1), words)
    other_text = corpus.prose(Random(2), words)
    overlaps = [0, 0.25, 0.5, 0.9, 1]
    variants = [
        text[:split] + other_text[split:]
        for split in (int(overlap * len(text)) for overlap in overlaps)
    ]
    similarities = compute_similarities(
        spark,
        [(text, variant) for variant in variants]
        + [(variant, text) for variant in variants],
    )
    assert similarities[:5] == pytest.approx(overlaps, abs=0.1)
    assert similarities[5:] == pytest.approx(similarities[:5])


def test_similarity_is_robust_to_reordered_passages(spark):
    first = corpus.prose(Random(1), 200)
    second = corpus.prose(Random(2), 200)
    assert (
        compute_similarities(spark, [(first + second, f"new {second}{first}")])[0]
        > 0.85
    )


def test_similarity_of_identical_empty_and_short_texts(spark):
    pairs = [
        ("tiny", "tiny"),
        (None, ""),
        ("tiny", "tin"),
        ("", "tiny"),
        ("tiny", None),
    ]
    assert compute_similarities(spark, pairs) == [1, 1, 0, 0, 0]


def test_handles_empty_input(spark):
    assert (
        corpus.collect_records(
            with_digests(corpus.make_documents_from_texts(spark, []))
        )
        == []
    )
