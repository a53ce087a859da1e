from __future__ import annotations

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.suffix_dedup import find_duplicate_spans, remove_duplicate_spans
from shoptrail.llm.suffix_sort import sort_suffixes
from tests.helpers import values
from tests.llm import corpus


def reference_suffix_dedup(
    texts: list[str | None], window: int
) -> list[tuple[bytes, list]]:
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
                spans,
            )
        )
    return results


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=12, max_size=90), st.integers(1, 12), st.integers(1, 90))
def test_sorts_suffixes_lexicographically_within_groups(text, depth, group_size):
    starts = np.arange(len(text) - depth + 1)
    data = np.frombuffer(text.encode(), np.uint8)
    order, _ = sort_suffixes(data, starts, starts // group_size, depth)
    assert order.tolist() == sorted(
        starts, key=lambda start: (start // group_size, text[start:][:depth])
    )


def test_detects_hash_collision_and_retries_sort():
    data = np.frombuffer(b"baab", np.uint8)
    starts = np.array([0, 2])
    group_ids = np.zeros(2)
    # With base 1 the hash is the sum of the bytes, so "ba" and "ab" collide.
    with pytest.raises(ArithmeticError):
        sort_suffixes(data, starts, group_ids, 2, bases=[1])
    order, lcp_lengths = sort_suffixes(data, starts, group_ids, 2, bases=[1, 257])
    assert (order.tolist(), lcp_lengths.tolist()) == ([1, 0], [0, 0])


@pytest.mark.parametrize(
    ("window", "bucket_size"), [(100, 1024), (100, 2), (7, 3), (1, 1024)]
)
def test_duplicate_spans_match_reference(spark, window, bucket_size):
    rng = Random(window)
    shared_text = corpus.prose(rng, 60)
    other_text = corpus.prose(rng, 40)
    texts = [
        corpus.prose(rng, n) + shared_text + corpus.prose(rng, 20) for n in range(40)
    ]
    texts += [
        other_text,
        other_text,
        "z" * 99,
        "z" * 100,
        "z" * 101,
        "ho " * 400,
        *corpus.EDGE_CASE_TEXTS,
    ]
    texts += [
        shared_text[:60],
        shared_text[60:],
        "".join(rng.choices("ab", k=600)),
        other_text[::-1] * 3,
    ]
    result_df = find_duplicate_spans(
        corpus.make_documents_from_texts(spark, texts), window, bucket_size
    )
    assert values(result_df, "kept_bytes", "removed_spans", by="doc_id") == (
        reference_suffix_dedup(texts, window)
    )


def test_repeated_passages_query_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = values(
        queries.read_corpus_table(spark, data_dir, "documents"), "text", by="doc_id"
    )
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes),
        )
        for text, (kept_bytes, spans) in zip(texts, reference_suffix_dedup(texts, 100))
    ]
    result_df = queries.repeated_passages(spark, data_dir)
    assert values(
        result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256", by="doc_id"
    ) == [(*counts, digest.hexdigest()) for *counts, digest in expected]


def test_finds_duplicate_span_at_end_of_very_long_text(spark):
    long_text = corpus.prose(Random(1), 300_000)
    result_df = find_duplicate_spans(
        corpus.make_documents_from_texts(
            spark, [long_text + "|" + long_text[:200], "a" * 1_000_000]
        )
    )
    assert values(result_df, "kept_bytes", by="doc_id") == [
        (long_text + "|").encode(),
        b"a",
    ]


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text = corpus.prose(Random(2), 50)
    other_text = corpus.prose(Random(3), 50)
    rows = [
        (None, text),
        (9, text),
        (9, text),
        (4, "<" + other_text),
        (4, ">" + other_text),
        (None, None),
    ]
    docs = corpus.with_colliding_columns(
        corpus.make_documents(spark, rows), "kept_bytes"
    )
    records = corpus.collect_records(find_duplicate_spans(docs))
    corpus.assert_colliding_columns_preserved(records)
    assert Counter((row["doc_id"], len(row["kept_bytes"])) for row in records) == {
        (None, 0): 2,
        (9, len(text.encode())): 2,
        (4, len(other_text.encode()) + 1): 1,
        (4, 1): 1,
    }


def test_removal_respects_utf8_boundaries_and_drops_fully_duplicated_documents(spark):
    texts = ["é0123456789ä", "<ũ0123456789ö>", "0123456789", "", None, "clean"]
    docs = corpus.with_colliding_columns(
        corpus.make_documents_from_texts(spark, texts), "kept_bytes"
    )
    cleaned_df = remove_duplicate_spans(docs, min_bytes=10)
    assert cleaned_df.columns == docs.columns
    assert values(cleaned_df, "doc_id", "text", "kept_bytes", by="doc_id") == [
        (0, texts[0], "mine"),
        (1, "<>", "mine"),
        (3, "", "mine"),
        (4, None, "mine"),
        (5, "clean", "mine"),
    ]


def test_handles_empty_input(spark):
    assert (
        corpus.collect_records(
            remove_duplicate_spans(corpus.make_documents_from_texts(spark, []))
        )
        == []
    )
