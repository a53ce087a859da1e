from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.lm_scoring import score_documents
from tests.helpers import values
from tests.llm import corpus


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\n"]


def get_bit_contexts(text: str | None, depth: int) -> list[tuple[bytes, str, int]]:
    """Return (preceding bytes nearest first, preceding bits in the byte, bit) for each bit."""
    data = b"\n" * depth + b" ".join(tokenize(text))
    return [
        (
            data[pos - depth : pos][::-1],
            f"{data[pos]:08b}"[:bit_index],
            int(f"{data[pos]:08b}"[bit_index]),
        )
        for pos in range(depth, len(data))
        for bit_index in range(8)
    ]


def weighted_probability(bits: list[tuple[bytes, int]]) -> Fraction:
    """Compute the context-tree weighting (CTW) probability by definition, in exact arithmetic."""
    estimate = Fraction(1)
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in bits:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return estimate
    return (estimate + math.prod(map(weighted_probability, children.values()))) / 2


def test_scores_match_reference_context_tree_weighting(spark):
    train_texts = ["abra Cadabra abra", "abba  abba\tabba", None, "é abra"]
    texts = [*train_texts, "ABRA zebra", *corpus.EDGE_CASE_TEXTS]
    depth = 2
    trees = defaultdict(list)
    for text in train_texts:
        for context, prefix, bit in get_bit_contexts(text, depth):
            trees[prefix].append((context, bit))
    expected = [
        sum(
            math.log10(weighted_probability([*trees[prefix], (context, bit)]))
            - math.log10(weighted_probability(trees[prefix]))
            for context, prefix, bit in get_bit_contexts(text, depth)
        )
        for text in texts
    ]
    docs = corpus.with_colliding_columns(
        corpus.make_documents_from_texts(spark, texts), "score", "is_training"
    )
    scored_df = score_documents(
        docs, F.col("doc_id") < len(train_texts), depth, block_bytes=16
    )
    assert values(scored_df, "score", by="doc_id") == pytest.approx(expected, rel=1e-7)


def test_query_matches_unigram_baseline_and_compresses_held_out_text(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    rows = [
        (zlib.crc32(str(doc_id).encode()) % 7 == 2, tokenize(text))
        for doc_id, text in values(docs, "doc_id", "text", by="doc_id")
    ]
    counts = Counter(
        token for held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    records = corpus.collect_records(
        queries.language_model_scores(spark, data_dir).orderBy("doc_id")
    )
    assert [
        (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in records
    ] == [
        (held_out, len(tokens), sum(token in counts for token in tokens), total)
        for held_out, tokens in rows
    ]
    assert [row["base_score"] for row in records] == pytest.approx(
        [
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens)
            for _, tokens in rows
        ]
    )
    held_out_bpb = [row["bits_per_byte"] for row in records if row["held_out"]]
    assert 1 < sum(held_out_bpb) / len(held_out_bpb) < 2.6


def test_token_counts_include_long_texts_null_ids_and_duplicate_rows(spark):
    long_text = corpus.prose(Random(1), 400_000)
    docs = corpus.make_documents(
        spark, [(1, long_text), (2, "a b"), (2, "a b"), (None, "a new")]
    )
    scored_df = score_documents(docs, F.col("doc_id") > 0, depth=1)
    assert values(
        scored_df, "doc_id", "n_tokens", "n_known", "train_tokens", by="doc_id"
    ) == [
        (None, 3, 2, 400_007),
        (1, 400_001, 400_001, 400_007),
        (2, 3, 3, 400_007),
        (2, 3, 3, 400_007),
    ]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_documents(
        corpus.make_documents_from_texts(spark, ["two words", None]),
        F.lit(False),
        depth=1,
    )
    assert values(scored_df, "bits_per_byte") == pytest.approx([8, 8])
    assert values(scored_df, "base_score", "train_tokens") == [(0, 0), (0, 0)]


def test_handles_empty_input(spark):
    assert (
        corpus.collect_records(
            score_documents(
                corpus.make_documents_from_texts(spark, []), F.lit(True), depth=0
            )
        )
        == []
    )
