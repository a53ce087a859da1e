from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
    plan_best_fit,
)
from shoptrail.llm.text_arrays import TextArray
from shoptrail.llm.tokenizing import CachingWordEncoder
from tests.helpers import values
from tests.llm import corpus

FRAGMENTS = [
    *" \n\t'.1aé×жǅ\u00a0\u0085\u2003\x1c語😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(queries.default_tokenizer_path()))


@pytest.fixture(scope="module")
def word_encoder() -> CachingWordEncoder:
    return CachingWordEncoder(
        queries.default_tokenizer_path().read_text(encoding="utf-8")
    )


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    fills: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_contiguous_bin_fills(placements: list[tuple[int, int, int]]) -> list[int]:
    fills: dict[int, int] = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 33))
def test_plan_matches_reference_best_fit_decreasing(lengths, capacity):
    placements = [
        (
            run.first_bin + n // run.per_bin,
            run.filled + n % run.per_bin * run.length,
            run.length,
        )
        for run in plan_best_fit(Counter(lengths), capacity)
        for n in range(run.end_rank - run.first_rank)
    ]
    assert get_contiguous_bin_fills(placements) == reference_bin_fills(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    assert len(plan_best_fit(histogram, 2048)) < 20_000


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
    )
)
def test_word_encoder_matches_full_text_tokenization(tokenizer, word_encoder, texts):
    encoded = word_encoder.encode(TextArray.of(pa.array(texts))).to_arrow().to_pylist()
    assert [[*np.frombuffer(token_ids, "<u4"), 0] for token_ids in encoded] == [
        encode_with_eos(tokenizer, text) for text in texts
    ]


def test_query_chunks_and_packs_all_documents(spark, tokenizer, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    for doc_id, text in values(docs, "doc_id", "text", by="doc_id"):
        token_ids = np.array(encode_with_eos(tokenizer, text), "<u4")
        for piece_index, stop in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(0, stop - 2048)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    zlib.crc32(token_ids[start:stop]),
                )
            )
    packed_rows = values(
        queries.packed_pieces(spark, data_dir), "*", by=["doc_id", "piece"]
    )
    assert [row[:5] for row in packed_rows] == expected
    assert get_contiguous_bin_fills(
        [(row[5], row[6], row[3]) for row in packed_rows]
    ) == (reference_bin_fills([row[3] for row in expected], 2048))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_documents_round_trip_through_packed_sequences(spark, name):
    tokenizer_path = queries.default_tokenizer_path().with_name(name)
    rows = [
        *enumerate(
            [*corpus.EDGE_CASE_TEXTS, corpus.prose(Random(1), 100_000), " a" * 255]
        )
    ]
    rows += [(None, "no id"), *[(99, "again")] * 300]
    pieces_df = tokenize_and_chunk(
        corpus.with_colliding_columns(corpus.make_documents(spark, rows), "ids"),
        tokenizer_path,
        256,
    )
    packed_df = pack_pieces(corpus.with_colliding_columns(pieces_df, "offset"), 256)
    corpus.assert_colliding_columns_preserved(corpus.collect_records(packed_df))

    unpacked_pieces = [
        (
            piece["piece"],
            piece["doc_id"],
            sequence["ids"][4 * piece["offset"] :][: 4 * piece["length"]],
        )
        for sequence in corpus.collect_records(assemble_sequences(packed_df))
        for piece in sequence["pieces"]
    ]
    actual = defaultdict(list)
    expected = defaultdict(list)
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for _, doc_id, token_ids in sorted(unpacked_pieces, key=lambda piece: piece[0]):
        actual[doc_id] += np.frombuffer(token_ids, "<u4").tolist()
    for doc_id, text in rows:
        expected[doc_id] += encode_with_eos(tokenizer, text)
    assert actual == expected


def test_raises_on_oversized_or_null_piece_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            corpus.make_df(spark, [(9,), (None,), (8,)], length=pa.int64()), capacity=8
        )


def test_handles_empty_input(spark):
    pieces_df = tokenize_and_chunk(
        corpus.make_documents_from_texts(spark, []), queries.default_tokenizer_path()
    )
    assert corpus.collect_records(pack_pieces(pieces_df)) == []
