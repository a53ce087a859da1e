from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest

from shoptrail.llm import queries
from shoptrail.llm.decontamination import find_contamination, remove_contamination
from tests.helpers import values
from tests.llm import corpus


def make_benchmark(spark, items: list[tuple]):
    return corpus.make_df(spark, items, item_id=pa.int64(), text=pa.string())


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_decontamination(texts, items, min_words=10, coverage=1.0) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        ngram_size = min(min_words, math.ceil(coverage * len(words)))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            ngram_index[words[start : start + ngram_size]].add(str(item_id))
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for ngram_size in ngram_sizes:
            for start in range(len(words) - ngram_size + 1):
                if words[start : start + ngram_size] in ngram_index:
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids |= ngram_index[words[start : start + ngram_size]]
        results.append((len(words), len(hit_positions), sorted(item_ids)))
    return results


@pytest.mark.parametrize(
    ("min_words", "coverage", "part_bytes"),
    [(10, 1.0, 10**6), (5, 1.0, 400), (6, 0.6, 10**6)],
)
def test_find_contamination_matches_reference(spark, min_words, coverage, part_bytes):
    rng = Random(min_words)

    def random_text(n_words: int) -> str:
        words = rng.choices(["a", "A", "b", "c", "é", "7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id, random_text(rng.randint(3, 18))) for item_id in range(40)]
    items += [(40, items[0][1]), (1, "x y"), (41, None), (42, "?!"), items[2]]
    excerpts = [text[: rng.randint(5, 60)] for _, text in items[:40]]
    texts = [f"{random_text(20)}new {excerpt}{random_text(9)}" for excerpt in excerpts]
    texts += ["x", "y", "x y", *corpus.EDGE_CASE_TEXTS]
    docs = corpus.make_documents_from_texts(spark, texts)
    result_df = find_contamination(
        docs, make_benchmark(spark, items), min_words, coverage, part_bytes
    )
    assert values(result_df, "n_words", "n_hit", "item_ids", by="doc_id") == (
        reference_decontamination(texts, items, min_words, coverage)
    )


def test_benchmark_overlap_query_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = values(
        queries.read_corpus_table(spark, data_dir, "documents"), "text", by="doc_id"
    )
    items = values(
        queries.read_corpus_table(spark, data_dir, "benchmark"), "item_id", "text"
    )
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in reference_decontamination(texts, items)
    ]
    overlap = values(queries.benchmark_overlap(spark, data_dir), "*", by="doc_id")
    assert [row[1:6] for row in overlap] == expected
    assert any(row[-1] for row in expected)


def test_reports_spans_and_longest_match_for_edge_case_rows(spark):
    long_text = corpus.prose(Random(1), 300_000)
    rows = [(1, "É: One, two three four! five"), (None, "nameless")]
    rows += [(2, f"{long_text} two three")] * 2
    docs = corpus.with_colliding_columns(
        corpus.make_documents(spark, rows), "n_hit", "item_ids"
    )
    items = [(10, "zero one two three four"), (9, "three four"), (None, "nameless")]
    benchmark_df = make_benchmark(spark, items)
    null_id_row, short_row, *duplicate_rows = corpus.collect_records(
        find_contamination(docs, benchmark_df, 2).orderBy("doc_id")
    )
    corpus.assert_colliding_columns_preserved([null_id_row, short_row, *duplicate_rows])
    assert (
        null_id_row["n_hit"],
        null_id_row["item_ids"],
        null_id_row["clean_text"],
    ) == (1, [], "")
    assert (short_row["longest_match"], short_row["item_ids"]) == (4, ["10", "9"])
    assert (short_row["hit_spans"], short_row["clean_text"]) == (
        [{"start": 4, "stop": 23}],
        "É: ! five",
    )
    assert [row["clean_text"] for row in duplicate_rows] == [f"{long_text} "] * 2


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    texts = ["a b keep this", "a b gone", "clean", "", None]
    docs = corpus.with_colliding_columns(
        corpus.make_documents_from_texts(spark, texts), "n_hit"
    )
    cleaned_df = remove_contamination(docs, make_benchmark(spark, [(1, "A. B.")]))
    assert cleaned_df.columns == docs.columns
    assert values(cleaned_df, "text", "n_hit", by="doc_id") == [
        (text, "mine") for text in (" keep this", "clean", "", None)
    ]


def test_handles_empty_inputs(spark):
    docs = corpus.make_documents_from_texts(spark, ["a b"])
    empty_docs = corpus.make_documents_from_texts(spark, [])
    result_df = find_contamination(docs, make_benchmark(spark, []))
    assert values(result_df, "n_words", "n_hit") == [(2, 0)]
    assert (
        corpus.collect_records(
            find_contamination(empty_docs, make_benchmark(spark, [(1, "a")]))
        )
        == []
    )
