from __future__ import annotations

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from shoptrail.llm import queries
from shoptrail.llm.simhash import (
    covering_positions,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.helpers import values
from tests.llm import corpus


def fingerprint_of(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(1, len(words) - 3)) if words
    ]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    majority_bits = (2 * votes.count("1") > len(hashes) for votes in zip(*hashes))
    return sum(
        is_set << 63 - bit_index for bit_index, is_set in enumerate(majority_bits)
    )


def reference_connected_components(
    n_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    component_ids = list(range(n_nodes))
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def reference_duplicate_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(len(fingerprints), edges)


@pytest.mark.parametrize(
    ("min_matches", "size"), [(4, 1), (4, 2), (4, 3), (4, 4), (5, 3), (8, 2)]
)
def test_covering_positions_cover_every_combination_of_matching_bytes(
    min_matches, size
):
    position_sets = covering_positions(min_matches, size)
    for matching_positions in combinations(range(8), min_matches):
        assert any(
            set(positions) <= set(matching_positions) for positions in position_sets
        )


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(4, 512), (4, 3), (1, 20), (7, 50)]
)
def test_connected_components_match_all_pairs_reference(spark, max_distance, cell_size):
    rng = Random(cell_size)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    for parents in [fingerprints] * 700 + [fingerprints[:1]] * 80:
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        fingerprints.append(rng.choice(parents) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = sorted(set(fingerprints))
    index_by_hex = {
        f"{fingerprint:016x}": i for i, fingerprint in enumerate(fingerprints)
    }
    fingerprints_df = corpus.make_df(
        spark, [(hex_value,) for hex_value in index_by_hex], fingerprint=pa.string()
    )
    edges = values(link_fingerprints(fingerprints_df, max_distance, cell_size), "*")
    assert reference_connected_components(
        len(fingerprints), [(index_by_hex[a], index_by_hex[b]) for a, b in edges]
    ) == (reference_duplicate_groups(fingerprints, max_distance))


def test_near_duplicate_groups_query_matches_all_pairs_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    doc_ids, texts = zip(*values(docs, "doc_id", "text", by="doc_id"))
    fingerprints = list(map(fingerprint_of, texts))
    assert values(queries.near_duplicate_groups(spark, data_dir), "*", by="doc_id") == [
        (doc_id, f"{fingerprint:016x}", doc_ids[root_index])
        for doc_id, fingerprint, root_index in zip(
            doc_ids, fingerprints, reference_duplicate_groups(fingerprints, 4)
        )
    ]


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = corpus.prose(Random(1), 100_000)
    texts = [*corpus.EDGE_CASE_TEXTS, "a B c d e", long_text, long_text + " more"]
    result_df = find_near_duplicates(
        corpus.with_colliding_columns(
            corpus.make_documents_from_texts(spark, texts), "fingerprint"
        )
    )
    fingerprints, component_ids = zip(
        *values(result_df, "fingerprint", "component_id", by="doc_id")
    )
    assert list(fingerprints) == [f"{fingerprint_of(text):016x}" for text in texts]
    assert component_ids == (0, 0, 0, 3, 4, 5, 6, 7, 7, 9, 9)


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    rows = [
        (None, "one"),
        (7, "ONE"),
        (5, "one"),
        (5, "one"),
        (5, "two"),
        (None, "no id"),
    ]
    rows += [(None, "no id"), (8, None), (9, "")]
    docs = corpus.with_colliding_columns(
        corpus.make_documents(spark, rows), "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    corpus.assert_colliding_columns_preserved(corpus.collect_records(deduplicated_df))
    assert values(deduplicated_df, "doc_id", "text", by=["doc_id", "text"]) == [
        (None, "no id"),
        (5, "one"),
        (5, "two"),
        (8, None),
    ]
    component_ids = values(
        find_near_duplicates(docs), "component_id", by="component_id"
    )
    assert component_ids == [None, None, 5, 5, 5, 5, 5, 8, 8]


def test_handles_empty_input(spark):
    assert (
        corpus.collect_records(
            find_near_duplicates(corpus.make_documents_from_texts(spark, []))
        )
        == []
    )
