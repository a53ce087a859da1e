"""Near-duplicate detection by SimHash, with a byte-position inverted index and a count filter.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index holds a posting list of fingerprints for each (position, byte). A pair's match count is the
number of posting lists that contain both; the exact distance is computed only for pairs whose
count reaches the guaranteed minimum.

The index is partitioned into *cells* by the values of a few bytes, chosen so that every
near-duplicate pair shares at least one cell. Oversized cells are split into *tiles* of bounded
size. Each tile emits one edge per component member instead of all matching pairs.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoptrail.llm.frames import (
    apply_text_udf,
    row_key,
    salted_left_join,
    store,
    text_bytes,
)
from shoptrail.llm.text_arrays import (
    BYTE_BITS,
    TextArray,
    lengths_to_run_ids,
    concat_ranges,
)
from shoptrail.operators.graph import connected_components
from shoptrail.operators.skew import Measure, with_group_totals

SEED = 42
BYTE_POSITIONS = range(8)


def _compute_fingerprints(texts: TextArray, shingle_words: int) -> tuple[np.ndarray]:
    words = texts.lowered().words()
    spaced = words.spaced()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    starts = spaced.offsets[first_words]
    stops = spaced.offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    data = spaced.data.tobytes()
    spans = zip(starts.data, stops.data)
    hashes = np.fromiter(
        (xxh64_intdigest(data[a:b], SEED) for a, b in spans), "<u8", len(first_words)
    )

    bin_offsets = lengths_to_run_ids(shingle_counts) * 256
    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        byte_counts = np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        bit_counts.append(byte_counts.reshape(-1, 256) @ BYTE_BITS)
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return (np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel(),)


def simhash(text: str | Column = "text", shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of a text as 16 hexadecimal digits.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in the XXH64 of more than half of the shingles. A text shorter than ``shingle_words`` forms a
    single shingle. Null texts and texts without words have fingerprint zero.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return F.format_string(
        "%016x", apply_text_udf(fingerprint_fn, "bits bigint", text_bytes(text))["bits"]
    )


def covering_positions(min_matches: int, size: int) -> list[tuple[int, ...]]:
    """Greedily pick sets of ``size`` byte positions so any ``min_matches`` positions contain one."""
    uncovered, chosen = [
        set(shared) for shared in combinations(BYTE_POSITIONS, min_matches)
    ], []
    while uncovered:
        best = max(
            combinations(BYTE_POSITIONS, size),
            key=lambda positions: sum(
                shared.issuperset(positions) for shared in uncovered
            ),
        )
        chosen.append(best)
        uncovered = [shared for shared in uncovered if not shared.issuperset(best)]
    return chosen


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the edges and return the smallest node of each node's component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _link_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    """Return edges from a tile's fingerprints to the roots of their components in that tile."""
    fingerprints = tile["fingerprint"]
    byte_matrix = np.frombuffer(
        bytes.fromhex("".join(fingerprints.to_pylist())), np.uint8
    ).reshape(-1, 8)
    size = len(byte_matrix)
    bits = byte_matrix.view(np.uint64).ravel()

    match_counts = np.zeros(size * size, np.uint8)
    num_constant_bytes = 0
    for byte in byte_matrix.T:
        postings = np.argsort(byte, kind="stable")
        sorted_bytes = byte[postings]
        if sorted_bytes[0] == sorted_bytes[-1]:
            num_constant_bytes += 1
            continue
        next_entry = np.arange(1, size + 1)
        num_following = (
            np.searchsorted(sorted_bytes, sorted_bytes, "right") - next_entry
        )
        match_counts[
            np.repeat(postings * size, num_following)
            + postings[concat_ranges(next_entry, num_following)]
        ] += 1

    min_matches = max(0, len(BYTE_POSITIONS) - max_distance - num_constant_bytes)
    src, dst = np.divmod(np.flatnonzero(match_counts >= min_matches), size)
    is_near = np.bitwise_count(bits[src] ^ bits[dst]) <= max_distance
    roots = _union_components(np.arange(size), src[is_near], dst[is_near])
    non_roots = np.flatnonzero(roots != np.arange(size))
    return pa.table(
        {
            "one": fingerprints.take(non_roots),
            "other": fingerprints.take(roots[non_roots]),
        }
    )


def _assign_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return one row per fingerprint and cell, targeting a mean cell size up to ``cell_size``."""
    min_matches = len(BYTE_POSITIONS) - max_distance
    cell_bits = (fingerprints.count() // cell_size).bit_length()
    key_bytes = min(min_matches, max(1, math.ceil(cell_bits / 8)))

    def build_cell_id(index: int, positions: tuple[int, ...]) -> Column:
        digits = F.concat(
            *(F.substring("fingerprint", 2 * pos + 1, 2) for pos in positions)
        )
        value = F.conv(digits, 16, -10).cast("bigint").bitwiseAND((1 << cell_bits) - 1)
        return value + (index << cell_bits)

    cell_ids = [
        build_cell_id(*item)
        for item in enumerate(covering_positions(min_matches, key_bytes))
    ]
    return fingerprints.select(
        "fingerprint", F.explode(F.array(*cell_ids)).alias("cell")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, cell_size: int = 512
) -> DataFrame:
    """Return edges between distinct fingerprints that preserve the near-duplicate components.

    Cells larger than twice ``cell_size`` are hash-partitioned into chunks, and each pair of chunks
    forms a tile. No pair is skipped, so ``cell_size`` does not affect the components.
    """
    if not 0 <= max_distance < len(BYTE_POSITIONS):
        raise ValueError(
            "max_distance must lie between 0 and 7 for any byte to be sure to agree."
        )
    entries = _assign_cells(fingerprints, max_distance, cell_size)
    oversized_cells = (
        entries.groupBy("cell").count().filter(F.col("count") > 2 * cell_size)
    )
    chunk_counts = store(
        oversized_cells.select(
            "cell", F.ceil(F.col("count") / cell_size).alias("chunks")
        )
    )

    num_chunks = F.coalesce("chunks", F.lit(1))
    own_chunk = F.col("own")
    partner_chunk = F.col("partner")
    return (
        entries.join(chunk_counts, "cell", "left")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), num_chunks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .filter((own_chunk != partner_chunk) | (num_chunks == 1))
        .withColumn(
            "tile",
            F.least(own_chunk, partner_chunk) * num_chunks
            + F.greatest(own_chunk, partner_chunk),
        )
        .select("cell", "tile", "fingerprint")
        .groupBy("cell", "tile")
        .applyInArrow(
            lambda tile: _link_tile(tile, max_distance), "one string, other string"
        )
    )


def _find_fingerprint_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint, and the canonical document for each fingerprint.

    The canonical document (``leader``) is the first in the fingerprint's connected component.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = store(docs.select("doc_id", row_key().alias("key"), fingerprint))
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "key")
    distinct_fingerprints = store(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    labelled = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    canonical_docs = with_group_totals(
        labelled.withColumn("component", F.coalesce("component", "fingerprint")),
        ["component"],
        {"leader": Measure(F.min, F.col("first"))},
        salt_by="fingerprint",
    )
    return doc_fingerprints, canonical_docs


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest ``doc_id`` in the connected component,
    including the document itself.

    Null and empty texts have fingerprint zero and are linked like any others. Long texts are not
    truncated. Every input row is returned, including duplicates. ``component_id`` is null only if
    every id in the component is null. Empty input returns an empty result.
    """
    doc_fingerprints, canonical_docs = _find_fingerprint_components(
        docs, shingle_words, max_distance
    )
    components = canonical_docs.select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    clustered = salted_left_join(
        doc_fingerprints, components, "fingerprint", F.col("key")
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with all its columns.

    The row with the smallest ``doc_id`` is kept, with ties broken by a hash of the text.
    """
    _, canonical_docs = _find_fingerprint_components(docs, shingle_words, max_distance)
    canonical_keys = store(
        canonical_docs.filter("first = leader").select("leader.doc_id", "leader.key")
    )
    # A non-null join key lets the join reuse the shuffle from dropDuplicates.
    non_null_id = F.coalesce("doc_id", F.lit(0)).alias("id")
    keyed = docs.select(non_null_id, row_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = keyed.dropDuplicates(["id", "key"])
    return deduplicated.join(
        canonical_keys.select(non_null_id, "key"), ["id", "key"], "left_semi"
    ).select("row.*")
