"""Connected components of arbitrarily large graphs, using iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.session import materialize

EDGES_PER_PARTITION = 500_000


def _find_local_roots(
    edges: DataFrame, seed: int, num_partitions: int, piece_links: int
) -> DataFrame:
    """Run union-find on chunks of about ``piece_links`` edges, giving a ``root`` per node and chunk.

    Rebalancing and sorting by node colocates a node's outgoing edges in one chunk, but splits
    high-degree nodes. ``is_away`` marks nodes with no outgoing edges in the chunk. Roots are chosen
    by a hash that is reseeded on each iteration, so path lengths halve regardless of node id order.
    """

    def union_find(chunk: list[pd.DataFrame]) -> pd.DataFrame:
        # Encode with Arrow: pandas gives two ids the same code if they match up to a NUL character.
        endpoints = pd.concat(chunk)[["node", "neighbour"]].to_numpy().ravel()
        encoded = pa.array(endpoints, pa.large_string()).dictionary_encode()
        codes = np.asarray(encoded.indices)
        node_ids = np.asarray(encoded.dictionary)
        hash_order = np.argsort(pd.util.hash_array(node_ids, hash_key=f"{seed:016d}"))
        node_ids, (src, dst) = (
            node_ids[hash_order],
            np.argsort(hash_order)[codes].reshape(-1, 2).T,
        )
        root = np.arange(len(node_ids))
        while not np.array_equal(src_root := root[src], dst_root := root[dst]):
            np.minimum.at(
                root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
            )
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
        is_remote = np.bincount(src, minlength=len(node_ids)) == 0
        return pd.DataFrame(
            {"node": node_ids, "root": node_ids[root], "is_away": is_remote}
        )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk: list[pd.DataFrame] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= piece_links:
                yield union_find(chunk)
                chunk = []
        if chunk:
            yield union_find(chunk)

    sorted_edges = (
        edges.hint("rebalance", "node")
        .coalesce(num_partitions)
        .sortWithinPartitions("node")
    )
    return sorted_edges.mapInPandas(
        process_partition, "node string, root string, is_away boolean"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    left, right = map(F.col, edges.columns)
    directed_edges = [
        F.struct(src.alias("node"), dst.alias("neighbour"))
        for src, dst in ((left, right), (right, left))
    ]
    return edges.select(F.inline(F.array(*directed_edges)))


def connected_components(
    edges: DataFrame, piece_links: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Label every ``node`` of a two-column edge list with its ``component``.

    The graph is contracted iteratively. If a node has different roots in different chunks, those
    roots are connected by edges, which form the next, smaller graph. The number of iterations is
    logarithmic in the longest path, and each task holds only one chunk in memory at a time.
    """
    levels: list[DataFrame] = []
    edges = materialize(edges.distinct())
    while (edge_count := edges.count()) or not levels:
        num_partitions = max(1, math.ceil(2 * edge_count / piece_links))
        level = materialize(
            _find_local_roots(
                _symmetrize_edges(edges), len(levels), num_partitions, piece_links
            )
            .groupBy("node")
            .agg(
                F.min(F.struct("is_away", "root"))["root"].alias("parent"),
                F.collect_set("root").alias("roots"),
            )
        )
        levels.append(level)
        root_edges = level.select("parent", F.explode("roots").alias("root")).where(
            "parent != root"
        )
        edges = root_edges.distinct()

    labels = levels.pop().select("node", F.col("parent").alias("component"))
    for level in reversed(levels):
        labels = level.join(
            labels.withColumnRenamed("node", "parent"), "parent", "left"
        ).select("node", F.coalesce("component", "parent").alias("component"))
    return materialize(labels) if levels else labels
