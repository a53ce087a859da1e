"""Pack documents into training sequences using best-fit decreasing bin packing.

Best fit depends only on lengths, so pieces of equal length are interchangeable. A single global
packing is therefore planned from the length histogram, which has at most ``capacity`` rows
regardless of corpus size. Each piece is then assigned to a bin by its rank among pieces of the
same length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.text import literal_column
from shoptrail.llm.frames import store
from shoptrail.llm.text_arrays import (
    TextArray,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from shoptrail.llm.tokenizing import (
    ID_TYPE,
    Encoder,
    CachingWordEncoder,
    supports_word_caching,
)

ENCODE_BATCH_SIZE = 1 << 18


class CapacityTree:
    """A segment tree that tracks the remaining capacities of the open bins."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)

    def mark(self, remaining: int, is_open: bool) -> None:
        node = self.leaves + remaining
        self.largest[node] = remaining if is_open else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, in logarithmic time."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node if self.largest[2 * node] >= length else 2 * node + 1
        return node - self.leaves


class Placement(NamedTuple):
    """Assigns pieces ``first_rank:end_rank`` of one length to consecutive, equally filled bins."""

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    filled: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan a best-fit decreasing packing of ``histogram[length]`` pieces of each length.

    A bin that receives a piece remains the best fit for that length until no more fit, so a range
    of equally filled bins is assigned in one step. Each length splits at most two ranges, so the
    size of the plan is bounded by the capacity alone.
    """
    tree = CapacityTree(capacity)
    plan = []
    num_bins = 0
    open_bins: dict[int, list[range]] = defaultdict(list)

    def add_open_bins(remaining: int, bins: range) -> None:
        if remaining and bins:
            open_bins[remaining].append(bins)
            tree.mark(remaining, True)

    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            remaining = tree.tightest(length) or capacity
            per_bin = min(remaining // length, count - num_placed)
            bins_needed = (count - num_placed) // per_bin
            if remaining == capacity:
                bins, num_bins = (
                    range(num_bins, num_bins + bins_needed),
                    num_bins + bins_needed,
                )
            else:
                bin_range = open_bins[remaining].pop()
                tree.mark(remaining, bool(open_bins[remaining]))
                add_open_bins(remaining, bin_range[bins_needed:])
                bins = bin_range[:bins_needed]
            end_rank = num_placed + per_bin * len(bins)
            plan.append(
                Placement(
                    length,
                    num_placed,
                    end_rank,
                    bins.start,
                    per_bin,
                    capacity - remaining,
                )
            )
            add_open_bins(remaining - per_bin * length, bins)
            num_placed = end_rank
    return plan


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, the ``piece`` index, the ``start`` and ``length`` in tokens, and the token
    ``ids`` as little-endian unsigned 32-bit integers. Only a document's first piece can be shorter
    than ``capacity``. ``tokenizer_file`` is a JSON definition for the ``tokenizers`` library and
    only needs to exist on the driver.

    A null or empty text produces only the EOS token. Each row is a separate document, even if its
    ID is null or duplicated. Other columns are dropped, and empty input returns an empty DataFrame.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = CachingWordEncoder if supports_word_caching(definition) else Encoder
    # Workers reuse broadcast values across tasks, which preserves the encoder and its word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state.value["encoder"] = encoder_cls(
                worker_state.value["definition"]
            )
        encoder = worker_state.value["encoder"]
        for batch in batches:
            for row_slice, texts in TextArray.of(batch["text"]).slices(
                ENCODE_BATCH_SIZE
            ):
                encoded = encoder.encode(texts)
                end_offsets = encoded.offsets[1:] // ID_TYPE.itemsize
                ids = np.insert(encoded.data.view(ID_TYPE), end_offsets, eos_id)
                num_extra_pieces, remainder = np.divmod(
                    np.diff(end_offsets, prepend=0), capacity
                )
                piece_idx = concat_ranges(0, num_extra_pieces + 1)
                doc_idx = lengths_to_run_ids(num_extra_pieces + 1)
                first_length = remainder[doc_idx] + 1
                length = np.where(piece_idx == 0, first_length, capacity)
                pieces = TextArray(
                    ids.view(np.uint8), lengths_to_offsets(length) * ID_TYPE.itemsize
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": first_length + piece_idx * capacity - length,
                        "length": length,
                        "ids": pieces.to_arrow().cast(pa.binary()),
                    }
                )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Sequences are built by best-fit decreasing over all pieces globally. Each ``length`` must be
    between 1 and ``capacity``. Input columns are preserved, except that existing ``sequence_id``
    and ``offset`` columns are replaced. Ties between equal lengths are broken by a row hash, and
    duplicate rows are placed separately. Empty input returns an empty DataFrame.
    """
    spark = pieces_df.sparkSession
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces_df = pieces_df.drop("sequence_id", "offset")
    tiebreaker = F.xxhash64(
        *(
            literal_column(name)
            for name, dtype in pieces_df.dtypes
            if "map<" not in dtype
        )
    )
    salted_df = store(
        pieces_df.select(
            F.struct("*").alias("row"),
            F.col("length").cast("bigint"),
            tiebreaker.alias("tie"),
        )
    ).withColumn("salt", F.pmod("tie", F.lit(num_salts)))

    # Lengths can be heavily skewed, so rank within each salt and offset by the cumulative count.
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_counts_df = store(
        salted_df.groupBy("length", "salt")
        .count()
        .withColumn("through", cumulative_count)
    )
    is_valid = F.col("length").between(1, capacity)
    histogram = dict(
        salt_counts_df.groupBy(F.when(is_valid, F.col("length"))).sum("count").collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not between 1 and {capacity} tokens long."
        )
    placements = np.array(plan_best_fit(histogram, capacity), np.int64)
    columns = placements.reshape(-1, len(Placement._fields)).T
    plan_df = spark.createDataFrame(pa.table(dict(zip(Placement._fields, columns))))

    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("tie")
    )
    rank = F.col("rank")
    rank_in_placement = F.col("rank") - F.col("first_rank")
    return (
        salted_df.join(salt_counts_df.hint("shuffle_hash"), ["length", "salt"])
        .withColumn("rank", F.col("through") - rank_in_salt)
        .join(F.broadcast(plan_df), "length")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .select(
            "row.*",
            F.expr("first_bin + (rank - first_rank) div per_bin").alias("sequence_id"),
            (
                F.col("filled") + rank_in_placement % F.col("per_bin") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and each piece's position."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "pieces"
        ),
    )
