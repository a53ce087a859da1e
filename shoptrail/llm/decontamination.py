"""Detection and removal of benchmark contamination in training documents.

Documents are never shuffled: their words are matched against a broadcast suffix automaton of the
benchmark. A benchmark too large for one automaton is partitioned, with one pass per partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.frames import (
    SPANS_TYPE,
    broadcast_model,
    apply_text_udf,
    store,
    text_bytes,
)
from shoptrail.llm.suffix_automaton import SuffixAutomaton
from shoptrail.llm.text_arrays import (
    NON_ALPHANUMERIC,
    TextArray,
    WordArray,
    concat_ranges,
)

UNKNOWN_WORD_ID = -1
CONTAMINATION_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "longest_match": "bigint",
    "item_ids": "array<string>",
    "hit_spans": SPANS_TYPE,
    "clean_text": "binary",
}


@dataclass(frozen=True)
class _BenchmarkItems:
    """Item ids, vocabulary and minimum match window size for one benchmark partition."""

    ids: list[str | None]
    vocabulary: pa.Array
    narrowest: int


def _split_normalised_words(texts: TextArray) -> WordArray:
    return texts.lowered().words(NON_ALPHANUMERIC)


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into one or more tables of up to about ``part_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    items = store(items.distinct())
    total_bytes = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_partitions = math.ceil(total_bytes / part_bytes)
    for partition_id in range(num_partitions):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions)) == partition_id
        ).toArrow()


def _build_benchmark_index(
    partition: pa.Table, min_words: int, min_coverage: float
) -> tuple[_BenchmarkItems, SuffixAutomaton]:
    words = _split_normalised_words(TextArray.of(partition["text"]))
    encoded_words = words.spellings.to_arrow().dictionary_encode()
    sequences = pa.ListArray.from_arrays(
        words.offsets, encoded_words.indices
    ).to_pylist()
    window_sizes = [
        min(min_words, math.ceil(min_coverage * len(item))) for item in sequences
    ]
    min_window_size = min(filter(None, window_sizes), default=min_words)
    items = _BenchmarkItems(
        partition["item_id"].to_pylist(), encoded_words.dictionary, min_window_size
    )
    return items, SuffixAutomaton.of(sequences, window_sizes)


def _encode_candidate_runs(
    words: WordArray, items: _BenchmarkItems
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ids of the words in in-vocabulary runs long enough to match.

    Other words cannot produce a hit and would only reset the automaton to its root, so they are
    skipped. Each run is terminated by one ``UNKNOWN_WORD_ID``.
    """
    word_ids = pc.index_in(words.spellings.to_arrow(), items.vocabulary).fill_null(
        UNKNOWN_WORD_ID
    )
    word_ids = np.append(word_ids.to_numpy(), UNKNOWN_WORD_ID)
    is_known = word_ids != UNKNOWN_WORD_ID
    continues_run = is_known & np.roll(is_known, 1)
    continues_run[words.offsets] = False
    starts = np.flatnonzero(is_known & ~continues_run)
    lengths = np.flatnonzero(is_known & ~np.roll(continues_run, -1)) + 1 - starts
    starts = starts[lengths >= items.narrowest]
    lengths = lengths[lengths >= items.narrowest] + 1
    positions = concat_ranges(starts, lengths)
    candidate_ids = word_ids[positions]
    candidate_ids[np.cumsum(lengths) - 1] = UNKNOWN_WORD_ID
    return positions, candidate_ids


def _scan(
    texts: TextArray,
    earlier_spans: pa.ListArray,
    get_items: Callable[[], _BenchmarkItems],
    get_automaton: Callable[[], SuffixAutomaton],
) -> tuple:
    """Compute ``CONTAMINATION_FIELDS`` for one benchmark partition, merging in earlier hits."""
    items = get_items()
    automaton = get_automaton()
    words = _split_normalised_words(texts)
    positions, candidate_ids = _encode_candidate_runs(words, items)
    doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
    longest_match = np.zeros(len(texts), np.int64)
    windows_by_doc = [set() for _ in range(len(texts))]
    max_widths = np.zeros(len(positions), np.int64)
    for end, length, state in automaton.matches(candidate_ids.data, items.narrowest):
        if matched_windows := list(automaton.windows_ending(state, length)):
            doc_index = doc_indices[end - 1]
            windows_by_doc[doc_index].update(matched_windows)
            longest_match[doc_index] = max(longest_match[doc_index], length)
            max_widths[end - 1] = max(width for _, width in matched_windows)

    end_positions = positions[max_widths > 0]
    max_widths = max_widths[max_widths > 0]
    doc_offsets = np.repeat(
        texts.offsets[:-1], earlier_spans.value_lengths().to_numpy()
    )
    earlier_bounds = [
        bounds.to_numpy() + doc_offsets for bounds in earlier_spans.flatten().flatten()
    ]
    starts, stops = texts.merged(
        np.append(earlier_bounds[0], words.starts[end_positions - max_widths + 1]),
        np.append(earlier_bounds[1], words.stops[end_positions]),
    )
    words_per_span = np.searchsorted(words.starts, stops) - np.searchsorted(
        words.starts, starts
    )
    n_hit = np.bincount(texts.owner_of(starts), words_per_span, len(texts)).astype(
        np.int64
    )
    item_ids = [
        list(
            {
                items.ids[item]
                for state, width in doc_windows
                for item in automaton.windows[state][width]
            }
        )
        for doc_windows in windows_by_doc
    ]
    clean_text = pc.if_else(n_hit > 0, texts.without(starts, stops).to_arrow(), None)
    return (
        words.counts,
        n_hit,
        longest_match,
        item_ids,
        texts.span_lists(starts, stops),
        clean_text,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    part_bytes: int = 1 << 21,
) -> DataFrame:
    """Annotate each document with its overlap with a ``benchmark`` of ``item_id`` and ``text``.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. A
    word sequence shared with an item is a hit if it has at least ``min_words`` words or covers at
    least ``min_coverage`` of that item. These columns are added, replacing any of the same name:

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside a hit;
    - ``longest_match``: the word count of the longest match with an item that ends in a hit;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``hit_spans``: the half-open byte spans of the hits, merged where they overlap;
    - ``clean_text``: the text with those spans removed.

    Null text has no words, and long texts are not truncated. Rows are processed independently, so
    null and duplicate ids have no effect. An item without words never matches, and one with a null
    id matches but is not listed. With an empty benchmark every document is clean. ``part_bytes``
    limits the benchmark text per broadcast automaton and does not affect the result.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1."
        )
    spark = docs.sparkSession
    schema = ", ".join(map(" ".join, CONTAMINATION_FIELDS.items()))
    result_df = docs.drop(*CONTAMINATION_FIELDS).select(
        F.struct("*").alias("row"),
        F.lit(0).alias("longest_match"),
        F.array().cast("array<string>").alias("item_ids"),
        F.array().cast(SPANS_TYPE).alias("hit_spans"),
    )
    for partition_id, partition in enumerate(
        _partition_benchmark(benchmark, part_bytes)
    ):
        items, automaton = _build_benchmark_index(partition, min_words, min_coverage)
        scan = partial(
            _scan,
            get_items=broadcast_model(spark, items),
            get_automaton=broadcast_model(spark, automaton),
        )
        scan_result = apply_text_udf(
            scan, schema, text_bytes("row.text"), F.col("hit_spans")
        )
        merged_item_ids = F.array_union("item_ids", F.array_compact("found.item_ids"))
        scanned_df = (store(result_df) if partition_id else result_df).withColumn(
            "found", scan_result
        )
        result_df = scanned_df.select(
            "row",
            "found.n_words",
            "found.n_hit",
            F.greatest("longest_match", "found.longest_match").alias("longest_match"),
            F.sort_array(merged_item_ids).alias("item_ids"),
            "found.hit_spans",
            "found.clean_text",
        )
    clean_text = F.coalesce(F.col("clean_text").cast("string"), "row.text")
    return result_df.withColumn("clean_text", clean_text).select(
        "row.*", *CONTAMINATION_FIELDS
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove the spans detected by ``find_contamination`` from each document's text.

    A document is dropped if more than ``max_hit_share`` of its words are contaminated. Documents
    without hits, including null and empty ones, pass through unchanged, as do all other columns.
    """
    passthrough_cols = F.struct("*").withField("text", F.lit("")).alias("others")
    annotated_df = find_contamination(
        docs.select("text", passthrough_cols), benchmark, min_words, min_coverage
    )
    return (
        annotated_df.filter(F.col("n_hit") <= max_hit_share * F.col("n_words"))
        .select(F.col("others").withField("text", F.col("clean_text")).alias("row"))
        .select("row.*")
    )
