"""Exact substring deduplication using a suffix array that is sorted in independent buckets.

A *window* is a substring of the minimum duplicate length. Its *anchor* is its minimizer: the
substring, one third of the window's length, with the smallest hash. Equal windows have the same
anchor at the same offset, so suffixes can be bucketed by anchor and duplicates never cross
buckets. Consecutive windows usually share an anchor and are shuffled together as one *segment*,
which keeps the shuffle small.

1. Shuffle only the anchor hashes. A window with a unique anchor cannot be a duplicate; the others
   are *candidates* (the ``suspects`` column).
2. Extract segments from the candidates and deduplicate them before the shuffle, keeping the
   earliest copy. Split oversized buckets using progressively longer context around the anchor.
3. Merge-sort each bucket's suffixes. A suffix whose longest common prefix (LCP) with its
   predecessor is shorter than a window is a first occurrence.
4. Remove the candidates that are not first occurrences from their documents. Emitting first
   occurrences instead of duplicates means that a frequent passage is never used as a join key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.frames import SPANS_TYPE, apply_text_udf, row_key, store, text_bytes
from shoptrail.llm.suffix_sort import sort_suffixes
from shoptrail.llm.text_arrays import (
    PrefixHashes,
    TextArray,
    mix64,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    sliding_argmin,
)

SEGMENT_BATCH_SIZE = 4096
MAX_ID = (1 << 63) - 1


class _Segments(NamedTuple):
    """Runs ``starts:stops`` of window positions, with each run's anchor position and hash."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


def _num_anchor_positions(window: int) -> int:
    """Return the number of offsets in a window at which its anchor can start."""
    return window - max(1, window // 3) + 1


def _segment_by_anchor(texts: TextArray, window: int) -> _Segments:
    """Group the texts' windows into consecutive runs that share an anchor."""
    num_positions = _num_anchor_positions(window)
    results = [(np.zeros(0, np.int64),) * 4]
    for rows, chunk in texts.slices():
        has_window = chunk.lengths >= window
        if not has_window.any():
            continue
        hashes = mix64(PrefixHashes(chunk.data).of_every(window - num_positions + 1))
        anchors = sliding_argmin(hashes >> np.uint64(32), num_positions)
        is_boundary = np.append(run_start_mask(anchors), True)
        ends = chunk.offsets[1:] - window + 1
        is_boundary[chunk.offsets[:-1][has_window]] = is_boundary[ends[has_window]] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)
        in_same_text = boundaries[1:] <= ends[chunk.owner_of(boundaries[:-1])]
        starts = boundaries[:-1][in_same_text]
        stops = boundaries[1:][in_same_text]
        anchors = anchors[starts]
        offset = texts.offsets[rows.start]
        results.append(
            (
                starts + offset,
                stops + offset,
                anchors + offset,
                hashes[anchors].view(np.int64),
            )
        )
    return _Segments(*map(np.concatenate, zip(*results)))


def _pack_runs(
    starts: np.ndarray, stops: np.ndarray, doc_offsets: np.ndarray
) -> np.ndarray:
    """Pack each run into an int64: document-relative start (high 32 bits) and length (low 32)."""
    return (starts - doc_offsets) << 32 | stops - starts


def _unpack_runs(
    texts: TextArray, packed: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode each text's packed runs into merged spans of window positions."""
    runs = packed.flatten().to_numpy()
    starts = (runs >> 32) + np.repeat(
        texts.offsets[:-1], packed.value_lengths().to_numpy()
    )
    return texts.merged(starts, starts + (runs & 0xFFFFFFFF))


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per distinct anchor in each batch, plus null-anchor rows for runs sharing one."""
    for batch in batches:
        texts = TextArray.of(batch["text"])
        keys = batch["key"].to_numpy()
        segments = _segment_by_anchor(texts, window)
        # Dictionary encoding assigns anchor ids in order of first occurrence.
        anchor_ids = pa.array(segments.hashes).dictionary_encode().indices.to_numpy()
        is_first = run_start_mask(np.maximum.accumulate(anchor_ids))
        is_repeated = np.bincount(anchor_ids)[anchor_ids] > 1
        repeated_spans = texts.merged(
            segments.starts[is_repeated], segments.stops[is_repeated]
        )
        for anchors, starts, stops in (
            (
                segments.hashes[is_first],
                segments.starts[is_first],
                segments.stops[is_first],
            ),
            (pa.nulls(len(repeated_spans[0]), pa.int64()), *repeated_spans),
        ):
            text_ids = texts.owner_of(starts)
            runs = _pack_runs(starts, stops, texts.offsets[text_ids])
            yield pa.record_batch(
                {"anchor": anchors, "key": keys[text_ids], "run": runs}
            )


def _with_candidate_runs(docs: DataFrame, window: int) -> DataFrame:
    """Return each document as a ``row`` struct, with any candidate runs in ``suspects``."""
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID)).alias("id"),
        row_key().alias("key"),
    )
    anchors = docs.select(
        row_key().alias("key"), text_bytes().alias("text")
    ).mapInArrow(
        partial(_extract_anchors, window=window),
        "anchor bigint, key bigint, run bigint",
    )
    by_anchor = Window.partitionBy(F.coalesce("anchor", "key"))
    candidates = (
        anchors.select(
            "key", "run", (F.count("*").over(by_anchor) > 1).alias("recurs"), "anchor"
        )
        .filter(F.col("recurs") | F.col("anchor").isNull())
        .groupBy("key")
        .agg(F.collect_set("run").alias("suspects"))
    )

    def is_in_bounds(run: Column) -> Column:
        """Check that the run fits in the text; false only after a document key collision."""
        end = F.shiftright(run, 32) + run.bitwiseAND(0xFFFFFFFF) + window - 1
        return end <= F.octet_length("row.text")

    return keyed.join(candidates, "key", "left").withColumn(
        "suspects", F.filter("suspects", is_in_bounds)
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate segments with their bytes, anchor offset (``lead``) and source location."""
    for batch in batches:
        for rows, texts in TextArray.of(batch["text"]).slices():
            starts, stops = _unpack_runs(texts, batch["suspects"][rows])
            passages = TextArray.of(texts.pieces(starts, stops + window - 1))
            segments = _segment_by_anchor(passages, window)
            text_ids = texts.owner_of(starts)
            shift = starts - texts.offsets[text_ids] - passages.offsets[:-1]
            for offset in range(0, len(segments.starts), SEGMENT_BATCH_SIZE):
                seg_starts, seg_stops, anchors, _ = (
                    x[offset : offset + SEGMENT_BATCH_SIZE] for x in segments
                )
                passage_ids = passages.owner_of(seg_starts)
                contents = pa.array(
                    passages.pieces(seg_starts, seg_stops + window - 1), pa.binary()
                )
                columns = {
                    "content": contents,
                    "lead": (anchors - seg_starts).astype(np.int32),
                    "id": batch["id"][rows].take(text_ids[passage_ids]),
                    "key": batch["key"][rows].take(text_ids[passage_ids]),
                    "start": seg_starts + shift[passage_ids],
                }
                # Drop consecutive duplicates: a passage with a short period repeats one segment.
                is_new = run_start_mask(
                    passage_ids, contents.dictionary_encode().indices.to_numpy()
                )
                yield pa.record_batch(columns).filter(is_new)


def _split_and_deduplicate_segments(
    segments: DataFrame, window: int, width: int
) -> DataFrame:
    """Split segments into parts of ``width`` anchor offsets and keep the earliest copy of each.

    All windows in a part share some context around the anchor, which determines its ``bucket``.
    A smaller ``width`` gives a longer context and therefore fewer segments per bucket.
    """
    anchor_offset = F.col("lead")
    content = F.col("content")
    origin = F.col("origin")
    last_window = F.length(content) - window
    part_ids = F.sequence(
        F.floor((anchor_offset - last_window) / width), F.floor(anchor_offset / width)
    )
    context_start = (anchor_offset - F.col("part") * width).cast("int")
    first = F.greatest(context_start - width + 1, F.lit(0))
    last = F.least(context_start, last_window)
    part_id = F.floor(anchor_offset / width).cast("int")
    context = F.substring(
        content, anchor_offset - part_id * width + 1, window - width + 1
    )
    return (
        segments.withColumn("part", F.explode(part_ids))
        .groupBy(
            F.substring(content, first + 1, last - first + window).alias("content"),
            (anchor_offset - first).alias("lead"),
        )
        .agg(F.min(origin.withField("start", origin["start"] + first)).alias("origin"))
        .withColumn("bucket", F.xxhash64(part_id, context))
    )


def _assign_bounded_buckets(
    segments: DataFrame, window: int, bucket_size: int
) -> DataFrame:
    """Assign distinct segments to buckets of at most ``bucket_size``, colocating equal windows."""
    bounded_dfs = []
    for width in (_num_anchor_positions(window), min(8, _num_anchor_positions(window))):
        segments = store(_split_and_deduplicate_segments(segments, window, width))
        oversized_buckets = store(
            segments.groupBy("bucket").count().filter(F.col("count") > bucket_size)
        )
        if oversized_buckets.isEmpty():
            break
        bounded_dfs.append(segments.join(oversized_buckets, "bucket", "left_anti"))
        segments = segments.join(oversized_buckets, "bucket", "left_semi")
    else:
        # At width 1, each bucket holds a single window.
        segments = _split_and_deduplicate_segments(segments, window, 1)
    return reduce(DataFrame.unionByName, bounded_dfs, segments)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``bucket`` into small tables without splitting any bucket."""
    remainder = None
    for batch in batches:
        for offset in range(0, len(batch), SEGMENT_BATCH_SIZE):
            table = pa.table(batch.slice(offset, SEGMENT_BATCH_SIZE))
            table = table if remainder is None else pa.concat_tables([remainder, table])
            buckets = table["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            if last_bucket_start:
                yield table.slice(0, last_bucket_start)
            remainder = table.slice(last_bucket_start)
    if remainder is not None:
        yield remainder


def _find_first_runs_in_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows, given each bucket's segments in corpus order."""
    for table in _rebatch_by_bucket(batches):
        segments = TextArray.of(table["content"])
        window_counts = segments.lengths - window + 1
        suffixes = concat_ranges(segments.offsets[:-1], window_counts)
        segment_ids = lengths_to_run_ids(window_counts)
        # Two suffixes can only match if their anchors are at the same offset.
        anchor_offsets = (table["lead"].to_numpy() + segments.offsets[:-1])[
            segment_ids
        ] - suffixes
        groups = (
            np.cumsum(run_start_mask(table["bucket"].to_numpy()))[segment_ids] * window
            + anchor_offsets
        )
        group_order = np.argsort(groups, kind="stable")
        suffixes = suffixes[group_order]
        order, lcp = sort_suffixes(segments.data, suffixes, groups[group_order], window)
        first_positions = suffixes[order[lcp < window]]
        starts, stops = segments.merged(first_positions, first_positions + 1)
        row_indices = segments.owner_of(starts)
        runs = _pack_runs(
            starts,
            stops,
            (segments.offsets[:-1] - table["start"].to_numpy())[row_indices],
        )
        yield from table.select(["id", "key"]).take(row_indices).append_column(
            "run", [runs]
        ).to_batches()


def _find_first_occurrences(
    candidate_docs: DataFrame, window: int, bucket_size: int
) -> DataFrame:
    """Return each document's runs of candidate windows that do not occur earlier in the corpus."""
    segments = (
        candidate_docs.select(
            "id", "key", "suspects", text_bytes("row.text").alias("text")
        )
        .mapInArrow(
            partial(_extract_segments, window=window),
            "content binary, lead int, id bigint, key bigint, start bigint",
        )
        .select("content", "lead", F.struct("id", "key", "start").alias("origin"))
    )
    return (
        _assign_bounded_buckets(segments, window, bucket_size)
        .select("bucket", "content", "lead", "origin.*")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "id", "key", "start")
        .mapInArrow(
            partial(_find_first_runs_in_buckets, window=window),
            "id bigint, key bigint, run bigint",
        )
        .groupBy("id", "key")
        .agg(F.collect_list("run").alias("firsts"))
    )


def _align_to_utf8_boundaries(
    texts: TextArray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Widen spans to UTF-8 character boundaries, covering up to three continuation bytes."""
    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    is_continuation[texts.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        stops = stops + is_continuation[stops]
    return texts.merged(starts, stops)


def _strip_duplicate_spans(
    texts: TextArray,
    suspects: pa.ListArray,
    firsts: pa.ListArray,
    window: int,
    whole_characters: bool,
) -> tuple[pa.Array, pa.Array]:
    """Return each text's remaining bytes and the spans covered by its duplicate windows."""
    # First occurrences are a subset of the candidates, so their combined, sorted boundaries
    # alternately start and end the duplicate runs.
    boundaries = np.sort(
        np.concatenate([*_unpack_runs(texts, suspects), *_unpack_runs(texts, firsts)])
    )
    starts, stops = boundaries[0::2], boundaries[1::2]
    spans = texts.merged(starts[starts < stops], stops[starts < stops] + window - 1)
    if whole_characters:
        spans = _align_to_utf8_boundaries(texts, *spans)
    return texts.without(*spans).to_arrow(), texts.span_lists(*spans)


def find_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_size: int = 1024,
    whole_characters: bool = False,
) -> DataFrame:
    """Add the ``removed_spans`` that duplicate earlier text, and the remaining ``kept_bytes``.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also starts
    earlier, either in a document with a smaller ``doc_id`` or in the same document. Occurrences
    may overlap, never cross documents, and are matched against the original input. Spans are
    maximal, half-open byte ranges. With ``whole_characters`` they are widened to character
    boundaries. ``bucket_size`` limits how many segments are sorted together and does not affect
    the result.

    All input rows and columns are preserved, except that existing ``removed_spans`` and
    ``kept_bytes`` columns are replaced. Null text is treated as empty, and long texts are not
    truncated. Null ids sort last, and documents that share an id are ordered by a hash of their
    text. Rows with the same id and text count as one document and get the same result. Empty input
    returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    annotated_docs = store(_with_candidate_runs(docs, min_bytes))
    candidate_docs = annotated_docs.filter(F.col("suspects").isNotNull())
    first_occurrences = store(
        _find_first_occurrences(candidate_docs, min_bytes, bucket_size)
    )

    text = text_bytes("row.text")
    schema = f"kept_bytes binary, removed_spans {SPANS_TYPE}"
    run_cols = F.col("suspects"), F.coalesce("firsts", F.array())
    strip_fn = partial(
        _strip_duplicate_spans, window=min_bytes, whole_characters=whole_characters
    )
    stripped = apply_text_udf(strip_fn, schema, text, *run_cols)
    unchanged = F.struct(
        text.alias("kept_bytes"), F.array().cast(SPANS_TYPE).alias("removed_spans")
    )
    return (
        candidate_docs.join(first_occurrences, ["id", "key"], "left")
        .select("row", stripped.alias("result"))
        .union(
            annotated_docs.filter(F.col("suspects").isNull()).select("row", unchanged)
        )
        .withColumn("row", F.col("row").dropFields("kept_bytes", "removed_spans"))
        .select("row.*", "result.*")
    )


def remove_duplicate_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from each document's text.

    Partially covered characters are removed entirely, and documents left empty are dropped.
    Documents without duplicate spans, including null and empty ones, pass through unchanged.
    """
    passthrough = F.struct("*").withField("text", F.lit("")).alias("others")
    with_spans = find_duplicate_spans(
        docs.select("doc_id", "text", passthrough), min_bytes, whole_characters=True
    )
    has_duplicates = F.size("removed_spans") > 0
    kept_bytes = F.col("kept_bytes")
    text = F.when(has_duplicates, kept_bytes.cast("string")).otherwise(F.col("text"))
    return (
        with_spans.filter(~has_duplicates | (F.length(kept_bytes) > 0))
        .select(F.col("others").withField("text", text).alias("row"))
        .select("row.*")
    )
