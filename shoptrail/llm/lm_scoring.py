"""Document scoring with language models trained on the corpus itself.

The vocabulary and the context tree grow with the corpus, so neither is broadcast. Instead,
documents are grouped into *blocks* of bounded size. Each block's distinct *units* (words or byte
n-grams) are joined with the corpus-wide tables, and the block is scored against only the matching
rows. This limits skew: even the most frequent word has only one row per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.context_tree import compute_ngram_log_probs
from shoptrail.llm.frames import store, text_bytes
from shoptrail.llm.text_arrays import TextArray, run_start_mask, run_sums

# Words never contain a line feed, so it can serve as both the EOS marker and the left padding.
EOS_BYTE = 0x0A
LOOKUP_BATCH_SIZE = 1 << 21

UnitExtractor = Callable[[TextArray], tuple[pa.Array, np.ndarray]]


def _extract_tokens(texts: TextArray) -> tuple[pa.Array, np.ndarray]:
    """Return the word and EOS tokens of normalised texts, and the token count per text."""
    words = texts.words(b" ")
    return words.spellings.to_arrow().cast(pa.binary()), words.counts


def _extract_ngrams(texts: TextArray, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return each byte of normalised texts with its context, and the n-gram count per text."""
    return pa.array(texts.grams(depth + 1, EOS_BYTE)), texts.lengths


def _normalise_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Normalise each text to its lowercased words followed by EOS, and assign a ``block`` ID."""
    first_block = TaskContext.get().partitionId() << 32
    bytes_written = 0
    for batch in batches:
        for row_slice, texts in TextArray.of(batch["text"]).slices():
            normalised = texts.lowered().words().joined()
            offsets = normalised.offsets + np.arange(len(normalised) + 1)
            with_eos = TextArray(
                np.insert(normalised.data, normalised.offsets[1:], EOS_BYTE), offsets
            )
            yield pa.record_batch(
                {
                    "block": first_block
                    + (bytes_written + offsets[:-1]) // block_bytes,
                    "doc_id": batch["doc_id"][row_slice],
                    "is_training": batch["is_training"][row_slice],
                    "text": with_eos.to_arrow().cast(pa.binary()),
                }
            )
            bytes_written += int(offsets[-1])


def _count_units(units: pa.Array, weights: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    encoded = units.dictionary_encode()
    return encoded.dictionary, np.bincount(encoded.indices.to_numpy(), weights)


def _count_block_units(
    batches: Iterator[pa.RecordBatch], units_of: UnitExtractor
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct units with their counts in the block's training documents."""

    def split_by_block() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_starts = np.flatnonzero(
                run_start_mask(batch["block"].to_numpy())
            ).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*run_starts, len(batch)])
            )

    for block_id, chunks in groupby(
        split_by_block(), lambda chunk: chunk["block"][0].as_py()
    ):
        partial_counts = []
        for chunk in chunks:
            is_training = chunk["is_training"].to_numpy(zero_copy_only=False)
            for row_slice, texts in TextArray.of(chunk["text"]).slices(
                LOOKUP_BATCH_SIZE
            ):
                units, counts = units_of(texts)
                partial_counts.append(
                    _count_units(units, np.repeat(is_training[row_slice], counts))
                )
        units, counts = zip(*partial_counts)
        units, counts = _count_units(pa.concat_arrays(units), np.concatenate(counts))
        yield pa.record_batch(
            {
                "block": np.full(len(units), block_id),
                "unit": units,
                "count": counts.astype(np.int64),
            }
        )


def _collect_units_by_block(
    blocks_df: DataFrame, units_of: UnitExtractor, unit_type: str
) -> DataFrame:
    schema = f"block bigint, unit {unit_type}, count bigint"
    return blocks_df.drop("doc_id").mapInArrow(
        partial(_count_block_units, units_of=units_of), schema
    )


def _compute_word_counts(blocks_df: DataFrame) -> DataFrame:
    """Return the corpus-wide training ``count`` of each in-vocabulary word in each block.

    ``is_first`` is true in exactly one row per word.
    """
    word_window = Window.partitionBy("unit")
    counts_df = _collect_units_by_block(blocks_df, _extract_tokens, "binary").select(
        "block",
        F.col("unit").alias("word"),
        F.sum("count").over(word_window).alias("count"),
        (F.row_number().over(word_window.orderBy("unit")) == 1).alias("is_first"),
    )
    return store(counts_df.filter(F.col("count") > 0))


def _compute_ngram_scores(blocks_df: DataFrame, depth: int) -> DataFrame:
    """Return the ``log10`` probability of each n-gram in each block."""
    ngrams_df = _collect_units_by_block(
        blocks_df, partial(_extract_ngrams, depth=depth), "bigint"
    )
    ngrams_df = store(ngrams_df.withColumnRenamed("unit", "gram"))
    totals_df = store(ngrams_df.groupBy("gram").agg(F.sum("count").alias("count")))
    return store(
        ngrams_df.drop("count").join(
            store(compute_ngram_log_probs(totals_df, depth)), "gram"
        )
    )


def _lookup_unit_values(
    texts: TextArray, units_of: UnitExtractor, lookup_table: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Look up each unit in a two-column key-value table, defaulting to 0.

    Yields the values and the unit count per text for each slice of ``texts``.
    """
    keys, values = lookup_table.drop_null().columns
    values = np.append(values.to_numpy(), 0)
    for _, chunk in texts.slices(LOOKUP_BATCH_SIZE):
        units, counts = units_of(chunk)
        yield values[pc.index_in(units, keys).fill_null(len(keys)).to_numpy()], counts


def _score_block(docs: pa.Table, lookup_table: pa.Table, depth: int) -> pa.Table:
    texts = TextArray.of(docs["text"])
    word_stats = [
        (
            lengths,
            run_sums(counts > 0, lengths),
            run_sums(np.log10(counts + 1), lengths),
        )
        for counts, lengths in _lookup_unit_values(
            texts, _extract_tokens, lookup_table.select(["word", "count"])
        )
    ]
    n_tokens, n_known, log_counts = map(np.concatenate, zip(*word_stats))
    ngram_scores = _lookup_unit_values(
        texts,
        partial(_extract_ngrams, depth=depth),
        lookup_table.select(["gram", "log10"]),
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "is_training": docs["is_training"],
            "n_tokens": n_tokens,
            "n_known": n_known.astype(np.int64),
            "log_counts": log_counts,
            "score": np.concatenate([run_sums(*chunk) for chunk in ngram_scores]),
            "n_bytes": texts.lengths,
        }
    )


def score_documents(
    docs: DataFrame, is_training: Column, depth: int = 4, block_bytes: int = 1 << 25
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, and score every document.

    Each text is split on ASCII whitespace, lowercased (A to Z only), and terminated with an EOS
    token. The result has one row per input row:

    - ``score``: the log10 probability of those tokens, as bytes with a space after each word,
      under context-tree weighting with contexts of up to ``depth`` bytes;
    - ``n_bytes`` and ``bits_per_byte``: the length of that sequence and its code length per byte;
    - ``base_score``: the log10 probability under a baseline unigram model with add-one smoothing;
    - ``n_tokens`` and ``n_known``: the number of tokens, and how many were seen in training;
    - ``train_tokens``: the total number of training tokens;
    - ``doc_id`` and ``is_training``. All other input columns are dropped.

    A null or empty text consists of only the EOS token, and long texts are not truncated. A null
    ``is_training`` is treated as false. Rows with null or duplicate IDs are included. With no
    training data, each byte costs eight bits. Empty input returns an empty DataFrame.
    ``block_bytes`` bounds how much data a task holds at a time and does not affect the result.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
        text_bytes().alias("text"),
    )
    blocks_df = store(
        texts_df.mapInArrow(
            partial(_normalise_into_blocks, block_bytes=block_bytes),
            "block bigint, doc_id bigint, is_training boolean, text binary",
        )
    )
    ngrams_df = _compute_ngram_scores(blocks_df, depth)
    words_df = _compute_word_counts(blocks_df)
    train_tokens, vocab_size = (
        words_df.filter("is_first").agg(F.sum("count"), F.count("*")).first()
    )
    train_tokens = train_tokens or 0

    lookup_df = words_df.drop("is_first").unionByName(
        ngrams_df, allowMissingColumns=True
    )
    scored_df = (
        blocks_df.groupBy("block")
        .cogroup(lookup_df.groupBy("block"))
        .applyInArrow(
            lambda block, lookup_table: _score_block(block, lookup_table, depth),
            "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, "
            "log_counts double, score double, n_bytes bigint",
        )
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        train_tokens + vocab_size + 1
    )
    return scored_df.select(
        "doc_id",
        "is_training",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        "n_bytes",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )
