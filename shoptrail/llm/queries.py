"""Queries that run the corpus operators with production settings on a Parquet data directory."""

from __future__ import annotations

import os
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import (
    decontamination,
    language_id,
    lm_scoring,
    packing,
    quality,
    simhash,
    suffix_dedup,
    toxicity,
)
from shoptrail.llm.frames import text_bytes
from shoptrail.session import configure
from shoptrail.sources.tables import table_path

TOKENIZER_NAME = "byte_bpe_50k.json"

# Both the JVM and the Python worker hold a batch's texts in memory while it is processed, so use
# smaller Arrow batches than Spark's 64 MB default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "16m"

# Each model's held-out fold, as (modulus, remainder) of the document id's checksum.
TOXICITY_FOLD = (3, 1)
LANGUAGE_MODEL_FOLD = (7, 2)
LANGUAGE_FOLD = (4, 2)
QUALITY_FOLD = (5, 0)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    spark.conf.set(BATCH_SETTING, spark.conf.get(BATCH_SETTING, BATCH_SIZE))
    return configure(spark).read.parquet(table_path(data_dir, name))


def default_tokenizer_path() -> Path:
    """Return the path of the byte-level tokenizer under ``$TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def is_held_out(fold: tuple[int, int]) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string falls in the fold; false for null ids."""
    modulus, remainder = fold
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % modulus).eqNullSafe(remainder)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(fold))
    return labels.select("doc_id", F.col(label_col).alias("label"))


class QualityFitResult(NamedTuple):
    """A fitted ranker, its ``strengths`` for a corpus, and the cutoff (``cut``) fitted to them."""

    ranker: quality.QualityRanker
    strengths: DataFrame
    cut: quality.QualityCutoff


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityFitResult:
    """Fit a ranker to the quality labels outside the held-out fold, and apply it to ``docs``."""
    labels = _read_training_labels(docs.sparkSession, data_dir, "quality", QUALITY_FOLD)
    matched_labels = labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    ranker = quality.fit_quality_ranker(
        docs, quality.build_preference_pairs(matched_labels)
    )
    strengths = quality.materialize_strengths(docs, ranker)
    return QualityFitResult(
        ranker, strengths, quality.fit_cutoff_by_labels(strengths, labels)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(docs, default_tokenizer_path())
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    held_out = is_held_out(TOXICITY_FOLD).alias("held_out")
    return scored.select(
        "doc_id",
        held_out,
        "score",
        "predicted",
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate spans of 100+ bytes and hash the remaining bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.length(text_bytes()).cast("bigint")
    return suffix_dedup.find_duplicate_spans(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on six sevenths of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = lm_scoring.score_documents(docs, ~is_held_out(LANGUAGE_MODEL_FOLD))
    inverted = scored.withColumn("is_training", ~F.col("is_training"))
    return inverted.withColumnRenamed("is_training", "held_out")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_FOLD)
    filters = language_id.fit_language_filters(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), filters)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four fifths of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    fit_result = fit_quality_classifier(docs, data_dir)
    classified = quality.classify_quality(fit_result.strengths, fit_result.cut)
    held_out = is_held_out(QUALITY_FOLD).alias("held_out")
    return classified.select("doc_id", held_out, "score", "predicted", "strength")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component at a Hamming distance of up to 4."""
    return simhash.find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
