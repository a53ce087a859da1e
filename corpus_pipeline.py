"""Five-stage pipeline that turns raw documents into packed training sequences.

Run it as ``python corpus_pipeline.py TABLES OUTPUT`` or through ``spark-submit``. TABLES contains
``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``, and ``TOKENIZER_DIR`` points to
the tokenizer directory.

Every stage handles nulls in any column, empty and very long texts, duplicate rows and empty input.
All stages except the last preserve the input columns, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import build_session
from shoptrail.llm import decontamination, packing, quality, simhash, suffix_dedup
from shoptrail.llm.frames import temp_column_name, store
from shoptrail.llm.queries import (
    default_tokenizer_path,
    fit_quality_classifier,
    read_corpus_table,
)


def _apply_and_update_n_chars(docs: DataFrame, transform) -> DataFrame:
    """Apply ``transform`` and recompute ``n_chars``, if present, for texts that were shortened."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    original_size_col = temp_column_name()
    was_shortened = F.octet_length("text") < F.col(original_size_col)
    new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return (
        transform(docs.withColumn(original_size_col, F.octet_length("text")))
        .withColumn(
            "n_chars", F.when(was_shortened, new_length).otherwise(F.col("n_chars"))
        )
        .drop(original_size_col)
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Null text is scored as empty text, and duplicates are kept or dropped together. All documents
    are kept unless the labels include both positive and negative examples.
    """
    classifier = fit_quality_classifier(docs.select("doc_id", "text"), sf_dir)
    # Rescoring the texts is cheaper than shuffling them to join with their stored scores.
    return docs.filter(quality.strength(classifier.ranker) >= classifier.cut.strength)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each cluster.

    Clusters are connected components of SimHashes within a Hamming distance of four. Null and
    empty texts form one cluster, and duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 100 bytes or more, keeping the first occurrence.

    Documents left empty are dropped. Texts that were already null or empty pass through unchanged.
    """
    return _apply_and_update_n_chars(
        docs, lambda df: suffix_dedup.remove_duplicate_spans(df, min_bytes=100)
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove word 10-grams shared with a benchmark item and drop mostly contaminated documents.

    Null and empty texts pass through unchanged, as do all documents if the benchmark is empty.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_and_update_n_chars(
        docs, lambda df: decontamination.remove_contamination(df, benchmark)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign the chunks to sequences of 2,048 tokens.

    Each output row is one chunk with its token ids. Null or empty text yields only the end token.
    Use ``packing.assemble_sequences`` to concatenate the chunks.
    """
    chunks = packing.tokenize_and_chunk(docs, default_tokenizer_path(), capacity=2048)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(chunks, capacity=2048).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument("tables", help="folder of documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    chunks = run(build_session(), args.tables)
    packing.assemble_sequences(chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
