from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm import queries
from shoptrail.llm.frames import store
from tests.helpers import values
from tests.llm import corpus

CLEAN_TEXTS = [corpus.prose(Random(seed), 150) + "." for seed in range(30)]
# Synthetic text, deliberately corrupted to be low quality.
LOW_QUALITY_TEXTS = [
    corpus.prose(Random(-seed), 150).upper().replace(" ", "### ")
    for seed in range(1, 11)
]
FOOTER = "[" + corpus.prose(Random(77), 60) + "]"
BENCHMARK_QUESTION = corpus.prose(Random(88), 12)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *CLEAN_TEXTS,
        *LOW_QUALITY_TEXTS,
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[1].replace(" ", "  ", 1),
    ]
    texts[2:5] = (
        CLEAN_TEXTS[2] + FOOTER,
        FOOTER + CLEAN_TEXTS[3],
        f"{CLEAN_TEXTS[4]} {BENCHMARK_QUESTION}",
    )
    docs = corpus.make_documents_from_texts(spark, texts).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    labels = corpus.make_labels(
        spark, [(doc_id, int(doc_id < 30)) for doc_id in range(10, 37)]
    )
    benchmark_df = corpus.make_df(
        spark, [(1, BENCHMARK_QUESTION)], item_id=pa.int64(), text=pa.string()
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels.withColumnRenamed("label", "quality").write.parquet(
        str(data_dir / "labels.parquet")
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_removes_all_injected_defects(spark, tables):
    tokenizer = Tokenizer.from_file(str(queries.default_tokenizer_path()))
    pieces = values(corpus_pipeline.run(spark, tables), "doc_id", "ids", by="doc_id")
    decoded = [
        (doc_id, tokenizer.decode(np.frombuffer(token_ids, "<u4")[:-1]))
        for doc_id, token_ids in pieces
    ]
    assert decoded == [
        *enumerate(
            [
                *CLEAN_TEXTS[:2],
                CLEAN_TEXTS[2] + FOOTER,
                CLEAN_TEXTS[3],
                f"{CLEAN_TEXTS[4]} ",
                *CLEAN_TEXTS[5:],
            ]
        )
    ]


def test_span_removal_stages_update_character_counts(spark, tables):
    docs = queries.read_corpus_table(spark, tables, "documents")
    for stage in (
        corpus_pipeline.cut_repeated_passages,
        corpus_pipeline.cut_benchmark_passages,
    ):
        chars_before, docs = sum(values(docs, "n_chars")), store(
            stage(spark, docs, tables)
        )
        assert all(
            len(text) == n_chars for text, n_chars in values(docs, "text", "n_chars")
        )
        assert sum(values(docs, "n_chars")) < chars_before


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, tables, name, stage):
    rows = [
        *enumerate([*CLEAN_TEXTS, *LOW_QUALITY_TEXTS]),
        (5, CLEAN_TEXTS[5]),
        (None, None),
        (None, FOOTER),
    ]
    rows += [
        (50, text)
        for text in [*corpus.EDGE_CASE_TEXTS, corpus.prose(Random(99), 100_000)]
    ]
    docs = corpus.make_documents(spark, rows).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    docs = corpus.with_colliding_columns(
        docs, "score", "strength", "fingerprint", "kept_bytes", "n_hit"
    )
    result_df = stage(spark, docs, tables)
    assert set(range(30)) <= set(values(result_df, "doc_id"))
    if name != "best_fit_packing":
        assert result_df.dtypes == docs.dtypes
        corpus.assert_colliding_columns_preserved(corpus.collect_records(result_df))
        assert set(CLEAN_TEXTS) <= set(values(result_df, "text"))
    assert corpus.collect_records(stage(spark, docs.limit(0), tables)) == []
