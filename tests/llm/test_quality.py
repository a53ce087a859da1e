from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import quality, queries
from shoptrail.llm.logistic import minimise_logistic_loss
from shoptrail.llm.text_arrays import TextArray
from tests.helpers import values
from tests.llm import corpus


def junk(random: Random, words: int) -> str:
    """Generate synthetic text, deliberately corrupted to be low quality."""
    return corpus.prose(random, words).upper().replace(" ", "$$$ ")


def strengths(spark, strength_values: list[float]):
    return corpus.make_df(
        spark,
        list(enumerate(strength_values)),
        doc_id=pa.int64(),
        strength=pa.float64(),
    )


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    predictions_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    rows = values(predictions_df, "quality", "predicted", "score")
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for _, predicted, score in rows
    )
    for label in (0, 1):
        is_correct = [
            predicted == label
            for true_label, predicted, _ in rows
            if true_label == label
        ]
        assert sum(is_correct) / len(is_correct) > 0.9


def test_scores_reuse_materialized_strengths_from_cutoff_fit(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    predictions_df = queries.quality_scores(spark, data_dir)
    assert (
        len(predictions_df.inputFiles()) == 1
        and predictions_df.inputFiles() != docs.inputFiles()
    )
    assert sorted(values(predictions_df, "doc_id")) == sorted(values(docs, "doc_id"))


def test_logistic_fit_recovers_log_odds():
    differences = np.array([[1.0], [1.0], [1.0], [-1.0]])
    assert minimise_logistic_loss(differences, penalty=1e-9) == pytest.approx(
        [np.log(3)], abs=1e-4
    )


def test_text_features_match_hand_computed_values():
    texts = TextArray.of(pa.array(["", "Go go go go!\nGo go go go!", "after"]))
    features = dict(zip(quality.FEATURES, quality.extract_text_features(texts)[1]))
    assert (
        features["upper_case"]
        == features["exclamations"]
        == pytest.approx((2 / 25) ** 0.5)
    )
    assert features["repeated_words"] == features["doubled_words"] == 7 / 8
    assert (features["repeated_word_triples"], features["repeated_lines"]) == (
        5 / 6,
        1 / 2,
    )


def test_preference_pairs_require_strictly_higher_label(spark):
    labels = corpus.make_labels(
        spark, [(1, 2), (2, 1), (3, 1), (3, 1), (4, None), (None, 0)]
    )
    assert sorted(values(quality.build_preference_pairs(labels), "*")) == [
        (1, 2),
        (1, 3),
    ]
    many_labels = corpus.make_labels(spark, [(doc_id, doc_id) for doc_id in range(500)])
    assert (
        quality.build_preference_pairs(
            many_labels, max_documents=100, partners=2
        ).count()
        == 99 + 98
    )


@pytest.mark.parametrize(
    ("share", "rejected"), [(0, 0), (0.2, 1), (0.5, 1), (0.6, 3), (1, 5)]
)
def test_quantile_cutoff_does_not_split_ties(spark, share, rejected):
    ranked_df = strengths(spark, [-3, 0.5, 0.5, 1, 40])
    cutoff = quality.fit_cutoff_by_quantile(ranked_df, share)
    assert cutoff.rejected_share == rejected / 5
    predicted = values(
        quality.classify_quality(ranked_df, cutoff), "predicted", by="doc_id"
    )
    assert predicted == [0] * rejected + [1] * (5 - rejected)


def test_label_based_cutoff_uses_quantile_of_full_corpus(spark):
    ranked_df = strengths(spark, [-9, -8, -4, 2, 3, 4, 5, 6])
    assert quality.fit_cutoff_by_labels(
        ranked_df, corpus.make_labels(spark, [(2, 0), (3, 1)])
    ) == (
        pytest.approx(-1, abs=0.01),
        3 / 8,
    )
    assert (
        quality.fit_cutoff_by_labels(
            ranked_df, corpus.make_labels(spark, [(7, 1)])
        ).rejected_share
        == 0
    )


def test_classifies_edge_case_rows_and_long_text_without_truncation(spark):
    random = Random(1)
    rows = [(n, (corpus.prose if n % 3 else junk)(random, 20 + n)) for n in range(60)]
    rows += [rows[0], (None, "no id"), *((70, text) for text in corpus.EDGE_CASE_TEXTS)]
    rows += [(80, corpus.prose(random, 1000) + junk(random, 200_000))]
    docs = corpus.with_colliding_columns(
        corpus.make_documents(spark, rows), "strength", "score"
    )
    labels = corpus.make_labels(
        spark, [*((n, int(n % 3 > 0)) for n in range(40)), (999, 0)]
    )
    ranker = quality.fit_quality_ranker(docs, quality.build_preference_pairs(labels))
    ranked_df = quality.rank_documents(docs, ranker)
    predictions = corpus.collect_records(
        quality.classify_quality(
            ranked_df, quality.fit_cutoff_by_labels(ranked_df, labels)
        )
    )
    corpus.assert_colliding_columns_preserved(predictions)
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert [row["predicted"] for row in predictions[:61]] == [
        int(n % 3 > 0) for n in range(61)
    ]
    assert predictions[62]["score"] == predictions[63]["score"]
    assert predictions[-1]["predicted"] == 0


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_accepts_all_documents_without_labels(spark, texts):
    docs = corpus.make_documents_from_texts(spark, texts)
    labels = corpus.make_labels(spark, [])
    ranker = quality.fit_quality_ranker(docs, quality.build_preference_pairs(labels))
    ranked_df = quality.rank_documents(docs, ranker)
    predictions_df = quality.classify_quality(
        ranked_df, quality.fit_cutoff_by_labels(ranked_df, labels)
    )
    assert values(predictions_df, "predicted") == [1] * len(texts)
