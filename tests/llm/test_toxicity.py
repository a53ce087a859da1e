from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import queries
from shoptrail.llm.text_arrays import TextArray
from shoptrail.llm.toxicity import (
    fit_toxicity_model,
    score_toxicity,
    word_probabilities,
)
from tests.helpers import values
from tests.llm import corpus

# Synthetic toxic terms: several forms of one word, and a bigram whose words are benign alone.
TOXIC_WORDS = [f"grumbl{suffix}" for suffix in "aeiou"]
TOXIC_PHRASE = "rotten turnip"
VOCABULARY = [f"word{i:02d}" for i in range(60)]


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    clean_texts = [
        f"{random_text(rng, 15)} rotten {random_text(rng, 15)} turnip"
        for _ in range(120)
    ]
    toxic_texts = [
        f"{random_text(rng, 15)} {TOXIC_PHRASE if n % 3 else rng.choice(TOXIC_WORDS)} {random_text(rng, 15)}"
        for n in range(90)
    ]
    rows = [
        *enumerate([*clean_texts, *toxic_texts, None, ""]),
        (0, clean_texts[0]),
        (None, "word00"),
    ]
    label_rows = [
        *((n, int(n >= 120)) for n in range(212)),
        (0, 0),
        (0, None),
        (None, 1),
        (999, 1),
    ]
    docs = corpus.with_colliding_columns(corpus.make_documents(spark, rows), "size")
    return fit_toxicity_model(docs, corpus.make_labels(spark, label_rows))


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    rows = values(predictions_df, "toxic", "predicted", "score")
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for _, predicted, score in rows
    )
    for label, min_recall in ((0, 0.97), (1, 0.85)):
        is_correct = [
            predicted == label
            for true_label, predicted, _ in rows
            if true_label == label
        ]
        assert sum(is_correct) / len(is_correct) > min_recall


@pytest.mark.parametrize("context", ["rotten", "word07", "unheard"])
def test_word_probabilities_sum_to_one_for_both_classes(model, context):
    known_words = [*VOCABULARY, *TOXIC_WORDS, *TOXIC_PHRASE.split()]
    unseen_words = {f"{word[:6]}new" for word in known_words} | {"strange"}
    texts = TextArray.of(
        pa.array([f"{context} {word}" for word in [*known_words, *unseen_words]])
    )
    probabilities, _ = word_probabilities(texts, model)
    assert probabilities[1::2].sum(axis=0) == pytest.approx([1, 1])


def test_classifies_phrases_unseen_word_forms_and_edge_case_rows(spark, model):
    rng = Random(2)
    toxic_terms = (TOXIC_PHRASE.upper(), "grumbla!", "grumblest")
    toxic_texts = [f"{random_text(rng, 20)} {term}" for term in toxic_terms]
    toxic_texts.append(
        f"{random_text(rng, 100_000)} {f'{random_text(rng, 5)} {TOXIC_PHRASE} ' * 20_000}"
    )
    clean_texts = [
        f"turnip {random_text(rng, 9)} rotten",
        random_text(rng, 200_000),
        *corpus.EDGE_CASE_TEXTS,
    ]
    rows = [(None, text) for text in toxic_texts * 2] + [
        (1, text) for text in clean_texts
    ]
    docs = corpus.with_colliding_columns(
        corpus.make_documents(spark, rows), "score", "predicted"
    )
    predictions = corpus.collect_records(score_toxicity(docs, model))
    corpus.assert_colliding_columns_preserved(predictions)
    assert [row["predicted"] for row in predictions] == [1] * 8 + [0] * len(clean_texts)
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_training_sample_limit_bounds_vocabulary_size(spark):
    docs = corpus.make_documents_from_texts(
        spark, [f"only{doc_id:03d}" for doc_id in range(200)]
    )
    labels = corpus.make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(200)])
    words, _ = fit_toxicity_model(docs, labels, order=1, max_bytes=70).shared_words
    assert len(np.unique(words)) == 20


def test_handles_empty_inputs(spark):
    empty_docs = corpus.make_documents_from_texts(spark, [])
    empty_model = fit_toxicity_model(empty_docs, corpus.make_labels(spark, []))
    scored_df = score_toxicity(
        corpus.make_documents_from_texts(spark, ["a b", None]), empty_model
    )
    assert values(scored_df, "score") == [0.5, 0.5]
    assert corpus.collect_records(score_toxicity(empty_docs, empty_model)) == []
