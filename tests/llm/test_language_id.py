from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from shoptrail.llm import queries
from shoptrail.llm.language_id import (
    fit_language_filters,
    identify_languages,
    compute_language_scores,
)
from shoptrail.llm.text_arrays import TextArray
from tests.helpers import values
from tests.llm import corpus

# Use eleven synthetic languages so that their filters span more than one slice.
LANGUAGES = {
    f"l{lang_index:02d}": [
        "".join(Random(100 * lang_index + n).choices(alphabet, k=3)) for n in range(12)
    ]
    for lang_index, alphabet in enumerate(["abcdefghijklmnop"] * 10 + ["абвгдежзик"])
}


def make_labelled_texts(spark, rows: list[tuple]):
    return corpus.make_df(spark, rows, lang=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (lang, corpus.prose(Random(1), 800, vocabulary))
        for lang, vocabulary in LANGUAGES.items()
    ]
    return make_labelled_texts(
        spark, [*rows, rows[0], (None, "zzz " * 99), ("mute", None), ("mute", "123")]
    )


def test_predicts_language_of_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    predictions_df = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    is_correct = [
        label == predicted
        for label, predicted in values(predictions_df, "lang", "lang_pred")
    ]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.98


def test_handles_many_languages_edge_case_rows_and_long_text(spark, training):
    rng = Random(2)
    filters = fit_language_filters(training)
    assert filters.languages == list(LANGUAGES)
    rows = [
        (lang, corpus.prose(rng, 6, vocabulary).upper())
        for lang, vocabulary in LANGUAGES.items()
    ] * 2
    prefix, suffix = (
        corpus.prose(rng, n, LANGUAGES[f"l0{n % 7}"]) for n in (70_001, 140_002)
    )
    rows += [
        ("l02", f"{prefix} {suffix}"),
        *(("und", text) for text in (None, "", "12 ?", "😀")),
    ]
    docs = corpus.with_colliding_columns(
        make_labelled_texts(spark, rows), "score", "lang_pred"
    )
    predictions = corpus.collect_records(identify_languages(docs, filters))
    corpus.assert_colliding_columns_preserved(predictions)
    assert [row["lang_pred"] for row in predictions] == [lang for lang, _ in rows]
    assert all(0.5 < row["score"] <= 1 for row in predictions[:-4])
    assert [row["score"] for row in predictions[-4:]] == [0] * 4


def test_scores_correct_for_false_positives_in_undersized_filters(training):
    filters = fit_language_filters(training, max_bytes=4096)
    unknown_language_text = "".join(
        map(chr, Random(3).choices(range(0x4E00, 0x9FFF), k=20_000))
    )
    assert filters.false_positive_rates.min() > 0.05
    assert (
        abs(
            compute_language_scores(
                TextArray.of(pa.array([unknown_language_text])), filters
            )
        ).max()
        < 0.05
    )


def test_breaks_ties_by_language_sort_order(spark):
    tied_df = make_labelled_texts(spark, [("b", "same words"), ("a", "same words")])
    assert values(
        identify_languages(tied_df, fit_language_filters(tied_df)), "lang_pred"
    ) == ["a", "a"]


def test_handles_empty_inputs(spark):
    filters = fit_language_filters(make_labelled_texts(spark, []))
    predictions_df = identify_languages(
        corpus.make_documents_from_texts(spark, ["words"]), filters
    )
    assert values(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert (
        corpus.collect_records(
            identify_languages(corpus.make_documents_from_texts(spark, []), filters)
        )
        == []
    )
