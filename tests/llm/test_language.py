import random

import numpy as np
import pytest

from edpulse.llm.language import fit_language_model, identify_language, remove_rejected
from tests.llm.support import (
    SYLLABLES,
    collect_multiset,
    collect_by_doc_id,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_labelled_documents(seed, n_docs, length_range):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=n_docs)
    return [
        (doc_id, generate_text(rng, rng.randint(*length_range), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(spark):
    rows = generate_labelled_documents(1, 200, (20, 200))
    rows += [
        rows[0],
        (None, "no label", None),
        (900, None, "xx"),
        (901, "", "xx"),
        (902, "123 ...", "xx"),
    ]
    return with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_identifies_and_accepts_unseen_texts(spark, model):
    rows = generate_labelled_documents(2, 300, (5, 60))
    predictions = collect_by_doc_id(
        identify_language(spark.createDataFrame(rows, LABELLED_SCHEMA), model)
    )
    assert model.languages == sorted(SYLLABLES)
    assert [
        (predictions[doc_id].lang_pred, predictions[doc_id].rejected)
        for doc_id, _, _ in rows
    ] == [(lang, False) for _, _, lang in rows]


def test_scores_are_calibrated_for_similar_languages(spark):
    rng = random.Random(7)
    words = generate_text(rng, 40).split()
    vocabularies = {"north": words[:32], "south": words[8:]}

    def generate_rows(n_docs, n_words):
        languages = rng.choices(list(vocabularies), k=n_docs)
        texts = [
            " ".join(rng.choices(vocabularies[lang], k=n_words)) for lang in languages
        ]
        return list(zip(range(n_docs), texts, languages))

    fitted_model = fit_language_model(
        spark.createDataFrame(generate_rows(200, 100), LABELLED_SCHEMA)
    )
    rows = generate_rows(2000, 3)
    predictions = collect_by_doc_id(
        identify_language(spark.createDataFrame(rows, LABELLED_SCHEMA), fitted_model)
    )
    is_correct = np.array(
        [predictions[doc_id].lang_pred == lang for doc_id, _, lang in rows]
    )
    is_rejected = np.array([predictions[doc_id].rejected for doc_id, _, _ in rows])
    assert np.mean([row.score for row in predictions.values()]) == pytest.approx(
        is_correct.mean(), abs=0.06
    )
    assert is_correct[~is_rejected].mean() > is_correct[is_rejected].mean() + 0.2


def test_model_is_independent_of_row_order(training, model):
    assert np.array_equal(
        fit_language_model(training.repartition(3)).embeddings, model.embeddings
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    mostly_german = (
        generate_text(rng, 2000, "fr") + " " + generate_text(rng, 300_000, "de")
    )
    french = generate_text(rng, 30, "fr").upper()
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — ½ 😀"),
        (4, mostly_german),
        (None, french),
        (5, "言語を識別する。" * 9),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    predictions_df = identify_language(docs_df, model)
    assert collect_multiset(
        predictions_df.filter("NOT doc_id <=> 5").selectExpr(
            "doc_id", "lang_pred", "ceil(score)", "rejected"
        )
    ) == {
        (1, "und", 0, True): 1,
        (2, "und", 0, True): 2,
        (3, "und", 0, True): 1,
        (4, "de", 1, False): 1,
        (None, "fr", 1, False): 1,
    }
    unknown_language_row = collect_by_doc_id(predictions_df)[5]
    assert (
        unknown_language_row.rejected
        and unknown_language_row.lang_pred in model.languages
    )
    assert collect_multiset(remove_rejected(docs_df, model)) == collect_multiset(
        docs_df.filter("coalesce(doc_id, 4) = 4")
    )


def test_handles_empty_inputs_and_single_language(spark, model):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    single_row_df = spark.createDataFrame([(1, "a", "en")], LABELLED_SCHEMA)
    assert identify_language(empty_df, model).isEmpty()
    assert collect_multiset(
        identify_language(single_row_df, fit_language_model(empty_df))
    ) == {(1, "und", 0.0, False): 1}
    assert collect_multiset(
        identify_language(single_row_df, fit_language_model(single_row_df))
    ) == {(1, "en", 1.0, False): 1}
