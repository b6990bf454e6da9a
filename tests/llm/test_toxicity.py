import random
from itertools import product

import numpy as np
import pytest

from edpulse.llm.chain_field import fit_crf, compute_marginals
from edpulse.llm.toxicity import fit_toxicity_model, mark_toxic_spans, score_toxicity
from tests.llm.support import (
    collect_multiset,
    collect_by_doc_id,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)

# Made-up words used as placeholders for insults.
INSULTS = ["grubnik", "zorp", "flömpf"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_corpus(seed, n_docs):
    rng, texts = random.Random(seed), {}
    for doc_id in range(n_docs):
        words = generate_text(rng, rng.randint(10, 120)).split()
        for _ in range(rng.randint(2, 4) if doc_id % 5 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts[doc_id] = " ".join(words)
    return texts


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [*generate_corpus(1, 300).items(), (300, None), (301, ""), (None, "no id")],
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(302)]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (999, 1)]
    labels_df = with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    return fit_toxicity_model(
        mark_toxic_spans(with_conflicting_columns(docs_df), labels_df)
    )


@pytest.mark.parametrize("bond", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force(bond):
    scores = np.random.default_rng(0).normal(-1, 2, 20)
    offsets = np.array([0, 9, 9, 10, 20])
    expected, expected_pairs = [], 0.0
    for sequence_scores in np.split(scores, offsets[1:-1]):
        tag_sequences = np.array(list(product([0, 1], repeat=len(sequence_scores))))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ sequence_scores + bond * pair_counts)
        expected += list(weights @ tag_sequences / weights.sum())
        expected_pairs += weights @ pair_counts / weights.sum()
    actual, actual_pairs = compute_marginals(scores, offsets, bond)
    assert actual == pytest.approx(expected) and actual_pairs == pytest.approx(
        expected_pairs
    )


def test_crf_learns_context_dependent_toxicity():
    token_ids = np.array([0, 1, 2, 0, 0, 1, 0, 0, 1, 0] * 40)
    tags = np.array([0, 1, 1, 0, 0, 0, 0, 0, 0, 0] * 40, bool)
    features = np.array([[10, 11, 12]])
    offsets = np.arange(0, 401, 10)
    crf = fit_crf(features, token_ids, offsets, tags)
    assert (
        (compute_marginals(crf.scores(features)[token_ids], offsets, crf.bond)[0] > 0.5)
        == tags
    ).all()


def test_classifies_unseen_documents(spark, model):
    scored_rows = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, generate_corpus(2, 200)), model)
    )
    assert {doc_id for doc_id, row in scored_rows.items() if row.score >= 0.3} == set(
        range(0, 200, 5)
    )


def test_span_offsets_index_code_points_in_original_text(spark, model):
    text = "İ😀 the—GRUBNIK… and “Flömpf”!"
    (row,) = (
        score_toxicity(make_documents_df(spark, {0: "é", 1: text}).coalesce(1), model)
        .filter("doc_id = 1")
        .collect()
    )
    assert [text[span.start : span.end] for span in row.spans] == ["GRUBNIK", "Flömpf"]


def test_learns_directly_from_annotated_spans(spark):
    rows = [
        (f"so {n} you zorp and more", 1, [(len(f"so {n} "), len(f"so {n} you zorp"))])
        for n in range(40)
    ]
    rows += [(f"so {n} you and you more", 0, None) for n in range(80)] + [
        ("a", None, []),
        ("b", 0, [None, (0, None)]),
    ]
    examples_df = spark.createDataFrame(
        rows, "text string, toxic int, spans array<struct<start: int, end: int>>"
    )
    scored_rows = collect_by_doc_id(
        score_toxicity(
            make_documents_df(spark, {1: "and you zorp so you"}),
            fit_toxicity_model(examples_df),
        )
    )
    assert [tuple(span) for span in scored_rows[1].spans] == [(4, 12)]


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(3), 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " zorp the" * 4000),
        (None, "zorp the zorp"),
    ] + [(5, "...")] * 2
    scored_df = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    assert collect_multiset(
        scored_df.selectExpr(
            "doc_id", "score >= 0.3", "score BETWEEN 0 AND 1", "size(spans)"
        )
    ) == {
        (1, False, True, 0): 1,
        (2, False, True, 0): 1,
        (3, False, True, 0): 1,
        (4, True, True, 4000): 1,
        (None, True, True, 2): 1,
        (5, False, True, 0): 2,
    }


def test_handles_empty_inputs_and_single_label(spark, model):
    docs_df = make_documents_df(spark, {1: "some words"})
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()
    for labels, min_score, max_score in [
        ([], 0.5, 0.5),
        ([(1, 0)], 0.0, 0.3),
        ([(1, 1)], 0.7, 1.0),
    ]:
        fitted_model = fit_toxicity_model(
            mark_toxic_spans(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
        )
        assert (
            min_score
            <= score_toxicity(docs_df, fitted_model).first().score
            <= max_score
        )
