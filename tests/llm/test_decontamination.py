import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edpulse.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from edpulse.llm.suffix_array import SENTINEL, find_maximal_matches, build_suffix_array
from tests.llm.support import (
    collect_multiset,
    collect_by_doc_id,
    numbered_words,
    make_documents_df,
    with_conflicting_columns,
)

SEQUENCES = st.lists(st.sampled_from([SENTINEL, 0, 0, 0, 1, 1, 2]), max_size=30).map(
    lambda values: values + [SENTINEL]
)


def make_items_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


@settings(deadline=None, max_examples=400)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_maximal_matches_agree_with_brute_force(doc_tokens, item_tokens, min_length):
    expected = []
    for doc_start in range(len(doc_tokens)):
        for item_start in range(len(item_tokens)):
            length = 0
            while (
                doc_tokens[doc_start + length]
                == item_tokens[item_start + length]
                != SENTINEL
            ):
                length += 1
            if (
                length >= min_length
                and not doc_tokens[doc_start - 1]
                == item_tokens[item_start - 1]
                != SENTINEL
            ):
                expected.append([doc_start, item_start, length])
    shard = np.array(doc_tokens)
    actual = find_maximal_matches(
        shard,
        build_suffix_array(shard),
        np.array(item_tokens),
        np.full(len(item_tokens), min_length),
    )
    assert actual.T.tolist() == expected


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_contamination_matches_brute_force_ngram_search(spark, block_bytes):
    rng = random.Random(1)
    docs = [rng.choices("abc", k=rng.randint(0, 30)) for _ in range(150)]
    items = [rng.choices("abc", k=length) for length in (0, 3, 4, 5, 5, 6, 9, 12)]
    expected = {}
    for doc_id, words in enumerate(docs):
        hit_positions, matched_item_ids = set(), set()
        for item_id, item in enumerate(items):
            width = min(5, len(item))
            ngrams = [
                item[start : start + width]
                for start in range(len(item) - width + 1)
                if item
            ]
            for position in range(len(words)):
                if words[position : position + width] in ngrams:
                    hit_positions.update(range(position, position + width))
                    matched_item_ids.add(item_id)
        expected[doc_id] = (len(words), len(hit_positions), sorted(matched_item_ids))

    docs_df = make_documents_df(spark, enumerate(map(" ".join, docs)))
    benchmark_df = make_items_df(spark, enumerate(map(" ".join, items)))
    actual = collect_by_doc_id(
        find_contamination(docs_df, benchmark_df, 5, block_bytes)
    )
    assert {
        doc_id: (row.n_words, row.n_hit, row.item_ids) for doc_id, row in actual.items()
    } == expected
    clean_ids = {doc_id for doc_id, (_, n_hit, _) in expected.items() if not n_hit}
    assert (
        set(
            collect_by_doc_id(
                remove_contaminated(docs_df, benchmark_df, 5, block_bytes)
            )
        )
        == clean_ids
    )


def test_reports_longest_matches_with_offsets(spark):
    docs = {
        1: "x y " + numbered_words(3, 15).upper().replace(" ", ",\n") + " z",
        2: numbered_words(0, 9),
        3: numbered_words(0, 10) + " gap " + numbered_words(8, 20),
        4: numbered_words(0, 5),
        5: numbered_words(5, 10),
    }
    result_df = find_contamination(
        make_documents_df(spark, docs).coalesce(1),
        make_items_df(spark, [(7, numbered_words(0, 20))]),
    )
    matches = {
        doc_id: [tuple(match) for match in row.matches]
        for doc_id, row in collect_by_doc_id(result_df).items()
    }
    assert matches == {
        1: [(2, 12, 7, 3)],
        2: [],
        3: [(0, 10, 7, 0), (11, 12, 7, 8)],
        4: [],
        5: [],
    }
    assert collect_multiset(longest_matches(result_df)) == {(7, 3, 12, 1, 2, 3): 1}


def test_handles_edge_case_rows(spark):
    long_text = numbered_words(0, 400_000, "filler") + " Émile ran"
    rows = [
        (1, None),
        (2, ""),
        (3, "émile ran"),
        (3, "émile ran"),
        (4, long_text),
        (None, "a lone word"),
        (None, "fine"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    items = [(1, None), (2, "?!"), (3, "Émile RAN"), (3, "Émile RAN"), (None, "lone")]
    benchmark_df = with_conflicting_columns(make_items_df(spark, items))
    result_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id", "n_words", "n_hit", "size(item_ids)"
    )
    assert set(collect_multiset(result_df).items()) == {
        (row, 1)
        for row in [
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            (3, 2, 0, 0),
            (4, 400_002, 2, 1),
            (None, 3, 1, 0),
            (None, 1, 0, 0),
        ]
    }
    assert collect_multiset(
        remove_contaminated(docs_df, benchmark_df)
    ) == collect_multiset(docs_df.filter("doc_id < 4 OR text = 'fine'"))


def test_handles_long_item_and_repetitive_text(spark):
    docs_df = make_documents_df(
        spark, {1: numbered_words(0, 20_000), 2: "la " * 100_000}
    )
    actual = collect_by_doc_id(
        find_contamination(
            docs_df,
            make_items_df(spark, [(1, numbered_words(5, 20_005)), (2, "la " * 12)]),
        )
    )
    assert (actual[1].n_hit, len(actual[1].matches), actual[2].n_hit) == (
        19_995,
        1,
        100_000,
    )


def test_handles_empty_inputs(spark):
    docs_df = make_documents_df(spark, {1: "some words"})
    empty_benchmark_df = make_items_df(spark, [])
    assert collect_multiset(
        find_contamination(docs_df, empty_benchmark_df), "n_words", "n_hit"
    ) == {(2, 0): 1}
    assert remove_contaminated(docs_df, empty_benchmark_df).count() == 1
    assert find_contamination(
        make_documents_df(spark, []), make_items_df(spark, [(1, "words")])
    ).isEmpty()
