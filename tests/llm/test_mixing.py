import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edpulse.llm.mixing import count_slots, mix_sources
from edpulse.llm.quotas import (
    PIECES_PER_PASS,
    capped_targets,
    min_cost_flow,
    fill_capacity,
)
from tests.llm.support import collect_multiset, with_conflicting_columns

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 40, "c": 100, "d": 50, "e": 0, "f": 9}
    weights = {"a": 5, "b": 2, "c": 1, "d": 1, "e": 9}
    assert capped_targets(sizes, weights, Fraction(270), 2) == {
        "a": 20,
        "b": 80,
        "c": 85,
        "d": 85,
        "e": 0,
        "f": 0,
    }


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 2), min_size=4, max_size=4),
    st.lists(st.integers(0, 4), min_size=3, max_size=3),
)
def test_finds_min_cost_max_flow(sizes, targets):
    tokens = dict(zip([("a", "b"), ("b", "c"), ("a",), ("c",)], sizes))
    quotas = dict(zip("abc", targets))
    arcs = [(pattern, source) for pattern in tokens for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * tokens[p] for p in tokens) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return -1, 0
        return sum(amounts), sum(
            -n * PIECES_PER_PASS // tokens[p]
            for p in tokens
            for n in range(1, outflow[p] + 1)
        )

    flow = min_cost_flow(tokens, quotas, max_repeats=2)
    candidate_flows = product(
        *(
            range(min(2 * tokens[pattern], quotas[source]) + 1)
            for pattern, source in arcs
        )
    )
    assert score_flow([flow[source][pattern] for pattern, source in arcs]) == max(
        map(score_flow, candidate_flows)
    )


@given(st.lists(st.integers(0, 60), max_size=8), st.integers(0, 200))
def test_fill_capacity_finds_closest_subset_sum_for_small_inputs(sizes, capacity):
    selected_indices = fill_capacity(sizes, capacity)
    subset_sums = map(sum, product(*((0, size) for size in sizes)))
    assert len(set(selected_indices)) == len(selected_indices)
    assert abs(sum(sizes[i] for i in selected_indices) - capacity) == min(
        abs(total - capacity) for total in subset_sums
    )


def test_balances_repeats_across_overlapping_sources(spark):
    memberships = [["code"], ["web", "code", "web"], ["web"], ["web"]]
    rows = [(n, "ten " * 10, memberships[n % 4]) for n in range(400)]
    rows += [(400, "", []), (401, "", None)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source array<string>"
    )
    mix = mix_sources(docs_df, {"code": 3, "web": 1})
    assert collect_multiset(mix.sources) == {
        ("code", 2000, 3000.0, 3000): 1,
        ("web", 3000, 1000.0, 1000): 1,
        (None, 0, 0.0, 0): 1,
    }
    expected_flows = [
        ('["code"]', "code", 1500),
        ('["code","web"]', "code", 1500),
        ('["web"]', "web", 1000),
    ]
    assert collect_multiset(mix.flows) == Counter(expected_flows)
    assert collect_multiset(mix.documents.selectExpr("least(doc_id % 4, 2)")) == {
        (0,): 150,
        (1,): 150,
        (2,): 100,
    }


def test_large_source_sample_meets_target_and_is_independent_of_row_order(spark):
    rng = random.Random(6)
    rows = [
        (n, "w " * rng.randint(1, 60), "hot" if n % 10 else "cold") for n in range(6000)
    ]
    docs_df = spark.createDataFrame(rows, SOURCE_DOCUMENTS_SCHEMA)
    weights = {"hot": 5, "cold": 1}
    mix = mix_sources(docs_df, weights)
    decisions = collect_multiset(mix.decisions, "doc_id", "copies")
    word_counts_df = mix.decisions.selectExpr(
        "sources[0] AS source", "size * copies AS words"
    )
    words_by_source = dict(word_counts_df.groupBy("source").sum("words").collect())
    assert words_by_source == pytest.approx(
        {row.source: row.target for row in mix.sources.collect()}, abs=0.5
    )
    assert collect_multiset(mix.documents, "doc_id") == {
        (doc_id,): copies for doc_id, copies in decisions if copies
    }
    assert (
        collect_multiset(
            mix_sources(docs_df.repartition(3), weights).decisions, "doc_id", "copies"
        )
        == decisions
    )
    assert (
        collect_multiset(
            mix_sources(docs_df, weights, seed=1).decisions, "doc_id", "copies"
        )
        != decisions
    )


def test_slot_count_bounds_per_task_sort_size_for_ten_billion_documents():
    n_slots = count_slots(10**10)
    assert max(n_slots, 10**10 / n_slots) == 100_000 and count_slots(1) == 1


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "Z"),
        (3, "x y", None),
        (3, "x y", None),
        (4, "x", "b"),
    ]
    rows += [(None, "w " * 300_000, 'é"')]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SOURCE_DOCUMENTS_SCHEMA)
    )
    requested_sources = []

    def get_weights(names):
        requested_sources.extend(names)
        return {name: int(name != "b") for name in names}

    mix = mix_sources(docs_df, get_weights, volume=9)
    assert requested_sources == ["Z", "a", "b", 'é"', None]
    assert collect_multiset(mix.decisions, "doc_id", "size", "copies") == {
        (1, 0, 0): 1,
        (2, 0, 0): 1,
        (3, 2, 2): 2,
        (None, 300_000, 2): 1,
        (4, 1, 0): 1,
    }
    repeated_df = docs_df.filter("coalesce(doc_id, 3) = 3")
    assert mix.documents.columns == docs_df.columns and collect_multiset(
        mix.documents
    ) == collect_multiset(repeated_df.union(repeated_df))


def test_handles_empty_input_and_rejects_too_many_patterns(spark):
    mix = mix_sources(spark.createDataFrame([], SOURCE_DOCUMENTS_SCHEMA), {})
    assert all(df.isEmpty() for df in mix)
    with pytest.raises(ValueError, match="patterns"):
        mix_sources(
            spark.createDataFrame(
                [(1, "x", "a"), (2, "x", "b")], SOURCE_DOCUMENTS_SCHEMA
            ),
            {},
            max_patterns=1,
        )
