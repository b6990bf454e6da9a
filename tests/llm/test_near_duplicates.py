import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edpulse.llm.components import find_component_roots
from edpulse.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    remove_near_duplicates,
)
from edpulse.llm.shingles import MinMaxHasher, merge_similar, shingle_sets
from tests.llm.support import (
    collect_multiset,
    collect_by_doc_id,
    numbered_words,
    make_documents_df,
    with_conflicting_columns,
)


def roots_of(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_clusters(texts, width, threshold_percent):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    return {
        doc_id: (len(shingles[doc_id]), root)
        for doc_id, root in roots_of(shingles, edges).items()
    }


def make_near_duplicate_corpus():
    """Build a corpus of near-duplicates above and below the threshold, a transitive chain, exact duplicates and partial overlaps."""
    rng, texts = random.Random(5), []
    for variant in range(160):
        words = numbered_words(0, 100, f"b{variant % 2}_").split()
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(0, 100, 6)] = f"edit{rng.randrange(3)}"
        texts.append(" ".join(words))
    texts += [numbered_words(start, start + 60, "chain") for start in range(0, 120, 3)]
    texts += [
        numbered_words(0, 60, "shared") + " " + numbered_words(0, n % 20, f"own{n}_")
        for n in range(60)
    ]
    texts += [numbered_words(0, 30, "same")] * 40 + [
        "One",
        "ONE ",
        "one two",
        "É",
        "é",
        "",
        " \n",
        None,
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-20))


@pytest.mark.parametrize(
    "width, percent, block_shingles", [(3, 85, 2**18), (3, 85, 2000), (5, 80, 3000)]
)
def test_components_match_brute_force(spark, width, percent, block_shingles):
    texts = make_near_duplicate_corpus()
    config = SimilarityConfig(width, percent / 100, block_shingles=block_shingles)
    actual = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, texts), config)
    )
    assert {
        doc_id: (row.n_shingles, row.component_id) for doc_id, row in actual.items()
    } == brute_force_clusters(texts, width, percent)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=7))
def test_block_merge_matches_brute_force(sets):
    indices = range(len(sets))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    merged = merge_similar(
        [np.array(sorted(shingles)) for shingles in sets],
        np.array(indices),
        Fraction(3, 5),
    )
    assert merged.tolist() == list(roots_of(indices, edges).values())


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: numbered_words(0, 22), 2: numbered_words(0, 19)}
    texts |= {3: numbered_words(0, 102, "x"), 4: numbered_words(0, 86, "x")}
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(3, 0.85)
    )
    assert collect_multiset(result_df) == {
        (1, 20, 1, True): 1,
        (2, 17, 1, False): 1,
        (3, 100, 3, True): 1,
        (4, 84, 4, True): 1,
    }


def test_handles_edge_case_rows(spark):
    long_text = numbered_words(0, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, "A\tb"),
        (None, "a b"),
        (5, long_text),
        (6, long_text + " more"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert collect_multiset(
        find_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    ) == {
        (1, 1, True): 1,
        (2, 2, True): 1,
        (3, 3, True): 2,
        (4, 3, False): 1,
        (None, None, True): 1,
        (5, 5, True): 1,
        (6, 5, False): 1,
    }
    short_docs_df = docs_df.filter("NOT coalesce(doc_id, 0) IN (5, 6)")
    assert collect_multiset(remove_near_duplicates(short_docs_df)) == collect_multiset(
        short_docs_df.filter("NOT doc_id <=> 4").distinct()
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert remove_near_duplicates(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(
            make_documents_df(spark, []), SimilarityConfig(threshold=0)
        )


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHasher.for_threshold(0.85, 1e-6)
    estimates = []
    for trial in range(1500):
        sets = shingle_sets(
            pa.array(
                [numbered_words(0, 3, f"t{trial}_"), numbered_words(1, 4, f"t{trial}_")]
            ),
            1,
        )
        estimates.append(
            np.mean(hasher.signature(sets[0]) == hasher.signature(sets[1]))
        )
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.85 * 0.25 / (2 * len(hasher.multipliers))


def test_finds_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (200, leaf) for leaf in range(100, 140)
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "node long, root long")
    )
    expected = roots_of({node for edge in edges for node in edge}, edges)
    assert collect_multiset(roots_df) == {
        (node, root): 1 for node, root in expected.items() if node != root
    }
