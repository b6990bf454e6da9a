from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from edpulse.llm.nearest import CandidateBatch, build_pivot_table, quantise, top_matches
from tests.llm.support import collect_multiset, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(rows, k, is_query):
    rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if None not in (vec_id, vector) and None not in vector
    ]
    neighbours = Counter()
    for query_id, query in filter(lambda row: is_query(row[0]), rows):
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id) for score, vec_id in scores
        )
        neighbours.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        )
    return neighbours


def generate_clustered_vectors(n_rows, n_dims):
    rng = np.random.default_rng(3)
    centres = rng.integers(-200, 200, (25, n_dims))
    return centres[rng.integers(25, size=n_rows)] + rng.integers(
        -8, 8, (n_rows, n_dims)
    )


@pytest.mark.parametrize(
    "vectors",
    [
        generate_clustered_vectors(600, 16),
        np.random.default_rng(1).integers(-2, 3, (600, 2)),
        np.random.default_rng(2).integers(-40, 40, (600, 1))
        + 2**29 * (np.arange(600)[:, None] % 3 - 1),
    ],
    ids=["clustered", "mostly ties", "closer than the distances can tell"],
)
def test_top_matches_agree_with_brute_force(spark, vectors):
    rows = list(enumerate(vectors.tolist()))
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    matches_df = top_matches(
        build_pivot_table(vectors_df),
        vectors_df.filter("vec_id % 20 = 0"),
        k=5,
        block_components=1000,
    )
    assert collect_multiset(matches_df) == brute_force_knn(
        rows, 5, lambda vec_id: vec_id % 20 == 0
    )


def test_prunes_most_candidates_for_clustered_vectors(spark):
    vectors = generate_clustered_vectors(4000, 32)
    pivot_table = build_pivot_table(
        spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    )
    (batch,) = pivot_table.rows.toArrow().combine_chunks().to_batches()
    candidates = CandidateBatch(batch, pivot_table.pivots)
    for query_id, query in enumerate(vectors[:20]):
        candidates.improve(
            np.empty((2, 0), np.int64),
            query_id,
            query,
            np.linalg.norm(pivot_table.pivots - query, axis=1),
            5,
        )
    assert candidates.n_scored < 0.1 * 20 * len(vectors)


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, None),
        (2, [None, 1]),
        (None, [9, 9]),
        (3, []),
        (4, [0, 0]),
        (5, [3]),
    ]
    rows += [
        (6, [1, 1, 7] + [1] * 5000),
        (7, [2**62, 1]),
        (8, [2**61, 1]),
        (-9, [-(2**62), 0]),
        (10, [-(2**61), 0]),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    for k in (2, 20):
        assert collect_multiset(
            top_matches(build_pivot_table(vectors_df), vectors_df, k)
        ) == brute_force_knn(rows, k, lambda vec_id: True)


def test_empty_and_single_row_inputs_have_no_matches(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    for indexed_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_matches(build_pivot_table(indexed_df), queries_df, 5).isEmpty()


def test_quantise_floors_and_returns_null_for_non_finite_or_overflowing_values(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, float("nan"), float("-inf"), None, 1e30],)], "x array<float>"
    )
    assert df.select(quantise(F.col("x"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
