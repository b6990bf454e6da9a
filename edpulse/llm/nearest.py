"""Exact top-k inner product search over integer vectors, using a pivot table to prune candidates.

The table stores each vector's distances to a set of pivots. By the triangle inequality, a query is at least
``max |d(q, pivot) - d(x, pivot)|`` away from ``x``. Since ``2 q.x = |q|^2 + |x|^2 - d(q, x)^2``, this gives an upper
bound on the score. Candidates are scored in descending order of their bounds until none can reach the k-th best score.
Pruning skips most of the work on clustered data, but little when the intrinsic dimensionality is high.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edpulse.llm.bounded import iter_row_blocks, sample_rows
from edpulse.sources.scratch import checkpoint_as_parquet, scratch_folder

N_PIVOTS = 32
PIVOT_SAMPLE_ROWS = 2048
BLOCK_COMPONENTS = 2**21

_MATCH_SCHEMA = "query_number long, query_id long, vec_id long, score long"
_INT64_INFO = np.iinfo(np.int64)
# Distances are float32, so bounds are relaxed by this fraction of the largest norm, well above any rounding error.
_TOLERANCE = 1e-5
# Fixed per-query cost added to the component count when sizing a block.
_QUERY_OVERHEAD = 64


class PivotTable(NamedTuple):
    """Search index whose ``rows`` hold ``vec_id``, ``vector`` and the vector's ``distances`` to the ``pivots``."""

    pivots: np.ndarray
    rows: DataFrame


def quantise(embedding: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or overflows int64."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantise_component)


def build_pivot_table(
    vectors: DataFrame, n_pivots: int = N_PIVOTS, sample_size: int = PIVOT_SAMPLE_ROWS
) -> PivotTable:
    """Index ``vec_id`` and integer ``vector`` rows, selecting pivots farthest-first from at most ``sample_size`` rows.

    Rows with a null id, vector or component are skipped. Shorter vectors are treated as zero-padded.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    sample = _to_padded_matrix(
        _to_list_array(
            [
                row.vector
                for row in sample_rows(
                    valid_vectors.select("vector"), sample_size
                ).collect()
            ]
        )
    )
    pivot_indices = []
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(n_pivots, len(sample))):
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _pivot_distances(sample, sample[pivot_indices[-1:]])[:, 0]
        )
    pivots = sample[pivot_indices]

    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _pivot_distances(
                _to_padded_matrix(batch["vector"]), pivots
            ).astype(np.float32)
            yield batch.append_column(
                "distances", pa.array(list(distances), pa.list_(pa.float32()))
            )

    rows = valid_vectors.mapInArrow(
        add_distances, "vec_id long, vector array<long>, distances array<float>"
    )
    return PivotTable(pivots, checkpoint_as_parquet(rows))


def top_matches(
    table: PivotTable,
    queries: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries follow the same schema and rules as indexed rows, and never match rows with their own id. Ties are broken
    by the smaller id, and scores are clamped to the int64 range. Duplicate indexed rows are ranked separately, and
    duplicate queries each get their own results.

    The pivot table is never shuffled. Queries are sent to its partitions in blocks of at most ``block_components``
    values, and each task emits only its local top ``k`` per query.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    spark = queries.sparkSession
    folder = scratch_folder(spark, "matches")
    query_offset = 0
    for block in iter_row_blocks(
        _filter_valid_vectors(queries),
        lambda row: len(row.vector) + _QUERY_OVERHEAD,
        block_components,
    ):
        ids = np.array([row.vec_id for row in block], np.int64)
        vectors = _to_padded_matrix(_to_list_array([row.vector for row in block]))
        _search_pivot_table(table, ids, vectors, query_offset, k).write.parquet(
            folder, mode="append"
        )
        query_offset += len(block)
    rank = F.row_number().over(
        Window.partitionBy("query_number").orderBy(F.desc("score"), "vec_id")
    )
    ranked = (
        spark.read.schema(_MATCH_SCHEMA)
        .parquet(folder)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
    )
    return ranked.filter(F.col("rank") <= k)


class CandidateBatch:
    """A batch of pivot table rows, converted to NumPy arrays for reuse across queries."""

    def __init__(self, batch: pa.RecordBatch, pivots: np.ndarray):
        self.ids = batch["vec_id"].to_numpy()
        self.vectors = _to_padded_matrix(batch["vector"])
        self.distances = np.ascontiguousarray(
            _to_padded_matrix(batch["distances"]).T, np.float32
        )
        self.squares = _squared_norms(self.vectors)
        self.longest = np.sqrt(
            max(self.squares.max(initial=0), _squared_norms(pivots).max(initial=0))
        )
        self.n_scored = 0

    def improve(
        self,
        top_k: np.ndarray,
        query_id: int,
        query: np.ndarray,
        query_distances: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Merge this batch into the running ``top_k``, an array with scores in row 0 and ids in row 1, and return it."""
        squared_norm = _squared_norms(query)
        tolerance = _TOLERANCE * max(self.longest, np.sqrt(squared_norm))
        diffs = self.distances - query_distances.astype(np.float32)[:, None]
        min_distances = np.maximum(
            np.abs(diffs, out=diffs).max(axis=0, initial=0).astype(float) - tolerance, 0
        )
        upper_bounds = (
            squared_norm + self.squares - min_distances**2
        ) / 2 + tolerance**2

        def prune(indices: np.ndarray) -> np.ndarray:
            # Scores clamped to the int64 minimum are tied regardless of their bounds, so they cannot be pruned.
            can_prune = top_k.shape[1] == k and top_k[0, -1] > _INT64_INFO.min
            return (
                indices[upper_bounds[indices] >= top_k[0, -1]] if can_prune else indices
            )

        pending = prune(np.flatnonzero(self.ids != query_id))
        pending = pending[np.argsort(-upper_bounds[pending])]
        step = 4 * k
        while len(pending):
            scored = np.stack(
                [
                    self._scores(pending[:step], query, squared_norm),
                    self.ids[pending[:step]],
                ]
            )
            scored = np.hstack(
                [
                    top_k,
                    (
                        scored[:, scored[0] >= top_k[0, -1]]
                        if top_k.shape[1] == k
                        else scored
                    ),
                ]
            )
            top_k = scored[:, np.lexsort((scored[1], ~scored[0]))[:k]]
            pending, step = prune(pending[step:]), 4 * step
        return top_k

    def _scores(
        self, indices: np.ndarray, query: np.ndarray, squared_norm: float
    ) -> np.ndarray:
        self.n_scored += len(indices)
        n_dims = min(len(query), self.vectors.shape[1])
        vectors = self.vectors.take(indices, axis=0)[:, :n_dims]
        query = query[:n_dims]
        if self.longest * np.sqrt(squared_norm) < 2.0**62:
            return np.einsum("ij,j->i", vectors, query)
        return np.clip(
            vectors.astype(object) @ query.astype(object),
            _INT64_INFO.min,
            _INT64_INFO.max,
        ).astype(np.int64)


def _search_pivot_table(
    table: PivotTable,
    query_ids: np.ndarray,
    queries: np.ndarray,
    query_offset: int,
    k: int,
) -> DataFrame:
    pivots = table.pivots

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_distances, top_k = _pivot_distances(queries, pivots), [
            np.empty((2, 0), np.int64)
        ] * len(query_ids)
        for batch in batches:
            candidates = CandidateBatch(batch, pivots)
            top_k = [
                candidates.improve(*args, k)
                for args in zip(top_k, query_ids, queries, query_distances)
            ]
        if top_k:
            query_indices = np.repeat(
                np.arange(len(query_ids)), [matches.shape[1] for matches in top_k]
            )
            scores, match_ids = np.hstack(top_k)
            columns = {
                "query_number": query_offset + query_indices,
                "query_id": query_ids[query_indices],
                "vec_id": match_ids,
                "score": scores,
            }
            yield pa.record_batch(columns)

    return table.rows.mapInArrow(search_partition, _MATCH_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return rows.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))


def _to_list_array(vectors: list[list[int]]) -> pa.Array:
    return pa.array(vectors, pa.list_(pa.int64()))


def _to_padded_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=-1)


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    n_dims = min(vectors.shape[1], pivots.shape[1])
    products = vectors[:, :n_dims].astype(float) @ pivots[:, :n_dims].T.astype(float)
    return np.sqrt(
        np.maximum(
            _squared_norms(vectors)[:, None] + _squared_norms(pivots) - 2 * products, 0
        )
    )
