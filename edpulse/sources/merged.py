"""Merge-on-read tables: updates are appended, so each batch writes only the rows it changes."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.sources.tables import FILE_BYTES, Transform, Report, Table


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table whose reads apply ``merge`` to the stored ``changes``, filter on ``visible`` and select ``columns``.

    ``merge`` must give the same result if some rows were already merged or were appended twice.
    """

    changes: Table
    merge: Transform
    columns: Sequence[str] = ("*",)
    visible: str = "true"

    def upsert(self, df: DataFrame, *, clustered: bool = False) -> Report:
        """Append changes without reading or rewriting existing data. Skip the shuffle if already ``clustered``."""
        return self.changes.append(df, clustered=clustered)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Return the current merged rows. Only pass ``partitions`` if no key's changes span multiple partitions."""
        return (
            self.merge(self.changes.read(partitions))
            .filter(self.visible)
            .selectExpr(*self.columns)
        )

    def compact(
        self, partitions: Collection | None = None, file_bytes: int = FILE_BYTES
    ) -> Report:
        """Compact partitions that have many files, replacing their change records with the merged rows."""
        return self.changes.compact(partitions, file_bytes, self.merge)


def keep_first(keys: Sequence[str], order_by: str) -> Transform:
    """Build a merge function that keeps each key's distinct top-ranked rows under the SQL ``order_by`` clause."""
    rank_expr = (
        f"rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _rank"
    )
    return (
        lambda df: df.selectExpr("*", rank_expr)
        .filter("_rank = 1")
        .drop("_rank")
        .distinct()
    )


def keep_min_max(keys: Sequence[str], aggregations: Mapping[str, str]) -> Transform:
    """Build a merge function that takes each column's ``min`` or ``max`` per key, as set in ``aggregations``."""
    return lambda df: _aggregate(df, keys, aggregations)


def sum_across_batches(
    keys: Sequence[str], count_col: str, aggregations: Mapping[str, str]
) -> Transform:
    """Build a merge function like ``keep_min_max`` that also sums ``count_col`` across batch IDs (``delivery``).

    Only the latest batch is ever replayed. A replayed row is then either a duplicate or already included in a
    compacted row with the same batch ID, so the larger of the two counts is correct.
    """

    def merge(df: DataFrame) -> DataFrame:
        deduplicated_df = _aggregate(
            df, [*keys, "delivery"], {count_col: "max", **aggregations}
        )
        return _aggregate(
            deduplicated_df, keys, {count_col: "sum", "delivery": "max", **aggregations}
        )

    return merge


def _aggregate(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.expr(f"{func}({name}) AS {name}") for name, func in aggregations.items())
    )
