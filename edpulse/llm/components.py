"""Distributed connected components for graphs too large to fit in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.joins import join_group_summary
from edpulse.sources.scratch import checkpoint_as_parquet


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes get no row of their own.

    ``edges`` must have the same two columns, with ``root < node`` in every row. In each iteration, a node picks its
    smallest neighbour as its parent, pointer-jumps to its grandparent, and rewires its other edges to the parents.
    This roughly halves path lengths. Iterations are checkpointed to shared storage, so executor loss reruns only one.
    """
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        joined = join_group_summary(
            join_group_summary(edges, parents, ["node"]),
            parents.toDF("root", "above"),
            ["root"],
        )
        is_parent_edge = F.col("root") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        dst = F.coalesce("above", "root")
        rewired = joined.groupBy(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
        ).agg(F.bool_or(~is_parent_edge | F.col("above").isNotNull()).alias("changed"))
        rewired = checkpoint_as_parquet(rewired)
        edges = rewired.filter("node != root").drop("changed")
        if not rewired.filter("changed").count():
            return edges
