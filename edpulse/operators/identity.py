"""Identity resolution: cluster the patient numbers linked by merged patient records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.joins import join_group_summary
from edpulse.functions.text import pad_patient_number, extract_patient_number, strip
from edpulse.sources.scratch import checkpoint_as_parquet


def resolve_patient_identities(registry: DataFrame) -> DataFrame:
    """Return each patient number in the registry with its cluster's id (the smallest member) and size.

    Each registry row is an edge between its patient number and the one that prefixes its visit key.
    """

    def normalize_patient_number(column):
        return pad_patient_number(F.nullif(strip(column), F.lit("")))

    edges = registry.select(
        normalize_patient_number("ipp").alias("a"),
        normalize_patient_number(extract_patient_number("ippdate")).alias("b"),
    )
    patient_numbers = (
        edges.selectExpr("explode(array(a, b)) AS ipp")
        .filter("ipp IS NOT NULL")
        .distinct()
    )
    members = connected_components(edges).toDF("ipp", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    roots = cluster_sizes.withColumn("ipp", F.col("cluster_id"))
    clusters = join_group_summary(members, cluster_sizes, ["cluster_id"]).unionByName(
        roots
    )
    return patient_numbers.join(clusters, "ipp", "left").selectExpr(
        "ipp",
        "coalesce(cluster_id, ipp) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute the connected components of the edges between columns ``a`` and ``b``, returning each non-root
    ``node`` with its component's root (the smallest node) as ``parent``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration roughly halves path lengths and never increases the edge
    count. A node's neighbors are only aggregated to their minimum, so high-degree nodes are not a bottleneck.
    """
    edges = (
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    edges = checkpoint_as_parquet(edges)
    while not _is_star_forest(edges):
        edges = checkpoint_as_parquet(_small_star(_large_star(edges)))
    return edges


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach every node's children to its smallest parent."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    return join_group_summary(edges, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every node, and its other parents, to its smallest parent."""
    joined = join_group_summary(edges, _smallest_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, is_child)")
    unconverged_nodes = (
        endpoints.groupBy("id")
        .agg(F.expr("sum(is_child) + max(1 - is_child) AS ties"))
        .filter("ties > 1")
    )
    return unconverged_nodes.isEmpty()
