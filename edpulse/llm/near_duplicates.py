"""Near-duplicate detection using min-max hash LSH, with every edge verified against the full shingle sets.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. LSH banding assigns the remaining documents to buckets. Buckets with the same smallest id (the *leader*) form a
   *candidate group*, so each text is shuffled once per candidate group instead of once per band.
3. Each candidate group is partitioned into blocks of bounded size. A task compares the sets in one block and emits
   only enough edges to connect the matches, never all pairs.
4. Most candidate groups fit in one block. In larger ones, the most representative member (the *hub*) is replicated to
   every block. Members still disconnected are then compared across block pairs, so no edge is lost to bucket size.
"""

import hashlib
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.functions.joins import join_group_summary
from edpulse.llm.batches import compute_text_features, sanitised_text
from edpulse.llm.bounded import materialise_for_join
from edpulse.llm.components import find_component_roots
from edpulse.llm.shingles import MinMaxHasher, merge_similar, shingle_sets
from edpulse.sources.scratch import checkpoint_as_parquet

# Fixed per-document cost added to the shingle count. This limits how many tiny documents fit in one block.
_DOCUMENT_OVERHEAD = 256


class SimilarityConfig(NamedTuple):
    """Near-duplicate settings: documents match if their ``width``-word shingles have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. LSH misses a pair exactly at the threshold with probability
    ``miss_rate``, and more similar pairs far less often. Each block holds about ``block_shingles`` shingles.
    """

    width: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_shingles: int = 2**18

    @property
    def fraction(self) -> Fraction:
        """The threshold's decimal value as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    hashed_ids: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in the connected component) and ``kept`` per row.

    A text shorter than the shingle width has one shingle; a null or blank text has none. Rows with no shingles or a
    null id match nothing and are kept. Duplicate rows produce duplicate results, and texts sharing an id may share edges.

    Hashed ids do not compress and quickly outgrow Spark's own filter on the candidate texts. Set ``hashed_ids`` to
    broadcast them instead when they are small enough. This does not affect the result.
    """
    if config.width < 1 or not 0 < config.threshold <= 1:
        raise ValueError(
            "shingles have at least one word, and the threshold lies above 0 and at most at 1"
        )
    sketches = checkpoint_as_parquet(_compute_sketches(docs, config))
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    unique_sketches = checkpoint_as_parquet(
        sketches.filter(is_eligible)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            *(F.first(name).alias(name) for name in ("n_shingles", "buckets")),
        )
    )
    members = checkpoint_as_parquet(_find_candidate_groups(unique_sketches))
    candidates = docs.select(
        F.col("doc_id").cast("long").alias("node"), sanitised_text().alias("text")
    )
    candidates = candidates.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    candidate_ids = members.select("node")
    if hashed_ids:
        candidate_ids = materialise_for_join(
            candidate_ids.distinct(), row_bytes=F.lit(32)
        )
    texts = checkpoint_as_parquet(
        candidates.join(candidate_ids, "node", "left_semi").distinct()
    )

    group_stats = members.groupBy("leader").agg(
        _n_blocks(F.sum(_document_cost()), config).alias("n_blocks"),
        F.max_by(
            "node", F.struct(F.col("node") != F.col("leader"), "n_shared", "node")
        ).alias("hub"),
    )
    large_groups = checkpoint_as_parquet(group_stats.filter("n_blocks > 1"))
    roots = find_component_roots(
        _verify_candidates(_assign_blocks(members, large_groups), texts, config)
    )
    block_pairs = _build_block_pairs(
        members.join(large_groups.select("leader"), "leader"), roots, texts, config
    )
    if (
        block_pairs is not None
        and not (
            extra_edges := _verify_candidates(block_pairs, texts, config)
        ).isEmpty()
    ):
        roots = find_component_roots(roots.unionByName(extra_edges))

    components = unique_sketches.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("component_id")
    )
    clustered = sketches.filter(is_eligible).join(components, "digest")
    singletons = sketches.filter(~is_eligible).withColumn(
        "component_id", F.col("doc_id")
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return clustered.unionByName(singletons).select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the smallest id in each component (one row per distinct text) and all rows with a null id."""
    by_id = find_near_duplicates(docs, config).dropna(subset="doc_id").groupBy("doc_id")
    decisions = by_id.agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected = materialise_for_join(
        decisions.filter("NOT kept OR n_rows > 1"), row_bytes=F.lit(32)
    )

    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unaffected = rows.join(affected, "doc_id", "left_anti").select("row.*")
    duplicate_ids = affected.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected
    duplicates = rows.join(duplicate_ids, "doc_id", "left_semi").withColumn(
        "content", F.xxhash64("row.text")
    )
    return unaffected.union(
        duplicates.dropDuplicates(["doc_id", "content"]).select("row.*")
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    width = config.width
    hasher = MinMaxHasher.for_threshold(config.threshold, config.miss_rate)

    def sketch_batch(texts: pa.Array) -> list[list]:
        sets = shingle_sets(texts, width)
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        return [
            [len(shingles) for shingles in sets],
            digests,
            list(hasher.buckets(sets)),
        ]

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return compute_text_features(
        rows,
        ["doc_id"],
        "n_shingles long, digest binary, buckets array<long>",
        sketch_batch,
    )


def _find_candidate_groups(unique_sketches: DataFrame) -> DataFrame:
    """Pair each ``leader`` with every ``node`` in its buckets, including itself, and count their shared buckets."""
    entries = unique_sketches.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    leaders = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n_nodes")
    )
    collisions = join_group_summary(
        entries, leaders.filter("n_nodes > 1"), ["bucket"], "inner"
    )
    return collisions.groupBy("leader", "node", "n_shingles").agg(
        F.count("*").alias("n_shared")
    )


def _document_cost() -> Column:
    return F.col("n_shingles") + _DOCUMENT_OVERHEAD


def _n_blocks(total_cost: Column, config: SimilarityConfig) -> Column:
    return F.ceil(total_cost / config.block_shingles)


def _assign_blocks(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into blocks, replicating the hub of a large group to all its blocks."""
    non_hubs = members.join(large_groups, "leader", "left").filter(
        ~F.col("node").eqNullSafe(F.col("hub"))
    )
    assigned = non_hubs.select(
        "leader",
        "node",
        F.pmod(F.xxhash64("node"), F.coalesce("n_blocks", F.lit(1))).alias("block"),
    )
    hubs = large_groups.select(
        "leader",
        F.col("hub").alias("node"),
        F.explode(_index_range(F.col("n_blocks"))).alias("block"),
    )
    return assigned.unionByName(hubs).withColumn("group", F.col("node"))


def _build_block_pairs(
    members: DataFrame, roots: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame | None:
    """Build block pairs covering the still-disconnected members of each candidate group, or return None if there are none.

    Members of a group's largest component need no comparison with each other, so the cost scales with the number of
    members outside that component times the group size.
    """
    labelled = members.join(roots, "node", "left").select(
        "leader", "node", "n_shingles", F.coalesce("root", "node").alias("group")
    )
    labelled = checkpoint_as_parquet(labelled)
    split_groups = (
        labelled.groupBy("leader")
        .agg((F.min("group") < F.max("group")).alias("divided"))
        .filter("divided")
    )
    unresolved = checkpoint_as_parquet(
        join_group_summary(labelled, split_groups, ["leader"], "left_semi")
    )
    if unresolved.isEmpty():
        return None
    unresolved = checkpoint_as_parquet(_prune_candidates(unresolved, texts, config))

    component_costs = unresolved.groupBy("leader", "group").agg(
        F.sum(_document_cost()).alias("weight")
    )
    layout = component_costs.groupBy("leader").agg(
        F.max_by("group", F.struct("weight", "group")).alias("largest"),
        _n_blocks(F.max("weight"), config).alias("n_main"),
        _n_blocks(F.sum("weight") - F.max("weight"), config).alias("n_stray"),
    )
    n_main = F.col("n_main")
    n_minor = F.col("n_stray")
    is_minor = F.col("group") != F.col("largest")
    block_id = F.when(is_minor, F.pmod(F.xxhash64("node"), n_minor)).otherwise(
        n_minor + F.pmod(F.xxhash64("node"), n_main)
    )
    partner_blocks = _index_range(F.when(is_minor, n_minor + n_main).otherwise(n_minor))
    paired = join_group_summary(
        unresolved, layout.filter(n_minor > 0), ["leader"], "inner"
    ).select(
        "leader",
        "node",
        "group",
        block_id.alias("own"),
        F.explode(partner_blocks).alias("partner"),
    )
    pair_key = F.struct(
        F.least("own", "partner").alias("low"),
        F.greatest("own", "partner").alias("high"),
    )
    return paired.select("leader", "node", "group", pair_key.alias("block"))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members that have too many unique shingles (found in only one text) to reach the similarity threshold.

    The upper bound assumes a member shares all its other shingles with the group member that has the fewest unique ones.
    This prunes large buckets of unrelated documents with a common passage, as well as heavily edited copies.
    """
    width, threshold = config.width, config.fraction
    texts = texts.join(members.select("node"), "node", "left_semi").withColumn(
        "holder", F.xxhash64("node", "text")
    )
    sets = compute_text_features(
        texts,
        ["holder"],
        "shingles array<long>",
        lambda batch: [
            [shingles.view("int64") for shingles in shingle_sets(batch, width)]
        ],
    )
    by_shingle = sets.select("holder", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    shingle_owners = by_shingle.agg(
        F.min("holder").alias("holder"), F.max("holder").alias("other")
    )
    counts = texts.join(
        shingle_owners.filter("holder = other").groupBy("holder").count(),
        "holder",
        "left",
    )
    unique_counts = counts.groupBy("node").agg(
        F.min(F.zeroifnull("count")).alias("own")
    )
    member_stats = checkpoint_as_parquet(members.join(unique_counts, "node"))

    min_unique_counts = member_stats.groupBy("leader").agg(F.min("own").alias("fewest"))
    max_intersection = F.col("n_shingles") - F.col("own")
    min_union = F.col("n_shingles") + F.col("fewest")
    can_match = (
        threshold.denominator * max_intersection >= threshold.numerator * min_union
    )
    return (
        join_group_summary(member_stats, min_unique_counts, ["leader"])
        .filter(can_match)
        .select(*members.columns)
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each block and emit an edge from each ``group`` to the smallest it merges with."""
    width, threshold = config.width, config.fraction

    def find_edges(block: pa.Table) -> pa.Table:
        groups = block["group"].to_numpy()
        merged = merge_similar(
            shingle_sets(block["text"].combine_chunks(), width), groups, threshold
        )
        return pa.table({"node": groups, "root": merged}).filter(merged != groups)

    blocks = assignments.join(texts, "node").groupBy("leader", "block")
    return checkpoint_as_parquet(
        blocks.applyInArrow(find_edges, "node long, root long")
    )


def _index_range(limit: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), limit - 1)
