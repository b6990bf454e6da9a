"""Detect and remove boilerplate: lines repeated across a site's pages, such as menus, footers and notices."""

from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.functions.joins import join_group_summary, join_nulls_equal
from edpulse.llm.bounded import MAX_BROADCAST_BYTES
from edpulse.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from edpulse.sources.scratch import checkpoint_as_parquet

MAX_RATIO = 0.01
MIN_PAGES = 3

_BLANKS = " \t\r\f\v\N{NO-BREAK SPACE}"
_NUM_BUCKETS = 256
_OVERHEAD_BYTES = 64
_SALT_SHARES = 16_384


def find_boilerplate(
    pages_df: DataFrame,
    host: str = "host",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    near_copies: SimilarityConfig | None = None,
    content: str = "text",
) -> DataFrame:
    """Find lines of ``text`` that appear on more than ``max_ratio`` of a host's pages and on at least ``min_pages``.

    Returns ``host``, ``line_hash``, ``n_pages`` and ``host_pages``. Lines are trimmed before comparison and counted
    once per page; blank lines are ignored. Rows with a null host form their own group. A line exactly at
    ``max_ratio`` is not boilerplate.

    Rows with equal ``content`` (including null) count as one page with the union of their lines, so a widely duplicated
    article is not mistaken for boilerplate. If ``near_copies`` is set, near duplicates under it are merged likewise.
    """
    hashes = F.array_distinct(F.transform(_split_lines(F.col("text")), _line_hash))
    contents_df = pages_df.select(
        F.xxhash64(content).alias("doc_id"), F.col(content).alias("text")
    )
    pages_df = pages_df.select(
        F.col(host).alias("host"),
        F.xxhash64(content).alias("page"),
        hashes.alias("hashes"),
    )
    if near_copies is not None:
        grouped_df = join_group_summary(
            checkpoint_as_parquet(pages_df),
            _find_canonical_pages(contents_df, near_copies),
            ["page"],
        )
        pages_df = grouped_df.withColumn("page", F.coalesce("original", "page"))
    lines_df = pages_df.select(
        "host", "page", F.explode_outer("hashes").alias("line_hash")
    ).dropna(subset="line_hash")
    line_counts_df = lines_df.groupBy("host", "line_hash").agg(
        F.count_distinct("page").alias("n_pages")
    )
    host_counts_df = pages_df.groupBy("host").agg(
        F.count_distinct("page").alias("host_pages")
    )
    candidates_df = join_group_summary(
        line_counts_df.filter(F.col("n_pages") >= min_pages),
        host_counts_df,
        ["host"],
        "inner",
    )
    return candidates_df.filter(F.col("n_pages") / F.col("host_pages") > max_ratio)


def remove_boilerplate(
    pages_df: DataFrame,
    key: str = "doc_id",
    host: str = "host",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    near_copies: SimilarityConfig | None = None,
    content: str = "text",
) -> DataFrame:
    """Remove from ``text`` the lines that ``find_boilerplate`` detects for the row's host. No rows are dropped.

    Remaining lines keep their order and content. Null text stays null, and text consisting only of boilerplate becomes
    empty. ``count_as`` names an output column for the number of removed lines, replacing any column of that name.

    Each page is joined to its host's boilerplate hashes. This lookup table grows with the number of hosts, not pages,
    and is broadcast if it fits in ``max_broadcast_bytes``. Otherwise the pages are shuffled, and large hosts are
    salted using ``key``, which may be null or non-unique.
    """
    if max_ratio <= 0:
        raise ValueError("the ratio lies above 0")
    lookup_df = checkpoint_as_parquet(
        _group_hashes_by_host(
            find_boilerplate(pages_df, host, max_ratio, min_pages, near_copies, content)
        )
    )
    keyed_df = pages_df.select(
        F.col(host).alias("host"),
        F.xxhash64(key, "text").alias("draw"),
        F.struct("*").alias("page"),
    )
    if lookup_df.agg(F.zeroifnull(F.sum("n_bytes"))).first()[0] <= max_broadcast_bytes:
        joined_df = join_nulls_equal(keyed_df, F.broadcast(lookup_df), ["host"])
    else:
        joined_df = _join_salted(keyed_df, lookup_df)

    def null_if_boilerplate(line: Column, line_hash: Column) -> Column:
        is_boilerplate = F.array_contains(
            F.try_element_at("boilerplate", _hash_bucket(line_hash)), line_hash
        )
        return F.when(is_boilerplate, None).otherwise(line)

    text = F.col("page.text")
    is_clean = F.col("boilerplate").isNull()
    retained_lines = F.array_compact(
        F.zip_with("lines", F.transform("lines", _line_hash), null_if_boilerplate)
    )
    cleaned_df = joined_df.withColumn(
        "lines", F.when(~is_clean, _split_lines(text))
    ).withColumn("kept", retained_lines)
    page = F.col("page").withField(
        "text", F.when(is_clean, text).otherwise(F.array_join("kept", "\n"))
    )
    if count_as:
        page = page.withField(
            count_as, F.zeroifnull(F.array_size("lines") - F.array_size("kept"))
        )
    return cleaned_df.select(F.inline(F.array(page)))


def _find_canonical_pages(
    contents_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each near-duplicate ``page`` to the canonical page of its group, in the ``original`` column."""
    groups_df = find_near_duplicates(contents_df, similarity, hashed_ids=True)
    return checkpoint_as_parquet(
        groups_df.filter("NOT kept")
        .selectExpr("doc_id AS page", "component_id AS original")
        .distinct()
    )


def _group_hashes_by_host(boilerplate_df: DataFrame) -> DataFrame:
    """Collect each host's hashes into a ``boilerplate`` map, bucketed for fast lookup, and estimate its ``n_bytes``.

    Each line appears on more than ``max_ratio`` of the host's pages, so regardless of page count the map has fewer
    lines than ``1 / max_ratio`` average pages. A near-duplicate group counts as one page with the union of its lines.
    """
    by_bucket = boilerplate_df.groupBy(
        "host", _hash_bucket(F.col("line_hash")).alias("bucket")
    )
    buckets_df = by_bucket.agg(F.collect_list("line_hash").alias("hashes"))
    host_bytes = _OVERHEAD_BYTES + F.zeroifnull(
        F.octet_length(F.col("host").cast("string"))
    )
    return buckets_df.groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "hashes"))).alias(
            "boilerplate"
        ),
        (host_bytes + F.sum(_OVERHEAD_BYTES + 8 * F.size("hashes"))).alias("n_bytes"),
    )


def _join_salted(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Run a salted join on host, giving each host a number of salt values proportional to its row count.

    Fewer than ``_SALT_SHARES`` hosts can need more than one salt value, which bounds the broadcast size.
    """
    host_counts_df = checkpoint_as_parquet(df.groupBy("host").count())
    rows_per_salt = ceil(host_counts_df.agg(F.sum("count")).first()[0] / _SALT_SHARES)
    hot_hosts_df = F.broadcast(
        host_counts_df.select(
            "host", F.ceil(F.col("count") / rows_per_salt).alias("n_parts")
        ).filter("n_parts > 1")
    )
    n_salts = F.coalesce("n_parts", F.lit(1))
    salted_df = join_nulls_equal(df, hot_hosts_df, ["host"]).select(
        *df.columns, F.pmod("draw", n_salts).alias("salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1)).alias("salt")
    replicated_df = join_nulls_equal(lookup_df, hot_hosts_df, ["host"]).select(
        *lookup_df.columns, all_salts
    )
    return join_nulls_equal(salted_df, replicated_df.hint("merge"), ["host", "salt"])


def _hash_bucket(line_hash: Column) -> Column:
    return F.pmod(line_hash, F.lit(_NUM_BUCKETS))


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    # Spark decodes the whole line to right-trim it, so only do that when there is trailing whitespace.
    has_trailing_space = reduce(or_, map(line.endswith, _BLANKS))
    trimmed = F.when(has_trailing_space, F.btrim(line, F.lit(_BLANKS))).otherwise(
        F.ltrim(line, F.lit(_BLANKS))
    )
    return F.when(trimmed != "", F.xxhash64(trimmed))
