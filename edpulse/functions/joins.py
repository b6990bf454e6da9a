"""Join helpers for null keys, skewed keys and manually maintained lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LIST_BYTES = 4 * 1024 * 1024

# A Bloom filter with this many 64-bit words has a false positive rate of about 1.5% per million keys.
BLOOM_FILTER_WORDS = 1 << 20


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_LIST_BYTES
) -> DataFrame:
    """Broadcast a lookup table if its estimated size is within ``max_bytes``, regardless of the cluster's threshold.

    Joins on site or unit are skewed, so they are best done without a shuffle. Tables that are larger, or of
    unknown size, get no broadcast hint.
    """
    size_bytes = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(lookup_df) if int(str(size_bytes)) <= max_bytes else lookup_df


def join_nulls_equal(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with null-safe equality, so that a null key (such as an unknown site) matches like any other value."""
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    condition = F.expr(" AND ".join(f"`{key}` <=> `_right_{key}`" for key in keys))
    return left.join(right, condition, how).drop(*(f"_right_{key}" for key in keys))


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by ``keys``, where the join keys may be skewed.

    A plain join would reuse the aggregate's partitioning, but adaptive query execution can only split a skewed
    partition when both sides are shuffled for the join itself. Null-safe join keys force that shuffle.
    """
    return join_nulls_equal(df, summary_df, keys, how)


def flag_join_candidates(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    flag_col: str,
    n_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Flag rows whose integer ``key`` may be in ``keys_df`` using a Bloom filter, which has no false negatives.

    Only flagged rows then need to be shuffled for an exact join. The filter is broadcast with at most ``n_words``
    64-bit words, so more keys raise the false positive rate while memory use stays bounded.
    """
    key_hash = F.xxhash64(F.col(key).cast("long"))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(n_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    return joined_df.withColumn(
        flag_col, F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")
