"""Helpers to sample, collect and broadcast data within explicit size limits, regardless of table size."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from edpulse.sources.scratch import checkpoint_as_parquet

MAX_LABELS = 256
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_SAMPLE_HASH_RANGE = 2**53


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising a ValueError if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def materialise_for_join(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Checkpoint ``df`` and broadcast it if it fits ``MAX_BROADCAST_BYTES``. Otherwise the join shuffles the texts."""
    checkpoint_df = checkpoint_as_parquet(df)
    return (
        F.broadcast(checkpoint_df)
        if (checkpoint_df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
        else checkpoint_df
    )


def iter_row_blocks(
    df: DataFrame, size_fn: Callable[[Row], int], block_size: int
) -> Iterator[list[Row]]:
    """Yield row blocks of at most ``block_size``. Oversized rows get their own; empty input yields one empty block."""
    block, current_size = [], 0
    for row in df.toLocalIterator():
        row_size = size_fn(row)
        if block and current_size + row_size > block_size:
            yield block
            block, current_size = [], 0
        block.append(row)
        current_size += row_size
    yield block


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by content hash, independently of row order and partitioning."""
    sample_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
    candidates_df = df.filter(
        sample_hash / _SAMPLE_HASH_RANGE < 2 * max_rows / max(df.count(), 1)
    )
    return candidates_df.distinct().orderBy(sample_hash).limit(max_rows)


def sample_texts(
    df: DataFrame, label_col: str, max_bytes: int
) -> tuple[list[Row], dict]:
    """Return distinct, untruncated examples with at most ``max_bytes`` of text per label, and each label's row count.

    Examples are sampled by content hash. Rows with a null label, or with null, empty or oversized text, are excluded.
    """
    text_bytes = F.octet_length("text")
    valid_df = df.filter(
        F.col(label_col).isNotNull() & text_bytes.between(1, max_bytes)
    )
    totals = collect_at_most(
        valid_df.groupBy(label_col).agg(F.count("*"), F.sum(text_bytes)),
        MAX_LABELS,
        f"values of {label_col}",
    )
    if not totals:
        return [], {}
    fractions = F.create_map(
        *(
            F.lit(entry)
            for label, _, total in totals
            for entry in (label, 2 * max_bytes / total)
        )
    )
    sample_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
    candidates_df = valid_df.filter(
        sample_hash / _SAMPLE_HASH_RANGE < fractions[F.col(label_col)]
    ).distinct()
    cumulative_df = candidates_df.withColumn(
        "filled",
        F.sum(text_bytes).over(Window.partitionBy(label_col).orderBy(sample_hash)),
    )
    sample = cumulative_df.filter(F.col("filled") <= max_bytes).collect()
    return sorted(sample, key=lambda row: (row[label_col], row.filled)), {
        label: count for label, count, _ in totals
    }
