"""Skew-resistant window operators that avoid sorting a whole group in one task.

A plain window sends all the rows of a key to a single task, and the catch-all stay alone can account for
a large part of the journal. These operators split each group into segments, process the segments in
parallel, and combine the results using one summary row per segment.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpulse.sources.scratch import checkpoint

# Keys per block, and blocks per parent block, as powers of two. The top level uses the remaining 24 of 64 key bits.
_BLOCK_BITS = (16, 24)
_ROW_IN_PARTITION_BITS = 33


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``previous`` and ``next`` row.

    Groups are sorted by ``order_by``, ascending with nulls first, and adjacent rows are structs of those
    columns. Rows are range-partitioned into roughly equal sizes, so a large group spans several segments.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    df = partitioned.withColumns(
        {"_segment": F.struct(*keys, "_part"), "_item": F.struct(*order_by)}
    ).drop("_part")

    group_window = Window.partitionBy(*(f"_segment.{key}" for key in keys)).orderBy(
        "_segment._part"
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundaries = (
        df.groupBy("_segment")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(_item) AS head"),
            F.expr("max(_item) AS tail"),
        )
        .select(
            "_segment",
            (F.sum("size").over(group_window) - F.col("size")).alias("_offset"),
            F.lag("tail").over(group_window).alias("_before"),
            F.lead("head").over(group_window).alias("_after"),
            F.count("*").over(full_group_window).alias("_segments"),
        )
        .filter("_segments > 1")
    )

    segment_window = Window.partitionBy("_segment").orderBy("_item")
    window_columns = {
        "position": F.row_number().over(segment_window) + F.zeroifnull("_offset"),
        "previous": F.coalesce(F.lag("_item").over(segment_window), "_before"),
        "next": F.coalesce(F.lead("_item").over(segment_window), "_after"),
    }
    return (
        df.join(boundaries, "_segment", "left")
        .withColumns(window_columns)
        .drop("_item", *boundaries.columns)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Return all rows sorted by ``order_by``, nulls first, with a 1-based global row number.

    The sort is range-partitioned, and only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_IN_PARTITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    row_index = F.col("_id").bitwiseAND((1 << _ROW_IN_PARTITION_BITS) - 1)
    return sorted_df.select(
        (F.lit(list(offsets))[partition_id] + row_index).alias(output_col), *df.columns
    )


def with_preceding_max(
    df: DataFrame, key: str, value: str, output_col: str
) -> DataFrame:
    """Add the maximum ``value`` over all rows with a strictly smaller integer ``key``, or null if there is none.

    Keys are grouped into blocks by their high bits, and blocks recursively into parent blocks, so the
    number of distinct keys per window is bounded regardless of the key distribution.
    """
    return _preceding_max_by_block(checkpoint(df), key, value, output_col, _BLOCK_BITS)


def _preceding_max_by_block(
    df: DataFrame, key: str, value: str, output_col: str, levels: Sequence[int]
) -> DataFrame:
    if not levels:
        preceding_window = Window.orderBy(key).rangeBetween(
            Window.unboundedPreceding, -1
        )
        return df.withColumn(output_col, F.max(value).over(preceding_window))

    bits, *parent_levels = levels
    block_col = f"_block{len(levels)}"
    prefix_max_col = f"_carried{len(levels)}"
    df = df.withColumn(block_col, F.shiftright(key, bits))
    blocks = df.groupBy(block_col).agg(F.max(value).alias(value))
    blocks = _preceding_max_by_block(
        blocks, block_col, value, prefix_max_col, parent_levels
    ).drop(value)

    offset = F.col(key).bitwiseAND((1 << bits) - 1)
    preceding_window = (
        Window.partitionBy(block_col)
        .orderBy(offset)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.join(blocks, block_col, "left")
        .withColumn(
            output_col, F.greatest(F.max(value).over(preceding_window), prefix_max_col)
        )
        .drop(block_col, prefix_max_col)
    )
