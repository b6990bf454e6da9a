"""Small helpers for handling columns and schemas."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(lambda left, right: left | right, conditions, F.lit(False))


def fraction_true(flag: ColumnLike) -> Column:
    """Aggregate function: return the fraction of non-null flags that are true, or null if there are none."""
    return F.avg(column(flag).cast("int"))


def bitmap_count_distinct(value: ColumnLike) -> Column:
    """Aggregate function: count distinct non-null integers exactly. A group must share one ``bitmap_bucket_number``."""
    return F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(value)))


def without_pushdown(column_names: Sequence[str]) -> Column:
    """Select columns unchanged through a single-row generator to block predicate pushdown on them."""
    return F.expr(f"inline(array(struct({', '.join(column_names)})))")


def require_columns(df: DataFrame, column_names: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing from ``df``."""
    missing = [name for name in column_names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
