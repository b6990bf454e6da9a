"""Exact statistics of whole-minute delays, for groups of any size.

Rows are first counted per distinct value, with map-side combining. Medians and quantiles are then derived
from the cumulative counts, so the cost per group scales with its distinct values rather than its row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each statistic is a SQL aggregate over a group's histogram: `weight` is the row count for `value`, `reached` is
# the cumulative count up to and including it, and `total` and `mean` are the group's non-null count and mean.
ROW_COUNT = "sum(weight)"
NON_NULL_COUNT = "max(total)"
MEAN = "max(mean)"
SAMPLE_STD = (
    "sqrt(try_divide(sum(weight * (value - mean) * (value - mean)), max(total) - 1))"
)


def _value_at(position: str) -> str:
    return f"min(CASE WHEN reached > {position} THEN value END)"


MEDIAN = f"({_value_at('(total - 1) div 2')} + {_value_at('total div 2')}) / 2"


def nearest_rank_percentile(percent: int) -> str:
    """Return SQL for the value at zero-based position ``floor((n - 1) * percent / 100 + 0.5)`` in ascending order."""
    return _value_at(f"((total - 1) * {percent} + 50) div 100")


def discrete_percentile(percent: int) -> str:
    """Return SQL for the smallest value whose cumulative percentage is at least ``percent``."""
    return _value_at(f"(total * {percent} - 1) div 100")


def fraction_below(threshold: int) -> str:
    """Return SQL for the fraction of non-null values strictly below ``threshold``."""
    return f"try_divide(sum(if(value < {threshold}, weight, 0)), max(total))"


def describe_column(
    df: DataFrame, keys: Sequence[str], measure: str, statistics: Mapping[str, str]
) -> DataFrame:
    """Compute the named statistics of one integer column, returning one row per group."""
    values = df.selectExpr(*keys, f"{measure} AS value")
    histogram = _with_cumulative_counts(
        values.groupBy(*keys, "value").agg(F.expr("count(*) AS weight")), keys
    )
    return histogram.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in statistics.items())
    )


def describe_columns(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    statistics: Mapping[str, str],
    *,
    fine: bool = False,
) -> DataFrame:
    """Compute ``<measure>_<statistic>`` columns for several integer columns, returning one row per group.

    Set ``fine`` for fine-grained groups, such as site and hour, where values rarely repeat and pre-aggregation
    saves nothing. Rows are then shuffled once in wide format instead of twice in long format.
    """

    def count_values(wide_df: DataFrame) -> DataFrame:
        long_df = wide_df.selectExpr(
            *keys, f"posexplode(array({', '.join(measures)})) AS (measure, value)"
        )
        return long_df.groupBy(*keys, "measure", "value").agg(
            F.expr("count(*) AS weight")
        )

    df = df.select(*keys, *measures)
    counts = (
        count_values(df.repartition(*keys))
        if fine
        else count_values(df).repartition(*keys)
    )
    statistics_sql = ", ".join(f"{sql} AS {name}" for name, sql in statistics.items())
    # Nulls are counted too, so every group has exactly one struct of statistics per measure.
    pivot_exprs = [
        f"by_measure[{index}].{name} AS {measure}_{name}"
        for index, measure in enumerate(measures)
        for name in statistics
    ]
    return (
        _with_cumulative_counts(counts, [*keys, "measure"])
        .groupBy(*keys, "measure")
        .agg(F.expr(f"struct(measure, {statistics_sql}) AS figures"))
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(figures)) AS by_measure"))
        .selectExpr(*keys, *pivot_exprs)
    )


def _with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("value"))
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.expr("sum(nvl2(value, weight, 0))").over(full_group_window)
    mean = F.try_divide(
        F.expr("sum(double(value) * weight)").over(full_group_window), total
    )
    return counts.withColumns(
        {
            "reached": F.sum("weight").over(cumulative_window),
            "total": total,
            "mean": mean,
        }
    )
