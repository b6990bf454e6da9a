"""Compact the small files produced by continuous ingestion. Run only while the table's writer is paused."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.months import Months, month_keys
from edpulse.sources.lake import Lake
from edpulse.sources.tables import FILE_BYTES, Report

# Tables that grow by one file per delivery. `new_lines` does too, but streams track its files by name.
COMPACTABLE_TABLES = (
    "journal",
    "visit_summaries",
    "visit_state",
    "visit_entries",
    "registry_entries",
    "visit_matches",
    "account_hours",
    "staff_activity",
    "waits",
)


def compact(
    lake: Lake,
    tables: Collection[str] = COMPACTABLE_TABLES,
    months: Months = None,
    file_bytes: int = FILE_BYTES,
) -> dict[str, Report]:
    """Compact ``months`` of the given tables. Query results are unchanged even if interrupted; rerun to finish."""
    if unsupported := set(tables) - set(COMPACTABLE_TABLES):
        raise ValueError(
            f"{sorted(unsupported)} cannot be compacted; choose among {COMPACTABLE_TABLES}"
        )
    return {
        name: getattr(lake, name).compact(month_keys(months), file_bytes)
        for name in tables
    }


def compact_journal(
    lake: Lake, months: Months = None, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact the monthly journal, and return each month's row statistics and before/after file statistics."""
    table = lake.journal
    table.recover()
    before = {
        month: table.file_sizes(month) for month in table.partitions(month_keys(months))
    }
    compact(lake, ["journal"], months, file_bytes)
    after = {month: table.file_sizes(month) for month in before}
    file_stats = lake.spark.createDataFrame(
        [
            (month, len(old), sum(old), len(after[month]), max(after[month], default=0))
            for month, old in before.items()
        ],
        "month string, files_before long, bytes_before long, files_after long, largest_bytes long",
    )
    by_visit_and_day = table.read(list(before)).groupBy(
        "month", "ippdate", F.col("dt").cast("date").alias("day")
    )
    row_stats = by_visit_and_day.agg(
        F.count("*").alias("n"),
        F.min("norec").alias("low"),
        F.max("norec").alias("high"),
    )
    return (
        row_stats.groupBy("month")
        .agg(
            F.sum("n").alias("n_lines"),
            F.count_distinct("day").alias("n_days"),
            F.count_distinct("ippdate").alias("n_visits"),
            F.min("low").alias("min_norec"),
            F.max("high").alias("max_norec"),
        )
        .join(file_stats, "month")
    )
