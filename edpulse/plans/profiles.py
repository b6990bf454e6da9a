"""Profile a job's output: row counts, null rates and duplicate keys per partition."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.columns import union_all
from edpulse.operators.profiling import TableProfile, profile_partitions
from edpulse.sources.lake import Lake
from edpulse.sources.tables import Report, Table


class ProfileSpec(NamedTuple):
    """Profiling settings for a table: its public name, layer, expected unique key and internal columns to exclude."""

    name: str
    layer: str
    keys: Sequence[str]
    internal: Sequence[str] = ()


PROFILE_SPECS = {
    "journal_batches": ProfileSpec("bronze_journal_batches", "bronze", ["norec"]),
    "journal": ProfileSpec(
        "bronze_journal_monthly", "bronze", ["norec"], ["line_hash"]
    ),
    "registry": ProfileSpec("bronze_registry_monthly", "bronze", ["ipp", "iep"]),
    "care_units": ProfileSpec("dim_care_units", "dimensions", ["uf"]),
    "boxes": ProfileSpec("dim_boxes", "dimensions", ["site_uf"]),
    "stays": ProfileSpec(
        "silver_stays", "silver", ["site_uf", "dt_daterdv", "ist"], ["entry_month"]
    ),
    "entries": ProfileSpec("gold_entries", "gold", ["site_uf", "periode"], ["month"]),
    "delays": ProfileSpec("gold_delays", "gold", ["site_uf", "periode"], ["month"]),
    "quality": ProfileSpec("gold_quality", "gold", ["site_uf", "periode"], ["month"]),
    "crowding": ProfileSpec(
        "gold_crowding", "gold", ["site_uf", "date", "hour_int"], ["month"]
    ),
}
LAYERS = ("bronze", "dimensions", "silver", "gold")


def profile_written_partitions(
    lake: Lake,
    reports: Mapping[str, Report],
    layers: Collection[str] = LAYERS,
    key_overrides: Mapping[str, Sequence[str]] | None = None,
    n_examples: int = 5,
) -> dict[str, TableProfile]:
    """Profile the partitions listed in the ``reports`` of a backfill, cycle, refresh or restatement. Read-only.

    ``key_overrides`` maps public table names to key columns to use instead of the defaults.
    """
    profiles = {}
    for attribute, (
        name,
        layer,
        default_keys,
        internal_columns,
    ) in PROFILE_SPECS.items():
        if attribute not in reports or layer not in layers:
            continue
        table = getattr(lake, attribute)
        if isinstance(table, Table):
            df, partition = table.read(
                _get_report_partitions(reports[attribute])
            ), F.col(table.partition_by)
        else:
            df, partition = table.read(), F.lit(None)
        columns = [column for column in df.columns if column not in internal_columns]
        stats = profile_partitions(
            df,
            partition,
            columns,
            (key_overrides or {}).get(name, default_keys),
            serials=["norec"],
        )
        profiles[name] = TableProfile(stats, df.select(columns).limit(n_examples))
    return profiles


def union_column_profiles(profiles: Mapping[str, TableProfile]) -> DataFrame:
    """Union the column statistics of several profiles, adding a ``table_name`` column."""
    return union_all(
        profile.columns.select(F.lit(name).alias("table_name"), "*")
        for name, profile in profiles.items()
    )


def _get_report_partitions(report: Report) -> Collection:
    if report.get("batches"):
        return range(report["first_batch"], report["last_batch"] + 1)
    return report.get("partitions", [])
