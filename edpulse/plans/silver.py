"""Silver stay tables, built monthly from the journal or upserted from batches of stay versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.months import Months, month_keys, with_adjacent_months
from edpulse.functions.times import month_of, time_literal
from edpulse.operators.delays import with_delays
from edpulse.operators.facts import stay_record
from edpulse.operators.stays import build_monthly_stays, summarize_visit_months
from edpulse.operators.versions import current_stays
from edpulse.plans.runs import Run
from edpulse.settings import JournalSettings
from edpulse.sources import files, schemas
from edpulse.sources.lake import Lake
from edpulse.sources.scratch import checkpoint
from edpulse.sources.tables import Report

# Tracks the entry months in each stays partition, and the months that have changed since the last gold refresh.
# Gold is keyed by entry month, which can differ from the month the registry assigns to a stay.
_ENTRY_MONTHS_FILE = "entry_months.json"


def build_stays(
    lake: Lake,
    months: Months = None,
    run: Run | None = None,
    settings: JournalSettings = JournalSettings(),
) -> Report:
    """Rebuild the stays for ``months`` from bronze, reading only those months plus a one-month lookahead."""
    months = month_keys(months)
    lines = lake.journal.read(with_adjacent_months(months, 1))
    return publish_stays(
        lake,
        lines,
        lake.registry.read(months),
        lake.care_units.read(),
        months,
        run,
        settings,
    )


def publish_stays(
    lake: Lake,
    lines: DataFrame,
    monthly_registry: DataFrame,
    care_units: DataFrame,
    months: Months = None,
    run: Run | None = None,
    settings: JournalSettings = JournalSettings(),
) -> Report:
    """Build stays with delay and lineage columns from the inputs and overwrite the partitions for ``months``."""
    lines, monthly_registry, care_units = map(
        settings.columns.to_standard, (lines, monthly_registry, care_units)
    )
    visit_months = summarize_visit_months(
        lines, care_units, stay_record(settings), settings.codes
    )
    return publish_visit_months(
        lake, visit_months, monthly_registry, months, run, settings
    )


def publish_visit_months(
    lake: Lake,
    visit_months: DataFrame,
    monthly_registry: DataFrame,
    months: Months = None,
    run: Run | None = None,
    settings: JournalSettings = JournalSettings(),
) -> Report:
    """Publish stays like ``publish_stays``, starting from visits already aggregated by month.

    The entry months of both the existing and the new rows are persisted as ``stale_months`` before the overwrite,
    so a job retried after an interruption still knows which gold months to refresh.
    """
    months, run = month_keys(months), run or Run()
    if months is not None:
        monthly_registry = monthly_registry.filter(F.col("month").isin(months))
    stays = build_monthly_stays(visit_months, monthly_registry, stay_record(settings))
    stays = checkpoint(stays.withColumn("entry_month", month_of("dt_daterdv")))

    (month_index, stale_months), new_index = _load_entry_months(
        lake
    ), _collect_entry_months_by_partition(stays)
    updates = {
        month: new_index.get(month, [])
        for month in ({*month_index, *new_index} if months is None else months)
    }
    merged = {
        month: sorted({*month_index.get(month, []), *entry_months})
        for month, entry_months in updates.items()
    }
    stale_months = sorted(set(stale_months).union(*merged.values()))
    _save_entry_months(lake, month_index | merged, stale_months)
    lineage = {
        "ingested_at": time_literal(run.started_at),
        "ingest_run_id": F.lit(run.run_id),
    }
    report = lake.stays.replace(
        with_delays(stays).withColumns(lineage),
        months,
        null_ist=F.count_if(F.isnull("ist")),
    )
    _save_entry_months(lake, month_index | updates, stale_months)
    return report | {"stale_months": stale_months}


def clear_stale_months(lake: Lake, months: list[str]) -> None:
    """Mark the given entry months as up to date in gold."""
    month_index, stale_months = _load_entry_months(lake)
    _save_entry_months(lake, month_index, sorted(set(stale_months) - set(months)))


def list_entry_months(lake: Lake) -> list[str]:
    """Return the distinct entry months in the stays table, sorted."""
    return sorted(set().union(*_load_entry_months(lake)[0].values()))


def stays_entered_in(lake: Lake, months: list[str] | None) -> DataFrame:
    """Read the stays for the given entry months, deduplicated by keeping the latest ``journal_partition``.

    Partitions that contain none of these entry months are pruned.
    """
    if months is None:
        return current_stays(lake.stays.read(), newest_by="journal_partition")
    partitions = [
        month
        for month, entry_months in _load_entry_months(lake)[0].items()
        if set(entry_months) & set(months)
    ]
    stays = lake.stays.read(partitions).filter(F.col("entry_month").isin(months))
    return current_stays(stays, newest_by="journal_partition")


def _collect_entry_months_by_partition(stays: DataFrame) -> dict[str, list[str]]:
    return dict(
        stays.groupBy("journal_partition")
        .agg(F.sort_array(F.collect_set("entry_month")))
        .collect()
    )


def _load_entry_months(lake: Lake) -> tuple[dict[str, list[str]], list[str]]:
    state = files.read_json(lake.spark, lake.progress(_ENTRY_MONTHS_FILE))
    if state is None:
        return (
            _collect_entry_months_by_partition(lake.stays.read())
            if lake.stays.partitions()
            else {}
        ), []
    return state["held"], state["stale"]


def _save_entry_months(
    lake: Lake, month_index: dict[str, list[str]], stale_months: list[str]
) -> None:
    files.write_json(
        lake.spark,
        lake.progress(_ENTRY_MONTHS_FILE),
        {"held": month_index, "stale": stale_months},
    )


def merge_versions(lake: Lake, updates: DataFrame) -> Report:
    """Upsert stay versions into the current stays, rewriting only the affected entry-month partitions.

    The latest version of each key is kept, whether stored or incoming, so batches can be replayed or out of order.
    """
    updates = schemas.conform_to_schema(updates, schemas.STAY_VERSIONS).withColumn(
        "entry_month", month_of("dt_daterdv")
    )
    table = lake.current_stays
    return table.rewrite(
        table.partitions_of(updates),
        lambda existing: current_stays(existing.unionByName(updates)),
    )
