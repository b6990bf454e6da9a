"""Incremental updates of the silver and gold tables.

A late line can move a stay to another site or invalidate its match, and an update can leave an hour empty.
Overwriting the affected month partitions handles all of these cases. In the crowding table, open stays end at
``as_of`` or, if that is None, at the start of the hour in which the micro-batch runs.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from edpulse.functions.months import with_adjacent_months
from edpulse.functions.times import local_now, month_of
from edpulse.operators.facts import stay_record
from edpulse.operators.stays import resolve_visit_month_units, summarize_by_unit_code
from edpulse.plans import bronze, silver
from edpulse.plans.gold import GoldPublisher, StayReader
from edpulse.plans.runs import run_concurrently
from edpulse.settings import JournalSettings
from edpulse.sources.lake import Lake
from edpulse.streaming.deliveries import start_stream
from edpulse.streaming.journal import read_new_lines_stream


def start_stays_stream(
    lake: Lake,
    settings: JournalSettings = JournalSettings(),
    *,
    read_registry: Callable[[list[str]], DataFrame] | None = None,
    with_gold: bool = False,
    as_of: datetime | None = None,
    until_done: bool = False,
) -> StreamingQuery:
    """Rebuild the stays for each month with newly ingested lines, and for the preceding month.

    Each micro-batch upserts per-visit summaries, and stays are built from those summaries, so no line is read twice.
    The dimension tables must already exist in the lake. The stored registry is used as is, unless ``read_registry``
    is given to first reload those months from a growing export. ``with_gold`` also refreshes the gold tables for the
    entry months of those stays.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = batch_df.withColumn("month", month_of("dt"))
        summaries_df = summarize_by_unit_code(
            batch_df, stay_record(settings), by=["month"], codes=settings.codes
        )
        months = with_adjacent_months(
            lake.visit_summaries.upsert(summaries_df, clustered=True)["partitions"], -1
        )
        if not months:
            return
        if read_registry is not None:
            bronze.land_registry(lake, read_registry(months), months)
        visits_df = resolve_visit_month_units(
            lake.visit_summaries.changes.read(with_adjacent_months(months, 1)),
            lake.care_units.read(),
        )
        report = silver.publish_visit_months(
            lake, visits_df, lake.registry.read(months), months, settings=settings
        )
        if with_gold:
            read_stays = partial(silver.stays_entered_in, lake)
            _refresh_gold(
                lake, read_stays, lake.boxes.read(), as_of, report["stale_months"]
            )
            silver.clear_stale_months(lake, report["stale_months"])

    return start_stream(
        lake, "stays", read_new_lines_stream(lake), process_batch, until_done
    )


def follow_indicators(
    lake: Lake,
    versions: DataFrame,
    boxes: DataFrame,
    as_of: datetime | None = None,
    *,
    until_done: bool = False,
) -> StreamingQuery:
    """Merge a stream of stay versions into the current stays and refresh the affected gold partitions.

    Use this when the gold tables are built from warehouse stays rather than from the lake's own journal.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        months = silver.merge_versions(lake, batch_df)["partitions"]
        _refresh_gold(lake, lake.current_stays.read, boxes, as_of, months)

    return start_stream(lake, "indicators", versions, process_batch, until_done)


def _refresh_gold(
    lake: Lake,
    read_stays: StayReader,
    boxes: DataFrame,
    as_of: datetime | None,
    months: list[str],
) -> None:
    open_until = as_of or local_now().replace(minute=0, second=0, microsecond=0)
    run_concurrently(
        lake.spark,
        GoldPublisher(lake, read_stays).jobs(boxes, open_until, months, onward=True),
    )
