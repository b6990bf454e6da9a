"""Scheduled incremental refresh: poll the journal and recompute only the months that are still changing."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from edpulse.functions.columns import union_all
from edpulse.functions.months import recent_months, shift_month
from edpulse.operators.parsing import EVENT_FIELDS, parse_timestamped_lines
from edpulse.plans import bronze, dimensions, polling, silver
from edpulse.plans.backfill import build_layers, is_built
from edpulse.plans.gold import GoldPublisher
from edpulse.plans.runs import Run, run_concurrently
from edpulse.settings import JournalSettings
from edpulse.sources.exports import Exports
from edpulse.sources.lake import Lake
from edpulse.sources.tables import Report

log = logging.getLogger(__name__)


def run_cycle(
    lake: Lake,
    exports: Exports,
    as_of: datetime,
    n_months: int = 2,
    run: Run | None = None,
    settings: JournalSettings = JournalSettings(),
) -> dict[str, Report]:
    """Run one scheduled cycle. The first is a full build; later ones reload dimensions and call ``refresh_recent``."""
    run = run or Run()
    exports = Exports(*map(settings.columns.to_standard, exports))
    if is_built(lake):
        dimension_jobs = {
            "care_units": partial(dimensions.load_care_units, lake, exports.care_units),
            "boxes": partial(dimensions.load_boxes, lake, exports.box_map),
        }
        reports = run_concurrently(lake.spark, dimension_jobs)
        reports |= refresh_recent(
            lake, exports.journal, exports.stay_registry, as_of, n_months, run, settings
        )
    else:
        reports = build_layers(lake, exports, None, as_of, run, settings)
    log.info(
        "the cycle as of %s wrote %s",
        as_of,
        {table: report["rows"] for table, report in reports.items()},
    )
    return reports


def refresh_recent(
    lake: Lake,
    journal: DataFrame,
    registry: DataFrame,
    as_of: datetime,
    n_months: int = 2,
    run: Run | None = None,
    settings: JournalSettings = JournalSettings(),
) -> dict[str, Report]:
    """Poll the journal, then overwrite the ``n_months`` ending with the month of ``as_of`` in bronze, silver and gold.

    Only the landed batches containing those months are parsed, so the cost does not grow with the history. The
    dimension tables must already be loaded. Older months are not rewritten, even if new lines would change them. Every
    step overwrites whole partitions, so an interrupted refresh is safe to rerun.
    """
    journal, registry = map(settings.columns.to_standard, (journal, registry))
    months = recent_months(as_of, n_months)
    run = run or Run()
    ingest_jobs = {
        "journal_batches": partial(polling.land_new_batches, lake, journal),
        "registry": partial(bronze.land_registry, lake, registry, months),
    }
    reports = run_concurrently(lake.spark, ingest_jobs)
    reports["journal"] = bronze.parse_journal(lake, months)

    # The last month also reads the next one, which is not refreshed but may have lines future-dated by clock skew.
    lookahead = parse_timestamped_lines(
        bronze.read_landed_months(lake, shift_month(months[-1], 1)), EVENT_FIELDS
    )
    lines = union_all(
        df.select("norec", *EVENT_FIELDS)
        for df in (lake.journal.read(months), lookahead)
    )
    landed_registry = lake.registry.read(months)
    care_units = lake.care_units.read()
    reports["stays"] = silver.publish_stays(
        lake, lines, landed_registry, care_units, months, run, settings
    )

    publisher = GoldPublisher(lake, partial(silver.stays_entered_in, lake), run)
    reports |= run_concurrently(
        lake.spark, publisher.jobs(lake.boxes.read(), as_of, months)
    )
    # Leave the last month stale: its stays affect the next month's crowding, which has not been recomputed.
    silver.clear_stale_months(lake, months[:-1])
    return reports
