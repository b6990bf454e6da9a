"""Restate published months with late-arriving journal lines, and record the metrics that change."""

from datetime import datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.columns import union_all
from edpulse.functions.months import with_adjacent_months
from edpulse.functions.times import hours
from edpulse.plans import bronze, silver
from edpulse.plans.gold import GoldPublisher
from edpulse.plans.runs import StepCheckpoints, Run
from edpulse.settings import JournalSettings
from edpulse.sources.lake import Lake
from edpulse.sources.tables import Report, UnpartitionedTable

# The headline metrics of each gold table, and the absolute tolerance within which a metric counts as unchanged.
HEADLINE_METRICS = {
    "entries": ["n_entries"],
    "delays": ["d_entree_med_median", "pct_ioa_lt15"],
    "quality": ["pct_no_dp", "pct_no_ccmu"],
    "crowding": ["n_patients"],
}
TOLERANCE = 1e-9


def restate(
    lake: Lake,
    late_rows: DataFrame,
    as_of: datetime,
    run_id: str,
    settings: JournalSettings = JournalSettings(),
) -> dict[str, Report]:
    """Add raw journal rows of any age to an already built lake, and update the affected batches and months.

    Metrics are snapshotted before gold is rewritten, and ``read_changed_metrics`` returns the differences. To resume
    an interrupted run, pass the same ``run_id`` and rows. Rows already in the lake do not change any metric.
    """
    late_rows = settings.columns.to_standard(late_rows)
    run = Run(run_id)
    steps = StepCheckpoints(
        lake,
        "restatement",
        run_id,
        {"as_of": as_of.isoformat(), "settings": repr(settings)},
    )
    reports = steps.together(
        {
            "journal_batches": partial(bronze.add_to_batches, lake, late_rows),
            "journal": partial(bronze.add_lines, lake, late_rows, scattered=True),
        }
    )
    months_to_rebuild = with_adjacent_months(reports["journal"]["months"], -1)
    reports["stays"] = steps.once(
        "stays", partial(silver.build_stays, lake, months_to_rebuild, run, settings)
    )

    stale_months = reports["stays"]["stale_months"]
    snapshot = _restatement_table(lake, run_id, "before")
    affected_months = with_adjacent_months(stale_months, 1)
    steps.once(
        "before",
        lambda: snapshot.replace(
            _read_headline_metrics(lake, affected_months, "old_value")
        ),
    )
    publisher = GoldPublisher(lake, partial(silver.stays_entered_in, lake), run)
    reports |= steps.together(
        publisher.jobs(lake.boxes.read(), as_of, stale_months, onward=True)
    )

    def record_changes() -> Report:
        changes = _diff_metrics(
            snapshot.read(), _read_headline_metrics(lake, affected_months, "new_value")
        )
        report = _restatement_table(lake, run_id, "changes").replace(changes)
        silver.clear_stale_months(lake, stale_months)
        return report

    return reports | {"changes": steps.once("changes", record_changes)}


def read_changed_metrics(lake: Lake, run_id: str) -> DataFrame:
    """Read the ``old_value`` and ``new_value`` of each metric, site and period changed by a restatement."""
    return _restatement_table(lake, run_id, "changes").read()


def _restatement_table(lake: Lake, run_id: str, name: str) -> UnpartitionedTable:
    return UnpartitionedTable(
        lake.spark, f"{lake.root}/gold/restatements/{quote(run_id, safe='')}/{name}"
    )


def _read_headline_metrics(
    lake: Lake, months: list[str], value_column: str
) -> DataFrame:
    metric_dfs = []
    for table, metrics in HEADLINE_METRICS.items():
        df = (
            getattr(lake, table)
            .read(months)
            .withColumns({name: F.col(name).cast("double") for name in metrics})
        )
        if "periode" not in df.columns:
            df = df.withColumn(
                "periode",
                F.col("date").cast("timestamp_ntz") + hours(F.col("hour_int")),
            )
        metric_dfs.append(
            df.unpivot(["site_uf", "periode"], metrics, "figure", value_column)
        )
    return union_all(metric_dfs)


def _diff_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    grouped = before.unionByName(after, allowMissingColumns=True).groupBy(
        "figure", "site_uf", "periode"
    )
    old, new = F.col("old_value"), F.col("new_value")
    paired = grouped.agg(F.max(old).alias("old_value"), F.max(new).alias("new_value"))
    return paired.filter(
        (old.isNull() != new.isNull()) | (F.abs(new - old) > TOLERANCE)
    )
