"""Publish the stays and gold tables to the catalog under stable names, for SQL users and dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.functions.columns import union_all
from edpulse.functions.months import Months, month_keys, with_adjacent_months
from edpulse.functions.times import date_of
from edpulse.plans import silver
from edpulse.plans.gold import GoldPublisher
from edpulse.plans.runs import Run, run_concurrently
from edpulse.settings import JournalSettings
from edpulse.sources import schemas
from edpulse.sources.catalog import NamedTable, create_database
from edpulse.sources.lake import Lake
from edpulse.sources.tables import Report, Table

# Table key -> (catalog table name, date column, column summed for control totals).
PUBLISHED_TABLES = {
    "current_stays": ("silver_stay_delays", "dt_daterdv", "d_entree_sortie"),
    "entries": ("gold_entries", "periode", "n_entries"),
    "delays": ("gold_delays", "periode", "d_entree_med_median"),
    "quality": ("gold_quality", "periode", "pct_no_dp"),
    "crowding": ("gold_edor_hourly", "date", "edor"),
}


class Warehouse:
    """Five catalog tables stored under ``root``, created on initialization if they do not already exist."""

    def __init__(self, spark: SparkSession, root: str, database: str = "default"):
        self._own = Lake(spark, root)
        stays_table = Table(
            spark, f"{root}/silver/stay_delays", schemas.SILVER_STAYS, "entry_month"
        )
        self.tables = {
            key: NamedTable(
                f"{database}.{name}",
                stays_table if key == "current_stays" else getattr(self._own, key),
            )
            for key, (name, _, _) in PUBLISHED_TABLES.items()
        }
        create_database(spark, database, root)
        for table in self.tables.values():
            table.register(table.stored.partitions())

    def publish(
        self,
        lake: Lake,
        months: Months,
        as_of: datetime,
        run: Run | None = None,
        settings: JournalSettings = JournalSettings(),
    ) -> dict[str, Report]:
        """Build and publish the stays for the given registry ``months`` from the bronze layer of ``lake``.

        Gold then covers every stay published so far. Only the months in which these stays start or are in progress
        are rewritten, so months can be published in any order or republished.
        """
        months = month_keys(months)
        run = run or Run()
        target_lake = self._own
        stays = self.tables["current_stays"]
        bronze = (
            lake.journal.read(with_adjacent_months(months, 1)),
            lake.registry.read(months),
            lake.care_units.read(),
        )
        stale_months = silver.publish_stays(
            target_lake, *bronze, months, run, settings
        )["stale_months"]
        stays_report = stays.stored.replace(
            silver.stays_entered_in(target_lake, stale_months), stale_months
        )
        stays.register(stays_report["partitions"])

        gold = GoldPublisher(target_lake, stays.read, run)
        reports = run_concurrently(
            target_lake.spark,
            gold.jobs(lake.boxes.read(), as_of, stale_months, onward=True),
        )
        for key, report in reports.items():
            self.tables[key].register(report["partitions"])
        silver.clear_stale_months(target_lake, stale_months)
        return {"current_stays": stays_report, **reports}

    def control_totals(self) -> DataFrame:
        """Return row counts and control totals per catalog table, site and date, to validate the published data."""

        def compute_totals(
            key: str, table_name: str, date_col: str, sum_col: str
        ) -> DataFrame:
            by_day = (
                self.tables[key]
                .read()
                .groupBy("site_uf", date_of(date_col).alias("date"))
            )
            totals = by_day.agg(
                F.count("*").alias("n_rows"),
                F.zeroifnull(F.sum(sum_col)).cast("double").alias("total"),
            )
            return totals.select(F.lit(table_name).alias("table_name"), "*")

        return union_all(
            compute_totals(key, *spec) for key, spec in PUBLISHED_TABLES.items()
        )
