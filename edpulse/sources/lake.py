"""Table definitions and storage paths for a deployment's data lake."""

from pyspark.sql import SparkSession

from edpulse.settings import MILESTONES
from edpulse.sources import schemas
from edpulse.sources.merged import (
    MergeOnReadTable,
    sum_across_batches,
    keep_min_max,
    keep_first,
)
from edpulse.sources.scratch import scratch_folder
from edpulse.sources.tables import Table, UnpartitionedTable


class Lake:
    """The bronze, dimension, silver, gold and live tables under one root folder or bucket."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

        def table(name, schema, partition_by, *sort_by):
            return Table(spark, f"{root}/{name}", schema, partition_by, sort_by)

        self.journal_batches = table(
            "bronze/journal_batches", schemas.JOURNAL_BATCHES, "batch"
        )
        self.batch_log = UnpartitionedTable(spark, f"{root}/bronze/batch_log")
        self.batch_months = table("bronze/batch_months", schemas.BATCH_MONTHS, "month")
        self.journal = table("bronze/journal", schemas.JOURNAL_LINES, "month", "norec")
        self.new_lines = table("bronze/new_lines", schemas.NEW_LINES, "month", "norec")
        self.quarantine = table("bronze/quarantine", schemas.QUARANTINE, "reason")
        self.registry = table("bronze/registry", schemas.MONTHLY_REGISTRY, "month")

        self.care_units = UnpartitionedTable(spark, f"{root}/dimensions/care_units")
        self.boxes = UnpartitionedTable(spark, f"{root}/dimensions/boxes")

        self.stays = table(
            "silver/stays", schemas.SILVER_STAYS, "journal_partition", "entry_month"
        )
        self.current_stays = table(
            "silver/current_stays", schemas.CURRENT_STAYS, "entry_month"
        )

        self.entries = table("gold/entries", schemas.GOLD_ENTRIES, "month", "site_uf")
        self.delays = table("gold/delays", schemas.GOLD_DELAYS, "month", "site_uf")
        self.quality = table("gold/quality", schemas.GOLD_QUALITY, "month", "site_uf")
        self.crowding = table(
            "gold/crowding", schemas.GOLD_CROWDING, "month", "site_uf"
        )
        self.patient_sketches = table(
            "gold/patient_sketches", schemas.PATIENT_SKETCHES, "month"
        )
        self.arrival_forecast = table(
            "gold/arrival_forecast", schemas.ARRIVAL_FORECAST, "month"
        )

        self.visit_summaries = MergeOnReadTable(
            table("live/visit_summaries", schemas.VISIT_SUMMARIES, "month"),
            keep_min_max(
                ["month", "ippdate", "uf_code"],
                dict.fromkeys(
                    ["norec", *MILESTONES, "mode_sortie_raw", "_entry"], "min"
                )
                | dict.fromkeys(["is_finish", "has_dp", "has_ccmu"], "max"),
            ),
        )
        self.visit_state = MergeOnReadTable(
            table("live/visit_state", schemas.VISIT_STATE, "month", "ippdate"),
            sum_across_batches(
                ["ippdate"],
                "n_lines",
                dict.fromkeys(["month", "first_dt"], "min")
                | dict.fromkeys(
                    ["last_dt", "last_move", "last_triage", "has_left"], "max"
                ),
            ),
            [
                *("ippdate", "n_lines", "first_dt", "last_dt"),
                "last_move.action_detail AS box_last",
                "last_triage.action_detail AS grav_last",
                "has_left IS TRUE AS has_left",
            ],
        )
        self.visit_entries = table(
            "live/visit_entries", schemas.VISIT_ENTRIES, "month", "day"
        )
        self.registry_entries = table(
            "live/registry_entries", schemas.REGISTRY_ENTRIES, "month", "day"
        )
        self.visit_matches = MergeOnReadTable(
            table("live/visit_matches", schemas.VISIT_MATCHES, "month", "ippdate"),
            keep_first(["ippdate"], "entry"),
            ["ippdate", "dt_entree", "ist", "ippdate_corr", "is_different"],
            visible="ist IS NOT NULL",
        )
        self.account_hours = MergeOnReadTable(
            table("live/account_hours", schemas.ACCOUNT_HOURS, "month", "day"),
            sum_across_batches(
                ["month", "day", "hour_start", "user_id"], "n_lines", {}
            ),
        )
        self.staff_activity = MergeOnReadTable(
            table("live/staff_activity", schemas.STAFF_ACTIVITY, "month"),
            keep_first(["hour_start"], "delivery DESC, revised_at DESC"),
            ["hour_start", "user_role", "n_users", "n_lines"],
        )
        self.waits = MergeOnReadTable(
            table("live/waits", schemas.WAITS, "month", "ippdate"),
            keep_min_max(
                ["ippdate"],
                dict.fromkeys(["month", "opened_at", "ioa_at", "med_at"], "min"),
            ),
        )

    def progress(self, name: str) -> str:
        """Return the path where a job stores its progress state."""
        return f"{self.root}/progress/{name}"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake that is deleted when the application exits."""
        return cls(spark, scratch_folder(spark, "lake"))
