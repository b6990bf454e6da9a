"""Deployment settings: event codes, column names, time formats and report scopes."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.times import (
    COMPACT_FORMAT,
    MANUAL_ENTRY_FORMAT,
    floor_time,
    time_literal,
)

PERIODS = ("hour", "day", "week", "month")


@dataclass(frozen=True)
class EventCodes:
    """Action codes that the clinical software logs for each event type."""

    entry: str = "DATERDV"
    triage: str = "HPECIAO"
    physician: str = "HPECMED"
    nurse: str = "HPECINF"
    decision: str = "HEURDECIS1"
    exit: str = "DHSORTIESAU"
    diagnosis: str = "DIAGP"
    severity: str = "CCMU"
    exit_modes: tuple[str, ...] = ("MODEDESORTIE", "REALSORTIE")
    location: str = "EVT_LOC"
    unit: str = "UFACTE"
    age: str = "AGERESU"
    triage_level: str = "GRAV"
    complaint: str = "MOTIF"
    arrival_mode: str = "MODEARRIVEE"

    @property
    def milestones(self) -> dict[str, str]:
        """Mapping from each stay milestone column to its action code."""
        return {
            "dt_daterdv": self.entry,
            "dt_hpioa": self.triage,
            "dt_hpmed": self.physician,
            "dt_hpecinf": self.nurse,
            "dt_hdecis": self.decision,
            "dt_dhsortiesau": self.exit,
        }

    @property
    def direct_care(self) -> tuple[str, ...]:
        """Action codes logged during direct patient care."""
        return (self.triage, self.physician, self.nurse, self.decision, self.location)


CODES = EventCodes()

# Stay column groups: milestone timestamps, all fields recorded in the journal, and delays in minutes.
MILESTONES = tuple(CODES.milestones)
RECORDED_COLUMNS = (*MILESTONES, "is_finish", "has_dp", "has_ccmu", "mode_sortie_raw")
DELAYS = (
    "d_entree_ioa",
    "d_entree_med",
    "d_entree_orient",
    "d_entree_sortie",
    "d_orient_sortie",
    "d_decision_hospit_sortie",
    "d_decision_rad_sortie",
)


@dataclass(frozen=True)
class EventColumns:
    """Column names in the exports and the enriched journal. Defaults are the library's standard names."""

    site: str = "site_uf"
    stay: str = "ist"
    record: str = "norec"
    log_time: str = "dt"
    user: str = "user_id"
    code: str = "action_code"
    payload: str = "action_detail"
    raw_text: str = "libelle"

    def to_standard(self, df: DataFrame) -> DataFrame:
        """Rename the configured columns to the standard names that all operators expect."""
        return df.withColumnsRenamed(dict(zip(astuple(self), astuple(EventColumns()))))

    def from_standard(self, df: DataFrame) -> DataFrame:
        """Rename the standard columns back to the configured names."""
        return df.withColumnsRenamed(dict(zip(astuple(EventColumns()), astuple(self))))


@dataclass(frozen=True)
class JournalSettings:
    """Settings for parsing journal events. ``time_formats`` are tried in order on milestone payloads."""

    codes: EventCodes = CODES
    columns: EventColumns = EventColumns()
    time_formats: tuple[str, ...] = (MANUAL_ENTRY_FORMAT, COMPACT_FORMAT)

    @classmethod
    def from_mapping(cls, config: Mapping) -> "JournalSettings":
        """Build settings from a parsed JSON config, using defaults for missing keys."""

        def freeze_lists(values: Mapping) -> dict:
            return {
                name: tuple(value) if isinstance(value, list) else value
                for name, value in values.items()
            }

        codes = EventCodes(**freeze_lists(config.get("codes", {})))
        columns = EventColumns(**config.get("columns", {}))
        return cls(**freeze_lists(config) | {"codes": codes, "columns": columns})


@dataclass(frozen=True)
class ReportScope:
    """The sites, time window and granularity of a report.

    ``period`` is one granularity, or a tuple of several to compute in one pass. ``sites=None`` keeps every
    site and an empty list keeps none. The window includes ``start`` and excludes ``end``; either may be
    ``None`` for no bound.
    """

    period: str | tuple[str, ...] = "day"
    sites: Sequence[str] | None = None
    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        periods = [self.period] if isinstance(self.period, str) else self.period
        if not periods or not set(periods) <= set(PERIODS):
            raise ValueError(f"period must be among {PERIODS}, not {self.period!r}")

    @property
    def keys(self) -> list[str]:
        """Key columns that identify a report row."""
        return (
            ["site_uf", "periode"]
            if isinstance(self.period, str)
            else ["period", "site_uf", "periode"]
        )

    def touches(self, month: str) -> bool:
        """Return whether ``month`` (``yyyy-MM``) overlaps the time window."""
        month_start = datetime.fromisoformat(f"{month}-01")
        return (self.start is None or self.start.isoformat()[:7] <= month) and (
            self.end is None or month_start < self.end
        )

    def restrict(self, df: DataFrame, time_col: str = "dt_daterdv") -> DataFrame:
        """Filter to rows from the selected sites whose ``time_col`` falls within the time window."""
        if self.sites is not None:
            df = df.filter(F.col("site_uf").isin(list(self.sites)))
        if self.start is not None:
            df = df.filter(F.col(time_col) >= time_literal(self.start))
        if self.end is not None:
            df = df.filter(F.col(time_col) < time_literal(self.end))
        return df

    def bucket(self, df: DataFrame, time_col: str = "dt_daterdv") -> DataFrame:
        """Filter to this scope and add ``periode``, which is ``time_col`` truncated to the start of its period.

        With multiple granularities, each row is emitted once per granularity, labelled in the ``period`` column.
        """
        df = self.restrict(df, time_col)
        if isinstance(self.period, str):
            return df.withColumn("periode", floor_time(time_col, self.period))
        stack_args = [
            arg
            for period in self.period
            for arg in (F.lit(period), floor_time(time_col, period))
        ]
        return df.select(
            "*",
            F.stack(F.lit(len(self.period)), *stack_args).alias("period", "periode"),
        )
