"""Shared query inputs, derived from an exports folder or read from a lake."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.operators import facts, matching, parsing, stays
from edpulse.operators.cleaning import strip_text_columns
from edpulse.operators.crowding import crowding, hourly_capacity
from edpulse.operators.presence import hourly_presence
from edpulse.operators.versions import current_stays
from edpulse.plans import silver
from edpulse.settings import JournalSettings, ReportScope
from edpulse.sources.exports import read_export
from edpulse.sources.lake import Lake
from edpulse.sources.scratch import checkpoint


@dataclass(frozen=True)
class Deployment:
    """Data locations and journal format settings used by queries.

    If ``lake`` is set, journal lines, the registry, lookup tables and stays are read from it without reparsing. The
    ``exports`` folder is then only needed for the staff directory and for queries on the raw files.
    """

    exports: str | None = None
    lake: str | None = None
    settings: JournalSettings = JournalSettings()


# A plain path is treated as an exports folder with the default settings.
Source = str | Deployment


class QueryInputs:
    """Loader for query inputs. Each method reads and parses only the data its arguments require."""

    def __init__(self, spark: SparkSession, source: Source):
        deployment = source if isinstance(source, Deployment) else Deployment(source)
        self.spark = spark
        self.folder = deployment.exports
        self.settings = deployment.settings
        self.codes = self.settings.codes
        self.lake = Lake(spark, deployment.lake) if deployment.lake else None

    def export(self, name: str) -> DataFrame:
        """Read one of the six raw exports by name."""
        if self.folder is None:
            raise ValueError(
                f"this query reads the export {name}, so it needs the folder of exports"
            )
        return read_export(self.spark, self.folder, name, self.settings.columns)

    @cached_property
    def registry(self) -> DataFrame:
        """The stay registry. When read from a lake, it excludes rows with an unparseable entry date."""
        return (
            self.lake.registry.read().drop("month")
            if self.lake
            else self.export("stay_registry")
        )

    @cached_property
    def care_units(self) -> DataFrame:
        """The cleaned care unit lookup table."""
        return (
            self.lake.care_units.read()
            if self.lake
            else strip_text_columns(self.export("care_units"))
        )

    @cached_property
    def boxes(self) -> DataFrame:
        """The cleaned location lookup table."""
        return (
            self.lake.boxes.read()
            if self.lake
            else strip_text_columns(self.export("box_map"))
        )

    def lines(
        self, *fields: str, codes: Sequence[str] | None = None, distinct: bool = True
    ) -> DataFrame:
        """Return ``norec``, ``dt`` and ``fields`` for timestamped journal lines, optionally filtered by ``codes``.

        If duplicates cannot affect the result, pass ``distinct=False`` to skip deduplication and avoid a shuffle.
        """
        fields = [name for name in fields if name != "dt"]
        parse_fields = (
            fields
            if codes is None or "action_code" in fields
            else [*fields, "action_code"]
        )
        if self.lake:
            lines = self.lake.journal.read()
        else:
            raw = (
                self.export("journal")
                if codes is None
                else parsing.prefilter_by_codes(self.export("journal"), codes)
            )
            lines = (
                parsing.parse_distinct_lines(raw, parse_fields)
                if distinct
                else parsing.parse_timestamped_lines(raw, parse_fields)
            )
        if codes is not None:
            lines = lines.filter(F.col("action_code").isin(*codes))
        return lines.select("norec", "dt", *fields)

    def coded(self, *codes: str) -> DataFrame:
        """Return the lines matching any of the action codes. The result may contain duplicates."""
        return self.lines(*parsing.EVENT_FIELDS, codes=codes, distinct=False)

    def named_facts(self, *names: str) -> facts.Facts:
        """Return the named stay fact definitions, using this deployment's action codes and time formats."""
        return facts.select_facts(*names, settings=self.settings)

    def codes_for(self, stay_facts: facts.Facts) -> list[str]:
        """Return the action codes needed to build stays with the given facts."""
        return facts.get_action_codes(stays.with_linkage_facts(stay_facts, self.codes))

    def lines_for(self, stay_facts: facts.Facts) -> DataFrame:
        """Return the lines needed to build stays with the given facts. The result may contain duplicates."""
        return self.coded(*self.codes_for(stay_facts))

    def matches(self) -> DataFrame:
        """Match journal visits to registry rows."""
        return matching.match_visits(
            self.coded(self.codes.entry), self.registry, self.codes
        )

    def placed_visits(
        self,
        lines: DataFrame,
        stay_facts: facts.Facts,
        entries: DataFrame | None = None,
    ) -> DataFrame:
        """Return visits with their stay, unit and facts, linked to ``entries`` (default: distinct registry rows)."""
        if entries is None:
            entries = matching.registry_entries(self.registry).distinct()
        return stays.link_visits(
            stays.summarize_visits(
                lines, self.care_units, stay_facts, codes=self.codes
            ),
            entries,
        )

    def stays(self, fact_names: Sequence[str]) -> DataFrame:
        """Build one row per site and stay from the journal, with the named facts."""
        stay_facts = self.named_facts(*fact_names)
        return stays.build_stays(
            self.lines_for(stay_facts),
            self.registry,
            self.care_units,
            stay_facts,
            self.codes,
        )

    def moves_and_exits(self) -> tuple[DataFrame, DataFrame]:
        """Return the location events of all stays and the stays with their exit times, scanning the journal once."""
        stay_facts = self.named_facts("dt_dhsortiesau")
        lines = checkpoint(self.coded(self.codes.location, *self.codes_for(stay_facts)))
        linked_visits = self.placed_visits(lines, stay_facts)
        moves = lines.filter(F.col("action_code") == self.codes.location)
        return stays.build_stay_events(moves, linked_visits), stays.merge_visits(
            linked_visits, stay_facts
        )

    def warehouse_stays(self, scope: ReportScope = ReportScope()) -> DataFrame:
        """Read the current stays in ``scope`` from the matching lake partitions, or the exported history if no lake."""
        if not self.lake:
            return current_stays(scope.restrict(self.export("stay_versions")))
        if partitions := self.lake.current_stays.partitions():
            return scope.restrict(
                self.lake.current_stays.read(list(filter(scope.touches, partitions)))
            )
        months = list(filter(scope.touches, silver.list_entry_months(self.lake)))
        return scope.restrict(silver.stays_entered_in(self.lake, months))

    def crowding(self, warehouse_stays: DataFrame, as_of: datetime) -> DataFrame:
        """Compute hourly crowding from warehouse stays."""
        return crowding(
            hourly_presence(warehouse_stays, as_of), hourly_capacity(self.boxes)
        )
