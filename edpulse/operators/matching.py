"""Match journal visits to registry stays.

The two systems share no reliable identifier, so the join key is the patient number and the entry time
truncated to the minute.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.functions.text import (
    pad_patient_number,
    extract_patient_number,
    strip,
    visit_number,
)
from edpulse.functions.times import (
    COMPACT_FORMAT,
    MANUAL_ENTRY_FORMAT,
    floor_time,
    parse_time,
)
from edpulse.settings import CODES, EventCodes
from edpulse.sources.scratch import checkpoint

MATCH_KEY = ["ipp", "dt_entree"]


class LinkedJournal(NamedTuple):
    """Journal lines with their stay ids, plus the underlying match table for quality control."""

    lines: DataFrame
    matches: DataFrame


class EntryCheck(NamedTuple):
    """Result of checking that each visit has a single entry time, with any conflicting visits."""

    passed: bool
    conflicts: DataFrame


def visit_match_key(entry_payload: Column) -> dict[str, Column]:
    """Build a visit's match key from its ``ippdate`` and the payload of its first entry line."""
    return {
        "ipp": pad_patient_number(extract_patient_number("ippdate")),
        "dt_entree": floor_time(parse_time(entry_payload, COMPACT_FORMAT), "minute"),
    }


def visit_entries(lines: DataFrame, codes: EventCodes = CODES) -> DataFrame:
    """Return ``ippdate`` and the match key for each visit that has an entry line, using the first such line."""
    first_entries = (
        lines.filter(
            (F.col("action_code") == codes.entry) & F.col("ippdate").isNotNull()
        )
        .groupBy("ippdate")
        .agg(F.expr("min(struct(norec, action_detail)).action_detail AS payload"))
    )
    return first_entries.withColumns(visit_match_key(F.col("payload"))).drop("payload")


def registry_entries(registry: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns``, the match key, the visit key ``ippdate_m`` and the stay id from the registry."""
    entry_time = F.concat("date_entree", F.lit(" "), "heure_entree")
    return registry.select(
        *extra_columns,
        pad_patient_number(strip("ipp")).alias("ipp"),
        parse_time(entry_time, MANUAL_ENTRY_FORMAT).alias("dt_entree"),
        strip("ippdate").alias("ippdate_m"),
        "ist",
    )


def with_corrected_visit_key(matches: DataFrame) -> DataFrame:
    """Add ``ippdate_corr``, which prefers the registry's visit key, and a flag for whether the two keys differ."""
    return matches.selectExpr(
        "*",
        "coalesce(ippdate_m, ippdate) AS ippdate_corr",
        "ippdate != ippdate_m AS is_different",
    )


def match_visits(
    lines: DataFrame, registry: DataFrame, codes: EventCodes = CODES
) -> DataFrame:
    """Return one row per visit and matching registry row. Unmatched visits get one row with null registry columns."""
    matches = visit_entries(lines, codes).join(
        registry_entries(registry), MATCH_KEY, "left"
    )
    return with_corrected_visit_key(matches).select(
        "ipp",
        "ippdate",
        visit_number("ippdate").alias("visit_idx"),
        "dt_entree",
        "ippdate_m",
        visit_number("ippdate_m").alias("visit_idx_m"),
        "ist",
        "ippdate_corr",
        "is_different",
    )


def attach_stay_ids(
    lines: DataFrame, matches: DataFrame, *, drop_unmatched: bool = True
) -> LinkedJournal:
    """Join each line to every match of its visit, adding ``ist``, ``ippdate_corr`` and ``is_different``.

    The catch-all visit is a hot key; adaptive query execution splits the skewed partition.
    """
    stays = matches.select("ippdate", "ist", "ippdate_corr", "is_different")
    if drop_unmatched:
        return LinkedJournal(
            lines.join(stays.filter("ist IS NOT NULL"), "ippdate"), matches
        )
    # Salt null visit keys to avoid skew. Real visit keys start with a digit, so a salted key never matches.
    salted = lines.withColumn(
        "_visit", F.coalesce("ippdate", F.concat(F.lit("#"), "norec"))
    )
    linked = salted.join(stays.withColumnRenamed("ippdate", "_visit"), "_visit", "left")
    return LinkedJournal(linked.drop("_visit"), matches)


def check_entry_consistency(lines: DataFrame, codes: EventCodes = CODES) -> EntryCheck:
    """Find visits with conflicting entry lines. Payloads are compared as unparsed strings."""
    conflicts = checkpoint(
        lines.filter(F.col("action_code") == codes.entry)
        .groupBy("ippdate", "action_detail")
        .agg(F.min("norec").alias("norec"))
        .groupBy("ippdate")
        .agg(
            F.count("*").alias("n_dt"),
            F.expr(
                "min(struct(norec, action_detail)).action_detail AS example_daterdv"
            ),
        )
        .filter("n_dt > 1")
        .select(extract_patient_number("ippdate").alias("ipp"), "*")
    )
    return EntryCheck(conflicts.isEmpty(), conflicts)
