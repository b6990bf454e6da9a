"""Definitions of the stay-level facts aggregated from journal lines.

Every fact is a min or max over lines. It can therefore be partially aggregated per visit during the scan
and merged per stay later, and the result is unaffected by duplicate lines or line order.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from edpulse.functions.text import first_number, strip
from edpulse.functions.times import parse_time
from edpulse.settings import CODES, EventCodes, JournalSettings

ValueParser = Callable[[Column], Column]


def _identity(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class Fact:
    """An aggregation spec: ``keep`` aggregates ``value`` over lines matching ``codes``; ``read`` parses the result."""

    codes: tuple[str, ...]
    value: Column
    keep: ValueParser
    read: ValueParser = _identity


Facts = Mapping[str, Fact]


def first_payload(*codes: str, read: ValueParser = _identity) -> Fact:
    """Define a fact for the payload with the lowest record number, breaking ties by the smallest string."""
    return Fact(
        codes,
        F.expr("struct(norec, action_detail)"),
        F.min,
        lambda record: read(record["action_detail"]),
    )


def last_payload(*codes: str, read: ValueParser = _identity) -> Fact:
    """Define a fact for the payload with the highest record number, breaking ties by the greatest string."""
    return Fact(
        codes,
        F.expr("struct(norec, action_detail)"),
        F.max,
        lambda record: read(record["action_detail"]),
    )


def latest_line(*codes: str, read: ValueParser = _identity) -> Fact:
    """Define a fact for the ``dt``, ``norec`` and ``action_detail`` of the line with the latest log time."""
    return Fact(codes, F.expr("struct(dt, norec, action_detail)"), F.max, read)


def first_log_time(*codes: str) -> Fact:
    """Define a fact for the earliest log time of any line matching ``codes``, regardless of payload."""
    return Fact(codes, F.col("dt"), F.min)


def has_action(*codes: str) -> Fact:
    """Define a fact that is true if any line matches ``codes``, regardless of payload."""
    return Fact(codes, F.lit(True), F.max, F.isnotnull)


def stay_record(settings: JournalSettings = JournalSettings()) -> dict[str, Fact]:
    """Return facts for the six milestones (the earliest payload timestamp of each), three flags and the exit mode."""
    codes = settings.codes
    payload_time = parse_time("action_detail", *settings.time_formats)
    return {
        **{
            name: Fact((code,), payload_time, F.min)
            for name, code in codes.milestones.items()
        },
        "is_finish": has_action(codes.exit),
        "has_dp": has_action(codes.diagnosis),
        "has_ccmu": has_action(codes.severity),
        "mode_sortie_raw": first_payload(*codes.exit_modes),
    }


def clinical_facts(codes: EventCodes = CODES) -> dict[str, Fact]:
    """Return facts for the arrival attributes, final diagnosis, coding timestamps and latest location change."""
    return {
        "age": first_payload(codes.age, read=first_number),
        "niv_tri": first_payload(codes.triage_level, read=first_number),
        "complaint": first_payload(codes.complaint),
        "arrival_mode": first_payload(codes.arrival_mode),
        "diagnosis": last_payload(
            codes.diagnosis, read=lambda text: F.upper(strip(text))
        ),
        "diagnosed_at": first_log_time(codes.diagnosis),
        "classified_at": first_log_time(codes.severity),
        "last_move": latest_line(codes.location),
    }


def select_facts(
    *names: str, settings: JournalSettings = JournalSettings()
) -> dict[str, Fact]:
    """Select facts by name from ``stay_record`` and ``clinical_facts``. Fewer facts mean fewer lines to parse."""
    available_facts = stay_record(settings) | clinical_facts(settings.codes)
    return {name: available_facts[name] for name in names}


def get_action_codes(facts: Facts) -> list[str]:
    """Return the sorted, distinct action codes that the facts depend on."""
    return sorted({code for fact in facts.values() for code in fact.codes})


def build_fact_aggregations(facts: Facts) -> list[Column]:
    """Build the aggregate expressions that compute the facts from journal lines."""
    code = F.col("action_code")
    return [
        fact.keep(F.when(code.isin(*fact.codes), fact.value)).alias(name)
        for name, fact in facts.items()
    ]


def merge(facts: Facts) -> list[Column]:
    """Build the aggregate expressions that merge partially aggregated facts."""
    return [fact.keep(F.col(name)).alias(name) for name, fact in facts.items()]


def build_fact_columns(facts: Facts) -> dict[str, Column]:
    """Build the column expressions that convert each aggregated fact to its final value."""
    return {name: fact.read(F.col(name)) for name, fact in facts.items()}
