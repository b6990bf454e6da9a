"""Aggregate the journal to one row per stay.

Joining every line to its stay and site before aggregating would shuffle the whole journal three times
and send a catch-all visit (a hot key) to a single task. Instead, lines are pre-aggregated to one row per
visit in the scan stage, and only those rows are matched, assigned a site and merged into stays.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.joins import broadcast_if_small, join_group_summary
from edpulse.functions.times import date_of, month_of
from edpulse.operators import facts as stay_facts
from edpulse.operators.delays import classify_exit
from edpulse.operators.facts import Fact, Facts
from edpulse.operators.matching import (
    MATCH_KEY,
    registry_entries,
    visit_match_key,
    with_corrected_visit_key,
)
from edpulse.operators.units import UNIT_COLUMNS, deduplicate_care_units, unit_rank
from edpulse.settings import CODES, EventCodes, JournalSettings
from edpulse.sources.scratch import checkpoint

STAY_KEY = ["site_uf", "ist"]
PREFERRED_UNIT_TYPE = "SAU"


def with_linkage_facts(facts: Facts, codes: EventCodes = CODES) -> dict[str, Fact]:
    """Extend ``facts`` with the entry line and top-ranked unit, which link a visit to its stay and site."""
    return {
        **facts,
        "_entry": stay_facts.first_payload(codes.entry),
        "_unit": Fact((codes.unit,), unit_rank(PREFERRED_UNIT_TYPE, "norec"), F.min),
    }


def summarize_visits(
    lines: DataFrame,
    care_units: DataFrame,
    facts: Facts,
    *,
    by: Sequence[str] = (),
    codes: EventCodes = CODES,
) -> DataFrame:
    """Aggregate ``facts`` and the linkage facts needed by ``link_visits`` to one row per visit key and ``by``."""
    facts = with_linkage_facts(facts, codes)
    action_code = F.col("action_code")
    return (
        lines.filter(
            action_code.isin(stay_facts.get_action_codes(facts))
            & F.col("ippdate").isNotNull()
        )
        .withColumn(
            "uf_code", F.when(action_code == codes.unit, F.col("action_detail"))
        )
        .join(
            broadcast_if_small(deduplicate_care_units(care_units, PREFERRED_UNIT_TYPE)),
            "uf_code",
            "left",
        )
        .groupBy("ippdate", *by)
        .agg(*stay_facts.build_fact_aggregations(facts))
    )


def link_visits(
    visits: DataFrame, entries: DataFrame, *, by: Sequence[str] = ()
) -> DataFrame:
    """Join ``summarize_visits`` output to the ``registry_entries`` that have a stay id, and resolve each visit's unit.

    Visits with the same corrected key all get the top-ranked unit among them. The ``by`` columns are
    additional join keys and must be present in both inputs.
    """
    matched = _join_registry_entries(visits, entries, by)
    group_keys = ["ippdate_corr", *by]
    units = matched.groupBy(*group_keys).agg(F.min("_unit").alias("unit"))
    units = units.selectExpr(*group_keys, *(f"unit.{name}" for name in UNIT_COLUMNS))
    return join_group_summary(matched.drop("_unit"), units, group_keys)


def _join_registry_entries(
    visits: DataFrame, entries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    keyed_visits = visits.withColumns(visit_match_key(F.col("_entry.action_detail")))
    matched = with_corrected_visit_key(
        keyed_visits.join(entries.filter("ist IS NOT NULL"), [*MATCH_KEY, *by])
    )
    return checkpoint(matched.drop("_entry", "dt_entree", "ippdate_m", "is_different"))


def merge_visits(
    linked_visits: DataFrame, facts: Facts, *, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``link_visits`` output to one row per site and stay, with its facts and minimum patient number."""
    merged = linked_visits.groupBy(*by, *STAY_KEY).agg(
        *stay_facts.merge(facts), F.min("ipp").alias("ipp")
    )
    return merged.withColumns(stay_facts.build_fact_columns(facts))


def build_stays(
    lines: DataFrame,
    registry: DataFrame,
    care_units: DataFrame,
    facts: Facts,
    codes: EventCodes = CODES,
) -> DataFrame:
    """Build one row per site and stay, with ``facts`` computed over its full history."""
    visits = summarize_visits(lines, care_units, facts, codes=codes)
    return merge_visits(
        link_visits(visits, registry_entries(registry).distinct()), facts
    )


def summarize_by_unit_code(
    lines: DataFrame, facts: Facts, *, by: Sequence[str] = (), codes: EventCodes = CODES
) -> DataFrame:
    """Aggregate lines like ``summarize_visits``, but without looking up or selecting a unit.

    Each visit has one row of facts, plus one row per ``uf_code`` with the ``norec`` of its first occurrence.
    """
    facts = {**facts, "_entry": stay_facts.first_payload(codes.entry)}
    action_code = F.col("action_code")
    return (
        lines.filter(
            action_code.isin(codes.unit, *stay_facts.get_action_codes(facts))
            & F.col("ippdate").isNotNull()
        )
        .groupBy(
            "ippdate",
            *by,
            F.when(action_code == codes.unit, F.col("action_detail")).alias("uf_code"),
        )
        .agg(F.min("norec").alias("norec"), *stay_facts.build_fact_aggregations(facts))
    )


def resolve_visit_month_units(summaries: DataFrame, care_units: DataFrame) -> DataFrame:
    """Join per-``month`` ``summarize_by_unit_code`` output to the current care units, for ``build_monthly_stays``."""
    joined = summaries.join(
        broadcast_if_small(deduplicate_care_units(care_units, PREFERRED_UNIT_TYPE)),
        "uf_code",
        "left",
    )
    unit = F.when(F.isnotnull("uf_code"), unit_rank(PREFERRED_UNIT_TYPE, "norec"))
    return joined.withColumns({"_unit": unit, "log_month": F.col("month").cast("date")})


def build_stays_per_site(
    lines: DataFrame,
    registry: DataFrame,
    care_units: DataFrame,
    facts: Facts,
    codes: EventCodes = CODES,
) -> DataFrame:
    """Build stays like ``build_stays``, but with no preferred unit: one row for each site among a stay's units."""
    summaries = checkpoint(summarize_by_unit_code(lines, facts, codes=codes))
    matched = _join_registry_entries(
        summaries.filter("uf_code IS NULL"), registry_entries(registry).distinct()
    )
    site_lookup = care_units.selectExpr("uf AS uf_code", "site_uf").distinct()
    sites = (
        summaries.select("ippdate", "uf_code")
        .dropna()
        .join(matched.select("ippdate", "ippdate_corr"), "ippdate")
        .join(broadcast_if_small(site_lookup), "uf_code", "left")
        .select("ippdate_corr", "site_uf")
        .distinct()
    )
    return merge_visits(matched.join(sites, "ippdate_corr", "left"), facts)


def summarize_visit_months(
    lines: DataFrame, care_units: DataFrame, facts: Facts, codes: EventCodes = CODES
) -> DataFrame:
    """Run ``summarize_visits`` per log month, giving partial aggregates that can be merged over any horizon."""
    lines_with_month = lines.withColumn("log_month", F.trunc(date_of("dt"), "month"))
    return summarize_visits(
        lines_with_month, care_units, facts, by=["log_month"], codes=codes
    )


def build_monthly_stays(
    visit_months: DataFrame, monthly_registry: DataFrame, facts: Facts
) -> DataFrame:
    """Build the stays of each registry month, using only the lines from that month and the next.

    All months are built in one pass, with the same result as building each separately. The month is returned as
    ``journal_partition``. A visit is only matched against months that have a registry stay on its entry date; the
    broadcast list of those dates is bounded by the number of calendar days.
    """
    by = ["journal_partition"]
    target_months = F.array(
        month_of("log_month"), month_of(F.add_months("log_month", -1))
    )
    # Repartition by visit before the explode duplicates each summary for its second target month.
    exploded = visit_months.repartition("ippdate").withColumn(
        "journal_partition", F.explode(target_months)
    )
    entries = registry_entries(monthly_registry.withColumnRenamed("month", *by), *by)
    registry_dates = entries.select(*by, date_of("dt_entree").alias("_day")).distinct()
    entry_date = date_of(visit_match_key(F.col("_entry.action_detail"))["dt_entree"])
    visits = _merge_months(exploded, facts, by).withColumn("_day", entry_date)
    visits = visits.join(F.broadcast(registry_dates), [*by, "_day"], "semi").drop(
        "_day"
    )
    return merge_visits(link_visits(visits, entries.distinct(), by=by), facts, by=by)


def build_full_history_stays(
    visit_months: DataFrame, registry: DataFrame, facts: Facts
) -> DataFrame:
    """Build the same result as ``build_stays`` from monthly visit summaries."""
    visits = _merge_months(visit_months, facts, [])
    return merge_visits(
        link_visits(visits, registry_entries(registry).distinct()), facts
    )


def _merge_months(
    visit_months: DataFrame, facts: Facts, by: Sequence[str]
) -> DataFrame:
    return visit_months.groupBy("ippdate", *by).agg(
        *stay_facts.merge(with_linkage_facts(facts))
    )


def build_stay_events(
    lines: DataFrame, linked_visits: DataFrame, *extra_columns: str
) -> DataFrame:
    """Enrich the journal with stay and unit columns, returning each line once per matching ``link_visits`` row.

    ``extra_columns`` names additional columns to select from ``linked_visits``. Both sides are shuffled for this
    join only, which lets adaptive query execution split the catch-all visit's skewed partition across tasks.
    """
    return lines.join(
        linked_visits.select(
            "ippdate", "ist", "ippdate_corr", *UNIT_COLUMNS, *extra_columns
        ),
        "ippdate",
    )


def build_stays_from_events(
    events: DataFrame, settings: JournalSettings = JournalSettings()
) -> DataFrame:
    """Build the stay table from an already enriched journal, using the column names in ``settings``."""
    facts = stay_facts.stay_record(settings)
    stays = (
        settings.columns.to_standard(events)
        .groupBy(*STAY_KEY)
        .agg(*stay_facts.build_fact_aggregations(facts))
    )
    return settings.columns.from_standard(
        classify_exit(stays.withColumns(stay_facts.build_fact_columns(facts)))
    )
