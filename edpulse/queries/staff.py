"""Staffing metrics inferred from journal activity. Each query scans the journal once."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from edpulse.operators import facts, parsing, staffing, stays
from edpulse.operators.matching import registry_entries
from edpulse.operators.presence import hourly_presence
from edpulse.queries.example import JOURNAL_AS_OF
from edpulse.queries.inputs import QueryInputs, Source
from edpulse.sources.scratch import checkpoint

_FIELDS = ("user_id", *parsing.EVENT_FIELDS)


def _build_visits_and_staff(
    inputs: QueryInputs, stay_facts: facts.Facts
) -> tuple[DataFrame, DataFrame]:
    lines = inputs.lines(*_FIELDS, distinct=False)
    contacts = checkpoint(
        staffing.aggregate_hourly_contacts(lines, [], inputs.codes_for(stay_facts))
    )
    linked_visits = inputs.placed_visits(contacts, stay_facts)
    return linked_visits, staffing.hourly_staff(
        stays.build_stay_events(contacts, linked_visits), inputs.export("user_roles")
    )


def hourly_staff(spark: SparkSession, source: Source) -> DataFrame:
    """Count physicians and nurses who logged activity on a stay, per site and hour."""
    return _build_visits_and_staff(QueryInputs(spark, source), {})[1]


def hourly_staff_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Count direct care actions by physicians and nurses per site and hour.

    A line counts once for every registry row its visit matches, so duplicate rows are collapsed into a weight.
    """
    inputs = QueryInputs(spark, source)
    care_codes = inputs.codes.direct_care
    linkage_codes = inputs.codes_for({})
    contacts = checkpoint(
        staffing.aggregate_hourly_contacts(
            inputs.lines(*_FIELDS, codes=[*care_codes, *linkage_codes]),
            care_codes,
            linkage_codes,
        )
    )
    entries = registry_entries(inputs.registry)
    linked_visits = inputs.placed_visits(
        contacts, {}, entries.groupBy(*entries.columns).count()
    )
    events = stays.build_stay_events(contacts, linked_visits, "count")
    return staffing.hourly_actions(
        events,
        inputs.export("user_roles"),
        action_codes=care_codes,
        weight="n_lines * count",
    )


def patient_staff_ratios(
    spark: SparkSession, source: Source, as_of: datetime = JOURNAL_AS_OF
) -> DataFrame:
    """Compute the ratios of patients present to active physicians and nurses, per site and hour."""
    inputs = QueryInputs(spark, source)
    stay_facts = inputs.named_facts("dt_daterdv", "dt_dhsortiesau")
    linked_visits, staff_counts = _build_visits_and_staff(inputs, stay_facts)
    return staffing.patient_staff_ratios(
        hourly_presence(stays.merge_visits(linked_visits, stay_facts), as_of),
        staff_counts,
    )


def staff_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each account's activity into shifts, splitting on gaps longer than four hours."""
    return staffing.sessionize_shifts(
        QueryInputs(spark, source).lines("user_id", "ippdate")
    )
