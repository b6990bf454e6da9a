"""Record linkage queries that match journal visits to registry stays and care units."""

import logging

from pyspark.sql import DataFrame, SparkSession

from edpulse.operators import (
    cleaning,
    facts,
    identity,
    matching,
    reconciliation,
    stays,
    units,
)
from edpulse.operators.delays import classify_exit
from edpulse.queries.inputs import QueryInputs, Source
from edpulse.sources.scratch import checkpoint

log = logging.getLogger(__name__)

REGISTRY_NORMALIZATION_RULES = {
    "ipp": ["strip", "zfill9"],
    "ippdate": ["strip"],
    "ist": ["strip", "upper"],
    "iep": ["ascii", "lower"],
}


def normalize_registry_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize the registry identifiers and split the visit key into patient ID and visit number."""
    keys = QueryInputs(spark, source).registry.select(*REGISTRY_NORMALIZATION_RULES)
    return cleaning.split_visit_key(
        cleaning.clean_columns(keys, REGISTRY_NORMALIZATION_RULES)
    )


def conflicting_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Find visits with more than one entry time in the journal."""
    inputs = QueryInputs(spark, source)
    check = matching.check_entry_consistency(
        inputs.coded(inputs.codes.entry), inputs.codes
    )
    log.info("every visit has a single entry time: %s", check.passed)
    return check.conflicts


def match_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Match visits to registry rows on patient and entry minute, flagging mismatched visit keys."""
    return QueryInputs(spark, source).matches()


def attach_stay_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Add the stay ID and corrected visit key to each line, keeping unmatched lines."""
    inputs = QueryInputs(spark, source)
    linked = matching.attach_stay_ids(
        inputs.lines("ippdate", "action_code"), inputs.matches(), drop_unmatched=False
    )
    return linked.lines.select(
        "norec", "dt", "ippdate", "action_code", "ist", "ippdate_corr", "is_different"
    )


def visit_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return all care units recorded for each matched visit."""
    inputs = QueryInputs(spark, source)
    lines = checkpoint(inputs.lines_for({}))
    matches = matching.match_visits(lines, inputs.registry, inputs.codes)
    return units.visit_units(lines, matches, inputs.care_units, inputs.codes)


def pick_visit_unit(spark: SparkSession, source: Source) -> DataFrame:
    """Select one care unit per visit for each strategy: first, last or preferred type."""
    return units.select_units_by_strategy(visit_units(spark, source))


def stay_events(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich the lines of matched visits with stay, unit and site, one row per line and matching registry row."""
    inputs = QueryInputs(spark, source)
    lines = inputs.lines("user_id", "ippdate", "action_code", "action_detail")
    linked_visits = inputs.placed_visits(
        inputs.lines_for({}), {}, matching.registry_entries(inputs.registry)
    )
    return stays.build_stay_events(lines, linked_visits).select(
        *lines.columns, "ist", "ippdate_corr", *units.UNIT_COLUMNS
    )


def stays_at_every_site(spark: SparkSession, source: Source) -> DataFrame:
    """Build the stay table with no preferred unit, so a stay has one row for each site its units belong to."""
    inputs = QueryInputs(spark, source)
    stay_facts = facts.stay_record(inputs.settings)
    site_stays = stays.build_stays_per_site(
        inputs.lines_for(stay_facts),
        inputs.registry,
        inputs.care_units,
        stay_facts,
        inputs.codes,
    )
    return classify_exit(site_stays).drop("ipp")


def registry_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Count matched visits and unmatched registry stays per month."""
    inputs = QueryInputs(spark, source)
    return reconciliation.reconcile_by_month(
        inputs.coded(inputs.codes.entry), inputs.registry, inputs.codes
    )


def near_miss_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Find the nearest registry stay within an hour for each visit with no exact-minute match."""
    inputs = QueryInputs(spark, source)
    return reconciliation.find_near_misses(
        inputs.coded(inputs.codes.entry), inputs.registry, codes=inputs.codes
    )


def patient_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each patient ID to an identity cluster based on merged patient records."""
    return identity.resolve_patient_identities(QueryInputs(spark, source).registry)
