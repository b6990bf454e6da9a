"""Reconcile the journal with the registry and find matches missed by the exact-minute join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.joins import join_group_summary
from edpulse.functions.times import minutes, month_of, time_slot, wall_clock_minutes
from edpulse.operators.matching import (
    MATCH_KEY,
    registry_entries,
    visit_entries,
    with_corrected_visit_key,
)
from edpulse.settings import CODES, EventCodes
from edpulse.sources.scratch import checkpoint


def reconcile_by_month(
    lines: DataFrame, registry: DataFrame, codes: EventCodes = CODES
) -> DataFrame:
    """Count visits by match outcome, and total and unmatched registry stays, per entry month."""
    entries = registry_entries(registry).distinct()
    matches = with_corrected_visit_key(
        visit_entries(lines, codes).join(entries, MATCH_KEY, "left")
    )
    month = month_of("dt_entree").alias("month")
    matches = checkpoint(matches.select(month, "ippdate", "ist", "is_different"))

    visit_flags = matches.groupBy("month", "ippdate").agg(
        F.lit(True).alias("visits"),
        F.expr("count(ist) > 0 AS matched"),
        F.expr("bool_or(is_different) AS different"),
        F.expr("min(ist) != max(ist) AS ambiguous"),
    )
    matched_stay_ids = matches.selectExpr("ist", "true AS found").distinct()
    stay_flags = (
        entries.select(month, "ist")
        .distinct()
        .join(matched_stay_ids, "ist", "left")
        .selectExpr(
            "month",
            "ist IS NOT NULL AS registry",
            "ist IS NOT NULL AND found IS NULL AS registry_only",
        )
    )
    flag_columns = (
        "visits",
        "matched",
        "different",
        "ambiguous",
        "registry",
        "registry_only",
    )
    return (
        visit_flags.unionByName(stay_flags, allowMissingColumns=True)
        .groupBy("month")
        .agg(*(F.count_if(flag).alias(f"n_{flag}") for flag in flag_columns))
    )


def find_near_misses(
    lines: DataFrame,
    registry: DataFrame,
    tolerance_minutes: int = 60,
    codes: EventCodes = CODES,
) -> DataFrame:
    """For each unmatched visit, find the patient's nearest registry stay within the tolerance, if any.

    The registry is deduplicated to one stay per patient and minute, then joined on the same and adjacent time
    slots. This limits each visit to ``3 * tolerance_minutes`` candidates, however many stays the patient has.
    """
    slot = time_slot("dt_entree", minutes(tolerance_minutes))
    stays = (
        registry_entries(registry)
        .dropna(subset=[*MATCH_KEY, "ist"])
        .groupBy(*MATCH_KEY)
        .agg(F.min("ist").alias("ist"))
    )
    unmatched = join_group_summary(
        visit_entries(lines, codes).filter("dt_entree IS NOT NULL"),
        stays,
        MATCH_KEY,
        "anti",
    )
    candidates = stays.select(
        "ipp", slot.alias("slot"), F.col("dt_entree").alias("registered"), "ist"
    )
    offset = wall_clock_minutes("dt_entree", "registered")
    near_match = F.when(
        F.abs(offset) <= tolerance_minutes,
        F.struct(F.abs(offset), offset.alias("minutes_off"), "ist"),
    )
    return (
        unmatched.withColumn("slot", F.explode(F.sequence(slot - 1, slot + 1)))
        .join(candidates, ["ipp", "slot"], "left")
        .groupBy("ippdate", "dt_entree")
        .agg(F.min(near_match).alias("best"))
        .select("ippdate", "dt_entree", "best.ist", "best.minutes_off")
    )
