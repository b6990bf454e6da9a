"""Classify stay outcomes and compute the delays between milestones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.functions.columns import any_of
from edpulse.functions.times import LOCAL_ZONE, elapsed_minutes

# Substrings of the lowercased exit mode that indicate admission or discharge. Admission takes precedence.
ADMITTED_KEYWORDS = ("hos",)
DISCHARGED_KEYWORDS = ("dom", "sans", "transf")

TRIAGE_TARGET_MINUTES = 15
PHYSICIAN_TARGET_MINUTES = 60

# The start and end milestone columns of each delay.
DELAY_INTERVALS = {
    "d_entree_ioa": ("dt_daterdv", "dt_hpioa"),
    "d_entree_med": ("dt_daterdv", "dt_hpmed"),
    "d_entree_orient": ("dt_daterdv", "dt_hdecis"),
    "d_entree_sortie": ("dt_daterdv", "dt_dhsortiesau"),
    "d_orient_sortie": ("dt_hdecis", "dt_dhsortiesau"),
}


def classify_exit(stays: DataFrame) -> DataFrame:
    """Add the lowercased exit mode ``mode_sortie`` and the flag ``is_hospit``, which is null if no keyword matches."""
    exit_mode = F.col("mode_sortie")
    is_admitted = any_of(exit_mode.contains(keyword) for keyword in ADMITTED_KEYWORDS)
    is_discharged = any_of(
        exit_mode.contains(keyword) for keyword in DISCHARGED_KEYWORDS
    )
    normalized_stays = stays.withColumn("mode_sortie", F.lower("mode_sortie_raw"))
    return normalized_stays.withColumn(
        "is_hospit", F.when(is_admitted, True).when(is_discharged, False)
    )


def delay_minutes(name: str, zone: str = LOCAL_ZONE) -> Column:
    """Compute one of the ``DELAY_INTERVALS`` in elapsed minutes. Negative delays are kept; nulls propagate."""
    return elapsed_minutes(*DELAY_INTERVALS[name], zone)


def with_delays(stays: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Classify the exit, then add the seven delay columns and flags for meeting the two wait time targets."""
    stays_with_delays = classify_exit(stays).withColumns(
        {name: delay_minutes(name, zone) for name in DELAY_INTERVALS}
    )
    derived_exprs = {
        "d_decision_hospit_sortie": "CASE WHEN is_hospit THEN d_orient_sortie END",
        "d_decision_rad_sortie": "CASE WHEN NOT is_hospit THEN d_orient_sortie END",
        "ioa_lt15": f"d_entree_ioa < {TRIAGE_TARGET_MINUTES}",
        "med_lt60": f"d_entree_med < {PHYSICIAN_TARGET_MINUTES}",
    }
    return stays_with_delays.withColumns(
        {name: F.expr(sql) for name, sql in derived_exprs.items()}
    )
