"""Outcome metrics by the clinical characteristics of patients."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.joins import join_nulls_equal
from edpulse.functions.times import hours, month_of, time_slot, wall_clock_minutes
from edpulse.operators import statistics
from edpulse.operators.delays import PHYSICIAN_TARGET_MINUTES, delay_minutes
from edpulse.sources.scratch import checkpoint

SITE_MONTH = ["site_uf", "month"]

ADULT_AGE = 18
ELDERLY_AGE = 75


def _with_month(stays: DataFrame) -> DataFrame:
    return stays.withColumn("month", month_of("dt_daterdv"))


def delays_by_triage_level(stays: DataFrame) -> DataFrame:
    """Summarize the wait for a physician per site, month and triage level."""
    return statistics.describe_column(
        _with_month(stays).withColumn("d_entree_med", delay_minutes("d_entree_med")),
        [*SITE_MONTH, "niv_tri"],
        "d_entree_med",
        {
            "n_stays": statistics.ROW_COUNT,
            "n_seen": statistics.NON_NULL_COUNT,
            "median_wait": statistics.MEDIAN,
            "p90_wait": statistics.nearest_rank_percentile(90),
            "pct_med_lt60": statistics.fraction_below(PHYSICIAN_TARGET_MINUTES),
        },
    )


def case_mix_admissions(stays: DataFrame) -> DataFrame:
    """Compare observed admissions per site and month with those expected at network rates for the same case mix.

    Stays are stratified by triage level and age band. Only exited stays with a known outcome are included.
    """
    age_band = F.expr(
        f"int(age >= {ADULT_AGE}) + int(age >= {ELDERLY_AGE}) AS age_band"
    )
    stratum_counts = (
        _with_month(
            stays.filter("dt_dhsortiesau IS NOT NULL AND is_hospit IS NOT NULL")
        )
        .groupBy(*SITE_MONTH, "niv_tri", age_band)
        .agg(F.count("*").alias("n_stays"), F.count_if("is_hospit").alias("n_admitted"))
    )
    stratum_window = Window.partitionBy("niv_tri", "age_band")
    network_rate = F.sum("n_admitted").over(stratum_window) / F.sum("n_stays").over(
        stratum_window
    )
    return (
        stratum_counts.withColumn("expected", F.col("n_stays") * network_rate)
        .groupBy(*SITE_MONTH)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_stays", "n_admitted", "expected"))
        )
        .withColumn("ratio", F.try_divide("n_admitted", "expected"))
    )


def top_diagnoses(stays: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most frequent diagnoses per site and month, with their share of its diagnosed stays."""
    counts = (
        _with_month(stays.filter("diagnosis != ''"))
        .groupBy(*SITE_MONTH, "diagnosis")
        .agg(F.count("*").alias("n_stays"))
    )
    totals = counts.groupBy(*SITE_MONTH).agg(F.sum("n_stays").alias("total"))
    rank_window = Window.partitionBy(*SITE_MONTH).orderBy(
        F.desc("n_stays"), "diagnosis"
    )
    top_counts = counts.withColumn("position", F.row_number().over(rank_window)).filter(
        F.col("position") <= top_n
    )
    return join_nulls_equal(top_counts, totals, SITE_MONTH).selectExpr(
        *SITE_MONTH, "position", "diagnosis", "n_stays", "n_stays / total AS share"
    )


def return_visits(stays: DataFrame, within_hours: int = 72) -> DataFrame:
    """Match each exited stay to the patient's next stay at any site, if it begins within ``within_hours``.

    This as-of join is implemented as one reverse-chronological window scan over exits and entries, so pairs
    of stays are never materialized. Each patient's history is partitioned into time slots of ``within_hours``,
    and entries are replicated into the preceding slot. This mitigates skew when many unidentified patients
    share one patient number.
    """
    max_gap = hours(within_hours)
    # A stay id has at most one row per site.
    stays = stays.withColumn("ipp", F.min("ipp").over(Window.partitionBy("ist")))
    slot_columns = {
        "exit_slot": time_slot("dt_dhsortiesau", max_gap),
        "entry_slot": time_slot("dt_daterdv", max_gap),
    }
    events = (
        stays.withColumns(slot_columns)
        .selectExpr(
            "site_uf",
            "ist",
            "ipp",
            """stack(3, exit_slot, dt_dhsortiesau, false,
                        entry_slot, dt_daterdv, true,
                        entry_slot - 1, dt_daterdv, true) AS (slot, at, is_entry)""",
        )
        .filter("at IS NOT NULL")
    )
    descending_window = Window.partitionBy("ipp", "slot").orderBy(
        F.desc("at"), "is_entry", F.desc("ist")
    )
    later_events_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    next_entry = F.expr("last(CASE WHEN is_entry THEN struct(at, ist) END, true)").over(
        later_events_window
    )
    # If an exit time was mistyped, the next entry can belong to the same stay. Track the next entry of a
    # different stay as a fallback: the value of the `nearest` column when the scan last saw a new stay id.
    fallback_entry = F.expr(
        "last(CASE WHEN is_entry AND nearest.ist != ist THEN nearest END, true)"
    ).over(later_events_window)
    exits = (
        events.withColumn("nearest", next_entry)
        .withColumn("beyond", fallback_entry)
        .filter("NOT is_entry")
        .withColumn("candidate", F.expr("if(nearest.ist != ist, nearest, beyond)"))
    )
    return_visit = F.when(
        F.col("candidate.at") <= F.col("at") + max_gap, F.col("candidate")
    )
    return exits.select(
        "site_uf",
        "ist",
        "ipp",
        F.col("at").alias("dt_dhsortiesau"),
        return_visit["ist"].alias("return_ist"),
        wall_clock_minutes("at", return_visit["at"]).alias("minutes_to_return"),
    )


def find_act_associations(
    act_lines: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Return the pairs of acts ordered together in at least ``min_support`` of visits with any act, and their lift.

    ``act_lines`` must be the output of ``split_act_codes``. A pair can only be frequent if both its acts are
    (the Apriori property), and the number of frequent acts is at most mean acts per visit / ``min_support``.
    Infrequent acts are pruned before each visit's acts are collected, which bounds the basket size even for
    the catch-all visit. Identical baskets are then grouped so that each is exploded only once.
    """
    visit_acts = checkpoint(
        act_lines.filter("action_code = 'ACTES' AND etacte IS DISTINCT FROM 'SUPP'")
        .selectExpr("ippdate", "action_code_part AS act")
        .dropna()
        .distinct()
    )
    total_visits = visit_acts.select("ippdate").distinct().count()
    is_frequent = F.try_divide("n_visits", F.lit(total_visits)) >= min_support
    frequent_acts = checkpoint(
        visit_acts.groupBy("act")
        .agg(F.count("*").alias("n_visits"))
        .filter(is_frequent)
    )
    baskets = (
        visit_acts.join(frequent_acts, "act", "semi")
        .groupBy("ippdate")
        .agg(F.expr("sort_array(collect_list(act)) AS basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("n_visits"))
    )
    frequent_pairs = (
        baskets.selectExpr("*", "posexplode(basket) AS (place, act_a)")
        .selectExpr(
            "n_visits",
            "act_a",
            "explode(slice(basket, place + 2, size(basket))) AS act_b",
        )
        .groupBy("act_a", "act_b")
        .agg(F.sum("n_visits").alias("n_visits"))
        .filter(is_frequent)
    )
    return (
        frequent_pairs.join(frequent_acts.toDF("act_a", "n_a"), "act_a")
        .join(frequent_acts.toDF("act_b", "n_b"), "act_b")
        .selectExpr(
            "act_a",
            "act_b",
            "n_visits",
            "n_a",
            "n_b",
            f"n_visits * {total_visits}D / (double(n_a) * n_b) AS lift",
        )
    )
