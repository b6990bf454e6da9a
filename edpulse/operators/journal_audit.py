"""Data quality checks and profiling for the journal: invalid lines, late arrivals, action codes and hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.joins import join_group_summary, join_nulls_equal
from edpulse.functions.text import pad_patient_number, strip
from edpulse.functions.times import date_of, month_of, parse_time, wall_clock_minutes
from edpulse.operators.ordering import with_preceding_max
from edpulse.operators.parsing import deduplicate_raw_rows, parse_lines
from edpulse.settings import JournalSettings, ReportScope
from edpulse.sources.scratch import checkpoint, checkpoint_as_parquet

# Lateness thresholds to report on. 62 days is the maximum lookback of a two-month refresh.
LATENESS_THRESHOLDS_MINUTES = {
    "n_over_hour": 60,
    "n_over_day": 24 * 60,
    "n_over_62_days": 62 * 24 * 60,
}

# 2^14 registers take 16 kB at most and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def flag_invalid_lines(
    journal: DataFrame, settings: JournalSettings = JournalSettings()
) -> DataFrame:
    """Return each distinct raw row with its first validation failure as ``reason``, or null if it is valid.

    Duplicate candidates are found by record number alone, and only those rows are compared by text.
    """
    journal = journal.select("norec", "libelle")
    duplicate_keys = checkpoint_as_parquet(
        journal.groupBy("norec").count().filter("count > 1").select("norec")
    )
    variants = checkpoint(
        deduplicate_raw_rows(
            join_nulls_equal(journal, duplicate_keys, ["norec"], "semi")
        )
    )
    conflict_flags = variants.groupBy("norec").agg(F.expr("count(*) > 1 AS is_shared"))
    unique_key_rows = join_nulls_equal(journal, duplicate_keys, ["norec"], "anti")
    deduplicated = join_group_summary(variants, conflict_flags, ["norec"]).unionByName(
        unique_key_rows, allowMissingColumns=True
    )
    fields = ("dt", "action", "ippdate", "action_code", "action_detail")
    parsed = parse_lines(
        deduplicated, fields=fields, keep_raw=True, normalize_keys=True
    )
    is_milestone = F.col("action_code").isin(*settings.codes.milestones.values())
    reason = (
        F.when(F.isnull("libelle") | (strip("libelle") == ""), "empty")
        .when(F.isnull("dt"), "bad_time")
        .when(F.isnull("action") | (F.col("action") == ""), "no_action")
        .when(~F.col("ippdate").rlike(r"\A[0-9]+-[0-9]+\z"), "bad_visit_key")
        .when(
            is_milestone
            & F.isnull(parse_time("action_detail", *settings.time_formats)),
            "bad_milestone",
        )
        .when(F.col("is_shared"), "norec_conflict")
    )
    return parsed.select("norec", "libelle", reason.alias("reason"))


def lateness_by_month(lines: DataFrame) -> DataFrame:
    """Summarize, per month of log time, how far lines lag behind the latest log time received before them."""
    line_counts = lines.groupBy("norec", "dt").agg(F.count("*").alias("n"))
    lateness = F.greatest(wall_clock_minutes("dt", "newest"), F.lit(0))
    return (
        with_preceding_max(line_counts, "norec", "dt", "newest")
        .withColumn("lateness", lateness)
        .groupBy(month_of("dt").alias("month"))
        .agg(
            F.sum("n").alias("n_lines"),
            *(
                F.expr(f"sum(if(lateness > {threshold}, n, 0)) AS {name}")
                for name, threshold in LATENESS_THRESHOLDS_MINUTES.items()
            ),
            F.max("lateness").alias("max_minutes"),
        )
    )


def build_code_catalog(lines: DataFrame) -> DataFrame:
    """Profile each action and code exactly: line, visit and user counts, time range and most frequent payload."""
    keys = ["action", "action_code"]
    unpivot_sql = "stack(3, 'visit', ippdate, 'user', user_id, 'text', action_detail) AS (kind, value)"
    value_counts = (
        lines.selectExpr(*keys, "dt", unpivot_sql)
        .groupBy(*keys, "kind", "value")
        .agg(
            F.count("*").alias("n"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )
    return value_counts.groupBy(*keys).agg(
        F.expr("sum(n) FILTER (WHERE kind = 'user') AS n_lines"),
        F.expr("count(value) FILTER (WHERE kind = 'visit') AS n_visits"),
        F.expr("count(value) FILTER (WHERE kind = 'user') AS n_users"),
        F.expr("min(first_dt) AS first_dt"),
        F.expr("max(last_dt) AS last_dt"),
        F.expr(
            "min(CASE WHEN kind = 'text' AND value IS NOT NULL THEN struct(-n, value) END).value AS top_detail"
        ),
    )


def find_heavy_hitters(
    lines: DataFrame,
    fields: Sequence[str] = ("ippdate", "user_id", "post_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Return the values of each field that account for at least ``min_share`` of all lines.

    Counts are exact: map-side aggregation already collapses the hot keys, so a sketch would save little.
    """
    value_counts = (
        lines.unpivot([], list(fields), "field", "value")
        .groupBy("field", "value")
        .count()
    )
    total_lines = value_counts.agg(F.sum("count") / len(fields)).scalar()
    is_heavy_hitter = F.expr("nvl2(value, count, 0)") / total_lines >= min_share
    return value_counts.filter(is_heavy_hitter).selectExpr(
        "field", "value", "count AS n_lines"
    )


def daily_patient_sketches(lines: DataFrame) -> DataFrame:
    """Count the lines with a patient number per day and build a HyperLogLog sketch of those patients."""
    return (
        lines.filter("ipp IS NOT NULL")
        .groupBy(date_of("dt").alias("day"))
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg(pad_patient_number("ipp"), HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
    )


def estimate_distinct_patients(
    sketches: DataFrame, periods: tuple[str, ...] = ("day", "week", "month")
) -> DataFrame:
    """Merge ``daily_patient_sketches`` to estimate the number of distinct patients per period."""
    return (
        ReportScope(periods)
        .bucket(sketches, "day")
        .groupBy("period", "periode")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_patients"),
        )
    )
