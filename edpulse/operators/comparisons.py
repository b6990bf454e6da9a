"""Compare sites with each other and with their own history.

Window functions here run on metrics already aggregated per site and day or month, so partition sizes are
bounded by the number of sites and periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.columns import fraction_true
from edpulse.functions.joins import join_nulls_equal
from edpulse.functions.times import date_of, month_of
from edpulse.operators import statistics

SITE_DAY = ["site_uf", "date"]
SCORECARD_INPUT = (
    "site_uf",
    "ist",
    "dt_daterdv",
    "dt_dhsortiesau",
    "is_finish",
    "has_dp",
    "is_hospit",
    "ioa_lt15",
    "d_entree_med",
    "d_entree_sortie",
)

SURGE_FACTOR = 2
TREND_DAYS = 7
BASELINE_DAYS = 28

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def daily_scorecard(stays: DataFrame, hourly_crowding: DataFrame) -> DataFrame:
    """Compute arrivals, waits, admissions, completeness and crowding per site and day from ``SCORECARD_INPUT``."""
    stays_with_date = stays.withColumn("date", date_of("dt_daterdv"))
    has_exit = F.isnotnull("dt_dhsortiesau")
    daily_metrics = stays_with_date.groupBy(*SITE_DAY).agg(
        F.count_distinct("ist").alias("n_entries"),
        fraction_true("ioa_lt15").alias("pct_ioa_lt15"),
        fraction_true(F.when(has_exit, F.col("is_hospit"))).alias("taux_hospit"),
        fraction_true(F.when(F.col("is_finish"), ~F.col("has_dp"))).alias("pct_no_dp"),
        F.count_if(~has_exit).alias("n_open"),
    )
    medians = statistics.describe_columns(
        stays_with_date,
        SITE_DAY,
        ["d_entree_med", "d_entree_sortie"],
        {"median": statistics.MEDIAN},
    )
    daily_crowding = hourly_crowding.groupBy(*SITE_DAY).agg(
        F.sum("n_patients").alias("patient_hours"), F.max("edor").alias("peak_edor")
    )
    return join_nulls_equal(
        join_nulls_equal(daily_metrics, medians, SITE_DAY), daily_crowding, SITE_DAY
    ).selectExpr(
        *SITE_DAY,
        "n_entries",
        "d_entree_med_median AS median_wait",
        "d_entree_sortie_median AS median_stay",
        "pct_ioa_lt15",
        "taux_hospit",
        "pct_no_dp",
        "n_open",
        "patient_hours",
        "peak_edor",
    )


def monthly_ranking(stays: DataFrame) -> DataFrame:
    """Rank the sites each month by the share of patients who saw a physician within the target."""
    monthly_metrics = (
        stays.filter("site_uf IS NOT NULL AND med_lt60 IS NOT NULL")
        .groupBy("site_uf", F.trunc(date_of("dt_daterdv"), "month").alias("first_day"))
        .agg(F.count("*").alias("n_stays"), F.count_if("med_lt60").alias("n_in_time"))
        .withColumn("pct_med_lt60", F.expr("n_in_time / n_stays"))
    )
    month_window = Window.partitionBy("first_day")
    site_window = Window.partitionBy("site_uf").orderBy("first_day")
    has_previous_month = F.lag("first_day").over(site_window) == F.add_months(
        "first_day", -1
    )
    return monthly_metrics.select(
        "site_uf",
        month_of("first_day").alias("month"),
        "n_stays",
        "pct_med_lt60",
        (
            F.sum("n_in_time").over(month_window) / F.sum("n_stays").over(month_window)
        ).alias("network_pct"),
        F.rank().over(month_window.orderBy(F.desc("pct_med_lt60"))).alias("site_rank"),
        F.when(has_previous_month, F.lag("pct_med_lt60").over(site_window)).alias(
            "previous_pct"
        ),
    )


def arrival_surges(daily_entries: DataFrame) -> DataFrame:
    """Zero-fill gaps in daily arrivals, add a 7-day rolling mean and flag surges against the prior 28-day mean."""
    site_window = Window.partitionBy("site_uf").orderBy("date")
    days_to_next = F.coalesce(
        F.datediff(F.lead("date").over(site_window), "date"), F.lit(1)
    )
    gap_filled_entries = (
        daily_entries.withColumn("date", date_of("periode"))
        .withColumn("gap", days_to_next)
        .withColumn("step", F.expr("explode(sequence(0, gap - 1))"))
        .selectExpr(
            "site_uf",
            "date_add(date, step) AS date",
            "if(step = 0, n_entries, 0) AS n_entries",
        )
    )

    def full_window_mean(days: int, end_offset: int):
        rolling_window = site_window.rowsBetween(end_offset - days + 1, end_offset)
        return F.when(
            F.count("*").over(rolling_window) == days,
            F.avg("n_entries").over(rolling_window),
        )

    rolling_means = {
        "mean_7d": full_window_mean(TREND_DAYS, 0),
        "baseline_28d": full_window_mean(BASELINE_DAYS, -1),
    }
    return gap_filled_entries.withColumns(rolling_means).withColumn(
        "is_surge", F.expr(f"n_entries > {SURGE_FACTOR} * baseline_28d")
    )


def approximate_quantiles(
    stays: DataFrame,
    delays: Sequence[str] = ("d_entree_ioa", "d_entree_med", "d_entree_sortie"),
) -> DataFrame:
    """Estimate the p50, p90 and p99 of each delay per site and network-wide, using mergeable sketches."""
    quantiles_sql = f"percentile_approx(double(minutes), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS found"
    scope_sql = "if(grouping(site_uf) = 1, 'network', 'site') AS scope"
    return (
        stays.unpivot("site_uf", list(delays), "delay", "minutes")
        .filter("minutes IS NOT NULL")
        .groupingSets([["site_uf", "delay"], ["delay"]], "site_uf", "delay")
        .agg(F.expr(scope_sql), F.count("*").alias("n"), F.expr(quantiles_sql))
        .selectExpr(
            "scope",
            "site_uf",
            "delay",
            "n",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )
