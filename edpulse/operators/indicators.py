"""Indicators per site and period of entry, from a table with one row per stay."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from edpulse.functions.columns import fraction_true
from edpulse.operators import statistics
from edpulse.operators.delays import PHYSICIAN_TARGET_MINUTES, TRIAGE_TARGET_MINUTES
from edpulse.operators.ordering import with_global_row_number
from edpulse.settings import DELAYS, ReportScope

DAILY_SCOPE = ReportScope()


def _group_by_site_and_period(
    stays: DataFrame, scope: ReportScope, *extra_keys: str
) -> GroupedData:
    return scope.bucket(stays).groupBy(*scope.keys, *extra_keys)


def _missing_code_rates() -> list[Column]:
    is_finished = F.col("is_finish")
    return [
        fraction_true(F.when(is_finished, ~F.col(f"has_{code}"))).alias(
            f"pct_no_{code}"
        )
        for code in ("dp", "ccmu")
    ]


def entries(stays: DataFrame, scope: ReportScope = DAILY_SCOPE) -> DataFrame:
    """Count distinct stays per site and period of entry as ``n_entries``."""
    return _group_by_site_and_period(stays, scope).agg(
        F.count_distinct("ist").alias("n_entries")
    )


def entries_by_hour_of_day(
    stays: DataFrame, scope: ReportScope = DAILY_SCOPE
) -> DataFrame:
    """Compute ``n_entries`` per site and hour of the day, across all dates in scope."""
    by_hour = scope.restrict(stays).groupBy(
        "site_uf", F.hour("dt_daterdv").alias("hour_int")
    )
    return by_hour.agg(F.count_distinct("ist").alias("n_entries"))


def completeness(stays: DataFrame, scope: ReportScope = DAILY_SCOPE) -> DataFrame:
    """Compute the rates of missing diagnosis and missing severity class among stays with a logged exit."""
    return _group_by_site_and_period(stays.filter("is_finish"), scope).agg(
        *_missing_code_rates()
    )


def count_waiting_stays(
    stays: DataFrame, scope: ReportScope = DAILY_SCOPE, *, only_open: bool = True
) -> DataFrame:
    """Count open stays (no exit time) and how many are still waiting for triage or for a physician."""
    if only_open:
        stays = stays.filter("dt_dhsortiesau IS NULL")
    return _group_by_site_and_period(stays, scope).agg(
        F.count("*").alias("n_open"),
        F.count_if(F.isnull("dt_hpioa")).alias("n_waiting_ioa"),
        F.count_if(F.isnull("dt_hpmed")).alias("n_waiting_med"),
    )


def admission_rate(
    stays: DataFrame, scope: ReportScope = DAILY_SCOPE, *, only_exited: bool = True
) -> DataFrame:
    """Compute ``taux_hospit``, the admission rate among stays with a non-null ``is_hospit``."""
    if only_exited:
        stays = stays.filter("dt_dhsortiesau IS NOT NULL")
    return _group_by_site_and_period(stays, scope).agg(
        fraction_true("is_hospit").alias("taux_hospit")
    )


def unseen_exits(stays: DataFrame, scope: ReportScope = DAILY_SCOPE) -> DataFrame:
    """Count exited stays, with the number and fraction that left without being seen (no physician timestamp)."""
    is_unseen = F.isnull("dt_hpmed")
    return _group_by_site_and_period(
        stays.filter("dt_dhsortiesau IS NOT NULL"), scope
    ).agg(
        F.count("*").alias("n_exited"),
        F.count_if(is_unseen).alias("n_unseen"),
        fraction_true(is_unseen).alias("pct_unseen"),
    )


def count_stays_by_attribute(
    stays: DataFrame, attribute: str, scope: ReportScope = DAILY_SCOPE
) -> DataFrame:
    """Count stays as ``n`` for each value of an attribute such as ``age``, including null."""
    return _group_by_site_and_period(stays, scope, attribute).agg(
        F.count("*").alias("n")
    )


def delay_statistics(stays: DataFrame, scope: ReportScope = DAILY_SCOPE) -> DataFrame:
    """Compute each delay's count, mean, standard deviation, median and quartiles, and the shares within target."""
    delay_stats = statistics.describe_columns(
        scope.bucket(stays),
        scope.keys,
        DELAYS,
        {
            "n": statistics.NON_NULL_COUNT,
            "mean": statistics.MEAN,
            "std": statistics.SAMPLE_STD,
            "median": statistics.MEDIAN,
            "q25": f"double({statistics.nearest_rank_percentile(25)})",
            "q75": f"double({statistics.nearest_rank_percentile(75)})",
            "triage_share": statistics.fraction_below(TRIAGE_TARGET_MINUTES),
            "physician_share": statistics.fraction_below(PHYSICIAN_TARGET_MINUTES),
        },
        fine=scope.period == "hour",
    )
    return delay_stats.selectExpr(
        *(name for name in delay_stats.columns if not name.endswith("_share")),
        "d_entree_ioa_triage_share AS pct_ioa_lt15",
        "d_entree_med_physician_share AS pct_med_lt60",
    )


def build_site_report(stays: DataFrame, scope: ReportScope = DAILY_SCOPE) -> DataFrame:
    """Build a report of entry counts and completeness, with rows numbered and sorted by site and period."""
    metrics = _group_by_site_and_period(stays, scope).agg(
        F.count_distinct("ist").alias("n_entries"), *_missing_code_rates()
    )
    return with_global_row_number(metrics, scope.keys)
