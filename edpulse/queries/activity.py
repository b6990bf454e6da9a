"""Arrival, waiting-time and outcome queries over the current warehouse stays."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from edpulse.operators import comparisons, indicators
from edpulse.operators.delays import classify_exit, with_delays
from edpulse.queries.example import SPRING_REPORT, WAREHOUSE_AS_OF
from edpulse.queries.inputs import QueryInputs, Source
from edpulse.settings import DELAYS, ReportScope
from edpulse.sources.scratch import checkpoint

DAY_WEEK_MONTH = ReportScope(("day", "week", "month"))


def stay_delays(
    spark: SparkSession, source: Source, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Return each stay's outcome, seven delay metrics and flags for the two waiting-time targets."""
    stays = with_delays(QueryInputs(spark, source).warehouse_stays(scope))
    return stays.select(
        "site_uf",
        "ist",
        "dt_daterdv",
        "mode_sortie",
        "is_hospit",
        *DELAYS,
        "ioa_lt15",
        "med_lt60"
    )


def entries_by_period(
    spark: SparkSession, source: Source, scope: ReportScope = DAY_WEEK_MONTH
) -> DataFrame:
    """Count arrivals per site by day, week and month."""
    return indicators.entries(QueryInputs(spark, source).warehouse_stays(scope), scope)


def entries_by_hour_of_day(
    spark: SparkSession, source: Source, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Count arrivals per site and hour of day."""
    return indicators.entries_by_hour_of_day(
        QueryInputs(spark, source).warehouse_stays(scope), scope
    )


def delay_stats_by_period(
    spark: SparkSession, source: Source, scope: ReportScope = DAY_WEEK_MONTH
) -> DataFrame:
    """Compute exact waiting-time statistics per site by day, week and month."""
    return indicators.delay_statistics(
        with_delays(QueryInputs(spark, source).warehouse_stays(scope)), scope
    )


def completeness_by_period(
    spark: SparkSession, source: Source, scope: ReportScope = DAY_WEEK_MONTH
) -> DataFrame:
    """Compute the share of completed stays missing a diagnosis or severity class, per site by day, week and month."""
    return indicators.completeness(
        QueryInputs(spark, source).warehouse_stays(scope), scope
    )


def filtered_site_report(
    spark: SparkSession, source: Source, scope: ReportScope = SPRING_REPORT
) -> DataFrame:
    """Report arrivals and completeness for the selected sites and dates, sorted by key."""
    return indicators.build_site_report(
        QueryInputs(spark, source).warehouse_stays(scope), scope
    )


def waiting_counts(
    spark: SparkSession, source: Source, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Count open stays and those waiting for triage or a physician, per site and entry date."""
    return indicators.count_waiting_stays(
        QueryInputs(spark, source).warehouse_stays(scope), scope
    )


def admission_rate(
    spark: SparkSession, source: Source, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Compute the admission rate of completed stays per site and day."""
    return indicators.admission_rate(
        classify_exit(QueryInputs(spark, source).warehouse_stays(scope)), scope
    )


def left_without_being_seen(
    spark: SparkSession, source: Source, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Count stays in which the patient left without seeing a physician, per site and day."""
    return indicators.unseen_exits(
        QueryInputs(spark, source).warehouse_stays(scope), scope
    )


def site_daily_scorecard(
    spark: SparkSession, source: Source, as_of: datetime = WAREHOUSE_AS_OF
) -> DataFrame:
    """Combine arrival, waiting-time, admission, completeness and crowding metrics per site and day."""
    inputs = QueryInputs(spark, source)
    stays = checkpoint(
        with_delays(inputs.warehouse_stays()).select(*comparisons.SCORECARD_INPUT)
    )
    return comparisons.daily_scorecard(stays, inputs.crowding(stays, as_of))


def site_monthly_ranking(
    spark: SparkSession, source: Source, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Rank sites monthly by the share of patients seen within an hour, with network and previous-month comparisons."""
    return comparisons.monthly_ranking(
        with_delays(QueryInputs(spark, source).warehouse_stays(scope))
    )


def arrival_surges(
    spark: SparkSession, source: Source, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Compare each site's daily arrivals with its recent baseline and flag surges."""
    return comparisons.arrival_surges(
        indicators.entries(QueryInputs(spark, source).warehouse_stays(scope))
    )


def approx_delay_quantiles(
    spark: SparkSession, source: Source, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Compute approximate median and tail waiting times per site and for the whole network."""
    return comparisons.approximate_quantiles(
        with_delays(QueryInputs(spark, source).warehouse_stays(scope))
    )
