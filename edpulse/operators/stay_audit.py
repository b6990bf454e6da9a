"""Data quality checks on stay tables: implausible timestamps, late coding, and differences between two builds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.joins import join_nulls_equal
from edpulse.functions.times import elapsed_minutes, month_of
from edpulse.operators import statistics
from edpulse.operators.presence import MAX_STAY_HOURS
from edpulse.operators.stays import STAY_KEY
from edpulse.settings import CODES, MILESTONES, RECORDED_COLUMNS, EventCodes

# Predicates that flag implausible stay timestamps. Equal timestamps and comparisons with null are not flagged.
ORDER_CHECKS = {
    "n_before_entry": f"least({', '.join(MILESTONES)}) < dt_daterdv",
    "n_med_before_ioa": "dt_hpmed < dt_hpioa",
    "n_exit_before_decision": "dt_dhsortiesau < dt_hdecis",
    "n_over_72h": f"dt_dhsortiesau > dt_daterdv + INTERVAL {MAX_STAY_HOURS} HOURS",
    "n_exit_unreadable": "is_finish AND dt_dhsortiesau IS NULL",
}


def count_milestone_order_violations(stays: DataFrame) -> DataFrame:
    """Count the stays that fail each of the ``ORDER_CHECKS``, and those that fail any, per site and month."""
    checks = ORDER_CHECKS | {
        "n_faulty": " OR ".join(f"({check})" for check in ORDER_CHECKS.values())
    }
    return stays.groupBy("site_uf", month_of("dt_daterdv").alias("month")).agg(
        F.count("*").alias("n_stays"),
        *(F.expr(f"count_if({check}) AS {name}") for name, check in checks.items()),
    )


def reconcile_monthly_build(
    full_stays: DataFrame, monthly_stays: DataFrame
) -> DataFrame:
    """Return the full-history stays that are missing or different in the monthly build, with the changed columns."""
    latest_first = Window.partitionBy(*STAY_KEY).orderBy(F.desc("journal_partition"))
    latest_monthly_stays = (
        monthly_stays.withColumn("rank", F.row_number().over(latest_first))
        .filter("rank = 1")
        .select(*STAY_KEY, F.struct(*RECORDED_COLUMNS).alias("built"))
    )
    diff_sql = ", ".join(
        f"if({name} <=> built.{name}, NULL, '{name}')"
        for name in sorted(RECORDED_COLUMNS)
    )
    return (
        join_nulls_equal(full_stays, latest_monthly_stays, STAY_KEY)
        .selectExpr(
            *STAY_KEY,
            "dt_daterdv",
            "if(built IS NULL, 'missing', 'changed') AS status",
            f"CASE WHEN built IS NOT NULL THEN concat_ws(',', {diff_sql}) END AS changed_columns",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def coding_lag(stays: DataFrame, codes: EventCodes = CODES) -> DataFrame:
    """Summarise the lag in minutes from exit to diagnosis or severity coding, per site, entry month and code.

    A stay's lookahead is the number of calendar months from its entry to that coding. The monthly build looks one
    month ahead, so it misses the codings counted in ``n_later``. Stays without an exit time are excluded.
    """

    def month_index(column: str) -> str:
        return f"year(date({column})) * 12 + month(date({column}))"

    keys = ["site_uf", "month", "code"]
    codings = F.stack(
        F.lit(2),
        F.lit(codes.diagnosis),
        "diagnosed_at",
        F.lit(codes.severity),
        "classified_at",
    )
    stay_codings = stays.filter("dt_dhsortiesau IS NOT NULL").select(
        "*", codings.alias("code", "coded_at")
    )
    lookahead_sql = f"nvl2(coded_at, greatest({month_index('coded_at')} - ({month_index('dt_daterdv')}), 0), NULL)"
    lags = stay_codings.withColumns(
        {
            "month": month_of("dt_daterdv"),
            "lag": elapsed_minutes("dt_dhsortiesau", "coded_at"),
            "ahead": F.expr(lookahead_sql),
        }
    )
    lag_statistics = {
        "n_stays": statistics.ROW_COUNT,
        "n_coded": statistics.NON_NULL_COUNT,
        "n_after_exit": "sum(if(value > 0, weight, 0))",
        "median_minutes": statistics.MEDIAN,
        "p99_minutes": statistics.discrete_percentile(99),
        "max_minutes": "max(value)",
    }
    lookahead_summary = lags.groupBy(*keys).agg(
        F.expr("count_if(ahead = 1) AS n_next_month"),
        F.expr("count_if(ahead > 1) AS n_later"),
        F.expr("max(ahead) AS max_lookahead"),
    )
    return join_nulls_equal(
        statistics.describe_column(lags, keys, "lag", lag_statistics),
        lookahead_summary,
        keys,
    )
