"""Staffing levels and work shifts inferred from logged user actions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.times import floor_time, minutes, time_slot
from edpulse.operators.presence import HOUR_KEY, date_and_hour
from edpulse.settings import ReportScope
from edpulse.sources.scratch import checkpoint

SHIFT_GAP_MINUTES = 240


def aggregate_hourly_contacts(
    lines: DataFrame, group_codes: Sequence[str], detail_codes: Sequence[str]
) -> DataFrame:
    """Pre-aggregate visit lines to ``n_lines`` per visit, account and hour ``dt`` before any join.

    This reduces skew from the catch-all visit and the device account. ``action_code`` is preserved only for
    ``group_codes`` and ``detail_codes``; lines with the latter also keep their record number and payload.
    """
    code = F.col("action_code")
    details = (
        F.when(code.isin(*detail_codes), F.col(name)).alias(name)
        for name in ("norec", "action_detail")
    )
    retained_code = F.when(code.isin(*group_codes, *detail_codes), code).alias(
        "action_code"
    )
    return (
        lines.filter("ippdate IS NOT NULL")
        .groupBy(
            "ippdate",
            "user_id",
            floor_time("dt", "hour").alias("dt"),
            retained_code,
            *details,
        )
        .agg(F.count("*").alias("n_lines"))
    )


def hourly_staff(
    events: DataFrame,
    user_roles: DataFrame,
    scope: ReportScope = ReportScope(),
    *,
    action_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Count distinct physicians (``n_med``) and nurses (``n_inf``) who logged an action, per site and hour.

    ``scope`` filters on log time. Both counts are 0 for an hour in which only other roles were active.
    """
    active_users = (
        _filter_staff_events(events, scope, action_codes)
        .select(*HOUR_KEY, "user_id")
        .distinct()
    )
    return _total_by_role(active_users, user_roles, "1")


def hourly_actions(
    events: DataFrame,
    user_roles: DataFrame,
    scope: ReportScope = ReportScope(),
    *,
    action_codes: Sequence[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Like ``hourly_staff``, but count actions. ``weight`` is a SQL expression for each row's weight."""
    by_account = _filter_staff_events(events, scope, action_codes).groupBy(
        *HOUR_KEY, "user_id"
    )
    return _total_by_role(
        by_account.agg(F.expr(f"sum({weight or 1}) AS n_actions")),
        user_roles,
        "n_actions",
    )


def _filter_staff_events(
    events: DataFrame, scope: ReportScope, action_codes: Sequence[str] | None
) -> DataFrame:
    if action_codes is not None:
        events = events.filter(F.col("action_code").isin(list(action_codes)))
    return scope.restrict(events, "dt").withColumns(date_and_hour(F.col("dt")))


def _total_by_role(
    activity: DataFrame, user_roles: DataFrame, value_sql: str
) -> DataFrame:
    return (
        activity.join(deduplicate_user_roles(user_roles), "user_id")
        .groupBy(*HOUR_KEY)
        .agg(
            F.expr(f"sum(if(user_role = 'MED', {value_sql}, 0)) AS n_med"),
            F.expr(f"sum(if(user_role = 'INF', {value_sql}, 0)) AS n_inf"),
        )
    )


def deduplicate_user_roles(user_roles: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, user_role)`` pairs, excluding null roles."""
    return (
        user_roles.filter("user_role IS NOT NULL")
        .select("user_id", "user_role")
        .distinct()
    )


def patient_staff_ratios(presence: DataFrame, staff: DataFrame) -> DataFrame:
    """Compute patients per physician and per nurse, and staff per ten patients, for each hour with patients."""
    return (
        presence.select(*HOUR_KEY, "n_patients")
        .join(staff, HOUR_KEY, "left")
        .fillna({"n_med": 0, "n_inf": 0})
        .selectExpr(
            "*",
            "try_divide(n_patients, n_med) AS patients_per_med",
            "try_divide(n_patients, n_inf) AS patients_per_inf",
            "try_divide(n_med, n_patients) * 10 AS med_per_10_patients",
            "try_divide(n_inf, n_patients) * 10 AS inf_per_10_patients",
        )
    )


def sessionize_shifts(
    lines: DataFrame, gap_minutes: int = SHIFT_GAP_MINUTES
) -> DataFrame:
    """Sessionize each account's activity into work shifts, splitting on gaps longer than ``gap_minutes``.

    Lines in the same ``gap_minutes``-wide time slot always belong to the same shift. Gaps are therefore detected
    between an account's slots (a few per day) rather than between its lines (millions for a device account).
    """
    gap = minutes(gap_minutes)
    time_bounds = [
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
    ]
    activity = checkpoint(
        lines.filter("user_id != ''")
        .groupBy("user_id", time_slot("dt", gap).alias("slot"), "ippdate")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.count("*").alias("n_lines"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_shift = F.col("first_dt") <= F.lag("last_dt").over(user_window) + gap
    slots = (
        activity.groupBy("user_id", "slot")
        .agg(*time_bounds)
        .withColumn("opened", F.when(is_same_shift, None).otherwise(F.col("first_dt")))
        .select(
            "user_id", "slot", F.max("opened").over(user_window).alias("shift_start")
        )
    )
    return (
        activity.join(slots, ["user_id", "slot"])
        .groupBy("user_id", "shift_start")
        .agg(
            F.max("last_dt").alias("shift_end"),
            F.sum("n_lines").alias("n_lines"),
            F.count_distinct("ippdate").alias("n_visits"),
        )
    )
