"""Patient census per site: hourly counts and daily peaks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.times import (
    LOCAL_ZONE,
    date_of,
    floor_time,
    from_utc,
    hours,
    seconds,
    slot_start,
    time_literal,
    time_slot,
    to_utc,
    whole_units_between,
)
from edpulse.settings import ReportScope

HOUR_KEY = ["site_uf", "date", "hour_int"]

# Longer stays are assumed to have been left open or to have a mistyped exit time.
MAX_STAY_HOURS = 72

_TICKS_PER_ARRAY = 1000


def date_and_hour(timestamp: Column) -> dict[str, Column]:
    """Return the ``date`` and ``hour_int`` key columns used by hourly tables."""
    return {"date": date_of(timestamp), "hour_int": F.hour(timestamp)}


def explode_hourly_ticks(
    df: DataFrame,
    start_col: str,
    last_tick: Column,
    zone: str = LOCAL_ZONE,
    *,
    unbounded: bool = False,
) -> DataFrame:
    """Explode each row into one tick at ``start_col`` and one for each of the next ``last_tick`` elapsed hours.

    ``tick`` is a numeric key for the clock hour in which the tick falls. It is cheap to group by, and
    ``with_local_hour`` converts it to local time. A row with a null ``last_tick`` is kept once, with a null tick.

    Ticks are generated in chunks. Set ``unbounded`` if ``last_tick`` is not clamped: the chunks are then
    repartitioned across all tasks, since a mistyped year would otherwise put millions of ticks in one task.
    """
    first_tick = time_slot(to_utc(floor_time(start_col, "hour"), zone), seconds(1))
    chunks = df.withColumns({"_first": first_tick, "_last": last_tick}).selectExpr(
        "*", f"explode_outer(sequence(0, _last, {_TICKS_PER_ARRAY})) AS _run"
    )
    if unbounded:
        # Set the partition count explicitly, or adaptive query execution would coalesce these small partitions.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(num_partitions, *df.columns, "_run")
    steps = chunks.selectExpr(
        "*",
        f"explode_outer(sequence(_run, least(_run + {_TICKS_PER_ARRAY - 1}, _last))) AS _step",
    )
    return steps.selectExpr(*df.columns, "_first + _step * 3600 AS tick")


def with_local_hour(ticks: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add the local ``date`` and ``hour_int`` of each tick. Two ticks map to the same hour when DST ends."""
    return ticks.withColumns(
        date_and_hour(from_utc(slot_start("tick", seconds(1)), zone))
    )


def hourly_presence(
    stays: DataFrame,
    open_until: datetime | None,
    scope: ReportScope = ReportScope(),
    *,
    max_hours: int = MAX_STAY_HOURS,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Count ticks per site, date and hour: ``n_patients`` for all stays, ``n_closed`` for those with an exit time.

    ``scope`` filters stays by entry time. An open stay ends at ``open_until``, or is excluded if that is
    ``None``. End times are clamped between the entry time and ``max_hours`` later.
    """
    exit_time = F.col("dt_dhsortiesau")
    end = (
        exit_time
        if open_until is None
        else F.coalesce(exit_time, time_literal(open_until))
    )
    duration_hours = whole_units_between(
        to_utc("dt_daterdv", zone), to_utc(end, zone), hours(1)
    )
    last_tick = F.least(F.greatest(duration_hours, F.lit(0)), F.lit(max_hours))
    valid_stays = scope.restrict(stays).filter(
        F.isnotnull("dt_daterdv") & end.isNotNull()
    )
    return (
        explode_hourly_ticks(valid_stays, "dt_daterdv", last_tick, zone)
        .groupBy("site_uf", "tick")
        .agg(F.count("*").alias("n_patients"), F.count(exit_time).alias("n_closed"))
        .transform(with_local_hour, zone)
        .groupBy(*HOUR_KEY)
        .agg(
            F.sum("n_patients").alias("n_patients"), F.sum("n_closed").alias("n_closed")
        )
    )


def _with_presence_end_time(
    stays: DataFrame, as_of: datetime, max_hours: int
) -> DataFrame:
    """Add ``until``, the exclusive wall-clock end of presence, and keep only stays with a positive duration."""
    end_time = F.least(
        F.coalesce("dt_dhsortiesau", time_literal(as_of)),
        F.col("dt_daterdv") + hours(max_hours),
    )
    return stays.withColumn("until", end_time).filter("until > dt_daterdv")


def daily_peak_presence(
    stays: DataFrame, as_of: datetime, *, max_hours: int = MAX_STAY_HOURS
) -> DataFrame:
    """Return the peak number of concurrent patients per site and day, and when it was first reached.

    Stays are split at midnight, so each day's running total starts from zero and is computed independently.
    """
    daily_intervals = (
        _with_presence_end_time(stays, as_of, max_hours)
        .selectExpr("*", "explode(sequence(0, datediff(until, dt_daterdv))) AS day")
        .selectExpr("*", "date_add(date(dt_daterdv), day) AS date")
        .selectExpr(
            "site_uf",
            "date",
            "greatest(dt_daterdv, CAST(date AS TIMESTAMP_NTZ)) AS since",
            "until",
        )
        .filter("until > since")
    )
    deltas = (
        daily_intervals.selectExpr(
            "site_uf", "date", "stack(2, since, 1, until, -1) AS (instant, change)"
        )
        .filter("date(instant) = date")
        .groupBy("site_uf", "date", "instant")
        .agg(F.sum("change").alias("change"))
    )
    cumulative_window = Window.partitionBy("site_uf", "date").orderBy("instant")
    return (
        deltas.withColumn("present", F.sum("change").over(cumulative_window))
        .groupBy("site_uf", "date")
        .agg(
            F.expr("max(present) AS peak_patients"),
            F.expr("min(struct(-present, instant)).instant AS peak_at"),
        )
    )


def hourly_presence_by_stage(
    stays: DataFrame, as_of: datetime, *, max_hours: int = MAX_STAY_HOURS
) -> DataFrame:
    """Count the patients in each care stage at the start of every hour. ``stays`` must include ``is_hospit``."""
    first_hour = floor_time("dt_daterdv", "hour")
    hour_offsets = F.sequence(
        F.lit(0), whole_units_between(first_hour, "until", hours(1))
    )
    stage_sql = """CASE WHEN dt_hdecis <= at_hour THEN if(is_hospit, 'boarding', 'leaving')
                    WHEN dt_hpmed <= at_hour THEN 'in_care'
                    WHEN dt_hpioa <= at_hour THEN 'waiting_med'
                    ELSE 'waiting_ioa' END"""
    stages = ("waiting_ioa", "waiting_med", "in_care", "boarding", "leaving")
    return (
        _with_presence_end_time(stays, as_of, max_hours)
        .withColumn("first_hour", first_hour)
        .withColumn("step", F.explode(hour_offsets))
        .withColumn("at_hour", F.col("first_hour") + hours(F.col("step")))
        .filter("dt_daterdv <= at_hour AND at_hour < until")
        .withColumn("stage", F.expr(stage_sql))
        .groupBy("site_uf", "at_hour")
        .agg(*(F.expr(f"count_if(stage = '{name}') AS n_{name}") for name in stages))
    )
