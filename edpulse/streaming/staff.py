"""Hourly counts of active accounts per role across the network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edpulse.functions.times import floor_time
from edpulse.operators.staffing import deduplicate_user_roles
from edpulse.sources.lake import Lake
from edpulse.sources.scratch import checkpoint
from edpulse.streaming.deliveries import (
    start_stream,
    collect_months_and_days,
    with_day_and_month,
)
from edpulse.streaming.journal import read_new_lines_stream


def follow_staff_activity(
    lake: Lake, user_roles: DataFrame, *, until_done: bool = False
) -> StreamingQuery:
    """Maintain exact account and line counts per hour and role from the ingested lines.

    Each micro-batch upserts its line counts per account and hour, then writes a new version of only the affected hours.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_account_hour = batch_df.groupBy(
            floor_time("dt", "hour").alias("hour_start"), "user_id"
        )
        counts_df = checkpoint(
            with_day_and_month(
                by_account_hour.agg(F.count("*").alias("n_lines")), "hour_start"
            )
        )
        lake.account_hours.upsert(
            counts_df.withColumn("delivery", F.lit(batch_id)), clustered=True
        )
        months, days = collect_months_and_days(counts_df)
        activity_df = (
            lake.account_hours.read(months)
            .filter(F.col("day").isin(days))
            .join(counts_df.select("hour_start").distinct(), "hour_start", "semi")
            .join(deduplicate_user_roles(user_roles), "user_id", "left")
            .groupBy("month", "hour_start", "user_role")
            .agg(F.count("*").alias("n_users"), F.sum("n_lines").alias("n_lines"))
        )
        version_cols = {"delivery": F.lit(batch_id), "revised_at": F.localtimestamp()}
        lake.staff_activity.upsert(activity_df.withColumns(version_cols))

    user_lines_df = (
        read_new_lines_stream(lake).filter("user_id != ''").select("dt", "user_id")
    )
    return start_stream(
        lake, "staff_activity", user_lines_df, process_batch, until_done
    )
