"""Alerts for patients who are not seen in time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edpulse.functions.times import month_of
from edpulse.operators import facts
from edpulse.operators.delays import PHYSICIAN_TARGET_MINUTES, TRIAGE_TARGET_MINUTES
from edpulse.settings import CODES, EventCodes
from edpulse.sources import files
from edpulse.sources.lake import Lake
from edpulse.sources.scratch import checkpoint
from edpulse.streaming.deliveries import start_stream

# Deadline for logging each kind of care, in minutes after registration.
ALLOWED_MINUTES = {"ioa": TRIAGE_TARGET_MINUTES, "med": PHYSICIAN_TARGET_MINUTES}

_CLOCK_FILE = "alert_clock.json"


def follow_alerts(
    lake: Lake, lines: DataFrame, codes: EventCodes = CODES, *, until_done: bool = False
) -> StreamingQuery:
    """Maintain the table behind ``read_raised_alerts`` from a stream of parsed lines.

    Each micro-batch upserts the registration and care times of its visits and advances the alert clock, the maximum
    log time seen so far. An alert is raised once the clock reaches its deadline, even if the visit has no further
    events, and a late line can retract or update it. Duplicate lines have no effect.
    """
    first_log_times = {
        "opened_at": facts.first_log_time(codes.entry),
        "ioa_at": facts.first_log_time(codes.triage, codes.exit),
        "med_at": facts.first_log_time(codes.physician, codes.exit),
    }
    # Lines with other action codes only advance the clock, so group them under a null key.
    visit_key = F.when(
        F.col("action_code").isin(facts.get_action_codes(first_log_times)),
        F.col("ippdate"),
    ).alias("ippdate")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = checkpoint(
            batch_df.groupBy(visit_key).agg(
                *facts.build_fact_aggregations(first_log_times),
                F.max("dt").alias("latest"),
            )
        )
        max_log_time = updates_df.agg(F.max("latest")).first()[0]
        if max_log_time is not None:
            lake.waits.upsert(
                updates_df.filter("ippdate IS NOT NULL").withColumn(
                    "month", month_of("latest")
                )
            )
            files.write_json(
                lake.spark,
                lake.progress(_CLOCK_FILE),
                max(_read_alert_clock(lake) or "", max_log_time.isoformat()),
            )

    return start_stream(lake, "alerts", lines, process_batch, until_done)


def read_raised_alerts(lake: Lake) -> DataFrame:
    """Return one alert for each missed deadline, as of the alert clock."""
    clock = F.lit(_read_alert_clock(lake)).cast("timestamp_ntz")
    stack_args = [
        f"'{kind}', opened_at + INTERVAL {minutes} MINUTES, {kind}_at"
        for kind, minutes in ALLOWED_MINUTES.items()
    ]
    return (
        lake.waits.read()
        .selectExpr(
            "ippdate",
            "opened_at",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (kind, due_at, met_at)",
        )
        .filter(
            (F.col("due_at") <= clock) & F.expr("met_at IS NULL OR met_at >= due_at")
        )
        .select("ippdate", "kind", "opened_at", "due_at")
    )


def _read_alert_clock(lake: Lake) -> str | None:
    return files.read_json(lake.spark, lake.progress(_CLOCK_FILE))
