"""Streaming queries that maintain each visit's current state and registry match."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edpulse.functions.times import month_of
from edpulse.operators import facts
from edpulse.operators.matching import (
    MATCH_KEY,
    registry_entries,
    visit_match_key,
    with_corrected_visit_key,
)
from edpulse.plans.runs import run_concurrently
from edpulse.settings import CODES, EventCodes
from edpulse.sources.lake import Lake
from edpulse.sources.scratch import checkpoint
from edpulse.sources.tables import Table
from edpulse.streaming.deliveries import (
    start_stream,
    collect_months_and_days,
    with_day_and_month,
)
from edpulse.streaming.journal import read_new_lines_stream

# Partition for entry lines with an unparseable timestamp. They never match, but can retract an existing match.
_SENTINEL_MONTH = "0000-01"


def follow_visit_state(
    lake: Lake, codes: EventCodes = CODES, *, until_done: bool = False
) -> StreamingQuery:
    """Maintain one row per visit from the ingested lines, with its activity, location, triage text and exit status.

    Each micro-batch upserts partial aggregates per visit, which the table merges with the existing state.
    """
    state_facts = {
        "last_move": facts.latest_line(codes.location),
        "last_triage": facts.latest_line(codes.triage_level),
        "has_left": facts.has_action(codes.exit),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_bounds = F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
        updates_df = batch_df.groupBy("ippdate").agg(
            F.count("*").alias("n_lines"),
            *time_bounds,
            *facts.build_fact_aggregations(state_facts)
        )
        updates_df = updates_df.withColumns(
            {"month": month_of("first_dt"), "delivery": F.lit(batch_id)}
        )
        lake.visit_state.upsert(updates_df, clustered=True)

    return start_stream(
        lake,
        "visit_state",
        read_new_lines_stream(lake).filter("ippdate IS NOT NULL"),
        process_batch,
        until_done,
    )


def follow_matches(
    lake: Lake,
    lines: DataFrame,
    registry: DataFrame,
    codes: EventCodes = CODES,
    *,
    until_done: bool = False
) -> StreamingQuery:
    """Maintain the matched visits table by joining streams of parsed lines and registry rows.

    Both sides of the join are stored by entry day, so either can arrive arbitrarily late and each micro-batch looks up
    only its own days. A match is stored with its source entry line. The table exposes only the matches for each visit's
    first entry line, so a late-arriving earlier line retracts them. Duplicate rows in either stream have no effect.
    """
    visits_df = (
        lines.filter((F.col("action_code") == codes.entry) & F.isnotnull("ippdate"))
        .withColumns(visit_match_key(F.col("action_detail")))
        .select(
            "ippdate", *MATCH_KEY, F.struct("norec", "action_detail").alias("entry")
        )
    )
    stays_df = registry_entries(registry).dropna(subset=[*MATCH_KEY, "ist"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(with_day_and_month(batch_df, "dt_entree"))
        first_entry = F.min(F.struct("entry", *MATCH_KEY, "month", "day")).alias(
            "first"
        )
        new_visits_df = (
            batch_df.filter("ippdate IS NOT NULL")
            .groupBy("ippdate")
            .agg(first_entry)
            .select("ippdate", "first.*")
        )
        new_stays_df = (
            batch_df.filter("ippdate IS NULL").drop("ippdate", "entry").distinct()
        )
        append_jobs = {
            "visits": partial(lake.visit_entries.append, new_visits_df),
            "stays": partial(lake.registry_entries.append, new_stays_df),
        }
        run_concurrently(lake.spark, append_jobs)
        months, days = collect_months_and_days(batch_df)

        def read_candidates(table: Table) -> DataFrame:
            return (
                table.read(months)
                .filter(F.col("day").isin(days))
                .drop("month", "day")
                .distinct()
            )

        visit_matches_df = new_visits_df.join(
            read_candidates(lake.registry_entries), MATCH_KEY, "left"
        ).fillna({"month": _SENTINEL_MONTH})
        stay_matches_df = new_stays_df.join(
            read_candidates(lake.visit_entries), MATCH_KEY
        )
        lake.visit_matches.upsert(
            with_corrected_visit_key(
                visit_matches_df.unionByName(stay_matches_df).distinct()
            )
        )

    return start_stream(
        lake,
        "visit_matches",
        visits_df.unionByName(stays_df, allowMissingColumns=True),
        process_batch,
        until_done,
    )
