"""Journal parsing and profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from edpulse.functions.times import month_of
from edpulse.operators import journal_audit, parsing
from edpulse.plans.bronze import quarantine_journal
from edpulse.queries.inputs import QueryInputs, Source
from edpulse.sources.lake import Lake


def parse_journal_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each raw row into timestamp, user, workstation, action, visit, code, payload and state."""
    return parsing.parse_lines(QueryInputs(spark, source).export("journal"))


def clean_action_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line's raw action code with its parsed state, act family and act number."""
    lines = (
        QueryInputs(spark, source)
        .lines("ippdate", "action_code")
        .selectExpr("*", "action_code AS raw_code")
    )
    cleaned = parsing.split_act_codes(lines)
    return cleaned.select(
        "norec", "ippdate", "raw_code", "etacte", "action_code", "action_code_part"
    )


def journal_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine invalid raw rows and read them back with their failure reason."""
    lake = Lake.scratch(spark)
    inputs = QueryInputs(spark, source)
    quarantine_journal(lake, inputs.export("journal"), inputs.settings)
    return lake.quarantine.read()


def late_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize late-arriving lines per month, to check whether a two-month refresh window is enough."""
    return journal_audit.lateness_by_month(QueryInputs(spark, source).lines())


def action_code_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List each action and code family with its usage, active date range and most frequent payload."""
    lines = QueryInputs(spark, source).lines(
        "user_id", "action", "ippdate", "action_code", "action_detail"
    )
    return journal_audit.build_code_catalog(parsing.split_act_codes(lines))


def approx_heavy_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: visit keys, accounts and workstations that appear in at least 1% of lines."""
    return journal_audit.find_heavy_hitters(
        QueryInputs(spark, source).lines("ippdate", "user_id", "post_id")
    )


def approx_distinct_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct patients per day, week and month by merging stored daily sketches."""
    table = Lake.scratch(spark).patient_sketches
    daily_sketches = journal_audit.daily_patient_sketches(
        QueryInputs(spark, source).lines("ipp")
    )
    table.replace(daily_sketches.withColumn("month", month_of("day")))
    return journal_audit.estimate_distinct_patients(table.read())
