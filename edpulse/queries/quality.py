"""Data quality checks for the exports and the stays built from them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpulse.functions.columns import union_all
from edpulse.operators import list_gaps, parsing, profiling, stay_audit, stays, versions
from edpulse.operators.facts import stay_record
from edpulse.plans.bronze import with_registry_month
from edpulse.queries.inputs import QueryInputs, Source
from edpulse.settings import ReportScope
from edpulse.sources.schemas import EXPORTS
from edpulse.sources.scratch import checkpoint, checkpoint_as_parquet

# Expected unique keys for each export.
EXPECTED_KEYS = (
    ("journal", ["norec"]),
    ("stay_registry", ["ipp", "iep"]),
    ("stay_registry", ["ipp", "ippdate"]),
    ("care_units", ["uf"]),
    ("box_map", ["site_uf", "box"]),
    ("user_roles", ["user_id"]),
    ("stay_versions", ["site_uf", "dt_daterdv", "ist"]),
    ("stay_versions", ["site_uf", "ippdate", "dt_daterdv"]),
)


def _read_raw_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the exports without enforcing a schema, so that profiles reflect their actual columns."""
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in EXPORTS}


def _union_with_table_name(profiles: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in profiles
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicates for each expected unique key of the exports."""
    tables = _read_raw_exports(spark, folder)
    return _union_with_table_name(
        (name, profiling.repeated_keys(tables[name], keys))
        for name, keys in EXPECTED_KEYS
    )


def null_rate_top(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten columns with the highest null rate in each export."""
    return _union_with_table_name(
        (name, profiling.null_rates(df))
        for name, df in _read_raw_exports(spark, folder).items()
    )


def table_summary(
    spark: SparkSession,
    folder: str,
    examples_folder: str | None = None,
    n_examples: int = 5,
) -> DataFrame:
    """Return the data type and distinct count of every column in each export.

    Sample rows contain patient data, so they are never logged; they are written to ``examples_folder`` if given.
    """
    profiles = {
        name: profiling.profile_table(df, n_examples)
        for name, df in _read_raw_exports(spark, folder).items()
    }
    if examples_folder is not None:
        for name, profile in profiles.items():
            profile.examples.write.parquet(f"{examples_folder}/{name}.parquet")
    return _union_with_table_name(
        (name, profile.columns) for name, profile in profiles.items()
    )


def milestone_order_checks(
    spark: SparkSession, source: Source, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Count warehouse stays with out-of-order or implausible timestamps, per site and month."""
    return stay_audit.count_milestone_order_violations(
        QueryInputs(spark, source).warehouse_stays(scope)
    )


def stay_revision_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stay version with its validity interval, flagging outdated versions the warehouse retains."""
    return versions.revision_history(QueryInputs(spark, source).export("stay_versions"))


def lookahead_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Report stays that are missing or incorrect in the monthly build because of its one-month lookahead."""
    inputs = QueryInputs(spark, source)
    stay_facts = stay_record(inputs.settings)
    lines = inputs.lines_for(stay_facts)
    visit_months = checkpoint(
        stays.summarize_visit_months(lines, inputs.care_units, stay_facts, inputs.codes)
    )
    full_history_stays = stays.build_full_history_stays(
        visit_months, inputs.registry, stay_facts
    )
    monthly_stays = stays.build_monthly_stays(
        visit_months, with_registry_month(inputs.registry), stay_facts
    )
    return stay_audit.reconcile_monthly_build(full_history_stays, monthly_stays)


def coding_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the lag from exit to diagnosis and severity coding, to help size the lookahead window."""
    inputs = QueryInputs(spark, source)
    coding_times = inputs.stays(
        ["dt_daterdv", "dt_dhsortiesau", "diagnosed_at", "classified_at"]
    )
    return stay_audit.coding_lag(checkpoint(coding_times), inputs.codes)


def dimension_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find units, boxes and accounts referenced by stays but unresolved in the manually maintained lookup tables."""
    inputs = QueryInputs(spark, source)
    lines = inputs.lines("user_id", *parsing.EVENT_FIELDS, distinct=False).filter(
        "ippdate IS NOT NULL"
    )
    needs_detail = F.col("action_code").isin(
        inputs.codes.location, *inputs.codes_for({})
    )
    lines = checkpoint_as_parquet(
        lines.withColumn("action_detail", F.when(needs_detail, F.col("action_detail")))
    )
    events = stays.build_stay_events(lines, inputs.placed_visits(lines, {}))
    lookup_tables = inputs.care_units, inputs.boxes, inputs.export("user_roles")
    return list_gaps.find_unresolved_lookups(events, *lookup_tables, inputs.codes)
