"""Stay and patient case-mix queries over the journal."""

from pyspark.sql import DataFrame, SparkSession

from edpulse.operators import clinical, indicators, parsing
from edpulse.operators.delays import classify_exit, with_delays
from edpulse.queries.inputs import QueryInputs, Source
from edpulse.settings import MILESTONES, RECORDED_COLUMNS, ReportScope


def stay_table(spark: SparkSession, source: Source) -> DataFrame:
    """Build one row per site and stay, with six milestones, three flags and the exit mode."""
    return classify_exit(QueryInputs(spark, source).stays(RECORDED_COLUMNS)).drop("ipp")


def daily_waits_from_journal(
    spark: SparkSession, source: Source, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Compute waiting-time statistics per site and day directly from the raw journal lines."""
    stays = QueryInputs(spark, source).stays([*MILESTONES, "mode_sortie_raw"])
    return indicators.delay_statistics(with_delays(stays), scope)


def age_distribution(
    spark: SparkSession, source: Source, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Count stays by patient age per site and day. Age units are ignored, so ``18 mois`` counts as 18."""
    return indicators.count_stays_by_attribute(
        QueryInputs(spark, source).stays(["dt_daterdv", "age"]), "age", scope
    )


def triage_distribution(
    spark: SparkSession, source: Source, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Count stays by initial triage level per site and day."""
    return indicators.count_stays_by_attribute(
        QueryInputs(spark, source).stays(["dt_daterdv", "niv_tri"]), "niv_tri", scope
    )


def delays_by_triage_level(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the wait for a physician across triage levels, per site and month."""
    return clinical.delays_by_triage_level(
        QueryInputs(spark, source).stays(["dt_daterdv", "dt_hpmed", "niv_tri"])
    )


def case_mix_admissions(spark: SparkSession, source: Source) -> DataFrame:
    """Compare observed and expected admissions per site and month, adjusting for age and triage level."""
    stays = QueryInputs(spark, source).stays(
        ["dt_daterdv", "dt_dhsortiesau", "mode_sortie_raw", "age", "niv_tri"]
    )
    return clinical.case_mix_admissions(classify_exit(stays))


def return_visits_72h(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether and when the patient returned to any site within 72 hours of each completed stay."""
    return clinical.return_visits(
        QueryInputs(spark, source).stays(["dt_daterdv", "dt_dhsortiesau"])
    )


def top_diagnoses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten most frequent primary diagnoses per site and month."""
    return clinical.top_diagnoses(
        QueryInputs(spark, source).stays(["dt_daterdv", "diagnosis"])
    )


def acts_ordered_together(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of medical acts that are frequently ordered in the same visit."""
    lines = QueryInputs(spark, source).lines("ippdate", "action_code", distinct=False)
    return clinical.find_act_associations(parsing.split_act_codes(lines))
