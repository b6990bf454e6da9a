"""Model queries. Each model is trained on the earlier part of the exports and evaluated on the rest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from edpulse.models import arrivals, outcomes, roles, templates
from edpulse.operators import indicators
from edpulse.queries.example import FORECAST_FROM, SCORED_FROM
from edpulse.queries.inputs import QueryInputs, Source
from edpulse.settings import ReportScope
from edpulse.sources.lake import Lake
from edpulse.sources.scratch import scratch_folder


def _hourly_entries(spark: SparkSession, source: Source) -> DataFrame:
    return indicators.entries(
        QueryInputs(spark, source).warehouse_stays(), ReportScope("hour")
    )


def _model_path(spark: SparkSession) -> str:
    return f"{scratch_folder(spark, 'model')}/model"


def admission_model(
    spark: SparkSession, source: Source, start: datetime = SCORED_FROM
) -> DataFrame:
    """Predict admission probability for stays from ``start`` onward, using features available at triage."""
    stays = QueryInputs(spark, source).stays(outcomes.FACTS)
    return outcomes.predict_admissions(stays, start, _model_path(spark)).rows


def stay_length_model(
    spark: SparkSession, source: Source, start: datetime = SCORED_FROM
) -> DataFrame:
    """Predict length of stay for stays from ``start`` onward, using features available at triage."""
    stays = QueryInputs(spark, source).stays(outcomes.FACTS)
    return outcomes.predict_stay_lengths(stays, start, _model_path(spark)).rows


def arrival_forecast(
    spark: SparkSession, source: Source, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Return a four-week forecast of hourly arrivals per site, along with the actual counts."""
    forecast = arrivals.publish_forecast(
        Lake.scratch(spark).arrival_forecast, _hourly_entries(spark, source), start
    )
    return forecast.rows.select("site_uf", "periode", "n_entries", "forecast")


def arrival_profile_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group site-weeks into three clusters by their hourly arrival profile."""
    return arrivals.cluster_profiles(_hourly_entries(spark, source)).rows


def staff_role_model(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each active account's role from its journal lines and return it with the staff directory role."""
    inputs = QueryInputs(spark, source)
    return roles.infer_roles(
        inputs.lines("user_id", "action", "action_code"), inputs.export("user_roles")
    ).rows


def log_template_discovery(spark: SparkSession, source: Source) -> DataFrame:
    """Find recurring log templates in lines with no action code, as candidates for new parsing rules."""
    lines = QueryInputs(spark, source).lines(
        "action", "ippdate", "action_code", "action_detail"
    )
    return templates.discover_templates(lines)
