"""Predict hospital admission and length of stay at triage.

Scoring always reloads the saved model, so the evaluated model is the one that will be deployed.
"""

import logging
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.joins import join_nulls_equal
from edpulse.functions.text import strip
from edpulse.functions.times import hours, time_literal, time_slot
from edpulse.models.results import Scored
from edpulse.operators import statistics
from edpulse.operators.delays import classify_exit, delay_minutes
from edpulse.operators.presence import MAX_STAY_HOURS
from edpulse.operators.stays import STAY_KEY
from edpulse.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Required stay columns: those available at triage, followed by those used to derive the labels.
FACTS = (
    "dt_daterdv",
    "age",
    "niv_tri",
    "complaint",
    "arrival_mode",
    "dt_dhsortiesau",
    "mode_sortie_raw",
)

FEATURES = [
    "x_age",
    "x_age_band",
    "x_level",
    "x_complaint",
    "x_arrival_mode",
    "x_site",
    "x_daypart",
    "x_weekend",
    "x_load",
]

# Feature hashing handles free-text complaints and unseen sites without collecting a vocabulary.
HASHED_FEATURES = 1024
LOAD_HOURS = 3
MAX_STAY_MINUTES = MAX_STAY_HOURS * 60


def add_triage_features(stays: DataFrame) -> DataFrame:
    """Add the non-null ``FEATURES`` columns. Load is based on site arrivals in the prior ``LOAD_HOURS`` full hours."""
    stays = stays.withColumn("hour", time_slot("dt_daterdv", hours(1)))
    lookback_window = (
        Window.partitionBy("site_uf").orderBy("hour").rangeBetween(-LOAD_HOURS, -1)
    )
    site_load = (
        stays.groupBy("site_uf", "hour")
        .count()
        .select(
            "site_uf",
            "hour",
            F.log1p(F.zeroifnull(F.sum("count").over(lookback_window))).alias("x_load"),
        )
    )
    feature_exprs = {
        "x_age": F.expr("least(coalesce(age, 45), 100) / 100"),
        "x_age_band": F.expr("string(int(age >= 18) + int(age >= 75))"),
        "x_level": F.expr("string(niv_tri)"),
        "x_complaint": F.lower(strip("complaint")),
        "x_arrival_mode": F.lower(strip("arrival_mode")),
        "x_site": F.col("site_uf"),
        "x_daypart": F.expr("string(hour(dt_daterdv) div 4)"),
        "x_weekend": F.expr("double(weekday(date(dt_daterdv)) >= 5)"),
    }
    stay_features = join_nulls_equal(stays, site_load, ["site_uf", "hour"]).withColumns(
        feature_exprs
    )
    return stay_features.drop("hour").fillna("?", FEATURES)


def score_admissions(stay_features: DataFrame, model_path: str) -> DataFrame:
    """Add ``p_admit`` from a saved model to the output of ``add_triage_features``."""
    probability = vector_to_array(F.col("probability"))[1]
    return (
        PipelineModel.load(model_path)
        .transform(stay_features)
        .select(*stay_features.columns, probability.alias("p_admit"))
    )


def score_stay_lengths(stay_features: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_minutes`` from a saved model to the output of ``add_triage_features``."""
    predicted_minutes = F.expr(
        f"least(greatest(expm1(prediction), 0), {MAX_STAY_MINUTES}) AS predicted_minutes"
    )
    return (
        PipelineModel.load(model_path)
        .transform(stay_features)
        .select(*stay_features.columns, predicted_minutes)
    )


def predict_admissions(stays: DataFrame, split_at: datetime, model_path: str) -> Scored:
    """Train an admission classifier on stays before ``split_at`` and predict ``p_admit`` for later stays.

    The ``auc`` metric is the area under the ROC curve over the scored stays with a known outcome.
    """
    train_stays, test_stays = _split_by_time(classify_exit(stays), split_at)
    training_data = train_stays.filter("is_hospit IS NOT NULL").withColumn(
        "label", F.expr("double(is_hospit)")
    )
    base_rate = training_data.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        log.warning(
            "the training stays do not show both outcomes; no admission model is fitted"
        )
        scored = test_stays.withColumn(
            "p_admit", F.lit(0.5 if base_rate is None else base_rate)
        )
    else:
        _fit_and_save(
            LogisticRegression(regParam=0.03, maxIter=30, tol=1e-4),
            training_data,
            model_path,
        )
        scored = score_admissions(test_stays, model_path)
    scored = scored.select(*STAY_KEY, "is_hospit", "p_admit")

    labelled = scored.filter("is_hospit IS NOT NULL").withColumn(
        "label", F.expr("double(is_hospit)")
    )
    auc = (
        None
        if labelled.isEmpty()
        else BinaryClassificationEvaluator(rawPredictionCol="p_admit").evaluate(
            labelled
        )
    )
    return Scored.logged("admission model", scored, auc=auc)


def predict_stay_lengths(
    stays: DataFrame, split_at: datetime, model_path: str
) -> Scored:
    """Train on stays before ``split_at`` and predict length of stay for later ones, excluding implausible durations.

    Lengths are roughly log-normal, so regressing on their logarithm estimates the median, which minimises
    absolute error. The metrics are the model's ``mae`` and the ``baseline_mae`` of always predicting the
    training median.
    """
    stays_with_duration = stays.withColumn(
        "d_entree_sortie", delay_minutes("d_entree_sortie")
    )
    is_plausible = F.col("d_entree_sortie").between(0, MAX_STAY_MINUTES)
    train_stays, test_stays = (
        split.filter(is_plausible)
        for split in _split_by_time(stays_with_duration, split_at)
    )
    median = statistics.describe_column(
        train_stays, [], "d_entree_sortie", {"median": statistics.MEDIAN}
    ).first()[0]
    if median is None:
        log.warning("there are no training stays; no length model is fitted")
        predictions = test_stays.withColumn("predicted_minutes", F.lit(0.0))
    else:
        training_data = train_stays.withColumn("label", F.log1p("d_entree_sortie"))
        _fit_and_save(
            LinearRegression(regParam=0.02, solver="normal"), training_data, model_path
        )
        predictions = score_stay_lengths(test_stays, model_path)
    scored = predictions.select(*STAY_KEY, "d_entree_sortie", "predicted_minutes")

    actual_minutes = F.col("d_entree_sortie")
    metrics = scored.agg(
        F.avg(F.abs(actual_minutes - F.col("predicted_minutes"))).alias("mae"),
        F.avg(F.abs(actual_minutes - F.lit(median).cast("double"))).alias(
            "baseline_mae"
        ),
    )
    return Scored.logged("stay length model", scored, **metrics.first().asDict())


def _split_by_time(stays: DataFrame, split_at: datetime) -> tuple[DataFrame, DataFrame]:
    stay_features = checkpoint(add_triage_features(checkpoint(stays)))
    is_train = F.col("dt_daterdv") < time_literal(split_at)
    return stay_features.filter(is_train), stay_features.filter(~is_train)


def _fit_and_save(
    estimator: Estimator, training_data: DataFrame, model_path: str
) -> None:
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=HASHED_FEATURES
    )
    Pipeline(stages=[hasher, estimator]).fit(training_data).save(model_path)
