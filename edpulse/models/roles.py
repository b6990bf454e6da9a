"""Infer the roles of accounts missing from the staff directory from their logged activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.columns import fraction_true
from edpulse.models.results import Scored
from edpulse.operators.ordering import with_global_row_number
from edpulse.operators.parsing import split_act_codes
from edpulse.sources.scratch import checkpoint

# Physician, nurse and clerk.
ROLES = ("MED", "INF", "ADM")
MIN_LINES = 20
TEST_EVERY = 5
SMOOTHING = 1.0


def infer_roles(
    lines: DataFrame, user_roles: DataFrame, min_lines: int = MIN_LINES
) -> Scored:
    """Assign a ``predicted_role`` to every account with at least ``min_lines`` lines.

    Every fifth labeled account, ordered by ``user_id``, is held out as the test set used to compute the
    ``accuracy`` metric.
    """
    feature = F.expr(
        "concat_ws('|', action, action_code, if(hour(dt) BETWEEN 8 AND 19, 'day', 'night')) AS habit"
    )
    features = checkpoint(
        split_act_codes(lines.filter("user_id != ''"))
        .groupBy("user_id", feature)
        .agg(F.count("*").alias("n"))
    )
    active_accounts = (
        features.groupBy("user_id")
        .agg(F.sum("n").alias("n_lines"))
        .filter(F.col("n_lines") >= min_lines)
    )
    accounts = _assign_train_test_split(
        checkpoint(
            active_accounts.join(_single_role_accounts(user_roles), "user_id", "left")
        )
    )
    train_features = features.join(accounts.filter("split = 'train'"), "user_id")
    predictions = checkpoint(
        accounts.join(_predict_roles(features, train_features), "user_id")
    )
    is_correct = F.expr("CASE WHEN split = 'test' THEN predicted_role = known_role END")
    return Scored.logged(
        "staff role model",
        predictions,
        accuracy=predictions.agg(fraction_true(is_correct)).first()[0],
    )


def _single_role_accounts(user_roles: DataFrame) -> DataFrame:
    """Return the accounts that have exactly one role in the directory, provided it is in ``ROLES``."""
    unique_role = F.expr(
        "CASE WHEN min(user_role) = max(user_role) THEN min(user_role) END AS known_role"
    )
    return (
        user_roles.groupBy("user_id")
        .agg(unique_role)
        .filter(F.col("known_role").isin(*ROLES))
    )


def _assign_train_test_split(accounts: DataFrame) -> DataFrame:
    labeled = with_global_row_number(
        accounts.filter("known_role IS NOT NULL"), ["user_id"]
    )
    labeled = labeled.selectExpr(
        *accounts.columns, f"if(position % {TEST_EVERY} = 0, 'test', 'train') AS split"
    )
    return labeled.unionByName(
        accounts.filter("known_role IS NULL").withColumn("split", F.lit("unknown"))
    )


def _predict_roles(features: DataFrame, train_features: DataFrame) -> DataFrame:
    """Fit and apply multinomial naive Bayes. The model is a DataFrame (one row per feature), so it scales out."""
    feature_counts = checkpoint(
        train_features.groupBy("habit").agg(
            *(
                F.expr(f"sum(if(known_role = '{role}', n, 0)) AS {role}")
                for role in ROLES
            )
        )
    )
    totals = feature_counts.agg(
        F.count("*").alias("habits"), *(F.sum(role).alias(role) for role in ROLES)
    ).first()
    trained_roles = [role for role in ROLES if totals[role]]
    if not trained_roles:
        return features.select(
            "user_id", F.lit(ROLES[0]).alias("predicted_role")
        ).distinct()

    def log_likelihood(role: str):
        probability = (F.col(role) + SMOOTHING) / (
            totals[role] + SMOOTHING * totals["habits"]
        )
        return F.struct(
            F.sum(F.col("n") * F.log(probability)).alias("score"),
            F.lit(role).alias("role"),
        )

    predicted_role = F.array_max(F.array(*map(log_likelihood, trained_roles)))["role"]
    return (
        features.join(feature_counts, "habit", "left")
        .groupBy("user_id")
        .agg(predicted_role.alias("predicted_role"))
    )
