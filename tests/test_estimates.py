"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from edpulse.functions.times import hours, time_literal
from edpulse.models import arrivals, outcomes, templates
from edpulse.operators.parsing import parse_distinct_lines
from edpulse.queries import activity, journal, predictions
from edpulse.queries.inputs import QueryInputs
from edpulse.queries.statements import load_statement
from edpulse.sources.scratch import checkpoint
from tests.support import (
    assert_rows,
    parse_ts,
    collect_multiset,
    export,
    make_df,
    run_sql,
)

HOURLY_SCHEMA = "site_uf string, periode timestamp_ntz, n_entries long"


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="module")
def stays(spark, sample_folder):
    return checkpoint(QueryInputs(spark, sample_folder).stays(outcomes.FACTS))


def query_exact_rows(folder, statement_name, query="FROM rows"):
    return run_sql(
        folder, f"WITH rows AS ({load_statement(statement_name)}) {query}"
    ).to_pylist()


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    groups = {}
    for stay in query_exact_rows(folder, "stay_delays"):
        for delay in ("d_entree_ioa", "d_entree_med", "d_entree_sortie"):
            if stay[delay] is not None:
                groups.setdefault(("site", stay["site_uf"], delay), []).append(
                    stay[delay]
                )
                groups.setdefault(("network", None, delay), []).append(stay[delay])
    for row in activity.approx_delay_quantiles(spark, folder).collect():
        values = sorted(groups.pop(row[:3]))
        assert row.n == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = math.floor((quantile - 0.005) * row.n)
            max_rank = math.ceil((quantile + 0.005) * row.n)
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, row.n) - 1]
            )
    assert not groups


def test_admission_model_meets_auc_threshold_without_label_leakage(stays, tmp_path):
    scored = outcomes.predict_admissions(
        stays, predictions.SCORED_FROM, str(tmp_path / "model")
    )
    rows = scored.rows.collect()
    pos_scores, neg_scores = (
        np.array([row.p_admit for row in rows if row.is_hospit is label])
        for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc >= 0.68
    assert scored.metrics["auc"] == pytest.approx(auc, abs=0.005)

    masked_df = stays.withColumn(
        "mode_sortie_raw",
        F.expr("if(dt_daterdv < '2024-12-01', mode_sortie_raw, NULL)"),
    )
    masked_rows = outcomes.predict_admissions(
        masked_df, predictions.SCORED_FROM, str(tmp_path / "blind")
    ).rows.collect()
    assert {row[:2]: row.p_admit for row in masked_rows} == pytest.approx(
        {row[:2]: row.p_admit for row in rows}
    )


def test_stay_length_model_beats_training_median_baseline(stays, tmp_path):
    scored = outcomes.predict_stay_lengths(
        stays, predictions.SCORED_FROM, str(tmp_path / "model")
    )
    errors = [
        abs(row.d_entree_sortie - row.predicted_minutes)
        for row in scored.rows.collect()
    ]
    assert np.mean(errors) == pytest.approx(scored.metrics["mae"])
    assert scored.metrics["mae"] <= 0.95 * scored.metrics["baseline_mae"]


def test_stay_length_model_has_no_label_leakage(stays, tmp_path):
    is_scored = F.col("dt_daterdv") >= time_literal(predictions.SCORED_FROM)
    exit_time = F.when(is_scored, F.col("dt_daterdv") + hours(70)).otherwise(
        F.col("dt_dhsortiesau")
    )
    predicted = []
    for name, df in (
        ("true", stays),
        ("altered", stays.withColumn("dt_dhsortiesau", exit_time)),
    ):
        scored = outcomes.predict_stay_lengths(
            df, predictions.SCORED_FROM, str(tmp_path / name)
        ).rows
        predicted.append(
            {(row.site_uf, row.ist): row.predicted_minutes for row in scored.collect()}
        )
    assert predicted[0] and predicted[0] == pytest.approx(
        {stay: predicted[1][stay] for stay in predicted[0]}
    )


def test_forecast_has_no_lookahead_bias(spark):
    past = [("A", parse_ts("2024-07-31 23:00"), 5)]
    future = [("A", parse_ts("2024-08-01"), 99), ("NEW", parse_ts("2024-08-02"), 9)]

    def run_forecast(rows):
        return collect_multiset(
            arrivals.forecast_arrivals(
                make_df(spark, HOURLY_SCHEMA, rows), parse_ts("2024-08-01")
            ),
            "periode",
            "forecast",
        )

    assert run_forecast(past + future) == run_forecast(past)


def test_equal_profiles_share_a_cluster(spark):
    entries = make_df(
        spark,
        HOURLY_SCHEMA,
        [
            ("A", parse_ts("2024-01-01 10:00"), 1),
            ("B", parse_ts("2024-02-01 10:00"), 7),
        ],
    )
    clusters = arrivals.cluster_profiles(entries)
    assert_rows(clusters.rows, "cluster distance", [(0, 0.0)] * 2)
    assert clusters.centres == {0: [float(hour == 10) for hour in range(24)]}


def test_templates_keep_frequent_tokens_and_mask_variable_tokens(spark):
    # Synthetic log lines.
    names = ["alpha", "bravo 2", "3 charlie delta", "echo, 4 foxtrot"]
    bodies = [f"LOGIN {count} sessions:ok" for count in (1, 22, 333)] + [
        "PING",
        "ENR_RESULTAT 1-1 GRAV:3",
    ]
    bodies += [
        f"MediQual 1-1 form:{number} by {name} done"
        for number, name in enumerate(names)
    ]
    rows = [(norec, f"202401151031a@b {body}") for norec, body in enumerate(bodies)]
    actual = templates.discover_templates(
        parse_distinct_lines(export(spark, "journal", rows))
    )
    expected = [
        ("LOGIN", "<n> sessions:ok", 3, None),
        ("PING", "", 1, None),
        ("MEDIQUAL", "form:<n> by <*> done", 4, "FORM"),
    ]
    assert_rows(actual, "action template n_lines suggested_code", expected)


@pytest.mark.parametrize(
    "query",
    [
        activity.approx_delay_quantiles,
        journal.approx_distinct_patients,
        predictions.admission_model,
        predictions.stay_length_model,
        predictions.arrival_forecast,
        predictions.arrival_profile_clusters,
        predictions.staff_role_model,
        predictions.log_template_discovery,
    ],
)
def test_query_returns_no_rows_for_empty_exports(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
