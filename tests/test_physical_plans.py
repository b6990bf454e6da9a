"""Tests for physical plan properties that affect performance at scale."""

import pytest
from pyspark.sql import functions as F

from edpulse.functions.joins import broadcast_if_small, join_group_summary
from edpulse.operators import facts, indicators, locations, parsing, stays
from edpulse.operators.delays import with_delays
from edpulse.queries import (
    activity,
    journal,
    linkage,
    occupancy,
    patients,
    quality,
    staff,
)
from edpulse.queries.inputs import QueryInputs
from edpulse.settings import ReportScope
from edpulse.sources.exports import read_export
from tests.support import (
    assert_rows,
    parse_ts,
    entry_line,
    export,
    get_executed_plan,
    make_df,
    recorded,
    registry_row,
    result_line,
    settings,
    write_exports,
)


@pytest.fixture
def as_if_huge(spark):
    """Simulate large inputs by disabling automatic broadcast joins and lowering the AQE skew thresholds."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, conf_overrides):
        yield


def test_filter_on_parsed_fields_does_not_reparse(spark, awkward_folder):
    lines_df = parsing.parse_distinct_lines(
        read_export(spark, awkward_folder, "journal")
    ).filter("action_code = 'GRAV'")
    assert (
        lines_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_replace")
        == 1
    )


def test_deduplication_does_not_shuffle_raw_text_or_filtered_out_rows(
    spark, awkward_folder
):
    raw_df = read_export(spark, awkward_folder, "journal")
    lines_df = parsing.parse_distinct_lines(raw_df, ["action_code"]).filter(
        "action_code = 'GRAV'"
    )
    post_shuffle, _, pre_shuffle = (
        get_executed_plan(lines_df)
        .partition("== Initial Plan ==")[0]
        .partition("Exchange ")
    )
    assert (
        "libelle" not in post_shuffle + pre_shuffle.splitlines()[0]
        and "= GRAV" in pre_shuffle
    )
    expected_df = parsing.parse_timestamped_lines(
        parsing.deduplicate_raw_rows(raw_df), ["action_code"]
    ).filter("action_code = 'GRAV'")
    assert sorted(lines_df.collect()) == sorted(expected_df.collect()) != []


@pytest.mark.parametrize(
    "query",
    [
        patients.stay_table,
        occupancy.box_occupancy_rate,
        staff.hourly_staff,
        staff.hourly_staff_actions,
        linkage.stays_at_every_site,
        quality.dimension_gaps,
    ],
)
def test_raw_journal_is_scanned_once(spark, awkward_folder, query):
    with recorded(spark) as metrics:
        query(spark, awkward_folder).collect()
    n_scanned = sum(
        metrics.metric("Scan parquet", "number of output rows", mentioning="libelle")
    )
    assert n_scanned == read_export(spark, awkward_folder, "journal").count()


def test_hourly_delays_are_shuffled_once_before_explode(spark, awkward_folder):
    versions_df = with_delays(read_export(spark, awkward_folder, "stay_versions"))
    plan = get_executed_plan(
        indicators.delay_statistics(versions_df, ReportScope("hour"))
    ).partition("== Initial Plan ==")[0]
    assert plan.count("Exchange ") == 1 and plan.index("posexplode") < plan.index(
        "Exchange "
    )


def test_same_day_moves_of_skewed_stay_are_sorted_across_tasks(spark, as_if_huge):
    moves_df = spark.range(8000).selectExpr(
        "'A' AS site_uf",
        "if(id % 2 = 0, 'hot', string(id)) AS ist",
        "id AS norec",
        "TIMESTAMP_NTZ '2024-01-15 10:00' AS dt",
        "'B1' AS action_detail",
    )
    exits_df = make_df(
        spark, "site_uf string, ist string, dt_dhsortiesau timestamp_ntz", []
    )
    with recorded(spark) as metrics:
        intervals_df = locations.box_intervals(
            moves_df, exits_df, export(spark, "box_map", [("A", "B1", "BOX_CS")])
        )
        assert_rows(intervals_df, "norec", range(0, 7998, 2))
    assert max(metrics.metric("Exchange", "records read", mentioning="_segment")) < 4000


def test_very_long_interval_is_exploded_across_tasks(spark):
    schema = "site_uf string, box string, dt_start timestamp_ntz, dt_end timestamp_ntz"
    interval_df = make_df(
        spark, schema, [("A", "B1", parse_ts("2024-01-01"), parse_ts("2224-01-01"))]
    )
    with recorded(spark) as metrics:
        n_hours = locations.box_occupancy(interval_df, zone="UTC").count()
    assert n_hours == (parse_ts("2224-01-01") - parse_ts("2024-01-01")).days * 24 + 1
    assert max(metrics.metric("Generate", "number of output rows")) < n_hours / 4


def test_indicators_prune_columns_and_drop_old_versions_before_shuffle(
    spark, awkward_folder
):
    plan = get_executed_plan(activity.entries_by_hour_of_day(spark, awkward_folder))
    assert "dt_hpioa" not in plan
    assert "row_number(), 1, Partial" in plan


def test_lines_are_partially_aggregated_by_visit_before_shuffle(
    spark, awkward_folder, as_if_huge
):
    lines_df = parsing.parse_timestamped_lines(
        read_export(spark, awkward_folder, "journal")
    )
    visits_df = stays.summarize_visits(
        lines_df, QueryInputs(spark, awkward_folder).care_units, facts.stay_record()
    )
    plan = get_executed_plan(visits_df).partition("== Initial Plan ==")[0]
    shuffle_keys = [
        line.partition("hashpartitioning(")[2].partition("#")[0]
        for line in plan.splitlines()
    ]
    assert set(shuffle_keys) <= {"", "ippdate", "uf_code"}
    assert (
        plan.index("hashpartitioning(ippdate")
        < plan.index("partial_min")
        < plan.index("BroadcastHashJoin")
    )


def test_lookup_table_over_size_limit_is_not_broadcast(
    spark, awkward_folder, as_if_huge
):
    versions_df, boxes_df = (
        read_export(spark, awkward_folder, name)
        for name in ("stay_versions", "box_map")
    )
    assert "Broadcast" in get_executed_plan(
        versions_df.join(broadcast_if_small(boxes_df), "site_uf")
    )
    assert "Broadcast" not in get_executed_plan(
        versions_df.join(broadcast_if_small(boxes_df, max_bytes=100), "site_uf")
    )


def test_approx_heavy_keys_reuses_exchange_for_total(spark, awkward_folder):
    assert "ReusedExchange" in get_executed_plan(
        journal.approx_heavy_keys(spark, awkward_folder)
    )


@pytest.mark.parametrize("query", [linkage.attach_stay_ids, linkage.stay_events])
def test_hot_visit_key_triggers_skew_join(spark, tmp_path, as_if_huge, query):
    visit_keys = [f"{patient_id}-1" for patient_id in range(200)]
    entry_time = "2024-01-15 10:00"
    rows = [
        entry_line(norec, entry_time, visit_key)
        for norec, visit_key in enumerate(visit_keys)
    ]
    rows += [
        result_line(norec, entry_time, visit_keys[0], f"FC:{norec}")
        for norec in range(200, 5000)
    ]
    registry_rows = [
        registry_row(entry_time, visit_key, visit_key) for visit_key in visit_keys
    ]
    assert "skew=true" in get_executed_plan(
        query(spark, write_exports(tmp_path, journal=rows, stay_registry=registry_rows))
    )


@pytest.mark.parametrize(
    "query", [staff.hourly_staff_actions, linkage.stays_at_every_site]
)
def test_hot_visit_and_user_keys_are_aggregated_before_joins(
    spark, tmp_path, as_if_huge, query
):
    entry_time = "2024-01-15 10:00"
    rows = [
        entry_line(0, entry_time, "1-1"),
        *(result_line(n, entry_time, "1-1", f"HPECMED:{n}") for n in range(1, 5000)),
    ]
    tables = {
        "journal": rows,
        "stay_registry": [registry_row(entry_time, "1-1", "hot")],
        "user_roles": [("JDOE", "MED")],
    }
    with recorded(spark) as metrics:
        assert len(query(spark, write_exports(tmp_path, **tables)).collect()) == 1
    assert max(metrics.metric("Exchange", "records read")) < len(rows) / 4


def test_join_group_summary_splits_skewed_partition(spark, as_if_huge):
    df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 1) AS key", "id"
    )
    summary_df = df.groupBy("key").agg(F.min("id").alias("first"))
    assert "skew=true" in get_executed_plan(join_group_summary(df, summary_df, ["key"]))
