"""Tests for matching visits to stays and care units, and aggregating visits into stays."""

import random

import pytest
from pyspark.sql import functions as F

from edpulse import EventCodes, EventColumns, JournalSettings
from edpulse.operators import identity, matching, reconciliation, stays, units
from edpulse.operators.parsing import EVENT_FIELDS, parse_distinct_lines
from edpulse.queries.inputs import QueryInputs
from edpulse.queries.patients import stay_table
from tests.support import (
    assert_rows,
    parse_ts,
    collect_multiset,
    entry_line,
    export,
    make_df,
    registry_row,
)

ENTRY_TIME = "2024-01-15 10:30:45"


def create_journal_lines_df(spark, *rows):
    return parse_distinct_lines(export(spark, "journal", rows))


def test_visits_match_on_patient_and_exact_minute(spark):
    lines = create_journal_lines_df(
        spark, entry_line(1, ENTRY_TIME, "123-2"), entry_line(2, ENTRY_TIME, "456-1")
    )
    registry = [
        registry_row("2024-01-15 10:30", "123-3", "S1"),
        registry_row("2024-01-15 10:31", "456-1", "S2"),
    ]
    matches = matching.match_visits(lines, export(spark, "stay_registry", registry))
    expected = [("123-2", "S1", "123-3", True), ("456-1", None, "456-1", None)]
    columns = "ippdate ist ippdate_corr is_different"

    linked = matching.attach_stay_ids(lines, matches)
    assert_rows(linked.matches, columns, expected)
    assert_rows(linked.lines, columns, expected[:1])
    assert_rows(
        matching.attach_stay_ids(lines, matches, drop_unmatched=False).lines,
        columns,
        expected,
    )


def test_near_misses_prefer_earlier_stay_on_ties_and_use_one_hour_tolerance(spark):
    lines = create_journal_lines_df(
        spark,
        *(entry_line(patient, ENTRY_TIME, f"{patient}-1") for patient in (1, 2, 3)),
    )
    registry = [
        registry_row("2024-01-15 10:35", "1-1", "later"),
        registry_row("2024-01-15 10:25", "1-1", "sooner"),
        registry_row("2024-01-15 11:30", "2-1", "limit"),
        registry_row("2024-01-15 11:31", "3-1", "beyond"),
    ]
    near_misses = reconciliation.find_near_misses(
        lines, export(spark, "stay_registry", registry)
    )
    assert_rows(
        near_misses,
        "ippdate ist minutes_off",
        [("1-1", "sooner", -5), ("2-1", "limit", 60), ("3-1", None, None)],
    )


def test_entry_consistency_check_passes_only_without_conflicts(spark):
    duplicate_entries = [
        entry_line(1, ENTRY_TIME, "1-1"),
        entry_line(2, ENTRY_TIME, "1-1"),
    ]
    assert matching.check_entry_consistency(
        create_journal_lines_df(spark, *duplicate_entries)
    ).passed
    check = matching.check_entry_consistency(
        create_journal_lines_df(
            spark, *duplicate_entries, entry_line(3, "2024-01-15 09:00", "1-1")
        )
    )
    assert not check.passed
    assert_rows(
        check.conflicts, "ippdate n_dt example_daterdv", [("1-1", 2, "20240115103045")]
    )


@pytest.fixture
def passed_units(spark):
    schema = "ippdate_corr string, uf_code string, site_uf string, type_uf string, first_norec long"
    return make_df(
        spark,
        schema,
        [
            ("v", "02", "A", "UHCD", 1),
            ("v", "01", "B", "SAU", 2),
            ("v", "99", None, None, 3),
        ],
    )


def test_unit_selection_strategies(passed_units):
    expected = {
        "first": "02",
        "last": "99",
        "SAU": "01",
        "UHCD": "02",
        "PSY": "02",
        "UGA": "02",
    }
    assert_rows(
        units.select_units_by_strategy(passed_units),
        "strategy uf_code",
        expected.items(),
    )
    with pytest.raises(ValueError, match="strategy"):
        units.select_units_by_strategy(passed_units, ["sau"])


def test_attach_units_without_strategy_returns_one_row_per_unit(spark, passed_units):
    visits = make_df(spark, "ippdate_corr string", [("v",), ("no unit",)])
    assert_rows(
        units.attach_units(visits, passed_units, None),
        "uf_code",
        ["01", "02", "99", None],
    )


def test_preaggregating_visits_matches_enriching_every_line(spark, awkward_folder):
    inputs = QueryInputs(spark, awkward_folder)
    lines = inputs.lines(*EVENT_FIELDS)
    matches = inputs.matches()
    linked = matching.attach_stay_ids(lines, matches).lines
    events = units.attach_units(
        linked, units.visit_units(lines, matches, inputs.care_units)
    )
    assert collect_multiset(stays.build_stays_from_events(events)) == collect_multiset(
        stay_table(spark, awkward_folder)
    )


def test_event_codes_columns_and_time_formats_are_configurable(spark):
    settings = JournalSettings(
        EventCodes(entry="IN", exit="OUT", exit_modes=("HOW",)),
        EventColumns(
            site="hospital", stay="stay", record="id", code="kind", payload="text"
        ),
        ("yyyy-MM-dd'T'HH:mm",),
    )
    rows = [
        (1, "IN", "2024-01-15T10:30"),
        (2, "IN", "2024-01-15T09:00"),
        (3, "OUT", "N/A"),
        (4, "HOW", "Domicile"),
    ]
    events = make_df(spark, "id long, kind string, text string", rows).selectExpr(
        "*", "'A' hospital", "'S' stay"
    )
    assert_rows(
        stays.build_stays_from_events(events, settings),
        "hospital stay dt_daterdv dt_dhsortiesau is_finish has_dp is_hospit",
        [("A", "S", parse_ts("2024-01-15 09:00"), None, True, False, False)],
    )


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    nodes = list(range(400))
    random.Random(0).shuffle(nodes)
    chain = nodes[:300]
    cycle = nodes[300:320]
    star = nodes[320:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((max(star), leaf) for leaf in star),
    ]
    components = identity.connected_components(
        make_df(spark, "a int, b int", [*edges, *edges[:5], (None, 1)])
    )
    expected = [
        (node, min(group))
        for group in (chain, cycle, star)
        for node in group
        if node != min(group)
    ]
    assert_rows(components, "node parent", expected)
    assert components.filter(F.col("node") <= F.col("parent")).isEmpty()


def test_long_ascending_chain_forms_single_component(spark):
    components = identity.connected_components(
        spark.range(5000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_multiset(components, "parent") == {0: 5000}
