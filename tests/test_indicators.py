"""Tests for indicators against hand-computed results, including options the built-in queries leave at their defaults."""

import random
import statistics as by_hand

import pytest

from edpulse import ReportScope
from edpulse.operators import (
    clinical,
    crowding,
    indicators,
    locations,
    presence,
    staffing,
    statistics,
)
from edpulse.operators.delays import classify_exit, with_delays
from edpulse.operators.versions import count_versions_by_load_month
from tests.support import assert_rows, parse_ts, export, make_df, version_row

DAY = "2024-01-15"


def create_stays_df(spark, *rows):
    return export(spark, "stay_versions", rows)


def test_classify_exit_prefers_admission_over_discharge_keywords(spark):
    expected = {
        "Transfert hospitalier": True,
        "DOMICILE": False,
        "Parti sans soins": False,
        "Autre": None,
        None: None,
    }
    modes = make_df(spark, "mode_sortie_raw string", [(mode,) for mode in expected])
    assert_rows(classify_exit(modes), "mode_sortie_raw is_hospit", expected.items())


def test_quartiles_use_nearest_rank_and_median_interpolates(spark):
    triage_times = [
        f"{DAY} 10:10",
        f"{DAY} 10:20",
        f"{DAY} 10:30",
        f"{DAY} 10:40",
        None,
    ]
    stays = create_stays_df(
        spark,
        *(
            version_row(str(time), f"{DAY} 10:00", dt_hpioa=time)
            for time in triage_times
        ),
    )
    row = indicators.delay_statistics(with_delays(stays)).first()
    actual = [
        row[f"d_entree_ioa_{name}"]
        for name in ("n", "mean", "std", "median", "q25", "q75")
    ]
    assert actual == [4, 25, pytest.approx(12.909944), 25, 20, 30]
    assert (
        row.pct_ioa_lt15,
        row.d_entree_med_n,
        row.d_entree_med_median,
        row.pct_med_lt60,
    ) == (0.25, 0, None, None)


def test_histogram_statistics_match_python_reference(spark):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.randint(-5, 9) for _ in range(size)) for size in range(2, 40)
    }
    df = make_df(
        spark,
        "size int, x long",
        [(size, x) for size, values in groups.items() for x in [*values, None]],
    )
    aggregates = {
        "median": statistics.MEDIAN,
        "p90": statistics.nearest_rank_percentile(90),
        "std": statistics.SAMPLE_STD,
    }
    for size, median, p90, std in statistics.describe_column(
        df, ["size"], "x", aggregates
    ).collect():
        values = groups.pop(size)
        assert (median, p90) == (
            by_hand.median(values),
            values[(9 * (size - 1) + 5) // 10],
        )
        assert std == pytest.approx(by_hand.stdev(values))
    assert not groups


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        (ReportScope(), ["a", "b", "c"]),
        (ReportScope(sites=[]), []),
        (ReportScope(sites=["B"]), ["b"]),
        (ReportScope(start=parse_ts("2024-01-02")), ["b", "c"]),
        (ReportScope(end=parse_ts("2024-01-02")), ["a"]),
    ],
)
def test_report_scope_filters_by_site_and_time_range(spark, scope, expected):
    rows = [
        ("a", "2024-01-01", "A"),
        ("b", "2024-01-02", "B"),
        ("c", "2024-01-03", None),
    ]
    stays = create_stays_df(
        spark, *(version_row(ist, entered, site_uf=site) for ist, entered, site in rows)
    )
    assert_rows(scope.restrict(stays), "ist", expected)


@pytest.mark.parametrize("period", ["year", (), ("day", "minute")])
def test_report_scope_rejects_invalid_periods(period):
    with pytest.raises(ValueError, match="period"):
        ReportScope(period)


def test_site_report_is_sorted_by_position(spark):
    keys = [
        (site, parse_ts(f"{DAY} {hour:02d}:00"))
        for site in (None, "A", "B")
        for hour in range(24)
    ]
    stays = create_stays_df(
        spark, *(version_row("s", hour, site_uf=site) for site, hour in reversed(keys))
    )
    report = indicators.build_site_report(stays, ReportScope("hour")).collect()
    assert [row[:3] for row in report] == [
        (position, *key) for position, key in enumerate(keys, 1)
    ]


def test_waiting_counts_and_admission_rate_can_include_all_stays(spark):
    stays = create_stays_df(
        spark,
        version_row("open", DAY, mode_sortie_raw="Hospitalisation"),
        version_row(
            "left", DAY, mode_sortie_raw="Domicile", dt_hpioa=DAY, dt_dhsortiesau=DAY
        ),
    )
    count_cols = "n_open n_waiting_ioa n_waiting_med"
    assert_rows(indicators.count_waiting_stays(stays), count_cols, [(1, 1, 1)])
    assert_rows(
        indicators.count_waiting_stays(stays, only_open=False), count_cols, [(2, 1, 2)]
    )
    assert_rows(indicators.admission_rate(classify_exit(stays)), "taux_hospit", [0.0])
    assert_rows(
        indicators.admission_rate(classify_exit(stays), only_exited=False),
        "taux_hospit",
        [0.5],
    )


def test_hourly_presence_aligns_to_entry_minute_and_handles_dst(spark):
    cases = {
        "unaligned": (f"{DAY} 10:50", f"{DAY} 12:10", {10: 1, 11: 1}),
        "aligned": (f"{DAY} 10:00", f"{DAY} 12:00", {10: 1, 11: 1, 12: 1}),
        "backwards": (f"{DAY} 10:00", f"{DAY} 09:00", {10: 1}),
        "autumn": ("2024-10-27 01:30", "2024-10-27 03:30", {1: 1, 2: 2, 3: 1}),
        "spring": ("2024-03-31 01:30", "2024-03-31 03:30", {1: 1, 3: 1}),
    }
    rows = [
        version_row("s", start, site_uf=name, dt_dhsortiesau=end)
        for name, (start, end, _) in cases.items()
    ]
    expected = [
        (name, *count)
        for name, (_, _, counts) in cases.items()
        for count in counts.items()
    ]
    assert_rows(
        presence.hourly_presence(create_stays_df(spark, *rows), None),
        "site_uf hour_int n_patients",
        expected,
    )


def test_open_stays_are_capped_at_cutoff_or_max_hours_and_excluded_without_cutoff(
    spark,
):
    stays = create_stays_df(spark, version_row("open", f"{DAY} 10:00"))
    assert presence.hourly_presence(stays, parse_ts(f"{DAY} 12:00")).count() == 3
    assert presence.hourly_presence(stays, parse_ts("2025-01-01")).count() == 73
    assert (
        presence.hourly_presence(stays, parse_ts("2025-01-01"), max_hours=1500).count()
        == 1501
    )
    assert presence.hourly_presence(stays, None).isEmpty()


def test_hourly_presence_handles_half_hour_utc_offset(spark):
    stays = create_stays_df(
        spark, version_row("s", f"{DAY} 10:20", dt_dhsortiesau=f"{DAY} 11:30")
    )
    assert_rows(
        presence.hourly_presence(stays, None, zone="Asia/Kolkata"), "hour_int", [10, 11]
    )


def test_peak_presence_treats_back_to_back_stays_as_non_overlapping(spark):
    first = version_row("a", "2024-01-14 23:00", dt_dhsortiesau=f"{DAY} 02:00")
    second = version_row("b", f"{DAY} 02:00", dt_dhsortiesau="2024-01-16")
    peaks = presence.daily_peak_presence(
        create_stays_df(spark, first, second), parse_ts("2025-01-01")
    )
    assert_rows(
        peaks,
        "peak_patients peak_at",
        [(1, parse_ts("2024-01-14 23:00")), (1, parse_ts(DAY))],
    )


@pytest.fixture
def boxes(spark):
    rows = [
        ("B1", "BOX_CS", "08:30", "10:00"),
        ("D1", "SAUV", "20:00", "08:00"),
        ("HALL", "WAIT", "07:00", "07:59"),
    ]
    return export(spark, "box_map", [("A", *row) for row in rows])


def test_capacity_includes_closing_hour_and_uses_null_hour_for_overnight_ranges(boxes):
    assert_rows(crowding.hourly_capacity(boxes), "hour_int", [8, 9, 10, None])
    assert_rows(crowding.hourly_capacity(boxes, ["WAIT"]), "hour_int", [7])


def test_crowding_is_zero_when_capacity_is_zero(spark, boxes):
    stays = create_stays_df(spark, *(version_row(ist, f"{DAY} 10:00") for ist in "ab"))
    hourly = crowding.crowding(
        presence.hourly_presence(stays, parse_ts(f"{DAY} 11:00")),
        crowding.hourly_capacity(boxes),
    )
    assert_rows(hourly, "hour_int capacity edor", [(10, 1, 2.0), (11, 0, 0.0)])


def test_move_to_waiting_room_does_not_end_box_occupancy(spark, boxes):
    path = [("10:00", "B1"), ("10:30", "HALL"), ("12:15", "D1")]
    rows = [
        ("A", "s", norec, parse_ts(f"{DAY} {time}"), location)
        for norec, (time, location) in enumerate(path)
    ]
    moves = make_df(
        spark,
        "site_uf string, ist string, norec long, dt timestamp_ntz, action_detail string",
        rows,
    )
    intervals = locations.box_intervals(
        moves, create_stays_df(spark, version_row("s", DAY)), boxes
    )
    assert_rows(
        intervals,
        "box dt_start dt_end",
        [("B1", parse_ts(f"{DAY} 10:00"), parse_ts(f"{DAY} 12:15"))],
    )
    assert_rows(
        locations.box_occupancy(intervals, ReportScope(end=parse_ts(f"{DAY} 10:01"))),
        "hour_int",
        [10, 11, 12],
    )
    assert locations.box_occupancy(
        intervals, ReportScope(start=parse_ts(f"{DAY} 10:01"))
    ).isEmpty()


def test_staff_ratios_are_null_only_on_division_by_zero(spark):
    key_schema = "site_uf string, date date, hour_int int"
    patients = make_df(
        spark, f"{key_schema}, n_patients long", [("A", parse_ts(DAY).date(), 10, 6)]
    )
    staff = make_df(
        spark,
        f"{key_schema}, n_med long, n_inf long",
        [("A", parse_ts(DAY).date(), 10, 0, 3)],
    )
    assert staffing.patient_staff_ratios(patients, staff).first()[-4:] == (
        None,
        2.0,
        0.0,
        5.0,
    )


def test_hourly_staff_filters_by_action_code_and_log_time(spark):
    rows = [
        ("ANN", "HPECMED", "10:00"),
        ("BOB", "TEMP", "10:10"),
        ("BOB", "HPECMED", "10:40"),
    ]
    schema = "site_uf string, user_id string, action_code string, dt timestamp_ntz"
    events = make_df(
        spark,
        schema,
        [("A", user, code, parse_ts(f"{DAY} {time}")) for user, code, time in rows],
    )
    roles = export(spark, "user_roles", [("ANN", "MED"), ("BOB", "MED")])
    staff = staffing.hourly_staff(
        events,
        roles,
        ReportScope(end=parse_ts(f"{DAY} 10:30")),
        action_codes=["HPECMED"],
    )
    assert_rows(staff, "n_med n_inf", [(1, 0)])


def test_shift_ends_after_inactivity_gap_over_four_hours(spark):
    rows = [
        ("ANN", parse_ts(f"{DAY} {time}"), "1-1")
        for time in ("00:00", "04:00", "08:01")
    ]
    shifts = staffing.sessionize_shifts(
        make_df(spark, "user_id string, dt timestamp_ntz, ippdate string", rows)
    )
    assert_rows(
        shifts,
        "shift_end n_lines n_visits",
        [(parse_ts(f"{DAY} 04:00"), 2, 1), (parse_ts(f"{DAY} 08:01"), 1, 1)],
    )


def test_return_visits_does_not_self_match_when_exit_precedes_entry(spark):
    stays = create_stays_df(
        spark,
        version_row("mistyped", f"{DAY} 10:00", dt_dhsortiesau=f"{DAY} 09:00"),
        version_row("second", f"{DAY} 12:00", dt_dhsortiesau=f"{DAY} 13:00"),
        version_row("third", "2024-01-18 13:00", dt_dhsortiesau="2024-01-18 14:00"),
        version_row("too late", "2024-01-21 14:00:01"),
    ).selectExpr("*", "'1' AS ipp")
    expected = [
        ("mistyped", "second", 180),
        ("second", "third", 4320),
        ("third", None, None),
    ]
    assert_rows(
        clinical.return_visits(stays), "ist return_ist minutes_to_return", expected
    )


def test_version_counts_by_load_month_include_duplicates(spark):
    open_row = version_row("s", DAY, "2024-01-16")
    closed_row = version_row("s", DAY, "2024-02-01", dt_dhsortiesau=DAY)
    version_counts = count_versions_by_load_month(
        create_stays_df(spark, open_row, open_row, closed_row)
    )
    expected = [("2024-01", "2024-01", 2, 1, 2), ("2024-02", "2024-01", 1, 1, 0)]
    assert_rows(
        version_counts, "load_month entry_month n_rows n_stays n_null_exits", expected
    )
