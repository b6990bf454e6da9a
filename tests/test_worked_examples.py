"""Query tests on small exports with hand-computed results, covering ties, nulls and boundary values.

All patients, staff and log lines are synthetic test data.
"""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from edpulse.queries import (
    activity,
    journal,
    linkage,
    occupancy,
    patients,
    quality,
    staff,
)
from tests.support import (
    parse_ts,
    entry_line,
    registry_row,
    result_line,
    version_row,
    write_exports,
)

DAY = "2024-06-10"
TEN_AM = f"{DAY} 10:00"
UNITS = [("01", "A", "SAU"), ("02", "B", "UHCD"), ("03", None, "SAU")]
BOXES = [
    ("A", "B1", "BOX_CS", "00:00", "23:59"),
    ("A", "W", "WAIT", None, None),
    ("A", "X", None, None, None),
]


class NetworkExportBuilder:
    """Build test exports one stay at a time. Site A has one treatment box, open all day."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.journal = []
        self.registry = []
        self.versions = []
        self.roles = []

    def log(self, visit_id, text, logged_at=TEN_AM, user="jdoe"):
        self.journal.append(
            result_line(len(self.journal) + 1, logged_at, visit_id, text, user)
        )

    def stay(self, ist, *lines, entered=TEN_AM, unit="01"):
        """Add a registry-matched visit and return its ID. Each line is a string or (text, logged_at[, user])."""
        visit_id = f"{len(self.registry) + 1}-1"
        self.registry.append(registry_row(entered, visit_id, ist))
        self.journal.append(entry_line(len(self.journal) + 1, entered, visit_id))
        for line in [f"UFACTE:{unit}"] * bool(unit) + list(lines):
            self.log(visit_id, *((line, entered) if isinstance(line, str) else line))
        return visit_id

    def stored(self, entered=TEN_AM, count=1, **columns):
        """Add stays to the warehouse stay_versions table. Integer milestones are offsets in minutes from entry."""
        for name, value in columns.items():
            if name.startswith("dt_") and isinstance(value, int):
                columns[name] = parse_ts(entered) + timedelta(minutes=value)
        self.versions += [
            version_row(f"s{len(self.versions) + i}", entered, **columns)
            for i in range(count)
        ]

    def expect(self, query, columns, expected, where="true", **arguments):
        tables = {
            "journal": self.journal,
            "stay_registry": self.registry,
            "stay_versions": self.versions,
        }
        export_dir = write_exports(
            self.folder,
            care_units=UNITS,
            box_map=BOXES,
            user_roles=self.roles,
            **tables,
        )
        rows = (
            query(self.spark, export_dir, **arguments)
            .filter(where)
            .select(*columns.split())
            .collect()
        )
        assert Counter(tuple(map(plain, row)) for row in rows) == Counter(expected)


def plain(value):
    if isinstance(value, date):
        return f"{value:%Y-%m-%d %H:%M}" if isinstance(value, datetime) else str(value)
    return round(value, 4) if isinstance(value, float) else value


@pytest.fixture
def network(spark, tmp_path):
    return NetworkExportBuilder(spark, tmp_path)


def test_last_location(network):
    network.stay("tie", "EVT_LOC:W", "EVT_LOC:B1", ("EVT_LOC:X", f"{DAY} 09:59"))
    network.stay("unknown", "EVT_LOC:B1", "EVT_LOC:b1")
    network.stay("nowhere", "EVT_LOC:B1", unit=None)
    network.stay("unmoved")
    visit_id = network.stay("same record")
    network.journal += [
        result_line(99, TEN_AM, visit_id, f"EVT_LOC:{box}") for box in ("W", "B1")
    ]
    expected = [
        ("tie", "B1", "BOX_CS"),
        ("unknown", "b1", None),
        ("nowhere", "B1", None),
        ("same record", "W", "WAIT"),
    ]
    network.expect(occupancy.last_location, "ist box_last category_last", expected)


def test_age_distribution(network):
    network.stay("infant", "AGERESU:18 mois", "AGERESU:45 ans")
    network.stay("adult", "AGERESU:environ 018 ans")
    network.stay("no digits first", "AGERESU:inconnu", "AGERESU:30 ans")
    network.stay("too long", "AGERESU:" + "1" * 19)
    network.stay("longest", "AGERESU:" + "9" * 18)
    network.stay("unasked", unit=None)
    expected = [("A", 18, 2), ("A", None, 2), ("A", 10**18 - 1, 1), (None, None, 1)]
    network.expect(patients.age_distribution, "site_uf age n", expected)


def test_triage_distribution(network):
    network.stay("retriaged", "GRAV:Niveau 3B", "GRAV:Niveau 1", entered=f"{DAY} 23:59")
    network.stay("blank", "GRAV:", "GRAV:Niveau 2")
    network.stay("next day", "GRAV:3", entered="2024-06-11 00:00")
    expected = [
        (f"{DAY} 00:00", 3, 1),
        (f"{DAY} 00:00", None, 1),
        ("2024-06-11 00:00", 3, 1),
    ]
    network.expect(patients.triage_distribution, "periode niv_tri n", expected)


def test_null_rate_top(network):
    network.roles = [(None, ""), ("A", None), ("A", None), (" ", "MED")]
    expected = [
        (1, "user_role", 2, 0.5),
        (2, "user_id", 1, 0.25),
        (1, "dt_daterdv", 0, 0),
        (10, "ingested_at", 0, 0),
    ]
    predicate = "table_name = 'user_roles' OR table_name = 'stay_versions' AND position NOT BETWEEN 2 AND 9"
    network.expect(
        quality.null_rate_top,
        "position column_name n_nulls null_rate",
        expected,
        predicate,
    )


def test_table_summary_writes_sample_rows(network, spark, tmp_path):
    network.roles = [("A", None), ("A", None), ("B", "MED")]
    options = {"examples_folder": f"{tmp_path}/examples", "n_examples": 2}
    expected = [("user_id", 3, 2), ("user_role", 3, 1)]
    predicate = "table_name = 'user_roles'"
    network.expect(
        quality.table_summary,
        "column_name n_rows n_distinct",
        expected,
        predicate,
        **options,
    )
    sample_rows = [
        tuple(row)
        for row in spark.read.parquet(
            f"{tmp_path}/examples/user_roles.parquet"
        ).collect()
    ]
    assert len(sample_rows) == 2 and set(sample_rows) <= set(network.roles)


def test_hourly_staff_actions(network):
    network.roles = [
        ("BOTH", "MED"),
        ("BOTH", "INF"),
        ("DOC", "MED"),
        ("DOC", "MED"),
        ("CLERK", "ADM"),
        ("NEW", None),
    ]
    network.stay(
        "listed twice",
        *[("EVT_LOC:W", f"{DAY} 10:59", "doc")] * 2,
        ("HPECIAO:?", TEN_AM, "both"),
        ("FC:80", TEN_AM, "doc"),
        ("HPECMED:?", f"{DAY} 11:00", "clerk"),
        ("HPECMED:?", f"{DAY} 12:00", "new"),
    )
    network.registry *= 2
    network.journal *= 2
    network.expect(
        staff.hourly_staff_actions, "hour_int n_med n_inf", [(10, 6, 2), (11, 0, 0)]
    )


def test_live_board(network):
    network.stay("just in", "GRAV:Niveau 2", "EVT_LOC:W")
    network.stay("three days", "HEURDECIS1:7/6/2024 11:00", entered="2024-06-07 10:00")
    network.stay("seen", "HPECMED:10/6/2024 9:50", entered=f"{DAY} 09:30", unit=None)
    network.stay(
        "triaged", "HPECIAO:10/6/2024 9:50", "DHSORTIESAU:?", entered=f"{DAY} 09:45"
    )
    network.stay("too old", entered="2024-06-07 09:59")
    network.stay("announced", entered=f"{DAY} 10:01")
    network.stay("gone", "DHSORTIESAU:10/6/2024 12:00")
    expected = [
        ("just in", 0, "waiting_ioa", 2, "WAIT"),
        ("three days", 4320, "decided", None, None),
        ("seen", 30, "in_care", None, None),
        ("triaged", 15, "waiting_med", None, None),
    ]
    network.expect(
        occupancy.live_board,
        "ist minutes_present stage niv_tri category_last",
        expected,
        as_of=parse_ts(TEN_AM),
    )


def test_box_double_booking(network):
    intervals = [
        (TEN_AM, "10/6/2024 11:00"),
        (f"{DAY} 11:00", "10/6/2024 12:00"),
        (f"{DAY} 11:30", "10/6/2024 11:30"),
    ]
    intervals += [(f"{DAY} 23:00", "11/6/2024 9:00")]
    intervals += [
        ("2024-06-11 01:00", "11/6/2024 2:00"),
        ("2024-06-11 03:00", "11/6/2024 4:00"),
    ]
    for start, end in intervals:
        network.stay(start, ("EVT_LOC:B1", start), f"DHSORTIESAU:{end}")
    expected = [(DAY, 3, 1), ("2024-06-11", 2, 2)]
    network.expect(
        occupancy.box_double_booking, "date n_intervals n_double_booked", expected
    )


def add_location_scenarios(network):
    network.stay(
        "treated",
        "EVT_LOC:W",
        ("EVT_LOC:B1", f"{DAY} 10:30"),
        "DHSORTIESAU:10/6/2024 11:30",
    )
    network.stay("gave up", "EVT_LOC:W", "DHSORTIESAU:10/6/2024 10:10")
    network.stay(
        "open",
        "EVT_LOC:W",
        ("EVT_LOC:W", f"{DAY} 10:05"),
        ("EVT_LOC:X", f"{DAY} 10:25"),
    )
    network.stay("moved after leaving", "EVT_LOC:B1", "DHSORTIESAU:10/6/2024 9:59")


def test_location_transitions(network):
    add_location_scenarios(network)
    expected = [("WAIT", "BOX_CS", 30), ("BOX_CS", "EXIT", 60), ("WAIT", "EXIT", 10)]
    expected += [("WAIT", "WAIT", 5), ("WAIT", "UNKNOWN", 20)]
    network.expect(
        occupancy.location_transitions,
        "from_category to_category mean_minutes",
        expected,
    )


def test_location_time_to_exit(network):
    add_location_scenarios(network)
    expected = [("BOX_CS", 1, 60), ("WAIT", 2, 50)]
    network.expect(
        occupancy.location_time_to_exit, "category n_moves expected_minutes", expected
    )


def test_crowding_episodes(network):
    network.stored("2024-03-30 23:00", 2, dt_dhsortiesau="2024-03-31 03:00")
    network.stored("2024-03-31 00:00", dt_dhsortiesau="2024-03-31 04:00")
    network.stored("2024-03-31 00:00", 5, dt_dhsortiesau=0, site_uf="B")
    expected = [
        ("2024-03-30 23:00", "2024-03-31 01:00", 3, 3, 5),
        ("2024-03-31 03:00", "2024-03-31 03:00", 1, 3, 2),
    ]
    network.expect(
        occupancy.crowding_episodes,
        "first_hour last_hour n_hours peak_edor excess_patient_hours",
        expected,
    )


def test_wait_by_crowding(network):
    for hour, waits in (("08", [-5]), ("09", [59, 60]), ("10", [100, None, None])):
        for wait in waits:
            network.stored(f"{DAY} {hour}:00", dt_hpmed=wait, dt_dhsortiesau=0)
    network.stored(dt_hpmed=1, site_uf="B")
    expected = [("busy", 1, -5, 1), ("crowded", 2, 59.5, 0.5), ("severe", 1, 100, 0)]
    network.expect(
        occupancy.wait_by_crowding, "band n_stays median_wait pct_med_lt60", expected
    )


def test_hourly_queue_stages(network):
    network.stored(
        dt_hpioa=60,
        dt_hpmed=61,
        dt_hdecis=180,
        dt_dhsortiesau=240,
        mode_sortie_raw="Hospitalisé",
    )
    network.stored(f"{DAY} 12:01", dt_hdecis=1, dt_dhsortiesau=60)
    columns = "at_hour n_waiting_ioa n_waiting_med n_in_care n_boarding n_leaving"
    counts = {
        "10": (1, 0, 0, 0, 0),
        "11": (0, 1, 0, 0, 0),
        "12": (0, 0, 1, 0, 0),
        "13": (0, 0, 0, 1, 1),
    }
    network.expect(
        occupancy.hourly_queue_stages,
        columns,
        [(f"{DAY} {hour}:00", *row) for hour, row in counts.items()],
    )


def test_arrival_surges(network):
    for day, count in (("01", 14), ("29", 1), ("30", 1)):
        network.stored(f"2024-06-{day}", count, site_uf=None)
    expected = [
        ("2024-06-06", 0, None, None, None),
        ("2024-06-07", 0, 2, None, None),
        ("2024-06-28", 0, 0, None, None),
        ("2024-06-29", 1, 0.1429, 0.5, False),
        ("2024-06-30", 1, 0.2857, 0.0357, True),
    ]
    columns = "date n_entries mean_7d baseline_28d is_surge"
    network.expect(
        activity.arrival_surges, columns, expected, "day(date) IN (6, 7, 28, 29, 30)"
    )


def test_site_monthly_ranking(network):
    waits = [
        ("04", "A", 0),
        ("05", "B", 60),
        ("06", "A", 59),
        ("06", "B", 1),
        ("06", "C", 60),
        ("06", "C", 1),
    ]
    for month, site, wait in [*waits, ("06", None, 99), ("06", "D", None)]:
        network.stored(f"2024-{month}-10", site_uf=site, dt_hpmed=wait)
    expected = [
        ("A", 1, 0.75, 1, None),
        ("B", 1, 0.75, 1, 0),
        ("C", 0.5, 0.75, 3, None),
    ]
    columns = "site_uf pct_med_lt60 network_pct site_rank previous_pct"
    network.expect(
        activity.site_monthly_ranking, columns, expected, "month = '2024-06'"
    )


def test_site_daily_scorecard(network):
    network.stored(
        dt_hpioa=14,
        dt_hpmed=10,
        dt_dhsortiesau=60,
        is_finish=True,
        mode_sortie_raw="HOSP",
        has_dp=True,
    )
    network.stored(
        dt_hpioa=15, dt_hpmed=-3, dt_dhsortiesau=30, is_finish=True, mode_sortie_raw="?"
    )
    network.stored(site_uf=None)
    columns = "site_uf n_entries median_wait median_stay pct_ioa_lt15 taux_hospit pct_no_dp n_open"
    columns += " patient_hours peak_edor"
    expected = [
        ("A", 2, 3.5, 45, 0.5, 1, 0.5, 0, 3, 2),
        (None, 1, None, None, None, None, None, 1, 3, 0),
    ]
    network.expect(
        activity.site_daily_scorecard, columns, expected, as_of=parse_ts(f"{DAY} 12:00")
    )


def test_case_mix_admissions(network):
    cases = [
        ("01", 18, "Hosp"),
        ("02", 74, "Domicile"),
        ("02", 75, "Hosp"),
        (None, 17, "Domicile"),
        ("01", 30, "?"),
    ]
    for unit, age, exit_mode in cases:
        network.stay(
            f"aged {age}",
            f"AGERESU:{age}",
            f"MODEDESORTIE:{exit_mode}",
            "DHSORTIESAU:10/6/2024 12:00",
            unit=unit,
        )
    network.stay("still here", "AGERESU:30", "MODEDESORTIE:Hosp")
    expected = [("A", 1, 1, 0.5, 2), ("B", 2, 1, 1.5, 0.6667), (None, 1, 0, 0, None)]
    network.expect(
        patients.case_mix_admissions,
        "site_uf n_stays n_admitted expected ratio",
        expected,
    )


def test_top_diagnoses(network):
    network.stay("corrected", "DIAGP:A00", "DIAGP: z99 ")
    network.stay("plain", "DIAGP:Z99")
    network.stay("withdrawn", "DIAGP:A00", "DIAGP:")
    for i in range(14):
        network.stay(f"other {i}", f"DIAGP:B{i:02}")
    expected = [(1, "Z99", 2, 0.125), (2, "B00", 1, 0.0625), (10, "B08", 1, 0.0625)]
    network.expect(
        patients.top_diagnoses,
        "position diagnosis n_stays share",
        expected,
        "position NOT BETWEEN 3 AND 9",
    )


def test_acts_ordered_together(network):
    orders = {
        "1-1": [
            "AJOUT ACTES_A100",
            "AJOUT ACTES_A100",
            "ACTES_B200",
            "SUPP ACTES_C300",
        ],
        "2-1": ["ACTES_B200"],
    }
    orders |= {f"{patient_id}-1": ["AJOUT ACTES_D400"] for patient_id in range(3, 201)}
    for visit_id, acts in orders.items():
        for act in acts:
            network.log(visit_id, f"{act}:x")
    columns = "act_a act_b n_visits n_a n_b lift"
    network.expect(
        patients.acts_ordered_together, columns, [("A100", "B200", 1, 1, 2, 100)]
    )
    network.log("201-1", "AJOUT ACTES_D400:x")
    network.expect(patients.acts_ordered_together, columns, [])


def test_delays_by_triage_level(network):
    for i, seen_at in enumerate(
        ["9:50", "10:20", "10:30", "10:59", "11:00", "13:20", "never"]
    ):
        network.stay(f"s{i}", "GRAV:2", f"HPECMED:10/6/2024 {seen_at}")
    network.stay("untriaged")
    expected = [(2, 7, 6, 44.5, 200, 0.6667), (None, 1, 0, None, None, None)]
    columns = "niv_tri n_stays n_seen median_wait p90_wait pct_med_lt60"
    network.expect(patients.delays_by_triage_level, columns, expected)


def test_late_lines(network):
    lags = [0, 60, 61, 1440, 1441, 89_280, 89_281]
    network.journal = [
        result_line(i, str(parse_ts(TEN_AM) - timedelta(minutes=lag)), "1-1", "FC:1")
        for i, lag in enumerate(lags)
    ]
    network.journal += [result_line(0, "2023-01-01", "1-1", "FC:1")]
    expected = [
        ("2024-06", 5, 3, 1, 0, 1441),
        ("2024-04", 2, 2, 2, 1, 89_281),
        ("2023-01", 1, 0, 0, 0, 0),
    ]
    network.expect(
        journal.late_lines,
        "month n_lines n_over_hour n_over_day n_over_62_days max_minutes",
        expected,
    )


def test_action_code_catalog(network):
    network.log("1-1", "AJOUT ACTES_A100:b")
    network.log("2-1", "SUPP ACTES_130:a", f"{DAY} 11:00", user="")
    network.journal += [*network.journal, (9, "202406101200x@y PING")]
    expected = [
        ("ACTES", 2, 2, 2, f"{DAY} 11:00", "a"),
        (None, 1, 0, 1, f"{DAY} 12:00", None),
    ]
    network.expect(
        journal.action_code_catalog,
        "action_code n_lines n_visits n_users last_dt top_detail",
        expected,
    )


def test_registry_reconciliation(network):
    visit_id = network.stay("first")
    network.registry += [
        registry_row(TEN_AM, f"{visit_id}9", "second"),
        registry_row("2024-07-01", "7-1", "unseen"),
    ]
    network.registry += [
        registry_row("2024-07-02", "8-1", "first"),
        ("9", "9-1", "undated", None, "?", "?", None),
    ]
    network.journal += [entry_line(50, TEN_AM, "5-1")]
    network.log("6-1", "DATERDV:?")
    expected = [
        ("2024-06", 2, 1, 1, 1, 2, 0),
        ("2024-07", 0, 0, 0, 0, 2, 1),
        (None, 1, 0, 0, 0, 1, 1),
    ]
    columns = (
        "month n_visits n_matched n_different n_ambiguous n_registry n_registry_only"
    )
    network.expect(linkage.registry_reconciliation, columns, expected)


def test_lookahead_losses(network):
    network.stay("in time", ("DIAGP:R10", "2024-07-31 23:59"))
    network.stay("coded late", ("DIAGP:R10", "2024-08-01"), ("CCMU:2", "2024-08-01"))
    network.stay("placed late", ("UFACTE:01", "2024-08-01"), unit=None)
    expected = [
        ("coded late", "changed", "has_ccmu,has_dp"),
        ("placed late", "missing", None),
    ]
    network.expect(quality.lookahead_losses, "ist status changed_columns", expected)


def test_stay_revision_history(network):
    network.versions = [
        version_row("s", TEN_AM, "2024-06-11", site_uf=None),
        *[version_row("s", TEN_AM, "2024-06-11")] * 2,
        version_row("s", TEN_AM, "2024-06-12", has_dp=True, mode_sortie_raw=""),
    ]
    expected = [
        (1, None, "2024-06-11 00:00", None, True),
        (2, "A", "2024-06-12 00:00", 1, False),
    ]
    expected += [(3, "A", None, 2, False)]
    network.expect(
        quality.stay_revision_history,
        "version site_uf valid_to n_changed is_stale",
        expected,
    )


def test_milestone_order_checks(network):
    network.stored(dt_hpioa=0, dt_hpmed=0, dt_hdecis=4320, dt_dhsortiesau=4320)
    network.stored(dt_hpioa=5, dt_hpmed=-1, is_finish=True)
    network.stored(dt_hdecis=4322, dt_dhsortiesau=4321)
    network.stored()
    columns = "n_stays n_before_entry n_med_before_ioa n_exit_before_decision n_over_72h n_exit_unreadable n_faulty"
    network.expect(quality.milestone_order_checks, columns, [(4, 1, 1, 1, 1, 1, 2)])


def test_stays_at_every_site(network):
    network.stay("transferred", "UFACTE:02", "UFACTE:99", "UFACTE:03", "DIAGP:R10")
    network.stay("unplaced", unit=None)
    expected = [("transferred", site, True) for site in ("A", "B", None)] + [
        ("unplaced", None, False)
    ]
    network.expect(linkage.stays_at_every_site, "ist site_uf has_dp", expected)


def test_left_without_being_seen(network):
    network.stored(count=3, dt_dhsortiesau=30, dt_hpioa=5)
    network.stored(dt_dhsortiesau=30, dt_hpmed=-500)
    network.stored(is_finish=True)
    network.stored(site_uf=None, dt_dhsortiesau=30, dt_hpmed=99)
    expected = [("A", 4, 3, 0.75), (None, 1, 0, 0)]
    network.expect(
        activity.left_without_being_seen,
        "site_uf n_exited n_unseen pct_unseen",
        expected,
    )


def test_coding_lag(network):
    exit_line = "DHSORTIESAU:30/6/2024 23:00"
    network.stay(
        "before", exit_line, ("DIAGP:", "2024-06-30 22:50"), ("DIAGP:R10", "2024-09-01")
    )
    network.stay("at once", exit_line, ("DIAGP:R10", "2024-06-30 23:00"))
    network.stay("next month", exit_line, ("DIAGP:R10", "2024-07-01 00:01"))
    network.stay("later", exit_line, ("DIAGP:R10", "2024-08-01 23:00"))
    network.stay("never", exit_line)
    network.stay("still here", "DIAGP:R10", "CCMU:2")
    columns = "code n_stays n_coded n_after_exit median_minutes p99_minutes n_next_month n_later max_lookahead"
    expected = [
        ("DIAGP", 5, 4, 2, 30.5, 46_080, 1, 1, 2),
        ("CCMU", 5, 0, 0, None, None, 0, 0, None),
    ]
    network.expect(quality.coding_lag, columns, expected)


def test_dimension_gaps(network):
    network.roles = [("JDOE", None), ("JDOE", "MED"), ("NEW", None), ("temp", "INF")]
    network.stay(
        "one",
        "UFACTE:03",
        "EVT_LOC:X",
        "EVT_LOC:b1",
        "EVT_LOC:B1",
        ("FC:80", TEN_AM, "new"),
    )
    network.stay("two", "EVT_LOC:b1", "EVT_LOC:b1", ("FC:80", TEN_AM, "temp"))
    network.stay("nowhere", "UFACTE:", "EVT_LOC:b1", unit=None)
    network.log("99-1", "UFACTE:77", user="stranger")
    network.registry *= 2
    expected = [
        ("unit", None, "03", True, 1, 1),
        ("unit", None, "", False, 1, 1),
        ("box", "A", "X", True, 1, 1),
        ("box", "A", "b1", False, 3, 2),
        ("account", None, "NEW", True, 1, 1),
        ("account", None, "TEMP", False, 1, 1),
    ]
    network.expect(
        quality.dimension_gaps,
        "kind site_uf value is_listed n_records n_stays",
        expected,
    )
