"""Generate small exports with a high proportion of edge cases.

All data is synthetic, and much of it is deliberately malformed. Values are sampled from small pools to
produce duplicate record numbers, key collisions, and stays that span month boundaries and DST transitions.
"""

import random
from datetime import datetime, timedelta

JOURNAL_DAYS = [
    "2024-09-30 21:00",
    "2024-10-27 00:30",
    "2024-11-03 00:00",
    "2024-11-30 22:00",
    "2024-12-09 22:00",
]
JOURNAL_DAYS += ["2024-12-31 22:00", "2025-01-12 14:00", "2025-01-15 11:00"]
WAREHOUSE_DAYS = [
    "2024-03-10 00:00",
    "2024-03-15 10:00",
    "2024-03-30 23:00",
    "2024-05-31 22:00",
    "2024-06-30 21:00",
]
WAREHOUSE_DAYS += ["2024-08-31 21:00", "2023-10-29 00:00"]

PATIENTS = ["1", "01", "000000001", "2", "3", "44", "1234567890", "7x"]
USERS = ["ann", "ANN", "bob", "cy", "straße", "iface", ""]
SITES = ["SITE_001", "SITE_001", "SITE_002", "SITE_003", None]
LOCATIONS = ["B1", "B1", "B2", "D1", "WAIT", "B1 ", "b1", "NIGHT", "ELSEWHERE", ""]
ACTS = [
    "AJOUT ACTES_A120:fait",
    "SUPP ACTES_130:x",
    "ACTES_130:x",
    "ajout actes_b121:",
    "BIO_B121",
]
EXIT_MODES = [
    "Domicile",
    "HOSPITALISÉ",
    "Transfert hospitalier",
    "Sortie SANS avis",
    "Fugue",
    "",
]
INVALID_TIMESTAMPS = [
    "N/A",
    "",
    "31/02/2024 10:00",
    "1/10/2024 24:00",
    " 20241001100000",
    "20241001100060",
    "1/10/24 8:00",
]
INVALID_TIMESTAMPS += [
    "00000000000000",
    "001/10/2024 08:00",
    "2024100110000",
    "٢٠٢٤١٠٠١١٠٠٠٠٠",
    "1/10/2024 8:00\n",
]

MALFORMED_LINES = [
    None,
    "",
    " \t\xa0",
    "#ERREUR",
    "2024100110",
    "202410011000",
    "202413011000ann@pc ENR_RESULTAT 1-1 GRAV:1",
    " 202410011000ann@pc PING",
    "202410011000ann@pc ",
    "202410011000ann@pc@x PING",
    "202410011000ann@047@b@pc LOGIN 3 sessions:ok",
    "202410011000bob@pc C:@092@Mes docs@092@INFOS_CACHE",
    "202410011000bob@pc C:@092@tmp@092@INFOS_CACHE",
    "202410011000bob@pc GRAV:INFOS_CACHEx 1-1 and eleven more",
    "202410011000cy@pc ENR_CONSIGNE 2-1 a@047@b/nl/c:d @059@ 🔔:::LU",
    "202410011000cy@pc MediQual 2-1 fiche:5::SIGNE",
    "202410011000cy@pc ENR_RESULTAT DATERDV:20241001080000",
    "202410011001cy@pc ENR_RESULTAT DATERDV:20241001090000",
    "202410011000cy@pc ENR_RESULTAT 3-1",
    "202410011000cy@pc ENR_RESULTAT 3-1-2 BIO_X_A123",
    "202410011000cy@pc ENR_RESULTAT 3-1 DIAGP_A123",
    "202410011000cy@pc ENR_RESULTAT 3-1 ::VALIDE",
]

CARE_UNITS = [
    ("01", "SITE_001", "SAU"),
    ("01", "SITE_001", "SAU"),
    (" 02\xa0", "\tSITE_001", "UHCD"),
    ("03", "SITE_002", "SAU"),
    ("03", "SITE_003", "PSY"),
    ("04", None, "SAU"),
    ("04", "SITE_002", None),
    ("05", "SITE_003", "sau"),
    ("05", "SITE_003", "UGA"),
    (" ", "SITE_002", "PSY"),
    (None, "SITE_001", "SAU"),
]
BOX_MAP = [
    ("SITE_001", "B1", "BOX_CS", "00:00", "23:59"),
    ("SITE_001", " B1 ", "WAIT", "00:00", "23:59"),
    ("SITE_001", "B2", "BOX_CS", "8", "18:00"),
    ("SITE_001", "B2", "BOX_CS", "\xa012:30", "25:00"),
    ("SITE_001", "NIGHT", "BOX_CS", "20:00", "08:00"),
    ("SITE_001", "WAIT", "WAIT", "00:00", "23:59"),
    ("SITE_001", None, "SAUV", "10:00", "11:00"),
    ("SITE_002", "B1", "BOX_CS", "01:00", "22:00"),
    ("SITE_002", "D1", "SAUV", "8h", None),
    ("SITE_002", "WAIT", None, "", ""),
    ("SITE_003", "B1", "box_cs", "00:00", "23:59"),
    (None, "B1", "BOX_CS", "00:00", "23:59"),
]
USER_ROLES = [
    ("ANN", "MED"),
    ("ANN", "MED"),
    ("BOB", "MED"),
    ("BOB", "INF"),
    ("cy", "INF"),
    ("STRASSE", "ADM"),
]
USER_ROLES += [("IFACE", None), (None, "INF"), ("", "INF")]


def generate_edge_case_exports(seed=0):
    """Return the rows of all six exports, keyed by export name."""
    rng = random.Random(seed)
    journal = [(_random_record_number(rng), line) for line in MALFORMED_LINES]
    registry = [(None,) * 7]
    for _ in range(160):
        visit_key = (
            f"{rng.choice(PATIENTS)}-{rng.choice([*range(40), '', 'x', 10**19])}"
        )
        entry_time = _random_time_after(
            rng, datetime.fromisoformat(rng.choice(JOURNAL_DAYS))
        )
        journal += _generate_visit_lines(rng, visit_key, entry_time)
        registry += [
            _generate_registry_row(rng, visit_key, entry_time)
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]
    tables = {
        "journal": journal,
        "stay_registry": registry,
        "stay_versions": _generate_stay_versions(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return tables | {
        "care_units": CARE_UNITS,
        "box_map": BOX_MAP,
        "user_roles": USER_ROLES,
    }


def _random_record_number(rng):
    return rng.choice([0, 1_000_000, 2**31, 2**41]) + rng.randint(-150, 150)


def _random_time_after(rng, base_time):
    return base_time + timedelta(
        minutes=15 * rng.randint(0, 16), seconds=rng.choice([0, 0, 1, 59])
    )


def _random_time_around(rng, base_time):
    """Return a random time, usually within hours after ``base_time`` but occasionally earlier or weeks later."""
    return _random_time_after(rng, base_time) + timedelta(
        hours=rng.choice([0] * 14 + [-3, 71, 24 * 45])
    )


def _random_timestamp_text(rng, ts):
    unpadded = f"{ts.day}/{ts.month}/{ts.year} {ts.hour}:{ts.minute}"
    return rng.choice(
        [f"{ts:%Y%m%d%H%M%S}", f"{ts:%d/%m/%Y %H:%M}"] * 3
        + [unpadded, rng.choice(INVALID_TIMESTAMPS)]
    )


def _generate_visit_lines(rng, visit_key, entry_time):
    def sample_events(code, payloads, max_count):
        return [
            f"{code}:{payload}"
            for payload in rng.choices(payloads, k=rng.randint(0, max_count))
        ]

    events = [f"DATERDV:{entry_time:%Y%m%d%H%M%S}"]
    for code in ("HPECIAO", "HPECMED", "HPECINF", "HEURDECIS1", "DHSORTIESAU"):
        events += sample_events(
            code,
            [
                _random_timestamp_text(rng, _random_time_around(rng, entry_time))
                for _ in range(2)
            ],
            2,
        )
    if rng.random() < 0.15:
        events.append(
            f"DATERDV:{_random_timestamp_text(rng, _random_time_around(rng, entry_time))}"
        )
    events += sample_events(
        "UFACTE", ["01", "01", "02", "03", "04", "05", "99", " 01", ""], 3
    )
    events += sample_events("EVT_LOC", LOCATIONS, 6)
    events += sample_events(
        "AGERESU", ["17 ans", "18 mois", "75", "inconnu", "9" * 19, "âge 074 ans 2"], 2
    )
    events += sample_events("GRAV", ["Niveau 3B", " 1", "?"], 2)
    events += sample_events(
        "DIAGP", [f"R{number}" for number in range(12)] + [" r1 ", " "], 2
    ) + sample_events("CCMU", ["2", ""], 1)
    events += sample_events("MODEDESORTIE", EXIT_MODES, 1) + sample_events(
        "REALSORTIE", EXIT_MODES, 1
    )
    events += rng.sample(ACTS, 2)

    def format_line(event):
        code, colon, payload = event.partition(":")
        code = rng.choice([code] * 8 + [code.lower(), f"{code} "])
        header = f"{_random_time_around(rng, entry_time):%Y%m%d%H%M}{rng.choice(USERS)}{rng.choice(['@pc1', '@PC1', '@pc2', ''])}"
        separator = rng.choice([" "] * 8 + ["\t", "  ", "\xa0", "\u2003\n"])
        return separator.join(
            [
                header,
                "ENR_RESULTAT",
                visit_key,
                code + colon + payload + rng.choice(["", "", "::VALIDE"]),
            ]
        )

    record_numbers = [_random_record_number(rng) for _ in range(8)]
    return [(rng.choice(record_numbers), format_line(event)) for event in events]


def _generate_registry_row(rng, visit_key, entry_time):
    entry_time += timedelta(minutes=rng.choice([0] * 16 + [-61, -60, -5, 5, 60]))
    patient_id = visit_key.partition("-")[0]
    other_key = f"{rng.choice([*PATIENTS[:4], '', rng.randint(50, 60)])}-1"
    filing_time = entry_time + timedelta(days=rng.choice([0] * 8 + [-30, 30]))
    row = (
        rng.choice([patient_id.zfill(9), patient_id, f" {patient_id}\xa0"]),
        rng.choice([visit_key] * 5 + [f"\t{visit_key} ", other_key]),
        rng.choice([f"S{rng.randint(0, 9999)}"] * 3 + [f"s{rng.randint(0, 5)} "]),
        rng.choice(["E1", "E2@059@2", 'É  "bis";\r\nANNULÉ\\', "", " /nl/ "]),
        f"{entry_time.day}/{entry_time:%m/%Y}",
        rng.choice([f"{entry_time:%H:%M}"] * 20 + ["8h"]),
        rng.choice(
            [f"{filing_time:%d/%m/%Y %H:%M}"] * 9 + [rng.choice(INVALID_TIMESTAMPS)]
        ),
    )
    return tuple(None if rng.random() < 0.03 else value for value in row)


def _generate_stay_versions(rng):
    versions = {}
    for number in range(220):
        entry_time = _random_time_after(
            rng, datetime.fromisoformat(rng.choice(WAREHOUSE_DAYS))
        )
        ist = rng.choice([f"W{number}"] * 4 + ["SHARED"])
        site = rng.choice(SITES)
        for _ in range(rng.randint(1, 4)):
            if rng.random() < 0.2:
                entry_time, site = _random_time_after(rng, entry_time), rng.choice(
                    SITES
                )
            load_time = entry_time.replace(
                hour=23, minute=0, second=0, microsecond=7
            ) + timedelta(rng.choice([0, 1, 40]))
            milestones = [
                None if rng.random() < 0.25 else _random_time_around(rng, entry_time)
                for _ in range(5)
            ]
            flags = [rng.random() < 0.7 for _ in range(3)]
            exit_mode = rng.choice([*EXIT_MODES, None])
            versions[load_time, ist, site] = (
                ist,
                site,
                entry_time,
                *milestones,
                *flags,
                exit_mode,
                load_time,
                f"run-{load_time:%j}",
            )
    return list(versions.values())
