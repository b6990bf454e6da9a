"""Tests for journal line parsing. All log lines, valid or malformed, are synthetic."""

import re
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from edpulse.operators import cleaning, parsing
from tests.support import assert_rows, parse_ts, collect_multiset, export, make_df

HEADER = "202401151031jdoe@pc1"

# Line body -> (action, visit key, code, payload, state).
EXPECTED_FIELDS_BY_BODY = {
    "ENR_RESULTAT 123-2 DATERDV:20240115103045": (
        "ENR_RESULTAT",
        "123-2",
        "DATERDV",
        "20240115103045",
        "",
    ),
    "ENR_RESULTAT 123-2 HPECMED:15/01/2024 11:05:::OK": (
        "ENR_RESULTAT",
        "123-2",
        "HPECMED",
        "15/01/2024 11:05",
        "OK",
    ),
    "ENR_RESULTAT 123-2 BIO_X_A123": ("ENR_RESULTAT", "123-2", "BIO", "X_A123", ""),
    "ENR_RESULTAT 123-2 BIO_A123:ok": ("ENR_RESULTAT", "123-2", "BIO_A123", "ok", ""),
    "ENR_RESULTAT\t123-2  grav : 3": ("ENR_RESULTAT", "123-2", "GRAV", " 3", ""),
    "ENR_RESULTAT PARAM:printer 2": ("ENR_RESULTAT", None, "PARAM", "printer 2", ""),
    "LOGIN 3 sessions:ok": ("LOGIN", None, None, "3 sessions:ok", ""),
    "MediQual 123-2 a:b": ("MEDIQUAL", "123-2", None, "a:b", ""),
    "C:@092@tmp@092@INFOS_CACHE": ("INFOS_CACHE", None, None, "C:\\tmp\\", ""),
    "ENR_CONSIGNE 123-2 a@047@b/nl/c:d": (
        "ENR_CONSIGNE",
        "123-2",
        None,
        "a/b\\nc:d",
        "",
    ),
    "OUVRE_DOSSIER 123-2": ("OUVRE_DOSSIER", "123-2", None, None, ""),
    "PING": ("PING", None, None, None, ""),
}


def split_once(text, separator):
    if text is None:
        return None, None
    head, found, tail = text.partition(separator)
    return head, tail if found else None


def reference_parse_line(line):
    """Parse a single line in pure Python and return its fields in ``PARSED_FIELDS`` order."""
    line = re.sub(r"\s+", " ", line)
    line = (
        line.replace("/nl/", "\\n")
        .replace("@047@", "/")
        .replace("@059@", ";")
        .replace("@092@", "\\")
    )
    header, body = split_once(line, " ")
    action, text = split_once(body, " ")
    visit_key = None
    if re.match("[0-9]", text or "") and action != "LOGIN":
        visit_key, text = split_once(text, " ")
    if "INFOS_CACHE" in (action or ""):
        action, text = action[-11:], body[:-11]
    detail, state = split_once(text, "::")
    code, payload = None, detail
    if detail and action not in ("LOGIN", "MediQual", "INFOS_CACHE", "ENR_CONSIGNE"):
        if ":" in detail:
            code, payload = split_once(detail, ":")
        elif re.search("_[A-Z]?[0-9]{3}", detail):
            code, payload = split_once(detail, "_")
    timestamp_and_user, workstation = split_once(header, "@")
    try:
        logged_at = datetime(
            *map(
                int,
                re.match("([0-9]{4})" + "([0-9]{2})" * 4, timestamp_and_user).groups(),
            )
        )
    except (AttributeError, ValueError):
        logged_at = None
    patient_id, visit_number = split_once(visit_key, "-")
    keys = (
        timestamp_and_user[12:],
        split_once(workstation, "@")[0],
        action,
        visit_key,
        patient_id,
        split_once(visit_number, "-")[0],
    )
    return logged_at, *keys, detail, code, payload, (state or "").lstrip(":")


def test_parses_common_line_formats(spark):
    journal_df = export(
        spark,
        "journal",
        [
            (norec, f"{HEADER} {body}")
            for norec, body in enumerate(EXPECTED_FIELDS_BY_BODY)
        ],
    )
    parsed_df = parsing.parse_lines(journal_df, normalize_keys=True)
    expected = [
        (norec, *fields)
        for norec, fields in enumerate(EXPECTED_FIELDS_BY_BODY.values())
    ]
    assert_rows(
        parsed_df, "norec action ippdate action_code action_detail etat", expected
    )
    assert set(collect_multiset(parsed_df, "dt", "user_id", "post_id")) == {
        (parse_ts("2024-01-15 10:31"), "JDOE", "PC1")
    }


LINE_PREFIXES = st.sampled_from(
    ["", "202402301031", HEADER, f"{HEADER} ", f"{HEADER} ENR_RESULTAT 1-2 "]
)
LINE_FRAGMENTS = st.sampled_from(
    [
        " ",
        " ",
        "\t",
        "\xa0",
        ":",
        "::",
        "_",
        "-",
        "@",
        "12",
        "_A123",
        "é",
        "🔔",
        "/nl/",
        "@047@",
        "@092@",
    ]
    + ["LOGIN", "MediQual", "INFOS_CACHE", "GRAV", "grav", "GRAV:", "X"]
)
LINES = st.builds(
    lambda prefix, fragments: prefix + "".join(fragments),
    LINE_PREFIXES,
    st.lists(LINE_FRAGMENTS, max_size=9),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(LINES, min_size=200, max_size=200))
def test_parser_and_code_filter_match_reference_implementation(spark, lines):
    journal_df = export(spark, "journal", list(enumerate(lines)))
    expected = [
        (norec, *reference_parse_line(line)) for norec, line in enumerate(lines)
    ]
    assert collect_multiset(parsing.parse_lines(journal_df)) == Counter(expected)
    triage_record_ids = [
        row[0]
        for row in expected
        if row[1] and (row[9] or "").strip().upper() == "GRAV"
    ]
    assert_rows(
        parsing.parse_lines_with_codes(journal_df, ["GRAV"]), "norec", triage_record_ids
    )


def test_long_note_is_not_truncated(spark):
    note = "word " * 10_000
    journal_df = export(
        spark, "journal", [(1, f"{HEADER} ENR_CONSIGNE 1-1 {note}::LU")]
    )
    assert_rows(parsing.parse_lines(journal_df), "action_detail etat", [(note, "LU")])


def test_keep_raw_preserves_raw_text_column(spark):
    journal_df = export(spark, "journal", [(1, None), (2, "a\tb")])
    assert "libelle" not in parsing.parse_lines(journal_df).columns
    assert_rows(
        parsing.parse_lines(journal_df, keep_raw=True),
        "libelle etat",
        [(None, ""), ("a\tb", "")],
    )


def test_strict_mode_raises_on_invalid_timestamp(spark):
    assert (
        parsing.parse_lines(export(spark, "journal", [(1, HEADER)]), strict=True)
        .first()
        .dt
    )
    with pytest.raises(Exception, match="invalid log time in journal record 7"):
        parsing.parse_lines(
            export(spark, "journal", [(7, "202413011000a@b PING")]), strict=True
        ).collect()


def test_parse_distinct_lines_deduplicates_on_raw_row_and_drops_missing_timestamps(
    spark,
):
    rows = [
        (1, f"{HEADER} PING"),
        (1, f"{HEADER} PING"),
        (1, f"{HEADER}  PING"),
        (2, "#ERROR"),
        (3, None),
    ]
    assert_rows(
        parsing.parse_distinct_lines(export(spark, "journal", rows)),
        "norec action",
        [(1, "PING")] * 2,
    )


def test_act_codes_split_into_state_family_and_number(spark):
    codes_df = make_df(
        spark,
        "code string",
        [("SUPP ACTES_A123",), ("BIO_X_110",), ("EVT_LOC",), (None,)],
    )
    expected = [
        ("SUPP", "ACTES", "A123"),
        (None, "BIO", "X_110"),
        (None, "EVT_LOC", None),
        (None, None, None),
    ]
    assert_rows(
        parsing.split_act_codes(codes_df, "code"),
        "etacte code action_code_part",
        expected,
    )
    with pytest.raises(ValueError, match="action_code"):
        parsing.split_act_codes(codes_df)


def test_cleaning_rules_apply_in_order(spark):
    df = make_df(
        spark, "a string, b string, c int", [(" 12 ", " 12 ", 5), (None, None, None)]
    )
    cleaned_df = cleaning.clean_columns(
        df, {"a": ["strip", "zfill9"], "b": ["zfill9", "strip"], "c": ["utf8"]}
    )
    assert_rows(
        cleaned_df, "a b c", [("000000012", "00000 12", "5"), (None, None, None)]
    )


def test_cleaning_rejects_unknown_rules_and_missing_columns(spark):
    df = make_df(spark, "a string", [("x",)])
    with pytest.raises(ValueError, match="unknown rules"):
        cleaning.clean_columns(df, {"a": ["title"]})
    with pytest.raises(ValueError, match="missing columns"):
        cleaning.clean_columns(df, {"b": ["upper"]})
    assert_rows(
        cleaning.clean_columns(df, {"a": ["upper"], "b": ["upper"]}, strict=False),
        "a",
        ["X"],
    )
