from datetime import date

import pytest
from pyspark.sql import functions as F

from edpulse.functions import months, text, times
from edpulse.functions.joins import join_nulls_equal
from tests.support import assert_rows, parse_ts, make_df


def evaluate(spark, data_type, expression, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return dict(df.select("x", expression).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.strip,
            {"\t\xa0a b\u2003\n": "a b", "  ": "", "\u200ba": "\u200ba", None: None},
        ),
        (
            text.decode,
            {
                " a\t\xa0b/nl/é@047@@059@@092@ ": " a b\\né/;\\ ",
                "@047@nl@047@": "/nl/",
                "a b": "a b",
            },
        ),
        (
            text.pad_patient_number,
            {
                "123": "000000123",
                "1234567890": "1234567890",
                "": "000000000",
                None: None,
            },
        ),
        (
            text.visit_number,
            {
                "1-02": 2,
                "1-2-3": 2,
                "1-": None,
                "1": None,
                "1-2x": None,
                "1-" + "9" * 19: None,
            },
        ),
        (
            text.first_number,
            {
                "18 mois": 18,
                "Niveau 3B 4": 3,
                "?": None,
                "9" * 19: None,
                "9" * 18: 10**18 - 1,
            },
        ),
    ],
)
def test_text_functions(spark, function, expected):
    assert evaluate(spark, "string", function("x"), expected) == expected


def test_parse_time_accepts_only_valid_timestamps_without_surrounding_text(spark):
    valid = {
        "1/2/2024 8:5": parse_ts("2024-02-01 08:05"),
        "20240229235959": parse_ts("2024-02-29 23:59:59"),
        "31/03/2024 02:30": parse_ts("2024-03-31 02:30"),
        "10/03/2024 02:30": parse_ts("2024-03-10 02:30"),
    }
    invalid = [
        "29/02/2023 10:00",
        "1/2/2024 24:00",
        "1/2/24 8:05",
        " 1/2/2024 8:05",
        "1/2/2024 8:05\n",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "20240101100060", "202401011000", "00000101100000", "", None]
    )
    parsed = times.parse_time("x", times.MANUAL_ENTRY_FORMAT, times.COMPACT_FORMAT)
    assert evaluate(spark, "string", parsed, expected) == expected


@pytest.mark.parametrize("time_format", ["dd MMM yyyy", "yy-MM-dd", "HH:mm"])
def test_parse_time_rejects_unsupported_formats(spark, time_format):
    with pytest.raises(ValueError):
        times.parse_time("x", time_format)


@pytest.mark.parametrize(
    ("unit", "recent", "old"),
    [
        ("minute", "2024-03-10 02:30", "1969-12-31 23:59"),
        ("hour", "2024-03-10 02:00", "1969-12-31 23:00"),
        ("day", "2024-03-10", "1969-12-31"),
        ("week", "2024-03-04", "1969-12-29"),
        ("month", "2024-03-01", "1969-12-01"),
    ],
)
def test_floor_time_uses_wall_clock_time(spark, unit, recent, old):
    expected = {
        parse_ts("2024-03-10 02:30:59.5"): parse_ts(recent),
        parse_ts("1969-12-31 23:59:30"): parse_ts(old),
        None: None,
    }
    assert (
        evaluate(spark, "timestamp_ntz", times.floor_time("x", unit), expected)
        == expected
    )


def test_elapsed_minutes_handles_dst_and_truncates_toward_zero(spark):
    cases = [
        ("2024-01-15 10:00:50", "2024-01-15 10:15", 14),
        ("2024-01-15 10:01:30", "2024-01-15 10:00", -1),
        ("2024-03-31 01:30", "2024-03-31 03:30", 60),
        ("2024-03-31 02:30", "2024-03-31 03:30", 0),
        ("2024-10-27 01:30", "2024-10-27 02:30", 60),
        ("2024-10-27 01:30", "2024-10-27 03:30", 180),
    ]
    cases = [(parse_ts(start), parse_ts(end), minutes) for start, end, minutes in cases]
    df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", cases)
    assert_rows(
        df.withColumn("minutes", times.elapsed_minutes(F.col("a"), "b")),
        "a b minutes",
        cases,
    )


def test_null_safe_join_matches_null_keys(spark):
    left = make_df(spark, "k string, a int", [(None, 1), ("", 2), ("x", 3)])
    right = make_df(spark, "k string, b int", [(None, 10), ("x", 30)])
    assert_rows(
        join_nulls_equal(left, right, ["k"]),
        "k a b",
        [(None, 1, 10), ("", 2, None), ("x", 3, 30)],
    )


def test_month_keys():
    assert months.month_keys(["2024-12-31", "2024-01", "2024-12"]) == [
        "2024-01",
        "2024-12",
    ]
    assert months.with_adjacent_months("2024-12", 1) == ["2024-12", "2025-01"]
    assert months.with_adjacent_months(None, 1) is None
    assert months.recent_months(date(2025, 1, 15), 3) == [
        "2024-11",
        "2024-12",
        "2025-01",
    ]
    with pytest.raises(ValueError):
        months.month_key("2024-13")
    with pytest.raises(ValueError):
        months.recent_months(date(2025, 1, 15), 0)
