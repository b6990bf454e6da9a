"""Column expressions for wall-clock timestamps.

All timestamps are local wall-clock values of type ``timestamp_ntz``. Spark's ``date_trunc``,
``to_timestamp`` and ``timestampdiff`` convert through the session time zone, where some of those values
do not exist. These expressions avoid that conversion, so results are independent of the session time zone.
"""

import re
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from edpulse.functions.columns import ColumnLike, column

LOCAL_ZONE = "Europe/Paris"

# The two source timestamp formats: manually entered by staff, and system-generated.
MANUAL_ENTRY_FORMAT = "d/M/yyyy H:m"
COMPACT_FORMAT = "yyyyMMddHHmmss"


def local_now(zone: str = LOCAL_ZONE) -> datetime:
    """Return the current wall-clock time, for use in lineage metadata."""
    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None)


def time_literal(timestamp: datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.make_dt_interval(secs=F.lit(count))


def parse_time(text: ColumnLike, *formats: str) -> Column:
    """Parse ``text`` as a timestamp using the first matching numeric format.

    The text must be a valid date and time with no extra characters, including leading or trailing spaces.
    Any other input returns null.
    """
    text = column(text)
    candidates = []
    for time_format in formats:
        pattern, replacement = _iso_rewrite(time_format)
        candidates.append(
            F.when(
                text.rlike(pattern), F.regexp_replace(text, pattern, replacement)
            ).try_cast("timestamp_ntz")
        )
    return F.coalesce(*candidates)


def _iso_rewrite(time_format: str) -> tuple[str, str]:
    """Return a regex that matches ``time_format`` and the replacement that converts a match to ISO 8601."""
    pattern, groups = "", {}
    for token in re.findall(r"'[^']*'|yyyy|MM?|dd?|HH?|mm?|ss?|.", time_format):
        symbol = token[0]
        if not symbol.isalpha():
            pattern += re.escape(token.strip("'"))
            continue
        if symbol in groups or not (token == "yyyy" or symbol in "MdHms"):
            raise ValueError(
                f"{time_format!r}: only yyyy, M(M), d(d), H(H), m(m) and s(s) are supported"
            )
        groups[symbol] = f"${len(groups) + 1}"
        pattern += {1: "([0-9]{1,2})", 2: "([0-9]{2})", 4: "(?!0000)([0-9]{4})"}[
            len(token)
        ]
    if not {"y", "M", "d"} <= groups.keys():
        raise ValueError(f"{time_format!r} must name a year, a month and a day")
    return rf"\A{pattern}\z", "{y}-{M}-{d} {H}:{m}:{s}".format_map(
        {"H": "0", "m": "0", "s": "0"} | groups
    )


def date_of(timestamp: ColumnLike) -> Column:
    """Return the calendar date of a timestamp."""
    return column(timestamp).cast("date")


def month_of(timestamp: ColumnLike) -> Column:
    """Return the month of a timestamp or date as ``yyyy-MM``."""
    return F.substring_index(date_of(timestamp).cast("string"), "-", 2)


def floor_time(timestamp: ColumnLike, unit: str) -> Column:
    """Truncate ``timestamp`` to the start of its minute, hour, day, week (Monday) or month."""
    if unit in ("minute", "hour"):
        interval = minutes(1) if unit == "minute" else hours(1)
        return slot_start(time_slot(timestamp, interval), interval)
    if unit in ("week", "month"):
        return F.trunc(date_of(timestamp), unit).cast("timestamp_ntz")
    if unit == "day":
        return date_of(timestamp).cast("timestamp_ntz")
    raise ValueError(f"unknown time unit {unit!r}")


def whole_units_between(start: ColumnLike, end: ColumnLike, unit: Column) -> Column:
    """Return the number of ``unit`` intervals between two timestamps, truncated toward zero."""
    return F.call_function("div", column(end) - column(start), unit)


def wall_clock_minutes(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the minutes between two wall-clock timestamps, truncated toward zero. DST transitions are ignored."""
    return whole_units_between(start, end, minutes(1))


def time_slot(timestamp: ColumnLike, interval: Column) -> Column:
    """Return the index of the time slot containing ``timestamp``, for fixed slots of length ``interval``."""
    return whole_units_between(time_literal(datetime.min), timestamp, interval)


def slot_start(slot: ColumnLike, interval: Column) -> Column:
    """Return the start timestamp of a ``time_slot``."""
    return time_literal(datetime.min) + interval * column(slot)


def to_utc(timestamp: ColumnLike, zone: str = LOCAL_ZONE) -> Column:
    """Convert a local timestamp to UTC.

    Times in the autumn DST overlap resolve to the earlier instant, and times in the spring gap shift forward an hour.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), timestamp)


def from_utc(timestamp: ColumnLike, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), timestamp)


def elapsed_minutes(
    start: ColumnLike, end: ColumnLike, zone: str = LOCAL_ZONE
) -> Column:
    """Return the elapsed minutes between two local timestamps, accounting for DST and truncated toward zero."""
    return wall_clock_minutes(to_utc(start, zone), to_utc(end, zone))
