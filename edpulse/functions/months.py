"""Helpers for the month keys (``yyyy-MM``) used to partition tables and scope job runs."""

import re
from collections.abc import Iterable
from datetime import date

_MONTH_KEY = re.compile(r"([0-9]{4,}-(?:0[1-9]|1[0-2]))(?:-[0-9]{2})?")

Months = str | Iterable[str] | None


def month_key(key: str) -> str:
    """Normalise ``yyyy-MM`` or ``yyyy-MM-dd`` to ``yyyy-MM``."""
    match = _MONTH_KEY.fullmatch(key)
    if match is None:
        raise ValueError(f"a month is written yyyy-MM or yyyy-MM-dd, not {key!r}")
    return match[1]


def month_keys(months: Months) -> list[str] | None:
    """Normalise one or more keys to a sorted list of distinct months. ``None`` (all months) is returned as is."""
    if months is None:
        return None
    return sorted(
        {month_key(key) for key in ([months] if isinstance(months, str) else months)}
    )


def shift_month(month: str, offset: int) -> str:
    """Return the month ``offset`` months later, or earlier if ``offset`` is negative."""
    year, month_number = map(int, month_key(month).split("-"))
    year, month_index = divmod(year * 12 + month_number - 1 + offset, 12)
    return f"{year:04d}-{month_index + 1:02d}"


def with_adjacent_months(months: Months, offset: int) -> list[str] | None:
    """Return the given months plus the month after (``offset=1``) or before (``offset=-1``) each one."""
    keys = month_keys(months)
    return (
        None
        if keys is None
        else sorted({*keys, *(shift_month(key, offset) for key in keys)})
    )


def recent_months(as_of: date, count: int) -> list[str]:
    """Return the last ``count`` calendar months up to and including the month of ``as_of``, oldest first."""
    if count < 1:
        raise ValueError("at least one month is needed")
    return [
        shift_month(f"{as_of.year:04d}-{as_of.month:02d}", -offset)
        for offset in reversed(range(count))
    ]
