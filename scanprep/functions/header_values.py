"""Parse DICOM header strings into dates, times and numbers according to their value representation (VR)."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats from the DICOM standard. Legacy devices put dots in dates and colons in times.
_DATE = r"(?!0000)(\d{4})\.?(\d\d)\.?(\d\d)"
_TIME = r"([01]\d|2[0-3])(?::?([0-5]\d)(?::?((?:[0-5]\d|60)(?:\.\d{1,6})?))?)?"
_DATE_TIME = rf"(?!0000)(\d{{4}})(?:(\d\d)(?:(\d\d)(?:{_TIME})?)?)?(?:[+-]\d{{4}})?"
_AGE = r"(\d{3})([DWMY])"
_INTEGER = r"([+-]?\d+)"
_DECIMAL = r"([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)"
_DAYS_PER_YEAR = 365.25
_YEARS_PER_UNIT = {
    "D": 1 / _DAYS_PER_YEAR,
    "W": 7 / _DAYS_PER_YEAR,
    "M": 1 / 12,
    "Y": 1.0,
}


def parse_header_value(text: Column, vr: str | None) -> Column:
    """Parse a single value to the Spark type for its VR, returning null if it is empty or malformed.

    ``DA`` becomes a date, ``DT`` a device-local timestamp, ``TM`` seconds since midnight and ``AS`` years.
    Integer VRs become bigint and decimal or floating-point VRs double. Other or unknown VRs remain strings.
    """
    if vr not in _VR_PARSERS:
        return F.nullif(text, F.lit(""))
    pattern, parser = _VR_PARSERS[vr]
    return parser(partial(F.regexp_extract, text, rf"\A *{pattern} *\z"))


def _parse_date(group: Callable[[int], Column]) -> Column:
    return F.concat_ws("-", group(1), group(2), group(3)).try_cast("date")


def _parse_time_seconds(group: Callable[[int], Column]) -> Column:
    hours, minutes, seconds = (group(index).try_cast("double") for index in (1, 2, 3))
    return 3600 * hours + 60 * F.zeroifnull(minutes) + F.zeroifnull(seconds)


def _parse_datetime(group: Callable[[int], Column]) -> Column:
    """Build a timestamp, defaulting a missing month or day to 1 and missing time components to 0."""
    year, month, day, hours, minutes = (
        group(index).try_cast("int") for index in range(1, 6)
    )
    time_parts = map(F.zeroifnull, (hours, minutes, group(6).try_cast("decimal(8, 6)")))
    return F.try_make_timestamp_ntz(
        year, F.coalesce(month, F.lit(1)), F.coalesce(day, F.lit(1)), *time_parts
    )


def _parse_age_years(group: Callable[[int], Column]) -> Column:
    years_per_unit = F.coalesce(
        *(F.when(group(2) == unit, years) for unit, years in _YEARS_PER_UNIT.items())
    )
    return group(1).try_cast("int") * years_per_unit


_VR_PARSERS = {
    "DA": (_DATE, _parse_date),
    "TM": (_TIME, _parse_time_seconds),
    "DT": (_DATE_TIME, _parse_datetime),
    "AS": (_AGE, _parse_age_years),
    **dict.fromkeys(
        ("IS", "SL", "SS", "SV", "UL", "US"),
        (_INTEGER, lambda group: group(1).try_cast("bigint")),
    ),
    **dict.fromkeys(
        ("DS", "FD", "FL"), (_DECIMAL, lambda group: group(1).try_cast("double"))
    ),
}
