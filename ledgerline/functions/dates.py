"""Calendar helpers that stay in DATE and TIMESTAMP_NTZ, independent of session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")


def month_start(col: Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(col), "month")


def period_start(col: Column, grain: str) -> Column:
    """First day of the period of ``grain`` (weeks start on Monday), as a DATE."""
    if grain not in GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; expected one of {GRAINS}")
    day = F.to_date(col)
    return day if grain == "day" else F.trunc(day, grain)


def months_between_boundaries(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end`` (negative when end is earlier)."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` as BIGINT."""
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def ntz(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, built from text so that no time zone is involved."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of_week_sunday0(col: Column) -> Column:
    """Day of week with Sunday 0 and Saturday 6."""
    return F.dayofweek(col) - 1
