"""Epoch and calendar arithmetic as native column expressions.

The session time zone is UTC (see ``tessera.session``), so every calendar part
below is a UTC calendar part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_second(ms) -> Column:
    """Epoch milliseconds to a timestamp cut to whole seconds (integer division)."""
    return F.timestamp_seconds(F.floor(_c(ms) / F.lit(1000)))


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a timestamp keeping the milliseconds."""
    return F.timestamp_millis(_c(ms))


def date_key(ts) -> Column:
    """A date as the integer yyyyMMdd (20170215), computed arithmetically."""
    c = _c(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def weekday(ts, convention: str = "monday1") -> Column:
    """Day of week in one of three numberings.

    ``monday1``: Monday 1 .. Sunday 7; ``monday0``: Monday 0 .. Sunday 6;
    ``sunday0``: Sunday 0 .. Saturday 6.
    """
    c = _c(ts)
    if convention == "monday1":
        return (F.weekday(c) + 1).cast("int")
    if convention == "monday0":
        return F.weekday(c).cast("int")
    if convention == "sunday0":
        return (F.dayofweek(c) - 1).cast("int")
    raise ValueError(f"unknown weekday convention {convention!r}")


def is_weekend(ts) -> Column:
    return F.weekday(_c(ts)) >= 5


def time_parts(ts, weekday_convention: str = "monday1") -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday of a timestamp."""
    c = _c(ts)
    return [
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        weekday(c, weekday_convention).alias("weekday"),
    ]


def month_start(ts, months_back: int = 0) -> Column:
    """First day of the month ``months_back`` months before ``ts``."""
    return F.trunc(F.add_months(F.to_date(_c(ts)), -months_back), "month")


def month_label(ts) -> Column:
    """'Dec1997'-style month and year label."""
    return F.date_format(_c(ts), "MMMyyyy")


def whole_days_between(start, end) -> Column:
    """Whole days in ``end - start``, rounded down (NULL if either is NULL)."""
    seconds = F.unix_micros(F.to_timestamp(_c(end))) - F.unix_micros(F.to_timestamp(_c(start)))
    return F.floor(seconds / F.lit(86_400_000_000)).cast("bigint")


def ntz(value) -> Column:
    """A wall-clock literal (datetime, date or 'yyyy-MM-dd HH:mm:ss' text) as
    timestamp_ntz, independent of the Python and session time zones."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def month_range(year: int, month: int) -> tuple[str, str]:
    """First instants of a month and of the next month, as text."""
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01 00:00:00", f"{ny:04d}-{nm:02d}-01 00:00:00"
