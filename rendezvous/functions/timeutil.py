"""Time helpers that work in integer microseconds since the epoch, UTC.

Working in microseconds keeps grid arithmetic exact and independent of the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_div(x: Column, n: int) -> Column:
    """Floor division of a long column by a positive constant."""
    return F.floor(x / F.lit(n)).cast("long")


def ceil_div(x: Column, n: int) -> Column:
    return F.ceil(x / F.lit(n)).cast("long")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(micros(ts), MICROS_PER_DAY).cast("int"))


def day_start_micros(ts: Column | str) -> Column:
    return floor_div(micros(ts), MICROS_PER_DAY) * F.lit(MICROS_PER_DAY)


def truncate_to_millis(ts: Column | str) -> Column:
    """Cut a timestamp down to a whole millisecond."""
    return F.timestamp_millis(F.unix_millis(F.col(ts) if isinstance(ts, str) else ts))


def as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def utc_start(d: str | dt.date) -> dt.datetime:
    """Midnight UTC opening a date, as an aware datetime."""
    d = as_date(d)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def utc_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC timestamp range covering the inclusive dates start..end."""
    return utc_start(start), utc_start(as_date(end) + dt.timedelta(days=1))


def in_date_range(ts: Column | str, start: str | dt.date, end: str | dt.date) -> Column:
    """Inclusive UTC date range written as a plain timestamp range, so Parquet pushes it down."""
    lo, hi = utc_range(start, end)
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def days_between(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
