"""Instants, trailing ranges and the index's time-stamp rendering.

Every function here is independent of ``spark.sql.session.timeZone``: dates
and wall-clock texts are derived from epoch arithmetic, and parsed texts carry
their own zone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class Span:
    """A trailing range length: calendar months plus an exact duration.

    ``Span(months=7)`` subtracts calendar months keeping the time of day (a
    missing day becomes the month's last day); ``Span(seconds=300)`` is exact.
    """

    months: int = 0
    seconds: float = 0.0

    @property
    def micros(self) -> int:
        return int(round(self.seconds * MICROS_PER_SECOND))


def minutes(n: float) -> Span:
    return Span(seconds=60.0 * n)


def months(n: int) -> Span:
    return Span(months=n)


def instant(value) -> Column:
    """A timestamp Column from a Column, an ISO text with zone, or a datetime (naive means UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (str, dt.datetime)):
        return F.timestamp_micros(F.lit(epoch_micros(to_datetime(value))))
    raise TypeError(f"cannot use {value!r} as an instant")


def epoch_micros(value: dt.datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def to_datetime(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def minus_months(ts: Column, n: int) -> Column:
    """``ts`` minus ``n`` calendar months in UTC, keeping the time of day.

    A missing day becomes the month's last day. Computed on the UTC date and
    time of day from epoch microseconds, so the session time zone (and its
    daylight-saving shifts) does not matter.
    """
    us = F.unix_micros(ts)
    days = F.floor(us / F.lit(MICROS_PER_DAY))
    time_of_day = us - days * F.lit(MICROS_PER_DAY)
    earlier = F.add_months(F.date_from_unix_date(days.cast("int")), -n)
    return F.timestamp_micros(F.unix_date(earlier).cast("bigint") * F.lit(MICROS_PER_DAY) + time_of_day)


def range_start(as_of: Column, span: Span) -> Column:
    """``as_of - span``: calendar months first (in UTC), then the exact part."""
    start = as_of
    if span.months:
        start = minus_months(start, span.months)
    if span.micros:
        start = F.timestamp_micros(F.unix_micros(start) - F.lit(span.micros))
    return start


def in_range(ts: Column, as_of: Column, span: Span) -> Column:
    """``as_of - span <= ts <= as_of``, both ends inclusive."""
    return (ts >= range_start(as_of, span)) & (ts <= as_of)


def range_start_py(as_of: dt.datetime, span: Span) -> dt.datetime:
    """Python twin of :func:`range_start`, used to bound scans before parsing."""
    start = to_datetime(as_of)
    if span.months:
        total = start.year * 12 + (start.month - 1) - span.months
        year, month = divmod(total, 12)
        month += 1
        nxt = dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        last_day = (nxt - dt.timedelta(days=1)).day
        start = start.replace(year=year, month=month, day=min(start.day, last_day))
    return start - dt.timedelta(microseconds=span.micros)


def ingest_stamp(ts: Column) -> Column:
    """Ingest time cut to whole seconds, as the index stamped records."""
    return F.date_trunc("second", ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("int").cast("string"), 2, "0")


def index_stamp_text(ts: Column, offset_hours: int = 1) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ss.000+01:00`` (seconds, fixed offset)."""
    secs = F.unix_seconds(ts) + F.lit(offset_hours * 3600)
    days = F.floor(secs / F.lit(86400))
    sod = secs - days * F.lit(86400)
    sign = "+" if offset_hours >= 0 else "-"
    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit("T"),
        _two_digits(F.floor(sod / 3600)),
        F.lit(":"),
        _two_digits(F.floor((sod % 3600) / 60)),
        F.lit(":"),
        _two_digits(sod % 60),
        F.lit(f".000{sign}{abs(offset_hours):02d}:00"),
    )
