"""Calendar expressions.  The session zone is UTC, so plain extractors give UTC
values; park-local values go through the park's IANA zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    return F.to_date(_c(ts))


def utc_hour(ts: Column | str) -> Column:
    return F.hour(_c(ts))


def weekday_num(day: Column | str) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_c(day))


def weekday_name(day: Column | str) -> Column:
    """English weekday name."""
    return F.date_format(_c(day), "EEEE")


def week_start(day: Column | str) -> Column:
    """The Monday on or before the date."""
    d = _c(day)
    return F.date_sub(d, F.weekday(d))


def local_wall_time(ts: Column | str, zone: Column | str) -> Column:
    """Wall-clock time of the instant in the IANA zone (NULL when zone is NULL)."""
    return F.from_utc_timestamp(_c(ts), _c(zone))


def local_hour(ts: Column | str, zone: Column | str) -> Column:
    return F.hour(local_wall_time(ts, zone))


def local_date(ts: Column | str, zone: Column | str) -> Column:
    return F.to_date(local_wall_time(ts, zone))


def iso_date(text: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` parse; NULL when the text is not such a date."""
    t = _c(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def instant(value) -> Column:
    """A UTC instant from a ``datetime``, an ISO string or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(value)))
