"""Calendar expressions.  All are time-zone independent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Integer yyyyMMdd key of a date; NULL for a NULL date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_year(date_id: Column) -> Column:
    return F.floor(date_id / 10000).cast("int")


def day_name(d: Column) -> Column:
    """Full English weekday name (Monday .. Sunday)."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday (``weekday`` numbers Monday 0)."""
    return F.weekday(d) >= 5


def utc_day_start_seconds(d: Column, plus_days: int = 0) -> Column:
    """Epoch seconds of midnight UTC starting the day ``plus_days`` after ``d``."""
    return (F.unix_date(d) + plus_days).cast("long") * 86400


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
