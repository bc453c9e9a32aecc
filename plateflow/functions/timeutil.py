"""UTC instants as Spark literals, independent of the Python process's local time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_micros(value) -> int:
    """Microseconds since the epoch of a UTC instant given as date, datetime or ISO-8601 text.

    Values without an offset are taken as UTC; a date means its 00:00 UTC.
    """
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if not isinstance(value, dt.datetime):
        value = dt.datetime.fromisoformat(str(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def timestamp_lit(value) -> Column:
    """A TIMESTAMP literal for a UTC instant; it constant-folds, so filters push down."""
    return F.timestamp_micros(F.lit(utc_micros(value)))


_MICROS_PER_DAY = 86_400_000_000


def day_start(date: Column) -> Column:
    """00:00 UTC of a DATE column as a TIMESTAMP."""
    return F.timestamp_micros(F.unix_date(date).cast("long") * F.lit(_MICROS_PER_DAY))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a TIMESTAMP column as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
