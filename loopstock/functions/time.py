"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ.

    Computed from the epoch offset, so the session time zone and its daylight
    saving rules play no part.
    """
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def utc_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd HH:mm:ss")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates)."""
    return F.datediff(later, earlier)


def ntz_epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, free of time zones."""
    return (
        F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )
