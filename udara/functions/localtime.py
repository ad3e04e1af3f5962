"""Local-time labels for stored UTC timestamps.

Stored times are naive UTC; the dashboard shows Western Indonesian Time,
a fixed UTC+7 with no daylight saving, so a plain hour offset is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 7


def to_local(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return ts + F.make_interval(hours=F.lit(offset_hours))


def hour_label(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local hour as ``HH:00``."""
    return F.date_format(to_local(ts, offset_hours), "HH:00")


def day_month_label(d: Column) -> Column:
    """A date or timestamp as ``dd MMM`` with English month abbreviations."""
    return F.date_format(d, "dd MMM")


def local_date(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.to_date(to_local(ts, offset_hours))


def from_local(ts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """UTC time of a local wall-clock time."""
    return ts - F.make_interval(hours=F.lit(offset_hours))
