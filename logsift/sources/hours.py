"""Hour anchors and hour windows.

Jobs are launched for an anchor written ``yyyyMMdd_HHmm`` in UTC.  Scans ignore the minutes and
select whole file hours: the hour a row was *filed* in (``log_hour``), never its own event time.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ANCHOR_FORMAT = "%Y%m%d_%H%M"
HOUR = timedelta(hours=1)


def parse_anchor(anchor: str) -> datetime:
    """Parse ``yyyyMMdd_HHmm`` as a UTC instant (minutes kept)."""
    return datetime.strptime(anchor, ANCHOR_FORMAT).replace(tzinfo=timezone.utc)


def anchor_hour(anchor: str | datetime) -> datetime:
    """The whole UTC hour of an anchor; its minutes are dropped."""
    dt = parse_anchor(anchor) if isinstance(anchor, str) else anchor.astimezone(timezone.utc)
    return dt.replace(minute=0, second=0, microsecond=0)


def hour_window(anchor: str | datetime, begin: int = 0, end: int = 24) -> list[datetime]:
    """Hours ``anchor + h`` for ``h`` in ``[begin, end)``; offsets may be negative."""
    base = anchor_hour(anchor)
    return [base + h * HOUR for h in range(begin, end)]


def hour_path(template: str, hour: datetime) -> str:
    """Fill a strftime-style path template for one hour.

    The minute token ``%M`` becomes ``*`` so that every minute file of the hour is read; other
    text, including a literal ``mm``, is left alone.
    """
    return hour.astimezone(timezone.utc).strftime(template.replace("%M", "*"))


def hour_label(ts: Column) -> Column:
    """``yyyyMMdd_HH00`` label of a timestamp in UTC, whatever the session time zone."""
    secs = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    hh = F.lpad(F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("string"), 2, "0")
    return F.concat(F.date_format(day, "yyyyMMdd"), F.lit("_"), hh, F.lit("00"))


def day_label(ts: Column) -> Column:
    """``yyyyMMdd`` label of the UTC day of a timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.date_format(day, "yyyyMMdd")


def utc_date_of_epoch_seconds(secs: Column) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))


def hour_of_epoch(value: Column, unit_per_second: int) -> Column:
    """Whole UTC hour (as a timestamp) of an epoch value counted in ``1/unit_per_second`` s."""
    hour_secs = F.floor(value / F.lit(unit_per_second * 3600)) * 3600
    return F.timestamp_seconds(hour_secs)


def hours_between(later: Column, earlier: Column) -> Column:
    """Whole hours from ``earlier`` to ``later`` (both whole-hour timestamps), as INT."""
    return F.floor((F.unix_seconds(later) - F.unix_seconds(earlier)) / 3600).cast("int")
