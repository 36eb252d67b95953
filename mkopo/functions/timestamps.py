"""Event-time parsing and calendar arithmetic as Spark column expressions.

All expressions are independent of the session time zone: text without a
zone is read as UTC, date parts are taken from the UTC wall clock, and local
time is an explicit ``timestamp_ntz`` in the requested zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with seconds ('T' or space), optional fraction and zone.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Lenient parse: ISO text becomes an instant, anything else null.

    Text with 'Z' or a numeric offset is that instant; text without a zone is
    UTC.  Empty strings, 'N/A', dates without time and impossible dates give
    null instead of failing the job.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_HAS_ZONE), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant as ``timestamp_ntz``, whatever the session's zone."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def local_wall_clock(ts: Column | str, zone: str) -> Column:
    """The wall-clock time of an instant in ``zone`` as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def date_parts(ts: Column | str, zone: str = "UTC") -> dict[str, Column]:
    """Hour, day of month, month and year of an instant in ``zone``."""
    wall = utc_wall_clock(ts) if zone == "UTC" else local_wall_clock(ts, zone)
    return {
        "trans_hour": F.hour(wall),
        "trans_day": F.dayofmonth(wall),
        "trans_month": F.month(wall),
        "trans_year": F.year(wall),
    }


def whole_days_until(ts: Column | str, snapshot: datetime) -> Column:
    """Whole 24-hour periods from ``ts`` to ``snapshot``, rounded down.

    Integer microsecond arithmetic; a time after the snapshot is negative.
    """
    snap_micros = int(snapshot.timestamp()) * 1_000_000 + snapshot.microsecond
    delta = F.lit(snap_micros) - F.unix_micros(_col(ts))
    return F.floor(delta / F.lit(MICROS_PER_DAY)).cast("bigint")


def stamp(clock: datetime, zone: str, fmt: str = "%Y%m%d_%H%M") -> str:
    """Format a run clock in a named zone (driver-side, once per run)."""
    from zoneinfo import ZoneInfo

    return clock.astimezone(ZoneInfo(zone)).strftime(fmt)
