"""Calendar helpers that never depend on the session time zone.

Source timestamps without a zone are local wall-clock values
(``timestamp_ntz``), so their day or hour is plain arithmetic.  Epoch seconds
and zoned instants are converted through UTC explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of the source systems' wall-clock timestamps.
LOCAL_TZ = "Asia/Ho_Chi_Minh"

def _epoch_ntz():
    """Midnight of 1970-01-01 as a wall-clock timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_to_utc_ntz(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def epoch_to_date(seconds: Column, tz: str = "UTC") -> Column:
    """The calendar date of an epoch second in the zone ``tz``."""
    utc = epoch_to_utc_ntz(seconds)
    local = utc if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    return local.cast("date")


def format_date(day: Column, pattern: str = "dd-MM-yyyy") -> Column:
    """A date as text, day-month-year with a four-digit year by default."""
    return F.date_format(day, pattern)


def instant_utc_hour(ts: Column) -> Column:
    """A zoned instant truncated to its UTC hour (still a zoned timestamp)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def instant_utc_date(ts: Column) -> Column:
    """The UTC calendar date of a zoned instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def local_day(ts_ntz: Column) -> Column:
    """The calendar date of a local wall-clock timestamp."""
    return ts_ntz.cast("date")


def month_start(day: Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(day, "month")


def fixed_interval_start(ts_ntz: Column, seconds: int) -> Column:
    """The latest boundary at or before ``ts_ntz`` of fixed intervals aligned to midnight.

    Works on wall-clock values: seconds since the day's midnight are floored
    to a multiple of the interval, so a value on a boundary starts its own
    interval (half-open, start included).
    """
    midnight = ts_ntz.cast("date").cast("timestamp_ntz")
    since = F.timestamp_diff("SECOND", midnight, ts_ntz)
    return F.timestamp_add("SECOND", F.floor(since / seconds) * seconds, midnight)
