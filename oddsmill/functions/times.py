"""Timestamp, UTC date and time bucket helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Jobs stamp rows with a supplied run time, never the wall clock, so that reruns are
# deterministic. This is the default for library calls that do not pass one.
DEFAULT_RUN_TIME = datetime(2025, 7, 4, tzinfo=timezone.utc)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# Timestamps are signed 64-bit microsecond counts. Leave a year of headroom for rounding and shifts.
_MAX_EPOCH_SECONDS = 2**63 // 10**6 - 366 * 86_400

# Components of the ISO date formats used by the feeds.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def epoch_ms(dt: datetime) -> int:
    """Return milliseconds since the Unix epoch, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware_dt - _EPOCH) // timedelta(milliseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal truncated to milliseconds."""
    return F.timestamp_millis(F.lit(epoch_ms(dt)))


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses the ISO date in the SQL expression `expr` as a timestamp.

    Dates without an offset are UTC, fractions are truncated to milliseconds, and other formats
    yield null. The patterns reject values a plain cast would accept, such as ``2025`` or ``10:30``.
    """
    normalized_sql = rf"""CASE
        WHEN {expr} RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN {expr}
        WHEN {expr} RLIKE r'^{_DATE_PATTERN}\z' THEN concat({expr}, 'T00:00:00Z')
        WHEN {expr} RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z' THEN concat({expr}, 'Z')
        WHEN {expr} RLIKE r'^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}?\z' THEN concat(
            substring({expr}, 1, 16), ':00', IF(length({expr}) = 16, 'Z', substring({expr}, 17)))
    END"""
    return f"date_trunc('MILLISECOND', try_cast({normalized_sql} AS TIMESTAMP))"


def is_epoch_seconds(seconds: Column) -> Column:
    """Check whether Unix seconds fit the timestamp range, about 290,000 years from the epoch."""
    return seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix seconds to a timestamp, truncating to milliseconds; null if out of range."""
    whole_seconds = seconds.cast("long")
    # In binary floating point 1.001 * 1000 is just below 1001, so scale fractions as decimals.
    decimal_millis = (seconds.cast("decimal(22,9)") * 1000).cast("long")
    millis = F.when(seconds == whole_seconds, whole_seconds * 1000).otherwise(
        decimal_millis
    )
    return F.when(is_epoch_seconds(seconds), F.timestamp_millis(millis))


def add_millis(ts: Column | str, offset_ms: Column | int) -> Column:
    """Add elapsed milliseconds to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_millis(F.unix_millis(ts) + offset_ms)


def millis_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_millis(end) - F.unix_millis(start)


def bucket_start(ts: Column | str, width_ms: int) -> Column:
    """Return the start of the bucket containing `ts`; buckets are aligned to the Unix epoch."""
    millis = F.unix_millis(ts)
    return F.timestamp_millis(millis - F.pmod(millis, F.lit(width_ms)))


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / DAY_MS).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """Return the Monday of the UTC week containing `ts`."""
    return F.trunc(utc_day(ts), "week")
