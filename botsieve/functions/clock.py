"""UTC calendar expressions that do not depend on the session's time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

# Durations in microseconds, the resolution of Spark's timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> str:
    """Format a datetime as a SQL timestamp literal."""
    return f"timestamp_micros({(to_utc(dt) - _EPOCH) // timedelta(microseconds=1)})"


def add_micros(timestamp: str, micros: int) -> str:
    """Return SQL that shifts a timestamp by a fixed duration, unaffected by daylight saving time."""
    return f"timestamp_micros(unix_micros({timestamp}) + {micros})"


def micros_between(start: str, end: str) -> str:
    """Return SQL for the microseconds elapsed from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def period_start(timestamp: str, period_micros: int) -> str:
    """Return SQL that truncates a timestamp to the start of its fixed-length, epoch-aligned period."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros}))"


def utc_hour(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the UTC hour."""
    return period_start(timestamp, HOUR)


def utc_date(timestamp: str) -> str:
    """Return SQL for the timestamp's UTC date."""
    return f"date_from_unix_date(CAST(unix_micros({period_start(timestamp, DAY)}) DIV {DAY} AS INT))"


def utc_week(timestamp: str) -> str:
    """Return SQL for the Monday of the timestamp's UTC week."""
    return f"trunc({utc_date(timestamp)}, 'week')"
