"""Date and time arithmetic for job parameters. All timestamps are timezone-aware UTC datetimes."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime, time, timedelta, timezone

UTC = timezone.utc
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime.

    Timestamps are collected as epoch microseconds to avoid conversion to the local time zone.
    """
    return EPOCH + micros * TICK


def floor_instant(ts: datetime, width: timedelta) -> datetime:
    """Round a timestamp down to the start of its bucket."""
    return ts - (ts - EPOCH) % width


def ceil_instant(ts: datetime, width: timedelta) -> datetime:
    """Return the first bucket boundary at or after a timestamp."""
    return ts + (EPOCH - ts) % width


def midnight(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time(), UTC)


def months_before(day: date, months: int) -> date:
    """Subtract months from a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))
