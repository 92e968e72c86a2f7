"""UTC date and time functions. They use epoch offsets and ignore the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

from settlebook.functions import ColumnOrName
from settlebook.instants import DAY, HOUR, SECOND, TICK

MICROS_PER_SECOND = SECOND // TICK


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // TICK} microseconds"


def time_bucket(ts: ColumnOrName, width: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(width // TICK)))


def shift_timestamp(ts: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + offset // TICK)


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / (DAY // SECOND)).cast("int"))


def utc_month(ts: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(ts), "month")


def utc_hour(ts: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_seconds(ts), lit(DAY // SECOND)) / (HOUR // SECOND)).cast("int")


def day_start(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("long") * (DAY // SECOND))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact duration from `start` to `end` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the duration from `start` to `end` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of second boundaries crossed between two timestamps."""
    return unix_seconds(end) - unix_seconds(start)
