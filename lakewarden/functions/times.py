"""UTC timestamp arithmetic, independent of the session time zone."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    timestamp_micros,
    unix_micros,
)

from lakewarden.functions.numbers import floor_divide

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for all jobs."""
    return datetime.now(UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def event_time() -> Column:
    """Return a run event's timestamp: ``finished_at``, falling back to ``started_at``."""
    return coalesce("finished_at", "started_at")


def shift(instant: Column | str, offset: timedelta) -> Column:
    """Add a fixed offset to a timestamp."""
    return timestamp_micros(unix_micros(instant) + to_micros(offset))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def period_index(instant: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the Unix epoch to ``instant``, rounded down."""
    return floor_divide(unix_micros(instant), to_micros(period))


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(index * to_micros(period))


def ceil_step_index(instant: Column | str, origin: Column, step: timedelta) -> Column:
    """Return the number of steps from ``origin`` to ``instant``, rounded up."""
    return -floor_divide(unix_micros(origin) - unix_micros(instant), to_micros(step))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_index(instant, DAY).cast("int"))
