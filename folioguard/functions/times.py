"""Timestamp and time-bucketing helpers. All use UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def resolve_as_of(as_of: datetime | None = None) -> datetime:
    """Return ``as_of`` in UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if as_of is None:
        return datetime.now(UTC)
    return as_of.astimezone(UTC) if as_of.tzinfo else as_of.replace(tzinfo=UTC)


def within_last(
    timestamp: Column, period: timedelta, as_of: datetime | None = None
) -> Column:
    """Return whether ``timestamp`` is in the interval ``(as_of - period, as_of]``.

    The upper bound allows past runs to be replayed. Both bounds are literals, which enables predicate pushdown.
    """
    end = resolve_as_of(as_of)
    return (timestamp > lit(end - period)) & (timestamp <= lit(end))


def to_microseconds(period: timedelta) -> int:
    """Return the length of ``period`` in microseconds."""
    return period // timedelta(microseconds=1)


def period_start(timestamp: Column, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(period)))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
