"""Arithmetic on timestamps and epoch milliseconds.

Timestamps are ``timestamp_ntz`` values interpreted as UTC. Spark's ``date_trunc``,
``timestampdiff`` and ``unix_millis`` convert them through the session time zone, which shifts
values in a daylight-saving gap. These functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, expr, lit, pmod, trunc, when

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_UNIT_MS = {"second": SECOND_MS, "minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_ONE_MS = "interval '0.001' second"


def millis_of(value: datetime | timedelta) -> int:
    """Convert a timedelta to milliseconds, or a datetime (UTC if naive) to epoch milliseconds."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=value.tzinfo or UTC) - datetime.fromtimestamp(
            0, UTC
        )
    return value // timedelta(milliseconds=1)


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 0001 to 9999."""
    in_range = millis.between(millis_of(datetime.min), millis_of(datetime.max))
    return expr(_EPOCH) + when(in_range, millis) * expr(_ONE_MS)


def to_millis(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds."""
    return millis_between(expr(_EPOCH), timestamp)


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in milliseconds."""
    return call_function("div", end - start, expr(_ONE_MS))


def millis_before(millis: Column, as_of: datetime) -> Column:
    """Return the milliseconds from an epoch time to ``as_of``, as a decimal to avoid overflow."""
    return millis_of(as_of) - millis.cast("decimal(20,0)")


def to_whole_units(duration_ms: Column, unit_ms: int) -> Column:
    """Convert a duration to whole units, truncating toward zero."""
    return call_function("div", duration_ms, lit(unit_ms))


def floor_to(number: Column, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def truncate(timestamp: Column, unit: str) -> Column:
    """Truncate to the ``second``, ``minute``, ``hour``, ``day``, ``month`` or ``year``."""
    if unit in ("month", "year"):
        return trunc(timestamp.cast("date"), unit).cast("timestamp_ntz")
    return from_millis(floor_to(to_millis(timestamp), _UNIT_MS[unit]))


def shift(timestamp: Column, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. A day is always 86,400 seconds."""
    return timestamp + expr(f"{millis_of(duration)} * {_ONE_MS}")


def is_valid_range(start: Column, end: Column, allow_equal: bool = False) -> Column:
    """Check whether ``end`` is after ``start`` (or equal, if allowed); false if either is null."""
    return coalesce(end >= start if allow_equal else end > start, lit(False))


def is_on_day(millis: Column, as_of: datetime, days_ahead: int = 0) -> Column:
    """Check whether an epoch time falls on the UTC date ``days_ahead`` days after ``as_of``."""
    day_start_ms = (millis_of(as_of) // DAY_MS + days_ahead) * DAY_MS
    return millis.between(day_start_ms, day_start_ms + DAY_MS - 1)


def is_older_than(millis: Column, as_of: datetime, age: timedelta) -> Column:
    """Check whether an epoch time is strictly more than ``age`` before ``as_of``."""
    return millis < millis_of(as_of) - millis_of(age)


def days_since(millis: Column, as_of: datetime) -> Column:
    """Count whole days from an epoch time to ``as_of``; -1 if the time is in the future."""
    return _whole_days(millis_before(millis, as_of))


def days_until(millis: Column, as_of: datetime) -> Column:
    """Count whole days from ``as_of`` to an epoch time; -1 if the time is in the past."""
    return _whole_days(-millis_before(millis, as_of))


def _whole_days(duration_ms: Column) -> Column:
    return when(duration_ms < 0, -1).otherwise(to_whole_units(duration_ms, DAY_MS))
