"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = dt.datetime(1970, 1, 1)


def time_literal(timestamp: dt.datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``F.lit`` alone would apply the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def duration(seconds: int) -> Column:
    """Return an interval literal for timestamp arithmetic."""
    return expr(f"INTERVAL '{seconds:d}' SECOND")


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    return micros_between(time_literal(_EPOCH), timestamp)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return call_function("div", end - start, _micros_to_interval(lit(1)))


def floor_time(timestamp: Column, seconds: int, offset_seconds: int = 0) -> Column:
    """Round a timestamp down to the start of its tumbling window, preserving nulls."""
    shifted_micros = epoch_micros(timestamp) - offset_seconds * MICROS_PER_SECOND
    return timestamp - _micros_to_interval(
        pmod(shifted_micros, lit(seconds * MICROS_PER_SECOND))
    )


def to_instant(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC, since watermarks require timezone-aware timestamps."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC; the inverse of ``to_instant``."""
    return time_literal(_EPOCH) + _micros_to_interval(unix_micros(instant))


def midnight(day: dt.date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return time_literal(dt.datetime.combine(day, dt.time()))


def overlaps_days(start: Column, end: Column, days: Iterable[dt.date]) -> Column:
    """Check whether a time range overlaps any of the given days.

    Comparing the raw columns to contiguous date ranges allows predicate pushdown, which
    ``to_date`` would prevent.
    """
    ranges: list[list[dt.date]] = []
    for day in sorted(days):
        if ranges and (day - ranges[-1][1]).days <= 1:
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    range_ends = (
        time_literal(dt.datetime.combine(last_day, dt.time.max))
        for _, last_day in ranges
    )
    return _balanced_or(
        [
            (end >= midnight(bounds[0])) & (start <= range_end)
            for bounds, range_end in zip(ranges, range_ends)
        ]
    )


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _balanced_or(conditions[::2]) | _balanced_or(conditions[1::2])


def _micros_to_interval(micros: Column) -> Column:
    return expr("INTERVAL '0.000001' SECOND") * micros
