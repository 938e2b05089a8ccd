"""Arithmetic on epoch milliseconds.

Event times are 64-bit integers throughout the library. This makes them independent of the session
time zone, and times before 1970 or outside the timestamp range can still be assigned to a window.
Results saturate at the 64-bit limits, so one producer's faulty clock cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.values import ColumnOrName, to_column

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MIN_LONG_MS = -(2**63)
MAX_LONG_MS = 2**63 - 1

# The first and last millisecond of the years 1 to 9999.
MIN_TIMESTAMP_MS = -62_135_596_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999


def saturating_add(time_ms: ColumnOrName, duration_ms: int | Column) -> Column:
    time = to_column(time_ms)
    return F.when(time > MAX_LONG_MS - duration_ms, MAX_LONG_MS).otherwise(
        time + duration_ms
    )


def saturating_subtract(time_ms: ColumnOrName, duration_ms: int) -> Column:
    time = to_column(time_ms)
    return F.when(time < MIN_LONG_MS + duration_ms, MIN_LONG_MS).otherwise(
        time - duration_ms
    )


def get_elapsed_ms(start_ms: ColumnOrName, end_ms: ColumnOrName) -> Column:
    """Return `end_ms - start_ms`, or null if either is null. Assumes `end_ms >= start_ms`."""
    start = to_column(start_ms)
    end = to_column(end_ms)
    return F.coalesce(F.try_subtract(end, start), F.when(end > start, MAX_LONG_MS))


def period_start(time_ms: ColumnOrName, length_ms: int) -> Column:
    """Return the start of the epoch-aligned, half-open period containing `time_ms`."""
    time = to_column(time_ms)
    would_underflow = time < MIN_LONG_MS + -MIN_LONG_MS % length_ms
    return F.when(would_underflow, MIN_LONG_MS).otherwise(
        time - F.pmod(time, F.lit(length_ms))
    )


def period_index(time_ms: ColumnOrName, length_ms: int) -> Column:
    """Return `time_ms` floor-divided by the period length."""
    return F.call_function("div", period_start(time_ms, length_ms), F.lit(length_ms))


def floor_to_seconds(duration_ms: ColumnOrName) -> Column:
    return period_index(duration_ms, SECOND)


def sliding_window_starts(time_ms: ColumnOrName, size_ms: int, slide_ms: int) -> Column:
    """Return an array of start times for all sliding windows containing `time_ms`."""
    latest_start = period_start(time_ms, slide_ms)
    starts = F.array(
        *[
            saturating_subtract(latest_start, offset)
            for offset in range(0, size_ms, slide_ms)
        ]
    )
    if size_ms % slide_ms == 0:
        return starts
    return F.filter(starts, lambda start: to_column(time_ms) < start + size_ms)


def event_time(time_ms: ColumnOrName, precision_ms: int = 1) -> Column:
    """Convert to a timestamp rounded down to `precision_ms`; null outside the years 1 to 9999."""
    in_range = to_column(time_ms).between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS)
    return F.when(in_range, F.timestamp_millis(period_start(time_ms, precision_ms)))


def utc_day(time_ms: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_index(time_ms, DAY).try_cast("int"))
