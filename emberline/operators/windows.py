"""Tumbling, sliding, cumulative, session and count windows.

Time windows are half-open and aligned to the epoch. Empty windows produce no output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from emberline.functions.times import (
    MINUTE,
    SECOND,
    get_elapsed_ms,
    period_index,
    period_start,
    saturating_add,
    sliding_window_starts,
)
from emberline.functions.values import ColumnOrName, named, column_or_default, smoothed
from emberline.operators.aggregates import temperature_aggregates
from emberline.operators.readings import (
    EVENT_ORDER,
    nullify_non_finite,
    complete,
    is_complete,
    sensor_timeline,
)
from emberline.plans.timeline import Timeline, before, nearest_non_null, total, trailing


def group_by_window(
    df: DataFrame,
    size_ms: int,
    slide_ms: int | None = None,
    keys: Sequence[str] = ("sensor_id",),
) -> GroupedData:
    """Group by `keys`, `window_start_ms` and `window_end_ms`, using tumbling windows by default."""
    if slide_ms in (None, size_ms):
        window_start = period_start("ts_ms", size_ms)
    else:
        window_start = F.explode(sliding_window_starts("ts_ms", size_ms, slide_ms))
    return (
        df.filter(F.isnotnull("ts_ms"))
        .withColumn("window_start_ms", window_start)
        .withColumn("window_end_ms", saturating_add("window_start_ms", size_ms))
        .groupBy(*keys, "window_start_ms", "window_end_ms")
    )


def window_stats(
    readings: DataFrame, size_ms: int, slide_ms: int | None = None
) -> DataFrame:
    """Compute `temperature_aggregates`, the count `n` and `first_ts_ms` per sensor and window."""
    return group_by_window(nullify_non_finite(readings), size_ms, slide_ms).agg(
        *temperature_aggregates(),
        F.count("*").alias("n"),
        F.min("ts_ms").alias("first_ts_ms"),
    )


def sliding_max(
    readings: DataFrame, size_ms: int = 15 * SECOND, slide_ms: int = 5 * SECOND
) -> DataFrame:
    """Compute `max_temp`, `n` and `first_ts_ms` per sensor and sliding window.

    Incomplete readings are excluded.
    """
    return window_stats(complete(readings), size_ms, slide_ms).drop(
        "avg_temp", "min_temp"
    )


def cumulative_sums(
    readings: DataFrame,
    step_ms: int = MINUTE,
    cycle_ms: int = 5 * MINUTE,
    **maxima: Column,
) -> DataFrame:
    """Compute per-sensor sums and counts over windows that grow by `step_ms` and reset each cycle.

    Readings are pre-aggregated per step, so only partial sums are replicated into later windows.
    Each expression in `maxima` adds a column with its maximum over the window.
    """
    if cycle_ms % step_ms:
        raise ValueError("a cycle must be a whole number of steps")
    step_totals = group_by_window(nullify_non_finite(readings), step_ms).agg(
        *named(total=F.sum("temperature"), n=F.count("*")),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    cycle_start = period_start("window_start_ms", cycle_ms)
    step_idx = period_index(F.pmod("window_start_ms", F.lit(cycle_ms)), step_ms)
    step_offsets = F.sequence(F.lit(0), cycle_ms // step_ms - 1 - step_idx)
    return (
        step_totals.withColumn("_further", F.explode(step_offsets))
        .withColumn(
            "window_end_ms",
            saturating_add("window_end_ms", F.col("_further") * step_ms),
        )
        .groupBy("sensor_id", cycle_start.alias("window_start_ms"), "window_end_ms")
        .agg(
            *named(cumulative_temp=F.sum("total"), cumulative_count=F.sum("n")),
            *(F.max(name).alias(name) for name in maxima),
        )
    )


def smoothed_windows(readings: DataFrame, size_ms: int = 10 * SECOND) -> DataFrame:
    """Compute `smoothed`, `avg_temp`, `n` and `first_ts_ms` per sensor and tumbling window.

    `smoothed` is an exponential moving average with alpha 0.5. To avoid collecting each window
    into an array, it is computed as a weighted sum: the weight halves with each step back from
    the end of the window, and the first reading counts twice.
    """
    windowed = readings.withColumn("_window", period_start("ts_ms", size_ms))
    timeline = Timeline.of(
        windowed, ["sensor_id", "_window"], EVENT_ORDER, is_complete()
    ).upcoming(_from_end=total(F.lit(1)))
    weighted_temp = F.col("temperature") * F.pow(0.5, "_from_end")
    return group_by_window(timeline.rows, size_ms).agg(
        (F.sum(weighted_temp) + F.max_by(weighted_temp, "_from_end")).alias("smoothed"),
        F.avg("temperature").alias("avg_temp"),
        F.count("*").alias("n"),
        F.min("ts_ms").alias("first_ts_ms"),
    )


def with_session(
    timeline: Timeline, gap_ms: int, **first_row_cols: ColumnOrName
) -> Timeline:
    """Sessionise at gaps over `gap_ms` and forward-fill values from each session's first row."""
    is_same_session = get_elapsed_ms("_previous_ms", "ts_ms") <= gap_ms
    start_values = F.when(is_same_session, None).otherwise(
        F.struct(*named(**first_row_cols))
    )
    return (
        timeline.neighbours(_previous_ms=before("ts_ms"))
        .running(_session=nearest_non_null(start_values))
        .with_columns(**{name: F.col("_session")[name] for name in first_row_cols})
    )


def sensor_sessions(readings: DataFrame, gap_ms: int = 5 * SECOND) -> DataFrame:
    """Return one row per sensor session. A session ends `gap_ms` after its last reading.

    To resume a session, include one summary row with its last timestamp, its first temperature,
    its reading count as `weight` and its start time as `since_ms`.
    """
    timeline = with_session(
        sensor_timeline(readings),
        gap_ms,
        session_start_ms=column_or_default(readings, "since_ms", F.col("ts_ms")),
        first_temperature="temperature",
    )
    return timeline.rows.groupBy("sensor_id", "session_start_ms").agg(
        saturating_add(F.max("ts_ms"), gap_ms).alias("session_end_ms"),
        F.sum(column_or_default(readings, "weight", F.lit(1))).alias("n"),
        F.min("first_temperature").alias("first_temperature"),
    )


def count_windows(
    readings: DataFrame, slide_rows: int = 5, size_rows: int = 10
) -> DataFrame:
    """Emit a row every `slide_rows` readings per sensor, with the running count as `position`.

    `block_no`, `first_ts_ms`, `last_ts_ms` and `smoothed` describe the readings since the previous
    output row. `span_max` and `span_first_ts_ms` cover the last `size_rows` readings, or fewer at
    the start. To resume a count, include the most recently counted readings and set `weight` on
    the oldest to its position.
    """
    timeline = (
        sensor_timeline(readings)
        .neighbours(
            first_ts_ms=before("ts_ms", slide_rows - 1),
            span_first_ts_ms=trailing(F.min("ts_ms"), size_rows),
            span_max=trailing(F.max("temperature"), size_rows),
            _block=trailing(F.collect_list("temperature"), slide_rows),
        )
        .running(position=total(column_or_default(readings, "weight", F.lit(1))))
    )
    return timeline.rows.filter(F.col("position") % slide_rows == 0).select(
        "sensor_id",
        "position",
        period_index("position", slide_rows).alias("block_no"),
        "first_ts_ms",
        F.col("ts_ms").alias("last_ts_ms"),
        smoothed("_block").alias("smoothed"),
        "span_first_ts_ms",
        "span_max",
    )
