"""Windowing and deduplication using Spark's watermark, for streams that may drop late data.

These operators keep little state and, in append mode, emit each result once. Use them when latency
matters more than completeness; use `revisions` for results that must count every event.
Spark's watermark starts at the epoch, so events from before 1970 are always treated as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from emberline.functions.times import event_time
from emberline.functions.values import named
from emberline.operators.aggregates import temperature_aggregates
from emberline.operators.readings import nullify_non_finite


def with_event_time(
    readings: DataFrame, watermark_delay: str = "5 seconds"
) -> DataFrame:
    """Add a watermarked `event_time` column and drop readings where it is null."""
    events = nullify_non_finite(readings).withColumn("event_time", event_time("ts_ms"))
    return events.dropna(subset="event_time").withWatermark(
        "event_time", watermark_delay
    )


def without_resends(events: DataFrame) -> DataFrame:
    """Deduplicate readings by sensor and timestamp within the watermark delay."""
    return events.dropDuplicatesWithinWatermark(["sensor_id", "ts_ms"])


def window_stats(
    events: DataFrame, duration: str, slide: str | None = None
) -> DataFrame:
    """Compute `temperature_aggregates` and count `n` per sensor and tumbling or sliding window."""
    window = F.window("event_time", duration, slide or duration)
    return _aggregate_windows(events.groupBy("sensor_id", window.alias("window")))


def session_stats(events: DataFrame, gap: str = "5 seconds") -> DataFrame:
    """Compute `temperature_aggregates` and count `n` per sensor and session window.

    A session ends `gap` after its last reading.
    """
    window = F.session_window("event_time", gap)
    return _aggregate_windows(events.groupBy("sensor_id", window.alias("window")))


def _aggregate_windows(grouped: GroupedData) -> DataFrame:
    stats_df = grouped.agg(*temperature_aggregates(), F.count("*").alias("n"))
    bounds = named(
        window_start_ms=F.unix_millis("window.start"),
        window_end_ms=F.unix_millis("window.end"),
    )
    return stats_df.select("sensor_id", *bounds, *stats_df.columns[2:])
