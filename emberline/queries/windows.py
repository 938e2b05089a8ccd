"""Queries over time, session and count windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.times import MINUTE, SECOND
from emberline.functions.values import named
from emberline.jobs import event_time
from emberline.operators import windows
from emberline.operators.readings import complete
from emberline.queries.common import (
    EVENT_TIME_WINDOW_SQL,
    COMPLETE_READINGS_SQL,
    READINGS_SQL,
    floor_sql,
    run_stream,
)
from emberline.sources.feeds import SENSOR_READINGS
from emberline.streaming.revisions import get_output_names, read_results

SMOOTHED_TEMPERATURE_SQL = (
    "list_reduce(list(temperature ORDER BY ts_ms, seq), lambda a, b: (a + b) / 2)"
)
NUMBERED_READINGS_SQL = f"(SELECT *, row_number() OVER {EVENT_TIME_WINDOW_SQL} AS place FROM {COMPLETE_READINGS_SQL})"


def tumble_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean, maximum, minimum and count per one-minute tumbling window."""
    stats = windows.window_stats(SENSOR_READINGS.load(spark, data_dir), MINUTE)
    return stats.drop("first_ts_ms").withColumnRenamed("n", "data_count")


TUMBLE_STATS_SQL = f"""
SELECT sensor_id, {floor_sql(60_000)} AS window_start_ms, window_start_ms + 60000 AS window_end_ms,
    avg(temperature) AS avg_temp, max(temperature) AS max_temp, min(temperature) AS min_temp,
    count(*) AS data_count
FROM {READINGS_SQL} WHERE ts_ms IS NOT NULL GROUP BY 1, 2"""


def tumble_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean and count of complete readings per 10-second tumbling window."""
    stats = windows.window_stats(
        complete(SENSOR_READINGS.load(spark, data_dir)), 10 * SECOND
    )
    return stats.drop("max_temp", "min_temp", "first_ts_ms")


TUMBLE_COUNT_AVG_SQL = f"""
SELECT sensor_id, {floor_sql(10_000)} AS window_start_ms, window_start_ms + 10000 AS window_end_ms,
    avg(temperature) AS avg_temp, count(*) AS n
FROM {COMPLETE_READINGS_SQL} GROUP BY 1, 2"""


def tumble_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's smoothed and mean temperature per 10-second tumbling window."""
    return windows.smoothed_windows(SENSOR_READINGS.load(spark, data_dir))


TUMBLE_SMOOTHED_SQL = f"""
SELECT sensor_id, {floor_sql(10_000)} AS window_start_ms, window_start_ms + 10000 AS window_end_ms,
    {SMOOTHED_TEMPERATURE_SQL} AS smoothed, avg(temperature) AS avg_temp, count(*) AS n, min(ts_ms) AS first_ts_ms
FROM {COMPLETE_READINGS_SQL} GROUP BY 1, 2"""


def hop_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean over 10-second windows that slide every 5 seconds."""
    stats = windows.window_stats(
        SENSOR_READINGS.load(spark, data_dir), 10 * SECOND, 5 * SECOND
    )
    return stats.drop("max_temp", "min_temp", "first_ts_ms")


HOP_AVG_SQL = f"""
SELECT sensor_id, window_start_ms, window_start_ms + 10000 AS window_end_ms,
    avg(temperature) AS avg_temp, count(*) AS n
FROM (
    SELECT *, {floor_sql(5_000)} - unnest([0, 5000]) AS window_start_ms
    FROM {READINGS_SQL} WHERE ts_ms IS NOT NULL)
GROUP BY 1, 2"""


def sliding_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's maximum over 15-second windows that slide every 5 seconds."""
    return windows.sliding_max(SENSOR_READINGS.load(spark, data_dir))


SLIDING_MAX_SQL = f"""
SELECT sensor_id, window_start_ms, window_start_ms + 15000 AS window_end_ms,
    max(temperature) AS max_temp, count(*) AS n, min(ts_ms) AS first_ts_ms
FROM (SELECT *, {floor_sql(5_000)} - unnest([0, 5000, 10000]) AS window_start_ms FROM {COMPLETE_READINGS_SQL})
GROUP BY 1, 2"""


def cumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's sum and count over 5-minute cumulative windows with a 1-minute step."""
    return windows.cumulative_sums(SENSOR_READINGS.load(spark, data_dir))


CUMULATE_SQL = f"""
SELECT sensor_id, window_start_ms, window_start_ms + 60000 * minutes AS window_end_ms,
    sum(temperature) AS cumulative_temp, count(*) AS cumulative_count
FROM (
    SELECT *, {floor_sql(300_000)} AS window_start_ms, unnest([1, 2, 3, 4, 5]) AS minutes
    FROM {READINGS_SQL})
WHERE ts_ms < window_start_ms + 60000 * minutes
GROUP BY 1, 2, 3"""


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's readings into sessions, split by gaps of more than 5 seconds."""
    return windows.sensor_sessions(SENSOR_READINGS.load(spark, data_dir))


SESSION_STATS_SQL = f"""
SELECT sensor_id, min(ts_ms) AS session_start_ms, max(ts_ms) + 5000 AS session_end_ms,
    count(*) AS n, first(temperature ORDER BY ts_ms, seq) AS first_temperature
FROM (
    SELECT *, count(*) FILTER (gap > 5000) OVER {EVENT_TIME_WINDOW_SQL} AS session_no
    FROM (SELECT *, ts_ms - lag(ts_ms) OVER {EVENT_TIME_WINDOW_SQL} AS gap FROM {COMPLETE_READINGS_SQL}))
GROUP BY sensor_id, session_no"""


def count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate count windows, emitting a row at every fifth reading of a sensor.

    Each row has the smoothed value of the last five readings and the maximum of the last ten.
    """
    return windows.count_windows(SENSOR_READINGS.load(spark, data_dir)).select(
        "sensor_id",
        "block_no",
        "first_ts_ms",
        "last_ts_ms",
        "smoothed",
        *named(max_of_ten="span_max"),
    )


COUNT_WINDOWS_SQL = f"""
SELECT * EXCLUDE (block_max),
    max(block_max) OVER (PARTITION BY sensor_id ORDER BY block_no ROWS 1 PRECEDING) AS max_of_ten
FROM (
    SELECT sensor_id, (place + 4) // 5 AS block_no, min(ts_ms) AS first_ts_ms,
        max(ts_ms) AS last_ts_ms, {SMOOTHED_TEMPERATURE_SQL} AS smoothed, max(temperature) AS block_max
    FROM {NUMBERED_READINGS_SQL} GROUP BY 1, 2 HAVING count(*) = 5)"""


def window_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregates for every window type at the end of the sensor stream."""
    output_path = run_stream(
        event_time.summarise_windows, spark, SENSOR_READINGS.path_in(data_dir)
    )
    output_names = get_output_names(event_time.WINDOWS)
    return read_results(spark, output_path, *output_names, end_of_input=True).select(
        "kind", "sensor_id", "window_start", "window_end", "n", "first_ts_ms", "figure"
    )


WINDOW_SUMMARY_JOB_SQL = f"""
WITH tumbling AS ({TUMBLE_SMOOTHED_SQL}), blocks AS ({COUNT_WINDOWS_SQL})
SELECT 'mean' AS kind, sensor_id, window_start_ms AS window_start, window_end_ms AS window_end, n,
    first_ts_ms, avg_temp AS figure
FROM tumbling
UNION ALL
SELECT 'smoothed', sensor_id, window_start_ms, window_end_ms, n, first_ts_ms, smoothed FROM tumbling
UNION ALL
SELECT 'sliding_max', sensor_id, window_start_ms, window_end_ms, n, first_ts_ms, max_temp
FROM ({SLIDING_MAX_SQL})
UNION ALL
SELECT 'session', sensor_id, session_start_ms, session_end_ms, n, session_start_ms,
    first_temperature
FROM ({SESSION_STATS_SQL})
UNION ALL
SELECT 'count_smoothed', sensor_id, 5 * block_no - 4, 5 * block_no, 5, first_ts_ms, smoothed
FROM blocks
UNION ALL
SELECT 'count_max', sensor_id, greatest(5 * block_no - 9, 1), 5 * block_no, least(5 * block_no, 10),
    min(first_ts_ms) OVER (PARTITION BY sensor_id ORDER BY block_no ROWS 1 PRECEDING), max_of_ten
FROM blocks"""
