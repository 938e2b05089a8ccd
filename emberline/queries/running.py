"""Queries that add running statistics to each reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.values import named
from emberline.jobs import event_time, monitoring
from emberline.operators import running
from emberline.operators.readings import READING_COLUMNS
from emberline.plans.scratch import create_scratch_folder
from emberline.queries.common import (
    EVENT_TIME_WINDOW_SQL,
    COMPLETE_READINGS_SQL,
    READINGS_SQL,
    run_stream,
)
from emberline.sources.feeds import SENSOR_READINGS
from emberline.sources.tables import read_table
from emberline.streaming.drills import run_in_two_increments
from emberline.streaming.revisions import read_results

ARRIVAL_WINDOW_SQL = "(PARTITION BY sensor_id ORDER BY seq)"
BASE_COLUMNS = ("seq", "sensor_id", "temperature")
BAND_COUNT_COLUMNS = ("n_low", "n_mid", "n_high")
SPELL_COLUMNS = ("spell_n", "spell_mean", "spell_seconds")


def running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's running count, mean and maximum in event-time order."""
    return running.running_stats(SENSOR_READINGS.load(spark, data_dir)).drop(
        "temperature"
    )


RUNNING_STATS_SQL = f"""
SELECT *, min(ts_ms) OVER (PARTITION BY sensor_id, running_max) AS max_ts_ms
FROM (
    SELECT seq, sensor_id, ts_ms, count(*) OVER w AS running_n,
        avg(temperature) OVER w AS running_mean, max(temperature) OVER w AS running_max
    FROM {COMPLETE_READINGS_SQL} WINDOW w AS {EVENT_TIME_WINDOW_SQL})"""


def lag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference and percentage change from each sensor's previous reading."""
    return running.trend(SENSOR_READINGS.load(spark, data_dir)).drop("ts_ms")


LAG_TREND_SQL = f"""
SELECT seq, sensor_id, temperature, lag(temperature) OVER {EVENT_TIME_WINDOW_SQL} AS prev_temp,
    temperature - prev_temp AS temp_change,
    if(prev_temp IS NULL, 0, temp_change / nullif(prev_temp, 0) * 100) AS change_rate
FROM {READINGS_SQL} WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL"""


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add up to three of the sensor's most recent temperatures to each reading, oldest first."""
    recent = running.with_recent_temperatures(SENSOR_READINGS.load(spark, data_dir), 3)
    recent_columns = [
        F.get("recent", index).alias(f"recent_{index + 1}") for index in range(3)
    ]
    return recent.select("seq", "sensor_id", *recent_columns)


RECENT_READINGS_SQL = f"""
SELECT seq, sensor_id, recent[1] AS recent_1, recent[2] AS recent_2, recent[3] AS recent_3
FROM (
    SELECT *, list(temperature) OVER (w ROWS 2 PRECEDING) AS recent
    FROM {COMPLETE_READINGS_SQL} WINDOW w AS {EVENT_TIME_WINDOW_SQL})"""


def running_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed readings with recent values, band counts, alerts and session statistics."""
    output_path = run_stream(
        event_time.track_running_state, spark, SENSOR_READINGS.path_in(data_dir)
    )
    return read_results(spark, output_path, "statistics", end_of_input=True).select(
        *BASE_COLUMNS,
        "previous_1",
        "previous_2",
        "running_max",
        "running_mean",
        *BAND_COUNT_COLUMNS,
        "change_alert",
        *SPELL_COLUMNS,
    )


RUNNING_STATE_JOB_SQL = f"""
SELECT seq, sensor_id, temperature,
    lag(temperature) OVER w AS previous_1, lag(temperature, 2) OVER w AS previous_2,
    max(temperature) OVER w AS running_max, avg(temperature) OVER w AS running_mean,
    count(*) FILTER (temperature < 20) OVER w AS n_low,
    count(*) FILTER (temperature >= 20 AND temperature < 25) OVER w AS n_mid,
    count(*) FILTER (temperature >= 25) OVER w AS n_high,
    if(abs(temperature - previous_1) > 1 AND gap < 3600000, temperature - previous_1, NULL)
        AS change_alert,
    count(*) OVER spell AS spell_n, avg(temperature) OVER spell AS spell_mean,
    (ts_ms - min(ts_ms) OVER spell) // 1000 AS spell_seconds
FROM (
    SELECT *, count(*) FILTER (gap >= 600000) OVER {EVENT_TIME_WINDOW_SQL} AS spell_no
    FROM (SELECT *, ts_ms - lag(ts_ms) OVER {EVENT_TIME_WINDOW_SQL} AS gap FROM {COMPLETE_READINGS_SQL}))
WINDOW w AS {EVENT_TIME_WINDOW_SQL}, spell AS (PARTITION BY sensor_id, spell_no ORDER BY ts_ms, seq)"""


def running_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's running counts of low, mid and high readings in batch mode."""
    return running.running_histogram(SENSOR_READINGS.load(spark, data_dir)).drop(
        "ts_ms"
    )


RUNNING_HISTOGRAM_SQL = f"""
SELECT seq, sensor_id, temperature, n_low, n_mid, n_high FROM ({RUNNING_STATE_JOB_SQL})"""


def change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that differ from the sensor's previous reading by more than one degree.

    Runs in batch mode and only compares readings taken less than an hour apart.
    """
    return running.change_alerts(SENSOR_READINGS.load(spark, data_dir)).drop("ts_ms")


CHANGE_ALERTS_SQL = f"""
SELECT seq, sensor_id, temperature, change_alert FROM ({RUNNING_STATE_JOB_SQL})
WHERE change_alert IS NOT NULL"""


def expiring_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count, mean and duration of each sensor session in batch mode.

    A session expires after ten minutes of inactivity.
    """
    return running.expiring_stats(SENSOR_READINGS.load(spark, data_dir)).drop("ts_ms")


EXPIRING_STATS_SQL = f"""
SELECT seq, sensor_id, temperature, spell_n, spell_mean, spell_seconds
FROM ({RUNNING_STATE_JOB_SQL})"""


def sensor_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed readings with an `is_warm` flag and the sensor's running maximum."""
    output_path = run_stream(
        monitoring.monitor_sensors, spark, SENSOR_READINGS.path_in(data_dir)
    )
    return read_table(spark, f"{output_path}/hottest").select(
        *READING_COLUMNS, "is_warm", *named(max_temperature="max_so_far"), "max_ts_ms"
    )


SENSOR_MONITOR_JOB_SQL = f"""
SELECT *, first(ts_ms) OVER (PARTITION BY sensor_id, max_temperature ORDER BY seq) AS max_ts_ms
FROM (
    SELECT *, temperature > 22 AS is_warm, max(temperature) OVER {ARRIVAL_WINDOW_SQL} AS max_temperature
    FROM {COMPLETE_READINGS_SQL})"""


def recoverable_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sensor's running maximum and count across a job restart."""
    scratch_dir = create_scratch_folder(spark, "recoverable_stats")

    def run_increment(input_dir: str) -> None:
        monitoring.track_running_maxima(
            spark, input_dir, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"
        )

    run_in_two_increments(
        SENSOR_READINGS.load(spark, data_dir),
        "seq",
        f"{scratch_dir}/inbox",
        run_increment,
    )
    return read_table(spark, f"{scratch_dir}/output").select(
        *BASE_COLUMNS, "max_so_far", "n_so_far"
    )


RECOVERABLE_STATS_JOB_SQL = f"""
SELECT seq, sensor_id, temperature, max(temperature) OVER w AS max_so_far,
    count(*) OVER w AS n_so_far
FROM {COMPLETE_READINGS_SQL} WINDOW w AS {ARRIVAL_WINDOW_SQL}"""
