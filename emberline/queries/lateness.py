"""Queries for late and out-of-order readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import late_data
from emberline.operators import lateness
from emberline.queries.common import (
    COMPLETE_READINGS_SQL,
    floor_sql,
    run_job,
    run_stream,
)
from emberline.sources.feeds import SENSOR_READINGS
from emberline.sources.tables import read_table

ARRIVALS_SQL = f"""(
    SELECT *, {floor_sql(10_000)} AS window_start_ms, window_start_ms + 10000 AS window_end_ms,
        max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front,
        front - 5000 AS watermark_ms,
        coalesce(watermark_ms >= window_end_ms + 2000, false) AS is_late
    FROM {COMPLETE_READINGS_SQL})"""


def flag_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's watermark and flags for event-time lag over 0, 3 and 5 seconds."""
    flagged_df = lateness.flag_out_of_order(SENSOR_READINGS.load(spark, data_dir))
    return flagged_df.drop("temperature", "front_ms")


FLAG_OUT_OF_ORDER_SQL = f"""
SELECT seq, sensor_id, ts_ms, watermark_ms, greatest(front - ts_ms, 0) AS behind_ms,
    behind_ms > 0 AS behind_0s, behind_ms > 3000 AS behind_3s, behind_ms > 5000 AS behind_5s
FROM {ARRIVALS_SQL}"""


def annotate_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each reading's event timestamp and the watermark at its arrival."""
    return lateness.annotate_times(SENSOR_READINGS.load(spark, data_dir)).drop(
        "processing_time"
    )


ANNOTATE_TIMES_SQL = f"""
SELECT seq, sensor_id, ts_ms, temperature, watermark_ms,
    if(ts_ms BETWEEN -62135596800000 AND 253402300799999, epoch_ms(ts_ms), NULL) AS event_time
FROM {ARRIVALS_SQL}"""


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the readings' out-of-order delay."""
    return lateness.delay_quantiles(SENSOR_READINGS.load(spark, data_dir))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that exceeded the allowed lateness of their ten-second window."""
    return lateness.find_late_readings(SENSOR_READINGS.load(spark, data_dir)).drop(
        "window_start_ms"
    )


LATE_ROWS_SQL = f"""
SELECT seq, sensor_id, ts_ms, temperature, window_end_ms, watermark_ms
FROM {ARRIVALS_SQL} WHERE is_late"""


def window_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-second window maxima over stored readings within the allowed lateness."""
    readings_df = SENSOR_READINGS.load(spark, data_dir)
    flagged_df = lateness.with_lateness(
        readings_df, lateness.compute_window_deadlines(readings_df)
    )
    return lateness.compute_window_maxima(flagged_df.filter("NOT is_late")).drop(
        "first_seq"
    )


WINDOW_WITH_LATENESS_SQL = f"""
SELECT sensor_id, window_start_ms, window_end_ms, max(temperature) AS max_temperature,
    count(*) AS n, first(ts_ms ORDER BY seq) AS first_ts_ms,
    count(*) FILTER (watermark_ms >= window_end_ms) AS n_revising
FROM {ARRIVALS_SQL} WHERE NOT is_late GROUP BY ALL"""


def late_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's final ten-second window maxima, after all updates."""
    output = run_stream(
        late_data.keep_window_maxima, spark, SENSOR_READINGS.path_in(data_dir)
    )
    return read_table(spark, f"{output}/windows").drop("first_seq", "n_repaired")


LATE_DATA_JOB_SQL = WINDOW_WITH_LATENESS_SQL


def window_close_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ten-second window's on-time reading count and the watermark that closed it."""
    readings_df = SENSOR_READINGS.load(spark, data_dir)
    deadlines_df = lateness.compute_window_deadlines(readings_df)
    maxima_df = lateness.compute_window_maxima(
        lateness.with_lateness(readings_df, deadlines_df)
    )
    return lateness.audit_window_closures(maxima_df, deadlines_df)


WINDOW_CLOSE_AUDIT_SQL = f"""
WITH counts AS (
    SELECT sensor_id, window_start_ms, window_end_ms, count(*) AS n_on_time FROM {ARRIVALS_SQL}
    WHERE watermark_ms IS NULL OR watermark_ms < window_end_ms GROUP BY ALL
), records AS (
    SELECT seq, ts_ms - 5000 AS watermark FROM {ARRIVALS_SQL} WHERE front IS NULL OR ts_ms > front
)
SELECT counts.*, seq AS closing_seq, watermark AS closing_watermark_ms
FROM counts ASOF LEFT JOIN records ON window_end_ms <= watermark"""


def late_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ten-second maxima affected by late readings, before and after repair."""
    output = run_job(
        late_data.store_window_maxima, spark, SENSOR_READINGS.path_in(data_dir)
    )
    return late_data.repair_window_maxima(spark, output)


LATE_WINDOW_REPAIR_SQL = f"""
SELECT sensor_id, window_start_ms,
    count(*) FILTER (NOT is_late) AS n_before, max(temperature) FILTER (NOT is_late) AS max_before,
    count(*) AS n_after, max(temperature) AS max_after
FROM {ARRIVALS_SQL} GROUP BY ALL HAVING bool_or(is_late)"""
