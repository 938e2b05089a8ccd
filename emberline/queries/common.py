"""Job runners and SQL fragments shared by the predefined queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from emberline.plans.scratch import create_scratch_folder

READINGS_SQL = """(
    SELECT seq, sensor_id, ts_ms, if(isfinite(temperature), temperature, NULL) AS temperature
    FROM sensor_readings)"""
FINITE_READINGS_SQL = "(SELECT * FROM sensor_readings WHERE isfinite(temperature))"
COMPLETE_READINGS_SQL = f"(SELECT * FROM {FINITE_READINGS_SQL} WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL)"
EVENT_TIME_WINDOW_SQL = "(PARTITION BY sensor_id ORDER BY ts_ms, seq)"
VIOLATION_SQL = """CASE
    WHEN sensor_id IS NULL OR sensor_id = '' THEN 'missing_id'
    WHEN temperature IS NULL OR NOT isfinite(temperature) THEN 'missing_temperature'
    WHEN temperature < -50 OR temperature > 100 THEN 'out_of_range' END"""


def floor_sql(period_ms: int, time_col: str = "ts_ms") -> str:
    """Return SQL that floors a timestamp to the start of its period, including before 1970."""
    return f"({time_col} - ({time_col} % {period_ms} + {period_ms}) % {period_ms})"


def run_job(
    job: Callable[..., object], spark: SparkSession, *sources: str, **settings
) -> str:
    """Run a batch job with a new output folder and return the output path."""
    output_path = f"{create_scratch_folder(spark, job.__name__)}/output"
    job(spark, *sources, output_path, **settings)
    return output_path


def run_stream(
    job: Callable[..., object], spark: SparkSession, *sources: str, **settings
) -> str:
    """Run a streaming job to the end of its input and return the output path.

    Each run uses new output and checkpoint folders.
    """
    folder = create_scratch_folder(spark, job.__name__)
    job(spark, *sources, f"{folder}/output", f"{folder}/checkpoint", **settings)
    return f"{folder}/output"
