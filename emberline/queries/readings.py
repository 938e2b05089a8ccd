"""Row-level queries that filter, classify, route and union sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import readings as ops
from emberline.plans.scratch import create_scratch_folder
from emberline.queries.common import FINITE_READINGS_SQL, READINGS_SQL
from emberline.sources.feeds import SENSOR_READINGS
from emberline.streaming.runner import run_to_files
from emberline.streaming.views import query_readings

RANGE_ROUTE_SQL = """CASE WHEN temperature < 20 THEN 'low' WHEN temperature > 25 THEN 'high'
    WHEN temperature IS NOT NULL THEN 'normal' END"""
SEVERITY_SQL = """CASE WHEN temperature < 18 THEN 'critical'
    WHEN temperature < 20 OR temperature > 27 THEN 'error'
    WHEN temperature > 25 OR temperature < 21 THEN 'warning'
    WHEN temperature IS NOT NULL THEN 'info' END"""
ID_ROUTE_SQL = """CASE WHEN sensor_id IN ('sensor_1', 'sensor_2') THEN sensor_id
    WHEN starts_with(sensor_id, 'sensor_') THEN 'other' ELSE 'unknown' END"""


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sensor ID and temperature of each reading."""
    readings = ops.nullify_non_finite(SENSOR_READINGS.load(spark, data_dir))
    return readings.select("sensor_id", "temperature")


PROJECT_SQL = f"SELECT sensor_id, temperature FROM {READINGS_SQL}"


def format_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading as a line of text."""
    return ops.to_text_lines(SENSOR_READINGS.load(spark, data_dir))


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings above 22 degrees."""
    return ops.filter_above_threshold(SENSOR_READINGS.load(spark, data_dir), 22)


FILTER_THRESHOLD_SQL = f"SELECT * FROM {FINITE_READINGS_SQL} WHERE temperature > 22"


def expand_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a warning and the measured value for each reading above 20 degrees."""
    return ops.expand_warnings(SENSOR_READINGS.load(spark, data_dir))


def classify_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading as low, normal or high."""
    return ops.classify(SENSOR_READINGS.load(spark, data_dir)).drop("ts_ms")


CLASSIFY_LEVEL_SQL = f"""
SELECT seq, sensor_id, temperature,
    CASE WHEN temperature < 20 THEN 'low' WHEN temperature < 30 THEN 'normal' ELSE 'high' END
        AS temp_level
FROM {READINGS_SQL}"""


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep and categorise readings with a finite temperature, nullifying out-of-range values."""
    return ops.clean(SENSOR_READINGS.load(spark, data_dir))


CLEAN_READINGS_SQL = f"""
SELECT seq, sensor_id, ts_ms,
    if(r.temperature BETWEEN -50 AND 100, r.temperature, NULL) AS temperature,
    CASE WHEN r.temperature < 0 THEN 'abnormal' WHEN r.temperature < 20 THEN 'low'
        WHEN r.temperature < 30 THEN 'normal' ELSE 'high' END AS temp_category
FROM {FINITE_READINGS_SQL} r"""


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings outside the safe range with their alert level, by descending temperature."""
    return ops.threshold_alerts(SENSOR_READINGS.load(spark, data_dir))


THRESHOLD_ALERTS_SQL = f"""
SELECT *,
    CASE WHEN temperature > 35 THEN 'critical_high' WHEN temperature < 15 THEN 'critical_low'
        WHEN temperature > 30 THEN 'warning_high' ELSE 'warning_low' END AS alert_level
FROM {FINITE_READINGS_SQL} WHERE temperature > 30 OR temperature < 18"""


def split_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a route by temperature range: low, normal or high."""
    routed = ops.with_routes(SENSOR_READINGS.load(spark, data_dir))
    return routed.select(*ops.READING_COLUMNS, "range_route")


SPLIT_BY_RANGE_SQL = f"SELECT *, {RANGE_ROUTE_SQL} AS range_route FROM {READINGS_SQL}"


def severity_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading an alert severity and reason (too cold or too warm)."""
    routed = ops.with_routes(SENSOR_READINGS.load(spark, data_dir))
    return routed.select(*ops.READING_COLUMNS, "severity", "severity_reason")


SEVERITY_ROUTE_SQL = f"""
SELECT *, {SEVERITY_SQL} AS severity,
    CASE WHEN temperature < 21 THEN 'too_cold' WHEN temperature > 25 THEN 'too_warm' END
        AS severity_reason
FROM {READINGS_SQL}"""


def route_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a route by sensor ID."""
    routed = ops.with_routes(SENSOR_READINGS.load(spark, data_dir))
    return routed.select(*ops.READING_COLUMNS, "id_route")


ROUTE_BY_ID_SQL = f"SELECT *, {ID_ROUTE_SQL} AS id_route FROM {READINGS_SQL}"


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all readings with those above 22 degrees, keeping the resulting duplicates."""
    readings = SENSOR_READINGS.load(spark, data_dir)
    return ops.merge(
        ops.nullify_non_finite(readings), ops.filter_above_threshold(readings, 22)
    )


UNION_ALL_SQL = f"SELECT * FROM {READINGS_SQL} UNION ALL {FILTER_THRESHOLD_SQL}"


def merge_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed readings and their text lines into messages tagged by source."""
    readings = SENSOR_READINGS.load(spark, data_dir)
    return ops.merge_tagged(
        {"reading": ops.with_description(readings), "text": ops.to_text_lines(readings)}
    )


def stream_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select readings above 20 degrees with a SQL query on a view of the stream."""
    filtered = query_readings(
        SENSOR_READINGS.stream(spark, SENSOR_READINGS.path_in(data_dir)),
        "live_readings",
        "SELECT seq, sensor_id, temperature, event_time FROM live_readings WHERE temperature > 20",
    )
    scratch_dir = create_scratch_folder(spark, "stream_as_table")
    return run_to_files(filtered, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint")


STREAM_AS_TABLE_SQL = f"""
SELECT seq, sensor_id, temperature,
    if(ts_ms BETWEEN -62135596800000 AND 253402300799999, epoch_ms(ts_ms), NULL) AS event_time
FROM {FINITE_READINGS_SQL} WHERE temperature > 20"""
