"""Data quality queries for sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.jobs import routing
from emberline.operators.enrichment import with_sensor_info
from emberline.operators.quality import VERDICTS, daily_health
from emberline.plans.scratch import create_scratch_folder
from emberline.queries.common import READINGS_SQL, VIOLATION_SQL, run_job, run_stream
from emberline.queries.readings import ID_ROUTE_SQL, RANGE_ROUTE_SQL, SEVERITY_SQL
from emberline.sources.feeds import SENSOR_INFO, SENSOR_READINGS
from emberline.sources.tables import FolderTable, read_tables

READING_VERDICTS_SQL = f"""(
    SELECT *, CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN seq > first_seq THEN 'duplicate'
        ELSE 'valid' END AS verdict
    FROM (
        SELECT *, min(seq) OVER (PARTITION BY sensor_id, ts_ms, reason) AS first_seq
        FROM (SELECT *, {VIOLATION_SQL} AS reason FROM {READINGS_SQL})))"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading as valid, invalid with a reason, or a duplicate of an earlier one."""
    output = run_job(routing.split_by_quality, spark, SENSOR_READINGS.path_in(data_dir))
    classified_df = read_tables(spark, output, "verdict", VERDICTS)
    return classified_df.select("seq", "verdict", "reason", "duplicate_of")


QUALITY_GATE_SQL = f"""
SELECT seq, verdict, reason, if(verdict = 'duplicate', first_seq, NULL) AS duplicate_of
FROM {READING_VERDICTS_SQL}"""


def reading_router_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, severity, quality and ID routes of each streamed reading."""
    output = run_stream(
        routing.route_readings, spark, SENSOR_READINGS.path_in(data_dir)
    )
    routed_df = read_tables(spark, output, "quality", VERDICTS)
    return routed_df.select(
        "seq", "sensor_id", "range_route", "severity", "quality", "id_route"
    )


READING_ROUTER_JOB_SQL = f"""
SELECT seq, sensor_id, {RANGE_ROUTE_SQL} AS range_route, {SEVERITY_SQL} AS severity, verdict AS quality,
    {ID_ROUTE_SQL} AS id_route
FROM {READING_VERDICTS_SQL}"""


def strict_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load and return the violations per rule and the loaded row count."""
    target = FolderTable(spark, f"{create_scratch_folder(spark, 'strict_load')}/output")
    try:
        report_df = routing.load_strictly(
            spark, SENSOR_READINGS.path_in(data_dir), target
        )
    except routing.InvalidReadingsError as exc:
        report_df = exc.verdict
    n_loaded = target.read().count() if target.exists() else 0
    return report_df.withColumn("n_loaded", F.lit(n_loaded).cast("bigint"))


STRICT_LOAD_JOB_SQL = f"""
WITH checked AS (SELECT seq, {VIOLATION_SQL} AS reason FROM sensor_readings)
SELECT rule_name, count(seq) AS n_violations, min(seq) AS first_seq,
    (SELECT if(count(reason) = 0, count(*), 0) FROM checked) AS n_loaded
FROM (VALUES ('missing_id'), ('missing_temperature'), ('out_of_range')) rules(rule_name)
LEFT JOIN checked ON reason = rule_name
GROUP BY rule_name"""


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of invalid and duplicate readings, alerts and silences per sensor."""
    health_df = daily_health(SENSOR_READINGS.load(spark, data_dir))
    sensor_names_df = SENSOR_INFO.load(spark, data_dir).select(
        "sensor_id", "sensor_name"
    )
    report_df = with_sensor_info(health_df, sensor_names_df)
    return report_df.select(
        *health_df.columns[:2], "display_name", *health_df.columns[2:]
    )


SENSOR_HEALTH_REPORT_SQL = f"""
WITH dated AS (
    SELECT *, epoch_ms(ts_ms)::DATE AS utc_day FROM {READING_VERDICTS_SQL}
    WHERE sensor_id <> '' AND ts_ms IS NOT NULL
), spaced AS (
    SELECT *,
        ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id, utc_day, verdict ORDER BY ts_ms) AS gap
    FROM dated
)
SELECT sensor_id, utc_day, coalesce(sensor_name, 'unknown') AS display_name,
    count(*) FILTER (verdict = 'valid') AS n_valid,
    count(*) FILTER (verdict = 'invalid') AS n_invalid,
    count(*) FILTER (verdict = 'duplicate') AS n_duplicate,
    count(*) FILTER (verdict = 'valid' AND (temperature > 30 OR temperature < 18)) AS n_alerts,
    count(*) FILTER (verdict = 'valid' AND gap > 10000) AS n_silences,
    max(gap) FILTER (verdict = 'valid') AS longest_gap_ms
FROM spaced LEFT JOIN sensor_info USING (sensor_id)
GROUP BY ALL"""
