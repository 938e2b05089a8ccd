"""Queries that export and ingest readings as JSON and CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.formats import csv_line
from emberline.jobs import payloads as jobs
from emberline.operators.payloads import LOADED
from emberline.operators.readings import merge
from emberline.queries.common import COMPLETE_READINGS_SQL, run_job
from emberline.sources.feeds import CSV_LINES, SENSOR_READINGS, TOPIC_RECORDS
from emberline.sources.tables import read_table


def decoded_sql(topic: str, time_field: str) -> str:
    """Build SQL that flags a topic's valid JSON records with `is_good` and parses their fields."""
    return f"""(
    SELECT partition_no, offset_no, payload,
        coalesce(json_type(doc) = 'OBJECT'
            AND coalesce(json_type(doc, 'sensorId'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(doc, '{time_field}'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            AND coalesce(json_type(doc, 'temperature'), 'NULL')
                IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), false) AS is_good,
        if(is_good, doc ->> 'sensorId', NULL) AS sensor_id,
        if(is_good, doc ->> '{time_field}', NULL)::BIGINT AS ts_ms,
        if(is_good, doc ->> 'temperature', NULL)::DOUBLE AS temperature
    FROM (
        SELECT *, if(json_valid(payload), payload, NULL) AS doc
        FROM topic_records WHERE topic = '{topic}'))"""


def payload_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip readings through a JSON export and return each with its record and CSV line."""
    output = run_job(jobs.export_readings, spark, SENSOR_READINGS.path_in(data_dir))
    readings_df = jobs.read_json_export(spark, f"{output}/json", f"{output}/index")
    return readings_df.withColumn("csv_line", csv_line(*jobs.VALUES))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complete readings to CSV and return the written lines."""
    output = run_job(jobs.export_csv, spark, SENSOR_READINGS.path_in(data_dir))
    return spark.read.text(output, lineSep="\n").toDF("csv_line")


CSV_EXPORT_SQL = f"""
SELECT concat_ws(',', sensor_id, ts_ms, temperature::VARCHAR::DECIMAL(38, 2)) AS csv_line
FROM {COMPLETE_READINGS_SQL}"""


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exported JSON readings and return both loaded and quarantined records."""
    source = TOPIC_RECORDS.path_in(data_dir)
    return _read_loaded_and_quarantined(
        spark, run_job(jobs.ingest_json, spark, source, on_error="quarantine")
    )


JSON_INGEST_SQL = f"""
SELECT partition_no, offset_no, if(is_good, 'loaded', 'quarantined') AS outcome, sensor_id, ts_ms,
    temperature, if(is_good, NULL, payload) AS bad_payload
FROM {decoded_sql("sensor-export", "timestamp")}"""


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded CSV lines and return each as loaded or with its rejection reason."""
    source = CSV_LINES.path_in(data_dir)
    return _read_loaded_and_quarantined(
        spark, run_job(jobs.ingest_csv, spark, source, on_error="quarantine")
    )


CSV_INGEST_SQL = r"""
SELECT line_id,
    CASE WHEN len(fields) <> 3 THEN 'bad_field_count' WHEN time IS NULL THEN 'bad_timestamp'
        WHEN degrees IS NULL OR NOT isfinite(degrees) THEN 'bad_temperature'
        ELSE 'loaded' END AS outcome,
    if(outcome = 'loaded', fields[1], NULL) AS sensor_id,
    if(outcome = 'loaded', time, NULL) AS ts_ms,
    if(outcome = 'loaded', degrees, NULL) AS temperature,
    if(outcome = 'loaded', NULL, raw_line) AS bad_line
FROM (
    SELECT *, string_split(raw_line, ',') AS fields,
        try_cast(regexp_extract(fields[2], '^[+-]?\d+$') AS BIGINT) AS time,
        try_cast(regexp_extract(fields[3], '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)
            AS DOUBLE) AS degrees
    FROM csv_lines)"""


def _read_loaded_and_quarantined(spark: SparkSession, output: str) -> DataFrame:
    return merge(
        *[read_table(spark, f"{output}/{name}") for name in (LOADED, jobs.QUARANTINED)]
    )
