"""Queries that load and maintain stored tables, using copies so the inputs are not modified."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.values import finite_or_null, first_match, named
from emberline.jobs import database as jobs
from emberline.operators.readings import merge
from emberline.plans.scratch import create_scratch_folder
from emberline.queries.common import (
    COMPLETE_READINGS_SQL,
    FINITE_READINGS_SQL,
    READINGS_SQL,
    floor_sql,
    run_stream,
)
from emberline.queries.payloads import CSV_INGEST_SQL
from emberline.sources.feeds import (
    CSV_LINES,
    READING_CORRECTIONS,
    SENSOR_READINGS,
    STORED_HISTORY,
    STORED_LATEST,
)
from emberline.sources.tables import FolderTable, read_table
from emberline.streaming.drills import fail_once_options, run_in_two_increments

VALUES = ("sensor_id", "ts_ms", "temperature")
RETENTION_CUTOFF_MS = int(datetime(2020, 12, 25, tzinfo=UTC).timestamp()) * 1_000
IS_STORABLE_SQL = (
    "length(sensor_id) BETWEEN 1 AND 50 AND temperature BETWEEN -50 AND 100"
)


def database_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream and return each sensor's latest value, upsert outcome and history count."""
    scratch_dir = create_scratch_folder(spark, "database_load")
    initial_latest_df = STORED_LATEST.load(spark, data_dir)
    history = _create_working_copy(
        STORED_HISTORY.load(spark, data_dir), f"{scratch_dir}/history"
    )
    latest = _create_working_copy(initial_latest_df, f"{scratch_dir}/latest")
    source = SENSOR_READINGS.path_in(data_dir)
    quarantine = f"{scratch_dir}/quarantine"
    checkpoint = f"{scratch_dir}/checkpoint"
    jobs.load_database(spark, source, history, latest, quarantine, checkpoint)

    source_flags_df = merge(
        history.read(until=1).select("sensor_id", F.lit(1).alias("stored")),
        history.read(since=1).select("sensor_id", F.lit(1).alias("appended")),
        initial_latest_df.select("sensor_id", F.lit(1).alias("known")),
    )
    outcome = first_match(
        [(F.count("known") == 0, "inserted"), (F.count("appended") > 0, "updated")],
        "kept",
    )
    outcomes_df = source_flags_df.groupBy("sensor_id").agg(
        *named(outcome=outcome, history_rows=F.count("stored") + F.count("appended"))
    )
    return latest.read().select(*VALUES).join(outcomes_df, "sensor_id")


DATABASE_LOAD_JOB_SQL = f"""
WITH arrived AS (
    SELECT sensor_id, arg_max(ts_ms, seq) AS ts_ms, arg_max(temperature, seq) AS temperature,
        count(*) AS n
    FROM {COMPLETE_READINGS_SQL} WHERE {IS_STORABLE_SQL} GROUP BY sensor_id
), earlier AS (
    SELECT sensor_id, count(*) AS n FROM stored_history GROUP BY sensor_id
)
SELECT sensor_id, coalesce(a.ts_ms, s.ts_ms) AS ts_ms,
    coalesce(a.temperature, s.temperature) AS temperature,
    CASE WHEN s.ts_ms IS NULL THEN 'inserted' WHEN a.n > 0 THEN 'updated' ELSE 'kept' END
        AS outcome,
    coalesce(a.n, 0) + coalesce(e.n, 0) AS history_rows
FROM stored_latest s FULL JOIN arrived a USING (sensor_id) LEFT JOIN earlier e USING (sensor_id)"""


def history_append_once_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after a streaming append that replays an already written batch."""
    scratch_dir = create_scratch_folder(spark, "history_append")
    stored_df = STORED_HISTORY.load(spark, data_dir).withColumn(
        "seq", F.lit(None).cast("bigint")
    )
    history = _create_working_copy(stored_df, f"{scratch_dir}/history")
    source = SENSOR_READINGS.path_in(data_dir)
    jobs.append_history(
        spark, source, history, f"{scratch_dir}/checkpoint", fail_once_options()
    )
    origin = F.when(F.isnull("seq"), "stored").otherwise("stream")
    origin_cols = named(origin=origin, origin_id=F.coalesce("seq", "history_id"))
    return history.read().select(*origin_cols, *VALUES)


HISTORY_APPEND_ONCE_JOB_SQL = f"""
SELECT 'stored' AS origin, history_id AS origin_id, sensor_id, ts_ms, temperature
FROM stored_history
UNION ALL
SELECT 'stream', * FROM {COMPLETE_READINGS_SQL} WHERE length(sensor_id) <= 50"""


def history_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections feed and return the history with corrected rows flagged."""
    scratch_dir = create_scratch_folder(spark, "history_correction")
    history = _create_working_copy(
        STORED_HISTORY.load(spark, data_dir), f"{scratch_dir}/history"
    )
    corrected_df = jobs.correct_history(
        spark, READING_CORRECTIONS.path_in(data_dir), history
    )
    flags_df = corrected_df.select("history_id", F.lit(True).alias("mark"))
    flagged_df = history.read().join(flags_df, "history_id", "left")
    return flagged_df.select(
        "history_id", *VALUES, F.isnotnull("mark").alias("was_corrected")
    )


HISTORY_CORRECTION_JOB_SQL = """
WITH final AS (
    SELECT sensor_id, ts_ms, arg_max(temperature, seq) AS corrected
    FROM reading_corrections WHERE isfinite(temperature) GROUP BY ALL
)
SELECT history_id, sensor_id, ts_ms, coalesce(corrected, temperature) AS temperature,
    corrected IS NOT NULL AS was_corrected
FROM stored_history LEFT JOIN final USING (sensor_id, ts_ms)"""


def correction_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after streaming corrections into it, with one restart from checkpoint."""
    scratch_dir = create_scratch_folder(spark, "correction_stream")
    stored_df = STORED_HISTORY.load(spark, data_dir)
    null_seq = F.lit(None).cast("bigint")
    history = _create_working_copy(
        stored_df.withColumn("correction_seq", null_seq), f"{scratch_dir}/history"
    )

    def apply_corrections(input_dir: str) -> None:
        jobs.follow_corrections(spark, input_dir, history, f"{scratch_dir}/checkpoint")

    run_in_two_increments(
        READING_CORRECTIONS.load(spark, data_dir),
        "seq",
        f"{scratch_dir}/inbox",
        apply_corrections,
    )
    return history.read()


CORRECTION_STREAM_JOB_SQL = """
WITH final AS (
    SELECT sensor_id, ts_ms, arg_max(temperature, seq) AS corrected, max(seq) AS correction_seq
    FROM reading_corrections WHERE isfinite(temperature) GROUP BY ALL
)
SELECT history_id, sensor_id, ts_ms, coalesce(corrected, temperature) AS temperature,
    make_timestamp(epoch_us(h.created_at)) AS created_at, correction_seq
FROM stored_history h LEFT JOIN final USING (sensor_id, ts_ms)"""


def history_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, roll up old readings and return the 'raw' and 'hourly' tiers."""
    scratch_dir = create_scratch_folder(spark, "history_retention")
    history = _create_working_copy(
        STORED_HISTORY.load(spark, data_dir), f"{scratch_dir}/history"
    )
    hourly = FolderTable(spark, f"{scratch_dir}/hourly")
    jobs.condense_history(
        spark, history, hourly, RETENTION_CUTOFF_MS, f"{scratch_dir}/journal"
    )
    metric_cols = dict.fromkeys(
        ("avg_temp", "max_temp", "min_temp"), finite_or_null("temperature")
    )
    tiers_df = merge(
        history.read().withColumns(
            {"tier": F.lit("raw"), "n": F.lit(1), **metric_cols}
        ),
        hourly.read().withColumn("tier", F.lit("hourly")),
    )
    return tiers_df.select(
        "tier", "sensor_id", "ts_ms", "history_id", "n", *metric_cols
    )


HISTORY_RETENTION_JOB_SQL = f"""
WITH readings AS (
    SELECT sensor_id, ts_ms AS at_ms, min(history_id) AS id,
        ts_ms >= {RETENTION_CUTOFF_MS} AS is_raw,
        if(isfinite(temperature), temperature, NULL) AS value
    FROM stored_history GROUP BY sensor_id, ts_ms, temperature
)
SELECT if(is_raw, 'raw', 'hourly') AS tier, sensor_id,
    if(is_raw, at_ms, {floor_sql(3_600_000, "at_ms")}) AS ts_ms, if(is_raw, id, NULL) AS history_id,
    count(*) AS n, avg(value) AS avg_temp, max(value) AS max_temp, min(value) AS min_temp
FROM readings GROUP BY ALL"""


def csv_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in the history from uploaded CSV lines and return the inserted readings."""
    scratch_dir = create_scratch_folder(spark, "csv_backfill")
    history = _create_working_copy(
        STORED_HISTORY.load(spark, data_dir), f"{scratch_dir}/history"
    )
    source = CSV_LINES.path_in(data_dir)
    return jobs.backfill_history(spark, source, history, f"{scratch_dir}/quarantine")


CSV_BACKFILL_MERGE_SQL = f"""
SELECT sensor_id, ts_ms, temperature, line_id
FROM ({CSV_INGEST_SQL}) ANTI JOIN stored_history USING (sensor_id, ts_ms)
WHERE {IS_STORABLE_SQL}
QUALIFY row_number() OVER (PARTITION BY sensor_id, ts_ms ORDER BY line_id) = 1"""


def stats_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-sensor statistics table at the end of the stream."""
    output = run_stream(
        jobs.maintain_sensor_stats, spark, SENSOR_READINGS.path_in(data_dir)
    )
    return read_table(spark, output).drop("update_time")


STATS_TABLE_JOB_SQL = f"""
SELECT sensor_id, avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
    min(temperature) AS min_temperature, count(*) AS data_count
FROM {READINGS_SQL} WHERE sensor_id IS NOT NULL GROUP BY sensor_id"""


def insert_select_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert streamed readings above 25 degrees into a declared table and return its rows."""
    scratch_dir = create_scratch_folder(spark, "insert_select")
    source = SENSOR_READINGS.path_in(data_dir)
    return jobs.insert_warm_readings(
        spark, source, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"
    )


INSERT_SELECT_JOB_SQL = (
    f"SELECT sensor_id, temperature FROM {FINITE_READINGS_SQL} WHERE temperature > 25"
)


def _create_working_copy(df: DataFrame, path: str) -> FolderTable:
    table = FolderTable(df.sparkSession, path)
    table.append(df)
    return table
