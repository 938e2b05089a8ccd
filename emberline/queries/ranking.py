"""Top-N ranking and latest-record queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs.dashboards import publish_latest_records, publish_leaderboard
from emberline.operators import ranking
from emberline.operators.readings import (
    EVENT_ORDER,
    READING_COLUMNS,
    nullify_non_finite,
)
from emberline.plans.scratch import create_scratch_folder
from emberline.queries.common import (
    COMPLETE_READINGS_SQL,
    FINITE_READINGS_SQL,
    READINGS_SQL,
    floor_sql,
    run_stream,
)
from emberline.queries.statistics import LAST_ARRIVED_VALUES_SQL
from emberline.sources.feeds import SENSOR_META, SENSOR_READINGS
from emberline.sources.tables import read_table
from emberline.streaming.drills import run_in_two_increments


def sort_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor ID and temperature of the top three readings by descending temperature."""
    top_readings = ranking.hottest(SENSOR_READINGS.load(spark, data_dir), 3)
    return top_readings.select("sensor_id", "temperature")


SORT_LIMIT_SQL = f"""
SELECT sensor_id, temperature FROM {FINITE_READINGS_SQL} ORDER BY temperature DESC, seq LIMIT 3"""


def top_n_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall top three readings by temperature, with their ranks."""
    top_readings = ranking.hottest(SENSOR_READINGS.load(spark, data_dir), 3)
    return top_readings.select("rank_no", *READING_COLUMNS)


TOP_N_RANKED_SQL = f"""
SELECT (row_number() OVER (ORDER BY temperature DESC, seq))::INT AS rank_no, *
FROM {FINITE_READINGS_SQL} QUALIFY rank_no <= 3"""


def top_n_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's top two readings by temperature, with their ranks."""
    top_readings = ranking.hottest(
        SENSOR_READINGS.load(spark, data_dir), 2, ["sensor_id"]
    )
    return top_readings.select("sensor_id", "rank_no", "seq", "ts_ms", "temperature")


TOP_N_PER_KEY_SQL = f"""
SELECT sensor_id,
    (row_number() OVER (PARTITION BY sensor_id ORDER BY temperature DESC, seq))::INT AS rank_no,
    seq, ts_ms, temperature
FROM {FINITE_READINGS_SQL} QUALIFY rank_no <= 2"""


def top_n_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final streaming leaderboard of each area's top two readings by temperature."""
    source_path = SENSOR_READINGS.path_in(data_dir)
    return read_table(spark, run_stream(publish_leaderboard, spark, source_path))


TOP_N_PER_AREA_SQL = f"""
SELECT CASE WHEN sensor_id IN ('sensor_1', 'sensor_2') THEN 'east'
        WHEN sensor_id IN ('sensor_3', 'sensor_4') THEN 'west' ELSE 'south' END AS area,
    (row_number() OVER (PARTITION BY area ORDER BY temperature DESC, seq))::INT AS rank_no,
    seq, sensor_id, temperature
FROM {FINITE_READINGS_SQL} QUALIFY rank_no <= 2"""


def window_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sensors by mean temperature in each one-minute window."""
    return ranking.warmest_sensors_per_window(SENSOR_READINGS.load(spark, data_dir))


WINDOW_TOP_N_SQL = f"""
WITH means AS (
    SELECT {floor_sql(60_000)} + 60000 AS window_end_ms, sensor_id, avg(temperature) AS avg_temp
    FROM {COMPLETE_READINGS_SQL} GROUP BY ALL
)
SELECT window_end_ms,
    (row_number() OVER (
        PARTITION BY window_end_ms ORDER BY round(avg_temp, 9) DESC, sensor_id))::INT AS rank_no,
    sensor_id, avg_temp
FROM means QUALIFY rank_no <= 3"""


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by sensor, keeping the latest by event time."""
    readings = nullify_non_finite(SENSOR_READINGS.load(spark, data_dir))
    return ranking.latest(readings, ["sensor_id"], EVENT_ORDER)


DEDUP_LATEST_SQL = f"""
SELECT sensor_id, seq, ts_ms, temperature FROM {READINGS_SQL}
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms DESC NULLS LAST, seq DESC) = 1"""


def latest_record_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sensor's latest values by event time and arrival order across a job restart."""
    scratch_dir = create_scratch_folder(spark, "latest_record")

    def run_increment(input_dir: str) -> None:
        publish_latest_records(
            spark, input_dir, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"
        )

    run_in_two_increments(
        SENSOR_READINGS.load(spark, data_dir),
        "seq",
        f"{scratch_dir}/inbox",
        run_increment,
    )
    return read_table(spark, f"{scratch_dir}/output")


LATEST_RECORD_JOB_SQL = f"""
SELECT n.sensor_id, seq AS newest_seq, ts_ms AS newest_ts_ms, temperature AS newest_temperature,
    latest_ts_ms AS arrived_ts_ms, latest_temp AS arrived_temperature
FROM ({DEDUP_LATEST_SQL}) n
JOIN ({LAST_ARRIVED_VALUES_SQL}) a ON n.sensor_id IS NOT DISTINCT FROM a.sensor_id"""


def area_heat_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three workshops per area and hour by mean of valid, calibrated readings."""
    readings = SENSOR_READINGS.load(spark, data_dir)
    sensor_meta = SENSOR_META.load(spark, data_dir)
    return ranking.warmest_workshops(readings, sensor_meta)


AREA_HEAT_RANKING_SQL = f"""
WITH valid AS (
    SELECT * FROM {COMPLETE_READINGS_SQL} WHERE sensor_id <> '' AND temperature BETWEEN -50 AND 100
    QUALIFY row_number() OVER (PARTITION BY sensor_id, ts_ms ORDER BY seq) = 1
), placed AS (
    SELECT DISTINCT * FROM sensor_meta WHERE area IS NOT NULL AND workshop IS NOT NULL
), workshops AS (
    SELECT {floor_sql(3_600_000)} AS hour_start_ms, area, workshop,
        avg(temperature * CASE WHEN temperature < 20 THEN 1.02 WHEN temperature > 25 THEN 0.98
            ELSE 1 END) AS mean_calibrated,
        count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors
    FROM valid JOIN placed USING (sensor_id) GROUP BY ALL
)
SELECT hour_start_ms, area,
    (row_number() OVER (PARTITION BY hour_start_ms, area
        ORDER BY round(mean_calibrated, 9) DESC, workshop))::INT AS rank_no,
    workshop, mean_calibrated, n_readings, n_sensors
FROM workshops QUALIFY rank_no <= 3"""
