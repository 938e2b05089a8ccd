"""Per-sensor and global aggregation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import dashboards
from emberline.jobs.reports import deliver_reports
from emberline.operators import aggregates
from emberline.plans.scratch import create_scratch_folder
from emberline.queries.common import FINITE_READINGS_SQL, READINGS_SQL, run_stream
from emberline.sources.feeds import SENSOR_META, SENSOR_READINGS, USER_BEHAVIOR
from emberline.sources.tables import read_table

TEMPERATURE_AGGREGATES_SQL = "avg(temperature) AS avg_temp, max(temperature) AS max_temp, min(temperature) AS min_temp"


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and the mean, maximum and minimum temperature per sensor."""
    return aggregates.sensor_stats(SENSOR_READINGS.load(spark, data_dir))


GROUP_STATS_SQL = f"""
SELECT sensor_id, count(*) AS n_rows, count(temperature) AS n_values, {TEMPERATURE_AGGREGATES_SQL}
FROM {READINGS_SQL} GROUP BY sensor_id"""


def group_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensors whose mean exceeds 25 degrees at the end of the stream."""
    source_path = SENSOR_READINGS.path_in(data_dir)
    return read_table(
        spark, run_stream(dashboards.list_warm_sensors, spark, source_path)
    )


GROUP_HAVING_SQL = f"""
SELECT sensor_id, avg(temperature) AS avg_temp FROM {FINITE_READINGS_SQL}
GROUP BY sensor_id HAVING round(avg(temperature), 9) > 25"""


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all readings into one row, with distinct sensor count and standard deviation."""
    return aggregates.fleet_stats(SENSOR_READINGS.load(spark, data_dir))


GLOBAL_STATS_SQL = f"""
SELECT count(*) AS total_count, count(DISTINCT sensor_id) AS sensor_count, {TEMPERATURE_AGGREGATES_SQL},
    sum(temperature) AS sum_temp, stddev_pop(temperature) AS stddev_temp
FROM {READINGS_SQL}"""


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row of dashboard metrics at the end of the stream."""
    source_path = SENSOR_READINGS.path_in(data_dir)
    metrics = read_table(
        spark, run_stream(dashboards.publish_dashboard, spark, source_path)
    )
    return metrics.drop("sum_temp", "stddev_temp")


DASHBOARD_METRICS_SQL = f"""
SELECT count(*) AS total_records, count(DISTINCT sensor_id) AS active_sensors, {TEMPERATURE_AGGREGATES_SQL},
    count(*) FILTER (temperature > 30) AS high_count,
    count(*) FILTER (temperature < 20) AS low_count,
    100 * high_count / nullif(total_records, 0) AS high_percent
FROM {READINGS_SQL}"""


def above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose temperature exceeds the global mean."""
    return aggregates.above_average(SENSOR_READINGS.load(spark, data_dir))


ABOVE_AVERAGE_SQL = f"""
SELECT *, avg(temperature) OVER () AS overall_mean FROM {FINITE_READINGS_SQL}
QUALIFY temperature - overall_mean > 1e-9"""


def last_arrived_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's last non-null temperature and timestamp in arrival order."""
    return aggregates.last_arrived(SENSOR_READINGS.load(spark, data_dir))


LAST_ARRIVED_VALUES_SQL = f"""
SELECT sensor_id,
    last(temperature ORDER BY seq) FILTER (temperature IS NOT NULL) AS latest_temp,
    last(ts_ms ORDER BY seq) FILTER (ts_ms IS NOT NULL) AS latest_ts_ms
FROM {READINGS_SQL} GROUP BY sensor_id"""


def hourly_dashboard_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct sensor count, median and 95th percentile per hour."""
    return aggregates.approx_hourly_stats(SENSOR_READINGS.load(spark, data_dir))


def sql_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard reports and return the size and columns of each."""
    source_paths = [
        feed.path_in(data_dir) for feed in (SENSOR_READINGS, SENSOR_META, USER_BEHAVIOR)
    ]
    return deliver_reports(
        spark, *source_paths, create_scratch_folder(spark, "reports")
    )
