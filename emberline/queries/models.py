"""Queries that fit and apply statistical and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.models import baselines, timeout_risk
from emberline.models.clusters import cluster_profiles
from emberline.operators.orders import get_first_create_events
from emberline.queries.common import FINITE_READINGS_SQL
from emberline.sources.feeds import ORDER_EVENTS, SENSOR_READINGS, STORED_HISTORY


def baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new readings that are z-score outliers against their sensor's historical baseline."""
    baselines_df = baselines.fit_baselines(STORED_HISTORY.load(spark, data_dir))
    return baselines.find_anomalies(
        SENSOR_READINGS.load(spark, data_dir), baselines_df
    ).select(
        "seq", "sensor_id", "temperature", "baseline_mean", "baseline_stddev", "z_score"
    )


BASELINE_ANOMALIES_SQL = f"""
WITH baselines AS (
    SELECT sensor_id, avg(temperature) AS baseline_mean, stddev_pop(temperature) AS baseline_stddev
    FROM stored_history WHERE temperature BETWEEN -50 AND 100
    GROUP BY sensor_id HAVING count(*) >= 10 AND count(DISTINCT temperature) > 1
)
SELECT seq, sensor_id, temperature, baseline_mean, baseline_stddev,
    (temperature - baseline_mean) / baseline_stddev AS z_score
FROM {FINITE_READINGS_SQL} JOIN baselines USING (sensor_id) WHERE abs(round(z_score, 6)) > 3"""


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by temperature level and spread."""
    return cluster_profiles(
        baselines.compute_sensor_profiles(SENSOR_READINGS.load(spark, data_dir))
    )


def order_timeout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict timeout risk for the last day's orders with a model trained on earlier days."""
    orders_df = get_first_create_events(ORDER_EVENTS.load(spark, data_dir))
    return timeout_risk.backtest_last_day(
        timeout_risk.build_timeout_examples(orders_df)
    )
