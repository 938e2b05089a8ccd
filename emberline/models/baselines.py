"""Per-sensor temperature baselines and z-score anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.labels import is_plausible
from emberline.functions.values import named
from emberline.operators.readings import filter_finite
from emberline.plans.joins import join_skewed

Z_SCORE_DECIMALS = 6


def compute_sensor_profiles(readings: DataFrame) -> DataFrame:
    """Aggregate plausible readings per sensor into `mean_temp`, `stddev_temp`, `n` and `varies`."""
    return (
        readings.filter(F.isnotnull("sensor_id") & is_plausible("temperature"))
        .groupBy("sensor_id")
        .agg(
            *named(
                mean_temp=F.avg("temperature"),
                stddev_temp=F.stddev_pop("temperature"),
                n=F.count("*"),
                varies=F.min("temperature") < F.max("temperature"),
            )
        )
    )


def fit_baselines(history: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute `baseline_mean` and `baseline_stddev` per sensor.

    Sensors with fewer than `min_readings` plausible readings or zero variance are excluded.
    """
    return (
        compute_sensor_profiles(history)
        .filter((F.col("n") >= min_readings) & F.col("varies"))
        .select(
            "sensor_id",
            *named(baseline_mean="mean_temp", baseline_stddev="stddev_temp"),
        )
    )


def find_anomalies(
    readings: DataFrame, baselines: DataFrame, max_z: float = 3.0
) -> DataFrame:
    """Return readings more than `max_z` standard deviations from their baseline, with `z_score`."""
    z_score = F.try_divide(
        F.col("temperature") - F.col("baseline_mean"), "baseline_stddev"
    )
    return (
        join_skewed(filter_finite(readings), baselines, ["sensor_id"])
        .withColumn("z_score", z_score)
        .filter(
            (F.abs("z_score") > max_z)
            & (F.round(F.abs("z_score"), Z_SCORE_DECIMALS) > max_z)
        )
    )
