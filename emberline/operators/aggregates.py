"""Per-sensor and fleet-wide statistics. All use partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import HOUR, period_start
from emberline.functions.values import COMPARISON_DECIMALS, round_for_comparison, named
from emberline.operators.readings import nullify_non_finite, complete, filter_finite


def temperature_aggregates() -> list[Column]:
    """Return the aggregate expressions `avg_temp`, `max_temp` and `min_temp`."""
    return [
        F.avg("temperature").alias("avg_temp"),
        F.max("temperature").alias("max_temp"),
        F.min("temperature").alias("min_temp"),
    ]


def sensor_stats(readings: DataFrame) -> DataFrame:
    """Compute `n_rows`, `n_values` and `temperature_aggregates` per sensor (batch or streaming)."""
    return (
        nullify_non_finite(readings)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("temperature").alias("n_values"),
            *temperature_aggregates(),
        )
    )


def warm_sensors(stats: DataFrame, threshold: float = 25) -> DataFrame:
    """Filter `sensor_stats` output to sensors whose mean temperature exceeds the threshold."""
    return stats.filter(round_for_comparison("avg_temp") > threshold).select(
        "sensor_id", "avg_temp"
    )


def fleet_stats(readings: DataFrame) -> DataFrame:
    """Aggregate all readings into one row, with the exact sensor count and standard deviation."""
    return nullify_non_finite(readings).agg(
        F.count("*").alias("total_count"),
        F.count_distinct("sensor_id").alias("sensor_count"),
        *temperature_aggregates(),
        F.sum("temperature").alias("sum_temp"),
        F.stddev_pop("temperature").alias("stddev_temp"),
    )


def dashboard_partial_aggregates(
    readings: DataFrame, low: float = 20, high: float = 30
) -> DataFrame:
    """Compute per-sensor aggregates for `dashboard`, which a stream can update incrementally."""
    temperature = F.col("temperature")
    return (
        nullify_non_finite(readings)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(temperature).alias("n_values"),
            F.sum(temperature).alias("sum_temp"),
            F.var_pop(temperature).alias("variance"),
            F.max(temperature).alias("max_temp"),
            F.min(temperature).alias("min_temp"),
            F.count_if(temperature > high).alias("n_high"),
            F.count_if(temperature < low).alias("n_low"),
        )
    )


def dashboard(partial_aggs: DataFrame) -> DataFrame:
    """Roll up `dashboard_partial_aggregates` output into one row, with an exact sensor count."""
    mean = F.try_divide(F.sum("sum_temp"), F.sum("n_values"))
    mean_diff = F.try_divide("sum_temp", "n_values") - F.col("_overall_mean")
    sum_of_squares = F.sum(
        F.col("n_values") * (F.col("variance") + mean_diff * mean_diff)
    )
    return partial_aggs.withColumn(
        "_overall_mean", partial_aggs.agg(mean).scalar()
    ).agg(
        F.zeroifnull(F.sum("n_rows")).alias("total_records"),
        F.count("sensor_id").alias("active_sensors"),
        mean.alias("avg_temp"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        F.zeroifnull(F.sum("n_high")).alias("high_count"),
        F.zeroifnull(F.sum("n_low")).alias("low_count"),
        F.try_divide(100.0 * F.sum("n_high"), F.sum("n_rows")).alias("high_percent"),
        F.sum("sum_temp").alias("sum_temp"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum("n_values"))).alias("stddev_temp"),
    )


def above_average(readings: DataFrame) -> DataFrame:
    """Return readings above the global mean temperature, which is added as `overall_mean`."""
    finite_readings = filter_finite(readings)
    mean = finite_readings.agg(F.avg("temperature")).scalar()
    return finite_readings.withColumn("overall_mean", mean).filter(
        F.col("temperature") - F.col("overall_mean") > 10.0**-COMPARISON_DECIMALS
    )


def last_arrived(readings: DataFrame) -> DataFrame:
    """Return each sensor's last non-null temperature and last non-null time, by arrival order."""
    aggs = named(
        latest_temp=_last_non_null("temperature"), latest_ts_ms=_last_non_null("ts_ms")
    )
    return nullify_non_finite(readings).groupBy("sensor_id").agg(*aggs)


def latest_records(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest reading by event time, plus its `last_arrived` values.

    Supports both batch and streaming input.
    """
    latest = F.max(F.struct("ts_ms", "seq", "temperature"))
    return (
        nullify_non_finite(readings)
        .groupBy("sensor_id")
        .agg(
            *(
                latest[name].alias(f"newest_{name}")
                for name in ("seq", "ts_ms", "temperature")
            ),
            *(
                _last_non_null(name).alias(f"arrived_{name}")
                for name in ("ts_ms", "temperature")
            ),
        )
    )


def approx_hourly_stats(
    readings: DataFrame, sketch_bits: int = 12, rank_error: float = 0.002
) -> DataFrame:
    """Estimate hourly active sensors, median and 95th percentile using fixed-size sketches."""
    # Sketch the hash rather than the id so that an empty id is counted too.
    n_sensors = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("sensor_id"), sketch_bits)
    )
    quantiles = F.percentile_approx("temperature", [0.5, 0.95], int(1 / rank_error))
    return (
        complete(readings)
        .groupBy(period_start("ts_ms", HOUR).alias("hour_start_ms"))
        .agg(
            F.count("*").alias("n"),
            n_sensors.alias("sensors_estimate"),
            quantiles[0].alias("median_temp"),
            quantiles[1].alias("p95_temp"),
        )
    )


def _last_non_null(col_name: str) -> Column:
    return F.max_by(col_name, F.when(F.isnotnull(col_name), F.col("seq")))
