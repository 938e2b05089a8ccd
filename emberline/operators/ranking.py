"""Top-N rankings and the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.labels import get_site_area
from emberline.functions.times import HOUR, MINUTE, period_start
from emberline.functions.values import ColumnOrName, round_for_comparison
from emberline.operators.enrichment import calibrate
from emberline.operators.quality import deduplicate_valid_readings
from emberline.operators.readings import complete, filter_finite
from emberline.operators.windows import group_by_window


def top_n(
    rows: DataFrame, n: int, order: Sequence[ColumnOrName], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows by `order`, overall or `per` group, ranked in `rank_no`.

    Each input partition emits only its local top `n` per group, so large groups do not cause
    task skew. Spark applies this optimization automatically for small `n`; for larger `n`, an
    explicit partial ranking runs first.
    """

    def rank_and_limit(df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)

    conf = rows.sparkSession.conf
    if not per:
        rows = rows.orderBy(*order).limit(n)
    elif n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_buckets = int(conf.get("spark.sql.shuffle.partitions"))
        rows = rank_and_limit(
            rows, *per, F.pmod(F.hash(*rows.columns), F.lit(n_buckets))
        )
    return rank_and_limit(rows, *per)


def hottest(readings: DataFrame, n: int, per: Sequence[str] = ()) -> DataFrame:
    """Return the `n` hottest readings, overall or `per` group, breaking ties by lowest `seq`."""
    return top_n(filter_finite(readings), n, [F.desc("temperature"), "seq"], per)


def hottest_per_area(
    readings: DataFrame, n: int = 2, area: Column | None = None
) -> DataFrame:
    """Return the `n` hottest readings per site `area`. Accepts its own output as input."""
    area = get_site_area("sensor_id") if area is None else area
    ranked = hottest(readings.withColumn("area", area), n, ["area"])
    return ranked.select("area", "rank_no", "seq", "sensor_id", "temperature")


def warmest_sensors_per_window(
    readings: DataFrame, n: int = 3, size_ms: int = MINUTE
) -> DataFrame:
    """Return the `n` sensors with the highest mean temperature in each tumbling window."""
    means = group_by_window(complete(readings), size_ms).agg(
        F.avg("temperature").alias("avg_temp")
    )
    return rank_window_means(means, n)


def rank_window_means(means: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rows by `avg_temp` per window, breaking ties by lowest `sensor_id`."""
    ranked = top_n(
        means,
        n,
        [round_for_comparison("avg_temp").desc(), "sensor_id"],
        ["window_end_ms"],
    )
    return ranked.select("window_end_ms", "rank_no", "sensor_id", "avg_temp")


def warmest_workshops(
    readings: DataFrame, placements: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top `n` workshops per hour and area by the mean of valid, calibrated readings.

    Readings are pre-aggregated by sensor and hour before the join with `placements`, so even the
    busiest sensor contributes only one row per hour to the join.
    """
    hourly_totals = (
        calibrate(deduplicate_valid_readings(readings))
        .groupBy("sensor_id", period_start("ts_ms", HOUR).alias("hour_start_ms"))
        .agg(F.sum("calibrated").alias("total"), F.count("*").alias("n"))
    )
    sensor_locations = (
        placements.select("sensor_id", "area", "workshop").dropna().distinct()
    )
    workshop_stats = (
        hourly_totals.join(sensor_locations, "sensor_id")
        .groupBy("hour_start_ms", "area", "workshop")
        .agg(
            (F.sum("total") / F.sum("n")).alias("mean_calibrated"),
            F.sum("n").alias("n_readings"),
            F.count("*").alias("n_sensors"),
        )
    )
    order = [round_for_comparison("mean_calibrated").desc(), "workshop"]
    return top_n(workshop_stats, n, order, ["hour_start_ms", "area"]).select(
        "hour_start_ms",
        "area",
        "rank_no",
        "workshop",
        "mean_calibrated",
        "n_readings",
        "n_sensors",
    )


def latest(rows: DataFrame, per: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per group by `order` (nulls first). Supports batch and streaming."""
    value_cols = [name for name in rows.columns if name not in per]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order))
    return rows.groupBy(*per).agg(latest_row.alias("_row")).select(*per, "_row.*")
