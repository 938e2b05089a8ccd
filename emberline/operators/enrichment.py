"""Enrich readings with sensor attributes from lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.labels import get_calibration_factor
from emberline.operators.readings import nullify_non_finite
from emberline.plans.joins import join_skewed

UNKNOWN = "unknown"


def calibrate(readings: DataFrame) -> DataFrame:
    """Add the calibration `factor` and the `calibrated` temperature (batch or streaming)."""
    factor = get_calibration_factor("temperature")
    return nullify_non_finite(readings).withColumns(
        {"factor": factor, "calibrated": F.col("temperature") * factor}
    )


def with_placement(readings: DataFrame, placements: DataFrame) -> DataFrame:
    """Add `workshop` and `area`, returning one row per reading and matching sensor placement."""
    joined = join_skewed(nullify_non_finite(readings), placements, ["sensor_id"])
    return joined.select("seq", "sensor_id", "workshop", "area", "temperature")


def with_sensor_info(
    df: DataFrame, info: DataFrame, is_small: bool | None = None
) -> DataFrame:
    """Left join the sensor attributes in `info`, and add `is_known` and `display_name`.

    All rows are kept: unmatched sensors get nulls, and a missing name is displayed as 'unknown'.
    """
    sensor_lookup = info.withColumn("is_known", F.lit(True))
    return join_skewed(df, sensor_lookup, ["sensor_id"], "left", is_small).withColumns(
        {
            "is_known": F.isnotnull("is_known"),
            "display_name": F.coalesce("sensor_name", F.lit(UNKNOWN)),
        }
    )
