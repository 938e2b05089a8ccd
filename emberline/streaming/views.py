"""Expose readings as a SQL view. Querying a streaming view returns a streaming DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import event_time
from emberline.operators.readings import nullify_non_finite


def register_readings(readings: DataFrame, view_name: str) -> None:
    """Register a table or stream as a temp view, adding `event_time` and `processing_time`.

    Non-finite temperatures appear as null, because SQL would rank NaN above every number.
    """
    time_cols = {
        "event_time": event_time("ts_ms"),
        "processing_time": F.current_timestamp(),
    }
    nullify_non_finite(readings).withColumns(time_cols).createOrReplaceTempView(
        view_name
    )


def query_readings(readings: DataFrame, view_name: str, sql: str) -> DataFrame:
    """Register the readings as `view_name` and run `sql`."""
    register_readings(readings, view_name)
    return readings.sparkSession.sql(sql)
