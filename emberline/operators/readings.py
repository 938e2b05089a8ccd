"""Row-level filtering, labelling and unions of sensor readings.

A reading has the columns `seq` (arrival sequence number), `sensor_id`, `ts_ms` (event time) and
`temperature`. All functions except `sensor_timeline` support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import labels
from emberline.functions.values import finite_or_null, is_finite, named
from emberline.plans.timeline import Timeline

READING_COLUMNS = ("seq", "sensor_id", "ts_ms", "temperature")
EVENT_ORDER = ("ts_ms", "seq")
ARRIVAL_ORDER = ("seq",)


def has_key_and_timestamp(key: str = "sensor_id") -> Column:
    """Check that the key and timestamp are non-null, as required to order a row in a timeline."""
    return F.col(key).isNotNull() & F.col("ts_ms").isNotNull()


def is_complete() -> Column:
    return has_key_and_timestamp() & is_finite("temperature")


def complete(readings: DataFrame) -> DataFrame:
    """Return readings that have a sensor ID, a timestamp and a finite temperature."""
    return readings.filter(is_complete())


def filter_finite(readings: DataFrame) -> DataFrame:
    """Return readings that have a finite temperature."""
    return readings.filter(is_finite("temperature"))


def nullify_non_finite(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite temperatures with null."""
    return readings.withColumn("temperature", finite_or_null("temperature"))


def filter_above_threshold(readings: DataFrame, threshold: float) -> DataFrame:
    return filter_finite(readings).filter(F.col("temperature") > threshold)


def sensor_timeline(
    readings: DataFrame, order: Sequence[str] = EVENT_ORDER
) -> Timeline:
    """Build a per-sensor timeline of complete readings, ordered by event time by default."""
    return Timeline.of(readings, ["sensor_id"], order, is_complete())


def classify(readings: DataFrame) -> DataFrame:
    """Add `temp_level` to every reading."""
    return nullify_non_finite(readings).withColumn(
        "temp_level", labels.level("temperature")
    )


def clean(readings: DataFrame) -> DataFrame:
    """Keep finite readings, nullify implausible temperatures, and categorise the raw value."""
    return filter_finite(readings).withColumns(
        {
            "temperature": F.when(
                labels.is_plausible("temperature"), F.col("temperature")
            ),
            "temp_category": labels.categorise_temperature("temperature"),
        }
    )


def threshold_alerts(readings: DataFrame) -> DataFrame:
    """Return readings outside the safe range with their `alert_level`.

    Batch results are sorted by descending temperature.
    """
    alerts = (
        filter_finite(readings)
        .withColumn("alert_level", labels.alert_level("temperature"))
        .filter(~F.col("temperature").between(*labels.SAFE_RANGE))
    )
    return (
        alerts if alerts.isStreaming else alerts.orderBy(F.desc("temperature"), "seq")
    )


def with_routes(readings: DataFrame) -> DataFrame:
    """Add the `range_route`, `severity`, `severity_reason` and `id_route` columns."""
    severity = labels.severity("temperature")
    return nullify_non_finite(readings).withColumns(
        {
            "range_route": labels.range_route("temperature"),
            "severity": severity["severity"],
            "severity_reason": severity["reason"],
            "id_route": labels.id_route("sensor_id"),
        }
    )


def expand_warnings(readings: DataFrame, threshold: float = 20) -> DataFrame:
    """Explode each reading above the threshold into a 'warning' row and a 'value' row."""

    def build_notification(kind: str, temperature: Column, message: Column) -> Column:
        return F.struct(
            *named(kind=F.lit(kind), temperature=temperature, message=message)
        )

    notifications = F.array(
        build_notification(
            "warning",
            F.lit(None),
            F.concat(_format_column("sensor_id"), F.lit(" is running warm")),
        ),
        build_notification(
            "value",
            F.col("temperature"),
            F.concat(_format_column("temperature"), F.lit(" °C")),
        ),
    )
    return (
        filter_above_threshold(readings, threshold)
        .select("seq", "sensor_id", F.inline(notifications))
        .select("seq", "kind", "sensor_id", "temperature", "message")
    )


def to_text_lines(readings: DataFrame) -> DataFrame:
    """Return each reading's `seq` and a short `message` with its sensor ID and temperature."""
    message = F.concat(
        _format_column("sensor_id"), F.lit(" reads "), _format_column("temperature")
    )
    return nullify_non_finite(readings).select("seq", message.alias("message"))


def with_description(readings: DataFrame) -> DataFrame:
    """Add a `message` listing the sensor ID, timestamp and temperature as name=value pairs."""
    fields = [
        F.concat(F.lit(f"{name}="), _format_column(name))
        for name in READING_COLUMNS[1:]
    ]
    return nullify_non_finite(readings).withColumn(
        "message", F.concat_ws(", ", *fields)
    )


def merge(*feeds: DataFrame) -> DataFrame:
    """Union all feeds by column name, filling missing columns with null."""
    return reduce(
        lambda acc, feed: acc.unionByName(feed, allowMissingColumns=True), feeds
    )


def merge_tagged(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union feeds whose schemas may differ, adding the feed name as `origin` and `message` prefix."""
    tagged = [
        feed.select(F.lit(name).alias("origin"), "*") for name, feed in feeds.items()
    ]
    return merge(*tagged).withColumn(
        "message", F.concat("origin", F.lit(": "), "message")
    )


def _format_column(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("(none)"))
