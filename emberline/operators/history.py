"""Build the rows to insert or update in the readings history table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.labels import get_first_violation
from emberline.functions.times import period_start
from emberline.functions.values import (
    finite_or_null,
    first_match,
    named,
    column_or_default,
)
from emberline.operators.readings import complete
from emberline.plans.joins import join_skewed
from emberline.plans.timeline import Timeline, total

MAX_ID_LENGTH = 50
READING_KEY = ("sensor_id", "ts_ms")


def filter_storable(readings: DataFrame) -> DataFrame:
    """Return readings that fit the history table's schema, without checking plausibility."""
    return complete(readings).filter(F.length("sensor_id") <= MAX_ID_LENGTH)


def rejection_reason() -> Column:
    """Return the reason a reading is invalid or cannot be stored, or null if it is accepted."""
    storage_violation = first_match(
        [
            (F.length("sensor_id") > MAX_ID_LENGTH, "id_too_long"),
            (F.isnull("ts_ms"), "missing_time"),
        ]
    )
    return F.coalesce(
        get_first_violation("sensor_id", "temperature"), storage_violation
    )


def to_history_rows(
    readings: DataFrame, last_id: int, order_col: str = "seq"
) -> DataFrame:
    """Build history rows with sequential IDs after `last_id`, ordered by the unique `order_col`."""
    numbered = (
        Timeline.of(readings, [], [order_col]).running(_step=total(F.lit(1))).rows
    )
    return numbered.select(
        (F.col("_step") + last_id).alias("history_id"),
        *READING_KEY,
        "temperature",
        F.current_timestamp().alias("created_at"),
        column_or_default(readings, "seq", F.lit(None).cast("bigint")).alias("seq"),
    )


def to_latest_rows(readings: DataFrame) -> DataFrame:
    """Build a latest-value row from each sensor's last arrival, regardless of event time."""
    return readings.groupBy("sensor_id").agg(
        *named(
            ts_ms=F.max_by("ts_ms", "seq"),
            temperature=F.max_by("temperature", "seq"),
            updated_at=F.current_timestamp(),
        )
    )


def get_corrected_rows(history: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return history rows that match a correction, with the last-arriving correction's temperature.

    That correction's `seq` is added as `correction_seq`.
    """
    latest_aggs = named(
        temperature=F.max_by("temperature", "seq"), correction_seq=F.max("seq")
    )
    latest = complete(corrections).groupBy(*READING_KEY).agg(*latest_aggs)
    corrected = join_skewed(
        history.drop("temperature", "correction_seq"), latest, READING_KEY
    )
    return corrected.select(*dict.fromkeys([*history.columns, "correction_seq"]))


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate by sensor, timestamp and temperature, keeping the lowest `history_id`."""
    dedup_keys = [*READING_KEY, "temperature"]
    other_cols = F.struct(*[name for name in history.columns if name not in dedup_keys])
    deduplicated = history.groupBy(*dedup_keys).agg(
        F.min_by(other_cols, "history_id").alias("_row")
    )
    return deduplicated.select(*dedup_keys, "_row.*").select(*history.columns)


def to_summaries(readings: DataFrame, period_ms: int) -> DataFrame:
    """Convert each reading to a single-reading summary timestamped at the start of its period."""
    value = finite_or_null("temperature")
    return readings.select(
        "sensor_id",
        period_start("ts_ms", period_ms).alias("ts_ms"),
        *named(n=F.lit(1).cast("bigint"), n_values=value.isNotNull().cast("bigint")),
        *named(avg_temp=value, max_temp=value, min_temp=value),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries by sensor and period. `n` counts all readings, `n_values` the finite ones."""
    total_temp = F.sum(F.col("avg_temp") * F.col("n_values"))
    return summaries.groupBy(*READING_KEY).agg(
        *named(n=F.sum("n"), n_values=F.sum("n_values")),
        F.try_divide(total_temp, F.sum("n_values")).alias("avg_temp"),
        *named(max_temp=F.max("max_temp"), min_temp=F.min("min_temp")),
    )


def find_missing_readings(uploads: DataFrame, history: DataFrame) -> DataFrame:
    """Return the upload with the lowest `line_id` for each sensor and timestamp not in `history`.

    A single aggregation over the union deduplicates uploads and detects existing rows, so
    duplicates in either input are reduced before the shuffle.
    """
    existing_keys = history.select(*READING_KEY, F.lit(True).alias("_is_stored"))
    return (
        uploads.select(*READING_KEY, "temperature", "line_id")
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*READING_KEY)
        .agg(
            *named(
                temperature=F.min_by("temperature", "line_id"),
                line_id=F.min("line_id"),
                _stored_rows=F.count("_is_stored"),
            )
        )
        .filter("_stored_rows = 0")
        .drop("_stored_rows")
    )
