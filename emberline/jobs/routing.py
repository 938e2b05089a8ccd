"""Jobs that validate readings and route them to output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.times import HOUR
from emberline.operators import quality
from emberline.operators.orders import order_outcomes
from emberline.operators.readings import READING_COLUMNS, with_routes
from emberline.plans.scratch import materialize
from emberline.sources.feeds import ORDER_EVENTS, SENSOR_READINGS
from emberline.sources.tables import (
    Table,
    append_to_tables,
    get_load_token,
    open_table,
    overwrite_tables,
    open_folder_tables,
)
from emberline.streaming.arrivals import run_in_arrival_order
from emberline.streaming.runner import DEFAULT_OPTIONS, MicroBatch, RunOptions
from emberline.streaming.shelves import BucketedCopy, bucket_by_period

ROUTINGS = ("id_route", "range_route", "severity")
ORDER_OUTCOMES = ("paid", "timeout")


class InvalidReadingsError(ValueError):
    """Raised when a strict load fails validation. `verdict` has one row per rule."""

    def __init__(self, verdict: DataFrame) -> None:
        violated_rules = verdict.filter("n_violations > 0").collect()
        super().__init__(
            "; ".join(
                f"{rule}: {n} readings, first at seq {seq}"
                for rule, n, seq in violated_rules
            )
        )
        self.verdict = verdict


def route_readings(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> None:
    """Route a stream's readings by data quality, sensor id, temperature range and severity.

    Each reading is stored once, in the table `valid`, `duplicate` or `invalid` (with its reason).
    The other routes are partition columns, so reading one route prunes the other partitions.
    Duplicates are detected no matter how long ago the original arrived.
    """
    tables = open_folder_tables(spark, output, quality.VERDICTS, ROUTINGS)
    bucketed_readings = BucketedCopy(
        tables["valid"], f"{checkpoint}/shelves", hour=bucket_by_period("ts_ms", HOUR)
    )

    def process_batch(batch: MicroBatch) -> None:
        # A replayed batch may already be in the table and must not be deduplicated against itself.
        commit_no = tables["valid"].number_of(batch.token)
        prior_readings = (
            bucketed_readings.beside(batch.rows, commit_no).select(*READING_COLUMNS)
            if commit_no
            else None
        )
        classified = quality.with_verdict(batch.rows, prior_readings)
        append_to_tables(with_routes(classified), "verdict", tables, batch.token)

    stream = SENSOR_READINGS.stream(spark, source, options.max_files)
    run_in_arrival_order(stream, process_batch, checkpoint, options)


def split_by_quality(spark: SparkSession, source: str, output: str) -> None:
    """Classify stored readings and overwrite the `valid`, `invalid` and `duplicate` tables."""
    classified = quality.with_verdict(SENSOR_READINGS.read(spark, source))
    overwrite_tables(
        classified, "verdict", open_folder_tables(spark, output, quality.VERDICTS)
    )


def split_orders(spark: SparkSession, source: str, output: str) -> None:
    """Overwrite the `paid` and `timeout` tables with the orders created in the stored events."""
    outcomes = order_outcomes(ORDER_EVENTS.read(spark, source))
    overwrite_tables(
        outcomes, "outcome", open_folder_tables(spark, output, ORDER_OUTCOMES)
    )


def load_strictly(
    spark: SparkSession, source: str, target: str | Table, load_id: str = ""
) -> DataFrame:
    """Append stored readings to a table if all are valid, and return the validation results.

    Otherwise nothing is written and `InvalidReadingsError` is raised, listing the violated rules.
    The load is idempotent for the same files or the same `load_id`.
    """
    readings = SENSOR_READINGS.read(spark, source)
    violation_counts = materialize(quality.count_violations(readings), "verdict")
    if not violation_counts.filter("n_violations > 0").isEmpty():
        raise InvalidReadingsError(violation_counts)
    open_table(spark, target).append(
        quality.require_valid(readings), get_load_token(readings, load_id)
    )
    return violation_counts
