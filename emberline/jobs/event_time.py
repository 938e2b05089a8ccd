"""Jobs that analyse streams in event-time order, with no limit on lateness.

Late events revise previously written results, so read the outputs with `read_results`.
`hold_ms` is the expected maximum lateness; later events are still included but cost more to process.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from emberline.operators.lateness import annotate_times
from emberline.operators.readings import complete, has_key_and_timestamp, merge
from emberline.plans.slicing import in_one_task_if_small
from emberline.sources.feeds import LOGIN_ATTEMPTS, ORDER_EVENTS, SENSOR_READINGS
from emberline.streaming import analyses
from emberline.streaming.revisions import (
    DEFAULT_HOLD_MS,
    Analysis,
    IncrementalProcessor,
    get_output_names,
    read_results,
)
from emberline.streaming.runner import (
    DEFAULT_OPTIONS,
    MicroBatch,
    RunOptions,
    build_batch_writer,
    run,
    run_batches,
)

WINDOWS = (
    analyses.tumbling_windows(),
    analyses.sliding_maxima(),
    analyses.sessions(),
    analyses.count_windows(),
)
DETECTORS = (analyses.rise_alerts(), analyses.silence_alerts(), analyses.spike_alerts())
TRENDS = (analyses.step_findings(), analyses.cumulative_findings())

# Key column and patterns to detect for each input stream of the pattern job.
PATTERNS = {
    "sensors": (
        "sensor_id",
        (analyses.three_above(), analyses.hot_stretches(), analyses.high_then_low()),
    ),
    "orders": ("order_id", (analyses.order_outcomes(),)),
    "logins": ("user_id", (analyses.login_failures(),)),
}


def analyse_readings(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    selected_analyses: Sequence[Analysis],
    options: RunOptions = DEFAULT_OPTIONS,
    hold_ms: int = DEFAULT_HOLD_MS,
) -> None:
    """Run the selected analyses on a stream's complete readings, writing each to its own output."""
    processor = IncrementalProcessor(
        spark, output, "sensor_id", selected_analyses, hold_ms
    )
    stream = complete(SENSOR_READINGS.stream(spark, source, options.max_files))
    run_batches(
        stream,
        lambda batch: processor.advance(batch.rows, batch.token),
        checkpoint,
        options,
    )


def summarise_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    hold_ms: int = DEFAULT_HOLD_MS,
) -> None:
    """Aggregate a sensor stream over tumbling, sliding, session and count windows.

    The outputs are `mean`, `smoothed`, `sliding_max`, `session`, `count_smoothed` and `count_max`.
    """
    analyse_readings(spark, source, output, checkpoint, WINDOWS, options, hold_ms)


def track_running_state(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    hold_ms: int = DEFAULT_HOLD_MS,
) -> None:
    """Attach each sensor's running state to its readings.

    The outputs are `statistics` (every reading) and `change_alerts` (sudden changes only).
    """
    selected_analyses = [analyses.running_state()]
    analyse_readings(
        spark, source, output, checkpoint, selected_analyses, options, hold_ms
    )


def watch_trends(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    hold_ms: int = DEFAULT_HOLD_MS,
) -> None:
    """Track temperature trends for each sensor.

    The outputs are `trend`, `peak`, `rise` and `cumulative`; see `operators.trends` for details.
    """
    analyse_readings(spark, source, output, checkpoint, TRENDS, options, hold_ms)


def raise_timer_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    hold_ms: int = DEFAULT_HOLD_MS,
) -> None:
    """Detect sustained rises, inactivity and spikes in a sensor stream.

    The outputs are `rise`, `silence` and `spike`. The `events` table records each reading with its
    event time, processing time and the watermark at arrival.
    """
    processor = IncrementalProcessor(spark, output, "sensor_id", DETECTORS, hold_ms)

    def process_batch(batch: MicroBatch) -> None:
        with in_one_task_if_small(batch.rows) as (readings, _):
            annotated = annotate_times(readings, processor.front_ms())
        processor.advance(annotated, batch.token)

    stream = SENSOR_READINGS.stream(spark, source, options.max_files)
    run_batches(stream, process_batch, checkpoint, options)


def raise_pattern_alerts(
    spark: SparkSession,
    readings: str,
    orders: str,
    logins: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    hold_ms: int = DEFAULT_HOLD_MS,
) -> None:
    """Detect sequence patterns in the sensor, order and login streams.

    Each stream tracks event time independently, so a lagging stream causes no false timeouts. Each
    writes to its own subfolder of `output`, with one output per alert type. Use
    `pattern_alert_feed` to read them all together.
    """
    max_files = options.max_files
    streams = {
        "sensors": complete(SENSOR_READINGS.stream(spark, readings, max_files)),
        "orders": ORDER_EVENTS.stream(spark, orders, max_files).filter(
            has_key_and_timestamp("order_id")
        ),
        "logins": LOGIN_ATTEMPTS.stream(spark, logins, max_files).filter(
            has_key_and_timestamp("user_id")
        ),
    }

    def build_writer(name: str) -> DataStreamWriter:
        processor = IncrementalProcessor(
            spark, f"{output}/{name}", *PATTERNS[name], hold_ms
        )
        return build_batch_writer(
            streams[name],
            lambda batch: processor.advance(batch.rows, batch.token),
            f"{checkpoint}/{name}",
            options,
        )

    run([build_writer(name) for name in PATTERNS], options)


def pattern_alert_feed(
    spark: SparkSession, output: str, end_of_input: bool = False
) -> DataFrame:
    """Return all current alerts from `raise_pattern_alerts`.

    `entity` is the sensor, order or user id.
    """
    feeds = [
        read_results(
            spark,
            f"{output}/{name}",
            *get_output_names(patterns),
            end_of_input=end_of_input,
        ).withColumnRenamed(key_column, "entity")
        for name, (key_column, patterns) in PATTERNS.items()
    ]
    return merge(*feeds).select(
        "kind", "first_seq", "last_seq", "entity", "start_ms", "end_ms"
    )


def publish_results(
    spark: SparkSession, output: str, name: str, target: str, end_of_input: bool = False
) -> None:
    """Export one output's current results to a new plain Parquet folder for downstream tools."""
    read_results(spark, output, name, end_of_input=end_of_input).write.parquet(target)
