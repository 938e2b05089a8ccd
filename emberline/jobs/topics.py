"""Jobs that read and write message topics. A broker is `kafka://host:port` or a folder path.

A job's first run begins at `start`: 'earliest', 'latest' or a timestamp with a UTC offset. Later
runs resume from the checkpointed offsets. `consumer` and `producer` are options for Spark's Kafka
connector.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.labels import get_first_violation
from emberline.functions.times import HOUR, MINUTE, period_start
from emberline.functions.values import first_match, named
from emberline.operators import payloads
from emberline.operators.aggregates import sensor_stats
from emberline.operators.ranking import latest
from emberline.operators.readings import merge
from emberline.operators.windows import window_stats
from emberline.sources.tables import FolderTable, append_to_tables, open_folder_tables
from emberline.sources.topics import (
    Broker,
    Subscription,
    open_broker,
    parse_start_position,
)
from emberline.streaming.runner import (
    DEFAULT_OPTIONS,
    NO_SETTINGS,
    MicroBatch,
    RunOptions,
    run_aggregates,
    run_batches,
)
from emberline.streaming.shelves import BucketedCopy, bucket_by_period

SENSOR_TOPIC = "sensor-topic"
BUCKETED_TOPIC = "partitioned-topic"
ALL_TOPICS_PATTERN = "(?s).*"
STATS_MESSAGE_SCHEMA = "sensorId string, avgTemp double, maxTemp double, cnt bigint"


def relay_topic(
    spark: SparkSession,
    source: str | Broker,
    output: str | Broker,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    topic: str = SENSOR_TOPIC,
    out_topic: str = "output-topic",
    start: str | datetime = "earliest",
    consumer: Mapping[str, str] = NO_SETTINGS,
    producer: Mapping[str, str] = NO_SETTINGS,
) -> None:
    """Relay messages from one topic to another, tagging each payload."""
    subscription = Subscription((topic,), start=parse_start_position(start))
    source_broker = open_broker(spark, source, consumer)
    records = source_broker.stream(subscription, checkpoint, options.max_files)
    target_broker = open_broker(spark, output, producer)
    _forward_messages(
        payloads.to_relay_messages(records, out_topic),
        target_broker,
        checkpoint,
        options,
    )


def dispatch_messages(
    spark: SparkSession,
    source: str | Broker,
    output: str | Broker,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    pattern: str = ALL_TOPICS_PATTERN,
    bucketed_topic: str = SENSOR_TOPIC,
    buckets: int = 10,
    start: str | datetime = "earliest",
    consumer: Mapping[str, str] = NO_SETTINGS,
    producer: Mapping[str, str] = NO_SETTINGS,
) -> None:
    """Continuously route messages by content, and republish one topic partitioned by payload.

    Combines `route_messages` and `publish_in_buckets` in one stream. If input and output share a
    cluster, use a `pattern` that excludes the output topics.
    """
    subscription = Subscription(pattern=pattern, start=parse_start_position(start))
    source_broker = open_broker(spark, source, consumer)
    records = source_broker.stream(subscription, checkpoint, options.max_files)
    relay_messages = payloads.to_relay_messages(
        records.filter(F.col("topic") == bucketed_topic), BUCKETED_TOPIC
    )
    messages = merge(
        payloads.route_by_content(records),
        payloads.partition_by_payload(relay_messages, buckets),
    )
    _forward_messages(
        messages, open_broker(spark, output, producer), checkpoint, options
    )


def publish_in_buckets(
    spark: SparkSession,
    source: str | Broker,
    output: str | Broker,
    topic: str = SENSOR_TOPIC,
    out_topic: str = BUCKETED_TOPIC,
    buckets: int = 10,
) -> None:
    """Tag and republish a topic's payloads, sending identical payloads to the same partition."""
    records = open_broker(spark, source).read(Subscription((topic,)))
    messages = payloads.to_relay_messages(records, out_topic)
    open_broker(spark, output).publish(payloads.partition_by_payload(messages, buckets))


def route_messages(
    spark: SparkSession,
    source: str | Broker,
    output: str | Broker,
    pattern: str = ALL_TOPICS_PATTERN,
) -> None:
    """Route messages from all matching topics to the error, warning or info topic."""
    records = open_broker(spark, source).read(Subscription(pattern=pattern))
    open_broker(spark, output).publish(payloads.route_by_content(records))


def feed_sensor_stats(
    spark: SparkSession,
    source: str | Broker,
    output: str | Broker,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    topic: str = SENSOR_TOPIC,
    out_topic: str = "sensor-result",
    start: str | datetime = "earliest",
    consumer: Mapping[str, str] = NO_SETTINGS,
    producer: Mapping[str, str] = NO_SETTINGS,
) -> None:
    """Publish a sensor's mean, maximum and count as keyed JSON whenever a batch changes them."""
    target_broker = open_broker(spark, output, producer)
    payload_fields = named(
        sensorId="sensor_id", avgTemp="avg_temp", maxTemp="max_temp", cnt="n_rows"
    )

    def process_batch(batch: MicroBatch) -> None:
        message_columns = named(
            out_topic=F.lit(out_topic),
            out_key="sensor_id",
            out_payload=F.to_json(
                F.struct(*payload_fields), {"ignoreNullFields": "false"}
            ),
            batch_no=F.lit(batch.number).cast("bigint"),
        )
        target_broker.publish(batch.rows.select(*message_columns), batch.token)

    subscription = Subscription((topic,), start=parse_start_position(start))
    source_broker = open_broker(spark, source, consumer)
    records = source_broker.stream(subscription, checkpoint, options.max_files)
    stats = sensor_stats(payloads.parse_json_events(records, watermark=None))
    run_aggregates(stats, process_batch, checkpoint, options)


def get_latest_sensor_stats(messages: DataFrame) -> DataFrame:
    """Decode the latest message per key that `feed_sensor_stats` published to a folder broker."""
    latest_messages = latest(messages, ["out_key"], ["batch_no"])
    decoded = latest_messages.select(
        F.inline(F.array(F.from_json("out_payload", STATS_MESSAGE_SCHEMA)))
    )
    return decoded.toDF("sensor_id", "avg_temp", "max_temp", "cnt")


def store_minute_stats(
    spark: SparkSession,
    source: str | Broker,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    topic: str = SENSOR_TOPIC,
    size_ms: int = MINUTE,
    start: str | datetime = "earliest",
    consumer: Mapping[str, str] = NO_SETTINGS,
) -> None:
    """Aggregate a topic of JSON readings by sensor and minute into the `statistics` table.

    Records go to `accepted` or, with a reason, to `quarantine`. Each window affected by a batch is
    recomputed from its distinct accepted readings, so duplicates count once however late they are.
    """
    key_columns = ["sensor_id", "window_start_ms"]
    stats_table = FolderTable(spark, f"{output}/statistics", expires=True)
    tables = open_folder_tables(spark, output, ["accepted", "quarantine"])
    hour_bucket = bucket_by_period("window_start_ms", HOUR)
    bucketed_readings = BucketedCopy(
        tables["accepted"], f"{checkpoint}/shelves", hour=hour_bucket
    )

    def process_batch(batch: MicroBatch) -> None:
        append_to_tables(batch.rows, "table", tables, batch.token)
        readings = bucketed_readings.groups_touched_by(
            tables["accepted"].number_of(batch.token), key_columns
        )
        deduplicated = readings.select("sensor_id", "ts_ms", "temperature").distinct()
        metric_columns = ("n", "avg_temp", "max_temp", "min_temp")
        stats = window_stats(deduplicated, size_ms).select(
            *key_columns, *metric_columns
        )
        stats_table.upsert(stats, key_columns, batch.token)

    reason = first_match(
        [(~F.col("is_decoded"), "malformed"), (F.isnull("ts_ms"), "missing_time")],
        get_first_violation("sensor_id", "temperature"),
    )
    subscription = Subscription((topic,), start=parse_start_position(start))
    source_broker = open_broker(spark, source, consumer)
    records = source_broker.stream(subscription, checkpoint, options.max_files)
    classified = payloads.decode_json(records, "ts").select(
        "partition_no",
        "offset_no",
        "sensor_id",
        "ts_ms",
        "temperature",
        *named(
            window_start_ms=period_start("ts_ms", size_ms),
            reason=reason,
            bad_payload=F.when(reason.isNotNull(), F.col("payload")),
            table=F.when(reason.isNull(), "accepted").otherwise("quarantine"),
        ),
    )
    run_batches(classified, process_batch, checkpoint, options)


def _forward_messages(
    messages: DataFrame, target_broker: Broker, checkpoint: str, options: RunOptions
) -> None:
    def process_batch(batch: MicroBatch) -> None:
        target_broker.publish(batch.rows, batch.token)

    run_batches(messages, process_batch, checkpoint, options)
