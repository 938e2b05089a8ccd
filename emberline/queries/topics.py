"""Queries over message topics, using file-backed brokers."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.values import named
from emberline.jobs import topics as jobs
from emberline.jobs.topics import SENSOR_TOPIC
from emberline.operators.payloads import parse_json_events
from emberline.operators.readings import merge
from emberline.plans.scratch import create_scratch_folder
from emberline.queries.common import floor_sql, run_job, run_stream
from emberline.queries.payloads import decoded_sql
from emberline.sources.feeds import TOPIC_RECORDS
from emberline.sources.tables import read_table
from emberline.sources.topics import FolderBroker, Subscription
from emberline.streaming.drills import run_in_two_increments
from emberline.streaming.runner import run_to_files

OFFSET_COLUMNS = ("partition_no", "offset_no")
EVENTS_SQL = f"(SELECT * FROM {decoded_sql(SENSOR_TOPIC, 'ts')} WHERE is_good)"
SUBSCRIPTIONS = {
    "list": Subscription(("topic1", "topic2", "topic3")),
    "pattern": Subscription(pattern="sensor-.*"),
}
REPLAY_FROM = datetime(2021, 1, 1, tzinfo=UTC)


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records consumed by a topic-list subscription and a pattern subscription."""
    broker = FolderBroker(spark, TOPIC_RECORDS.path_in(data_dir))
    scratch_dir = create_scratch_folder(spark, "topic_subscribe")
    streams = [
        broker.stream(subscription, f"{scratch_dir}/{name}").withColumn(
            "subscription", F.lit(name)
        )
        for name, subscription in SUBSCRIPTIONS.items()
    ]
    records = merge(*streams).select(
        "topic", *OFFSET_COLUMNS, "subscription", "payload"
    )
    return run_to_files(records, f"{scratch_dir}/output", f"{scratch_dir}/checkpoint")


TOPIC_SUBSCRIBE_SQL = """
SELECT topic, partition_no, offset_no,
    CASE WHEN topic IN ('topic1', 'topic2', 'topic3') THEN 'list'
        WHEN regexp_full_match(topic, 'sensor-.*') THEN 'pattern' END AS subscription,
    payload
FROM topic_records WHERE subscription IS NOT NULL"""


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor topic from each partition's first offset at or after 2021-01-01 UTC."""
    broker = FolderBroker(spark, TOPIC_RECORDS.path_in(data_dir))
    records = broker.replay(Subscription((SENSOR_TOPIC,), start=REPLAY_FROM))
    return records.select(*OFFSET_COLUMNS, "start_offset", "produced_at", "payload")


TOPIC_REPLAY_SQL = """
SELECT partition_no, offset_no,
    min(offset_no) FILTER (r.produced_at >= TIMESTAMPTZ '2021-01-01 00:00:00+00')
        OVER (PARTITION BY partition_no) AS start_offset,
    make_timestamp(epoch_us(r.produced_at)) AS produced_at, payload
FROM topic_records r WHERE topic = 'sensor-topic' QUALIFY offset_no >= start_offset"""


def topic_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sensor topic into typed events with an event time, dropping malformed messages."""
    broker = FolderBroker(spark, TOPIC_RECORDS.path_in(data_dir))
    scratch_dir = create_scratch_folder(spark, "topic_json_events")
    records = broker.stream(Subscription((SENSOR_TOPIC,)), f"{scratch_dir}/checkpoint")
    return run_to_files(
        parse_json_events(records), f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"
    )


TOPIC_JSON_EVENTS_SQL = f"""
SELECT partition_no, offset_no, sensor_id, temperature, ts_ms,
    if(ts_ms BETWEEN -62135596800000 AND 253402300799999, epoch_ms({floor_sql(1_000)}), NULL)
        AS event_time
FROM {EVENTS_SQL}"""


def topic_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the sensor topic across a job restart and return the messages visible to consumers."""
    scratch_dir = create_scratch_folder(spark, "topic_relay")
    output_broker = FolderBroker(spark, f"{scratch_dir}/output")

    def run_increment(input_dir: str) -> None:
        jobs.relay_topic(spark, input_dir, output_broker, f"{scratch_dir}/checkpoint")

    run_in_two_increments(
        TOPIC_RECORDS.load(spark, data_dir),
        "offset_no",
        f"{scratch_dir}/inbox",
        run_increment,
    )
    return output_broker.published().select(*OFFSET_COLUMNS, "out_topic", "out_payload")


TOPIC_RELAY_JOB_SQL = """
SELECT partition_no, offset_no, 'output-topic' AS out_topic, 'Processed: ' || payload AS out_payload
FROM topic_records WHERE topic = 'sensor-topic' AND payload IS NOT NULL"""


def topic_keyed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sensor topic's messages to ten partitions by content and return them."""
    output_path = run_job(
        jobs.publish_in_buckets, spark, TOPIC_RECORDS.path_in(data_dir)
    )
    messages = FolderBroker(spark, output_path).published()
    return messages.select(
        *OFFSET_COLUMNS, "out_topic", "out_payload", *named(bucket_no="out_partition")
    )


def topic_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to the error, warning or info topic and return the published records."""
    output_path = run_job(jobs.route_messages, spark, TOPIC_RECORDS.path_in(data_dir))
    messages = FolderBroker(spark, output_path).published()
    return messages.select(
        "topic", *OFFSET_COLUMNS, "out_topic", *named(payload="out_payload")
    )


TOPIC_ROUTE_SQL = """
SELECT topic, partition_no, offset_no,
    CASE WHEN contains(payload, 'error') THEN 'error-topic'
        WHEN contains(payload, 'warning') THEN 'warning-topic' ELSE 'info-topic' END AS out_topic,
    payload
FROM topic_records WHERE payload IS NOT NULL"""


def topic_dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages to the routed and bucketed topics across a job restart and return them."""
    scratch_dir = create_scratch_folder(spark, "topic_dispatch")
    output_broker = FolderBroker(spark, f"{scratch_dir}/output")

    def run_increment(input_dir: str) -> None:
        jobs.dispatch_messages(
            spark, input_dir, output_broker, f"{scratch_dir}/checkpoint"
        )

    run_in_two_increments(
        TOPIC_RECORDS.load(spark, data_dir),
        "offset_no",
        f"{scratch_dir}/inbox",
        run_increment,
    )
    bucket_columns = named(bucket_no="out_partition")
    return output_broker.published().select(
        "topic", *OFFSET_COLUMNS, "out_topic", "out_payload", *bucket_columns
    )


def topic_stats_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published mean, maximum and count for each sensor in the JSON topic."""
    output_path = run_stream(
        jobs.feed_sensor_stats, spark, TOPIC_RECORDS.path_in(data_dir)
    )
    return jobs.get_latest_sensor_stats(FolderBroker(spark, output_path).published())


TOPIC_STATS_FEED_JOB_SQL = f"""
SELECT sensor_id, avg(temperature) AS avg_temp, max(temperature) AS max_temp, count(*) AS cnt
FROM {EVENTS_SQL} GROUP BY sensor_id"""


def topic_to_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the JSON topic's valid, deduplicated readings by sensor and minute."""
    output_path = run_stream(
        jobs.store_minute_stats, spark, TOPIC_RECORDS.path_in(data_dir)
    )
    return read_table(spark, f"{output_path}/statistics")


TOPIC_TO_MINUTE_STATS_SQL = f"""
SELECT sensor_id, {floor_sql(60_000)} AS window_start_ms, count(*) AS n,
    avg(temperature) AS avg_temp, max(temperature) AS max_temp, min(temperature) AS min_temp
FROM (SELECT DISTINCT sensor_id, ts_ms, temperature FROM {EVENTS_SQL})
WHERE sensor_id <> '' AND ts_ms IS NOT NULL AND temperature BETWEEN -50 AND 100
GROUP BY ALL"""
