"""Tests for folder-backed subscriptions, and for the Kafka broker using a fake Kafka data source."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from emberline.jobs.topics import dispatch_messages
from emberline.operators import payloads
from emberline.plans.tasks import SORT_ROWS_SETTING, pickle_module_by_value
from emberline.queries import topics as queries
from emberline.sources.feeds import TOPIC_RECORDS
from emberline.sources.topics import (
    FolderBroker,
    KafkaBroker,
    Subscription,
    open_broker,
)
from emberline.streaming.drills import run_in_two_increments
from emberline.streaming.runner import RunOptions, run_to_files
from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql
from tests.samples import frame, setting, write_feed

pickle_module_by_value(__name__)

ONE_SECOND = datetime.fromtimestamp(1, UTC)
RECORDS = [
    ("t", 0, 10, 999, None, "early"),
    ("t", 0, 12, 1_000, "k", "start"),
    ("t", 0, 15, 500, None, "behind"),
    ("t", 1, 3, 0, None, "idle"),
    ("t2", 0, 1, 2_000, None, "other"),
]


class JsonLinesWriter(DataSourceReader, SimpleDataSourceStreamReader, DataSourceWriter):
    """Read and write messages in the JSON Lines file named by `kafka.bootstrap.servers`."""

    def __init__(self, options):
        self.path = Path(options["kafka.bootstrap.servers"])

    def write(self, rows):
        with self.path.open("a") as log:
            log.writelines(
                json.dumps(row.asDict(), default=list) + "\n" for row in rows
            )
        return WriterCommitMessage()

    def records(self):
        for offset, message in enumerate(
            map(json.loads, self.path.read_text().splitlines())
        ):
            key, value = (
                text and text.encode() for text in (message["key"], message["value"])
            )
            headers = [(name, bytes(content)) for name, content in message["headers"]]
            # Simulate out-of-order producer timestamps: each is a day earlier than the previous one.
            produced_at = ONE_SECOND + timedelta(days=100 - offset)
            yield key, value, message["topic"], message[
                "partition"
            ], offset, produced_at, headers

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        if isinstance(start, dict):
            records = list(self.records())
            return iter(records[start["next"] :]), {"next": len(records)}
        return self.records()

    def readBetweenOffsets(self, start, end):
        return iter(list(self.records())[start["next"] : end["next"]])


class FakeKafkaDataSource(DataSource):
    @classmethod
    def name(cls):
        return "kafka_lookalike"

    def schema(self):
        return """key binary, value binary, topic string, partition int, offset bigint,
            timestamp timestamp, headers array<struct<key: string, value: binary>>"""

    def reader(self, schema):
        return JsonLinesWriter(self.options)

    def simpleStreamReader(self, schema):
        return JsonLinesWriter(self.options)

    def writer(self, schema, overwrite):
        return JsonLinesWriter(self.options)


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        ("earliest", ["early", "start", "behind", "idle"]),
        (ONE_SECOND, ["start", "behind"]),
        ("latest", []),
    ],
)
def test_starting_offsets_persist_across_restarts_and_new_partitions(
    spark, tmp_path, start, expected
):
    broker = FolderBroker(spark, write_feed(TOPIC_RECORDS, RECORDS, tmp_path / "in"))
    subscription = Subscription(("t",), start=start)

    def run_stream():
        stream_df = broker.stream(subscription, f"{tmp_path}/state").select("payload")
        return run_to_files(stream_df, f"{tmp_path}/out", f"{tmp_path}/state")

    assert_rows_equal(broker.read(subscription).select("payload"), zip(expected))
    assert_rows_equal(run_stream(), zip(expected))
    new_records = [("t", 1, 4, 0, None, "next"), ("t", 7, 0, 0, None, "new partition")]
    write_feed(TOPIC_RECORDS, new_records, broker.path)
    assert_rows_equal(run_stream(), zip([*expected, "next", "new partition"]))


def test_subscription_pattern_must_match_full_topic_name(spark):
    names = ["ab", "cd", "abc", "xcd", "AB", "ab\n"]
    topics_df = spark.createDataFrame(zip(names), "topic string")
    assert_rows_equal(
        topics_df.filter(Subscription(pattern="ab|cd").covers()), [("ab",), ("cd",)]
    )


def test_subscription_converts_to_kafka_options():
    assert Subscription(("a", "b"), start="latest").kafka_options() == {
        "subscribe": "a,b",
        "startingOffsets": "latest",
    }
    assert Subscription(pattern="s-.*", start=ONE_SECOND).kafka_options() == {
        "subscribePattern": "s-.*",
        "startingTimestamp": "1000",
        "startingOffsetsByTimestampStrategy": "latest",
    }


@pytest.mark.parametrize(
    "arguments",
    [
        {},
        {"topics": ("a",), "pattern": "a"},
        {"topics": ("a",), "start": datetime(2021, 1, 1)},
    ],
)
def test_subscription_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Subscription(**arguments)


def test_kafka_stream_deduplicates_republished_messages(spark, tmp_path, monkeypatch):
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(
        "emberline.sources.topics.KAFKA_FORMAT", FakeKafkaDataSource.name()
    )
    broker = open_broker(spark, f"kafka://{tmp_path}/log")
    assert isinstance(broker, KafkaBroker)
    messages_df = payloads.partition_by_payload(
        payloads.to_relay_messages(frame(spark, TOPIC_RECORDS, RECORDS), "out")
    )
    for _ in range(2):
        broker.publish(messages_df.coalesce(1))

    columns = ("topic", "record_key", "payload")
    expected = [("out", key, f"Processed: {payload}") for *_, key, payload in RECORDS]
    raw_df = broker.read(Subscription(("out",)))
    assert raw_df.dtypes == frame(spark, TOPIC_RECORDS, []).dtypes
    assert_rows_equal(raw_df.select(*columns), expected * 2)
    deduped_df = broker.stream_once(Subscription(("out",))).select(*columns)
    output_df = run_to_files(
        deduped_df, f"{tmp_path}/out", f"{tmp_path}/state", RunOptions(restarts=0)
    )
    assert_rows_equal(output_df, expected)

    new_message_df = payloads.to_relay_messages(
        frame(spark, TOPIC_RECORDS, [("t", 9, 0, 0, None, "old")]), "out"
    )
    broker.publish(
        messages_df.union(payloads.partition_by_payload(new_message_df)).coalesce(1)
    )
    output_df = run_to_files(
        deduped_df, f"{tmp_path}/out", f"{tmp_path}/state", RunOptions(restarts=0)
    )
    assert_rows_equal(output_df, [*expected, ("out", None, "Processed: old")])


def test_streaming_dispatch_matches_batch_routing_and_bucketing(spark, odd_tables):
    published_df = queries.topic_dispatch_job(spark, odd_tables)
    routed_df = published_df.filter("bucket_no IS NULL").drop("bucket_no")
    expected = run_sql(queries.TOPIC_ROUTE_SQL, odd_tables)
    assert_tables_equal(routed_df.withColumnRenamed("out_payload", "payload"), expected)
    bucketed_df = published_df.filter("bucket_no IS NOT NULL").drop("topic")
    assert_tables_equal(bucketed_df, queries.topic_keyed_write(spark, odd_tables))


def test_dispatch_starts_at_timestamp_and_resumes_without_republishing(spark, tmp_path):
    input_path = write_feed(TOPIC_RECORDS, RECORDS, tmp_path / "in")
    output_path = f"{tmp_path}/out"
    expected = ["start", "behind", "other"]
    for new_payloads in ([], [], ["an error"]):
        write_feed(
            TOPIC_RECORDS,
            [("t", 1, 4, 0, None, payload) for payload in new_payloads],
            input_path,
        )
        dispatch_messages(
            spark,
            input_path,
            output_path,
            f"{tmp_path}/state",
            start=ONE_SECOND.isoformat(),
        )
        published_df = FolderBroker(spark, output_path).published()
        assert_rows_equal(
            published_df.select("out_payload"), zip(expected + new_payloads)
        )


def test_publish_writes_partitioned_output_without_sorting(spark, tmp_path):
    records_df = frame(
        spark, TOPIC_RECORDS, [("t", 0, i, 0, None, str(i)) for i in range(200)]
    )
    broker = FolderBroker(spark, f"{tmp_path}/out")
    broker.publish(
        payloads.partition_by_payload(
            payloads.to_relay_messages(records_df, "out")
        ).coalesce(1)
    )

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    assert "WriteFiles" in write_execution.physicalPlanDescription()
    assert "Sort" not in write_execution.physicalPlanDescription()
    assert (
        len(list(tmp_path.glob("out/*/out_topic=out/out_partition=*/*.parquet"))) == 10
    )
    assert_rows_equal(broker.published().select("offset_no"), zip(range(200)))


def test_large_backlog_is_written_by_multiple_tasks(spark, tmp_path):
    records_df = frame(
        spark, TOPIC_RECORDS, [("t", 0, i, 0, None, "text") for i in range(1_000)]
    )
    input_path = tmp_path / "in"
    output_broker = FolderBroker(spark, f"{tmp_path}/out")

    def run_dispatch(source: str) -> None:
        dispatch_messages(spark, source, output_broker, f"{tmp_path}/state")

    with setting(spark, SORT_ROWS_SETTING, "100"):
        run_in_two_increments(records_df, "offset_no", str(input_path), run_dispatch)
    assert (
        max(pq.read_metadata(file).num_rows for file in input_path.glob("part-*"))
        <= 100
    )
    assert_rows_equal(output_broker.published().select("offset_no"), zip(range(1_000)))
