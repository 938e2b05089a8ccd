"""Message topics backed by a Kafka cluster or a file-based substitute.

Consumed records follow the `TOPIC_RECORDS` schema. Outgoing messages have `out_topic`, `out_key`,
`out_payload` and optionally `out_partition`. Forwarded messages also retain the `topic`,
`partition_no` and `offset_no` of their source record.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.values import named
from emberline.plans.joins import join_skewed
from emberline.sources.feeds import TOPIC_RECORDS
from emberline.sources.tables import FolderTable

KAFKA_FORMAT = "kafka"
KAFKA_SCHEME = "kafka://"
PARTITION_KEY = ("topic", "partition_no")
ORIGIN_HEADER = "origin"

# Producer settings for each delivery guarantee.
DELIVERY_OPTIONS = {
    "at_least_once": {"kafka.acks": "all", "kafka.enable.idempotence": "true"},
    "best_effort": {"kafka.acks": "0", "kafka.enable.idempotence": "false"},
}


@dataclass(frozen=True)
class Subscription:
    """The topics to consume, selected by name or full-match regex, and the starting position.

    A timestamp starts each partition at its first record produced at or after that time. Topics
    and partitions discovered after startup are read from their earliest offset.
    """

    topics: tuple[str, ...] = ()
    pattern: str | None = None
    start: Literal["earliest", "latest"] | datetime = "earliest"

    def __post_init__(self) -> None:
        if bool(self.topics) == bool(self.pattern):
            raise ValueError("subscribe to either topics or a pattern")
        if self.start not in ("earliest", "latest") and not getattr(
            self.start, "tzinfo", None
        ):
            raise ValueError(
                "start must be 'earliest', 'latest' or a datetime with a time zone"
            )

    def covers(self) -> Column:
        topic = F.col("topic")
        return (
            topic.isin(*self.topics)
            if self.topics
            else topic.rlike(rf"\A(?:{self.pattern})\z")
        )

    def start_offsets(self, df: DataFrame) -> DataFrame:
        """Return each partition's `start_offset`, or its last offset + 1 if no record qualifies."""
        offset = F.col("offset_no")
        if isinstance(self.start, datetime):
            should_read = F.col("produced_at") >= F.timestamp_millis(
                F.lit(self._start_ms())
            )
        else:
            should_read = F.lit(self.start == "earliest")
        start = F.coalesce(F.min(F.when(should_read, offset)), F.max(offset) + 1)
        return (
            df.filter(self.covers())
            .groupBy(*PARTITION_KEY)
            .agg(start.alias("start_offset"))
        )

    def kafka_options(self) -> dict[str, str]:
        if self.topics:
            options = {"subscribe": ",".join(self.topics)}
        else:
            options = {"subscribePattern": self.pattern}
        if not isinstance(self.start, datetime):
            return {**options, "startingOffsets": self.start}
        return {
            **options,
            "startingTimestamp": str(self._start_ms()),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def _start_ms(self) -> int:
        return round(self.start.timestamp() * 1000)


def parse_start_position(start: str | datetime) -> str | datetime:
    """Parse an ISO 8601 string with a UTC offset; pass through 'earliest', 'latest' or datetimes."""
    is_timestamp_string = isinstance(start, str) and start not in ("earliest", "latest")
    return datetime.fromisoformat(start) if is_timestamp_string else start


class FolderBroker:
    """A broker backed by a Parquet directory of archived records or published messages."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self, subscription: Subscription) -> DataFrame:
        if subscription.start == "earliest":
            return self._records().filter(subscription.covers())
        return self.replay(subscription).drop("start_offset")

    def replay(self, subscription: Subscription) -> DataFrame:
        """Return the same records as `read`, plus the `start_offset` of each record's partition."""
        records_df = self._records().filter(subscription.covers())
        offsets_df = subscription.start_offsets(records_df)
        return join_skewed(records_df, offsets_df, PARTITION_KEY).filter(
            "offset_no >= start_offset"
        )

    def stream(
        self, subscription: Subscription, checkpoint: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream from the directory. Start offsets are saved in `checkpoint` on the first run."""
        records_df = TOPIC_RECORDS.stream(self.spark, self.path, max_files)
        records_df = records_df.filter(subscription.covers())
        if subscription.start == "earliest":
            return records_df
        offsets_table = FolderTable(self.spark, f"{checkpoint}/start_offsets")
        offsets_table.append(
            subscription.start_offsets(self._records()), token="first-run"
        )
        return (
            records_df.join(offsets_table.read(), list(PARTITION_KEY), "left")
            .filter("start_offset IS NULL OR offset_no >= start_offset")
            .select(*records_df.columns)
        )

    def publish(self, messages_df: DataFrame, token: str | None = None) -> None:
        """Append messages to a subdirectory per topic and partition. Idempotent per token."""
        partition_by = [
            c for c in ("out_topic", "out_partition") if c in messages_df.columns
        ]
        FolderTable(self.spark, self.path, partition_by).append(messages_df, token)

    def published(self) -> DataFrame:
        return FolderTable(self.spark, self.path).read()

    def _records(self) -> DataFrame:
        return TOPIC_RECORDS.read(self.spark, self.path)


class KafkaBroker:
    """A Kafka-backed broker. Requires the spark-sql-kafka package and passes `options` to it.

    Spark's producer is not transactional, so a replayed batch is published again. Forwarded
    messages therefore identify their source record in a header that consumers use to deduplicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        delivery_guarantee: str = "at_least_once",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
        self.producer_options = {**DELIVERY_OPTIONS[delivery_guarantee], **self.options}

    def read(self, subscription: Subscription) -> DataFrame:
        if subscription.start == "latest":
            return self.spark.createDataFrame([], TOPIC_RECORDS.schema)
        return self._records(self.spark.read, subscription).drop(ORIGIN_HEADER)

    def stream(
        self, subscription: Subscription, checkpoint: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream the topics. Spark tracks offsets, and `maxOffsetsPerTrigger` limits batch size."""
        return self._records(self.spark.readStream, subscription).drop(ORIGIN_HEADER)

    def stream_once(self, subscription: Subscription) -> DataFrame:
        """Stream forwarded messages, deduplicated by topic and source record with no watermark.

        The state store retains every source offset seen, distributed evenly across its partitions.
        """
        records_df = self._records(self.spark.readStream, subscription)
        return records_df.dropDuplicates(["topic", ORIGIN_HEADER]).drop(ORIGIN_HEADER)

    def publish(self, messages_df: DataFrame, token: str | None = None) -> None:
        columns = named(topic="out_topic", key="out_key", value="out_payload")
        if "out_partition" in messages_df.columns:
            columns += named(partition="out_partition")
        if "offset_no" in messages_df.columns:
            origin = F.concat_ws("/", *PARTITION_KEY, "offset_no").cast("binary")
            header = F.struct(*named(key=F.lit(ORIGIN_HEADER), value=origin))
            columns += named(headers=F.array(header))
        writer = messages_df.select(*columns).write.format(KAFKA_FORMAT).mode("append")
        writer.options(**self.producer_options).save()

    def _records(self, reader, subscription: Subscription) -> DataFrame:
        options = {
            **self.options,
            **subscription.kafka_options(),
            "includeHeaders": "true",
        }
        header = F.get(
            F.filter("headers", lambda entry: entry["key"] == ORIGIN_HEADER), 0
        )
        default_origin = F.concat_ws("/", "topic", "partition", "offset")
        columns = named(
            topic="topic",
            partition_no=F.col("partition").cast("bigint"),
            offset_no="offset",
            produced_at="timestamp",
            record_key=F.col("key").cast("string"),
            payload=F.col("value").cast("string"),
            origin=F.coalesce(header["value"].cast("string"), default_origin),
        )
        return reader.format(KAFKA_FORMAT).options(**options).load().select(*columns)


Broker = FolderBroker | KafkaBroker


def open_broker(
    spark: SparkSession,
    location: str | Broker,
    settings: Mapping[str, str] | None = None,
) -> Broker:
    """Open the broker at `location`: either `kafka://host:port[,host:port]` or a directory.

    `settings` are Spark Kafka connector options and are ignored for directories.
    """
    if not isinstance(location, str):
        return location
    if location.startswith(KAFKA_SCHEME):
        return KafkaBroker(spark, location.removeprefix(KAFKA_SCHEME), options=settings)
    return FolderBroker(spark, location)
