"""Decode message payloads and uploaded lines into readings, and encode readings as payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import formats
from emberline.functions.labels import get_topic_by_content
from emberline.functions.times import SECOND, event_time
from emberline.functions.values import first_match, named
from emberline.operators.readings import nullify_non_finite

LOADED = "loaded"
# Prefix added to each relayed payload.
RELAY_PREFIX = "Processed: "


def decode_json(
    records: DataFrame, time_field: str = "timestamp", payload_col: str = "payload"
) -> DataFrame:
    """Parse JSON payloads into `sensor_id`, `ts_ms`, `temperature` and an `is_decoded` flag."""
    schema = {"sensorId": "string", time_field: "bigint", "temperature": "double"}
    reading = F.col("_reading")
    return formats.with_parsed_json(records, payload_col, schema, "_reading").select(
        *records.columns,
        *named(
            is_decoded=reading.isNotNull(),
            sensor_id=reading["sensorId"],
            ts_ms=reading[time_field],
            temperature=reading["temperature"],
        ),
    )


def parse_json_events(
    records: DataFrame, watermark: str | None = "5 seconds"
) -> DataFrame:
    """Return well-formed readings from a sensor topic, with `event_time` in whole seconds.

    The `watermark` is set for downstream operators and does not drop any rows by itself.
    """
    events = (
        decode_json(records, "ts")
        .filter("is_decoded")
        .select("partition_no", "offset_no", "sensor_id", "temperature", "ts_ms")
        .withColumn("event_time", event_time("ts_ms", SECOND))
    )
    return events.withWatermark("event_time", watermark) if watermark else events


def decode_csv(lines: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Parse CSV lines into `sensor_id`, `ts_ms`, `temperature` and a parse `outcome`.

    Parsed values are null unless `outcome` is 'loaded'. Lines are split on every comma, with no
    special handling of quotes or headers.
    """
    fields = F.col("_fields")
    values = F.struct(
        *named(
            sensor_id=F.get(fields, 0),
            ts_ms=formats.parse_integer(F.get(fields, 1)),
            temperature=formats.parse_decimal(F.get(fields, 2)),
        )
    )
    outcome = first_match(
        [
            (F.size(fields) != 3, "bad_field_count"),
            (F.isnull("ts_ms"), "bad_timestamp"),
            (F.isnull("temperature"), "bad_temperature"),
        ],
        LOADED,
    )
    is_loaded = F.col("outcome") == LOADED
    return (
        lines.withColumn("_fields", F.split(line_col, ","))
        .select("*", F.inline(F.array(values)))
        .withColumn("outcome", outcome)
        .select(
            *lines.columns,
            "outcome",
            *[
                F.when(is_loaded, F.col(c)).alias(c)
                for c in ("sensor_id", "ts_ms", "temperature")
            ],
        )
    )


def json_export_struct() -> Column:
    """Return a reading as a struct in the export schema, for `to_json` or a JSON writer."""
    return F.struct(
        *named(sensorId="sensor_id", timestamp="ts_ms", temperature="temperature")
    )


def encode(readings: DataFrame) -> DataFrame:
    """Add `json_text` and `csv_line` to each reading. `csv_line` is null if it is incomplete."""
    return nullify_non_finite(readings).withColumns(
        {
            "json_text": F.to_json(json_export_struct()),
            "csv_line": formats.csv_line("sensor_id", "ts_ms", "temperature"),
        }
    )


def to_relay_messages(records: DataFrame, out_topic: str) -> DataFrame:
    """Build messages for `out_topic` by prefixing each non-null payload with `RELAY_PREFIX`."""
    return _to_output_messages(
        records, F.lit(out_topic), F.concat(F.lit(RELAY_PREFIX), "payload")
    )


def route_by_content(records: DataFrame) -> DataFrame:
    """Build messages that route each non-null payload to the error, warning or info topic."""
    return _to_output_messages(
        records, get_topic_by_content("payload"), F.col("payload")
    )


def partition_by_payload(messages: DataFrame, n_partitions: int = 10) -> DataFrame:
    """Set `out_partition` from the payload hash so identical payloads go to the same partition."""
    partition = F.pmod(F.xxhash64("out_payload"), F.lit(n_partitions)).cast("int")
    return messages.withColumn("out_partition", partition)


def _to_output_messages(
    records: DataFrame, topic: Column, payload: Column
) -> DataFrame:
    return records.filter(F.isnotnull("payload")).select(
        "topic",
        "partition_no",
        "offset_no",
        *named(out_topic=topic, out_key="record_key", out_payload=payload),
    )
