"""Input feeds and their schemas. Each supports batch and streaming reads."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from emberline.sources.folders import Folder


@dataclass(frozen=True)
class Feed:
    """A Parquet source. `seq` is the arrival order, and `ts_ms` is the producer's event time."""

    name: str
    schema: str

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def stream(
        self, spark: SparkSession, path: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream a directory or file, oldest files first, up to `max_files` per micro-batch."""
        reader = spark.readStream.schema(self.schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if Folder(spark, path).is_file():
            # The file source only accepts directories and globs, so convert the filename to a glob.
            path = re.sub(
                r"[^/]+$", lambda match: "{" + match[0].replace(",", r"\,") + "}", path
            )
        return reader.parquet(path)

    def path_in(self, data_dir: str) -> str:
        """Return this feed's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, self.path_in(data_dir))


SENSOR_READINGS = Feed(
    "sensor_readings", "seq bigint, sensor_id string, ts_ms bigint, temperature double"
)
READING_CORRECTIONS = Feed("reading_corrections", SENSOR_READINGS.schema)
SENSOR_META = Feed("sensor_meta", "sensor_id string, workshop string, area string")
SENSOR_INFO = Feed(
    "sensor_info",
    "sensor_id string, sensor_name string, sensor_location string, install_date string",
)
TOPIC_RECORDS = Feed(
    "topic_records",
    "topic string, partition_no bigint, offset_no bigint, produced_at timestamp, "
    "record_key string, payload string",
)
CSV_LINES = Feed("csv_lines", "line_id bigint, raw_line string")
STORED_HISTORY = Feed(
    "stored_history",
    "history_id bigint, sensor_id string, ts_ms bigint, temperature double, created_at timestamp",
)
STORED_LATEST = Feed(
    "stored_latest",
    "sensor_id string, ts_ms bigint, temperature double, updated_at timestamp",
)
ORDER_EVENTS = Feed(
    "order_events",
    "seq bigint, order_id string, user_id bigint, event_type string, amount double, ts_ms bigint",
)
LOGIN_ATTEMPTS = Feed(
    "login_attempts", "seq bigint, user_id string, status string, ts_ms bigint"
)
USER_BEHAVIOR = Feed(
    "user_behavior",
    "user_id bigint, item_id bigint, category_id bigint, behavior string, ts_ms bigint",
)
