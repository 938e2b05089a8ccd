"""Jobs that enrich a stream of readings with sensor metadata."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.enrichment import calibrate, with_placement, with_sensor_info
from emberline.operators.readings import nullify_non_finite, merge
from emberline.operators.remote import LookupClient, with_lookup
from emberline.sources.feeds import SENSOR_INFO, SENSOR_META, SENSOR_READINGS
from emberline.sources.tables import (
    FolderTable,
    Table,
    append_to_tables,
    open_table,
    open_folder_tables,
)
from emberline.streaming.dimension import DimensionCache
from emberline.streaming.runner import (
    DEFAULT_OPTIONS,
    MicroBatch,
    RunOptions,
    run_batches,
)
from emberline.streaming.shelves import BucketedCopy, bucket_by_key

SENSOR_BUCKETS = 64


def join_sensor_info(
    spark: SparkSession,
    source: str,
    info: str | Table,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    max_age_s: float = 300.0,
    max_stale_s: float = 600.0,
) -> None:
    """Enrich a stream with each sensor's name, location and install date.

    `info` is a stored table or plain Parquet, reloaded when the cached snapshot is older than
    `max_age_s`. If the reload fails, the snapshot is used until it is `max_stale_s` old, after
    which the batch fails. Nulls in the output therefore mean missing metadata, never an outage.
    """
    output_table = FolderTable(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        snapshot = cache.no_older_than(max_stale_s)
        enriched = with_sensor_info(
            nullify_non_finite(batch.rows), snapshot.rows, snapshot.is_small
        )
        output_table.append(enriched, batch.token)

    load_info = partial(_read_sensor_info, spark, info)
    with DimensionCache(spark, load_info, SENSOR_INFO.schema, max_age_s) as cache:
        stream = SENSOR_READINGS.stream(spark, source, options.max_files)
        run_batches(stream, process_batch, checkpoint, options)


def enrich_readings(
    spark: SparkSession,
    source: str,
    info: str | Table,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    max_age_s: float = 300.0,
    timeout_s: float = 300.0,
) -> None:
    """Calibrate readings and enrich them as in `join_sensor_info`, tolerating outages of `info`.

    If loading fails or returns no first row within `timeout_s`, readings are joined with the last
    snapshot or treated as unknown sensors, as recorded in `lookup_status`. Sort by `seq` to
    restore arrival order.
    """
    output_table = FolderTable(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        snapshot = cache.current()
        enriched = with_sensor_info(
            calibrate(batch.rows), snapshot.rows, snapshot.is_small
        )
        output_table.append(
            enriched.withColumn("lookup_status", F.lit(snapshot.status)), batch.token
        )

    load_info = partial(_read_sensor_info, spark, info)
    with DimensionCache(
        spark, load_info, SENSOR_INFO.schema, max_age_s, timeout_s
    ) as cache:
        stream = SENSOR_READINGS.stream(spark, source, options.max_files)
        run_batches(stream, process_batch, checkpoint, options)


def look_up_readings(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    connect: Callable[[], LookupClient],
    into: str,
    options: RunOptions = DEFAULT_OPTIONS,
    **limits,
) -> None:
    """Enrich each reading with a remote lookup by sensor id. See `with_lookup` for details."""
    output_table = FolderTable(spark, output)

    def process_batch(batch: MicroBatch) -> None:
        if not output_table.has(batch.token):
            enriched = with_lookup(batch.rows, "sensor_id", connect, into, **limits)
            output_table.append(enriched, batch.token)

    stream = SENSOR_READINGS.stream(spark, source, options.max_files)
    run_batches(stream, process_batch, checkpoint, options)


def join_placements(
    spark: SparkSession,
    readings: str,
    placements: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> None:
    """Join the readings stream with the stream of sensor placements (workshop and area).

    Either side may arrive first, with no time bound, so both are retained indefinitely. They are
    stored as Parquet because a state store would put all of a sensor's readings in one partition.
    A new placement scans only its sensor's bucket of historical readings.
    """
    output_table = FolderTable(spark, output)
    history_tables = open_folder_tables(
        spark, f"{checkpoint}/seen", ["readings", "placements"]
    )
    streams = {
        "readings": SENSOR_READINGS.stream(spark, readings, options.max_files).drop(
            "ts_ms"
        ),
        "placements": SENSOR_META.stream(spark, placements, options.max_files),
    }

    sensor_bucket = bucket_by_key("sensor_id", SENSOR_BUCKETS)
    bucketed_readings = BucketedCopy(
        history_tables["readings"], f"{checkpoint}/shelves", shelf=sensor_bucket
    )

    def read_history(name: str, since: int = 0) -> DataFrame:
        return history_tables[name].read(since).select(*streams[name].columns)

    def process_batch(batch: MicroBatch) -> None:
        append_to_tables(batch.rows, "side", history_tables, batch.token)
        joined = with_placement(
            read_history("readings", since=batch.number), read_history("placements")
        )
        new_placements = read_history("placements", since=batch.number)
        if batch.number and not new_placements.isEmpty():
            prior_readings = bucketed_readings.beside(
                new_placements, until=batch.number
            )
            prior_readings = prior_readings.select(*streams["readings"].columns)
            joined = merge(joined, with_placement(prior_readings, new_placements))
        output_table.append(joined, batch.token)

    tagged_streams = [
        stream.withColumn("side", F.lit(name)) for name, stream in streams.items()
    ]
    run_batches(
        merge(*tagged_streams).filter(F.isnotnull("sensor_id")),
        process_batch,
        checkpoint,
        options,
    )


def _read_sensor_info(spark: SparkSession, info: str | Table) -> DataFrame:
    table = open_table(spark, info)
    is_plain_parquet = isinstance(table, FolderTable) and not table.exists()
    return (
        SENSOR_INFO.read(spark, table.folder.path) if is_plain_parquet else table.read()
    )
