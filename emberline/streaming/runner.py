"""Start streaming queries, await their termination, and restart them on failure."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from types import MappingProxyType

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberline.plans.scratch import scratch_scope, materialize

logger = logging.getLogger(__name__)

QUERY_ID_PROPERTY = "sql.streaming.queryId"

QueryStarter = Callable[[DataStreamWriter], StreamingQuery]


@dataclass(frozen=True)
class RunOptions:
    """Run options for a streaming job.

    If `every` is a trigger interval such as "30 seconds", the job runs until stopped. Otherwise
    it processes the available input, and the next run resumes from the checkpoint.
    `max_files` limits the size of a micro-batch. `after_batch` is called with the batch ID once
    its outputs are written, just before Spark commits the batch.
    """

    every: str | None = None
    max_files: int | None = None
    restarts: int = 3
    restart_delay_s: float = 10.0
    after_batch: Callable[[int], None] | None = None


DEFAULT_OPTIONS = RunOptions()
NO_SETTINGS: Mapping[str, str] = MappingProxyType({})


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Its idempotency `token` is unique per batch and stable across replays."""

    rows: DataFrame
    number: int
    token: str


def build_batch_writer(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    options: RunOptions,
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that passes each micro-batch to `handler`."""

    def process_batch(df: DataFrame, batch_id: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
        with scratch_scope():
            handler(MicroBatch(df, batch_id, f"{query_id}-{batch_id}"))
        if options.after_batch:
            options.after_batch(batch_id)

    writer = stream.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{checkpoint}/query")


def run_batches(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> None:
    run([build_batch_writer(stream, handler, checkpoint, options)], options)


def run_aggregates(
    aggregates: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> None:
    """Run a streaming aggregation in update mode, passing the changed rows to `handler`.

    Spark saves the aggregation state as a side effect of computing these rows. So they are fully
    materialized, exactly once, even if `handler` skips a batch that it has already written.
    """

    def materialize_and_handle(batch: MicroBatch) -> None:
        handler(replace(batch, rows=materialize(batch.rows, "changes")))

    writer = build_batch_writer(aggregates, materialize_and_handle, checkpoint, options)
    run([writer.outputMode("update")], options)


def run_to_files(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write a stream to Parquet with Spark's exactly-once file sink, and read the output back."""
    writer = stream.writeStream.format("parquet")
    run(
        [writer.options(path=output, checkpointLocation=f"{checkpoint}/query")], options
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(output)


def run(
    writers: Sequence[DataStreamWriter],
    options: RunOptions = DEFAULT_OPTIONS,
    start: QueryStarter = DataStreamWriter.start,
) -> None:
    """Run queries concurrently. If one fails, restart all from their checkpoints after a delay."""
    for restarts_left in range(options.restarts, -1, -1):
        try:
            return _run_once(writers, options, start)
        except StreamingQueryException as error:
            if not restarts_left:
                raise
            logger.warning(
                "restarting in %s s after: %s", options.restart_delay_s, error
            )
            time.sleep(options.restart_delay_s)


def _run_once(
    writers: Sequence[DataStreamWriter], options: RunOptions, start: QueryStarter
) -> None:
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    queries = []
    try:
        for writer in writers:
            queries.append(start(writer.trigger(**trigger)))
        active = queries
        while active:
            active = [query for query in active if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
