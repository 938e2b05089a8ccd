"""Helpers for jobs that depend on arrival order, which a file source alone doesn't guarantee."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources.folders import Folder
from emberline.streaming.progress import ProgressStore, max_time
from emberline.streaming.runner import MicroBatch, RunOptions, run_batches

ROWS_PER_FILE = 10_000_000


class ArrivalOrderError(ValueError):
    """Raised when a batch contains a `seq` no greater than one from an earlier batch."""


def run_in_arrival_order(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    options: RunOptions,
) -> None:
    """Run like `run_batches`, but fail before handling a batch that is out of `seq` order."""
    progress = ProgressStore(stream.sparkSession, f"{checkpoint}/arrivals")

    def validate_and_handle(batch: MicroBatch) -> None:
        prev_max_seq = progress.before(batch.number).get("greatest_seq")
        min_seq, max_seq = batch.rows.agg(F.min("seq"), F.max("seq")).first()
        if None not in (prev_max_seq, min_seq) and min_seq <= prev_max_seq:
            raise ArrivalOrderError(
                f"seq {min_seq} came after seq {prev_max_seq}: files must land in the order of seq; "
                "arrange_by_arrival puts a stored table in that order"
            )
        progress.record(batch.number, greatest_seq=max_time(prev_max_seq, max_seq))
        handler(batch)

    run_batches(stream, validate_and_handle, checkpoint, options)


def arrange_by_arrival(
    spark: SparkSession, source: str, inbox: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Copy a stored table to the new directory `inbox`, so that a stream reads it in `seq` order.

    With `max_files`, a job can then process a backlog of any size in bounded batches.
    """
    df = spark.read.parquet(source)
    if Folder(spark, inbox).exists():
        raise FileExistsError(inbox)
    write_arrival_files(df, "seq", inbox, max(1, math.ceil(df.count() / rows_per_file)))


def write_arrival_files(
    df: DataFrame, arrival_col: str, inbox: str, n_files: int
) -> None:
    """Append files range-partitioned by `arrival_col`, with modification times in that order."""
    folder = Folder(df.sparkSession, inbox)
    existing_files = set(folder.names())
    writer = df.repartitionByRange(n_files, arrival_col).write.option(
        "maxRecordsPerFile", 0
    )
    writer.parquet(inbox, mode="append")
    new_files = [
        name
        for name in folder.names()
        if name.startswith("part-") and name not in existing_files
    ]
    folder.date_in_order(sorted(new_files, key=lambda name: int(name.split("-")[1])))
