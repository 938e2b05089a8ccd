"""Jobs that load and maintain file-based or JDBC tables.

A table location is either a directory or a JDBC URL followed by `#` and the table name. For JDBC
tables, `connection` takes Spark's JDBC options, such as `user`, `batchsize` and `numPartitions`.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.times import HOUR
from emberline.functions.values import named
from emberline.operators import history as rules
from emberline.operators.aggregates import sensor_stats
from emberline.operators.payloads import LOADED, decode_csv
from emberline.operators.readings import merge, filter_above_threshold
from emberline.plans.scratch import cached, materialize
from emberline.sources.feeds import CSV_LINES, READING_CORRECTIONS, SENSOR_READINGS
from emberline.sources.folders import Folder
from emberline.sources.jdbc import JdbcTable
from emberline.sources.tables import (
    Commit,
    FolderTable,
    Table,
    get_load_token,
    open_table,
    semi_join,
)
from emberline.streaming.arrivals import run_in_arrival_order
from emberline.streaming.progress import ProgressStore
from emberline.streaming.runner import (
    DEFAULT_OPTIONS,
    NO_SETTINGS,
    MicroBatch,
    RunOptions,
    run,
    run_aggregates,
    run_batches,
)

PAIRING_MARKER_FILE = "_partner"


def import_table(
    spark: SparkSession, source: str, target: str | Table, load_id: str = ""
) -> None:
    """Append a plain Parquet file or directory to a stored table, for example as an initial load.

    Idempotent: re-importing the same files or reusing a `load_id` adds no rows.
    """
    source_df = spark.read.parquet(source)
    open_table(spark, target).append(source_df, get_load_token(source_df, load_id))


def load_database(
    spark: SparkSession,
    source: str,
    history: str | Table,
    latest: str | Table,
    quarantine: str | Table,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    connection: Mapping[str, str] = NO_SETTINGS,
) -> None:
    """Append a stream's valid readings to `history` and upsert the last per sensor into `latest`.

    Invalid readings go to `quarantine` with a rejection reason. When a failed batch is retried,
    tables that have already committed it are skipped.
    """
    history, latest, quarantine = (
        open_table(spark, location, connection)
        for location in (history, latest, quarantine)
    )

    def process_batch(batch: MicroBatch) -> None:
        valid_df = batch.rows.filter("reason IS NULL")
        _append_to_history(history, valid_df, batch.token)
        latest.upsert(rules.to_latest_rows(valid_df), ["sensor_id"], batch.token)
        quarantine.append(batch.rows.filter("reason IS NOT NULL"), batch.token)

    stream = SENSOR_READINGS.stream(spark, source, options.max_files)
    validated_df = stream.withColumn("reason", rules.rejection_reason())
    run_in_arrival_order(validated_df, process_batch, checkpoint, options)


def append_history(
    spark: SparkSession,
    source: str,
    history: str | Table,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    connection: Mapping[str, str] = NO_SETTINGS,
) -> None:
    """Append a stream's storable readings to the history table exactly once."""
    table = open_table(spark, history, connection)

    def process_batch(batch: MicroBatch) -> None:
        _append_to_history(table, batch.rows, batch.token)

    stream = rules.filter_storable(
        SENSOR_READINGS.stream(spark, source, options.max_files)
    )
    run_batches(stream, process_batch, checkpoint, options)


def correct_history(
    spark: SparkSession, corrections: str, history: str | Table
) -> DataFrame:
    """Apply temperature corrections to matching history rows and return the updated rows."""
    table = open_table(spark, history)
    corrected_df = rules.get_corrected_rows(
        table.read(), READING_CORRECTIONS.read(spark, corrections)
    )
    corrected_df = materialize(corrected_df, "corrections")
    _write_corrections(table, corrected_df)
    return corrected_df


def follow_corrections(
    spark: SparkSession,
    source: str,
    history: str | Table,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    connection: Mapping[str, str] = NO_SETTINGS,
) -> None:
    """Like `correct_history`, but for a stream of corrections whose files are in arrival order.

    If the history table has a `correction_seq` column, it records the correction applied to each
    row. Failed writes are retried up to the restart limit in `options`.
    """
    table = open_table(spark, history, connection)

    def process_batch(batch: MicroBatch) -> None:
        _write_corrections(
            table, rules.get_corrected_rows(table.read(), batch.rows), batch.token
        )

    stream = READING_CORRECTIONS.stream(spark, source, options.max_files)
    run_in_arrival_order(stream, process_batch, checkpoint, options)


def condense_history(
    spark: SparkSession,
    history: str | Table,
    hourly: str | Table,
    cutoff_ms: int,
    journal: str,
    connection: Mapping[str, str] = NO_SETTINGS,
) -> None:
    """Deduplicate the history and replace readings before the cutoff with hourly rollups.

    Each run records its rollups in a write-ahead log under `journal`, then updates both tables
    using that entry's idempotency token. The next run completes an interrupted one, provided
    nothing else has written to the history table in the meantime.
    """
    history, hourly = (
        open_table(spark, location, connection) for location in (history, hourly)
    )
    journal_table = FolderTable(spark, f"{journal}/notes")
    progress = ProgressStore(spark, f"{journal}/finished")

    def apply_journal_entry(entry: Commit) -> None:
        hourly.upsert(
            journal_table.written_in(entry.number), rules.READING_KEY, entry.token
        )
        recent_df = history.read().filter(
            F.col("ts_ms") >= int(entry.token.rpartition("_")[2])
        )
        history.replace(rules.deduplicate_history(recent_df), entry.token)
        progress.record(entry.number)

    for pending_entry in journal_table.commits()[
        progress.latest().get("number", -1) + 1 :
    ]:
        apply_journal_entry(pending_entry)
    expired_df = rules.deduplicate_history(
        history.read().filter(F.col("ts_ms") < cutoff_ms)
    )
    rollups_df = rules.merge_summaries(rules.to_summaries(expired_df, HOUR))
    if hourly.exists():
        existing_df = semi_join(hourly.read(), rollups_df, rules.READING_KEY)
        rollups_df = rules.merge_summaries(merge(rollups_df, existing_df))
    journal_table.append(rollups_df, f"{uuid.uuid4().hex}_{cutoff_ms}")
    apply_journal_entry(journal_table.commits()[-1])


def backfill_history(
    spark: SparkSession, lines: str, history: str | Table, quarantine: str | Table
) -> DataFrame:
    """Backfill missing history readings from uploaded CSV lines and return those readings."""
    table = open_table(spark, history)
    reason = F.when(F.col("outcome") != LOADED, F.col("outcome")).otherwise(
        rules.rejection_reason()
    )
    with cached(
        decode_csv(CSV_LINES.read(spark, lines)).withColumn("reason", reason)
    ) as validated_df:
        rejected_df = validated_df.filter("reason IS NOT NULL").select(
            "line_id", "raw_line", "reason"
        )
        open_table(spark, quarantine).upsert(rejected_df, ["line_id"])
        missing_df = rules.find_missing_readings(
            validated_df.filter("reason IS NULL"), table.read()
        )
        missing_df = materialize(missing_df, "backfill")
    _append_to_history(table, missing_df, number="line_id")
    return missing_df


def maintain_sensor_stats(
    spark: SparkSession,
    source: str,
    output: str | Table,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    connection: Mapping[str, str] = NO_SETTINGS,
) -> None:
    """Upsert each sensor's mean, maximum, minimum and count whenever a batch changes them."""
    table = open_table(spark, output, connection)
    columns = named(
        sensor_id="sensor_id",
        avg_temperature="avg_temp",
        max_temperature="max_temp",
        min_temperature="min_temp",
        data_count="n_rows",
        update_time=F.current_timestamp(),
    )

    def process_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows.select(*columns), ["sensor_id"], batch.token)

    stream = SENSOR_READINGS.stream(spark, source, options.max_files)
    run_aggregates(
        sensor_stats(stream.dropna(subset="sensor_id")),
        process_batch,
        checkpoint,
        options,
    )


def insert_warm_readings(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    options: RunOptions = DEFAULT_OPTIONS,
    table_name: str = "",
    threshold: float = 25.0,
) -> DataFrame:
    """Stream readings above the threshold into a catalog table at `output` and return the table.

    The table is created if needed, with a default name derived from `output`. The job fails if the
    name is registered at another location, or if either `output` or `checkpoint` was previously
    paired with a different path.
    """
    output_path = Folder(spark, output)
    checkpoint_path = Folder(spark, checkpoint)
    name = (
        table_name
        or f"warm_readings_{hashlib.sha256(output_path.uri.encode()).hexdigest()[:16]}"
    )
    stream = SENSOR_READINGS.stream(spark, source, options.max_files)
    warm_df = filter_above_threshold(stream, threshold).select(
        "sensor_id", "temperature"
    )
    table_exists = spark.catalog.tableExists(name)
    if table_exists and _get_table_location(spark, name).uri != output_path.uri:
        raise ValueError(f"the table {name} is stored elsewhere than at {output}")
    _bind_output_to_checkpoint(output_path, checkpoint_path)
    if not table_exists:
        spark.catalog.createTable(name, output_path.uri, "parquet", warm_df.schema)
    writer = warm_df.writeStream.format("parquet").option(
        "checkpointLocation", f"{checkpoint}/query"
    )
    run([writer], options, start=lambda writer: writer.toTable(name))
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _get_table_location(spark: SparkSession, table_name: str) -> Folder:
    details_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table_name}
    )
    return Folder(
        spark, details_df.filter("col_name = 'Location'").first()["data_type"]
    )


def _bind_output_to_checkpoint(output: Folder, checkpoint: Folder) -> None:
    """Pair the output and checkpoint using marker files, failing if either is paired elsewhere.

    Spark's file sink silently skips batches already recorded in either location.
    """
    pairs = [(output, checkpoint), (checkpoint, output)]
    for directory, paired_dir in pairs:
        if (
            directory.child(PAIRING_MARKER_FILE).exists()
            and directory.read_text(PAIRING_MARKER_FILE) != paired_dir.uri
        ):
            raise ValueError(
                f"{directory.path} belongs with {directory.read_text(PAIRING_MARKER_FILE)}"
            )
    for directory, paired_dir in pairs:
        if not directory.child(PAIRING_MARKER_FILE).exists():
            directory.write_text(PAIRING_MARKER_FILE, paired_dir.uri)


def _write_corrections(
    history: Table, corrected_df: DataFrame, token: str | None = None
) -> None:
    table_columns = history.read().columns
    if isinstance(history, JdbcTable):
        update_columns = [
            name for name in ("temperature", "correction_seq") if name in table_columns
        ]
        history.update(
            corrected_df.select("history_id", *update_columns), ["history_id"], token
        )
    else:
        history.upsert(corrected_df.select(*table_columns), ["history_id"], token)


def _append_to_history(
    history: Table,
    readings_df: DataFrame,
    token: str | None = None,
    number: str = "seq",
) -> None:
    """Append readings with new history ids, including arrival order if the table has `seq`."""
    if not history.exists():
        history.append(rules.to_history_rows(readings_df, 0, number), token)
        return
    new_rows_df = rules.to_history_rows(
        readings_df, history.greatest("history_id") or 0, number
    )
    history.append(new_rows_df.select(*history.read().columns), token)
