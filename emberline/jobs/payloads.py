"""Jobs that export readings as JSON and CSV, and ingest either format into a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.values import named
from emberline.operators import payloads
from emberline.operators.payloads import LOADED
from emberline.operators.readings import complete
from emberline.plans.tasks import (
    dealt,
    run_concurrently,
    estimate_sort_tasks,
    with_settings,
)
from emberline.sources.feeds import CSV_LINES, SENSOR_READINGS
from emberline.sources.tables import overwrite_tables, open_folder_tables
from emberline.sources.topics import Broker, Subscription, open_broker

QUARANTINED = "quarantined"
ERROR_POLICIES = ("fail", "drop", "quarantine")
VALUES = ("sensor_id", "ts_ms", "temperature")

# JSON export files are read back whole, so cap the line count and total sensor id bytes per file.
MAX_FILE_LINES = 2**17
MAX_FILE_ID_BYTES = 2**23
# Files are keyed by writer task and file number within that task, both parsed from the file name.
FILE_KEY_COLUMNS = ("task_no", "file_no")
FILE_NAME_PATTERN = r"\Apart-(\d+)-.*-c(\d+)\.txt"
INDEX_SCHEMA = "task_no int, file_no int, line_no int, seq bigint, checksum int"
MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def export_json(spark: SparkSession, source: str, output: str, index: str) -> None:
    """Export stored readings to a new folder as JSON Lines: sensorId, timestamp and temperature.

    The format has no `seq` field, so a Parquet index in the new folder `index` maps each `seq` to
    its file, line number and checksum.
    """
    lines = payloads.encode(SENSOR_READINGS.read(spark, source))
    # Every pass must partition the source identically, even if the executor count changes.
    min_partitions = spark.conf.get(MIN_PARTITIONS_CONF, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with with_settings(spark, {MIN_PARTITIONS_CONF: min_partitions}):
        lines_per_file = _get_max_lines_per_file(lines)
        lines.select("json_text").write.option(
            "maxRecordsPerFile", lines_per_file
        ).text(output)
        index_entries = lines.select(
            *_line_position_columns(lines_per_file),
            "seq",
            _checksum().alias("checksum"),
        )
        # Enable delta encoding, which stores increasing integers very compactly.
        encoding_options = {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
        }
        index_entries.write.options(**encoding_options).parquet(index)


def export_csv(spark: SparkSession, source: str, output: str) -> None:
    """Export complete readings to a new folder as headerless CSV: `id,time,temperature`."""
    readings = complete(SENSOR_READINGS.read(spark, source))
    payloads.encode(readings).select("csv_line").write.text(output)


def export_readings(spark: SparkSession, source: str, output: str) -> None:
    """Export stored readings as UTF-8 to the `csv` and `json` subfolders, plus the JSON `index`."""
    exports = [
        lambda: export_json(spark, source, f"{output}/json", f"{output}/index"),
        lambda: export_csv(spark, source, f"{output}/csv"),
    ]
    run_concurrently(spark, exports)


def read_json_export(spark: SparkSession, path: str, index: str) -> DataFrame:
    """Return the readings in a JSON export, each with its original `json_text`.

    Whole files are joined to their index entries before being split into lines and decoded. The
    read fails if a file is missing or renamed, or if its lines no longer match the index.
    """
    file_keys = [
        F.regexp_extract("_metadata.file_name", FILE_NAME_PATTERN, group)
        .try_cast("int")
        .alias(name)
        for group, name in enumerate(FILE_KEY_COLUMNS, 1)
    ]
    files = (
        spark.read.text(path, wholetext=True)
        .select(*file_keys, "value")
        .filter("value != ''")
    )
    index_entries = spark.read.schema(INDEX_SCHEMA).parquet(index)
    n_tasks = estimate_sort_tasks(spark, index_entries.count())
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("line_no", "seq", "checksum"))
    )
    entries_by_file = (
        dealt(index_entries, n_tasks, FILE_KEY_COLUMNS)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(sorted_entries.alias("entries"))
    )
    array_columns = named(
        entry=F.coalesce("entries", F.array()),
        json_text=F.coalesce(F.split(F.rtrim("value", F.lit("\n")), "\n"), F.array()),
    )
    joined = dealt(files, n_tasks, FILE_KEY_COLUMNS).join(
        entries_by_file, list(FILE_KEY_COLUMNS), "full"
    )
    lines = joined.select(
        F.inline(F.arrays_zip(*array_columns)).alias("entry", "json_text")
    )

    error_message = F.lit(f"the export in {path} does not match its index")
    validated = lines.filter(
        F.assert_true(F.col("entry.checksum") == _checksum(), error_message).isNull()
    )
    json_schema = "sensorId string, timestamp bigint, temperature double"
    reading = F.inline(
        F.array(F.from_json("json_text", json_schema, {"mode": "FAILFAST"}))
    )
    return validated.select("entry.seq", "json_text", reading).toDF(
        "seq", "json_text", *VALUES
    )


def ingest_json(
    spark: SparkSession,
    source: str | Broker,
    output: str,
    on_error: str = "fail",
    topic: str = "sensor-export",
) -> None:
    """Overwrite the `loaded` table with exported JSON readings from a topic.

    `on_error` controls how bad payloads are handled: 'fail' aborts the load without writing,
    'drop' skips them, and 'quarantine' writes them to the `quarantined` table.
    """
    decoded = payloads.decode_json(
        open_broker(spark, source).read(Subscription((topic,)))
    )
    is_valid = F.col("is_decoded")
    rows = decoded.select(
        "partition_no",
        "offset_no",
        F.when(is_valid, LOADED).otherwise(QUARANTINED).alias("outcome"),
        *VALUES,
        *named(bad_payload=F.when(~is_valid, F.col("payload"))),
    )
    error_message = F.format_string(
        "bad payload in partition %d at offset %d", "partition_no", "offset_no"
    )
    _load(rows, output, on_error, error_message)


def ingest_csv(
    spark: SparkSession, source: str, output: str, on_error: str = "fail"
) -> None:
    """Overwrite the `loaded` table with readings parsed from uploaded CSV lines.

    `on_error` works as in `ingest_json`. For quarantined lines, `outcome` holds the failure reason.
    """
    bad_line = F.when(F.col("outcome") != LOADED, F.col("raw_line"))
    decoded = payloads.decode_csv(CSV_LINES.read(spark, source))
    rows = decoded.select("line_id", "outcome", *VALUES, bad_line.alias("bad_line"))
    _load(
        rows, output, on_error, F.format_string("%s in line %d", "outcome", "line_id")
    )


def _get_max_lines_per_file(readings: DataFrame) -> int:
    """Return `MAX_FILE_LINES`, or a lower limit if long sensor ids would make a file too large."""
    lines_per_file = MAX_FILE_LINES
    while lines_per_file > 1:
        by_file = readings.select(
            *_line_position_columns(lines_per_file), "sensor_id"
        ).groupBy(*FILE_KEY_COLUMNS)
        id_bytes = by_file.agg(F.sum(F.octet_length("sensor_id")).alias("n_bytes"))
        max_id_bytes = id_bytes.agg(F.zeroifnull(F.max("n_bytes"))).first()[0]
        if max_id_bytes <= MAX_FILE_ID_BYTES:
            break
        lines_per_file = max(
            1, lines_per_file * MAX_FILE_ID_BYTES // (2 * max_id_bytes)
        )
    return lines_per_file


def _line_position_columns(lines_per_file: int) -> list[Column]:
    """Return task, file and line number columns for files that roll over at `lines_per_file`."""
    # The lower 33 bits of this id are the row number within the partition.
    row_no = "(monotonically_increasing_id() % shiftleft(1L, 33))"
    return named(
        task_no=F.spark_partition_id(),
        file_no=F.expr(f"int({row_no} div {lines_per_file})"),
        line_no=F.expr(f"int({row_no} % {lines_per_file})"),
    )


def _checksum() -> Column:
    return (F.crc32("json_text") % 2**16).cast("int")


def _load(rows: DataFrame, output: str, on_error: str, error_message: Column) -> None:
    if on_error not in ERROR_POLICIES:
        raise ValueError(f"on_error must be one of {ERROR_POLICIES}")
    tables = open_folder_tables(rows.sparkSession, output, [LOADED, QUARANTINED])
    is_valid = F.col("outcome") == LOADED
    if on_error == "quarantine":
        table_name = F.when(is_valid, LOADED).otherwise(QUARANTINED)
        overwrite_tables(rows.withColumn("table", table_name), "table", tables)
    elif on_error == "drop":
        tables[LOADED].replace(rows.filter(is_valid))
    else:
        tables[LOADED].replace(
            rows.filter(F.assert_true(is_valid, error_message).isNull())
        )
