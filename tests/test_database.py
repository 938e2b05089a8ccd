"""Tests for the database jobs on file-based tables and in-memory Derby embedded in Spark's JVM."""

from __future__ import annotations

import uuid
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from emberline.jobs import database as jobs
from emberline.jobs.enrichment import enrich_readings
from emberline.queries.common import run_stream
from emberline.sources import feeds
from emberline.sources.jdbc import JdbcTable
from emberline.sources.tables import open_table, read_table
from emberline.streaming.drills import fail_once_options
from emberline.streaming.runner import RunOptions
from tests.comparing import assert_rows_equal
from tests.samples import frame, write_feed

READING_COLUMNS_DDL = (
    "sensor_id VARCHAR(50) NOT NULL, ts_ms BIGINT NOT NULL, temperature DOUBLE NOT NULL"
)
TABLE_COLUMNS_DDL = {
    "history": f"history_id BIGINT PRIMARY KEY, {READING_COLUMNS_DDL}, created_at TIMESTAMP",
    "latest": f"{READING_COLUMNS_DDL}, updated_at TIMESTAMP, PRIMARY KEY (sensor_id)",
    "info": """sensor_id VARCHAR(50), sensor_name VARCHAR(50), sensor_location VARCHAR(50),
        install_date VARCHAR(10)""",
    "hourly": """sensor_id VARCHAR(50), ts_ms BIGINT, n BIGINT, n_values BIGINT, avg_temp DOUBLE,
        max_temp DOUBLE, min_temp DOUBLE""",
    "stats": """sensor_id VARCHAR(50) PRIMARY KEY, avg_temperature DOUBLE, max_temperature DOUBLE,
        min_temperature DOUBLE, data_count BIGINT, update_time TIMESTAMP""",
}
VALUES = ("sensor_id", "ts_ms", "temperature")


def create_jdbc_table(spark, database: str, name: str) -> JdbcTable:
    table = open_table(spark, f"jdbc:derby:memory:{database};create=true#{name}")
    assert not table.exists()
    table.execute(f"CREATE TABLE {name} ({TABLE_COLUMNS_DDL[name]})")
    return table


@pytest.fixture(params=["folder", "database"])
def new_table(request, spark, tmp_path):
    database = uuid.uuid4().hex
    if request.param == "database":
        return lambda name: create_jdbc_table(spark, database, name)
    return lambda name: open_table(spark, f"{tmp_path}/{name}")


@pytest.fixture
def history(spark, new_table):
    table = new_table("history")
    rows = [(40, "a", 1, 10.0, 0), (41, "a", 1, 11.0, None), (90, "b", 2, 12.0, 0)]
    table.append(frame(spark, feeds.STORED_HISTORY, rows))
    return table


def test_load_is_idempotent_on_replay_and_resumes(spark, tmp_path, new_table, history):
    latest = new_table("latest")
    latest.append(
        frame(spark, feeds.STORED_LATEST, [("a", 999, 1.0, 0), ("kept", 5, 2.0, 0)])
    )
    batches = [
        [(1, "a", 7, 20.0), (2, "a", 3, 21.0), (3, "", 3, 21.0)],
        [(9, "new", 4, 22.0)],
    ]
    for rows in batches:
        input_dir = write_feed(feeds.SENSOR_READINGS, rows, tmp_path / "inbox")
        quarantine = f"{tmp_path}/quarantine"
        checkpoint = f"{tmp_path}/checkpoint"
        jobs.load_database(
            spark,
            input_dir,
            history,
            latest,
            quarantine,
            checkpoint,
            fail_once_options(),
        )

    assert_rows_equal(
        latest.read().select(*VALUES), [("a", 3, 21), ("kept", 5, 2), ("new", 4, 22)]
    )
    inserted_df = history.read().filter("history_id > 90 AND created_at IS NOT NULL")
    assert_rows_equal(
        inserted_df.drop("created_at"),
        [(91, "a", 7, 20), (92, "a", 3, 21), (93, "new", 4, 22)],
    )
    assert history.read().count() == 6
    assert_rows_equal(
        read_table(spark, quarantine).select("seq", "reason"), [(3, "missing_id")]
    )


def test_corrections_update_only_temperature_and_are_idempotent(
    spark, tmp_path, history
):
    rows = [(1, "a", 1, 50.0), (2, "a", 1, 60.0), (3, "a", 1, None), (4, "c", 1, 70.0)]
    input_dir = write_feed(feeds.READING_CORRECTIONS, rows, tmp_path / "feed")
    for _ in range(2):
        jobs.correct_history(spark, input_dir, history)
        expected = [(40, "a", 1, 60, 0), (41, "a", 1, 60, None), (90, "b", 2, 12, 0)]
        assert_rows_equal(history.read(), expected)


def test_backfill_inserts_each_missing_reading_once(spark, tmp_path, history):
    lines = [(1, "a,1,99"), (2, "a,2,30"), (3, "a,2,31"), (4, "a,3,101")]
    input_dir = write_feed(feeds.CSV_LINES, lines, tmp_path / "lines")
    quarantine = f"{tmp_path}/bad"
    assert_rows_equal(
        jobs.backfill_history(spark, input_dir, history, quarantine), [("a", 2, 30, 2)]
    )
    assert_rows_equal(jobs.backfill_history(spark, input_dir, history, quarantine), [])
    assert_rows_equal(
        history.read().filter("history_id > 90").select(*VALUES), [("a", 2, 30)]
    )
    assert_rows_equal(read_table(spark, quarantine), [(4, "a,3,101", "out_of_range")])


def test_statistics_are_upserted_incrementally(spark, tmp_path, new_table):
    stats = new_table("stats")
    for rows in ([(1, "a", 1, 10.0), (2, "b", 1, None)], [(3, "a", 2, 20.0)]):
        input_dir = write_feed(feeds.SENSOR_READINGS, rows, tmp_path / "inbox")
        jobs.maintain_sensor_stats(
            spark, input_dir, stats, f"{tmp_path}/checkpoint", fail_once_options()
        )
    expected = [("a", 15, 20, 10, 2), ("b", None, None, None, 1)]
    assert_rows_equal(stats.read().drop("update_time"), expected)
    update_times = dict(stats.read().select("sensor_id", "update_time").collect())
    assert update_times["a"] > update_times["b"]


@pytest.mark.parametrize(
    ("ids", "n_tasks"),
    [
        ([*(f"sensor_{n}" for n in range(80)), None, "", "ü", "sensor_1"], 8),
        ([f"{n}'s \\ %" for n in range(8)], 8),
        ([None, "'", "'"], 1),
        ([], 1),
    ],
)
def test_partitioned_read_of_string_only_table_is_complete_and_balanced(
    spark, ids, n_tasks
):
    info = create_jdbc_table(spark, uuid.uuid4().hex, "info")
    rows = [(sensor, "oven", None, None) for sensor in ids]
    info.append(frame(spark, feeds.SENSOR_INFO, rows))
    stored_df = info.read()
    assert_rows_equal(stored_df, rows)
    assert stored_df.filter("sensor_name = 'other'").isEmpty()
    partition_sizes = stored_df.rdd.glom().map(len).collect()
    assert len(partition_sizes) == n_tasks
    assert max(partition_sizes) <= len(rows) // n_tasks + 2


def test_enrichment_uses_imported_dimension_table(spark, tmp_path, new_table):
    info = new_table("info")
    export_dir = write_feed(
        feeds.SENSOR_INFO, [("a", "Ofen ü", "hall 2", None)], tmp_path / "export"
    )
    jobs.import_table(spark, export_dir, info)
    input_dir = write_feed(
        feeds.SENSOR_READINGS, [(1, "a", 1, 1.0), (2, "b", 1, 1.0)], tmp_path / "in"
    )
    enriched_df = read_table(spark, run_stream(enrich_readings, spark, input_dir, info))
    assert_rows_equal(
        enriched_df.select("seq", "display_name"), [(1, "Ofen ü"), (2, "unknown")]
    )


def test_import_preserves_duplicate_rows_and_is_idempotent(spark, tmp_path, new_table):
    info = new_table("info")
    rows = [("a", "oven", None, None)] * 3
    export_dir = write_feed(feeds.SENSOR_INFO, rows, tmp_path / "export")
    for _ in range(2):
        jobs.import_table(spark, export_dir, info)
    assert_rows_equal(info.read(), rows)


def test_streaming_corrections_are_idempotent_on_replay_and_resume(
    spark, tmp_path, history
):
    for rows in (
        [(1, "a", 1, 50.0), (2, "b", 2, 13.0)],
        [(3, "a", 1, 60.0), (4, "c", 1, 7.0)],
    ):
        input_dir = write_feed(feeds.READING_CORRECTIONS, rows, tmp_path / "inbox")
        jobs.follow_corrections(
            spark, input_dir, history, f"{tmp_path}/checkpoint", fail_once_options()
        )
    assert_rows_equal(
        history.read(),
        [(40, "a", 1, 60, 0), (41, "a", 1, 60, None), (90, "b", 2, 13, 0)],
    )


@pytest.mark.parametrize("interrupted", ["upsert", "replace"])
def test_hourly_rollup_recovers_from_failure_and_merges_late_data(
    spark, tmp_path, monkeypatch, new_table, history, interrupted
):
    hourly = new_table("hourly")
    duplicates = [(91, "a", 1, 10.0, 0), (92, "b", 2, 12.0, 0)]
    history.append(frame(spark, feeds.STORED_HISTORY, duplicates))
    run_rollup = partial(
        jobs.condense_history, spark, history, hourly, 2, f"{tmp_path}/journal"
    )
    original_write = getattr(type(history), interrupted)

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("the connection is lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(type(history), interrupted, write_and_fail)
        run_rollup()
    run_rollup()
    assert_rows_equal(hourly.read(), [("a", 0, 2, 2, 10.5, 11, 10)])

    history.append(frame(spark, feeds.STORED_HISTORY, [(93, "a", 0, 15.0, 0)]))
    run_rollup()
    assert_rows_equal(hourly.read(), [("a", 0, 3, 3, 12, 15, 10)])
    assert_rows_equal(history.read(), [(90, "b", 2, 12, 0)])


def test_insert_warm_readings_uses_separate_table_per_output_path(spark, tmp_path):
    def run_insert(input_dir, output, checkpoint, **kwargs):
        paths = f"{tmp_path}/{output}", f"{tmp_path}/{checkpoint}"
        return jobs.insert_warm_readings(spark, input_dir, *paths, **kwargs)

    for name in ("one", "two"):
        input_dir = write_feed(
            feeds.SENSOR_READINGS, [(1, name, 1, 26.0)], tmp_path / name
        )
        assert_rows_equal(
            run_insert(input_dir, f"{name} out", f"{name} state"), [(name, 26)]
        )
    write_feed(feeds.SENSOR_READINGS, [(2, "more", 1, 27.0)], input_dir)
    assert_rows_equal(
        run_insert(input_dir, "two out", "two state"), [("two", 26), ("more", 27)]
    )

    for mismatched_dirs in [("two out", "new state"), ("new out", "two state")]:
        with pytest.raises(ValueError, match="belongs with"):
            run_insert(input_dir, *mismatched_dirs)
    run_insert(input_dir, "named out", "named state", table_name="named")
    with pytest.raises(ValueError, match="stored elsewhere"):
        run_insert(input_dir, "other out", "other state", table_name="named")


def test_update_never_inserts_and_task_retry_creates_no_duplicates(spark, monkeypatch):
    original_write = DataFrameWriter.jdbc

    def write_twice(writer, url, name, mode=None, properties=None):
        for save_mode in (mode, "append"):
            original_write(writer, url, name, save_mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    table = create_jdbc_table(spark, uuid.uuid4().hex, "history")
    table.append(
        frame(spark, feeds.STORED_HISTORY, [(1, "a", 1, 1.0, 0), (2, "a", 1, 2.0, 0)])
    )
    table.update(
        spark.createDataFrame([("a", 1, 9.0), ("z", 1, 9.0)], list(VALUES)), VALUES[:2]
    )
    assert_rows_equal(table.read(), [(1, "a", 1, 9, 0), (2, "a", 1, 9, 0)])


def test_failed_write_is_rolled_back_and_can_be_retried(spark):
    table = create_jdbc_table(spark, uuid.uuid4().hex, "latest")
    duplicate_key_rows = [("a", 1, 1.0, 0), ("a", 2, 2.0, 0)]
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.append(frame(spark, feeds.STORED_LATEST, duplicate_key_rows), "token")
    table.append(frame(spark, feeds.STORED_LATEST, duplicate_key_rows[:1]), "token")
    assert_rows_equal(table.read(), duplicate_key_rows[:1])
    catalog_df = (
        JdbcTable(spark, table.url, "sys.systables").read().filter("tabletype = 'T'")
    )
    assert_rows_equal(
        catalog_df.select("tablename"), [("LATEST",), ("EMBERLINE_WRITES",)]
    )


def test_history_ids_are_consecutive_despite_seq_gaps(spark, tmp_path, history):
    rows = [
        (seq, "z", ts_ms, 1.0) for ts_ms, seq in enumerate([-(2**63), -9, 0, 2**63 - 1])
    ]
    input_dir = write_feed(feeds.SENSOR_READINGS, rows, tmp_path / "inbox", files=2)
    jobs.append_history(
        spark, input_dir, history, f"{tmp_path}/state", RunOptions(max_files=1)
    )
    inserted_df = history.read().filter("sensor_id = 'z'").select("history_id", "ts_ms")
    assert_rows_equal(inserted_df, [(91, 0), (92, 1), (93, 2), (94, 3)])
