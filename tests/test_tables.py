"""Tests for folder-backed tables."""

from __future__ import annotations

import json
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from emberline.jobs.routing import InvalidReadingsError, load_strictly
from emberline.plans.slicing import TASK_ROWS_SETTING
from emberline.plans.tasks import with_settings
from emberline.sources import tables
from emberline.sources.feeds import SENSOR_READINGS
from emberline.sources.folders import Folder
from emberline.sources.tables import FolderTable, append_to_tables, open_folder_tables
from emberline.streaming.shelves import BucketedCopy, bucket_by_period
from tests.comparing import assert_rows_equal
from tests.samples import setting, write_feed


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(spark, f"{tmp_path}/a table")


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.sql(
        "SELECT inline(from_json(:rows, 'array<struct<key: string, value: int>>'))",
        {"rows": json.dumps([{"key": key, "value": value} for key, value in rows])},
    )


def test_append_is_idempotent_per_token(spark, table, pairs):
    table.append(pairs(("a", 1)), "first")
    FolderTable(spark, table.folder.path).append(pairs(("a", 1)), "first")
    table.append(pairs(("a", 1)), "second")
    assert_rows_equal(table.read(), [("a", 1)] * 2)
    assert_rows_equal(
        spark.read.parquet(table.folder.path).drop("commit"), [("a", 1)] * 2
    )


def test_write_lists_table_directory_once(table, pairs, monkeypatch):
    table.append(pairs(("a", 1)))
    listed_paths, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or list_names(folder),
    )
    assert [table.append(pairs(("a", 2)), "second") for _ in range(2)] == [1, 1]
    assert listed_paths == [table.folder.path] * 2


def test_upsert_replaces_rows_by_null_safe_key(table, pairs):
    table.append(pairs(("a", 1), ("b", 1), (None, 1)))
    table.upsert(pairs(("a", 2), ("c", 2), (None, 2)), ["key"])
    table.upsert(pairs(("c", None)), ["key"])
    assert_rows_equal(table.read(), [("a", 2), ("b", 1), ("c", None), (None, 2)])


def test_repeated_upserts_trigger_compaction(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_BEFORE_COMPACTION", 2)
    for value in range(3):
        table.upsert(
            pairs(("same", value), (f"own_{value}", value)), ["key"], f"batch-{value}"
        )
    assert [commit.action for commit in table.commits()] == ["upsert"] * 2 + [
        "replace",
        "upsert",
    ]
    assert len(table.superseded()) == 2
    assert_rows_equal(
        table.read(), [("same", 2), ("own_0", 0), ("own_1", 1), ("own_2", 2)]
    )


def test_small_upserts_do_not_rewrite_large_table(spark, table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_BEFORE_COMPACTION", 2)
    table.append(
        spark.range(5_000).selectExpr("string(id) AS key", "hash(id) AS value")
    )
    for value in range(2):
        table.upsert(pairs(("7", value)), ["key"])
    assert [commit.action for commit in table.commits()] == [
        "append",
        "upsert",
        "upsert",
    ]


def test_expiring_table_removes_only_its_own_old_versions(spark, table, pairs):
    table.replace(pairs(("earlier run", 0)))
    expiring_table = FolderTable(spark, table.folder.path, expires=True)
    for value in range(1, 5):
        expiring_table.replace(pairs(("a", value)))
    assert [commit.number for commit in table.commits()] == [0, 3, 4]
    assert_rows_equal(table.read(), [("a", 4)])


def test_bucketed_copy_reads_only_buckets_affected_by_commit(
    spark, tmp_path, table, pairs
):
    bucketed = BucketedCopy(
        table, f"{tmp_path}/shelves", ten=bucket_by_period("value", 10)
    )
    table.append(pairs(("a", 1), ("b", 2), ("a", 55), ("a", 99), ("a", None)))
    commit = table.append(pairs(("a", 1), ("c", 91)))
    assert_rows_equal(
        bucketed.beside(table.written_in(commit), commit),
        [("a", 1), ("b", 2), ("a", 99)],
    )
    assert_rows_equal(
        bucketed.groups_touched_by(commit, ["value"]), [("a", 1), ("a", 1), ("c", 91)]
    )


def test_bucketed_copy_batches_small_commits_and_reads_pending_rows(
    spark, tmp_path, table, pairs
):
    bucketed = BucketedCopy(
        table, f"{tmp_path}/shelves", ten=bucket_by_period("value", 10)
    )
    lookup_df = pairs(("any", 0))
    with setting(spark, TASK_ROWS_SETTING, "4"):
        for value, expected_commits in enumerate([0, 0, 1, 1]):
            end_commit = table.append(pairs(("a", value), ("a", 50))) + 1
            assert_rows_equal(
                bucketed.beside(lookup_df, end_commit),
                [("a", n) for n in range(end_commit)],
            )
            assert len(bucketed.copy.commits()) == expected_commits
        assert_rows_equal(bucketed.beside(lookup_df, 2), [("a", 0), ("a", 1)])


def test_failed_write_leaves_no_partial_output(spark, table):
    table.append(spark.range(2))
    entries_before = table.folder.names()
    with pytest.raises(Exception, match="broken"):
        table.append(
            spark.range(99).filter(F.assert_true(F.col("id") < 98, "broken").isNull())
        )
    assert table.folder.names() == entries_before


def test_append_rejects_schema_mismatch_and_invalid_token(spark, table, pairs):
    table.append(pairs(("a", 1)))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1))
    with pytest.raises(ValueError, match="token"):
        table.append(pairs(), "../elsewhere")


def test_append_rejects_directory_with_non_table_files(spark, tmp_path):
    feed_path = write_feed(SENSOR_READINGS, [(1, "a", 1, 1.0)], tmp_path / "plain")
    with pytest.raises(ValueError, match="other data"):
        FolderTable(spark, feed_path).append(SENSOR_READINGS.read(spark, feed_path))


def test_reading_missing_table_raises_file_not_found(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_column_max_reflects_new_commits(table, pairs):
    table.append(pairs())
    assert table.greatest("value") is None
    for value, expected_max in [(5, 5), (3, 5), (8, 8)]:
        table.append(pairs(("a", value)))
        assert table.greatest("value") == expected_max


def test_append_to_tables_writes_all_targets_and_rejects_unmatched_rows(
    spark, tmp_path, pairs
):
    targets = open_folder_tables(spark, str(tmp_path), ["a", "b"])
    append_to_tables(pairs(("a", 1), ("a", 2)), "key", targets)
    assert_rows_equal(targets["a"].read(), [(1,), (2,)])
    assert_rows_equal(targets["b"].read(), [])
    with pytest.raises(ValueError, match="no table takes"):
        append_to_tables(pairs(("a", 3), (None, 4)), "key", targets)
    assert targets["a"].read().count() == 2


def test_strict_load_is_atomic_and_idempotent(spark, tmp_path, table):
    valid_rows = [(1, " ", None, -50.0), (2, "s", 5, 100.0)]
    invalid_path = write_feed(
        SENSOR_READINGS, [*valid_rows, (3, "s", 6, 100.5)], tmp_path / "bad"
    )
    with pytest.raises(
        InvalidReadingsError, match="out_of_range: 1 readings, first at seq 3"
    ):
        load_strictly(spark, invalid_path, table)
    assert not table.exists()

    valid_path = write_feed(SENSOR_READINGS, valid_rows, tmp_path / "good")
    for _ in range(2):
        load_strictly(spark, valid_path, table)
        assert_rows_equal(table.read(), valid_rows)
    load_strictly(spark, valid_path, table, load_id="on-purpose")
    assert_rows_equal(table.read(), valid_rows * 2)


def test_task_can_write_more_partitions_than_max_open_files(spark, tmp_path):
    df = spark.range(500, numPartitions=1)
    df = df.withColumn("part", F.col("id") % (2 * tables.MAX_OPEN_FILES))
    table = FolderTable(spark, f"{tmp_path}/table", ["part"])
    table.append(df)
    assert_rows_equal(table.read(), map(tuple, df.collect()))


def test_overlapping_overrides_restore_session_config(spark):
    config_key = tables.OPEN_FILES_SETTING
    with setting(spark, config_key, "2"):
        with ExitStack() as first, ExitStack() as second:
            first.enter_context(with_settings(spark, {config_key: "9"}))
            second.enter_context(with_settings(spark, {config_key: "9"}))
            first.close()
            assert spark.conf.get(config_key) == "9"
        assert spark.conf.get(config_key) == "2"
