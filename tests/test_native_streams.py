"""Test native Structured Streaming operators against their batch equivalents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emberline.jobs.dashboards import (
    publish_dashboard,
    publish_leaderboard,
    publish_window_rankings,
)
from emberline.operators import aggregates, ranking, readings, windows
from emberline.queries.common import run_stream
from emberline.sources.feeds import SENSOR_READINGS
from emberline.sources.tables import read_table
from emberline.streaming import watermarked
from emberline.streaming.runner import RunOptions, run, run_to_files
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.samples import NEW_YEAR_MS, write_feed


def shift_to_2021(df):
    """Return complete readings with their timestamps shifted to 2021.

    The edge-case readings start before 1970, which is earlier than Spark's initial watermark.
    """
    return readings.complete(df).withColumn("ts_ms", F.col("ts_ms") + NEW_YEAR_MS)


@pytest.fixture
def stored(spark, odd_tables):
    return shift_to_2021(SENSOR_READINGS.load(spark, odd_tables))


@pytest.fixture
def streamed(spark, odd_tables, tmp_path):
    def run_operator(operator):
        stream = shift_to_2021(
            SENSOR_READINGS.stream(spark, SENSOR_READINGS.path_in(odd_tables))
        )
        result = operator(watermarked.with_event_time(stream))
        return run_to_files(
            result, f"{tmp_path}/out", f"{tmp_path}/state", RunOptions(restarts=0)
        )

    return run_operator


def is_closed(end_col, readings_df):
    return F.col(end_col) <= readings_df.agg(F.max("ts_ms") - 5_000).scalar()


@pytest.mark.parametrize(
    ("operator", "mode"),
    [
        (readings.clean, "append"),
        (readings.threshold_alerts, "append"),
        (readings.with_routes, "append"),
        (readings.expand_warnings, "append"),
        (aggregates.last_arrived, "complete"),
        (
            lambda df: ranking.latest(df, ["sensor_id"], readings.EVENT_ORDER),
            "complete",
        ),
    ],
)
def test_batch_operator_supports_streaming_input(
    spark, odd_tables, tmp_path, operator, mode
):
    result = operator(
        SENSOR_READINGS.stream(spark, SENSOR_READINGS.path_in(odd_tables))
    )
    writer = result.writeStream.format("memory").queryName("streamed").outputMode(mode)
    run([writer.option("checkpointLocation", str(tmp_path))], RunOptions(restarts=0))
    assert_tables_equal(
        spark.table("streamed"), operator(SENSOR_READINGS.load(spark, odd_tables))
    )


def test_streaming_dashboard_matches_batch_sum_and_stddev(spark, odd_tables):
    source = SENSOR_READINGS.path_in(odd_tables)
    options = RunOptions(max_files=2, restarts=0)
    actual = read_table(
        spark, run_stream(publish_dashboard, spark, source, options=options)
    )
    expected = aggregates.fleet_stats(SENSOR_READINGS.load(spark, odd_tables))
    assert_tables_equal(
        *[df.select("sum_temp", "stddev_temp") for df in (actual, expected)]
    )


def test_closed_sliding_windows_match_batch(streamed, stored):
    expected = windows.window_stats(stored, 10_000, 5_000).filter(
        is_closed("window_end_ms", stored)
    )
    actual = streamed(
        lambda events: watermarked.window_stats(events, "10 seconds", "5 seconds")
    )
    assert_tables_equal(actual, expected.drop("first_ts_ms"))


def test_closed_sessions_match_batch(streamed, stored):
    expected = windows.sensor_sessions(stored).filter(
        is_closed("session_end_ms", stored)
    )
    actual = streamed(watermarked.session_stats).drop(
        "avg_temp", "max_temp", "min_temp"
    )
    assert_rows_equal(actual, expected.drop("first_temperature").collect())


def test_removes_duplicate_readings(streamed, stored):
    key_cols = ("sensor_id", "ts_ms")
    assert_tables_equal(
        streamed(watermarked.without_resends).select(*key_cols),
        stored.select(*key_cols).distinct(),
    )


def test_late_reading_updates_window_ranking(spark, tmp_path):
    rows = [
        (1, "a", 0, 20.0),
        (2, "b", 9, 21.0),
        (3, "a", 65_000, 1.0),
        (4, "a", 65_001, 1.0),
    ]
    rows += [(5, "a", 65_002, 1.0), (6, "late", 5, 99.0)]
    input_dir = write_feed(SENSOR_READINGS, rows, tmp_path / "in", files=6)
    output = run_stream(
        publish_window_rankings, spark, input_dir, options=RunOptions(max_files=1)
    )
    updated_ranking = [
        (60_000, 1, "late", 99.0),
        (60_000, 2, "b", 21.0),
        (60_000, 3, "a", 20.0),
    ]
    assert_rows_equal(
        read_table(spark, output), [*updated_ranking, (120_000, 1, "a", 1.0)]
    )


@pytest.mark.parametrize(("per", "group"), [("sensor", ["sensor_id"]), ("site", [])])
def test_leaderboards_match_batch(spark, odd_tables, per, group):
    source = SENSOR_READINGS.path_in(odd_tables)
    options = RunOptions(max_files=2, restarts=0)
    output = run_stream(
        publish_leaderboard, spark, source, options=options, n=3, per=per
    )
    expected = ranking.hottest(SENSOR_READINGS.load(spark, odd_tables), 3, group)
    assert_tables_equal(read_table(spark, output), expected)
