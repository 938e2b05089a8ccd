"""Compare each streaming job with its reference SQL across micro-batches and simulated crashes.

Each input file is processed as a separate micro-batch. From the second batch on, the job crashes
after every committed write. Once a batch succeeds, it is replayed in full to check idempotency.
"""

from __future__ import annotations

import pytest
from pyspark.sql.streaming import DataStreamWriter

from emberline.plans.slicing import DEFAULT_TASK_ROWS, TASK_ROWS_SETTING
from emberline.sources.feeds import Feed
from emberline.sources.tables import FolderTable
from tests.catalogue import QUERIES, checked_ahead
from tests.comparing import assert_tables_equal, run_sql
from tests.samples import feeds_with_extreme_timestamps, setting, write_feed

EVENT_TIME_JOBS = [
    "window_summary_job",
    "timer_alerts_job",
    "pattern_alerts_job",
    "running_state_job",
    "trend_watch_job",
]
STREAMING_JOBS = [
    *EVENT_TIME_JOBS,
    "latest_record_job",
    "correction_stream_job",
    "lookup_join",
    "late_data_job",
    "reading_router_job",
    "sensor_monitor_job",
    "database_load_job",
    "history_append_once_job",
    "stats_table_job",
    "insert_select_job",
    "join_metadata",
    "enrichment_job",
    "group_having",
    "dashboard_metrics",
    "top_n_per_area",
    "daily_pv_uv_stream",
    "hot_items_stream",
    "stream_as_table",
    "topic_subscribe",
    "topic_json_events",
    "topic_relay_job",
    "topic_stats_feed_job",
    "topic_to_minute_stats",
]


class SimulatedCrash(Exception):
    pass


@pytest.fixture(scope="module")
def crashes():
    """Read one file per batch, inject crashes and replays, and yield each crash's table path."""
    original_stream = Feed.stream
    original_publish = FolderTable._publish
    original_foreach_batch = DataStreamWriter.foreachBatch
    crashed_table_paths = []

    def publish_and_crash(table, files, commit):
        original_publish(table, files, commit)
        if "-" in commit.token and not commit.token.endswith("-0"):
            crashed_table_paths.append(table.folder.path)
            raise SimulatedCrash

    def foreach_batch_with_retries(writer, batch_handler):
        def process_and_replay(batch_df, batch_id):
            successful_runs = 0
            while successful_runs < 2:
                try:
                    batch_handler(batch_df, batch_id)
                    successful_runs += 1
                except SimulatedCrash:
                    continue

        return original_foreach_batch(writer, process_and_replay)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Feed,
            "stream",
            lambda feed, spark, path, *_: original_stream(feed, spark, path, 1),
        )
        patch.setattr(FolderTable, "_publish", publish_and_crash)
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_retries)
        yield crashed_table_paths


@pytest.fixture(scope="module")
def against_sql(spark, odd_tables, crashes):
    def assert_matches_sql(name):
        query, sql = QUERIES[name]
        assert_tables_equal(query(spark, odd_tables), run_sql(sql, odd_tables))

    return assert_matches_sql


@pytest.fixture(scope="module")
def under_stress(request, against_sql):
    with checked_ahead(request, against_sql) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_job_matches_sql_across_batches_crashes_and_replays(
    under_stress, crashes, name
):
    under_stress[name].result()
    if name == "window_summary_job":
        assert any("/condensed/" in path for path in crashes)


@pytest.mark.parametrize(
    "job", ["hot_items_stream", "reading_router_job", "late_data_job"]
)
def test_batch_boundaries_do_not_affect_results_with_extreme_timestamps(
    spark, tmp_path, crashes, job
):
    results = []
    for num_files in (1, 2):
        input_dir = f"{tmp_path}/{num_files}"
        for feed, rows in feeds_with_extreme_timestamps().items():
            write_feed(feed, rows, feed.path_in(input_dir), num_files)
        results.append(QUERIES[job][0](spark, input_dir))
    assert_tables_equal(*results)


@pytest.fixture(scope="module")
def in_single_tasks(request, spark, against_sql):
    with (
        setting(spark, TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)),
        checked_ahead(request, against_sql) as futures,
    ):
        yield futures


@pytest.mark.parametrize(
    "name", [*EVENT_TIME_JOBS, "join_metadata", "hot_items_stream"]
)
def test_single_task_plans_for_small_batches_match_sql(in_single_tasks, name):
    in_single_tasks[name].result()
