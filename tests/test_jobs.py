"""Test job side outputs, restart behavior and the CLI."""

from __future__ import annotations

import threading
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from emberline import cli
from emberline.jobs import (
    database,
    event_time,
    late_data,
    monitoring,
    payloads,
    reports,
    routing,
)
from emberline.operators.payloads import decode_json
from emberline.queries import lateness, readings, running
from emberline.queries.common import (
    COMPLETE_READINGS_SQL,
    FINITE_READINGS_SQL,
    READINGS_SQL,
    floor_sql,
    run_stream,
)
from emberline.sources import feeds
from emberline.sources.feeds import SENSOR_META, SENSOR_READINGS, USER_BEHAVIOR
from emberline.sources.tables import read_table
from emberline.streaming.arrivals import arrange_by_arrival
from emberline.streaming.revisions import read_results
from emberline.streaming.runner import RunOptions, run_batches
from tests.catalogue import QUERIES
from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql
from tests.samples import edge_case_readings, write_feed

TWO_BATCH_OPTIONS = RunOptions(max_files=2, restarts=0)

# Map each report to the query whose SQL defines its expected output.
REPORT_QUERY_NAMES = {
    "temperatures": "project",
    "sensor_stats": "group_stats",
    "warm_sensors": "group_having",
    "fleet_stats": "global_stats",
    "dashboard": "dashboard_metrics",
    "above_average": "above_average",
    "last_arrived": "last_arrived_values",
    "newest_readings": "dedup_latest",
    "hottest_overall": "top_n_ranked",
    "hottest_per_sensor": "top_n_per_key",
    "hottest_per_area": "top_n_per_area",
    "warmest_per_minute": "window_top_n",
    "sliding_windows": "hop_avg",
    "minute_windows": "tumble_stats",
    "cumulative_windows": "cumulate",
    "levels": "classify_level",
    "cleaned": "clean_readings",
    "threshold_alerts": "threshold_alerts",
    "trend": "lag_trend",
    "rising_triples": "rising_triples",
    "placed_readings": "join_metadata",
    "page_traffic": "pv_uv",
}
REPORT_SQL = {
    **{report: QUERIES[name][1] for report, name in REPORT_QUERY_NAMES.items()},
    "warm_readings": f"FROM {FINITE_READINGS_SQL} WHERE temperature > 20",
    "five_second_windows": f"""
        SELECT sensor_id, {floor_sql(5_000)} AS window_start_ms, avg(temperature) AS avg_temp,
            count(*) AS n
        FROM {READINGS_SQL} WHERE ts_ms IS NOT NULL GROUP BY ALL""",
}


def test_late_data_side_outputs_and_window_repair(spark, odd_tables):
    source = SENSOR_READINGS.path_in(odd_tables)
    output = run_stream(
        late_data.keep_window_maxima, spark, source, options=TWO_BATCH_OPTIONS
    )

    expected_late = run_sql(lateness.LATE_ROWS_SQL, odd_tables)
    assert_tables_equal(
        read_table(spark, f"{output}/late").select(*expected_late.column_names),
        expected_late,
    )
    closed_windows_sql = (
        f"FROM ({lateness.WINDOW_CLOSE_AUDIT_SQL}) WHERE closing_seq IS NOT NULL"
    )
    assert_tables_equal(
        read_table(spark, f"{output}/audit"), run_sql(closed_windows_sql, odd_tables)
    )

    assert not late_data.repair_window_maxima(spark, output).isEmpty()
    assert late_data.repair_window_maxima(spark, output).isEmpty()
    expected = run_sql(
        f"""SELECT sensor_id, {floor_sql(10_000)} AS window_start_ms, count(*) AS n,
            max(temperature) AS max_temperature, min(seq) AS first_seq
        FROM {COMPLETE_READINGS_SQL} GROUP BY ALL""",
        odd_tables,
    )
    assert_tables_equal(
        read_table(spark, f"{output}/windows").select(*expected.column_names), expected
    )


def test_timer_job_outputs_readings_with_time_annotations(spark, odd_tables):
    source = SENSOR_READINGS.path_in(odd_tables)
    output = run_stream(
        event_time.raise_timer_alerts, spark, source, options=TWO_BATCH_OPTIONS
    )
    events = read_table(spark, f"{output}/events").filter(
        "processing_time <= current_timestamp()"
    )
    assert_tables_equal(
        events.drop("processing_time"), run_sql(lateness.ANNOTATE_TIMES_SQL, odd_tables)
    )


def test_change_alerts_are_written_to_side_output(spark, odd_tables, tmp_path):
    output = run_stream(
        event_time.track_running_state, spark, SENSOR_READINGS.path_in(odd_tables)
    )
    expected = run_sql(running.CHANGE_ALERTS_SQL, odd_tables)
    alerts = read_results(spark, output, "change_alerts")
    assert_tables_equal(alerts.select(*expected.column_names), expected)
    event_time.publish_results(spark, output, "change_alerts", f"{tmp_path}/plain")
    assert_tables_equal(spark.read.parquet(f"{tmp_path}/plain"), alerts)


def test_monitor_keeps_running_and_picks_up_new_files(spark, tmp_path):
    input_dir = write_feed(
        SENSOR_READINGS, [(1, "a", 1, 22.0), (2, "a", None, 30.0)], tmp_path / "in"
    )
    second_batch_done = threading.Event()

    def after_batch(batch_id):
        if batch_id:
            second_batch_done.set()
        else:
            write_feed(SENSOR_READINGS, [(3, "a", 0, 22.5)], input_dir)

    options = RunOptions(every="200 milliseconds", restarts=0, after_batch=after_batch)
    args = (spark, input_dir, f"{tmp_path}/out", f"{tmp_path}/checkpoint", options)
    job_thread = threading.Thread(target=monitoring.monitor_sensors, args=args)
    job_thread.start()
    assert second_batch_done.wait(120)
    (query,) = spark.streams.active
    query.processAllAvailable()
    query.stop()
    job_thread.join()
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/out/readings").select("seq"), [(1,), (3,)]
    )
    assert_rows_equal(read_table(spark, f"{tmp_path}/out/warm"), [(3, "a", 0, 22.5)])


def test_failing_job_restarts_three_times_with_ten_second_delay(
    spark, tmp_path, monkeypatch
):
    delays, batch_tokens = [], []
    monkeypatch.setattr(
        "emberline.streaming.runner.time", SimpleNamespace(sleep=delays.append)
    )

    def fail_batch(batch):
        batch_tokens.append(batch.token)
        raise OSError("the target is down")

    input_dir = write_feed(SENSOR_READINGS, [(1, "a", 1, 1.0)], tmp_path / "in")
    with pytest.raises(StreamingQueryException, match="the target is down"):
        run_batches(
            SENSOR_READINGS.stream(spark, input_dir),
            fail_batch,
            f"{tmp_path}/checkpoint",
        )
    assert delays == [10.0] * 3
    assert batch_tokens == batch_tokens[:1] * 4


def test_reports_are_written_and_listed(spark, odd_tables, tmp_path):
    sources = [
        feed.path_in(odd_tables)
        for feed in (SENSOR_READINGS, SENSOR_META, USER_BEHAVIOR)
    ]
    report_queries = {
        **reports.REPORTS,
        "nowhere": "SELECT area FROM placements WHERE area = 'nowhere'",
    }
    manifest = reports.deliver_reports(
        spark, *sources, str(tmp_path), report_queries
    ).collect()

    assert sorted(row.report for row in manifest) == sorted(report_queries)
    assert [tuple(row) for row in manifest if not row.n_rows] == [
        ("nowhere", 0, "area")
    ]
    for name in reports.REPORTS:
        report = read_table(spark, f"{tmp_path}/{name}")
        expected = run_sql(
            REPORT_SQL[name].replace("AS data_count", "AS n"), odd_tables
        )
        assert_tables_equal(report.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "n_outputs"),
    [
        (monitoring.monitor_sensors, 1),
        (monitoring.track_running_maxima, 1),
        (late_data.keep_window_maxima, 1),
        (routing.route_readings, 1),
        (database.load_database, 3),
    ],
)
def test_rejects_files_out_of_arrival_order(spark, tmp_path, job, n_outputs):
    input_dir = write_feed(
        SENSOR_READINGS, [(7, "a", 2, 2.0), (3, "a", 1, 1.0)], tmp_path / "in", 2
    )
    outputs = [f"{tmp_path}/out{i}" for i in range(n_outputs)]
    with pytest.raises(StreamingQueryException, match="seq 3 came after seq 7"):
        job(
            spark,
            input_dir,
            *outputs,
            f"{tmp_path}/state",
            RunOptions(max_files=1, restarts=0),
        )


def test_static_table_is_replayed_in_bounded_batches(spark, odd_tables, tmp_path):
    table_path = write_feed(
        SENSOR_READINGS, edge_case_readings()[::-1], tmp_path / "stored", files=5
    )
    input_dir, batch_ids = f"{tmp_path}/inbox", []
    arrange_by_arrival(
        spark, table_path, input_dir, rows_per_file=len(edge_case_readings()) // 3 + 1
    )
    options = RunOptions(max_files=1, restarts=0, after_batch=batch_ids.append)
    output = run_stream(
        monitoring.track_running_maxima, spark, input_dir, options=options
    )
    assert batch_ids == [0, 1, 2]
    expected = run_sql(running.RECOVERABLE_STATS_JOB_SQL, odd_tables)
    assert_tables_equal(
        read_table(spark, output).select(*expected.column_names), expected
    )


@pytest.mark.parametrize(
    ("job", "feed", "table", "settings"),
    [
        (routing.split_by_quality, SENSOR_READINGS, "valid", {}),
        (routing.split_orders, feeds.ORDER_EVENTS, "paid", {}),
        (payloads.ingest_csv, feeds.CSV_LINES, "loaded", {"on_error": "drop"}),
        (
            payloads.ingest_json,
            feeds.TOPIC_RECORDS,
            "quarantined",
            {"on_error": "quarantine"},
        ),
    ],
)
def test_load_is_idempotent(spark, odd_tables, tmp_path, job, feed, table, settings):
    row_counts = []
    for _ in range(2):
        job(spark, feed.path_in(odd_tables), str(tmp_path), **settings)
        row_counts.append(read_table(spark, f"{tmp_path}/{table}").count())
    assert row_counts[0] == row_counts[1] > 0


def test_json_export_round_trips_through_decoder(spark, odd_tables, tmp_path):
    payloads.export_readings(spark, SENSOR_READINGS.path_in(odd_tables), str(tmp_path))
    decoded = decode_json(spark.read.text(f"{tmp_path}/json").toDF("payload"))
    expected = run_sql(
        f"SELECT sensor_id, ts_ms, temperature FROM {READINGS_SQL}", odd_tables
    )
    assert_tables_equal(
        decoded.filter("is_decoded").select(*expected.column_names), expected
    )


def test_formats_every_reading_as_text(spark, tmp_path):
    rows = [(1, "a", 1, 21.5), (2, None, 1, float("nan"))]
    write_feed(SENSOR_READINGS, rows, SENSOR_READINGS.path_in(tmp_path))
    lines = readings.format_rows(spark, str(tmp_path))
    assert_rows_equal(lines, [(1, "a reads 21.5"), (2, "(none) reads (none)")])


def test_cli_runs_job_and_shows_routed_table(spark, tmp_path, capsys):
    rows = [(1, "sensor_2", 1, 17.0), (2, "sensor_2", 1, 30.0), (3, "probe", 1, 500.0)]
    input_dir = write_feed(SENSOR_READINGS, rows, tmp_path / "in")
    for command in (
        f"route-readings --source {input_dir} --output {tmp_path}/out --checkpoint {tmp_path}/state",
        f"show-table --table {tmp_path}/out/invalid",
    ):
        cli.run_command(spark, cli.build_parser().parse_args(command.split()))
    assert "out_of_range" in capsys.readouterr().out
    assert len(list(tmp_path.glob("out/*/*/*/*/severity=critical/*.parquet"))) == 1


def test_cli_converts_argument_types():
    command = "summarise-windows --source a --output b --checkpoint c --hold-ms 5 --max-files 2"
    args = cli.build_parser().parse_args(command.split())
    assert (args.hold_ms, args.max_files, args.restarts) == (5, 2, 3)


def test_cli_parses_connector_options():
    command = "dispatch-messages --source a --output b --checkpoint c --start latest"
    connector_options = (
        "--consumer maxOffsetsPerTrigger=9 --consumer kafka.client.id=x=y"
    )
    args = cli.build_parser().parse_args([*command.split(), *connector_options.split()])
    assert args.consumer == {"maxOffsetsPerTrigger": "9", "kafka.client.id": "x=y"}
    assert (args.start, args.producer) == ("latest", {})
