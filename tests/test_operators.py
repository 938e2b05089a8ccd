"""Example-based operator tests for band, window and timeout boundaries."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from emberline.functions.times import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS, event_time
from emberline.operators import (
    aggregates,
    behavior,
    incidents,
    lateness,
    orders,
    patterns,
    quality,
    ranking,
    readings,
    running,
    windows,
)
from emberline.plans.tasks import SCAN_TASKS_SETTING, SORT_ROWS_SETTING, dealt
from emberline.sources.feeds import (
    LOGIN_ATTEMPTS,
    ORDER_EVENTS,
    SENSOR_META,
    SENSOR_READINGS,
)
from tests import brute_force
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.samples import frame, edge_case_readings, make_readings, setting, write_feed


def values(spark, *temperatures):
    return make_readings(spark, list(enumerate(temperatures)))


def make_readings_at(spark, *seconds):
    return make_readings(spark, [(second, 1.0) for second in seconds])


def collect_in_seq_order(df, column):
    return [row[0] for row in df.orderBy("seq").select(column).collect()]


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, SENSOR_READINGS, edge_case_readings())


def test_severity_boundaries(spark):
    routed = readings.with_routes(
        values(spark, 17.9, 18, 20, 21, 25, 27, 27.1, math.nan)
    )
    expected = [
        "critical",
        "error",
        "warning",
        "info",
        "info",
        "warning",
        "error",
        None,
    ]
    assert collect_in_seq_order(routed, "severity") == expected


def test_category_is_derived_from_raw_temperature(spark):
    cleaned = readings.clean(values(spark, None, -60, 100, 150))
    expected = [(None, "abnormal"), (100.0, "high"), (None, "high")]
    assert_rows_equal(cleaned.select("temperature", "temp_category"), expected)


def test_alerts_are_sorted_by_temperature_descending(odd):
    temperatures = [row.temperature for row in readings.threshold_alerts(odd).collect()]
    assert temperatures == sorted(temperatures, reverse=True)


def test_readings_above_threshold_emit_warning_and_value_rows(odd):
    expected = [
        (seq, kind, sensor, value if kind == "value" else None)
        for seq, sensor, _, value in edge_case_readings()
        if value is not None and 20 < value < math.inf
        for kind in ("warning", "value")
    ]
    expanded = readings.expand_warnings(odd)
    assert_rows_equal(expanded.drop("message"), expected)
    for row in expanded.collect():
        assert (
            str(row.temperature) if row.kind == "value" else row.sensor_id or ""
        ) in row.message


def test_merge_tagged_includes_structured_and_text_rows(odd):
    feeds = {
        "reading": readings.with_description(odd),
        "text": readings.to_text_lines(odd),
    }
    merged = readings.merge_tagged(feeds)
    assert_tables_equal(
        merged.filter("origin = 'reading'").select(*readings.READING_COLUMNS),
        readings.nullify_non_finite(odd),
    )
    sensor_by_seq = {seq: sensor for seq, sensor, *_ in edge_case_readings()}
    text_df = merged.filter("origin = 'text'").select(*readings.READING_COLUMNS)
    assert_rows_equal(text_df, [(seq, None, None, None) for seq in sensor_by_seq])
    for row in merged.collect():
        assert row.message.startswith(f"{row.origin}: ")
        assert (sensor_by_seq[row.seq] or "") in row.message


def test_event_time_supports_years_1_to_9999(spark):
    boundaries = [
        MIN_TIMESTAMP_MS - 1,
        MIN_TIMESTAMP_MS,
        -1,
        MAX_TIMESTAMP_MS + 1,
        2**63 - 1,
    ]
    df = spark.createDataFrame(list(enumerate(boundaries)), "seq int, ts_ms bigint")
    rounded = df.withColumn("ms", F.unix_millis(event_time("ts_ms", 1_000)))
    assert collect_in_seq_order(rounded, "ms") == [
        None,
        MIN_TIMESTAMP_MS,
        -1_000,
        None,
        None,
    ]


def test_deduplication_ignores_invalid_readings(spark):
    validated = quality.with_verdict(
        make_readings(spark, [(0, 150), (0, 20), (0, 21), (1, None)])
    )
    assert_rows_equal(
        validated.select("seq", "verdict", "reason", "duplicate_of"),
        [
            (1, "invalid", "out_of_range", None),
            (2, "valid", None, None),
            (3, "duplicate", None, 2),
            (4, "invalid", "missing_temperature", None),
        ],
    )


def test_all_duplicates_reference_first_valid_reading(spark):
    validated = quality.with_verdict(
        make_readings(spark, [(5, 150)] * 30 + [(5, 20)] * 300)
    )
    counts = validated.groupBy("verdict", "duplicate_of").count()
    assert_rows_equal(
        counts, [("invalid", None, 30), ("valid", None, 1), ("duplicate", 31, 299)]
    )


def test_strict_validation_survives_column_pruning(spark):
    assert quality.require_valid(values(spark, -50, 100)).count() == 2
    with pytest.raises(
        SparkRuntimeException, match="reading 2 breaks the rule out_of_range"
    ):
        quality.require_valid(values(spark, 20, 100.5)).select("ts_ms").count()


def test_equal_temperatures_are_not_above_average(spark):
    assert aggregates.above_average(values(spark, *[0.1] * 7)).isEmpty()


def test_two_stage_top_n_matches_window_group_limit(spark, odd):
    expected = ranking.hottest(odd, 5, ["sensor_id"]).toArrow()
    with setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", "-1"):
        assert_tables_equal(ranking.hottest(odd, 5, ["sensor_id"]), expected)


def test_cumulative_windows_include_reading_until_cycle_end(spark):
    sums = windows.cumulative_sums(make_readings_at(spark, 150))
    assert_rows_equal(sums, [("s", 0, end * 1000, 1.0, 1) for end in (180, 240, 300)])


def test_window_size_need_not_be_multiple_of_slide(spark):
    stats = windows.window_stats(
        make_readings_at(spark, 0, 3), size_ms=5_000, slide_ms=2_000
    )
    expected = [(-4_000, 1), (-2_000, 1), (0, 2), (2_000, 1)]
    assert_rows_equal(stats.select("window_start_ms", "n"), expected)


def test_preaggregated_window_size_must_be_multiple_of_step(spark):
    with pytest.raises(ValueError, match="whole number"):
        windows.cumulative_sums(make_readings_at(spark), step_ms=2, cycle_ms=5)
    with pytest.raises(ValueError, match="whole number"):
        behavior.top_viewed_items(make_readings_at(spark), size_ms=5, slide_ms=2)


def test_top_items_are_ranked_by_window_total_not_period_count(spark):
    counts = [(0, period, 2) for period in range(3)] + [(1 + n, n, 5) for n in range(3)]
    df = spark.createDataFrame(counts, ["item_id", "ts_ms", "n_views"])
    top_items = behavior.top_viewed_items(df, n=1, size_ms=3, slide_ms=1)
    expected = [(1, 1), (2, 1), (3, 0), (4, 2), (5, 3)]
    assert_rows_equal(top_items.select("window_end_ms", "item_id"), expected)


def test_gap_equal_to_timeout_does_not_split_session(spark):
    sessions = windows.sensor_sessions(make_readings(spark, [(0, 7), (5, 3), (11, 4)]))
    assert_rows_equal(
        sessions, [("s", 0, 10_000, 2, 7.0), ("s", 11_000, 16_000, 1, 4.0)]
    )


def test_count_windows_skip_incomplete_block(spark):
    blocks = windows.count_windows(values(spark, *range(1, 13)))
    expected = [(1, 4.0625, 5), (2, 9.0625, 10)]
    assert_rows_equal(blocks.select("block_no", "smoothed", "span_max"), expected)


def test_exponential_smoothing_over_dense_window(spark):
    temperatures = [float(n % 17) for n in range(1_500)]
    expected = temperatures[0]
    for value in temperatures[1:]:
        expected = (expected + value) / 2
    smoothed = windows.smoothed_windows(
        make_readings(spark, [(3, value) for value in temperatures])
    )
    assert_rows_equal(smoothed.select("smoothed", "n"), [(expected, 1_500)])


def test_running_max_handles_negatives_and_keeps_first_timestamp(spark):
    stats = running.running_stats(values(spark, -5, -3, -4, -3))
    assert collect_in_seq_order(stats, "running_max") == [-5, -3, -3, -3]
    assert collect_in_seq_order(stats, "max_ts_ms") == [0, 1_000, 1_000, 1_000]


def test_running_state_expires_after_exactly_ten_idle_minutes(spark):
    assert collect_in_seq_order(
        running.running_state(make_readings_at(spark, 0, 599, 1199)), "spell_n"
    ) == [1, 2, 1]


def test_histogram_omits_empty_bands(spark):
    state = running.running_state(values(spark, 25, 20)).withColumn(
        "h", running.band_histogram()
    )
    assert collect_in_seq_order(state, "h") == [{"high": 1}, {"mid": 1, "high": 1}]


def test_change_rate_is_null_when_previous_value_is_zero(spark):
    changes = running.trend(values(spark, 0, 5, None, 4))
    assert collect_in_seq_order(changes, "change_rate") == [0, None, None, 0]


def test_readings_are_flagged_late_only_beyond_allowed_lateness(spark):
    df = make_readings_at(spark, 1, 15, 3, 17, 4)
    flagged = lateness.with_lateness(df, lateness.compute_window_deadlines(df))
    assert collect_in_seq_order(flagged, "is_on_time") == [
        True,
        True,
        False,
        True,
        False,
    ]
    assert collect_in_seq_order(flagged, "is_late") == [
        False,
        False,
        False,
        False,
        True,
    ]


def test_outlier_timestamp_closes_only_open_windows(spark):
    deadlines = lateness.compute_window_deadlines(
        make_readings_at(spark, 1, 12, 10**15)
    )
    expected = [(10_000, 3), (20_000, 3), (10**18 + 10_000, None)]
    assert_rows_equal(deadlines.select("window_end_ms", "closing_seq"), expected)


def test_hot_stretches_returns_all_contiguous_subsequences(spark):
    stretches = patterns.hot_stretches(
        make_readings(spark, [(110, 26), (120, 28), (124, 30), (125, 25)])
    )
    assert_rows_equal(
        stretches.select("first_seq", "last_seq", "mean_temperature"),
        [(1, 1, 26), (1, 2, 27), (1, 3, 28), (2, 2, 28), (2, 3, 29), (3, 3, 30)],
    )


def test_outlier_does_not_affect_later_stretch_means(spark):
    stretches = patterns.hot_stretches(values(spark, 1e300, 26.5, 27.5)).filter(
        "first_seq > 1"
    )
    assert_rows_equal(stretches.select("mean_temperature"), [(26.5,), (27,), (27.5,)])


def test_dense_burst_with_outlier_is_distributed_across_partitions(spark):
    df = make_readings(spark, [(0, 1e9), *((n / 100, 26.0) for n in range(1, 800))])
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        by_partition = patterns.hot_stretches(df).groupBy(
            F.spark_partition_id().alias("task")
        )
        counts = by_partition.agg(
            F.count("*"), F.count_if(F.col("mean_temperature") != 26)
        ).collect()
    _, stretch_counts, outlier_counts = zip(*counts)
    assert (sum(stretch_counts), sum(outlier_counts)) == (800 * 801 // 2, 800)
    assert max(stretch_counts) < sum(stretch_counts) / 2


def test_hot_stretches_output_partition_size_is_bounded(spark):
    df = make_readings(spark, [(second, 26.0 + second % 7) for second in range(3_000)])
    with setting(spark, SORT_ROWS_SETTING, "1000"):
        stretches = patterns.hot_stretches(df)
    counts = (
        stretches.groupBy(F.spark_partition_id())
        .agg(F.count("mean_temperature"))
        .collect()
    )
    assert max(n_rows for _, n_rows in counts) < 3_000
    assert_tables_equal(stretches, patterns.hot_stretches(df))


@pytest.mark.parametrize("n_readings", [600, 1_200])
def test_hot_stretches_shuffle_write_per_task_is_bounded(
    spark, monkeypatch, n_readings
):
    partition_sizes = []

    def repartition_spy(df, n_tasks, keys):
        counts = df.groupBy(F.spark_partition_id()).count().collect()
        partition_sizes.extend(n_rows for _, n_rows in counts)
        return dealt(df, n_tasks, keys)

    monkeypatch.setattr(patterns, "dealt", repartition_spy)
    with setting(spark, SORT_ROWS_SETTING, "1000"), setting(
        spark, SCAN_TASKS_SETTING, "2"
    ):
        patterns.hot_stretches(
            make_readings(spark, [(n / 100, 26.0) for n in range(n_readings)])
        )
    assert max(partition_sizes) < 1_500


def test_hot_stretches_scan_partition_size_is_bounded(spark, tmp_path):
    rows = [(seq, f"sensor_{seq}", 0, 26.0) for seq in range(3_200)]
    input_dir = write_feed(SENSOR_READINGS, rows, tmp_path / "readings", files=32)
    # Encode the scan partition ID in the temperature to identify the task that read each row.
    tagged_temperature = F.col("temperature") + F.spark_partition_id()
    df = SENSOR_READINGS.read(spark, input_dir).withColumn(
        "temperature", tagged_temperature
    )
    with setting(spark, SORT_ROWS_SETTING, "100"), setting(
        spark, SCAN_TASKS_SETTING, "2"
    ):
        stretches = patterns.hot_stretches(df)
        assert spark.conf.get(SCAN_TASKS_SETTING) == "2"
    partition_sizes = [
        n for _, n in stretches.groupBy("first_temperature").count().collect()
    ]
    assert sum(partition_sizes) == 3_200
    assert max(partition_sizes) <= 200


def test_high_then_low_matches_only_within_time_limit(spark):
    pairs = patterns.high_then_low(
        make_readings(spark, [(0, 31), (5, 32), (10, 20), (30, 14)])
    )
    assert_rows_equal(pairs.select("high_ms", "low_ms"), [(5_000, 30_000)])


def test_peak_detection_ignores_plateaus(spark):
    assert_rows_equal(
        patterns.peaks(values(spark, 20, 25, 25, 22, 23, 21)).select("peak_seq"), [(5,)]
    )


def test_disjoint_triples_match_greedy_search(odd):
    disjoint = patterns.rising_triples(odd).filter("is_disjoint").select("first_seq")
    assert_rows_equal(
        disjoint, brute_force.disjoint_rising_triples(edge_case_readings())
    )


def test_incidents_merge_across_workshops_sharing_a_sensor(spark):
    intervals = [
        (5, "a", 0, 10),
        (6, "b", 10, 20),
        (2, "c", 20, 30),
        (7, "c", 31, 40),
        (1, "d", 0, 99),
    ]
    runs = spark.createDataFrame(
        intervals, ["first_seq", "sensor_id", "start_ms", "end_ms"]
    )
    metadata = [
        ("a", "w1", None),
        ("b", "w1", None),
        ("b", "w2", None),
        ("c", "w2", None),
    ]
    actual = incidents.assign_heat_incidents(
        runs, frame(spark, SENSOR_META, [*metadata, ("d", None, None)])
    )
    assert_rows_equal(
        actual.select("first_seq", "incident_id", "incident_runs"),
        [(5, 2, 3), (6, 2, 3), (2, 2, 3), (7, 7, 1), (1, 1, 1)],
    )


def test_order_times_out_despite_cancellation_or_payment_at_deadline(spark):
    events = [
        (1, "paid", 1, "create", 1.0, 0),
        (2, "cancelled", 1, "create", 1.0, 1_000),
        (3, "paid", 1, "pay", 1.0, 5_999),
        (4, "cancelled", 1, "cancel", 1.0, 20_000),
        (5, "slow", 1, "create", 1.0, 0),
        (6, "slow", 1, "pay", 1.0, 900_000),
    ]
    outcomes = orders.order_outcomes(frame(spark, ORDER_EVENTS, events))
    assert_rows_equal(
        outcomes.select("order_id", "seconds_to_pay", "deadline_ms"),
        [("paid", 5, None), ("cancelled", None, 901_000), ("slow", None, 900_000)],
    )


def test_login_failure_streaks_overlap_and_reset_on_success(spark):
    statuses = ["fail"] * 4 + ["success"] + ["fail"] * 2
    attempts = [(seq, "user_1", status, seq) for seq, status in enumerate(statuses)]
    streaks = orders.login_failures(frame(spark, LOGIN_ATTEMPTS, attempts))
    assert_rows_equal(streaks.select("first_seq", "last_seq"), [(0, 2), (1, 3)])
