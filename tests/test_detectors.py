"""Test timer-based detectors against worked examples and sequential reference implementations."""

from __future__ import annotations

import random

import pytest

from emberline.operators import detectors
from emberline.plans import scan, timers
from emberline.sources.feeds import SENSOR_READINGS
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.samples import frame, edge_case_readings, make_readings, setting


@pytest.fixture(autouse=True)
def small_arrow_batches(spark):
    """Use small Arrow batches so pending timers cross both batch and slice boundaries."""
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        yield


def test_rise_alert_uses_last_value_before_timer_fires(spark):
    readings = make_readings(spark, [(0, 20), (1, 21), (5, 22), (12, 23), (13, 23)])
    assert_rows_equal(
        detectors.detect_sustained_rises(readings), [(2, "s", 11_000, 22.0)]
    )


def test_reading_at_deadline_cancels_timer(spark):
    assert_rows_equal(
        detectors.detect_sustained_rises(
            make_readings(spark, [(0, 20), (1, 21), (11, 21)])
        ),
        [],
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_rises_match_sequential_reference(spark, seed):
    rows = edge_case_readings(seed)
    actual = detectors.detect_sustained_rises(frame(spark, SENSOR_READINGS, rows))
    assert_rows_equal(actual, brute_force.sustained_rises(rows))


def test_continuous_rise_preserves_alert_timing_across_slices(spark):
    rows = [(n, "s", 700 * n, n / 10) for n in range(70)]
    actual = detectors.detect_sustained_rises(frame(spark, SENSOR_READINGS, rows))
    assert_rows_equal(actual, brute_force.sustained_rises(rows))


@pytest.mark.parametrize("timers_per_block", [1, 3])
def test_long_rises_preserve_alert_timing_across_blocks(
    spark, monkeypatch, timers_per_block
):
    monkeypatch.setattr(timers, "TIMERS_PER_BLOCK", timers_per_block)
    rng = random.Random(4)
    rows = []
    ts_ms = 0
    temperature = 0.0
    for seq in range(2_000):
        ts_ms += rng.choice(
            [0, 1, 300, 700, 1_000, 2_500, 5_000, 10_000, rng.randrange(45_000)]
        )
        temperature += rng.random() > 0.02
        rows.append((seq, "s", ts_ms, temperature))
    actual = detectors.detect_sustained_rises(frame(spark, SENSOR_READINGS, rows))
    assert_rows_equal(actual, brute_force.sustained_rises(rows))


def test_continuous_rise_avoids_python_udfs_and_per_slice_jobs(spark):
    columns = (
        "id AS seq",
        "'s' AS sensor_id",
        "700 * id AS ts_ms",
        "id / 10 AS temperature",
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "endless rise")
    actual = detectors.detect_sustained_rises(spark.range(100_000).selectExpr(*columns))
    assert sorted(row.start_seq for row in actual.collect()) == list(
        range(1, 100_000, 15)
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("endless rise")) < 20
    )
    assert "Arrow" not in actual._jdf.queryExecution().executedPlan().toString()


def test_silence_alert_requires_gap_longer_than_timeout(spark):
    alerts = detectors.detect_silences(make_readings(spark, [(0, 1), (10, 2), (25, 3)]))
    assert_rows_equal(
        alerts.select("alert_ms", "resumed_ms"), [(20_000, 25_000), (35_000, None)]
    )


def test_spike_recovery_is_relative_to_spike_temperature(spark):
    readings = make_readings(spark, [(0, 20), (1, 26), (2, 25), (3, 31), (4, 20)])
    episodes = detectors.detect_spike_episodes(readings)
    assert_rows_equal(
        episodes.select("spike_ms", "outcome", "end_ms", "end_temperature"),
        [(1_000, "recovered", 2_000, 25.0), (3_000, "persistent", 63_000, None)],
    )


@pytest.mark.parametrize("recover_to", ["spike", "baseline"])
def test_spikes_match_sequential_reference(spark, recover_to):
    rows = edge_case_readings(3)
    actual = detectors.detect_spike_episodes(
        frame(spark, SENSOR_READINGS, rows), recover_to=recover_to
    )
    assert_rows_equal(
        actual, brute_force.spike_episodes(rows, recover_to == "baseline")
    )


def test_episodes_spanning_multiple_slices(spark):
    rng = random.Random(6)
    rows = [(n, "s", 2_000 * n, float(rng.randrange(400))) for n in range(120)]
    actual = detectors.detect_spike_episodes(frame(spark, SENSOR_READINGS, rows))
    assert_rows_equal(actual, brute_force.spike_episodes(rows))


@pytest.fixture
def python_passes(spark, monkeypatch):
    """Return a list that records one entry per mapInArrow call."""
    dataframe_cls, passes = type(spark.range(0)), []
    original = dataframe_cls.mapInArrow
    monkeypatch.setattr(
        dataframe_cls, "mapInArrow", lambda *args: passes.append(1) or original(*args)
    )
    return passes


@pytest.mark.parametrize("spacing_ms", [0, 700, 7_000])
def test_consecutive_episodes_take_three_passes(spark, python_passes, spacing_ms):
    rows = [(n, "s", spacing_ms * n, 6.0 * n) for n in range(600)]
    actual = detectors.detect_spike_episodes(frame(spark, SENSOR_READINGS, rows))
    assert_rows_equal(actual, brute_force.spike_episodes(rows))
    assert len(python_passes) == 3


def test_entries_over_slice_limit_are_resolved_in_extra_passes(
    spark, monkeypatch, python_passes
):
    monkeypatch.setattr(scan, "MAX_ENTRIES_PER_SLICE", 1)
    rows = [(n, "ab"[n % 2], 7_000 * n, 6.0 * n) for n in range(60)]
    actual = detectors.detect_spike_episodes(frame(spark, SENSOR_READINGS, rows))
    assert_rows_equal(actual, brute_force.spike_episodes(rows))
    assert len(python_passes) > 3


def test_rejects_unknown_recovery_level(spark):
    with pytest.raises(ValueError, match="recover_to"):
        detectors.detect_spike_episodes(make_readings(spark, []), recover_to="zero")


def test_detects_failure_from_temperature_drop_followed_by_silence(spark):
    readings = make_readings(spark, [(0, 31), (1, 33), (20, 10), (30, 9), (41, 8)])
    failures = detectors.detect_probable_failures(readings)
    assert_rows_equal(failures, [(4, "s", 30_000, 9.0, 2, 33.0, 40_000, 41_000)])
