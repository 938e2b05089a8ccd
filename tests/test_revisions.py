"""Tests for streaming event-time analyses: state retention, result revisions and output timing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emberline.functions.times import DAY
from emberline.operators.readings import complete, has_key_and_timestamp, merge
from emberline.plans.scratch import materialize
from emberline.sources.feeds import LOGIN_ATTEMPTS, ORDER_EVENTS, SENSOR_READINGS
from emberline.sources.tables import read_table
from emberline.streaming import analyses
from emberline.streaming.clock import EventTimeClock
from emberline.streaming.revisions import (
    IncrementalProcessor,
    compact_results,
    read_results,
)
from emberline.streaming.shelves import BucketedCopy
from tests.catalogue import checked_ahead
from tests.comparing import assert_rows_equal, assert_tables_equal
from tests.samples import frame, edge_case_logins, edge_case_orders, edge_case_readings

READING_ANALYSES = [
    "running_state",
    "spike_alerts",
    "rise_alerts",
    "silence_alerts",
    "sessions",
    "count_windows",
    "tumbling_windows",
    "sliding_maxima",
    "cumulative_windows",
    "trend",
    "step_findings",
    "cumulative_findings",
    "three_above",
    "hot_stretches",
    "high_then_low",
    "peaks",
    "rising_triples",
]


@pytest.fixture(scope="module")
def condensing(request, spark):
    # Use many short, concurrent sensor histories to cover every possible state at each horizon.
    rows = [
        (seq + seed, f"{sensor}/{seed}", ts_ms, value)
        for seed in range(8)
        for seq, sensor, ts_ms, value in edge_case_readings(seed, pauses=False)
    ]
    inputs = dict.fromkeys(
        READING_ANALYSES, complete(frame(spark, SENSOR_READINGS, rows))
    )
    inputs["order_outcomes"] = frame(spark, ORDER_EVENTS, edge_case_orders()).filter(
        has_key_and_timestamp("order_id")
    )
    attempts = frame(spark, LOGIN_ATTEMPTS, edge_case_logins())
    inputs["login_failures"] = attempts.filter(has_key_and_timestamp("user_id"))

    def check(name):
        settings = (
            {"step_ms": 10_000, "cycle_ms": 40_000} if "cumulative" in name else {}
        )
        analysis = getattr(analyses, name)(**settings)
        events = materialize(inputs[name], "events")
        state = events
        for horizon in (-153_000, -150_000):
            is_before_horizon = F.col("ts_ms") < horizon
            compacted = analysis.condense(state.filter(is_before_horizon), horizon)
            state = materialize(
                merge(compacted, state.filter(~is_before_horizon)), "remembered"
            )
        assert (
            state.filter(is_before_horizon).count()
            < events.filter(is_before_horizon).count() / 2
        )
        is_open = F.col("decided_ms") >= horizon
        assert_tables_equal(
            *[analysis.results(df).filter(is_open) for df in (state, events)]
        )

    with checked_ahead(request, check) as checks:
        yield checks


@pytest.mark.parametrize(
    "name", [*READING_ANALYSES, "order_outcomes", "login_failures"]
)
def test_state_compaction_preserves_results(condensing, name):
    condensing[name].result()


def test_order_timeout_uses_event_time_and_is_retracted_by_late_payment(
    spark, tmp_path
):
    processor = IncrementalProcessor(
        spark, str(tmp_path), "order_id", [analyses.order_outcomes()], hold_ms=1_000
    )

    def process_event(seq, order_id, event_type, ts_ms, **read_options):
        processor.advance(
            frame(spark, ORDER_EVENTS, [(seq, order_id, 1, event_type, 1.0, ts_ms)]),
            str(seq),
        )
        alerts = read_results(
            spark, str(tmp_path), "order_paid", "order_timeout", **read_options
        )
        return alerts.select("kind", "order_id", "end_ms")

    timeout = ("order_timeout", "quiet", 900_000)
    assert_rows_equal(
        process_event(1, "quiet", "create", 0, end_of_input=True), [timeout]
    )
    assert_rows_equal(process_event(2, "other", "cancel", 899_999), [])
    assert_rows_equal(process_event(3, "other", "cancel", 900_000), [timeout])
    assert_rows_equal(process_event(4, "quiet", "pay", 5), [("order_paid", "quiet", 5)])


def test_far_future_timestamps_do_not_make_other_events_late(spark, tmp_path):
    processor = IncrementalProcessor(
        spark, str(tmp_path), "sensor_id", [analyses.peaks()], hold_ms=1_000
    )
    for now in (5_000, 6_000):
        rows = [
            (now, "a", now, 1.0),
            (now + 1, "b", now, 1.0),
            (now + 2, "broken", 2**63 - 1, 1.0),
        ]
        processor.advance(frame(spark, SENSOR_READINGS, rows), str(now))
    assert processor.progress.latest()["horizon_ms"] == 5_000


@pytest.mark.parametrize("alone", [True, False])
@pytest.mark.parametrize("wrong_ms", [400 * DAY, 4_102_444_800_000])
def test_single_far_future_timestamp_does_not_trigger_timeout(
    spark, tmp_path, wrong_ms, alone
):
    processor = IncrementalProcessor(
        spark, str(tmp_path), "order_id", [analyses.order_outcomes()]
    )
    rows = [(1, "new", 1, "create", 1.0, 0), (2, "other", 2, "cancel", 1.0, wrong_ms)]
    for batch_id, batch in enumerate([rows[:1], rows[1:]] if alone else [rows]):
        processor.advance(frame(spark, ORDER_EVENTS, batch), str(batch_id))
    assert read_results(spark, str(tmp_path), "order_timeout").isEmpty()


def test_event_time_jump_requires_confirmation():
    clock = EventTimeClock().advanced([0])
    assert clock.advanced([9 * DAY]).now_ms == 0
    assert clock.advanced([9 * DAY]).advanced([5]).now_ms == 5
    assert clock.advanced([9 * DAY]).advanced([9 * DAY + 1]).now_ms == 9 * DAY + 1
    assert clock.advanced([9 * DAY, 9 * DAY + 1]).now_ms == 9 * DAY + 1


def test_very_late_event_reads_only_matching_partitions(spark, tmp_path, monkeypatch):
    recorded_reads = []
    original_lookup = BucketedCopy.beside

    def lookup_spy(bucketed_copy, rows, until):
        history = original_lookup(bucketed_copy, rows, until)
        plan = history._jdf.queryExecution().executedPlan().toString()
        assert "DataFilters: []" in plan and "PartitionFilters: []" not in plan
        recorded_reads.append(history.collect())
        return history

    monkeypatch.setattr(BucketedCopy, "beside", lookup_spy)
    processor = IncrementalProcessor(
        spark, str(tmp_path), "sensor_id", [analyses.trend()], hold_ms=1_000
    )
    batches = [
        [(100 * day + n, f"s{n}", day * DAY + 5_000, float(day)) for n in range(24)]
        for day in (0, 10, 20, 30)
    ]
    # The second late event can't reuse day 20's state, which was compacted without the first.
    batches += [
        [(4_000, "s1", 15 * DAY, 15.0)],
        [(4_001, "s1", 20 * DAY + 4_500, 19.0)],
    ]
    for batch_id, rows in enumerate(batches):
        processor.advance(frame(spark, SENSOR_READINGS, rows), str(batch_id))

    assert len(recorded_reads) == 2
    for rows in recorded_reads:
        assert min(row.ts_ms for row in rows) > 10 * DAY
        assert len({row.sensor_id for row in rows}) <= 4
    all_events = frame(spark, SENSOR_READINGS, sum(batches, []))
    expected = analyses.trend().results(all_events).drop("decided_ms")
    assert_tables_equal(read_results(spark, str(tmp_path), "trend"), expected)


def test_empty_batches_do_not_affect_results(spark, tmp_path):
    processor = IncrementalProcessor(
        spark, str(tmp_path), "sensor_id", [analyses.trend()], hold_ms=1
    )
    batches = [[], [(1, "a", 10, 1.0)], [(2, "a", 20, 2.0)], [], [(3, "a", 30, 3.0)]]
    for batch_id, rows in enumerate(batches):
        processor.advance(frame(spark, SENSOR_READINGS, rows), str(batch_id))
    current = read_results(spark, str(tmp_path), "trend").select("seq", "prev_temp")
    assert_rows_equal(current, [(1, None), (2, 1.0), (3, 2.0)])


def test_compacted_results_can_be_revised(spark, tmp_path):
    output_dir = str(tmp_path)
    processor = IncrementalProcessor(spark, output_dir, "sensor_id", [analyses.trend()])
    processor.advance(
        frame(spark, SENSOR_READINGS, [(1, "a", 30, 3.0), (2, "b", 30, 9.0)]), "first"
    )
    processor.advance(frame(spark, SENSOR_READINGS, [(3, "a", 10, 1.0)]), "second")
    compact_results(spark, output_dir)
    assert read_table(spark, f"{output_dir}/trend").count() == 3

    processor.advance(
        frame(spark, SENSOR_READINGS, [(4, "a", 20, 2.0), (5, "b", 20, 8.0)]), "third"
    )
    current = read_results(spark, output_dir, "trend").select("seq", "prev_temp")
    assert_rows_equal(current, [(3, None), (4, 1.0), (1, 2.0), (5, None), (2, 8.0)])
    with pytest.raises(ValueError, match="other analyses"):
        IncrementalProcessor(spark, output_dir, "sensor_id", [analyses.peaks()])


def test_batch_rewrites_only_affected_results(spark, tmp_path):
    processor = IncrementalProcessor(
        spark, str(tmp_path), "sensor_id", [analyses.trend()]
    )
    first_batch = [(1, "a", 10, 1.0), (2, "a", 30, 3.0), (3, "b", 40, 9.0)]
    processor.advance(frame(spark, SENSOR_READINGS, first_batch), "first")
    processor.advance(frame(spark, SENSOR_READINGS, [(4, "a", 20, 2.0)]), "second")

    written = read_table(spark, f"{tmp_path}/trend").filter("revision = 1")
    assert_rows_equal(written.select("seq"), [(4,), (2,)])
    current = read_results(spark, str(tmp_path), "trend").select("seq", "prev_temp")
    assert_rows_equal(current, [(1, None), (4, 1.0), (2, 2.0), (3, None)])
