"""Test the e-commerce and sensor fleet reports on small inputs with hand-computed results."""

from __future__ import annotations

from datetime import date

from emberline.functions.times import DAY, HOUR, MINUTE
from emberline.models import baselines
from emberline.operators import behavior, orders, quality, ranking
from emberline.sources import feeds
from tests.comparing import assert_rows_equal
from tests.samples import frame


def numbered(spark, feed, rows):
    return frame(spark, feed, [(seq, *row) for seq, row in enumerate(rows, 1)])


def actions(spark, rows):
    """Build a user behavior DataFrame from (user, item, behavior, timestamp) tuples."""
    return frame(
        spark,
        feeds.USER_BEHAVIOR,
        [(user, item, 1, *rest) for user, item, *rest in rows],
    )


def test_funnel_requires_steps_in_order(spark):
    journeys = {1: "pv cart buy", 2: "pv buy fav", 3: "cart pv buy", 4: "fav buy"}
    rows = [
        (user, 7, action, ts)
        for user, path in journeys.items()
        for ts, action in enumerate(path.split())
    ]
    assert_rows_equal(
        behavior.conversion_funnel(actions(spark, rows)), [(7, 3, 2, 1, 1 / 3)]
    )


def test_session_ends_only_when_gap_exceeds_30_minutes(spark):
    rows = [
        (1, 7, "pv", 0),
        (1, 7, "pv", 0),
        (1, 8, "buy", 30 * MINUTE),
        (1, 8, "pv", HOUR + 1),
    ]
    expected = [(1, 0, 30 * MINUTE, 3, 2, 1, 2), (1, HOUR + 1, HOUR + 1, 1, 1, 0, 1)]
    assert_rows_equal(behavior.visits(actions(spark, rows)), expected)


def test_retention_counts_each_user_once_per_day(spark):
    events = [
        (1, 0),
        (1, 5),
        (2, DAY - 1),
        (1, 2 * DAY),
        (3, 2 * DAY),
        (None, 0),
        (4, None),
    ]
    result_df = behavior.compute_retention(
        actions(spark, [(user, 7, None, ts) for user, ts in events])
    )
    day_1, day_3 = date(1970, 1, 1), date(1970, 1, 3)
    assert_rows_equal(
        result_df, [(day_1, 0, 2, 2, 1.0), (day_1, 2, 2, 1, 0.5), (day_3, 0, 1, 1, 1.0)]
    )


def test_order_within_15_minutes_after_risky_login_is_suspicious(spark):
    attempts = {
        "user_1": "fail fail fail success",
        "user_2": "fail success fail success",
    }
    logins = [
        (user, status, ts)
        for user, history in attempts.items()
        for ts, status in enumerate(history.split())
    ]
    created_orders = [
        ("before", 1, 2),
        ("soon", 1, 9),
        ("later", 1, 3 + 15 * MINUTE),
        ("other", 2, 9),
    ]
    events = [(order, user, "create", 5.0, ts) for order, user, ts in created_orders]
    result_df = orders.detect_suspicious_orders(
        numbered(spark, feeds.ORDER_EVENTS, events),
        numbered(spark, feeds.LOGIN_ATTEMPTS, logins),
    )
    assert_rows_equal(
        result_df.select("order_id", "login_seq", "login_ms"), [("soon", 4, 3)]
    )


def test_payment_kpis_count_each_order_once(spark):
    steps = [("a", "create", 0), ("a", "create", 1), ("a", "pay", 90_000)]
    steps += [("b", "create", 5), ("b", "pay", 5 + 15 * MINUTE), ("c", "create", HOUR)]
    events = [
        (order, 1, kind, 10.0 * ("abc".index(order) + 1), ts)
        for order, kind, ts in steps
    ]
    created_df = orders.get_first_create_events(
        numbered(spark, feeds.ORDER_EVENTS, events)
    )
    expected = [(0, 1, 1, 10, 20, 90), (HOUR, 0, 1, 0, 30, None)]
    assert_rows_equal(orders.hourly_payment_kpis(created_df), expected)


def test_payment_reconciliation_assigns_first_matching_verdict(spark):
    histories = {
        "a": "pay create pay",
        "b": "create cancel pay",
        "c": "cancel create pay",
    }
    steps = [
        (order, kind, ts)
        for order, history in histories.items()
        for ts, kind in enumerate(history.split())
    ]
    steps += [("c", "pay", 2), ("d", "create", 0), ("d", "pay", 15 * MINUTE)]
    events_df = numbered(
        spark,
        feeds.ORDER_EVENTS,
        [(order, 1, kind, 1.0, ts) for order, kind, ts in steps],
    )
    expected = {
        1: "no_create",
        3: "repeat",
        6: "after_cancel",
        9: "matched",
        12: "late",
    }
    assert_rows_equal(
        orders.reconcile_payments(events_df).select("pay_seq", "verdict"),
        expected.items(),
    )


def test_workshops_are_ranked_by_valid_calibrated_readings(spark):
    rows = [
        ("a", 1, 10.0),
        ("a", 1, 99.0),
        ("a", 2, 500.0),
        ("b", 3, 30.0),
        ("c", 4, 22.0),
    ]
    metadata = [("a", "w1", "north"), ("b", "w1", "north"), *[("c", "w2", "north")] * 2]
    result_df = ranking.warmest_workshops(
        numbered(spark, feeds.SENSOR_READINGS, rows),
        frame(spark, feeds.SENSOR_META, metadata),
    )
    assert_rows_equal(
        result_df,
        [(0, "north", 1, "w2", 22.0, 1, 1), (0, "north", 2, "w1", 19.8, 2, 2)],
    )


def test_health_report_distinguishes_duplicates_faults_alerts_and_gaps(spark):
    points = [(0, 20.0), (0, 40.0), (5_000, None), (10_000, 31.0), (20_001, 20.0)]
    readings_df = numbered(
        spark, feeds.SENSOR_READINGS, [("s", *point) for point in points]
    )
    assert_rows_equal(
        quality.daily_health(readings_df),
        [("s", date(1970, 1, 1), 3, 1, 1, 1, 1, 10_001)],
    )


def test_anomaly_requires_valid_baseline_and_abs_z_score_above_3(spark):
    training_rows = [("a", 0, value) for value in [19.0, 21.0] * 5 + [500.0]] + [
        ("stuck", 0, 20.0)
    ] * 10
    fitted_baselines = baselines.fit_baselines(
        numbered(spark, feeds.SENSOR_READINGS, training_rows)
    )
    new_rows = [
        ("a", 1, 23.0),
        ("a", 2, 16.0),
        ("stuck", 1, 90.0),
        ("unknown", 1, 90.0),
    ]
    result_df = baselines.find_anomalies(
        numbered(spark, feeds.SENSOR_READINGS, new_rows), fitted_baselines
    )
    assert_rows_equal(
        result_df.select("seq", "baseline_mean", "z_score"), [(2, 20.0, -4.0)]
    )
