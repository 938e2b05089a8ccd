"""Queries for orders, payments and logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs.routing import ORDER_OUTCOMES, split_orders
from emberline.operators import orders
from emberline.queries.common import floor_sql, run_job
from emberline.sources.feeds import LOGIN_ATTEMPTS, ORDER_EVENTS
from emberline.sources.tables import read_tables

CREATE_EVENTS_SQL = """(
    SELECT c.seq AS create_seq, c.order_id, c.user_id,
        if(isfinite(c.amount), c.amount, NULL) AS amount, c.ts_ms AS created_ms,
        first(p.seq ORDER BY p.ts_ms, p.seq) AS pay_seq, min(p.ts_ms) AS paid_ms
    FROM order_events c LEFT JOIN order_events p
        ON p.order_id = c.order_id AND p.event_type = 'pay' AND p.ts_ms - c.ts_ms < 900000
        AND (p.ts_ms > c.ts_ms OR p.ts_ms = c.ts_ms AND p.seq > c.seq)
    WHERE c.event_type = 'create' AND c.order_id IS NOT NULL AND c.ts_ms IS NOT NULL
    GROUP BY ALL)"""
LOGIN_ATTEMPTS_SQL = """(
    SELECT *, lead(a, 1) OVER w AS second, lead(a, 2) OVER w AS third, lead(a, 3) OVER w AS fourth,
        status = 'fail' AND (second).status = 'fail' AND (third).status = 'fail'
            AND (third).ts_ms - ts_ms < 300000 AS starts_streak
    FROM login_attempts a WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))"""


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each created order as paid within fifteen minutes or timed out."""
    output = run_job(split_orders, spark, ORDER_EVENTS.path_in(data_dir))
    order_cols = ("create_seq", "order_id", "user_id", "amount", "created_ms")
    outcomes_df = read_tables(spark, output, "outcome", ORDER_OUTCOMES)
    return outcomes_df.select(
        *order_cols, "outcome", "pay_seq", "seconds_to_pay", "deadline_ms"
    )


ORDER_OUTCOMES_SQL = f"""
SELECT create_seq, order_id, user_id, amount, created_ms,
    if(paid_ms IS NULL, 'timeout', 'paid') AS outcome, pay_seq,
    (paid_ms - created_ms) // 1000 AS seconds_to_pay,
    if(paid_ms IS NULL, created_ms + 900000, NULL) AS deadline_ms
FROM {CREATE_EVENTS_SQL}"""


def order_payment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts and amounts of paid and timed-out orders, and the mean time to pay."""
    return orders.hourly_payment_kpis(
        orders.get_first_create_events(ORDER_EVENTS.load(spark, data_dir))
    )


ORDER_PAYMENT_KPIS_SQL = f"""
SELECT {floor_sql(3_600_000, "created_ms")} AS hour_start_ms,
    count(paid_ms) AS n_paid, count(*) - count(paid_ms) AS n_timeout,
    coalesce(sum(amount) FILTER (paid_ms IS NOT NULL), 0) AS paid_amount,
    coalesce(sum(amount) FILTER (paid_ms IS NULL), 0) AS timeout_amount,
    avg((paid_ms - created_ms) / 1000) AS mean_seconds_to_pay
FROM (
    SELECT * FROM {CREATE_EVENTS_SQL}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_ms, create_seq) = 1)
GROUP BY 1"""


def login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sequence of three consecutive failed logins by a user within five minutes."""
    return orders.login_failures(LOGIN_ATTEMPTS.load(spark, data_dir))


LOGIN_FAILURES_SQL = f"""
SELECT seq AS first_seq, user_id, third.seq AS last_seq, ts_ms AS start_ms, third.ts_ms AS end_ms
FROM {LOGIN_ATTEMPTS_SQL} WHERE starts_streak"""


def suspicious_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders created soon after a successful login that followed three rapid failures."""
    events_df = ORDER_EVENTS.load(spark, data_dir)
    attempts_df = LOGIN_ATTEMPTS.load(spark, data_dir)
    return orders.detect_suspicious_orders(events_df, attempts_df)


SUSPICIOUS_ORDERS_SQL = f"""
WITH risky AS (SELECT fourth.* FROM {LOGIN_ATTEMPTS_SQL} WHERE starts_streak AND fourth.status = 'success')
SELECT o.seq AS create_seq, o.order_id, o.user_id, if(isfinite(o.amount), o.amount, NULL) AS amount,
    o.ts_ms AS created_ms, r.seq AS login_seq, r.ts_ms AS login_ms
FROM order_events o JOIN risky r
    ON r.user_id = 'user_' || o.user_id AND o.ts_ms >= r.ts_ms AND o.ts_ms - r.ts_ms < 900000
WHERE o.event_type = 'create'
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY r.ts_ms DESC, r.seq DESC) = 1"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payment as matched, missing an order, repeated, after cancellation or late."""
    return orders.reconcile_payments(ORDER_EVENTS.load(spark, data_dir))


PAYMENT_RECONCILIATION_SQL = """
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts_ms, seq) AS place
    FROM (
        SELECT * FROM order_events WHERE order_id IS NOT NULL AND ts_ms IS NOT NULL
        QUALIFY seq = min(seq) OVER (PARTITION BY order_id, event_type, ts_ms))
)
SELECT p.seq AS pay_seq, p.order_id, p.user_id, if(isfinite(p.amount), p.amount, NULL) AS amount,
    p.ts_ms AS paid_ms, c.seq AS create_seq,
    CASE WHEN c.seq IS NULL THEN 'no_create'
        WHEN EXISTS (FROM steps e WHERE e.order_id = p.order_id AND e.event_type = 'pay'
            AND e.place < p.place) THEN 'repeat'
        WHEN EXISTS (FROM steps e WHERE e.order_id = p.order_id AND e.event_type = 'cancel'
            AND e.place BETWEEN c.place AND p.place) THEN 'after_cancel'
        WHEN p.ts_ms - c.ts_ms >= 900000 THEN 'late' ELSE 'matched' END AS verdict
FROM (FROM steps WHERE event_type = 'pay') p
ASOF LEFT JOIN (FROM steps WHERE event_type = 'create') c
    ON p.order_id = c.order_id AND p.place > c.place"""
