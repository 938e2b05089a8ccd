"""Detect payments, timeouts and account security risks in order events and login attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    get_elapsed_ms,
    period_start,
    saturating_add,
    floor_to_seconds,
)
from emberline.functions.values import finite_or_null, first_match, named
from emberline.operators.patterns import with_adjacent_rows, followed_by, is_streak
from emberline.operators.readings import EVENT_ORDER, has_key_and_timestamp, merge
from emberline.plans.scratch import materialize
from emberline.plans.timeline import Timeline, count_fold, max_fold, nearest_non_null

PAYMENT_LIMIT_MS = 15 * MINUTE
FAILURE_LIMIT_MS = 5 * MINUTE


def order_outcomes(events: DataFrame, timeout_ms: int = PAYMENT_LIMIT_MS) -> DataFrame:
    """Label each 'create' event 'paid' if a 'pay' follows within `timeout_ms`, else 'timeout'."""
    create_events = _with_payment(events, timeout_ms).rows.filter(_is_create())
    is_paid = F.isnotnull("follower")
    return create_events.select(
        *_order_columns(),
        *named(
            outcome=F.when(is_paid, "paid").otherwise("timeout"),
            pay_seq="follower.seq",
            paid_ms="follower.ts_ms",
            seconds_to_pay=floor_to_seconds(get_elapsed_ms("ts_ms", "follower.ts_ms")),
            deadline_ms=F.when(~is_paid, saturating_add("ts_ms", timeout_ms)),
        ),
    )


def get_first_create_events(
    events: DataFrame, timeout_ms: int = PAYMENT_LIMIT_MS
) -> DataFrame:
    """Return each order's first 'create' event, with `paid_ms` if paid within `timeout_ms`."""
    timeline = _with_payment(events, timeout_ms).running(
        _creates=count_fold(_is_create())
    )
    return timeline.rows.filter(_is_create() & (F.col("_creates") == 1)).select(
        *_order_columns(), *named(paid_ms="follower.ts_ms")
    )


def hourly_payment_kpis(orders: DataFrame) -> DataFrame:
    """Aggregate the output of `get_first_create_events` by creation hour.

    Returns counts and amounts for paid and timed-out orders, and the mean time to pay.
    """
    is_paid = F.isnotnull("paid_ms")
    return orders.groupBy(period_start("created_ms", HOUR).alias("hour_start_ms")).agg(
        *named(
            n_paid=F.count_if(is_paid),
            n_timeout=F.count_if(~is_paid),
            paid_amount=F.zeroifnull(F.sum(F.when(is_paid, F.col("amount")))),
            timeout_amount=F.zeroifnull(F.sum(F.when(~is_paid, F.col("amount")))),
            mean_seconds_to_pay=F.avg(F.col("paid_ms") - F.col("created_ms")) / SECOND,
        )
    )


def reconcile_payments(
    events: DataFrame, timeout_ms: int = PAYMENT_LIMIT_MS
) -> DataFrame:
    """Deduplicate payments and match each to its order's latest preceding 'create' event.

    `verdict` is the first applicable of 'no_create', 'repeat', 'after_cancel' and 'late', or
    'matched' if none applies.
    """
    dedup_keys = ["order_id", "event_type", "ts_ms"]
    event_type = F.col("event_type")
    first_values = [
        F.min_by(name, "seq").alias(name) for name in ("seq", "user_id", "amount")
    ]
    event_types = ("create", "pay", "cancel")
    relevant_events = events.filter(
        has_key_and_timestamp("order_id") & event_type.isin(*event_types)
    )
    deduplicated = relevant_events.groupBy(dedup_keys).agg(*first_values)
    latest = {
        f"_{name}": max_fold(F.when(event_type == name, F.struct(*EVENT_ORDER)))
        for name in event_types
    }
    timeline = Timeline.of(
        materialize(deduplicated, "events"), ["order_id"], EVENT_ORDER
    )
    verdict = first_match(
        [
            (F.isnull("_create"), "no_create"),
            (F.isnotnull("_pay"), "repeat"),
            (F.col("_cancel") > F.col("_create"), "after_cancel"),
            (get_elapsed_ms("_create.ts_ms", "ts_ms") >= timeout_ms, "late"),
        ],
        "matched",
    )
    payments = timeline.running(inclusive=False, **latest).rows.filter(
        event_type == "pay"
    )
    return payments.select(
        *named(
            pay_seq="seq",
            order_id="order_id",
            user_id="user_id",
            amount=finite_or_null("amount"),
        ),
        *named(paid_ms="ts_ms", create_seq="_create.seq", verdict=verdict),
    )


def login_failures(
    attempts: DataFrame, n_failures: int = 3, within_ms: int = FAILURE_LIMIT_MS
) -> DataFrame:
    """Find every sequence of `n_failures` consecutive failed logins per user within `within_ms`."""
    timeline, steps = with_adjacent_rows(
        _login_timeline(attempts), n_failures, ["status"]
    )
    return timeline.rows.filter(is_streak(steps, _is_failed_attempt, within_ms)).select(
        *named(
            first_seq="seq",
            user_id="user_id",
            last_seq=steps[-1]["seq"],
            start_ms="ts_ms",
            end_ms=steps[-1]["ts_ms"],
        )
    )


def detect_risky_logins(
    attempts: DataFrame, n_failures: int = 3, within_ms: int = FAILURE_LIMIT_MS
) -> DataFrame:
    """Return successful logins that immediately follow a `login_failures` match."""
    timeline, (*failures, login) = with_adjacent_rows(
        _login_timeline(attempts), n_failures + 1, ["status"]
    )
    matches = timeline.rows.filter(
        is_streak(failures, _is_failed_attempt, within_ms)
        & (login["status"] == "success")
    )
    return matches.select("user_id", *named(seq=login["seq"], ts_ms=login["ts_ms"]))


def detect_suspicious_orders(
    events: DataFrame, attempts: DataFrame, within_ms: int = 15 * MINUTE
) -> DataFrame:
    """Return orders created within `within_ms` after a risky login by the same user.

    This is an as-of join: risky logins and orders are unioned into one timeline per user, and each
    order is returned with the latest preceding login.
    """
    logins = materialize(detect_risky_logins(attempts), "logins").select(
        "seq",
        "ts_ms",
        *named(_user="user_id", _is_order=F.lit(0), _login=F.struct("seq", "ts_ms")),
    )
    orders = events.filter(_is_create()).select(
        "*", *named(_user=F.concat(F.lit("user_"), "user_id"), _is_order=F.lit(1))
    )
    timeline = Timeline.of(
        merge(logins, orders),
        ["_user"],
        ["ts_ms", "_is_order", "seq"],
        has_key_and_timestamp("_user"),
    ).running(_latest=nearest_non_null("_login"))
    is_recent = get_elapsed_ms("_latest.ts_ms", "ts_ms") < within_ms
    return timeline.rows.filter((F.col("_is_order") == 1) & is_recent).select(
        *_order_columns(), *named(login_seq="_latest.seq", login_ms="_latest.ts_ms")
    )


def _is_create() -> Column:
    return F.col("event_type") == "create"


def _is_failed_attempt(attempt: Column) -> Column:
    return attempt["status"] == "fail"


def _with_payment(events: DataFrame, timeout_ms: int) -> Timeline:
    return followed_by(
        events, "order_id", _is_create(), F.col("event_type") == "pay", timeout_ms
    )


def _login_timeline(attempts: DataFrame) -> Timeline:
    return Timeline.of(
        attempts, ["user_id"], EVENT_ORDER, has_key_and_timestamp("user_id")
    )


def _order_columns() -> list[Column]:
    return named(
        create_seq="seq",
        order_id="order_id",
        user_id="user_id",
        amount=finite_or_null("amount"),
        created_ms="ts_ms",
    )
