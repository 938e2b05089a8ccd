"""Watermarks and late-data handling for out-of-order readings.

A reading's *frontier* (`front_ms`) is the maximum event time of all earlier arrivals across all
sensors. Its *watermark* is the frontier minus a fixed delay. Both are exact for every row, unlike
the Structured Streaming watermark, which advances once per micro-batch and therefore depends on
batch boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import (
    MAX_LONG_MS,
    SECOND,
    get_elapsed_ms,
    event_time,
    saturating_subtract,
    period_start,
    saturating_add,
)
from emberline.functions.values import named
from emberline.operators.readings import ARRIVAL_ORDER, complete, is_complete, merge
from emberline.plans.joins import join_skewed
from emberline.plans.scratch import materialize
from emberline.plans.slicing import Slicing
from emberline.plans.timeline import Timeline, max_fold, min_fold

WINDOW_KEY = ("sensor_id", "window_start_ms", "window_end_ms")


@dataclass(frozen=True)
class LatenessPolicy:
    """Window size, watermark delay and allowed lateness.

    A window closes when the watermark reaches its end, then accepts updates for another `grace_ms`.
    """

    window_ms: int = 10 * SECOND
    bound_ms: int = 5 * SECOND
    grace_ms: int = 2 * SECOND

    def window_of(self, time_col: str) -> dict[str, Column]:
        start = period_start(time_col, self.window_ms)
        return {
            "window_start_ms": start,
            "window_end_ms": saturating_add(start, self.window_ms),
        }

    def is_closed(self, front_ms: Column | int | None) -> Column:
        """Return whether a row's window has closed as of `front_ms`."""
        return _has_reached_window_end(front_ms, self.bound_ms)

    def is_expired(self, front_ms: Column | int | None) -> Column:
        """Return whether a row's window has stopped accepting updates as of `front_ms`."""
        return _has_reached_window_end(front_ms, self.bound_ms + self.grace_ms)

    def open_at(self, front_ms: int | None) -> list[int]:
        """Return the end times of windows that have started but not closed as of `front_ms`."""
        if front_ms is None:
            return []
        first = (front_ms - self.bound_ms) // self.window_ms
        last = front_ms // self.window_ms
        return [
            min((n + 1) * self.window_ms, MAX_LONG_MS) for n in range(first, last + 1)
        ]


DEFAULT_POLICY = LatenessPolicy()


def with_watermark(
    readings: DataFrame,
    bound_ms: int = DEFAULT_POLICY.bound_ms,
    front_ms: int | None = None,
) -> DataFrame:
    """Return complete readings with `front_ms`, `watermark_ms` and their delay, `behind_ms`.

    Pass the frontier from earlier batches as `front_ms` to resume a stream.
    """
    timeline = Timeline.of(readings, [], ARRIVAL_ORDER, is_complete())
    df = timeline.running(inclusive=False, front_ms=max_fold("ts_ms")).rows
    return df.withColumn(
        "front_ms", F.greatest("front_ms", F.lit(front_ms))
    ).withColumns(
        {
            "watermark_ms": saturating_subtract("front_ms", bound_ms),
            "behind_ms": get_elapsed_ms("ts_ms", F.greatest("ts_ms", "front_ms")),
        }
    )


def with_watermark_for_subset(
    subset: DataFrame,
    readings: DataFrame,
    policy: LatenessPolicy = DEFAULT_POLICY,
    front_ms: int | None = None,
) -> DataFrame:
    """Add `watermark_ms` to a subset of the readings without sorting the full dataset.

    Only the first arrival for each timestamp can advance the frontier, so the rest are skipped.
    """
    arrivals = (
        complete(readings)
        .groupBy(*named(_front_ms="ts_ms"))
        .agg(F.min("seq").alias("seq"))
    )
    df = merge(
        subset.withColumn("_turn", F.lit(0)), arrivals.withColumn("_turn", F.lit(1))
    )
    timeline = Timeline.of(materialize(df, "fronts"), [], [*ARRIVAL_ORDER, "_turn"])
    watermark = saturating_subtract(
        F.greatest("_reached_ms", F.lit(front_ms)), policy.bound_ms
    )
    with_frontier = timeline.running(_reached_ms=max_fold("_front_ms")).rows.filter(
        "_turn = 0"
    )
    return with_frontier.select(*subset.columns, watermark.alias("watermark_ms"))


def flag_out_of_order(
    readings: DataFrame, bounds_s: Sequence[int] = (0, 3, 5)
) -> DataFrame:
    """Add a `behind_<n>s` flag for each delay bound, and the watermark for the largest bound."""
    flags = {
        f"behind_{bound}s": F.col("behind_ms") > bound * SECOND for bound in bounds_s
    }
    return with_watermark(readings, max(bounds_s) * SECOND).withColumns(flags)


def annotate_times(readings: DataFrame, front_ms: int | None = None) -> DataFrame:
    """Return complete readings with `watermark_ms`, `event_time` and `processing_time`."""
    return with_watermark(readings, front_ms=front_ms).select(
        *readings.columns,
        "watermark_ms",
        *named(event_time=event_time("ts_ms"), processing_time=F.current_timestamp()),
    )


def delay_quantiles(
    readings: DataFrame,
    per_mille: Sequence[int] = (500, 900, 950, 990, 999),
    relative_error: float = 0.0001,
) -> DataFrame:
    """Compute approximate quantiles of `behind_ms` to help choose a watermark delay."""
    probabilities = [value / 1000 for value in per_mille]
    summary = with_watermark(readings).agg(
        F.count("*").alias("n"),
        F.percentile_approx("behind_ms", probabilities, int(1 / relative_error)).alias(
            "delay_ms"
        ),
    )
    pairs = F.arrays_zip(F.lit(list(per_mille)).alias("per_mille"), "delay_ms")
    return summary.select("n", F.inline(pairs)).select("per_mille", "n", "delay_ms")


def find_late_readings(
    readings: DataFrame,
    policy: LatenessPolicy = DEFAULT_POLICY,
    front_ms: int | None = None,
) -> DataFrame:
    """Return readings that arrived after their window expired, with `watermark_ms` at arrival."""
    window_cols = policy.window_of("ts_ms")
    windowed = with_watermark(readings, policy.bound_ms, front_ms).withColumns(
        window_cols
    )
    late_readings = windowed.filter(policy.is_expired(F.col("front_ms")))
    return late_readings.select(*readings.columns, *window_cols, "watermark_ms")


def compute_window_deadlines(
    readings: DataFrame,
    policy: LatenessPolicy = DEFAULT_POLICY,
    front_ms: int | None = None,
) -> DataFrame:
    """Find the arrivals, if any, that closed and expired each window.

    Returns `closing_seq`, `closing_watermark_ms` and `expiry_seq` per `window_end_ms`. Only the
    first arrival in a short event-time bucket can close or expire a window, so after one
    aggregation the cost depends on the time range rather than the number of readings. Windows
    that were still open at an earlier batch's `front_ms` are included.
    """
    bucket = period_start(
        "ts_ms", math.gcd(policy.window_ms, policy.bound_ms, policy.grace_ms)
    )
    arrivals = (
        complete(readings)
        .groupBy(bucket.alias("_at_ms"))
        .agg(*named(seq=F.min("seq"), ts_ms=F.min_by("ts_ms", "seq")))
    )
    arrivals = materialize(arrivals, "first-arrivals")

    # For each window's close and expiry thresholds, look up the first arrival whose event time
    # is at or after the threshold.
    window_end = policy.window_of("ts_ms")["window_end_ms"]
    window_ends = F.array(window_end, *map(F.lit, policy.open_at(front_ms)))
    closes_at = saturating_add("window_end_ms", policy.bound_ms)
    thresholds = F.array(closes_at, saturating_add(closes_at, policy.grace_ms))
    probes = (
        arrivals.select(F.explode(window_ends).alias("window_end_ms"))
        .distinct()
        .select("window_end_ms", F.posexplode(thresholds).alias("_turn", "_at_ms"))
    )
    candidates = arrivals.select(
        "_at_ms", *named(_turn=F.lit(2), _arrival=F.struct("seq", "ts_ms"))
    )
    slicing = Slicing.of(candidates, [], ["_at_ms", "_turn"], F.lit(True))
    timeline = Timeline(merge(probes, candidates), slicing).upcoming(
        _first=min_fold("_arrival")
    )

    def get_arrival_field(probe_index: int, field: str) -> Column:
        return F.min(F.when(F.col("_turn") == probe_index, F.col("_first")[field]))

    probes_by_window = timeline.rows.filter("_turn < 2").groupBy("window_end_ms")
    deadlines = probes_by_window.agg(
        *named(
            closing_seq=get_arrival_field(0, "seq"),
            closing_watermark_ms=saturating_subtract(
                get_arrival_field(0, "ts_ms"), policy.bound_ms
            ),
            expiry_seq=get_arrival_field(1, "seq"),
        )
    )
    return materialize(deadlines, "deadlines")


def with_lateness(
    readings: DataFrame,
    deadlines: DataFrame,
    policy: LatenessPolicy = DEFAULT_POLICY,
    front_ms: int | None = None,
) -> DataFrame:
    """Return complete readings with their window bounds and `is_on_time` and `is_late` flags.

    If both flags are false, the reading arrived after its window closed but within the grace
    period. Readings are compared with the output of `compute_window_deadlines`, so they do not
    need to be sorted.
    """

    def arrived_after(deadline_col: str) -> Column:
        return F.isnotnull(deadline_col) & (F.col("seq") > F.col(deadline_col))

    windowed = complete(readings).withColumns(policy.window_of("ts_ms"))
    return join_skewed(windowed, deadlines, ["window_end_ms"], "left").select(
        *windowed.columns,
        *named(
            is_on_time=~arrived_after("closing_seq") & ~policy.is_closed(front_ms),
            is_late=arrived_after("expiry_seq") | policy.is_expired(front_ms),
        ),
    )


def compute_window_maxima(flagged_readings: DataFrame) -> DataFrame:
    """Aggregate `with_lateness` output by sensor and window. See `merge_maxima` for the schema."""
    return merge_maxima(
        flagged_readings.select(
            *WINDOW_KEY,
            *named(
                max_temperature="temperature",
                n=F.lit(1),
                first_seq="seq",
                first_ts_ms="ts_ms",
                n_revising=(~F.col("is_on_time")).cast("int"),
            ),
        )
    )


def merge_maxima(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates by sensor and window.

    Each aggregate has `max_temperature`, the count `n`, the first arrival's `first_seq` and
    `first_ts_ms`, and `n_revising`, the number of readings that arrived after the window closed.
    """
    return partial_aggregates.groupBy(*WINDOW_KEY).agg(
        *named(
            max_temperature=F.max("max_temperature"),
            n=F.sum("n"),
            first_seq=F.min("first_seq"),
            first_ts_ms=F.min_by("first_ts_ms", "first_seq"),
            n_revising=F.sum("n_revising"),
        )
    )


def audit_window_closures(maxima: DataFrame, deadlines: DataFrame) -> DataFrame:
    """Return the on-time count and any closing arrival for each window with on-time readings."""
    on_time = maxima.select(
        *WINDOW_KEY, (F.col("n") - F.col("n_revising")).alias("n_on_time")
    )
    audit = join_skewed(
        on_time.filter("n_on_time > 0"), deadlines, ["window_end_ms"], "left"
    )
    return audit.select(*on_time.columns, "closing_seq", "closing_watermark_ms")


def _has_reached_window_end(front_ms: Column | int | None, lag_ms: int) -> Column:
    frontier = F.lit(front_ms).cast("bigint")
    return frontier.isNotNull() & (
        saturating_subtract(frontier, lag_ms) >= F.col("window_end_ms")
    )
