"""Sequence pattern matching over each key's events in event-time order.

Matches may overlap. Time limits are exclusive: a match is *within* a limit if the time between its
first and last events is strictly less than that limit.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.times import (
    SECOND,
    get_elapsed_ms,
    saturating_subtract,
    period_index,
)
from emberline.functions.values import named
from emberline.operators.readings import (
    EVENT_ORDER,
    is_complete,
    has_key_and_timestamp,
    sensor_timeline,
)
from emberline.plans.joins import join_skewed
from emberline.plans.scratch import materialize
from emberline.plans.tasks import dealt, scan_parallelism, estimate_sort_tasks
from emberline.plans.timeline import (
    Timeline,
    lead,
    before,
    count_fold,
    max_fold,
    nearest_non_null,
)

# Target number of start readings per salt bucket. Each bucket gets one copy of the candidate ends.
STARTS_PER_BUCKET = 64


def with_adjacent_rows(
    timeline: Timeline, length: int, fields: Sequence[str]
) -> tuple[Timeline, list[Column]]:
    """Add lead columns for matching patterns of `length` consecutive rows.

    Returns the timeline and a struct per step with `seq`, `ts_ms` and `fields`. The first step is
    the current row, and steps beyond a key's last row are null.
    """
    event = F.struct("seq", "ts_ms", *fields)
    lead_cols = {f"_step_{offset}": lead(event, offset) for offset in range(1, length)}
    return timeline.neighbours(**lead_cols), [event, *map(F.col, lead_cols)]


def is_streak(
    steps: Sequence[Column], condition: Callable[[Column], Column], within_ms: int
) -> Column:
    """Return whether all steps satisfy `condition` and occur within `within_ms`."""
    is_within_limit = get_elapsed_ms(steps[0]["ts_ms"], steps[-1]["ts_ms"]) < within_ms
    return reduce(operator.and_, map(condition, steps), is_within_limit)


def followed_by(
    events: DataFrame,
    key: str,
    first: Column,
    second: Column,
    within_ms: int,
    fields: Sequence[str] = (),
) -> Timeline:
    """Build a timeline of events matching `first` or `second`, with a `follower` column.

    `follower` is the key's next `second` event as a struct of `seq`, `ts_ms` and `fields`, or null
    if none occurs within `within_ms`. It is computed in one backward pass to avoid a self-join.
    """
    timeline = Timeline.of(
        events, [key], EVENT_ORDER, has_key_and_timestamp(key) & (first | second)
    )
    candidate = F.when(second, F.struct("seq", "ts_ms", *fields))
    is_within_limit = get_elapsed_ms("ts_ms", "follower.ts_ms") < within_ms
    return timeline.upcoming(
        inclusive=False, follower=nearest_non_null(candidate)
    ).with_columns(follower=F.when(is_within_limit, F.col("follower")))


def three_above(
    readings: DataFrame, threshold: float = 20, within_ms: int = 10 * SECOND
) -> DataFrame:
    """Find every sequence of three consecutive readings above `threshold` within `within_ms`."""
    timeline, steps = with_adjacent_rows(sensor_timeline(readings), 3, ["temperature"])
    matches = timeline.rows.filter(
        is_streak(steps, lambda s: s["temperature"] > threshold, within_ms)
    )
    return matches.select(
        *named(
            first_seq="seq",
            sensor_id="sensor_id",
            last_seq=steps[2]["seq"],
            start_ms="ts_ms",
            end_ms=steps[2]["ts_ms"],
        ),
        *[
            step["temperature"].alias(f"temperature_{n}")
            for n, step in enumerate(steps, 1)
        ],
    )


def peaks(readings: DataFrame, within_ms: int = 20 * SECOND) -> DataFrame:
    """Find local maxima: readings warmer than both neighbours, all three within `within_ms`."""
    timeline, (left, peak, right) = with_adjacent_rows(
        sensor_timeline(readings), 3, ["temperature"]
    )
    matches = timeline.rows.filter(
        (peak["temperature"] > left["temperature"])
        & (peak["temperature"] > right["temperature"])
        & (get_elapsed_ms(left["ts_ms"], right["ts_ms"]) < within_ms)
    )
    return matches.select(
        *named(
            peak_seq=peak["seq"],
            sensor_id="sensor_id",
            peak_ms=peak["ts_ms"],
            before_temperature=left["temperature"],
            peak_temperature=peak["temperature"],
            after_temperature=right["temperature"],
            end_ms=right["ts_ms"],
        )
    )


def rising_triples(readings: DataFrame, threshold: float = 20) -> DataFrame:
    """Find all triples of consecutive, strictly increasing readings that start above `threshold`.

    `is_disjoint` flags the matches that a non-overlapping search would return. Overlapping matches
    start at consecutive readings of an increasing run, so every third match in a run is flagged.
    """
    temperature = F.col("temperature")
    previous = F.col("_previous")
    is_match = (
        (temperature > threshold)
        & (F.col("_middle") > temperature)
        & (F.col("_third.temperature") > F.col("_middle"))
    )
    continues_run = (previous > threshold) & (temperature > previous)
    starts_run = is_match & ~continues_run.eqNullSafe(True)
    timeline = (
        sensor_timeline(readings)
        .neighbours(
            _previous=before(temperature),
            _middle=lead(temperature),
            _third=lead(F.struct("seq", "ts_ms", "temperature"), 2),
        )
        .with_hot_rows_stored()
        .running(_match_no=count_fold(is_match))
        .running(_climb_no=max_fold(F.when(starts_run, F.col("_match_no"))))
    )
    return timeline.rows.filter(is_match).select(
        *named(
            first_seq="seq",
            sensor_id="sensor_id",
            last_seq="_third.seq",
            start_temp="temperature",
            end_temp="_third.temperature",
            rise_count=F.lit(3),
            is_disjoint=(F.col("_match_no") - F.col("_climb_no")) % 3 == 0,
            end_ms="_third.ts_ms",
        )
    )


def high_then_low(
    readings: DataFrame, high: float = 30, low: float = 15, within_ms: int = 30 * SECOND
) -> DataFrame:
    """Match each reading above `high` to the next one below `low`, if within `within_ms`."""
    is_high = is_complete() & (F.col("temperature") > high)
    is_low = is_complete() & (F.col("temperature") < low)
    timeline = followed_by(
        readings, "sensor_id", is_high, is_low, within_ms, ["temperature"]
    )
    return timeline.rows.filter(is_high & F.isnotnull("follower")).select(
        *named(
            high_seq="seq",
            sensor_id="sensor_id",
            high_ms="ts_ms",
            high_temperature="temperature",
            low_seq="follower.seq",
            low_ms="follower.ts_ms",
            low_temperature="follower.temperature",
        )
    )


def hot_stretches(
    readings: DataFrame, threshold: float = 25, within_ms: int = 15 * SECOND
) -> DataFrame:
    """Find every sequence of consecutive readings above `threshold` within `within_ms`.

    Unlike `find_maximal_hot_runs`, this includes matches contained in longer ones. Runs are split
    into time bins (`_cell`) of length `within_ms`, so a match ends in its starting bin or the next,
    and every pair of readings in a bin defines a match. The cost is therefore proportional to the
    output size.

    Start readings in dense bins are salted (`_share`) to spread the join with end readings across
    tasks. Each task sorts the pairs it produces, so the task count scales with the number of pairs
    rather than the much smaller number of readings. Likewise, the task count for replicating end
    readings to every salt bucket scales with the number of replicated rows.
    """
    spark = readings.sparkSession
    timeline = sensor_timeline(readings)
    time_bin = period_index("ts_ms", within_ms)
    earliest_start = F.greatest(saturating_subtract("ts_ms", within_ms), "_run.ts_ms")
    bin_keys = ["_run", "_cell"]
    with scan_parallelism(spark, timeline.slicing.n_tasks):
        hot_readings = materialize(
            _hot_readings(timeline, threshold, gap_ms=within_ms), "hot-readings"
        )
    hot_readings = hot_readings.withColumn("_cell", time_bin)
    bin_counts = materialize(hot_readings.groupBy(bin_keys).count(), "cells")
    bin_size = F.col("count")
    n_salts = F.ceil(bin_size / STARTS_PER_BUCKET)
    # A bin of n readings yields about n * n pairs within itself and with the next bin, and about
    # 2 * n end rows per salt bucket.
    n_pairs = bin_size * bin_size
    n_ends = 2 * bin_size * n_salts
    row_estimates = bin_counts.agg(F.sum(n_pairs), F.sum(n_ends), F.max(n_ends)).first()
    n_tasks, n_replication_tasks, n_largest_bin_tasks = (
        estimate_sort_tasks(spark, n or 0) for n in row_estimates
    )
    dense_bins = bin_counts.select(*bin_keys, n_salts.alias("_n_shares")).filter(
        "_n_shares > 1"
    )
    # Partition by bin for better compression, unless one bin's replicas would overload a task.
    hot_readings = dealt(
        hot_readings, n_replication_tasks, ["seq"] if n_largest_bin_tasks else bin_keys
    )
    start_bins = F.explode(
        F.sequence(period_index(earliest_start, within_ms), time_bin)
    )
    exploded = hot_readings.withColumn("_cell", start_bins)
    binned = join_skewed(
        exploded, dense_bins, bin_keys, "left", n_tasks=n_replication_tasks
    )
    binned = binned.fillna(1, "_n_shares")

    reading = F.struct(*EVENT_ORDER, "temperature")
    starts = binned.filter(F.col("_cell") == time_bin).select(
        *bin_keys,
        "sensor_id",
        *named(_share=F.pmod(F.hash("seq"), "_n_shares"), _first=reading),
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_n_shares") - 1))
    ends = binned.select(*bin_keys, *named(_share=all_salts, _last=reading))
    is_match = F.expr("_first <= _last") & (
        get_elapsed_ms("_first.ts_ms", "_last.ts_ms") < within_ms
    )
    join_keys = [*bin_keys, "_share"]
    starts = dealt(starts, n_tasks, join_keys)
    ends = dealt(ends, n_tasks, join_keys)
    # Use a sort-merge join: a broadcast would concentrate a dense bin's pairs in the tasks that
    # happen to read it.
    pairs = ends.join(starts.hint("merge"), join_keys).filter(is_match)
    cumulative_window = (
        Window.partitionBy(*join_keys, "_first.seq")
        .orderBy("_last.ts_ms", "_last.seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return pairs.select(
        *named(
            first_seq="_first.seq",
            last_seq="_last.seq",
            sensor_id="sensor_id",
            n=F.count("*").over(cumulative_window),
            mean_temperature=F.avg("_last.temperature").over(cumulative_window),
            first_temperature="_first.temperature",
            last_temperature="_last.temperature",
            start_ms="_first.ts_ms",
            end_ms="_last.ts_ms",
        )
    )


def find_maximal_hot_runs(
    readings: DataFrame, threshold: float = 25, gap_ms: int = 10 * SECOND
) -> DataFrame:
    """Find maximal runs of consecutive readings above `threshold` with no gap over `gap_ms`."""
    return (
        _hot_readings(sensor_timeline(readings), threshold, gap_ms)
        .groupBy(F.col("_run.seq").alias("first_seq"), "sensor_id")
        .agg(
            *named(
                start_ms=F.min("ts_ms"),
                end_ms=F.max("ts_ms"),
                peak_temperature=F.max("temperature"),
            )
        )
    )


def _hot_readings(timeline: Timeline, threshold: float, gap_ms: int) -> DataFrame:
    """Return readings above `threshold`, with their run's starting `seq` and `ts_ms` in `_run`."""
    is_hot = F.col("temperature") > threshold
    continues_run = get_elapsed_ms("_previous_hot_ms", "ts_ms") <= gap_ms
    run_start = F.when(
        is_hot & ~continues_run.eqNullSafe(True), F.struct("seq", "ts_ms")
    )
    timeline = timeline.neighbours(
        _previous_hot_ms=before(F.when(is_hot, F.col("ts_ms")))
    )
    return (
        timeline.running(_run=nearest_non_null(run_start))
        .rows.filter(is_hot)
        .drop("_previous_hot_ms")
    )
