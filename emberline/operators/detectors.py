"""Event-time timer alerts: sustained rises, sensor inactivity and persistent spikes.

A reading at exactly a timer's timestamp is processed before the timer, and all pending timers
fire at the end of the input. Each reading looks ahead to the next reading's timestamp to determine
whether a timer fires in between, so no timers need to be scheduled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from emberline.functions.times import MINUTE, SECOND, get_elapsed_ms, saturating_add
from emberline.functions.values import named
from emberline.operators.readings import sensor_timeline
from emberline.operators.spikes import SpikeSearch
from emberline.plans.scan import ScanRule, scan
from emberline.plans.timeline import lead, before, nearest_non_null
from emberline.plans.timers import find_fired_timers

READING_FIELDS = ("seq", "ts_ms", "temperature")


def detect_silences(readings: DataFrame, timeout_ms: int = 10 * SECOND) -> DataFrame:
    """Emit an alert for each reading after which its sensor is inactive for over `timeout_ms`."""
    rows = sensor_timeline(readings).neighbours(resumed_ms=lead("ts_ms")).rows
    return rows.filter(_exceeds_silence_timeout(timeout_ms)).select(
        *named(
            last_seq="seq",
            sensor_id="sensor_id",
            last_ts_ms="ts_ms",
            last_temperature="temperature",
            alert_ms=saturating_add("ts_ms", timeout_ms),
            resumed_ms="resumed_ms",
        )
    )


def detect_probable_failures(
    readings: DataFrame,
    high: float = 30,
    low: float = 15,
    within_ms: int = 30 * SECOND,
    timeout_ms: int = 10 * SECOND,
) -> DataFrame:
    """Find readings below `low` that come soon after one above `high` and precede inactivity."""
    temperature = F.col("temperature")
    timeline = (
        sensor_timeline(readings)
        .neighbours(resumed_ms=lead("ts_ms"))
        .running(
            _high=nearest_non_null(
                F.when(temperature > high, F.struct(*READING_FIELDS))
            )
        )
    )
    is_sharp_drop = (temperature < low) & (
        get_elapsed_ms("_high.ts_ms", "ts_ms") < within_ms
    )
    return timeline.rows.filter(
        is_sharp_drop & _exceeds_silence_timeout(timeout_ms)
    ).select(
        *named(
            low_seq="seq",
            sensor_id="sensor_id",
            low_ms="ts_ms",
            low_temperature="temperature",
            high_seq="_high.seq",
            high_temperature="_high.temperature",
            alert_ms=saturating_add("ts_ms", timeout_ms),
            resumed_ms="resumed_ms",
        )
    )


def detect_sustained_rises(
    readings: DataFrame, duration_ms: int = 10 * SECOND
) -> DataFrame:
    """Emit an alert each time a sensor's temperature strictly increases for `duration_ms`.

    An increase starts a timer unless one is running, and a non-increasing reading cancels it.
    """
    is_rising = F.col("temperature") > F.col("_previous")
    is_run_start = is_rising & ~(F.col("_previous") > F.col("_before_that")).eqNullSafe(
        True
    )
    timeline = (
        sensor_timeline(readings)
        .neighbours(
            _previous=before("temperature"),
            _before_that=before("temperature", 2),
            next_ms=lead("ts_ms"),
            next_seq=lead("seq"),
        )
        .running(run=nearest_non_null(F.when(is_run_start, F.struct("seq", "ts_ms"))))
    )
    fired = find_fired_timers(
        timeline.rows.filter(is_rising), "sensor_id", "temperature", duration_ms
    )
    alert_ms = saturating_add("start_ms", duration_ms).alias("alert_ms")
    return fired.select("start_seq", "sensor_id", alert_ms, "temperature")


def detect_spike_episodes(
    readings: DataFrame,
    threshold: float = 5.0,
    timeout_ms: int = MINUTE,
    recover_to: str = "spike",
) -> DataFrame:
    """Return one row per temperature spike episode, with outcome 'recovered' or 'persistent'.

    An increase of more than `threshold` opens an episode unless one is open. It recovers if, within
    `timeout_ms`, a reading comes within `threshold / 2` of the spike temperature or, if
    `recover_to` is 'baseline', of the temperature before the spike.
    """
    if recover_to not in ("spike", "baseline"):
        raise ValueError("recover_to must be 'spike' or 'baseline'")

    def may_be_in_episode(running_window: WindowSpec) -> Column:
        """Flag rows soon after a spike or the slice start, where an earlier episode may be open."""
        spike_ms = F.when(
            F.col("temperature") - F.col("_previous") > threshold, F.col("ts_ms")
        )
        start = F.coalesce(
            F.max(spike_ms).over(running_window), F.min("ts_ms").over(running_window)
        )
        return get_elapsed_ms(start, "ts_ms") <= timeout_ms

    episode_schema = """spike_seq bigint, spike_ms bigint, spike_temperature double,
        previous_temperature double, end_temperature double"""
    neighbour_cols = {"_previous": before("temperature"), "_next_ms": lead("ts_ms")}
    search = SpikeSearch(threshold, timeout_ms, recover_to == "baseline")
    callbacks = search.follow, search.outlasting, search.deadline
    rule = ScanRule(
        *callbacks, episode_schema, READING_FIELDS, neighbour_cols, may_be_in_episode
    )
    closed_episodes = scan(sensor_timeline(readings), rule)
    is_recovered = F.isnotnull("end_temperature")
    deadline = saturating_add("spike_ms", timeout_ms)
    return closed_episodes.select("sensor_id", "ts_ms", "closed.*").select(
        "spike_seq",
        "sensor_id",
        "spike_ms",
        "spike_temperature",
        "previous_temperature",
        F.when(is_recovered, "recovered").otherwise("persistent").alias("outcome"),
        F.when(is_recovered, F.col("ts_ms")).otherwise(deadline).alias("end_ms"),
        "end_temperature",
    )


def _exceeds_silence_timeout(timeout_ms: int) -> Column:
    return F.isnull("resumed_ms") | (get_elapsed_ms("ts_ms", "resumed_ms") > timeout_ms)
