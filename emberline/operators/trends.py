"""Temperature trend detection, producing several kinds of findings with a common schema.

Each finding has a `kind`, `sensor_id`, `last_seq` (the `seq` of its last reading), `start_ms`,
`end_ms`, `n` (reading count) and `figure` (metric value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import MINUTE, SECOND, get_elapsed_ms
from emberline.functions.values import ColumnOrName, named
from emberline.operators.readings import EVENT_ORDER, complete, sensor_timeline
from emberline.operators.windows import cumulative_sums
from emberline.plans.timeline import before

STEP_KINDS = ("trend", "peak", "rise")


def step_findings(
    readings: DataFrame, rise_threshold: float = 20, peak_window_ms: int = 20 * SECOND
) -> DataFrame:
    """Detect patterns across each reading and the two preceding it, in a single pass.

    Every reading produces a 'trend' with its percentage change. A 'peak' reports the middle
    temperature when it exceeds both neighbours. A 'rise' reports the last of three strictly
    increasing temperatures above `rise_threshold`.
    """

    def build_finding(
        kind: str, start_ms: ColumnOrName, n: Column, value: Column
    ) -> Column:
        fields = named(
            start_ms=start_ms, end_ms="ts_ms", n=n.cast("bigint"), figure=value
        )
        return F.struct(
            *named(kind=F.lit(kind), sensor_id="sensor_id", last_seq="seq"), *fields
        )

    reading = F.struct("ts_ms", "temperature")
    timeline = sensor_timeline(readings).neighbours(
        _first=before(reading, 2), _second=before(reading)
    )
    first, second, third = map(
        F.col, ("_first.temperature", "_second.temperature", "temperature")
    )
    pct_change = F.when(second.isNull(), 0.0).otherwise(
        F.try_divide(100 * (third - second), second)
    )
    is_within_window = get_elapsed_ms("_first.ts_ms", "ts_ms") < peak_window_ms
    is_peak = (first < second) & (second > third) & is_within_window
    is_rise = (first > rise_threshold) & (first < second) & (second < third)
    n_compared = 1 + second.isNotNull().cast("int")
    findings = F.array(
        build_finding(
            "trend", F.coalesce("_second.ts_ms", "ts_ms"), n_compared, pct_change
        ),
        F.when(is_peak, build_finding("peak", "_first.ts_ms", F.lit(3), second)),
        F.when(is_rise, build_finding("rise", "_first.ts_ms", F.lit(3), third)),
    )
    return (
        timeline.rows.select(F.explode(findings).alias("found"))
        .dropna()
        .select("found.*")
    )


def cumulative_findings(
    readings: DataFrame, step_ms: int = MINUTE, cycle_ms: int = 5 * MINUTE
) -> DataFrame:
    """Return the `cumulative_sums` of complete readings as findings of kind 'cumulative'."""
    sums = cumulative_sums(
        complete(readings), step_ms, cycle_ms, last=F.struct(*EVENT_ORDER)
    )
    return sums.select(
        *named(kind=F.lit("cumulative"), sensor_id="sensor_id", last_seq="last.seq"),
        *named(start_ms="window_start_ms", end_ms="window_end_ms"),
        *named(n="cumulative_count", figure="cumulative_temp"),
    )
