"""Validate and deduplicate readings, and compute data quality metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.labels import SAFE_RANGE, VIOLATIONS, get_first_violation
from emberline.functions.times import SECOND, get_elapsed_ms, utc_day
from emberline.functions.values import first_match
from emberline.operators.readings import EVENT_ORDER, has_key_and_timestamp, merge
from emberline.plans.timeline import Timeline, before, min_fold

VERDICTS = ("valid", "invalid", "duplicate")


def with_invalid_reason(readings: DataFrame) -> DataFrame:
    """Add a `reason` column with the first rule each reading violates, or null if it is valid."""
    return readings.withColumn(
        "reason", get_first_violation("sensor_id", "temperature")
    )


def require_valid(readings: DataFrame) -> DataFrame:
    """Pass a batch or stream through unchanged, failing with the violated rule on an invalid row.

    The assertion is applied as a filter because Spark would prune an unused column.
    """
    reason = get_first_violation("sensor_id", "temperature")
    message = F.format_string("reading %s breaks the rule %s", "seq", reason)
    return readings.filter(F.assert_true(reason.isNull(), message).isNull())


def count_violations(readings: DataFrame) -> DataFrame:
    """Return `rule_name`, `n_violations` and `first_seq` for every rule, even if never violated."""

    def aggregate_rule(rule: str) -> Column:
        is_violated = F.col("reason") == rule
        return F.struct(
            F.lit(rule).alias("rule_name"),
            F.count_if(is_violated).alias("n_violations"),
            F.min(F.when(is_violated, F.col("seq"))).alias("first_seq"),
        )

    counts = with_invalid_reason(readings).agg(
        F.array(*map(aggregate_rule, VIOLATIONS)).alias("tallies")
    )
    return counts.select(F.inline("tallies"))


def with_verdict(readings: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Add `verdict`, `reason` if invalid, and `duplicate_of` (the original's `seq`) if a duplicate.

    Among valid readings with the same sensor and timestamp, the first to arrive is 'valid' and the
    rest are duplicates. `accepted` holds valid readings from earlier loads, which take precedence.
    """
    df = readings.withColumn("_is_new", F.lit(1))
    if accepted is not None:
        df = merge(df, accepted.select(*readings.columns, F.lit(0).alias("_is_new")))
    timeline = (
        Timeline.of(with_invalid_reason(df), ["sensor_id", "ts_ms"], ["_is_new", "seq"])
        .running(
            inclusive=False,
            _accepted_seq=min_fold(F.when(F.col("_is_new") == 0, F.col("seq"))),
            _first_seq=min_fold(F.when(F.col("reason").isNull(), F.col("seq"))),
        )
        .with_columns(
            duplicate_of=F.when(
                F.col("reason").isNull(), F.coalesce("_accepted_seq", "_first_seq")
            )
        )
    )
    verdict = first_match(
        [
            (F.isnotnull("reason"), "invalid"),
            (F.isnotnull("duplicate_of"), "duplicate"),
        ],
        "valid",
    )
    return timeline.rows.filter("_is_new = 1").select(
        *readings.columns, verdict.alias("verdict"), "reason", "duplicate_of"
    )


def deduplicate_valid_readings(readings: DataFrame) -> DataFrame:
    """Return valid readings with a non-null timestamp, deduplicated by sensor and timestamp.

    Each sensor's rows stay co-located for downstream aggregation.
    """
    is_usable = (
        has_key_and_timestamp()
        & get_first_violation("sensor_id", "temperature").isNull()
    )
    timeline = Timeline.of(readings, ["sensor_id"], EVENT_ORDER, is_usable)
    df = timeline.neighbours(_previous_ms=before("ts_ms")).rows
    return df.filter(~F.col("_previous_ms").eqNullSafe(F.col("ts_ms"))).drop(
        "_previous_ms"
    )


def daily_health(readings: DataFrame, max_gap_ms: int = 10 * SECOND) -> DataFrame:
    """Count valid, invalid and duplicate readings, alerts and long gaps per sensor and UTC day.

    In event-time order, a duplicate has a zero gap from the previous reading, so one pass detects
    both duplicates and gaps longer than `max_gap_ms`.
    """
    df = with_invalid_reason(readings).withColumns(
        {"utc_day": utc_day("ts_ms"), "_passes": F.isnull("reason")}
    )
    timeline = Timeline.of(
        df,
        ["sensor_id", "utc_day", "_passes"],
        EVENT_ORDER,
        has_key_and_timestamp() & (F.col("sensor_id") != ""),
    ).neighbours(_previous_ms=before("ts_ms"))

    gap = F.when(F.col("_passes"), get_elapsed_ms("_previous_ms", "ts_ms"))
    is_valid = F.col("_passes") & ~gap.eqNullSafe(0)
    return timeline.rows.groupBy("sensor_id", "utc_day").agg(
        F.count_if(is_valid).alias("n_valid"),
        F.count_if(~F.col("_passes")).alias("n_invalid"),
        F.count_if(gap == 0).alias("n_duplicate"),
        F.count_if(is_valid & ~F.col("temperature").between(*SAFE_RANGE)).alias(
            "n_alerts"
        ),
        F.count_if(gap > max_gap_ms).alias("n_silences"),
        F.max(F.when(is_valid, gap)).alias("longest_gap_ms"),
    )
