"""Order-dependent operators wrapped as `Analysis` objects for an `IncrementalProcessor`.

Each pairs a batch operator with the event time at which its results become final, and with a
compactor that reduces a key's history to the minimal state it needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.times import MINUTE, SECOND
from emberline.functions.values import ColumnOrName, named, column_or_default
from emberline.operators import detectors, orders, patterns, running, trends, windows
from emberline.operators.ranking import latest, top_n
from emberline.operators.readings import EVENT_ORDER, READING_COLUMNS, sensor_timeline
from emberline.plans.timeline import lead
from emberline.streaming.revisions import Analysis, LookbackCompactor

StateCompactor = Callable[[DataFrame, int], DataFrame]


def tumbling_windows(size_ms: int = 10 * SECOND) -> Analysis:
    """Compute the 'mean' and 'smoothed' temperature for each tumbling window."""

    def compute_results(readings: DataFrame) -> DataFrame:
        return _explode_summaries(
            windows.smoothed_windows(readings, size_ms),
            F.col("window_end_ms") - 1,
            _window_summary_struct("mean", "avg_temp"),
            _window_summary_struct("smoothed", "smoothed"),
        )

    return Analysis(
        "tumbling", compute_results, LookbackCompactor(size_ms), ("mean", "smoothed")
    )


def sliding_maxima(size_ms: int = 15 * SECOND, slide_ms: int = 5 * SECOND) -> Analysis:
    def compute_results(readings: DataFrame) -> DataFrame:
        maxima = windows.sliding_max(readings, size_ms, slide_ms)
        return _explode_summaries(
            maxima,
            F.col("window_end_ms") - 1,
            _window_summary_struct("sliding_max", "max_temp"),
        )

    return Analysis("sliding_max", compute_results, LookbackCompactor(size_ms))


def cumulative_windows(step_ms: int = MINUTE, cycle_ms: int = 5 * MINUTE) -> Analysis:
    def compute_results(readings: DataFrame) -> DataFrame:
        sums = windows.cumulative_sums(readings, step_ms, cycle_ms)
        return sums.withColumn("decided_ms", F.col("window_end_ms") - 1)

    return Analysis("cumulative", compute_results, LookbackCompactor(cycle_ms))


def sessions(gap_ms: int = 5 * SECOND) -> Analysis:
    """Compute sessions with their first temperature. Each open session is one row of state."""

    def compute_results(readings: DataFrame) -> DataFrame:
        start, end = "session_start_ms", "session_end_ms"
        summary = _window_summary_struct(
            "session", "first_temperature", start, end, first_ts_ms=start
        )
        return _explode_summaries(
            windows.sensor_sessions(readings, gap_ms), F.col(end), summary
        )

    def compact_state(history: DataFrame, horizon_ms: int) -> DataFrame:
        end = F.col("session_end_ms")
        open_sessions = windows.sensor_sessions(history, gap_ms).filter(
            end >= horizon_ms
        )
        return open_sessions.select(
            *named(
                seq=F.lit(0),
                sensor_id="sensor_id",
                ts_ms=end - gap_ms,
                temperature="first_temperature",
                weight="n",
                since_ms="session_start_ms",
            )
        )

    return Analysis("session", compute_results, compact_state)


def count_windows(every: int = 5, span: int = 10) -> Analysis:
    """Emit 'count_smoothed' per full count window and 'count_max' over the last `span` readings."""

    def compute_results(readings: DataFrame) -> DataFrame:
        position = F.col("position")

        def summarize_last_n(
            n: Column, kind: str, figure: str, first_ts_ms: str
        ) -> Column:
            return _window_summary_struct(
                kind, figure, position - n + 1, position, n, first_ts_ms
            )

        return _explode_summaries(
            windows.count_windows(readings, every, span),
            F.col("last_ts_ms"),
            summarize_last_n(
                F.lit(every).cast("bigint"), "count_smoothed", "smoothed", "first_ts_ms"
            ),
            summarize_last_n(
                F.least(position, F.lit(span)),
                "count_max",
                "span_max",
                "span_first_ts_ms",
            ),
        )

    def compact_state(history: DataFrame, _: int) -> DataFrame:
        n_retained = max(every, span)
        counts = history.groupBy("sensor_id").agg(
            F.sum(column_or_default(history, "weight", F.lit(1))).alias("n")
        )
        weight = F.when(
            F.col("rank_no") == n_retained, F.col("n") - n_retained + 1
        ).otherwise(1)
        latest_readings = _get_latest_readings(history, n_retained).join(
            counts, "sensor_id"
        )
        return latest_readings.select(*READING_COLUMNS, weight.alias("weight"))

    return Analysis(
        "count", compute_results, compact_state, ("count_smoothed", "count_max")
    )


def running_state(
    thresholds: running.StateThresholds = running.DEFAULT_THRESHOLDS,
) -> Analysis:
    """Emit `running.running_state` as 'statistics', and its alert rows as 'change_alerts'."""

    def compute_results(readings: DataFrame) -> DataFrame:
        state = running.running_state(readings, thresholds).drop(
            "running_sum", "spell_sum"
        )
        return state.withColumn("decided_ms", F.col("ts_ms"))

    def compact_state(history: DataFrame, _: int) -> DataFrame:
        state = running.running_state(history, thresholds)
        return running.to_state_snapshot(latest(state, ["sensor_id"], EVENT_ORDER))

    extracts = {"change_alerts": "change_alert IS NOT NULL"}
    return Analysis("statistics", compute_results, compact_state, extracts=extracts)


def trend() -> Analysis:
    return Analysis(
        "trend",
        lambda readings: running.trend(readings).withColumn(
            "decided_ms", F.col("ts_ms")
        ),
        lambda history, _: _get_latest_readings(history, 1).select(*READING_COLUMNS),
    )


def step_findings(**settings) -> Analysis:
    """Emit 'trend', 'peak' and 'rise' findings. The state is each sensor's last two readings."""

    def compute_results(readings: DataFrame) -> DataFrame:
        return trends.step_findings(readings, **settings).withColumn(
            "decided_ms", F.col("end_ms")
        )

    def compact_state(history: DataFrame, _: int) -> DataFrame:
        return _get_latest_readings(history, 2).select(*READING_COLUMNS)

    return Analysis("steps", compute_results, compact_state, trends.STEP_KINDS)


def cumulative_findings(step_ms: int = MINUTE, cycle_ms: int = 5 * MINUTE) -> Analysis:
    def compute_results(readings: DataFrame) -> DataFrame:
        findings = trends.cumulative_findings(readings, step_ms, cycle_ms)
        return findings.withColumn("decided_ms", F.col("end_ms") - 1)

    return Analysis("cumulative", compute_results, LookbackCompactor(cycle_ms))


def rise_alerts(duration_ms: int = 10 * SECOND) -> Analysis:
    def compute_results(readings: DataFrame) -> DataFrame:
        rises = detectors.detect_sustained_rises(readings, duration_ms)
        return _build_alerts(rises, "start_seq", (F.lit("rise"), "alert_ms"))

    return Analysis("rise", compute_results, _make_timer_compactor(compute_results))


def silence_alerts(timeout_ms: int = 10 * SECOND) -> Analysis:
    def compute_results(readings: DataFrame) -> DataFrame:
        silences = detectors.detect_silences(readings, timeout_ms)
        return _build_alerts(silences, "last_seq", (F.lit("silence"), "alert_ms"))

    return Analysis("silence", compute_results, LookbackCompactor(timeout_ms))


def spike_alerts(**settings) -> Analysis:
    """Emit a 'spike' alert when an episode starts, and 'recovered' or 'persistent' when it ends."""

    def compute_results(readings: DataFrame) -> DataFrame:
        episodes = detectors.detect_spike_episodes(readings, **settings)
        return _build_alerts(
            episodes, "spike_seq", (F.lit("spike"), "spike_ms"), ("outcome", "end_ms")
        )

    return Analysis("spike", compute_results, _make_timer_compactor(compute_results))


def three_above(threshold: float = 20, within_ms: int = 10 * SECOND) -> Analysis:
    def compute_results(readings: DataFrame) -> DataFrame:
        return _format_matches(
            patterns.three_above(readings, threshold, within_ms), F.lit("three_above")
        )

    return Analysis("three_above", compute_results, LookbackCompactor(within_ms))


def hot_stretches(threshold: float = 25, within_ms: int = 15 * SECOND) -> Analysis:
    def compute_results(readings: DataFrame) -> DataFrame:
        return _format_matches(
            patterns.hot_stretches(readings, threshold, within_ms), F.lit("hot_run")
        )

    return Analysis("hot_run", compute_results, LookbackCompactor(within_ms))


def high_then_low(
    high: float = 30, low: float = 15, within_ms: int = 30 * SECOND
) -> Analysis:
    def compute_results(readings: DataFrame) -> DataFrame:
        pairs = patterns.high_then_low(readings, high, low, within_ms)
        boundary_cols = ("high_seq", "low_seq", "high_ms", "low_ms")
        return _format_matches(
            pairs, F.lit("high_then_low"), "sensor_id", *boundary_cols
        )

    return Analysis("high_then_low", compute_results, LookbackCompactor(within_ms))


def peaks(within_ms: int = 20 * SECOND) -> Analysis:
    def compute_results(readings: DataFrame) -> DataFrame:
        return patterns.peaks(readings, within_ms).withColumn(
            "decided_ms", F.col("end_ms")
        )

    return Analysis("peak", compute_results, LookbackCompactor(within_ms))


def rising_triples(threshold: float = 20) -> Analysis:
    """Detect rising triples.

    The state is each sensor's last two readings, plus any disjoint match that uses one of them.
    """

    def compute_results(readings: DataFrame) -> DataFrame:
        matches = patterns.rising_triples(readings, threshold)
        return matches.withColumn("decided_ms", F.col("end_ms"))

    def compact_state(history: DataFrame, _: int) -> DataFrame:
        match_starts = (
            compute_results(history)
            .filter("is_disjoint")
            .select(*named(seq="first_seq"), "is_disjoint")
        )
        max_rank = F.max(F.when(F.col("is_disjoint"), F.col("rank_no")).otherwise(2))
        return (
            _get_latest_readings(history, 4)
            .join(match_starts, "seq", "left")
            .withColumn("_reach", max_rank.over(Window.partitionBy("sensor_id")))
            .filter("rank_no <= _reach")
            .select(*READING_COLUMNS)
        )

    return Analysis("rising_triple", compute_results, compact_state)


def login_failures(
    n_failures: int = 3, within_ms: int = orders.FAILURE_LIMIT_MS
) -> Analysis:
    def compute_results(attempts: DataFrame) -> DataFrame:
        streaks = orders.login_failures(attempts, n_failures, within_ms)
        return _format_matches(streaks, F.lit("login_failures"), "user_id")

    return Analysis("login_failures", compute_results, LookbackCompactor(within_ms))


def order_outcomes(timeout_ms: int = orders.PAYMENT_LIMIT_MS) -> Analysis:
    """Emit 'order_paid' at payment time, or 'order_timeout' at the deadline."""

    def compute_results(events: DataFrame) -> DataFrame:
        kind = F.concat(F.lit("order_"), "outcome")
        boundary_cols = (
            "create_seq",
            "pay_seq",
            "created_ms",
            F.coalesce("paid_ms", "deadline_ms"),
        )
        return _format_matches(
            orders.order_outcomes(events, timeout_ms), kind, "order_id", *boundary_cols
        )

    return Analysis(
        "orders",
        compute_results,
        LookbackCompactor(timeout_ms),
        ("order_paid", "order_timeout"),
    )


def _make_timer_compactor(
    compute_alerts: Callable[[DataFrame], DataFrame],
) -> StateCompactor:
    """Build a compactor that keeps a sensor's last reading and the two that set a pending timer."""

    def compact_state(history: DataFrame, horizon_ms: int) -> DataFrame:
        pending = compute_alerts(history).filter(F.col("alert_ms") >= horizon_ms)
        causes = pending.select(
            F.col("cause_seq").alias("_wanted"), F.lit(True).alias("_is_cause")
        )
        rows = sensor_timeline(history).neighbours(_next_seq=lead("seq")).rows
        return (
            rows.withColumn(
                "_wanted", F.explode(F.array_compact(F.array("seq", "_next_seq")))
            )
            .join(causes, "_wanted", "left")
            .filter("_is_cause OR _next_seq IS NULL")
            .select(*READING_COLUMNS)
        )

    return compact_state


def _get_latest_readings(readings: DataFrame, n: int) -> DataFrame:
    return top_n(readings, n, [F.desc(name) for name in EVENT_ORDER], ["sensor_id"])


def _window_summary_struct(
    kind: str,
    figure: str,
    start: ColumnOrName = "window_start_ms",
    end: ColumnOrName = "window_end_ms",
    n: ColumnOrName = "n",
    first_ts_ms: str = "first_ts_ms",
) -> Column:
    """Build a window summary struct in the schema shared by all window kinds."""
    bounds = named(kind=F.lit(kind), window_start=start, window_end=end)
    return F.struct(*bounds, *named(n=n, first_ts_ms=first_ts_ms, figure=figure))


def _explode_summaries(
    rows: DataFrame, decided_ms: Column, *summaries: Column
) -> DataFrame:
    return rows.select(
        "sensor_id", decided_ms.alias("decided_ms"), F.inline(F.array(*summaries))
    )


def _build_alerts(
    rows: DataFrame, cause_col: str, *alerts: tuple[ColumnOrName, str]
) -> DataFrame:
    """Return one alert per row and (kind, time) pair, in the schema shared by all detectors."""
    alert_structs = F.array(
        *[F.struct(*named(kind=kind, alert_ms=time_col)) for kind, time_col in alerts]
    )
    return rows.select(
        F.col(cause_col).alias("cause_seq"), "sensor_id", F.inline(alert_structs)
    ).select(
        "kind",
        "cause_seq",
        "sensor_id",
        "alert_ms",
        F.col("alert_ms").alias("decided_ms"),
    )


def _format_matches(
    rows: DataFrame,
    kind: Column,
    key: str = "sensor_id",
    first_seq: str = "first_seq",
    last_seq: str = "last_seq",
    start_ms: str = "start_ms",
    end_ms: ColumnOrName = "end_ms",
) -> DataFrame:
    """Project matches onto the schema shared by all patterns."""
    boundary_cols = named(
        first_seq=first_seq, last_seq=last_seq, start_ms=start_ms, end_ms=end_ms
    )
    return rows.select(
        kind.alias("kind"), key, *boundary_cols, *named(decided_ms=end_ms)
    )
