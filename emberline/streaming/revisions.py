"""Incremental event-time processing that never drops late data or pins a key to one task.

Spark's keyed state assigns each key to one task and drops rows behind the watermark. Here each
micro-batch instead runs the regular batch operators, which split hot keys, on a small part of
the stream's history:

* Every result has a `decided_ms`, after which no event can affect it. So a batch *recomputes* only
  the keys that it has events for, and only from each key's earliest new event onwards.
* Events more than `hold_ms` behind the stream's clock (the horizon) are *compacted* into the few
  state rows per key that can still affect results. A batch processes that state and later events.
* A key with an event before the horizon is replayed from the last state snapshot before that
  event, reading only its own buckets of the stored events for the days since. `hold_ms` thus trades
  per-batch cost against replay cost, and does not affect the results.
* When the input's row count is known and fits in one task, the same operators run without sampling
  or shuffling, which would dominate the runtime of such a batch.

Timer and window results are written as soon as they can be computed, and `read_results` exposes
each once the stream's clock reaches it. This is how an idle key still gets its alert.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.times import (
    DAY,
    MIN_LONG_MS,
    MIN_TIMESTAMP_MS,
    HOUR,
    saturating_subtract,
)
from emberline.functions.values import named
from emberline.operators.readings import merge
from emberline.plans.joins import fits_broadcast, join_skewed
from emberline.plans.scratch import materialize
from emberline.plans.slicing import in_one_task_if_small
from emberline.plans.tasks import run_concurrently
from emberline.sources.tables import FolderTable, append_to_tables, open_folder_tables
from emberline.streaming.clock import EventTimeClock, batch_times
from emberline.streaming.progress import ProgressStore, max_time
from emberline.streaming.shelves import (
    PERIOD_BUCKETS,
    BucketedCopy,
    bucket_by_key,
    bucket_by_period,
)

DEFAULT_HOLD_MS = HOUR
COMPACTED_AT_PREFIX = "compacted-at-"


@dataclass(frozen=True)
class LookbackCompactor:
    """State compactor for results that depend only on the `span_ms` before they become final."""

    span_ms: int

    def __call__(self, events: DataFrame, time_ms: int | Column) -> DataFrame:
        return events.filter(
            F.col("ts_ms")
            >= saturating_subtract(F.lit(time_ms).cast("bigint"), self.span_ms)
        )


@dataclass(frozen=True)
class Analysis:
    """A batch operator adapted for `IncrementalProcessor`.

    `results` transforms events into rows with the key and `decided_ms`. They are written to the
    output `name` or, if there are several `kinds`, to the output named by their `kind` column.
    `extracts` maps additional outputs to SQL predicates that select the rows of `name` to copy
    there.

    `condense` takes the events before a horizon and the horizon, and returns compacted state. That
    state must produce the same results from the horizon onwards as the original events would.
    """

    name: str
    results: Callable[[DataFrame], DataFrame]
    condense: Callable[[DataFrame, int], DataFrame]
    kinds: tuple[str, ...] = ()
    extracts: Mapping[str, str] = field(default_factory=dict)

    @property
    def outputs(self) -> tuple[str, ...]:
        return self.kinds or (self.name, *self.extracts)


def get_output_names(analyses: Sequence[Analysis]) -> list[str]:
    return [name for analysis in analyses for name in analysis.outputs]


class IncrementalProcessor:
    """Keeps the results of `analyses` up to date in `output`, alongside the stored `events`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        key: str,
        analyses: Sequence[Analysis],
        hold_ms: int = DEFAULT_HOLD_MS,
    ) -> None:
        self.spark = spark
        self.output = output
        self.key = key
        self.analyses = analyses
        self.hold_ms = hold_ms
        self.events = FolderTable(spark, f"{output}/events")
        bucket_cols = {
            "day_shelf": bucket_by_period("ts_ms", DAY),
            "key_shelf": bucket_by_key(key),
        }
        self.shelves = BucketedCopy(self.events, f"{output}/shelves", **bucket_cols)
        self.restated = FolderTable(spark, f"{output}/restated")
        self.horizons = ProgressStore(spark, f"{output}/horizons")
        self.progress = ProgressStore(spark, f"{output}/progress")
        self.outputs = sorted(get_output_names(analyses))
        if self.progress.latest().get("outputs", self.outputs) != self.outputs:
            raise ValueError(f"{output} holds the results of other analyses")

    def front_ms(self) -> int | None:
        """Return the maximum event time across completed batches."""
        return self.progress.latest().get("front_ms")

    def advance(self, events: DataFrame, token: str) -> None:
        """Process a batch of events, each with a key and a timestamp. Idempotent per `token`."""
        plan = self._plan(self.events.append(events, token), token)
        update_tasks = [
            partial(self._revise, analysis, plan) for analysis in self.analyses
        ]
        run_concurrently(
            self.spark, [*update_tasks, partial(self.shelves.stock, plan.number)]
        )
        horizon = max_time(plan.horizon_ms, plan.next_horizon_ms)
        self.progress.record(
            plan.number,
            key=self.key,
            outputs=self.outputs,
            **asdict(plan.clock),
            horizon_ms=horizon,
            condensed_as=None if plan.next_horizon_ms is None else token,
            recent=[
                (n, end) for n, end in plan.recent if horizon is None or end >= horizon
            ],
        )

    def _plan(self, number: int, token: str) -> _RevisionPlan:
        previous = self.progress.before(number)
        last_clock = EventTimeClock.from_record(previous)
        horizon = previous.get("horizon_ms")
        new_events = self.events.written_in(number)
        (earliest, latest_times), affected_keys = run_concurrently(
            self.spark,
            [
                partial(batch_times, new_events, self.key),
                partial(self._record_keys, new_events, number, token),
            ],
        )
        recent = previous.get("recent", []) + [
            (number, latest) for latest in latest_times[-1:]
        ]
        plan = _RevisionPlan(
            number, token, last_clock.advanced(latest_times), recent, horizon
        )
        if not number:
            return plan

        plan.touched = affected_keys
        # A retried batch must reuse the first attempt's horizon, even if `hold_ms` has changed.
        horizon_record = self.horizons.record(
            number, ms=self._next_horizon(horizon, plan.clock)
        )
        plan.next_horizon_ms = horizon_record["ms"]
        if None not in (earliest, horizon) and earliest < horizon:
            late_key_rows = plan.touched.rows.filter(F.col("from_ms") < horizon)
            late_keys = replace(plan.touched, rows=late_key_rows)
            plan.reopening = self._reopen(late_keys, earliest, plan)
            plan.next_horizon_ms = max_time(horizon, plan.next_horizon_ms)
        return plan

    def _record_keys(
        self, new_events: DataFrame, number: int, token: str
    ) -> _KeySet | None:
        """Store the time from which each key is recomputed. The first batch recomputes nothing."""
        if not number:
            return None
        aggs = named(from_ms=F.min("ts_ms"), revision=F.lit(number))
        commit = self.restated.append(new_events.groupBy(self.key).agg(*aggs), token)
        return _KeySet.of(self.restated.written_in(commit), self.key)

    def _next_horizon(
        self, last_horizon: int | None, clock: EventTimeClock
    ) -> int | None:
        """Return the next compaction horizon, or None to skip compaction.

        Compaction rewrites every key, so the horizon advances in large steps.
        """
        if clock.now_ms is None:
            return None
        horizon = max(clock.now_ms - self.hold_ms, MIN_TIMESTAMP_MS)
        return (
            horizon
            if last_horizon is None or horizon - last_horizon >= self.hold_ms // 2
            else None
        )

    def _reopen(self, keys: _KeySet, earliest: int, plan: _RevisionPlan) -> _ReplayPlan:
        """Plan a replay from the last state snapshot not invalidated by late events for `keys`."""
        token, since_ms = None, MIN_LONG_MS
        for number in range(plan.number - 1, 0, -1):
            progress = self.progress.before(number + 1)
            if progress["condensed_as"] and progress["horizon_ms"] <= earliest:
                later_revisions = keys.pick_from(
                    self.restated.read(number, plan.number)
                )
                earliest = later_revisions.agg(F.min("from_ms")).first()[0]
                if progress["horizon_ms"] <= earliest:
                    token = progress["condensed_as"]
                    since_ms = progress["horizon_ms"]
                    break

        until_ms = plan.horizon_ms - 1
        new_events = self.events.written_in(plan.number)
        n_days = min(until_ms // DAY - since_ms // DAY, PERIOD_BUCKETS)
        days = F.expr(f"sequence({until_ms - n_days * DAY}L, {until_ms}L, {DAY}L)")
        key_days = keys.rows.select(self.key, F.explode(days).alias("ts_ms"))
        events = merge(self.shelves.beside(key_days, plan.number), new_events)
        events = events.filter(F.col("ts_ms").between(since_ms, until_ms))
        return _ReplayPlan(keys, token, materialize(keys.pick_from(events), "reopened"))

    def _revise(self, analysis: Analysis, plan: _RevisionPlan) -> None:
        state_table = FolderTable(
            self.spark, f"{self.output}/condensed/{analysis.name}"
        )
        df = self.events.written_in(*[number for number, _ in plan.recent])
        if plan.horizon_ms is not None:
            # A retried batch may have compacted already, and must start from the previous state.
            state = state_table.written_in(state_table.number_of(plan.token) - 1)
            state = (
                plan.reopening.applied_to(state, state_table)
                if plan.reopening
                else state
            )
            df = merge(state, df.filter(F.col("ts_ms") >= plan.horizon_ms))

        def update_results(df: DataFrame, is_small: bool) -> None:
            results = _recompute_results(analysis, df, plan.touched, is_small)
            self._publish(analysis, results, plan)

        def compact_state(df: DataFrame) -> None:
            if (horizon := plan.next_horizon_ms) is not None:
                history = df.filter(F.col("ts_ms") < horizon)
                state_table.replace(analysis.condense(history, horizon), plan.token)

        with in_one_task_if_small(df) as (df, is_small):
            run_concurrently(
                self.spark,
                [partial(update_results, df, is_small), partial(compact_state, df)],
            )

    def _publish(
        self, analysis: Analysis, results: DataFrame, plan: _RevisionPlan
    ) -> None:
        tables = open_folder_tables(self.spark, self.output, analysis.outputs)
        token = plan.token
        results = results.withColumn("revision", F.lit(plan.number))
        if analysis.kinds:
            append_to_tables(
                results.withColumn("output", F.col("kind")), "output", tables, token
            )
            return
        commit = tables[analysis.name].append(results, token)
        for name, condition in analysis.extracts.items():
            tables[name].append(
                tables[analysis.name].written_in(commit).filter(condition), token
            )


def read_results(
    spark: SparkSession, output: str, *names: str, end_of_input: bool = False
) -> DataFrame:
    """Read the current results from the named outputs of an `IncrementalProcessor`.

    With `end_of_input`, also include timers and windows that the stream has not reached yet.
    """
    progress = _last_completed_progress(spark, output)
    df = merge(*[_read_current_rows(spark, output, name, progress) for name in names])
    if not end_of_input:
        df = df.filter(F.col("decided_ms") <= F.lit(progress["now_ms"]))
    return df.drop("revision", "decided_ms")


def compact_results(spark: SparkSession, output: str) -> None:
    """Rewrite a stopped event-time job's outputs without superseded rows, to speed up reads."""
    progress = _last_completed_progress(spark, output)
    number = progress["number"]
    for name, table in open_folder_tables(spark, output, progress["outputs"]).items():
        df = _read_current_rows(spark, output, name, progress).withColumn(
            "revision", F.lit(number)
        )
        table.replace(df, f"{COMPACTED_AT_PREFIX}{number}")


def _last_completed_progress(spark: SparkSession, output: str) -> dict:
    progress = ProgressStore(spark, f"{output}/progress").latest()
    if not progress:
        raise FileNotFoundError(f"no batch has been completed in {output}")
    return progress


def _read_current_rows(
    spark: SparkSession, output: str, name: str, progress: dict
) -> DataFrame:
    """Read the rows of an output that have not been superseded.

    A revision's rows for a key are valid up to the earliest time that a later revision recomputes.
    """
    table = FolderTable(spark, f"{output}/{name}")
    key = progress["key"]
    compactions = [
        commit.token for commit in table.commits() if commit.action == "replace"
    ]
    base_revision = (
        int(compactions[-1].removeprefix(COMPACTED_AT_PREFIX)) if compactions else 0
    )
    df = table.read().filter(F.col("revision") <= progress["number"])
    if progress["number"] == base_revision:
        return df

    # The first batch recomputes nothing, so commit n of this table belongs to revision n + 1.
    recomputed_keys = FolderTable(spark, f"{output}/restated").read(
        base_revision, progress["number"]
    )
    newest_first = Window.partitionBy(key).orderBy(F.desc("revision"))
    validity_bounds = recomputed_keys.select(
        key,
        *named(
            revision=F.lead("revision", 1, base_revision).over(newest_first),
            until_ms=F.min("from_ms").over(newest_first),
        ),
    )
    joined = join_skewed(df, validity_bounds, [key, "revision"], "left")
    return joined.filter("until_ms IS NULL OR decided_ms < until_ms").select(
        *df.columns
    )


def _recompute_results(
    analysis: Analysis, df: DataFrame, affected_keys: _KeySet | None, is_small: bool
) -> DataFrame:
    if affected_keys is None:
        return analysis.results(df)
    inputs = affected_keys.attach_to(df)
    if isinstance(analysis.condense, LookbackCompactor):
        inputs = analysis.condense(inputs, F.col("from_ms"))
    inputs = inputs.drop("from_ms")
    results = affected_keys.attach_to(
        analysis.results(inputs if is_small else materialize(inputs, "needed"))
    )
    return results.filter("decided_ms >= from_ms").drop("from_ms")


@dataclass
class _RevisionPlan:
    """The processing plan for one batch.

    `recent` lists the batches with events at or after the horizon, each with its latest event time.
    `touched` holds the keys with new events; `reopening` is set if any event precedes the horizon.
    """

    number: int
    token: str
    clock: EventTimeClock
    recent: list[tuple[int, int]]
    horizon_ms: int | None
    next_horizon_ms: int | None = None
    touched: _KeySet | None = None
    reopening: _ReplayPlan | None = None


@dataclass(frozen=True)
class _ReplayPlan:
    """Keys to roll back to the state snapshot for `token`, if any, and the `events` to replay."""

    keys: _KeySet
    token: str | None
    events: DataFrame

    def applied_to(self, state: DataFrame, state_table: FolderTable) -> DataFrame:
        state = merge(self.keys.drop_from(state), self.events)
        if self.token is None:
            return state
        snapshot = state_table.written_in(state_table.number_of(self.token))
        return merge(state, self.keys.pick_from(snapshot))


@dataclass(frozen=True)
class _KeySet:
    """Keys with their `from_ms`. Broadcast eligibility is checked once for all joins in a batch."""

    rows: DataFrame
    key: str
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, key: str) -> _KeySet:
        rows = df.select(key, "from_ms")
        return cls(rows, key, fits_broadcast(rows))

    def attach_to(self, df: DataFrame) -> DataFrame:
        return join_skewed(df, self.rows, [self.key], "inner", self.is_small)

    def pick_from(self, df: DataFrame) -> DataFrame:
        return join_skewed(df, self.rows, [self.key], "left_semi", self.is_small)

    def drop_from(self, df: DataFrame) -> DataFrame:
        return join_skewed(df, self.rows, [self.key], "left_anti", self.is_small)
