"""Parallel evaluation of consecutive timers over a run of events, entirely in the JVM.

The first timer starts with its run and fires after the last event that it covers. The next event
starts the next timer, so each timer depends on all earlier ones. However, only events about one
timer duration or more into their run can fire a timer, and only one event per millisecond. These
candidate events, called *steps*, are grouped into blocks of bounded length. If a run continues
past a block, that block gets a transition table that maps each step that could fire first to the
timer left running at its end. Composing these small tables gives each block its entry timer.

A running timer is identified by the step that fired before it, which references the next event.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import get_elapsed_ms, period_index, saturating_add
from emberline.functions.values import named
from emberline.plans.scratch import materialize

TIMERS_PER_BLOCK = 64


def find_fired_timers(
    events: DataFrame, key: str, value: str, duration_ms: int
) -> DataFrame:
    """Return each fired timer's `key`, `start_seq` and `start_ms`, and its last event's `value`.

    `events` must have `ts_ms`, a `run` struct with the `seq` and `ts_ms` of the run's first event,
    and `next_seq` and `next_ms` for the key's next event, if any. An event outside the run cancels
    the timer.
    """
    exprs = _build_timer_expressions(duration_ms)
    step = F.struct("ts_ms", "next_ms", "next_seq", value)
    blocks_df = (
        events.filter(exprs.is_step)
        .groupBy(key, "run", exprs.block.alias("block"))
        .agg(F.sort_array(F.collect_list(step)).alias("steps"))
    )
    blocks_df = materialize(blocks_df, "timers")
    entries_df = (
        blocks_df.filter(exprs.is_outlasted).groupBy(key, "run").agg(*exprs.handovers)
    )
    entries_df = entries_df.select(key, "run", F.inline(exprs.entries))
    joined_df = blocks_df.join(entries_df, [key, "run", "block"], "left")
    fired_df = joined_df.select(key, exprs.chain.alias("chain")).select(
        key, F.inline(exprs.firings)
    )
    return fired_df.select(
        key,
        *named(start_seq="timer.next_seq", start_ms="timer.next_ms"),
        f"last.{value}",
    )


@dataclass(frozen=True)
class _TimerExpressions:
    """Column expressions for `find_fired_timers`, in the order they are applied."""

    is_step: Column
    block: Column
    is_outlasted: Column
    handovers: Sequence[Column]
    entries: Column
    chain: Column
    firings: Column


@cache
def _build_timer_expressions(duration_ms: int) -> _TimerExpressions:
    """Build the timer expressions for a duration.

    Cached because building them takes thousands of JVM calls and every micro-batch needs them.
    """
    steps = F.col("steps")
    last_step = F.element_at("steps", -1)

    def get_block_index(time: Column | str) -> Column:
        return period_index(
            get_elapsed_ms("run.ts_ms", time), TIMERS_PER_BLOCK * duration_ms
        )

    def find_firing_step(steps: Column, timer: Column) -> Column:
        return _find_first_firing_step(steps, timer, duration_ms)

    def build_chain(timer: Column) -> Column:
        """Return an array of `timer` followed by the block's steps that fire after it, in order."""

        def append_next_step(chain: Column, _: Column) -> Column:
            next_step = find_firing_step(steps, F.element_at(chain, -1))
            return F.array_compact(F.array_append(chain, next_step))

        max_extra_firings = (
            period_index(last_step["ts_ms"] - steps[0]["ts_ms"], duration_ms) + 1
        )
        return F.aggregate(
            F.sequence(F.lit(0), max_extra_firings), F.array(timer), append_next_step
        )

    def with_exit_timer(step: Column) -> Column:
        return step.withField("exit", F.element_at(build_chain(step), -1))

    def apply_transition(entries: Column, transition: Column) -> Column:
        timer = F.element_at(entries, -1)["timer"]
        timer = F.coalesce(find_firing_step(transition["exits"], timer)["exit"], timer)
        return F.array_append(
            entries, F.struct(*named(block=transition["block"], timer=timer))
        )

    is_too_early = F.col("next_ms") <= F.greatest(
        "ts_ms", saturating_add("run.ts_ms", duration_ms)
    )
    first_timer = (
        steps[0]
        .withField("ts_ms", F.lit(None).cast("bigint"))
        .withField("next_ms", F.col("run.ts_ms"))
        .withField("next_seq", F.col("run.seq"))
    )
    candidates = F.filter(
        steps,
        lambda step: step["ts_ms"] <= saturating_add(steps[0]["ts_ms"], duration_ms),
    )
    next_block = get_block_index(last_step["next_ms"])
    transition = F.struct(
        *named(block=next_block, exits=F.transform(candidates, with_exit_timer))
    )
    first_entry = F.struct(*named(block=F.lit(None).cast("bigint"), timer="first"))
    n_fired = F.size("chain") - 1
    pairs = named(timer=F.slice("chain", 1, n_fired), last=F.slice("chain", 2, n_fired))
    return _TimerExpressions(
        is_step=~is_too_early.eqNullSafe(True),
        block=get_block_index("ts_ms"),
        is_outlasted=next_block > F.col("block"),
        handovers=named(
            tables=F.sort_array(F.collect_list(transition)), first=F.first(first_timer)
        ),
        entries=F.aggregate("tables", F.array(first_entry), apply_transition),
        chain=build_chain(F.coalesce("timer", first_timer)),
        firings=F.arrays_zip(*pairs),
    )


def _find_first_firing_step(steps: Column, timer: Column, duration_ms: int) -> Column:
    """Binary search for the first step after which the timer expires, or null if there is none."""

    def advance_offset(offset: Column, bit: Column) -> Column:
        next_offset = offset + F.call_function("shiftleft", F.lit(1), bit)
        probe = F.get(steps, next_offset - 1)
        precedes_timer = probe["ts_ms"] <= timer["ts_ms"]
        is_too_early = probe["next_ms"] <= saturating_add(timer["next_ms"], duration_ms)
        return F.when(precedes_timer | is_too_early, next_offset).otherwise(offset)

    bits = F.sequence(F.ceil(F.log2(F.size(steps))).cast("int"), F.lit(0))
    return F.get(steps, F.aggregate(bits, F.lit(0), advance_offset))
