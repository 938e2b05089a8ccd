"""Rules whose every step depends on the one before, run over a timeline in parallel.

Whether a reading opens an episode depends on when the last episode closed, which no window
function expresses. Such a rule is a small `step` function that rows stream through as NumPy
arrays. The slices of a hot key still run side by side, in three passes:

1. Each slice lists what could open in it and outlast it, whatever came before.
2. Each slice says what it leaves open for every entry that those lists make possible.
3. These small tables are composed, and each slice runs from its true entry.

The lists hold `MAX_ENTRIES` states in all. An entry that they had no room for is worked out in a
further pass, so the result is exact in any case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from emberline.plans.scratch import cached
from emberline.plans.slicing import SLICE
from emberline.plans.tasks import pickle_module_by_value
from emberline.plans.timeline import Neighbour, Timeline

pickle_module_by_value(__name__)

MAX_ENTRIES = 2**18
MAX_ENTRIES_PER_SLICE = 1_024

State = tuple | None
Step = Callable[..., tuple[State, dict[int, tuple]]]
SliceId = tuple


@dataclass(frozen=True)
class ScanRule:
    """A rule that opens something at one row, such as a timer, and closes it at that or a later.

    `step(open, *inputs, *neighbours)` gets some rows as arrays, the neighbours masked where there
    are none. It returns what stays open after them, or None, and what it closed by the row's
    index; each is a tuple of `state_fields`. Only the rows that `needs` selects, given the slice up
    to each, are sent to Python. Nothing may stay open unless the key's next row is one of them.

    `outlasting(states, *inputs, *neighbours)` yields, oldest first, those of the states and of all
    that could open in the rows which the rows would not close. `deadline(state)` is the last value
    of the first order column at which a state can be open.
    """

    step: Step
    outlasting: Callable[..., Iterator[tuple]]
    deadline: Callable[[tuple], int]
    state_fields: str
    inputs: Sequence[str]
    neighbours: Mapping[str, Neighbour]
    needs: Callable[[WindowSpec], Column]


def scan(line: Timeline, rule: ScanRule) -> DataFrame:
    """The rows at which the rule closed something: keys, order, arguments and a struct `closed`."""
    keys = line.slicing.keys
    order = line.slicing.order
    arguments = (*rule.inputs, *rule.neighbours)
    state_type = StructType.fromDDL(rule.state_fields)
    so_far = line.slice_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Finding the neighbours leaves each slice together and in order, so this sort is planned away.
    rows = (
        line.neighbours(**rule.neighbours)
        .frame.withColumn("_needed", rule.needs(so_far))
        .where("_needed")
        .select(*dict.fromkeys((*keys, SLICE, *order, *arguments)))
        .withColumn("_hot", line.slicing.is_hot())
        .sortWithinPartitions(*keys, SLICE, *order)
    )
    walker = _PartitionScanner(
        rule.step,
        rule.outlasting,
        keys,
        order[0],
        rule.inputs,
        [*rule.neighbours],
        to_arrow_type(state_type),
        min(MAX_ENTRIES_PER_SLICE, MAX_ENTRIES // max(line.slicing.n_hot_slices, 1)),
    )
    entries = (
        _resolve_entry_states(rows, walker, rule) if line.slicing.has_hot_keys else {}
    )
    return rows.mapInArrow(
        lambda batches: walker.closings(batches, entries),
        StructType(list(rows.schema)).add("closed", state_type),
    ).drop(SLICE, "_hot")


def _resolve_entry_states(
    rows: DataFrame, walker: _PartitionScanner, rule: ScanRule
) -> dict[SliceId, State]:
    """What is open at the start of each hot slice. There are at most `MAX_SLICES` of them."""
    states = StructField("states", ArrayType(StructType.fromDDL(rule.state_fields)))
    identity = [rows.schema[name] for name in (*walker.keys, SLICE)]
    schema = StructType([*identity, StructField("start", LongType()), states])

    with cached(rows.where("_hot")) as hot:

        def reports(
            some: DataFrame, walk: Callable
        ) -> Iterator[tuple[SliceId, int, list[State]]]:
            found = some.mapInArrow(walk, schema).hint("rebalance").collect()
            for *slice_id, start, listed in sorted(found, key=itemgetter(SLICE)):
                yield tuple(slice_id), start, [
                    state and tuple(state) for state in listed
                ]

        asked, handed_on = {}, {}
        for slice_id, start, opened in reports(hot, walker.openings):
            earlier = handed_on.pop(slice_id, [])
            alive = [each for each in earlier if rule.deadline(each) >= start]
            alive = _select_candidate_states(alive, walker.max_states)
            asked[slice_id] = [None, *alive]
            handed_on[_next_slice_id(slice_id)] = alive + opened

        exits, entries, unsettled = {slice_id: {} for slice_id in asked}, {}, hot
        while asked:
            for slice_id, _, left in reports(
                unsettled, partial(walker.exits, entries=asked)
            ):
                exits[slice_id].update(zip(asked.get(slice_id, []), left, strict=True))
            entries, asked = _compose_transitions(exits)
            unsettled = hot.where(
                F.col(SLICE).isin(sorted({number for *_, number in asked}))
            )
        return entries


def _select_candidate_states(states: list[State], n: int) -> list[State]:
    """At most `n` states: the oldest, in case nothing closes, and otherwise the newest."""
    return states if len(states) <= n else states[: n // 2] + states[n // 2 - n :]


def _compose_transitions(
    exits: Mapping[SliceId, Mapping[State, State]],
) -> tuple[dict[SliceId, State], dict[SliceId, list[State]]]:
    """Each slice's entry, and the entries whose exit is not known yet. Slices come in order."""
    entries, unknown = {}, {}
    for slice_id, table in exits.items():
        entry = entries.get(slice_id)
        if entry not in table:
            unknown[slice_id] = [entry]
        entries[_next_slice_id(slice_id)] = table.get(entry, table[None])
    return entries, unknown


def _next_slice_id(slice_id: SliceId) -> SliceId:
    return (*slice_id[:-1], slice_id[-1] + 1)


@dataclass(frozen=True)
class _PartitionScanner:
    """Applies a rule's functions to one partition, which is sorted by key, slice and order."""

    step: Step
    outlasting: Callable[..., Iterator[tuple]]
    keys: tuple[str, ...]
    time: str
    inputs: Sequence[str]
    neighbours: Sequence[str]
    state_type: pa.StructType
    max_states: int

    def openings(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def advanced(states: list[State], arrays: list[np.ndarray]) -> list[State]:
            return list(islice(self.outlasting(states, *arrays), self.max_states))

        return self._reports(batches, {}, advanced)

    def exits(
        self, batches: Iterable[pa.RecordBatch], entries: Mapping[SliceId, list[State]]
    ) -> Iterator[pa.RecordBatch]:
        def advanced(states: list[State], arrays: list[np.ndarray]) -> list[State]:
            left = {state: self.step(state, *arrays)[0] for state in set(states)}
            return [left[state] for state in states]

        return self._reports(batches, entries, advanced)

    def closings(
        self, batches: Iterable[pa.RecordBatch], entries: Mapping[SliceId, State]
    ) -> Iterator[pa.RecordBatch]:
        for slice_id, stretches in self._slices(batches):
            state = entries.get(slice_id)
            for _, rows in stretches:
                state, closed = self.step(state, *self._arrays(rows))
                if closed:
                    states = pa.array(closed.values(), self.state_type)
                    yield rows.take(list(closed)).append_column("closed", states)

    def _reports(
        self,
        batches: Iterable[pa.RecordBatch],
        entries: Mapping[SliceId, list[State]],
        advanced: Callable[[list[State], list[np.ndarray]], list[State]],
    ) -> Iterator[pa.RecordBatch]:
        """A row for each slice: its identity, its start, and what became of its entries."""
        for slice_id, stretches in self._slices(batches):
            head, states = None, entries.get(slice_id, [])
            for _, rows in stretches:
                head = (
                    head
                    or rows.select([*self.keys, SLICE, self.time]).take([0]).columns
                )
                states = advanced(states, self._arrays(rows))
            *identity, start = head
            listed = pa.array([states], pa.list_(self.state_type))
            columns = [*identity, start.cast("int64"), listed]
            yield pa.record_batch(columns, [*self.keys, SLICE, "start", "states"])

    def _arrays(self, rows: pa.RecordBatch) -> list[np.ndarray]:
        inputs = [rows[name].to_numpy() for name in self.inputs]
        return [*inputs, *(_to_masked_array(rows[name]) for name in self.neighbours)]

    def _slices(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        return groupby(
            (part for rows in batches for part in self._stretches(rows)), itemgetter(0)
        )

    def _stretches(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[SliceId | None, pa.RecordBatch]]:
        """Split a batch at the edges of hot slices. Whole keys need no edges: they end closed."""
        identity = [
            batch[name].dictionary_encode("encode").indices for name in self.keys
        ]
        codes = np.column_stack([*identity, batch[SLICE]])
        hot = batch["_hot"].to_numpy(zero_copy_only=False)
        codes[~hot] = -1
        edges = np.flatnonzero(np.diff(codes, axis=0, prepend=-2).any(axis=1)).tolist()
        for start, end in pairwise([*edges, batch.num_rows]):
            slice_id = tuple(batch[name][start].as_py() for name in (*self.keys, SLICE))
            yield (slice_id if hot[start] else None), batch.slice(start, end - start)


def _to_masked_array(array: pa.Array) -> np.ma.MaskedArray:
    is_null = array.is_null().to_numpy(zero_copy_only=False)
    return np.ma.MaskedArray(array.fill_null(0).to_numpy(), is_null, shrink=False)
