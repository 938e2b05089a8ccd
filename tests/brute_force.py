"""Reference implementations of the sequential rules, processing one event or timer at a time."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence


def group_by_sensor(
    readings: Sequence[tuple],
) -> dict[str, list[tuple[int, int, float]]]:
    """Group valid readings by sensor as sorted (timestamp, seq, temperature) tuples."""
    by_sensor = defaultdict(list)
    for seq, sensor, ts_ms, value in readings:
        if None not in (sensor, ts_ms, value) and math.isfinite(value):
            by_sensor[sensor].append((ts_ms, seq, value))
    return {sensor: sorted(rows) for sensor, rows in by_sensor.items()}


def sustained_rises(readings: Sequence[tuple]) -> Iterator[tuple]:
    for sensor, rows in group_by_sensor(readings).items():
        trigger_seq = deadline_ms = prev_value = None
        for ts_ms, seq, value in [*rows, (math.inf, None, -math.inf)]:
            if deadline_ms is not None and deadline_ms < ts_ms:
                yield trigger_seq, sensor, deadline_ms, prev_value
                deadline_ms = None
            if prev_value is None or value <= prev_value:
                deadline_ms = None
            elif deadline_ms is None:
                trigger_seq, deadline_ms = seq, ts_ms + 10_000
            prev_value = value


def spike_episodes(
    readings: Sequence[tuple], to_baseline: bool = False
) -> Iterator[tuple]:
    for sensor, rows in group_by_sensor(readings).items():
        index = 1
        while index < len(rows):
            (ts_ms, seq, value), baseline = rows[index], rows[index - 1][2]
            index += 1
            if value - baseline <= 5:
                continue
            outcome = ("persistent", ts_ms + 60_000, None)
            while index < len(rows) and rows[index][0] <= ts_ms + 60_000:
                next_ts_ms, _, next_value = rows[index]
                index += 1
                if abs(next_value - (baseline if to_baseline else value)) < 2.5:
                    outcome = ("recovered", next_ts_ms, next_value)
                    break
            yield seq, sensor, ts_ms, value, baseline, *outcome


def disjoint_rising_triples(readings: Sequence[tuple]) -> Iterator[tuple]:
    for rows in group_by_sensor(readings).values():
        index = 0
        while index + 2 < len(rows):
            if 20 < rows[index][2] < rows[index + 1][2] < rows[index + 2][2]:
                yield (rows[index][1],)
                index += 3
            else:
                index += 1


def components(edges: Sequence[tuple[int, int]]) -> set[frozenset[int]]:
    groups: set[frozenset[int]] = set()
    for edge in edges:
        overlapping = {group for group in groups if group & set(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return {group for group in groups if len(group) > 1}
