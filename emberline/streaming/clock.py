"""Event-time tracking for a stream that tolerates a single sender's faulty clock."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import DAY, MINUTE, SECOND
from emberline.streaming.progress import max_time
from emberline.streaming.shelves import bucket_by_key

# How far a sender may run ahead of wall-clock time, and how far it alone may advance event time.
MAX_SKEW_MS = MINUTE
MAX_LEAP_MS = DAY
# Senders are bucketed into this many groups to bound the rows collected per batch.
SENDER_GROUPS = 1_024


@dataclass(frozen=True)
class EventTimeClock:
    """Tracks the maximum event time observed (`front_ms`) and the maximum accepted (`now_ms`).

    Future timestamps are never accepted. A jump of more than `MAX_LEAP_MS` stays pending in
    `claimed_ms` until a second sender, or the next batch, confirms it.
    """

    front_ms: int | None = None
    now_ms: int | None = None
    claimed_ms: int | None = None

    @classmethod
    def from_record(cls, record: Mapping[str, int | None]) -> EventTimeClock:
        return cls(*(record.get(field.name) for field in fields(cls)))

    def advanced(self, latest_times: Sequence[int]) -> EventTimeClock:
        """Return the clock after a batch, given the sorted latest times from `batch_times`."""
        max_observed = max_time(self.front_ms, *latest_times)
        max_allowed = _max_allowed_event_time()
        valid_times = [latest for latest in latest_times if latest <= max_allowed]
        if not valid_times:
            return EventTimeClock(max_observed, self.now_ms, self.claimed_ms)
        *other_times, candidate = valid_times
        corroborated = (
            None if self.claimed_ms is None else min(self.claimed_ms, candidate)
        )
        confirmed = max_time(self.now_ms, corroborated, *other_times)
        is_accepted = confirmed is None or candidate <= confirmed + MAX_LEAP_MS
        return EventTimeClock(
            max_observed,
            max_time(confirmed, candidate if is_accepted else None),
            candidate,
        )


def batch_times(events: DataFrame, key: str) -> tuple[int | None, list[int]]:
    """Return the earliest event time and a sorted list of each sender group's latest time.

    Within a group, future timestamps are aggregated separately from valid ones.
    """
    groups = events.groupBy(
        bucket_by_key(key, SENDER_GROUPS), F.col("ts_ms") > _max_allowed_event_time()
    )
    ranges = groups.agg(
        F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last")
    ).collect()
    return min((row.first for row in ranges), default=None), sorted(
        row.last for row in ranges
    )


def _max_allowed_event_time() -> int:
    return int(time.time() * SECOND) + MAX_SKEW_MS
