"""Vectorised spike detection over arrays of readings, iterating per episode rather than per row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from emberline.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

FIRST_SEARCH_ROWS = 64

# (spike seq, spike timestamp, spike temperature, baseline temperature, recovery temperature)
Episode = tuple[int, int, float, float, float | None]


@dataclass(frozen=True)
class SpikeSearch:
    jump: float
    patience_ms: int
    recovers_to_baseline: bool

    def follow(
        self,
        episode: Episode | None,
        seqs: np.ndarray,
        timestamps: np.ndarray,
        temperatures: np.ndarray,
        prev_temps: np.ma.MaskedArray,
        next_timestamps: np.ma.MaskedArray,
    ) -> tuple[Episode | None, dict[int, Episode]]:
        """Return the episode left open, if any, and the closed episodes keyed by end row index."""
        spike_indices = self._jumps(temperatures, prev_temps)
        closed_episodes, start_idx, end_idx = {}, -1, -1
        while episode or (next_spike := spike_indices.searchsorted(end_idx + 1)) < len(
            spike_indices
        ):
            if not episode:
                start_idx = spike_indices[next_spike]
                episode = _open_episode(
                    start_idx, seqs, timestamps, temperatures, prev_temps.data
                )
            end_idx, recovery_temp = self._end(
                episode, start_idx, temperatures, next_timestamps
            )
            if end_idx is None:
                break
            closed_episodes[end_idx], episode = (*episode[:-1], recovery_temp), None
        return episode, closed_episodes

    def outlasting(
        self,
        episodes: Sequence[Episode],
        seqs: np.ndarray,
        timestamps: np.ndarray,
        temperatures: np.ndarray,
        prev_temps: np.ma.MaskedArray,
        next_timestamps: np.ma.MaskedArray,
    ) -> Iterator[Episode]:
        """Yield the candidate episodes that remain open after these readings.

        The candidates are `episodes` plus one new episode for each spike in the readings.
        """
        spike_indices = self._jumps(temperatures, prev_temps)
        recent_indices = spike_indices[
            timestamps[spike_indices]
            >= int(next_timestamps.data[-1]) - self.patience_ms
        ]
        for episode in episodes:
            if self._end(episode, -1, temperatures, next_timestamps)[0] is None:
                yield episode
        for start_idx in recent_indices:
            episode = _open_episode(
                start_idx, seqs, timestamps, temperatures, prev_temps.data
            )
            if self._end(episode, start_idx, temperatures, next_timestamps)[0] is None:
                yield episode

    def deadline(self, episode: Episode) -> int:
        return episode[1] + self.patience_ms

    def _jumps(
        self, temperatures: np.ndarray, prev_temps: np.ma.MaskedArray
    ) -> np.ndarray:
        return np.flatnonzero(
            ~prev_temps.mask & (temperatures - prev_temps.data > self.jump)
        )

    def _end(
        self,
        episode: Episode,
        start_idx: int,
        temperatures: np.ndarray,
        next_timestamps: np.ma.MaskedArray,
    ) -> tuple[int | None, float | None]:
        """Return the index of the row that closes the episode, and the recovery temperature.

        The temperature is None if the episode expires. Both are None if it remains open.
        """
        _, _, spike_temp, baseline_temp, _ = episode
        target_temp = baseline_temp if self.recovers_to_baseline else spike_temp
        chunk = slice(max(start_idx, 0), start_idx + FIRST_SEARCH_ROWS)
        while chunk.start < len(temperatures):
            is_recovered = np.abs(temperatures[chunk] - target_temp) < self.jump / 2
            is_recovered[0] &= chunk.start != start_idx
            is_expired = next_timestamps.mask[chunk] | (
                next_timestamps.data[chunk] > self.deadline(episode)
            )
            offset = int((is_recovered | is_expired).argmax())
            if is_recovered[offset] or is_expired[offset]:
                return chunk.start + offset, (
                    temperatures[chunk][offset].item() if is_recovered[offset] else None
                )
            chunk = slice(chunk.stop, chunk.stop + 2 * (chunk.stop - chunk.start))
        return None, None


def _open_episode(row_idx: int, *columns: np.ndarray) -> Episode:
    return (*(column[row_idx].item() for column in columns), None)
