"""Sparse suffix arrays over a byte buffer, and their longest previous factor (LPF) arrays.

Suffixes are only compared up to the minimum repeat length, since a longer repeat is the union of
its windows of that length. Match lengths are therefore capped at `depth`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

COMPARISONS_PER_BATCH = 1_024


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffix indices (`order`) and their longest common prefix (LCP) array (`common`)."""

    order: np.ndarray
    common: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, starts: np.ndarray, depth: int) -> SuffixArray:
        """Sort the suffixes at `starts`, each of which must have at least `depth` bytes."""
        prefixes = sliding_window_view(data, depth)[starts]
        order = prefixes.view(f"V{depth}").ravel().argsort(kind="stable")
        lcp = np.zeros(len(order), np.int64)
        for batch_start in range(1, len(order), COMPARISONS_PER_BATCH):
            rows = prefixes[
                order[batch_start - 1 : batch_start + COMPARISONS_PER_BATCH]
            ]
            mismatches = np.ones((len(rows) - 1, depth + 1), bool)
            np.not_equal(rows[1:], rows[:-1], out=mismatches[:, :depth])
            lcp[batch_start : batch_start + COMPARISONS_PER_BATCH] = mismatches.argmax(
                axis=1
            )
        return cls(order, lcp)

    def longest_previous_factors(
        self, positions: np.ndarray, at_least: int = 1
    ) -> np.ndarray:
        """Return each suffix's longest match length at an earlier position; 0 if below `at_least`.

        The best match is the nearest suffix with a smaller position on either side in suffix order
        (Crochemore and Ilie, "Computing longest previous factor in linear time", 2008).
        """
        positions_by_rank = positions[self.order]
        next_lcp = np.append(self.common[1:], 0)[: len(positions_by_rank)]
        left_lcp = _match_previous_smaller(positions_by_rank, self.common, at_least)
        right_lcp = _match_previous_smaller(
            positions_by_rank[::-1], next_lcp[::-1], at_least
        )[::-1]
        factors = np.empty(len(positions_by_rank), np.int64)
        factors[self.order] = np.maximum(left_lcp, right_lcp)
        return np.where(factors >= at_least, factors, 0)


def _match_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, at_least: int
) -> np.ndarray:
    """Compute the LCP with the nearest preceding entry of smaller position, by pointer jumping.

    Each search stops early once its match is shorter than `at_least`, which must be positive.
    """
    nearest = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= at_least)
    while len(active := active[positions[nearest[active]] >= positions[active]]):
        skipped = nearest[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        nearest[active] = nearest[skipped]
        active = active[match_lengths[active] >= at_least]
    return match_lengths
