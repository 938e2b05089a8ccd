"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", AAAI 2002).

The search fills one bin at a time, starting with the largest remaining item. It branches only on
undominated completions, and prunes a branch once its wasted space rules out beating the incumbent.
The initial incumbent comes from best-fit decreasing. If the search exhausts its step budget,
best fit completes the deepest branch, which becomes the incumbent if it is better.

Items are identified only by size, so equal items never create duplicate branches.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

Bin = tuple[int, ...]

STEPS_PER_ITEM = 30
MIN_STEPS = 50_000


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the bin where it leaves the least free space."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_spaces: list[int] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            free_space = capacity
            bins.append(target_bin := [])
        else:
            free_space = free_spaces[index]
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        target_bin.append(size)
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(target_bin)
    return list(map(tuple, bins))


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on bins, from total size plus unavoidable waste next to large items."""
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    small_sizes = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
    )
    return -(-(sum(sizes) + int(waste.max(initial=0))) // capacity)


def complete_bins(
    sizes: Sequence[int], capacity: int, max_steps: int | None = None
) -> list[Bin]:
    """Pack sizes from 1 to `capacity`. Optimal given enough steps; never worse than best fit."""
    best = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    if len(best) <= lower_bound:
        return best
    unpacked = _UnpackedItems(
        sizes, max_steps or max(MIN_STEPS, STEPS_PER_ITEM * len(sizes))
    )
    # How much more space a packing can waste and still use one bin fewer than the incumbent.
    waste_budget = (len(best) - 1) * capacity - sum(sizes)
    branches = [unpacked.bins(capacity, waste_budget)]
    path = []
    deepest = []
    while branches and unpacked.steps_left > 0 and len(best) > lower_bound:
        if len(path) == len(branches):
            waste_budget += capacity - sum(path.pop())
        candidate_bin = next(branches[-1], None)
        if candidate_bin is None or capacity - sum(candidate_bin) > waste_budget:
            branches.pop().close()
            deepest = path.copy() if len(path) > len(deepest) else deepest
            continue
        path.append(candidate_bin)
        waste_budget -= capacity - sum(candidate_bin)
        if unpacked.sizes:
            branches.append(unpacked.bins(capacity, waste_budget))
        else:
            waste_budget -= (len(best) - len(path)) * capacity
            best = path.copy()
    return min(
        best,
        _pack_remaining_items(max(deepest, path, key=len), sizes, capacity),
        key=len,
    )


def _pack_remaining_items(
    bins: list[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    remaining = Counter(sizes) - Counter(chain.from_iterable(bins))
    return bins + best_fit_decreasing(remaining.elements(), capacity)


class _UnpackedItems:
    """Multiset of unpacked items. Its generators temporarily remove the items they yield."""

    def __init__(self, sizes: Sequence[int], max_steps: int) -> None:
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)
        self.steps_left = max_steps

    def bins(self, capacity: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item: fullest first, then fewest items."""
        largest = self.sizes[-1]
        free_space = capacity - largest
        self._take(largest)
        try:
            for total in self._totals(free_space, max_waste):
                for n_items in self._item_counts(total):
                    for completion in self._fillings(total, n_items):
                        if not self._is_dominated(completion, free_space - total):
                            yield largest, *completion
                        if completion == (free_space,):
                            # A single item that fits exactly dominates every other completion.
                            return
        finally:
            self._put_back(largest)

    def _totals(self, free_space: int, max_waste: int) -> Iterator[int]:
        """Yield subset sums that fill `free_space` to within `max_waste`, in descending order."""
        # Bit `s` is set once some subset sums to `s`. An exact fit is usually found early.
        sums, candidates = 1, range(free_space, max(free_space - max_waste, 0) - 1, -1)
        for size in self.sizes[: bisect_right(self.sizes, free_space)][::-1]:
            for _ in range(min(self.counts[size], free_space // size)):
                sums |= (sums << size) & ((2 << free_space) - 1)
            if sums >> free_space and free_space in candidates:
                candidates = candidates[1:]
                yield free_space
        yield from (total for total in candidates if sums >> total & 1)

    def _item_counts(self, total: int) -> range:
        """Return the range of item counts for which the sizes could sum to `total`."""
        if not total or self.steps_left <= 0:
            return range(1)
        return range(-(-total // self.sizes[-1]), total // self.sizes[0] + 1)

    def _fillings(self, total: int, n_items: int) -> Iterator[Bin]:
        """Yield every combination of `n_items` items that sums to `total`, each sorted ascending.

        Balanced combinations come first, saving the small items that later bins need for exact fits.
        """
        chosen: list[int] = []
        max_size = total
        largest = self.sizes[-1] if n_items else 0
        try:
            while self.steps_left > 0:
                self.steps_left -= 1
                if not (n_needed := n_items - len(chosen)):
                    yield tuple(chosen)
                index = n_needed and bisect_right(
                    self.sizes, min(max_size, total // n_needed)
                )
                min_size = max([*chosen[-1:], total - (n_needed - 1) * largest])
                if index and self.sizes[index - 1] >= min_size:
                    chosen.append(self.sizes[index - 1])
                    self._take(chosen[-1])
                    total = max_size = total - chosen[-1]
                elif chosen:
                    self._put_back(last := chosen.pop())
                    total, max_size = total + last, last - 1
                else:
                    return
        finally:
            for size in chosen:
                self._put_back(size)

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check if an unpacked item can be added, or replace one or more without adding waste."""
        # Bit `s` is set if a single item, or multiple items, of the completion sum to `s`.
        single_item_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        if any(self._has_between(size + 1, size + waste) for size in {0, *completion}):
            return True
        while multi_item_sums:
            total = multi_item_sums.bit_length() - 1
            if self._has_between(total, total + waste):
                return True
            multi_item_sums ^= 1 << total
        return False

    def _has_between(self, low: int, high: int) -> bool:
        return bisect_left(self.sizes, low) < bisect_right(self.sizes, high)

    def _take(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            del self.sizes[bisect_left(self.sizes, size)]

    def _put_back(self, size: int) -> None:
        if not self.counts[size]:
            insort(self.sizes, size)
        self.counts[size] += 1
