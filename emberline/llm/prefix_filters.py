"""Similarity join within a tile of shingle sets: multiple prefix filters, then verification.

Under any global ordering of shingles, two sets with a Jaccard similarity of at least `t` must share
a shingle in their prefixes, which are the first `n - ceil(t * n) + 1` shingles of a set of size
`n`. This holds for every ordering, so a pair is verified only if its prefixes overlap under all of
them (Rong et al., "Efficient and scalable processing of string similarity join", TKDE 2013).

Sets of documents and of shingles are bitmaps, stored as Python integers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from emberline.llm import arrays

EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})


def join_tiles(
    threshold: Fraction,
    n_orders: int,
    every_pair: bool,
    sets: pa.RecordBatch,
    tiles: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's edges: within one block if `low` equals `high`, else between the two."""
    doc_ids, edges = sets["doc_id"].to_numpy(), []
    for row_slice, _, tile in _iter_tiles(sets, tiles):
        for x, y, similarity in tile.links(threshold, n_orders, every_pair):
            a, b = sorted((doc_ids[row_slice.start + x], doc_ids[row_slice.start + y]))
            edges.append({"a": a, "b": b, "similarity": similarity})
    yield pa.RecordBatch.from_pylist(edges, EDGE_SCHEMA)


def count_in_tiles(
    threshold: Fraction, n_orders: int, sets: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Like `join_tiles`, but yield `doc_id`, `set_key` and nonzero `Tile.degrees` as `n`."""
    copies = sets["copies"].to_numpy()
    is_own = arrays.from_lists(sets["is_own"])[0]
    degrees = np.zeros(len(sets), np.int64)
    for row_slice, shingle_slice, tile in _iter_tiles(sets, tiles):
        degrees[row_slice] = tile.degrees(
            threshold, n_orders, copies[row_slice].tolist(), is_own[shingle_slice]
        )
    set_degrees = sets.select(["doc_id", "set_key"]).append_column(
        "n", pa.array(degrees)
    )
    yield set_degrees.filter(degrees > 0)


def _iter_tiles(
    sets: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[tuple[slice, slice, Tile]]:
    """Yield (row slice, shingle slice, tile) for each tile with more than one set."""
    sizes, groups, blocks = (
        sets[name].to_numpy() for name in ("n_shingles", "group", "block")
    )
    is_diagonal = sets["low"].to_numpy() == sets["high"].to_numpy()
    shingles, offsets = arrays.from_lists(sets["shingles"])
    frequencies, _ = arrays.from_lists(sets["frequencies"])
    for start, end in pairwise(tiles.tolist()):
        if end - start == 1:
            continue
        row_slice = slice(start, end)
        shingle_slice = slice(offsets[start], offsets[end])
        tile = Tile(
            sizes[row_slice],
            groups[row_slice],
            np.arange(end - start) if is_diagonal[start] else blocks[row_slice],
            shingles[shingle_slice],
            frequencies[shingle_slice],
            offsets[start : end + 1] - offsets[start],
        )
        yield row_slice, shingle_slice, tile


def shared_prefix_length(size, n_shared, threshold: Fraction):
    """Return the shared prefix length as a numerator to floor-divide by `threshold.denominator`.

    Shingles unique to one set sort first in every ordering, so they take up part of the prefix.
    `size` and `n_shared` may be scalars, arrays or columns.
    """
    return (n_shared + 1) * threshold.denominator - size * threshold.numerator


@dataclass(frozen=True)
class Tile:
    """A batch of sets, each with its full size and only the shingles it shares with another set.

    `groups` labels the connected components found so far. Sets with equal `sides` are not compared.
    """

    sizes: np.ndarray
    groups: np.ndarray
    sides: np.ndarray
    shingles: np.ndarray
    frequencies: np.ndarray
    offsets: np.ndarray

    def links(
        self, threshold: Fraction, n_orders: int, every_pair: bool = False
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the positions and Jaccard similarity of each similar pair.

        Unless `every_pair` is set, yield only pairs that merge two components.
        """
        sizes = self.sizes.tolist()
        bitmaps = _to_bitmaps(self.shingles, self.offsets)
        filters = [
            _iter_prefix_candidates(self._prefixes(seed, threshold))
            for seed in range(n_orders)
        ]
        same_side = _members(self.sides)
        components = _UnionFind(self.groups)
        for x, (side, *matches_by_order) in enumerate(
            zip(self.sides.tolist(), *filters)
        ):
            candidates = ~same_side[side] & ~components.members(x)
            for prefix_matches in matches_by_order:
                candidates &= prefix_matches
            while candidates:
                y = candidates.bit_length() - 1
                candidates ^= 1 << y
                overlap = (bitmaps[x] & bitmaps[y]).bit_count()
                union = sizes[x] + sizes[y] - overlap
                if overlap * threshold.denominator >= union * threshold.numerator:
                    yield x, y, overlap / union
                    if not every_pair:
                        components.merge(x, y)
                        candidates &= ~components.members(x)

    def degrees(
        self, threshold: Fraction, n_orders: int, copies: list[int], is_own: np.ndarray
    ) -> list[int]:
        """For each set, sum the `copies` of similar sets whose rarest common shingle `is_own`.

        That shingle is in both prefixes, so exactly one of the cells containing a pair counts it.
        """
        rarest_first = np.lexsort((self.shingles, self.frequencies))
        ranks = np.empty_like(rarest_first)
        ranks[rarest_first] = arrays.offsets_to_segment_ids(
            arrays.find_run_offsets(self.shingles[rarest_first])
        )
        ranks = np.append(ranks, ranks[is_own])
        *bitmaps, owned_mask = _to_bitmaps(ranks, np.append(self.offsets, len(ranks)))

        degrees = [0] * len(copies)
        ungrouped_tile = replace(self, groups=np.arange(len(copies)))
        for x, y, _ in ungrouped_tile.links(threshold, n_orders, every_pair=True):
            intersection = bitmaps[x] & bitmaps[y]
            if (intersection & owned_mask).bit_length() == intersection.bit_length():
                degrees[x] += copies[y]
                degrees[y] += copies[x]
        return degrees

    def _prefixes(self, seed: int, threshold: Fraction) -> list[list[int]]:
        """Return each set's prefix, ordered by log2 frequency bucket and then by a seeded hash."""
        frequency_buckets = np.frexp(self.frequencies)[1].astype(np.uint64)
        ranks = frequency_buckets << 58 | arrays.hash_uint64(self.shingles, seed) >> 6
        numerators = shared_prefix_length(self.sizes, np.diff(self.offsets), threshold)
        lengths = np.maximum(numerators // threshold.denominator, 0).tolist()
        return [
            np.sort(ranks[start:end])[:length].tolist()
            for (start, end), length in zip(pairwise(self.offsets.tolist()), lengths)
        ]


def _to_bitmaps(values: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Encode each segment as a bitmap, mapping smaller values to higher bits."""
    distinct, bits = np.unique(values, return_inverse=True)
    bitmaps = []
    for start, end in pairwise(offsets.tolist()):
        present = np.zeros(len(distinct), bool)
        present[bits[start:end]] = True
        bitmaps.append(int.from_bytes(np.packbits(present)))
    return bitmaps


class _UnionFind:
    """Union-find over positions that also tracks each component's members as a bitmap."""

    def __init__(self, labels: np.ndarray) -> None:
        self._labels = labels.tolist()
        self._parents = {label: label for label in self._labels}
        self._members = _members(labels)

    def members(self, position: int) -> int:
        return self._members[self._root(position)]

    def merge(self, left: int, right: int) -> None:
        child, root = self._root(left), self._root(right)
        self._parents[child] = root
        self._members[root] |= self._members.pop(child)

    def _root(self, position: int) -> int:
        label = self._labels[position]
        while self._parents[label] != label:
            self._parents[label] = self._parents[self._parents[label]]
            label = self._parents[label]
        return label


def _members(labels: np.ndarray) -> dict[int, int]:
    members: dict[int, int] = defaultdict(int)
    for position, label in enumerate(labels.tolist()):
        members[label] |= 1 << position
    return members


def _iter_prefix_candidates(prefixes: list[list[int]]) -> Iterator[int]:
    """For each set, yield a bitmap of the earlier sets whose prefixes overlap its own."""
    inverted_index: dict[int, int] = defaultdict(int)
    for position, prefix in enumerate(prefixes):
        candidates = 0
        for shingle in prefix:
            candidates |= inverted_index[shingle]
            inverted_index[shingle] |= 1 << position
        yield candidates
