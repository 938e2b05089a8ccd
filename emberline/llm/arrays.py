"""Helpers for ragged NumPy arrays, stored as flat values and offsets, and Arrow conversions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def hash_uint64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers. Each seed gives a different pseudo-random permutation."""
    mixed = values.view(np.uint64) + np.uint64(seed * GOLDEN_GAMMA % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(MIX_MULTIPLIER_1)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(MIX_MULTIPLIER_2)
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all `keys` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment with `ufunc` (sum by default) in 64 bits. Empty segments return 0."""
    non_empty = offsets[1:] > offsets[:-1]
    result = np.zeros(len(non_empty), np.result_type(values, np.int64))
    result[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=result.dtype
    )
    return result


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of all values that occur more than once."""
    order = values.argsort()
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


def iter_bounded_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of segments totalling at most `max_elements`, or a single oversized segment."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = (
            np.searchsorted(offsets, int(offsets[start]) + max_elements, side="right")
            - 1
        )
        stop = max(start + 1, int(max_stop))
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert each segment to one Arrow binary value without copying its bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a binary array that has no nulls."""
    _, offset_buffer, data_buffer = strings.cast(pa.binary()).buffers()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def to_struct(columns: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
