"""Split text into runs of sliding windows ("stretches") so that equal windows share an anchor.

A window's anchor is its minimiser: the minimum hash of its substrings of a fixed, shorter length.
It depends only on the window's bytes and is constant over many consecutive windows. Suffixes can
therefore be partitioned by anchor, one stretch at a time, with matches always co-located.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import xxhash

from emberline.llm import arrays

WINDOWS_PER_BATCH = 1 << 16
BYTE_HASHES = arrays.hash_uint64(np.arange(256), seed=1)


def stretches(text: bytes, window: int, slack: int) -> Iterator[np.ndarray]:
    """Yield batches of (anchor, digest, start, n_windows, periodic), covering each window once.

    The hashed substrings are `slack` bytes shorter than a window, and a stretch has at most
    `slack` + 1 windows. The digest is a hash of all the stretch's bytes. A stretch can contain
    duplicate windows only if it is periodic, meaning that its anchor substring occurs twice.
    """
    for batch_start in range(0, len(text) - window + 1, WINDOWS_PER_BATCH):
        chunk = text[batch_start : batch_start + WINDOWS_PER_BATCH + window - 1]
        hashes = _reduce_sliding_windows(
            BYTE_HASHES[np.frombuffer(chunk, np.uint8)], window - slack, _extend_hash
        )
        anchors = _reduce_sliding_windows(
            hashes, slack + 1, lambda left, right, _: np.minimum(left, right)
        )
        # Windows that start with their anchor substring, where the next window also contains it.
        anchor_repeats = np.flatnonzero(hashes[: len(anchors) - 1] == anchors[1:])
        runs = arrays.find_run_offsets(anchors).tolist()
        offsets = [
            pos for a, b in zip(runs, runs[1:]) for pos in range(a, b, slack + 1)
        ] + runs[-1:]
        digests = [
            xxhash.xxh3_64_intdigest(chunk[a : b + window - 1])
            for a, b in zip(offsets, offsets[1:])
        ]
        starts = np.array(offsets[:-1])
        ends = np.array(offsets[1:])
        yield np.column_stack(
            [
                anchors[starts].view(np.int64),
                np.array(digests, np.uint64).view(np.int64),
                batch_start + starts,
                ends - starts,
                anchor_repeats.searchsorted(ends - 1)
                > anchor_repeats.searchsorted(starts),
            ]
        )


def _reduce_sliding_windows(
    values: np.ndarray,
    window: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce every `window` consecutive values, doubling the covered width at each step."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = combine(values[:-step], values[step:], step)
        width += step
    return values


def _extend_hash(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    extended = left * np.uint64(pow(arrays.GOLDEN_GAMMA, step, 2**64))
    extended += right
    return extended
