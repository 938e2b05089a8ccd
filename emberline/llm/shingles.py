"""Build word shingle sets for documents and count the shingles unique to each set.

Shingles are identified by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from emberline.llm import arrays, texts

SHINGLES_PER_SHARD = 1_000_000
# Sentinel owner index for a shingle shared by multiple texts in a block.
NO_OWNER = 2**16 - 1


def compute_shingle_sets(
    block: pa.BinaryArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles, and the per-text offsets.

    Only ASCII is lowercased. A text under `width` words has one shingle, or none if it has no words.
    """
    shingle_sets = []
    for sub_block in texts.iter_blocks(block):
        words = texts.WordBlock.of(sub_block, fold_case=True)
        n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = words.window_hashes(width, n_windows).view(np.int64)
        for start, end in pairwise(arrays.lengths_to_offsets(n_windows).tolist()):
            sorted_hashes = np.sort(hashes[start:end])
            shingle_sets.append(
                sorted_hashes[arrays.find_run_offsets(sorted_hashes)[:-1]]
            )
    return np.concatenate(shingle_sets), arrays.lengths_to_offsets(
        list(map(len, shingle_sets))
    )


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Add each text's `shingles` set and the same `set_key` as `with_set_digests`."""

    def compute_shingle_columns(block: pa.BinaryArray) -> dict[str, pa.Array]:
        sets = arrays.to_lists(*compute_shingle_sets(block, width))
        return {
            "set_key": _compute_digests(*arrays.from_lists(sets))[:, 0],
            "shingles": sets,
        }

    return texts.with_block_analysis(
        docs, lambda: compute_shingle_columns, "set_key long, shingles array<long>"
    )


def with_set_digests(docs: DataFrame, width: int) -> DataFrame:
    """Add `n_shingles` and the two halves of the shingle set's hash, `set_key` and `set_check`."""

    def compute_digest_columns(block: pa.BinaryArray) -> dict[str, np.ndarray]:
        hashes, offsets = compute_shingle_sets(block, width)
        keys, checksums = _compute_digests(hashes, offsets).T
        return {"n_shingles": np.diff(offsets), "set_key": keys, "set_check": checksums}

    schema = "n_shingles long, set_key long, set_check long"
    return texts.with_block_analysis(docs, lambda: compute_digest_columns, schema)


def count_unshared_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return `n_private` per `set_key`, a lower bound on the number of shingles unique to that row.

    This is the only step that shuffles every shingle in the corpus, so each block of texts emits one
    payload per shard, using six bytes per shingle: a 32-bit fingerprint and the owning text's index
    in the block. Fingerprint collisions can only lower a count. Shingles are deduplicated within
    each block, so frequent shingles do not skew their shard. Each shard returns the owners of its
    unshared shingles, which are then counted by block.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_partitions, math.ceil(total_shingles / SHINGLES_PER_SHARD))

    def iter_payloads(blocks: Iterable[pa.BinaryArray]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            for start in range(0, len(block), NO_OWNER):
                yield _build_shard_payloads(
                    block[start : start + NO_OWNER], width, n_shards
                )

    owner_schema = "block long, set_keys binary, owners binary"
    payload_schema = f"{owner_schema}, fingerprints binary, shard int"
    return (
        texts.summarise_blocks(
            docs, iter_payloads, payload_schema, texts.LARGE_BLOCK_BYTES
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(_filter_unshared_shingles, owner_schema)
        .groupBy("block")
        .applyInArrow(_count_by_owner, "set_key long, n_private long")
    )


def _compute_digests(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    digests = [
        xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets.tolist())
    ]
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def _build_shard_payloads(
    block: pa.BinaryArray, width: int, n_shards: int
) -> pa.RecordBatch:
    """Build one row per non-empty shard. Only the first row includes the owners' `set_keys`."""
    hashes, offsets = compute_shingle_sets(block, width)
    set_keys = _compute_digests(hashes, offsets)[:, 0].tobytes()
    owners = np.arange(len(block), dtype=np.uint16).repeat(np.diff(offsets))
    is_shared = arrays.is_duplicated(hashes)
    shared_hashes = np.sort(hashes[is_shared])
    shared_hashes = shared_hashes[arrays.find_run_offsets(shared_hashes)[:-1]]
    owners = np.concatenate(
        [owners[~is_shared], np.full(len(shared_hashes), NO_OWNER, np.uint16)]
    )
    hash_halves = np.concatenate([hashes[~is_shared], shared_hashes]).view(np.uint32)

    shards = (hash_halves[::2] % n_shards).astype(np.min_scalar_type(n_shards))
    order = shards.argsort(kind="stable")
    payload_offsets = arrays.find_run_offsets(shards[order])
    n_payloads = len(payload_offsets) - 1
    return pa.record_batch(
        {
            "block": np.frombuffer(xxhash.xxh3_64_digest(set_keys), np.int64).repeat(
                n_payloads
            ),
            "set_keys": pa.array(
                [set_keys, *[b""] * n_payloads][:n_payloads], pa.binary()
            ),
            "owners": arrays.to_binary(owners[order], payload_offsets),
            "fingerprints": arrays.to_binary(hash_halves[1::2][order], payload_offsets),
            "shard": shards[order[payload_offsets[:-1]]].astype(np.int32),
        }
    )


def _filter_unshared_shingles(parcels: pa.Table) -> pa.Table:
    is_unshared = ~arrays.is_duplicated(
        _unpack_payloads(parcels["fingerprints"], np.uint32)[0]
    )
    owners, offsets = _unpack_payloads(parcels["owners"], np.uint16)
    unshared_indices = np.flatnonzero(is_unshared & (owners != NO_OWNER))
    owners = arrays.to_binary(
        owners[unshared_indices], unshared_indices.searchsorted(offsets)
    )
    return parcels.select(["block", "set_keys"]).append_column("owners", owners)


def _count_by_owner(parcels: pa.Table) -> pa.Table:
    set_keys = _unpack_payloads(parcels["set_keys"], np.int64)[0]
    counts = np.bincount(_unpack_payloads(parcels["owners"], np.uint16)[0])[
        : len(set_keys)
    ]
    return pa.table(
        {"set_key": set_keys[counts.nonzero()], "n_private": counts[counts > 0]}
    )


def _unpack_payloads(
    parcels: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.from_binary(parcels.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
