"""Task-local embedding operations: cosine similarity, random projections and local joins."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from emberline.llm import arrays
from emberline.llm.graphs import find_component_roots

VECTORS_PER_MATMUL = 1_024


def to_unit_vectors(embeddings: pa.ListArray, width: int = 0) -> np.ndarray:
    """L2-normalise finite, non-zero vectors into the rows of a zero-padded float64 matrix."""
    values, offsets = arrays.from_lists(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=1))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_hyperplanes(
    centroid: np.ndarray, n_tables: int, n_bits: int, seed: int
) -> np.ndarray:
    """Return the normals of random hyperplanes through the origin and `centroid`.

    The result is indexed by dimension, table and bit. Embeddings often lie in a narrow cone,
    which unconstrained hyperplanes would rarely split.
    """
    normals = np.random.default_rng(seed).normal(
        size=(len(centroid), n_tables * n_bits)
    )
    if squared_norm := centroid @ centroid:
        normals -= np.outer(centroid, centroid @ normals) / squared_norm
    return normals.reshape(len(centroid), n_tables, n_bits)


def compute_lsh_buckets(embeddings: pa.ListArray, planes: np.ndarray) -> np.ndarray:
    """Return the LSH bucket per vector and table: its hyperplane sign bits, packed into an int."""
    sign_bits = (
        np.tensordot(to_unit_vectors(embeddings, len(planes)), planes, axes=1) > 0
    )
    return sign_bits @ (1 << np.arange(planes.shape[2]))


def local_joins(
    members: pa.RecordBatch,
    groups: np.ndarray,
    threshold: float,
    n_best: int,
    n_linked: int,
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each group and yield candidates (`node`, `neighbour`, `cosine`).

    A member's candidates are its `n_best` nearest neighbours, or up to `n_linked` if they meet
    the threshold. A pair must also meet the member's `floor` and include a `fresh` node. Rows
    with a null cosine record connected components, which truncated neighbour lists could lose.
    """
    unit_vectors = to_unit_vectors(members["embedding"])
    nodes = members["node"].to_numpy()
    min_cosines = members["floor"].to_numpy()
    is_new = members["fresh"].to_numpy(zero_copy_only=False)
    candidates, roots = [], np.arange(len(nodes))
    for start, end in pairwise(groups.tolist()):
        cosines = unit_vectors[start:end] @ unit_vectors[start:end].T
        np.fill_diagonal(cosines, -np.inf)
        is_edge = cosines >= threshold
        if is_edge.any():
            roots[start:end] = start + find_component_roots(
                end - start, *is_edge.nonzero()
            )
            is_edge &= _top_n_mask(cosines, n_linked)
        mask = (is_edge | _top_n_mask(cosines, n_best)) & (
            cosines >= min_cosines[start:end, None]
        )
        src, dst = (mask & (is_new[start:end] | is_new[start:end, None])).nonzero()
        candidates.append((start + src, start + dst, cosines[src, dst]))
    src, dst, cosines = map(np.concatenate, zip(*candidates, strict=True))
    yield pa.record_batch(
        {"node": nodes[src], "neighbour": nodes[dst], "cosine": cosines}
    )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    null_cosines = pa.nulls(len(non_roots), pa.float64())
    root_edges = {"node": nodes[non_roots], "neighbour": nodes[roots[non_roots]]}
    yield pa.record_batch({**root_edges, "cosine": null_cosines})


def count_in_tiles(
    members: pa.RecordBatch, tiles: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield `n_links` per tile member: total `copies` of its neighbours in its `partner` block."""
    unit_vectors = to_unit_vectors(members["embedding"])
    copies = members["copies"].to_numpy()
    blocks = members["block"].to_numpy()
    partners = members["partner"].to_numpy()
    counts = []
    for start, end in pairwise(tiles.tolist()):
        rows = slice(start, end)
        is_edge = unit_vectors[rows] @ unit_vectors[rows].T >= threshold
        is_edge &= partners[rows, None] == blocks[rows]
        np.fill_diagonal(is_edge, False)
        counts.append(is_edge @ copies[rows])
    yield pa.record_batch({"node": members["node"], "n_links": np.concatenate(counts)})


def count_links_of_probes(
    probes: pa.Table, width: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each probe's `degree` among a task's other nodes by brute force, omitting zeros."""
    embeddings = probes["embedding"].combine_chunks()
    nodes = probes["node"].to_numpy()
    unit_vectors = to_unit_vectors(embeddings, width)
    dims = embeddings.value_lengths().to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    for batch in batches:
        for start in range(0, len(batch), VECTORS_PER_MATMUL):
            chunk = batch[start : start + VECTORS_PER_MATMUL]
            is_edge = (
                to_unit_vectors(chunk["embedding"], width) @ unit_vectors.T >= threshold
            )
            is_edge &= chunk["embedding"].value_lengths().to_numpy()[:, None] == dims
            is_edge &= chunk["node"].to_numpy()[:, None] != nodes
            degrees += is_edge.sum(axis=0)
    yield pa.record_batch({"node": nodes[degrees > 0], "degree": degrees[degrees > 0]})


def _top_n_mask(cosines: np.ndarray, n: int) -> np.ndarray:
    if len(cosines) <= n:
        return np.ones(cosines.shape, bool)
    mask = np.zeros(cosines.shape, bool)
    mask[np.arange(len(cosines))[:, None], cosines.argpartition(-n, axis=1)[:, -n:]] = (
        True
    )
    return mask
