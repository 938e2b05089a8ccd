"""Brute-force, single-machine reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

ASCII_LOWERCASE_MAP = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(ASCII_LOWERCASE_MAP))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def base_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    covered = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def jaccard_groups(
    texts: dict[int, str | None], width: int, threshold: str
) -> dict[int, int]:
    hashes = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in texts.items()
    }
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    ids_by_size = sorted(
        filter(hashes.get, hashes), key=lambda doc_id: len(hashes[doc_id])
    )
    edges = [
        (a, b)
        for a, b in combinations(ids_by_size, 2)
        if denominator * len(hashes[a]) >= numerator * len(hashes[b])
        and denominator * len(hashes[a] & hashes[b])
        >= numerator * len(hashes[a] | hashes[b])
    ]
    return connected_components(hashes, edges)


def repeated_byte_masks(
    texts: list[str | None], window: int, keep_first: bool
) -> list[np.ndarray]:
    """Return a mask per text of the bytes in repeated windows. `texts` must be in corpus order."""
    encoded_texts = [(text or "").encode() for text in texts]
    occurrences = defaultdict(list)
    for doc_index, content in enumerate(encoded_texts):
        for start in range(len(content) - window + 1):
            occurrences[hash(content[start : start + window])].append(
                (doc_index, start)
            )
    masks = [np.zeros(len(content), bool) for content in encoded_texts]
    for positions in occurrences.values():
        for doc_index, start in positions[keep_first:] if len(positions) > 1 else []:
            masks[doc_index][start : start + window] = True
    return masks


def kept_bytes(text: str | None, removal_mask: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), np.uint8)[~removal_mask].tobytes()


def spans(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))


def unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, in-vocabulary token count and smoothed log10 probability."""
    counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), ""]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    scores = []
    for text in texts:
        frequencies = [counts[token] for token in [*split_lowercase_words(text), ""]]
        log_probability = sum(
            math.log10((count + 0.1) / total) for count in frequencies
        )
        scores.append((len(frequencies), sum(map(bool, frequencies)), log_probability))
    return scores


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Compute each source's target size using weights that cycle through 1, 2 and 3.

    Targets are capped at three times the source's size, and any excess is redistributed.
    """
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    capped: dict[str | None, float] = {}
    while True:
        uncapped = [name for name in names if name not in capped]
        budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def cosine_links(
    vectors: dict[int, list | None], threshold: float
) -> list[tuple[int, int]]:
    by_dimension = defaultdict(dict)
    for vec_id, vector in vectors.items():
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            by_dimension[len(vector)][vec_id] = np.array(vector) / np.linalg.norm(
                vector
            )
    edges = []
    for unit_vectors in by_dimension.values():
        ids, rows = list(unit_vectors), np.array(list(unit_vectors.values()))
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(np.triu(rows @ rows.T >= threshold, 1))
        ]
    return edges


def min_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum number of bins needed, using dynamic programming over all subsets."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        states = [
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        candidates = [
            (n, load + size) for n, load, size in states if load + size <= capacity
        ]
        best.append(min(candidates + [(n + 1, size) for n, _, size in states]))
    return best[-1][0] if sizes else 0
