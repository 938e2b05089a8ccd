"""Exact corpus token counts, and the bounded vocabulary that each task keeps in memory.

A text's tokens are its words, with ASCII letters lowercased, plus one end token. Tokens are keyed
by 64-bit hashes. Embeddings are only practical for the most frequent tokens, so every other token
maps to a spelling class (a hash bucket of its leading bytes) and gets a share of that class's
probability based on its count. Classes use the ids below `N_CLASSES`; frequent tokens follow.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays, texts
from emberline.llm.log_bilinear import Shape

N_CLASSES = 512
CLASS_BYTES = 3
# Additive smoothing: a pseudocount added to every token count and assigned to one unseen token.
SMOOTHING = 0.1
COUNTING_BLOCK_BYTES = 1 << 23


@dataclass(frozen=True)
class TokenBlock:
    """Dictionary-encoded tokens: `ids` index the distinct tokens' `keys` and spelling `classes`."""

    keys: np.ndarray
    classes: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.BinaryArray) -> TokenBlock:
        words = texts.WordBlock.of(block, fold_case=True)
        # Append the end token as the empty string, which cannot collide with a word.
        vocabulary = pa.concat_arrays([words.vocabulary, pa.array([b""])])
        return cls(
            texts.hash_strings(vocabulary).view(np.int64),
            _hash_spelling_classes(vocabulary),
            np.insert(words.ids, words.offsets[1:], len(words.vocabulary)),
            words.offsets + np.arange(len(words.offsets)),
        )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct token's `key`, spelling `class` and count `n` over the full corpus."""

    def count_in_blocks(blocks: Iterable[pa.BinaryArray]) -> Iterator[pa.RecordBatch]:
        for tokens in map(TokenBlock.of, blocks):
            counts = np.bincount(tokens.ids)
            yield pa.record_batch(
                {"key": tokens.keys, "class": tokens.classes, "n": counts}
            )

    schema = "key long, class int, n long"
    partial_counts = texts.summarise_blocks(
        docs, count_in_blocks, schema, COUNTING_BLOCK_BYTES
    )
    return partial_counts.groupBy("key", "class").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Lexicon:
    """The `keys` (sorted), `counts` and `ranks` of the most frequent tokens, plus corpus totals.

    `masses` holds the total smoothed count of the tokens mapped to each model id.
    """

    keys: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    masses: np.ndarray
    n_tokens: int
    n_distinct: int

    @classmethod
    def gather(cls, counts: DataFrame, n_cached: int, n_modelled: int) -> Lexicon:
        """Collect `n_cached` tokens from materialized `count_tokens`; `n_modelled` get their own ids."""
        log2_bucket = F.floor(F.log2(F.col("n") + 0.5))
        totals = (
            counts.groupBy("class", log2_bucket).agg(F.sum("n"), F.count("*")).toArrow()
        )
        class_ids, buckets, occurrences, distinct_counts = (
            column.to_numpy() for column in totals.columns
        )

        # Rank only the log2 count buckets that contain the top tokens.
        top_k = max(n_cached, n_modelled)
        cumulative_counts = np.bincount(buckets, distinct_counts)[::-1].cumsum()[::-1]
        candidates = counts.filter(
            F.col("n") >= 2 ** int((cumulative_counts[1:] >= top_k).sum())
        )
        top_tokens = candidates.orderBy(F.desc("n"), "key").limit(top_k).toArrow()
        keys, classes, top_counts = (
            top_tokens[name].to_numpy() for name in ("key", "class", "n")
        )

        class_counts = np.bincount(class_ids, occurrences, N_CLASSES)
        class_counts -= np.bincount(
            classes[:n_modelled], top_counts[:n_modelled], N_CLASSES
        )
        n_unmodelled = np.bincount(class_ids, distinct_counts, N_CLASSES)
        n_unmodelled -= np.bincount(classes[:n_modelled], minlength=N_CLASSES)
        masses = (
            np.append(class_counts + SMOOTHING * n_unmodelled, top_counts[:n_modelled])
            + SMOOTHING
        )
        ranks = keys.argsort().astype(np.int32)
        n_tokens = int(occurrences.sum())
        n_distinct = int(distinct_counts.sum())
        return cls(keys[ranks], top_counts[ranks], ranks, masses, n_tokens, n_distinct)

    def look_up(self, tokens: TokenBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct token's model id and count. Tokens not in the lexicon have count 0."""
        positions = self.keys.searchsorted(tokens.keys)
        matches = np.flatnonzero(positions < len(self.keys))
        matches = matches[self.keys[positions[matches]] == tokens.keys[matches]]
        ids = tokens.classes.copy()
        counts = np.zeros(len(positions), np.int64)
        counts[matches] = self.counts[positions[matches]]
        token_ids = N_CLASSES + self.ranks[positions[matches]]
        ids[matches] = np.where(token_ids < len(self.masses), token_ids, ids[matches])
        return ids, counts


def build_context_rows(
    tokens: TokenBlock, model_ids: np.ndarray, shape: Shape
) -> np.ndarray:
    """Return a (far, near, target) id trigram per token, left-padding texts with two end tokens."""
    near = np.roll(tokens.ids, 1)
    far = np.roll(near, 1)
    far[tokens.offsets[:-1]] = len(tokens.keys) - 1
    column_specs = (
        (far, shape.n_far),
        (near, shape.n_near),
        (tokens.ids, shape.n_targets),
    )
    return np.column_stack(
        [
            np.where(model_ids < n_ids, model_ids, tokens.classes)[ids]
            for ids, n_ids in column_specs
        ]
    )


def _hash_spelling_classes(vocabulary: pa.BinaryArray) -> np.ndarray:
    data, offsets = arrays.from_binary(vocabulary)
    data = np.append(data, np.zeros(CLASS_BYTES, np.uint8))
    prefixes = np.zeros(len(vocabulary), np.uint64)
    for i in range(CLASS_BYTES):
        prefixes = prefixes << 8 | data[offsets[:-1] + i] * (i < np.diff(offsets))
    return (arrays.hash_uint64(prefixes) % N_CLASSES).astype(np.int32)
