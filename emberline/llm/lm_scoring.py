"""Document scoring with a neural language model trained on the corpus itself.

Training runs for one epoch, split into a few steps over disjoint shards of the corpus. In each
step, every task trains a model replica on its partition, and the replicas are averaged through a
shuffle. Exact token counts are stored in a table. Tasks cache only the most frequent tokens; counts
for the rest, none of which can be a hot key, are looked up with a join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import arrays, texts
from emberline.llm.lexicon import (
    N_CLASSES,
    SMOOTHING,
    Lexicon,
    TokenBlock,
    count_tokens,
    build_context_rows,
)
from emberline.llm.log_bilinear import LogBilinear, NormalisedModel, Shape
from emberline.plans.scratch import materialize

# Tokens are shuffled within a block, so that a batch mixes many documents.
TRAINING_BLOCK_BYTES = 1 << 21
VALUES_PER_SEGMENT = 512


@dataclass(frozen=True)
class ModelSettings:
    """Target and context vocabulary sizes, embedding dimension, and number of averaging steps.

    `listed_tokens` only limits how many tokens each task caches. It does not affect the scores.
    """

    predicted_tokens: int = 8_192
    near_context_tokens: int = 1_536
    far_context_tokens: int = 512
    listed_tokens: int = 100_000
    width: int = 16
    averaging_steps: int = 4


@dataclass(frozen=True)
class LanguageModel:
    """The full token `counts` table, a lexicon of the most frequent tokens, and the neural model."""

    counts: DataFrame
    lexicon: Lexicon
    shape: Shape
    network: NormalisedModel

    @classmethod
    def train(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> LanguageModel:
        """Train on all full texts, including duplicates. Empty input leaves all tokens unseen."""
        counts = materialize(count_tokens(docs), "counts")
        lexicon = Lexicon.gather(
            counts, settings.listed_tokens, settings.predicted_tokens
        )
        n_targets = len(lexicon.masses)
        n_near = min(n_targets, N_CLASSES + settings.near_context_tokens)
        n_far = min(n_near, N_CLASSES + settings.far_context_tokens)
        shape = Shape(n_targets, n_near, n_far, settings.width)
        model = LogBilinear.untrained(shape, lexicon.masses / lexicon.masses.sum())
        shard = F.pmod(F.xxhash64("doc_id"), settings.averaging_steps)
        for step in range(settings.averaging_steps):
            model = _train_replicas(docs.filter(shard == step), model, lexicon)
        return cls(counts, lexicon, shape, model.normalised())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

        `score` is the log10 probability of the full text under the neural model, and `base_score`
        under the smoothed unigram model. Known tokens are those seen in training. A null or empty
        text has only the end token. Rows with null or duplicate ids are scored independently.
        """
        lexicon = self.lexicon
        shape = self.shape
        network = self.network

        def score_block(block: pa.BinaryArray) -> dict[str, np.ndarray | pa.Array]:
            return _compute_partial_scores(
                TokenBlock.of(block), lexicon, shape, network
            )

        fields = (
            "n_tokens long, n_known long, log_counts double, log_shares double, "
            "unlisted array<struct<key: long, uses: long>>"
        )
        partial_scores = texts.with_block_analysis(
            docs.select("doc_id", "text"), lambda: score_block, fields
        )
        partial_scores = partial_scores.drop("text").withColumn(
            "row", F.monotonically_increasing_id()
        )
        partial_scores = materialize(partial_scores, "scores")

        correction = F.col("uses") * F.log10((F.col("n") + SMOOTHING) / SMOOTHING)
        rare_token_stats = (
            partial_scores.select("row", F.inline("unlisted"))
            .join(self.counts, "key")
            .groupBy("row")
            .agg(F.sum("uses").alias("n_rare"), F.sum(correction).alias("gain"))
        )
        log_counts = F.col("log_counts") + F.zeroifnull("gain")
        log_total = math.log10(lexicon.n_tokens + SMOOTHING * (lexicon.n_distinct + 1))
        return partial_scores.join(rare_token_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_shares")).alias("score"),
        )


def _compute_partial_scores(
    tokens: TokenBlock, lexicon: Lexicon, shape: Shape, network: NormalisedModel
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's partial sums and its tokens missing from the lexicon, scored as unseen.

    A token's probability is its smoothed count times the probability of its model id, divided by
    that id's total smoothed count.
    """

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return arrays.reduce_segments(values, tokens.offsets)

    model_ids, counts = lexicon.look_up(tokens)
    log_probabilities = network.log_probabilities(
        build_context_rows(tokens, model_ids, shape)
    )
    log_masses = np.log10(lexicon.masses[model_ids])[tokens.ids]
    in_lexicon = (counts > 0)[tokens.ids]
    text_token_keys = (
        arrays.offsets_to_segment_ids(tokens.offsets) << 32 | tokens.ids
    )[~in_lexicon]
    text_token_keys, occurrences = np.unique(text_token_keys, return_counts=True)
    missing_tokens = arrays.to_struct(
        {"key": tokens.keys[text_token_keys % 2**32], "uses": occurrences}
    )
    offsets = text_token_keys.searchsorted(np.arange(len(tokens.offsets)) << 32)
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_known": sum_per_text(in_lexicon),
        "log_counts": sum_per_text(np.log10(counts + SMOOTHING)[tokens.ids]),
        "log_shares": sum_per_text(log_probabilities) / math.log(10)
        - sum_per_text(log_masses),
        "unlisted": arrays.to_lists(missing_tokens, offsets),
    }


def _train_replicas(
    docs: DataFrame, model: LogBilinear, lexicon: Lexicon
) -> LogBilinear:
    """Train one replica per task and return their average, weighted by training token count."""
    shape, state = model.shape, model.state
    unigram = lexicon.masses / lexicon.masses.sum()

    def train_replica(blocks: Iterable[pa.BinaryArray]) -> Iterator[pa.RecordBatch]:
        replica, n_tokens = LogBilinear(shape, state), 0
        for tokens in map(TokenBlock.of, blocks):
            examples = build_context_rows(tokens, lexicon.look_up(tokens)[0], shape)
            rng = np.random.default_rng(xxhash.xxh3_64_intdigest(tokens.keys))
            replica.train(examples, unigram, rng)
            n_tokens += len(examples)
        if n_tokens:
            starts = range(0, len(state), VALUES_PER_SEGMENT)
            yield _segments_to_batch(
                dict(zip(starts, np.split(replica.state, starts[1:]))), n_tokens
            )

    schema = "start long, weight long, values binary"
    replicas = texts.summarise_blocks(docs, train_replica, schema, TRAINING_BLOCK_BYTES)
    mean_state = (
        replicas.repartition("start")
        .mapInArrow(_average_replicas, schema)
        .toArrow()
        .sort_by("start")
    )
    if not len(mean_state):
        return model
    return LogBilinear(
        shape, np.frombuffer(b"".join(mean_state["values"].to_pylist()), np.float32)
    )


def _average_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    weights = defaultdict(int)
    for batch in batches:
        for start, weight, values in zip(*batch.to_pydict().values(), strict=True):
            sums[start] += weight * np.frombuffer(values, np.float32).astype(float)
            weights[start] += weight
    if sums:
        yield _segments_to_batch(
            {start: sums[start] / weights[start] for start in sums}, weight=1
        )


def _segments_to_batch(segments: dict[int, np.ndarray], weight: int) -> pa.RecordBatch:
    serialized = [segment.astype(np.float32).tobytes() for segment in segments.values()]
    weights = [weight] * len(segments)
    return pa.record_batch(
        {"start": list(segments), "weight": weights, "values": serialized}
    )
