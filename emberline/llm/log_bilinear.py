"""A log-bilinear language model with a two-token context, trained by noise-contrastive estimation.

The model predicts the next token's embedding as a linear function of the context embeddings, and
scores a token by the dot product with its embedding, plus a bias (Mnih and Hinton, 2007).
Noise-contrastive estimation (NCE) trains it to distinguish true next tokens from unigram noise,
which avoids summing over the vocabulary (Mnih and Teh, 2012). Scoring computes that sum exactly.

Throughout this module, `near` is the previous token and `far` is the token before that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BATCH_TOKENS = 4_096
# Tokens in a noise batch share noise samples, so their noise scores are a single matrix product.
TOKENS_PER_NOISE_BATCH = 64
NOISE_SAMPLES = 16
LEARNING_RATE = 0.15
INITIAL_SCALE = 0.1
INITIAL_ACCUMULATOR = 0.1
TARGETS_PER_MATMUL = 1_024
PARAMETER_TABLES = ("targets", "contexts", "near_map", "far_map")


@dataclass(frozen=True)
class Shape:
    """Vocabulary sizes for the target, near and far tokens, and the embedding dimension."""

    n_targets: int
    n_near: int
    n_far: int
    width: int


class LogBilinear:
    """Model parameters, stored as views of a flat `state` that can be averaged across replicas.

    The last column of `targets` is the bias, which is multiplied by a constant 1 in every
    prediction. The state also holds each row's sum of squared gradients for AdaGrad.
    """

    def __init__(self, shape: Shape, state: np.ndarray | None = None) -> None:
        width = shape.width
        table_shapes = [
            (shape.n_targets, width + 1),
            (shape.n_near, width),
            *[(width, width)] * 2,
        ]
        layout = [*table_shapes, *((n_rows, 1) for n_rows, _ in table_shapes)]
        ends = np.cumsum([n_rows * n_columns for n_rows, n_columns in layout])
        self.shape = shape
        self.state = (
            np.zeros(ends[-1], np.float32)
            if state is None
            else state.astype(np.float32)
        )
        views = list(map(np.reshape, np.split(self.state, ends[:-1]), layout))
        self.targets, self.contexts, self.near_map, self.far_map = views[
            : len(PARAMETER_TABLES)
        ]
        self._squares = dict(
            zip(PARAMETER_TABLES, views[len(PARAMETER_TABLES) :], strict=True)
        )

    @classmethod
    def untrained(cls, shape: Shape, unigram: np.ndarray, seed: int = 0) -> LogBilinear:
        """Initialise a model that approximates the `unigram` distribution in every context."""
        model = cls(shape)
        rng = np.random.default_rng(seed)
        model.state[:] = INITIAL_ACCUMULATOR
        for table in (model.targets, model.contexts):
            table[:] = rng.normal(0, INITIAL_SCALE, table.shape)
        model.targets[:, -1] = np.log(unigram)
        model.near_map[:] = model.far_map[:] = np.eye(shape.width)
        return model

    def train(
        self, examples: np.ndarray, unigram: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch on shuffled rows of (far, near, target) token ids."""
        noise_cdf = np.cumsum(unigram[:-1])
        log_noise = np.log(NOISE_SAMPLES * unigram).astype(np.float32)
        # Pad the last noise batch by wrapping around to the first examples.
        n_padded = len(examples) + -len(examples) % TOKENS_PER_NOISE_BATCH
        order = np.resize(rng.permutation(len(examples)), n_padded)
        for start in range(0, n_padded, BATCH_TOKENS):
            far, near, target = examples[order[start : start + BATCH_TOKENS]].T.astype(
                np.intp
            )
            draws = rng.random((len(target) // TOKENS_PER_NOISE_BATCH, NOISE_SAMPLES))
            gradients = self.gradients(
                far, near, target, noise_cdf.searchsorted(draws), log_noise
            )
            for name, gradient in gradients.items():
                table = getattr(self, name)
                accumulator = self._squares[name]
                accumulator += (
                    _rowwise_dot(gradient, gradient)[:, None] / gradient.shape[1]
                )
                table += gradient * (LEARNING_RATE / np.sqrt(accumulator))

    def gradients(
        self,
        far: np.ndarray,
        near: np.ndarray,
        target: np.ndarray,
        noise: np.ndarray,
        log_noise: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Return NCE log-likelihood gradients for positives `target` and negatives `noise`."""
        near_vectors = self.contexts.take(near, 0)
        far_vectors = self.contexts.take(far, 0)
        predicted = np.ones((len(target), self.shape.width + 1), np.float32)
        predicted[:, :-1] = near_vectors @ self.near_map + far_vectors @ self.far_map
        batched = predicted.reshape(len(noise), -1, predicted.shape[1])
        positive = self.targets.take(target, 0)
        negative = self.targets.take(noise, 0)

        pos_error = _sigmoid(log_noise[target] - _rowwise_dot(predicted, positive))[
            :, None
        ]
        neg_error = -_sigmoid(
            batched @ negative.swapaxes(1, 2) - log_noise[noise][:, None]
        )
        grad_pred = (
            pos_error * positive + (neg_error @ negative).reshape(predicted.shape)
        )[:, :-1]
        grad_negative = (neg_error.swapaxes(1, 2) @ batched).reshape(noise.size, -1)

        grad_targets = np.zeros_like(self.targets)
        grad_contexts = np.zeros_like(self.contexts)
        _scatter_add_rows(grad_targets, target, pos_error * predicted)
        _scatter_add_rows(grad_targets, noise.ravel(), grad_negative)
        _scatter_add_rows(grad_contexts, near, grad_pred @ self.near_map.T)
        _scatter_add_rows(grad_contexts, far, grad_pred @ self.far_map.T)
        grad_maps = (near_vectors.T @ grad_pred, far_vectors.T @ grad_pred)
        return dict(
            zip(
                PARAMETER_TABLES, (grad_targets, grad_contexts, *grad_maps), strict=True
            )
        )

    def normalised(self) -> NormalisedModel:
        """Return the model with the exact softmax normaliser precomputed for every context.

        A score is a sum of one term per context token, so its exponential factorises. The sums
        over all targets, for all pairs of context tokens, therefore reduce to a matrix product.
        """
        near = np.pad(
            self.contexts @ self.near_map, ((0, 0), (0, 1)), constant_values=1
        )
        far = np.pad(self.contexts[: self.shape.n_far] @ self.far_map, ((0, 0), (0, 1)))
        normalisers = np.zeros((len(far), len(near)))
        for start in range(0, len(self.targets), TARGETS_PER_MATMUL):
            targets = self.targets[start : start + TARGETS_PER_MATMUL].astype(float)
            normalisers += np.exp(far @ targets.T) @ np.exp(targets @ near.T)
        log_normalisers = np.log(normalisers).astype(np.float32)
        return NormalisedModel(far, near, self.targets.copy(), log_normalisers)


@dataclass(frozen=True)
class NormalisedModel:
    """A scoring model with projected context embeddings and a log normaliser per context pair."""

    far: np.ndarray
    near: np.ndarray
    targets: np.ndarray
    log_normalisers: np.ndarray

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the target's natural log probability for each (far, near, target) row."""
        far, near, target = examples.T
        predicted = self.far.take(far, 0) + self.near.take(near, 0)
        return (
            _rowwise_dot(predicted, self.targets.take(target, 0))
            - self.log_normalisers[far, near]
        )


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    # Use flat indices because `add.at` is only fast in one dimension.
    flat_indices = (rows * table.shape[1])[:, None] + np.arange(table.shape[1])
    np.add.at(table.ravel(), flat_indices.ravel(), values.ravel())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(log_odds, -30)))
