"""Sparse multinomial logistic regression by follow-the-regularised-leader, with calibration.

Implements FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", KDD
2013) with one weight per feature and class. The L1 penalty leaves most weights at exactly zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A row's unique feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]

CANDIDATE_TEMPERATURES = np.geomspace(1 / 32, 32, 321)


@dataclass(frozen=True)
class Ftrl:
    """Elastic-net FTRL with per-weight learning rate `alpha / (beta + sqrt(sum(gradient**2)))`."""

    alpha: float = 2.0
    beta: float = 0.1
    l1_penalty: float = 0.01
    l2_penalty: float = 0.01
    epochs: int = 2

    def fit(
        self,
        rows: Sequence[SparseRow],
        labels: Sequence[int],
        n_features: int,
        n_classes: int,
    ) -> np.ndarray:
        """Train with one pass over the rows per epoch and return weights by feature and class."""
        z, grad_norms = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(rows)):
                features, values = rows[i]
                active_z = z.take(features, 0)
                active_norms = grad_norms.take(features, 0)
                weights = self._weights(active_z, active_norms)
                errors = softmax(values @ weights)
                errors[labels[i]] -= 1
                gradient = np.outer(values, errors)
                grad_norms[features] = new_norms = np.sqrt(
                    active_norms**2 + gradient**2
                )
                proximal_term = (new_norms - active_norms) / self.alpha * weights
                z[features] = active_z + gradient - proximal_term
        return self._weights(z, grad_norms)

    def _weights(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1_penalty, self.l1_penalty)
        return -soft_thresholded / (
            (self.beta + grad_norms) / self.alpha + self.l2_penalty
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the temperature that minimises log loss on held-out `logits`, or 1 if there are none.

    As in Platt scaling, labels are smoothed by `1 / (n + 2)`. Otherwise, a perfectly classified
    sample would push the predicted probabilities to 0 and 1.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(CANDIDATE_TEMPERATURES, key=log_loss))
