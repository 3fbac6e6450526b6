"""A factorization machine for binary classification on sparse features.

Each feature has a linear weight and a small latent vector, and each pair of features in a row contributes
the dot product of their vectors. This captures interactions, such as two terms that are only harmful
together, in time linear in the row's feature count (Rendle, "Factorization machines", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from duebook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)

STEPS = 600
ROWS_PER_STEP = 256
LEARNING_RATE = 0.3
# Gaussian prior variances. Latent vectors are regularized more heavily, so interactions need strong evidence.
WEIGHT_VARIANCE, VECTOR_VARIANCE = 1.0, 0.04


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: row r is the slice `offsets[r]:offsets[r + 1]` of `feature` and `value`."""

    offsets: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.feature[entries].astype(np.int64),
            self.value[entries],
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier with `weights` of shape (features,) and latent `vectors` of shape (factors, features)."""

    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        features: int,
        factors: int = 4,
        seed: int = 0,
    ) -> FactorizationMachine:
        """Minimize the logistic loss with AdaGrad. With `factors=0`, this reduces to logistic regression."""
        rng = np.random.default_rng(seed)
        # Pseudocounts of one positive and two negatives keep the odds finite, and below 1 for empty input.
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
        model = cls(
            np.log([odds]), np.zeros(features), rng.normal(0, 0.02, (factors, features))
        )
        params = model.bias, model.weights, model.vectors
        squared_grad_sums = [np.full_like(param, 1e-6) for param in params]
        for _ in range(STEPS if len(labels) else 0):
            batch_indices = rng.choice(
                len(labels), min(ROWS_PER_STEP, len(labels)), replace=False
            )
            gradients = model._gradients(
                rows.take(batch_indices), labels[batch_indices], len(labels)
            )
            for param, gradient, squared_grad_sum in zip(
                params, gradients, squared_grad_sums
            ):
                squared_grad_sum += gradient**2
                param -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model

    def probability(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(
        self, rows: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the probabilities, the latent vectors scaled by feature value, and their sums per factor and row."""
        scaled = self.vectors.take(rows.feature, axis=1) * rows.value
        factor_sums = [segment_sums(factor, rows.offsets) for factor in scaled]
        feature_terms = (
            self.weights[rows.feature] * rows.value - (scaled**2).sum(axis=0) / 2
        )
        logit = (
            self.bias
            + segment_sums(feature_terms, rows.offsets)
            + sum(total**2 for total in factor_sums) / 2
        )
        return (1 + np.tanh(logit / 2)) / 2, scaled, factor_sums

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, ...]:
        """Compute gradients of the mean mini-batch loss plus the L2 penalty scaled by `1 / n_rows`."""
        probability, scaled, factor_sums = self._forward(rows)
        error = (probability - labels) / len(labels)
        row_ids = lengths_to_segment_ids(np.diff(rows.offsets))
        entry_grad = error[row_ids] * rows.value
        grad_w = self.weights / (WEIGHT_VARIANCE * n_rows) + np.bincount(
            rows.feature, entry_grad, len(self.weights)
        )
        grad_v = self.vectors / (VECTOR_VARIANCE * n_rows)
        for gradient, factor, total in zip(grad_v, scaled, factor_sums):
            gradient += np.bincount(
                rows.feature, entry_grad * (total[row_ids] - factor), len(self.weights)
            )
        return error.sum(keepdims=True), grad_w, grad_v
