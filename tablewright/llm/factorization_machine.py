"""A second-order factorization machine (Rendle, 2010) for sparse rows, with a logistic link.

The weight of each feature interaction is the dot product of the two features' latent factor vectors. The sum over
all pairs in a row is half of "the square of the sum minus the sum of the squares", which takes one pass over the row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-4
INITIAL_FACTOR_SCALE = 0.01
# Added to the root of the accumulated squared gradients in AdaGrad. Prevents full-size updates for rare features.
_OPTIMIZER_EPSILON = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Every row must have at least one entry.

    Row ``i`` has the ``features`` and ``values`` from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``terms``, which has one value per entry."""
        return np.add.reduceat(terms, self.offsets[:-1])


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier with pairwise feature interactions.

    ``parameters`` has one column per feature: its linear weight, then its factors. A constant feature acts as the bias.
    """

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[SparseRows],
        labels: Sequence[np.ndarray],
        shape: tuple[int, int],
        steps: int,
        seed: int,
    ) -> FactorizationMachine:
        """Minimize the log loss with ``steps`` AdaGrad steps of one batch each. ``shape`` is (rank, n_features).

        Features absent from all batches keep zero parameters, so with no batches every probability is 0.5.
        """
        rank, n_features = shape
        rng = np.random.default_rng(seed)
        parameters = np.zeros((1 + rank, n_features), np.float32)
        squared_gradients = np.zeros_like(parameters)
        batch_features = [
            np.unique(batch.features, return_inverse=True) for batch in batches
        ]
        for active, _ in batch_features:
            parameters[1:, active] = rng.normal(
                0, INITIAL_FACTOR_SCALE, (rank, len(active))
            )

        for step in range(steps if batches else 0):
            batch_idx = step % len(batches)
            active, local_ids = batch_features[batch_idx]
            weights = parameters.take(active, axis=1)
            gradient = cls(weights).gradient(
                batches[batch_idx]._replace(features=local_ids), labels[batch_idx]
            )
            gradient += WEIGHT_DECAY * weights
            squared_gradients[:, active] = accumulated = squared_gradients.take(
                active, axis=1
            ) + np.square(gradient)
            parameters[:, active] = weights - LEARNING_RATE * gradient / (
                np.sqrt(accumulated) + _OPTIMIZER_EPSILON
            )
        return cls(parameters)

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss with respect to the parameters."""
        probabilities, factor_sums = self._forward(rows)
        row_sizes = np.diff(rows.offsets)
        n_features = self.parameters.shape[1]
        linear_grads = (
            np.repeat((probabilities - labels) / len(labels), row_sizes) * rows.values
        )
        terms = [
            linear_grads,
            *(linear_grads * np.repeat(sums, row_sizes) for sums in factor_sums),
        ]
        gradient = np.stack(
            [np.bincount(rows.features, term, n_features) for term in terms]
        )
        gradient[1:] -= self.parameters[1:] * np.bincount(
            rows.features, linear_grads * rows.values, n_features
        )
        return gradient

    @cached_property
    def _squared_norms(self) -> np.ndarray:
        return np.square(self.parameters[1:]).sum(axis=0)

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        sums = np.stack(
            [rows.sums(row[rows.features] * rows.values) for row in self.parameters]
        ).astype(np.float64)
        sum_of_squares = rows.sums(
            self._squared_norms[rows.features] * np.square(rows.values)
        )
        logits = sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2
        return (1 + np.tanh(logits / 2)) / 2, sums[1:]
