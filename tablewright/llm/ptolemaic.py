"""Nearest-centroid search for integer vectors, pruning most distances with Ptolemy's inequality (Hetland, 2015).

For any points ``x`` and ``c`` and pivots ``p`` and ``s`` in Euclidean space,

    d(x, c) >= |d(x, p) d(c, s) - d(x, s) d(c, p)| / d(p, s).

The pivots are fixed, so each vector's distances to them are computed only once. The bounds are lowered by a margin that
exceeds the floating-point error, and distances to the remaining centroids are computed in exact integer arithmetic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tablewright.llm.vectors import paired_squared_distances

# Each bound is lowered by this fraction of the sum of its two products, whose relative rounding error is below 2**-49.
ROUNDING_MARGIN = 2.0**-40


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid, the squared distance to it, and the number of exact distances computed."""

    clusters: np.ndarray
    distances: np.ndarray
    measured: np.ndarray


class Pivots:
    """A small set of distinct reference points, each pair of which gives a lower bound on distances."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self._pairs = np.transpose(np.triu_indices(len(points), 1))
        self._spacing = np.sqrt(self.squared_distances(points))

    @classmethod
    def spread_over(cls, candidates: np.ndarray, count: int) -> Pivots:
        """Select up to ``count`` pivots from the candidates by farthest-first traversal."""
        selected = []
        min_distances = np.full(len(candidates), np.iinfo(np.int64).max)
        while len(selected) < count and min_distances.any():
            selected.append(min_distances.argmax())
            min_distances = np.minimum(
                min_distances,
                np.square(candidates - candidates[selected[-1]]).sum(axis=1),
            )
        return cls(candidates[selected])

    def squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return exact squared distances, with one row per vector and one column per pivot."""
        rows, pivots = np.indices((len(vectors), len(self.points)))
        return paired_squared_distances(
            vectors, rows.ravel(), self.points, pivots.ravel()
        ).reshape(rows.shape)

    def lower_bounds(
        self, vector_sq_distances: np.ndarray, centroid_sq_distances: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each vector-to-centroid distance, given their ``squared_distances`` to the pivots."""
        vector_distances = np.sqrt(vector_sq_distances)
        centroid_distances = np.sqrt(centroid_sq_distances)
        bounds = np.zeros((len(vector_distances), len(centroid_distances)))
        for i, j in self._pairs:
            pivot_distance = self._spacing[i, j]
            left_term = np.outer(
                vector_distances[:, i], centroid_distances[:, j] / pivot_distance
            )
            right_term = np.outer(
                vector_distances[:, j], centroid_distances[:, i] / pivot_distance
            )
            np.maximum(
                bounds,
                np.abs(left_term - right_term)
                - ROUNDING_MARGIN * (left_term + right_term),
                out=bounds,
            )
        return bounds


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, lower_bounds: np.ndarray
) -> NearestCentroids:
    """Evaluate the centroid with the lowest bound, then all whose bound is within that distance. Ties go to the lowest index."""
    all_rows = np.arange(len(vectors))
    initial_guesses = lower_bounds.argmin(axis=1)
    distances = np.full(lower_bounds.shape, np.iinfo(np.int64).max)
    distances[all_rows, initial_guesses] = paired_squared_distances(
        vectors, all_rows, centroids, initial_guesses
    )

    is_candidate = (
        lower_bounds
        <= (1 + ROUNDING_MARGIN)
        * np.sqrt(distances[all_rows, initial_guesses])[:, None]
    )
    is_candidate[all_rows, initial_guesses] = False
    rows, candidates = np.nonzero(is_candidate)
    distances[rows, candidates] = paired_squared_distances(
        vectors, rows, centroids, candidates
    )
    return NearestCentroids(
        distances.argmin(axis=1), distances.min(axis=1), 1 + is_candidate.sum(axis=1)
    )
