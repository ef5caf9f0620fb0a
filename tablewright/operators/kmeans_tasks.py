"""NumPy routines for k-means.

Points are stored as a matrix of shape (features, points), with one weight per point.
Centers have shape (clusters, features).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CENTER_UPDATE_SCHEMA = (
    "model int, cluster int, feature int, weight double, pull double, cost double"
)
SILHOUETTE_SCHEMA = "model int, cluster int, total double"
CANDIDATE_SCHEMA = "wait double, point array<double>"

_MAX_TRIAL_ITERATIONS = 300
# Compute distances in chunks of this many points so that they fit in the CPU cache.
_POINTS_PER_CHUNK = 2_048


def center_pulls(
    models: Mapping[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute this partition's total weight and weighted sums of offsets and squared offsets, per model and center."""
    totals = {
        model_id: np.zeros((3, *centers.shape)) for model_id, centers in models.items()
    }
    for *features, weights in _columns(batches):
        points = np.stack(features)
        for model_id, centers in models.items():
            totals[model_id] += member_totals(points, weights, centers)
    yield build_center_update_batch(totals)


def build_center_update_batch(totals: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    """Convert each model's ``member_totals`` to a record batch matching ``CENTER_UPDATE_SCHEMA``."""
    keys = [
        (model_id, *index)
        for model_id, total in totals.items()
        for index in np.ndindex(total.shape[1:])
    ]
    sums = np.concatenate([total.reshape(3, -1) for total in totals.values()], axis=1)
    column_names = ["model", "cluster", "feature", "weight", "pull", "cost"]
    return pa.record_batch([*np.array(keys, np.int32).T, *sums], column_names)


def silhouette_sums(
    models: Mapping[int, tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the silhouette scores of this partition's points per model and cluster.

    Each model is a tuple of its centers and each cluster's global mean, weight and scatter. The mean squared
    distance from a point to a cluster's members equals its squared distance to their mean plus their variance.
    """
    totals = {
        model_id: np.zeros(len(centers)) for model_id, (centers, *_) in models.items()
    }
    for *features, weights in _columns(batches):
        points = np.stack(features)
        point_indices = np.arange(len(weights))
        for model_id, (centers, means, sizes, scatter) in models.items():
            labels = squared_distances(points, centers).argmin(axis=0)
            mean_distances = (
                squared_distances(points, means)
                + np.where(sizes, scatter / np.maximum(sizes, 1), np.inf)[:, None]
            )
            intra_cluster = (
                mean_distances[labels, point_indices]
                * sizes[labels]
                / np.maximum(sizes[labels] - 1, 1)
            )
            mean_distances[labels, point_indices] = np.inf
            inter_cluster = mean_distances.min(axis=0)
            has_score = (sizes[labels] > 1) & np.isfinite(inter_cluster)
            scores = (inter_cluster - intra_cluster)[has_score] / np.maximum(
                intra_cluster, inter_cluster
            )[has_score]
            totals[model_id] += np.bincount(
                labels[has_score], scores * weights[has_score], len(centers)
            )
    keys = np.array(
        [
            (model_id, cluster)
            for model_id, total in totals.items()
            for cluster in range(len(total))
        ],
        np.int32,
    )
    yield pa.record_batch(
        [*keys.T, np.concatenate(list(totals.values()))], ["model", "cluster", "total"]
    )


def draw_candidates(
    chosen: np.ndarray, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample up to ``count`` points from this partition, by weight times squared distance to the ``chosen`` points.

    Each point gets an exponentially distributed sort key (``wait``) with that rate, derived from the uniform random
    value in its last column. The smallest keys across all partitions form a weighted sample without replacement
    (Efraimidis and Spirakis, 2006).
    """
    reservoir = np.empty((0, 1 + chosen.shape[1]))
    for *features, weights, uniforms in _columns(batches):
        points = np.stack(features)
        rates = (
            weights * squared_distances(points, chosen).min(axis=0)
            if len(chosen)
            else weights
        )
        is_eligible = rates > 0
        keyed_points = np.column_stack(
            [
                -np.log1p(-uniforms[is_eligible]) / rates[is_eligible],
                points.T[is_eligible],
            ]
        )
        combined = np.concatenate([reservoir, keyed_points])
        reservoir = combined[np.unique(combined[:, 0], return_index=True)[1][:count]]
    yield pa.record_batch(
        {
            "wait": reservoir[:, 0],
            "point": pa.array(reservoir[:, 1:].tolist(), pa.list_(pa.float64())),
        }
    )


def cluster_candidates(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Reduce the small set of weighted k-means|| candidates to ``k`` sorted centers, from one random initialization."""
    centers = _init_kmeans_plus_plus(points, weights, k, rng)
    previous_weights = None
    for _ in range(_MAX_TRIAL_ITERATIONS):
        cluster_weights, offset_sums, _ = member_totals(points, weights, centers)
        centers = centers + offset_sums / np.maximum(cluster_weights, 1)
        if np.array_equal(cluster_weights, previous_weights):
            break
        previous_weights = cluster_weights
    return np.array(sorted(centers.tolist()))


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select centers with greedy k-means++ (Arthur and Vassilvitskii, 2007), repeating points once all are selected."""
    center_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    min_distances = squared_distances(points, points[:, center_indices].T)[0]
    while len(center_indices) < k:
        sampling_weights = min_distances * weights if min_distances.any() else weights
        candidates = rng.choice(
            len(weights),
            size=2 + int(math.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_distances = np.minimum(
            min_distances, squared_distances(points, points[:, candidates].T)
        )
        best = (candidate_distances * weights).sum(axis=1).argmin()
        center_indices.append(candidates[best])
        min_distances = candidate_distances[best]
    return points[:, center_indices].T


def member_totals(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Sum the points' weights, weighted offsets and weighted squared offsets per nearest center and feature."""
    labels = squared_distances(points, centers).argmin(axis=0)
    totals = np.empty((3, *centers.shape))
    totals[0] = np.bincount(labels, weights, len(centers))[:, None]
    for feature, (values, coordinates) in enumerate(zip(points, centers.T)):
        offsets = values - coordinates[labels]
        weighted_offsets = offsets * weights
        totals[1, :, feature] = np.bincount(labels, weighted_offsets, len(centers))
        totals[2, :, feature] = np.bincount(
            labels, weighted_offsets * offsets, len(centers)
        )
    return totals


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances as a matrix of shape (centers, points)."""
    distances = np.zeros((len(centers), points.shape[1]))
    for values, coordinates in zip(points, centers.T):
        diffs = values - coordinates[:, None]
        distances += np.square(diffs, out=diffs)
    return distances


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _POINTS_PER_CHUNK):
            yield [
                column.to_numpy()
                for column in batch.slice(start, _POINTS_PER_CHUNK).columns
            ]
