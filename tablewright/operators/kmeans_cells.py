"""Lloyd's algorithm over k-d tree leaves, assigning whole leaves at once (Kanungo et al., 2002).

Each task splits its own points into leaves, so no shuffle is needed. A *cell* is one row per leaf: its bounding box,
the weight, mean and scatter of its points, and the points serialized as bytes. A cell whose entire bounding box is
nearest to one center is aggregated from its summary. Only cells that may cross a cluster boundary are unpacked.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tablewright.operators.kmeans_tasks import (
    member_totals,
    build_center_update_batch,
    squared_distances,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = "summary binary, points binary"

# A cell holds up to MAX_POINTS_PER_CELL points. A task builds a tree whenever its buffer reaches MAX_POINTS_PER_TREE.
MAX_POINTS_PER_CELL = 64
MAX_POINTS_PER_TREE = 512 * 1024

# A center must be nearer by this relative margin in squared distance, so rounding error never decides a cell's cluster.
_DISTANCE_MARGIN = 1e-9
_CELLS_PER_CHUNK = 256


def into_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group rows of features and a weight into cells."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        if sum(map(len, buffer)) >= MAX_POINTS_PER_TREE:
            yield _build_cell_batch(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _build_cell_batch(np.concatenate(buffer))


def cell_pulls(
    models: Mapping[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the same partial sums as ``center_pulls``, from cells instead of individual points."""
    totals = {
        model_id: np.zeros((3, *centers.shape)) for model_id, centers in models.items()
    }
    num_features = next(iter(models.values())).shape[1]
    for batch in batches:
        for start in range(0, len(batch), _CELLS_PER_CHUNK):
            cells = batch.slice(start, _CELLS_PER_CHUNK)
            low, high, means, scatter, weights = (
                _unpack_doubles(cells["summary"])
                .reshape(-1, 5, num_features)
                .swapaxes(0, 1)
            )
            for model_id, centers in models.items():
                labels = assign_boxes_to_centers(low, high, centers)
                offsets = means - centers[labels]
                is_assigned = labels >= 0
                sums = np.stack(
                    [weights, weights * offsets, weights * offsets * offsets + scatter]
                )
                totals[model_id] += (labels == np.arange(len(centers))[:, None]) @ sums
                points = (
                    _unpack_doubles(cells["points"].filter(~is_assigned))
                    .reshape(-1, num_features + 1)
                    .T.copy()
                )
                totals[model_id] += member_totals(points[:-1], points[-1], centers)
    yield build_center_update_batch(totals)


def assign_boxes_to_centers(
    low: np.ndarray, high: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Return, for each bounding box, the index of the center strictly nearest to the entire box, or -1 if none is.

    Only the center nearest to the box's midpoint can qualify. It does if, for every other center, it is still nearer
    at the corner most favorable to that other center.
    """
    labels = squared_distances((low + high).T / 2, centers).argmin(axis=0)
    nearest_centers = centers[labels][:, None]
    corners = np.where(centers > nearest_centers, high[:, None], low[:, None])
    is_pruned = np.square(corners - centers).sum(axis=2) > (
        1 + _DISTANCE_MARGIN
    ) * np.square(corners - nearest_centers).sum(axis=2)
    return np.where(is_pruned.sum(axis=1) == len(centers) - 1, labels, -1)


def _build_cell_batch(rows: np.ndarray) -> pa.RecordBatch:
    leaves = list(_split_into_leaves(rows))
    rows = np.concatenate(leaves)
    leaf_starts = np.cumsum([0, *map(len, leaves[:-1])])
    points = rows[:, :-1]
    weights = np.repeat(rows[:, -1:], rows.shape[1] - 1, axis=1)
    leaf_weights = np.add.reduceat(weights, leaf_starts)
    low = np.minimum.reduceat(points, leaf_starts)
    high = np.maximum.reduceat(points, leaf_starts)
    means = np.clip(
        np.add.reduceat(weights * points, leaf_starts) / leaf_weights, low, high
    )
    scatter = np.add.reduceat(
        weights * np.square(points - np.repeat(means, list(map(len, leaves)), axis=0)),
        leaf_starts,
    )
    summaries = np.stack([low, high, means, scatter, leaf_weights], axis=1)
    return pa.record_batch(
        [[array.tobytes() for array in column] for column in (summaries, leaves)],
        ["summary", "points"],
    )


def _split_into_leaves(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively split the rows at the median of the feature with the widest range until each part fits in a cell."""
    if len(rows) <= MAX_POINTS_PER_CELL:
        yield rows
        return
    indices = np.argpartition(max(rows.T[:-1], key=np.ptp), len(rows) // 2)
    for half in (indices[: len(rows) // 2], indices[len(rows) // 2 :]):
        yield from _split_into_leaves(rows.take(half, axis=0))


def _unpack_doubles(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()))
