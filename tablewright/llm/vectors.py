"""Shared helpers for embedding operators: array column validation and conversion between matrices and Arrow lists."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of row pairs compared per batch, so that the copied rows stay in the CPU cache.
_PAIR_BATCH_SIZE = 2_048


def is_finite(vector: Column) -> Column:
    """Return whether the array is non-null and has no null, NaN or infinite components."""
    return F.forall(
        vector, lambda component: F.abs(component) < float("inf")
    ).eqNullSafe(True)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``, computed in double precision."""
    return F.transform(
        vector, lambda component: F.floor(scale * component.cast("double"))
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Every list must have ``width`` elements."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), width)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of at most ``max_rows`` rows."""
    return (
        batch.slice(offset, max_rows)
        for batch in batches
        for offset in range(0, len(batch), max_rows)
    )


def paired_squared_distances(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the squared Euclidean distance for each given pair of rows. The result is exact for integers."""
    distances = np.empty(len(left_indices), np.result_type(left, right))
    for start in range(0, len(left_indices), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        diffs = left[left_indices[batch]] - right[right_indices[batch]]
        distances[batch] = np.einsum("ij,ij->i", diffs, diffs)
    return distances


def all_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the squared Euclidean distance from every row of ``left`` to every row of ``right``, in double precision."""
    left = left.astype(np.float64)
    right = right.astype(np.float64)
    return np.maximum(
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1),
        0,
    )
