"""NumPy routines that reduce rows to the R factor of their QR decomposition."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The row count, each term's min and max, and the square R factor (row-major) of a column of ones and the terms.
FACTOR_SCHEMA = "n bigint, low array<double>, high array<double>, factor array<double>"

_ROWS_PER_CHUNK = 4_096


def task_factor(
    terms: Sequence[tuple[int, ...]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the R factor of a partition, unless it is empty. Each term lists the indices of the columns to multiply."""
    n = 0
    factor = np.zeros((1 + len(terms), 1 + len(terms)))
    low = np.full(len(terms), np.inf)
    high = np.full(len(terms), -np.inf)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            values = np.stack(
                [
                    column.to_numpy()
                    for column in batch.slice(start, _ROWS_PER_CHUNK).columns
                ]
            )
            columns = np.stack(
                [values[list(term)].prod(axis=0) for term in [(), *terms]]
            )
            low = np.minimum(low, columns[1:].min(axis=1))
            high = np.maximum(high, columns[1:].max(axis=1))
            n = n + columns.shape[1]
            factor = np.linalg.qr(np.hstack([factor.T, columns]).T, mode="r")
    if n:
        yield from _to_arrow_table(n, low, high, factor).to_batches()


def merged_factor(parts: pa.Table) -> pa.Table:
    """Merge partial R factors into the R factor of all their input rows."""
    low, high, factors = (
        np.stack(parts[name].to_numpy()) for name in ("low", "high", "factor")
    )
    factor = np.linalg.qr(factors.reshape(-1, 1 + low.shape[1]), mode="r")
    return _to_arrow_table(
        parts["n"].to_numpy().sum(), low.min(axis=0), high.max(axis=0), factor
    )


def _to_arrow_table(
    n: int, low: np.ndarray, high: np.ndarray, factor: np.ndarray
) -> pa.Table:
    return pa.table(
        {"n": [n], "low": [low], "high": [high], "factor": [factor.ravel()]}
    )
