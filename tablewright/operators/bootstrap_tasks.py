"""Executor-side NumPy routines for the Poisson bootstrap."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLICATE = "replicate"

# A task generates about this many Poisson counts per chunk, and flushes its sums once it buffers more than SUMS_HELD.
COUNTS_PER_CHUNK = 128 * 1024
SUMS_HELD = 4 * 1024 * 1024

# The increment, shifts and multipliers of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def replicate_sums(
    class_columns: int,
    replicates: int,
    terms: Mapping[str, Sequence[int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate rows of (class, random seed, factors) into rows of (class, replicate, weighted term sums).

    ``terms`` maps each term's name to the indices of the factors to multiply.
    """
    totals, poisson_table = {}, _poisson_quantiles()
    for batch in batches:
        column_names = [*batch.column_names[: class_columns + 1], *terms]
        seeds, *factors = (
            column.to_numpy() for column in batch.columns[class_columns:]
        )
        term_values = np.column_stack(
            [math.prod(factors[i] for i in indices) for indices in terms.values()]
        )
        for class_key, row_indices in _group_rows_by_class(batch, class_columns):
            sums = totals.setdefault(class_key, np.zeros((1 + replicates, len(terms))))
            sums[0] += term_values[row_indices].sum(axis=0)
            for chunk in np.array_split(
                row_indices, math.ceil(len(row_indices) * replicates / COUNTS_PER_CHUNK)
            ):
                sums[1:] += (
                    poisson_table.take(
                        _generate_random_uint16(seeds[chunk], replicates)
                    ).T
                    @ term_values[chunk]
                )
            if len(totals) * sums.size > SUMS_HELD:
                yield from _drain_totals(totals, column_names)
    if totals:
        yield from _drain_totals(totals, column_names)


def _poisson_quantiles() -> np.ndarray:
    """Build an inverse CDF lookup table that maps each 16-bit random value to a Poisson(1) count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.float64)


def _generate_random_uint16(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate one row of ``count`` pseudorandom 16-bit integers per seed."""
    bits = np.add.outer(
        seeds.view(np.uint64),
        np.arange(math.ceil(count / 4), dtype=np.uint64) * _GOLDEN_GAMMA,
    )
    for shift, multiplier in _MIXING_STEPS:
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return bits.view(np.uint16)[:, :count]


def _group_rows_by_class(
    batch: pa.RecordBatch, class_columns: int
) -> Iterator[tuple[tuple[pa.Scalar, ...], np.ndarray]]:
    key_columns = batch.column_names[:class_columns]
    if not key_columns:
        yield (), np.arange(len(batch))
        return
    indexed_table = pa.table(batch.select(key_columns)).append_column(
        "_row", [np.arange(len(batch))]
    )
    groups = indexed_table.group_by(key_columns, use_threads=False).aggregate(
        [("_row", "list")]
    )
    for *class_key, row_indices in zip(*groups.select([*key_columns, "_row_list"])):
        yield tuple(class_key), row_indices.values.to_numpy()


def _drain_totals(
    totals: dict[tuple[pa.Scalar, ...], np.ndarray], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    while totals:
        class_key, sums = totals.popitem()
        yield pa.record_batch(
            [
                *(pa.repeat(value, len(sums)) for value in class_key),
                np.arange(len(sums)),
                *sums.T,
            ],
            column_names,
        )
