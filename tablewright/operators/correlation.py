"""Single-pass pairwise Pearson correlations and least-squares regressions for many columns.

Missing values are excluded pairwise. With SQL aggregates, 40 columns would need thousands of
aggregation buffers, exceeding Spark's codegen limits. Instead, each task uses matrix products to
reduce its Arrow batches to one set of moments per pair, and Spark merges the partial results by pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col, quoted, require_columns

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A centered sum of squares below this fraction of the uncentered sum indicates catastrophic cancellation.
_CANCELLATION_LIMIT = 1e-4

_TASK_SCHEMA = """
    pair bigint, n bigint, origin_x double, origin_y double, offset_x double, offset_y double,
    sxx double, syy double, sxy double
"""


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``correlation`` for every ordered column pair. The correlation is null if either is constant."""
    r = F.try_divide(col("sxy"), F.sqrt("sxx") * F.sqrt("syy"))
    clamped = F.when(
        (F.abs(r) > 1) | (col("x_column") == col("y_column")), F.signum(r)
    ).otherwise(r)
    return pair_moments(df, columns).select(
        "x_column", "y_column", "n", clamped.alias("correlation")
    )


def pair_regression(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Regress y on x for every ordered pair of distinct columns, returning ``n``, ``slope`` and ``intercept``."""
    slope = F.try_divide(col("sxy"), col("sxx"))
    intercept = col("mean_y") - slope * col("mean_x")
    pairs = pair_moments(df, columns).filter(col("x_column") != col("y_column"))
    return pairs.select(
        "x_column", "y_column", "n", slope.alias("slope"), intercept.alias("intercept")
    )


def pair_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n``, ``mean_x``, ``mean_y`` and the centered sums ``sxx``, ``syy`` and ``sxy`` per ordered pair.

    The centered sums are exactly zero for a column that is constant over the pair's complete rows.
    """
    require_columns(df, columns)
    num_columns = len(columns)
    values = df.selectExpr(
        *(f"double({quoted(name)}) AS x{i}" for i, name in enumerate(columns))
    )
    partition_moments = values.mapInArrow(_compute_partition_moments, _TASK_SCHEMA)
    all_pairs = df.sparkSession.range(
        0, num_columns * num_columns, numPartitions=1
    ).toDF("pair")
    partials = partition_moments.unionByName(all_pairs, allowMissingColumns=True)

    window = Window.partitionBy("pair")
    origins = {f"common_{axis}": F.min(f"origin_{axis}").over(window) for axis in "xy"}
    offsets = {
        f"offset_{axis}": F.expr(f"origin_{axis} - common_{axis} + offset_{axis}")
        for axis in "xy"
    }
    pooled = {
        f"pooled_{axis}": F.sum(F.expr(f"n * offset_{axis}")).over(window)
        / F.sum("n").over(window)
        for axis in "xy"
    }
    partials = partials.withColumns(origins).withColumns(offsets).withColumns(pooled)
    dx = col("offset_x") - col("pooled_x")
    dy = col("offset_y") - col("pooled_y")
    column_names = F.lit(list(columns))
    return (
        partials.groupBy("pair")
        .agg(
            column_names[F.floor(col("pair") / num_columns)].alias("x_column"),
            column_names[col("pair") % num_columns].alias("y_column"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
            F.max(col("common_x") + col("pooled_x")).alias("mean_x"),
            F.max(col("common_y") + col("pooled_y")).alias("mean_y"),
            F.sum(col("sxx") + col("n") * dx * dx).alias("sxx"),
            F.sum(col("syy") + col("n") * dy * dy).alias("syy"),
            F.sum(col("sxy") + col("n") * (dx * dy)).alias("sxy"),
        )
        .drop("pair")
    )


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry [i, j] describes column i over the rows where column j is also non-missing.

    The mean is stored as an ``offset`` from ``origin``, a value taken from the column. This preserves precision
    for large values with a small variance, and makes the deviations of a constant column exactly zero.
    """

    n: np.ndarray
    origin: np.ndarray
    offset: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = (_compute_batch_moments(batch) for batch in batches if len(batch))
    first = next(moments, None)
    if first is None:
        return
    n, origin, offset, squares, products = reduce(_merge_moments, moments, first)
    matrices = {
        "n": n.astype(np.int64),
        "origin_x": origin,
        "origin_y": origin.T,
        "offset_x": offset,
        "offset_y": offset.T,
        "sxx": squares,
        "syy": squares.T,
        "sxy": products,
    }
    yield pa.record_batch(
        {
            "pair": np.flatnonzero(n),
            **{name: matrix[n > 0] for name, matrix in matrices.items()},
        }
    )


def _compute_batch_moments(batch: pa.RecordBatch) -> _Moments:
    values = np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    is_valid = ~np.isnan(values)
    mask = is_valid.astype(np.float64)
    first_values = np.nan_to_num(
        np.take_along_axis(values, is_valid.argmax(axis=1)[:, None], axis=1)
    )
    shifted = np.where(is_valid, values - first_values, 0.0)

    n = mask @ mask.T
    sums = shifted @ mask.T
    raw_squares = (shifted * shifted) @ mask.T
    origin = first_values.repeat(len(values), axis=1)
    offset = sums / np.maximum(n, 1)
    squares = raw_squares - sums * offset
    products = shifted @ shifted.T - n * (offset * offset.T)

    # Pairs with values far from the origin lose precision. Recompute them relative to their first complete row.
    is_unstable = squares < _CANCELLATION_LIMIT * raw_squares
    for i, j in np.argwhere(np.triu(is_unstable | is_unstable.T)):
        pair_values = values[[i, j]][:, is_valid[i] & is_valid[j]]
        pair_shifted = pair_values - pair_values[:, :1]
        x, y = pair_shifted - pair_shifted.mean(axis=1, keepdims=True)
        symmetric_idx = ([i, j], [j, i])
        origin[symmetric_idx], offset[symmetric_idx] = pair_values[
            :, 0
        ], pair_shifted.mean(axis=1)
        squares[symmetric_idx], products[symmetric_idx] = (x @ x, y @ y), x @ y
    return _Moments(n, origin, offset, squares, products)


def _merge_moments(a: _Moments, b: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1983)."""
    n = a.n + b.n
    weight_b = b.n / np.maximum(n, 1)
    origin = np.where(a.n > 0, a.origin, b.origin)
    delta = b.origin - origin + b.offset - a.offset
    return _Moments(
        n,
        origin,
        a.offset + delta * weight_b,
        a.squares + b.squares + delta * delta * (a.n * weight_b),
        a.products + b.products + delta * delta.T * (a.n * weight_b),
    )
