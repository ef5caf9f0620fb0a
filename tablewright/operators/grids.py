"""Equal-width bin counts for histograms, scatter plots and pair plots.

Where ``bins`` accepts a fitted ``EqualWidthBins``, passing one avoids the scan that computes the column ranges.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, double
from tablewright.functions.predicates import all_not_missing
from tablewright.operators.binning import EqualWidthBins
from tablewright.operators.reshape import (
    NAME,
    COLUMN_INDEX,
    VALUE,
    melt_numbers,
    column_name_from_index,
)

AXES = "xyz"
# Offset of each bin edge from the start of the bin, in bin widths.
_EDGE_OFFSETS = {"start": 0, "end": 1}


def histogram_arrays(
    df: DataFrame, columns: Sequence[str], bins: int | EqualWidthBins = 10
) -> DataFrame:
    """Return the range (``low``, ``high``) and the ``histogram`` array of bin counts for each non-empty column."""
    binner = _resolve_bins(bins, df, columns)
    bounds = zip(*(binner.ranges.get(name, (None, None)) for name in columns))
    low, high = (F.get(F.array(*map(double, bound)), COLUMN_INDEX) for bound in bounds)
    values = melt_numbers(df, columns).filter(F.isnotnull(VALUE))
    counts = values.groupBy(
        COLUMN_INDEX, binner.index_between(col(VALUE), low, high).alias("bin")
    ).count()
    count_by_bin = F.map_from_entries(F.collect_list(F.struct("bin", "count")))
    dense_counts = F.transform(
        F.sequence(F.lit(0), F.lit(binner.bins - 1)),
        lambda i: F.coalesce(count_by_bin[i], F.lit(0)),
    )
    agg_exprs = (
        column_name_from_index(columns),
        low.alias("low"),
        high.alias("high"),
        dense_counts.alias("histogram"),
    )
    return counts.groupBy(COLUMN_INDEX).agg(*agg_exprs).drop(COLUMN_INDEX)


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Return ``bin_start``, ``bin_end`` and ``row_count`` per column and ``bin``, including empty bins."""
    exploded_df = histogram_arrays(df, columns, bins).select(
        "*", F.posexplode("histogram").alias("bin", "row_count")
    )
    start, end = (
        col("low") + edge * (col("high") - col("low")) / bins
        for edge in (col("bin"), col("bin") + 1)
    )
    return exploded_df.select(
        NAME, "bin", start.alias("bin_start"), end.alias("bin_end"), "row_count"
    )


def scatter_grid(
    df: DataFrame,
    axes: Sequence[str],
    bins: int,
    by: Sequence[str] = (),
    edges: bool = False,
) -> DataFrame:
    """Bin up to three columns into a grid and return the ``row_count`` of each non-empty cell, per group.

    Rows with a missing group key or axis value are excluded. All groups share the same grid. Cells are identified
    by ``x_bin`` and so on. Setting ``edges`` adds bin edges such as ``x_start`` and ``x_end`` in the column's units.
    """
    if not 1 <= len(axes) <= len(AXES):
        raise ValueError(f"A grid has between 1 and {len(AXES)} axes")
    valid_df = df.filter(all_not_missing(df, [*by, *axes]))
    binner = EqualWidthBins.fit(valid_df, axes, bins)
    bin_cols = [
        binner.index(name).alias(f"{axis}_bin") for axis, name in zip(AXES, axes)
    ]
    counts = valid_df.groupBy(*cols(by), *bin_cols).agg(F.count("*").alias("row_count"))
    for axis, name in zip(AXES, axes if edges else ()):
        edge_cols = {
            f"{axis}_{side}": binner.position(name, col(f"{axis}_bin") + offset)
            for side, offset in _EDGE_OFFSETS.items()
        }
        counts = counts.withColumns(edge_cols)
    return counts


def pair_grid(
    df: DataFrame,
    columns: Sequence[str],
    bins: int | EqualWidthBins = 10,
    by: Sequence[str] = (),
    against: str | None = None,
    edges: bool = False,
) -> DataFrame:
    """Compute a ``scatter_grid`` per group for each pair of columns, or for each column paired with ``against``.

    Pairing a column with itself gives its histogram. Missing values are excluded pairwise,
    and each column uses the same bins in all pairs.
    """
    if against:
        axes, pairs = [*columns, against], [
            (i, len(columns)) for i in range(len(columns))
        ]
    else:
        axes, pairs = list(columns), list(
            itertools.combinations_with_replacement(range(len(columns)), 2)
        )

    valid_df = df.filter(all_not_missing(df, by))
    binner = _resolve_bins(bins, valid_df, axes)
    binned_df = valid_df.select(
        *cols(by),
        *(binner.index(name).alias(f"_bin_{i}") for i, name in enumerate(axes)),
    )
    stack_args = ", ".join(f"{x}, {y}, _bin_{x}, _bin_{y}" for x, y in pairs)
    stack_expr = F.expr(f"stack({len(pairs)}, {stack_args}) AS (_x, _y, x_bin, y_bin)")
    stacked_df = binned_df.select(*cols(by), stack_expr).dropna(
        subset=["x_bin", "y_bin"]
    )
    counts = stacked_df.groupBy(*cols(by), "_x", "_y", "x_bin", "y_bin").agg(
        F.count("*").alias("row_count")
    )
    name_cols = [
        F.get(F.lit(axes), index_col).alias(name)
        for index_col, name in (("_x", "x_column"), ("_y", "y_column"))
    ]

    def build_edge_column(axis: str, side: str) -> Column:
        edge_by_column = F.array(
            *(
                binner.position(name, col(f"{axis}_bin") + _EDGE_OFFSETS[side])
                for name in axes
            )
        )
        return F.get(edge_by_column, f"_{axis}").alias(f"{axis}_{side}")

    edge_cols = [
        build_edge_column(axis, side)
        for axis in "xy"
        for side in _EDGE_OFFSETS
        if edges
    ]
    return counts.select(
        *name_cols, *cols(by), "x_bin", "y_bin", *edge_cols, "row_count"
    )


def _resolve_bins(
    bins: int | EqualWidthBins, df: DataFrame, columns: Sequence[str]
) -> EqualWidthBins:
    return (
        bins
        if isinstance(bins, EqualWidthBins)
        else EqualWidthBins.fit(df, columns, bins)
    )
