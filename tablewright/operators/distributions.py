"""Per-group distribution summaries of numeric columns, for letter-value and violin plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols
from tablewright.operators.classes import any_class_names
from tablewright.operators.describe import moments, statistic_columns
from tablewright.operators.joins import attach, join_on
from tablewright.operators.quantiles import quantiles_and_moments
from tablewright.operators.reshape import (
    NAME,
    COLUMN_INDEX,
    VALUE,
    melt_numbers,
    column_name_from_index,
)
from tablewright.sources.scratch import materialize_summary

# Number of bandwidths by which the KDE grid extends past the min and max.
KDE_CUT = 2
MIN_DENSITY = 1e-30
# Distance in bandwidths at which a Gaussian kernel underflows to zero in double precision.
_KERNEL_CUTOFF = 39


@any_class_names
def letter_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute letter values (nested tail quantiles) per group and column (Hofmann, Wickham and Kafadar, 2017).

    ``level`` 1 spans the quartiles, from ``lower_value`` to ``upper_value``. Each further level halves the tail
    probability, up to level ``floor(log2(n)) - 3``. Every row also includes the group's ``n`` and ``median``.
    """
    return select_letter_values(letter_values_and_statistics(df, columns, by))


@any_class_names
def letter_values_and_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``letter_values`` rows with the ``describe`` statistics, sharing one quantile computation."""
    # The bit length of n equals floor(log2(n)) + 1 and avoids floating-point error.
    depth = "greatest(length(bin(n)) - 4, 1)"
    tail_probs = f"transform(sequence(1, {depth}), level -> pow(0.5, level + 1))"
    probabilities = f"concat(array(0.25D, 0.5D, 0.75D), {tail_probs}, transform({tail_probs}, tail -> 1 - tail))"
    stats_df = quantiles_and_moments(df, columns, probabilities, by)
    return stats_df.withColumn(
        "level", F.explode(F.expr(f"sequence(1, {depth})"))
    ).select(
        *cols(by),
        NAME,
        *statistic_columns(),
        "level",
        F.get("quantiles", 1).alias("median"),
        F.get("quantiles", 2 + col("level")).alias("lower_value"),
        F.get("quantiles", F.expr(f"2 + {depth} + level")).alias("upper_value"),
    )


def select_letter_values(combined_df: DataFrame) -> DataFrame:
    """Extract the ``letter_values`` result from the output of ``letter_values_and_statistics``."""
    group_cols = cols(combined_df.columns[: combined_df.columns.index(NAME)])
    return combined_df.filter("n > 0").select(
        NAME, *group_cols, "level", "n", "median", "lower_value", "upper_value"
    )


def select_statistics(combined_df: DataFrame) -> DataFrame:
    """Extract the ``describe`` result from the output of ``letter_values_and_statistics``."""
    return combined_df.filter("level = 1").drop(
        "level", "median", "lower_value", "upper_value"
    )


def with_overall_mean(
    summary_df: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each column's ``overall_mean``, computed over all rows of ``df``, to a per-group summary."""
    column_means = moments(df, columns).select(NAME, col("mean").alias("overall_mean"))
    return join_on(summary_df, F.broadcast(column_means), [NAME], "left")


@any_class_names
def density_curves(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    points: int = 100,
    known_statistics: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact Gaussian kernel ``density`` estimate at evenly spaced ``x``, per group and column.

    The ``bandwidth`` follows Scott's rule. Groups with fewer than two distinct values are omitted.
    Pass the per-group ``describe`` output as ``known_statistics`` to avoid recomputing it.
    """
    if points < 2:
        raise ValueError("A curve needs at least two points")
    keys = [NAME, *by]
    stats_df = (
        moments(df, columns, by) if known_statistics is None else known_statistics
    )
    kde_params = materialize_summary(
        _build_kde_grid(stats_df.toDF(*by, *stats_df.columns[len(by) :]), keys, points)
    )
    values = melt_numbers(df, columns, by).filter(F.isnotnull(VALUE))
    counts = values.groupBy(*cols(by), COLUMN_INDEX, VALUE).agg(
        column_name_from_index(columns), F.count("*").alias("count")
    )

    kernel_radius = col("bandwidth") * _KERNEL_CUTOFF
    first_point = F.greatest(
        F.floor((col(VALUE) - kernel_radius - col("_first_x")) / col("_step")), F.lit(0)
    )
    last_point = F.least(
        F.ceil((col(VALUE) + kernel_radius - col("_first_x")) / col("_step")),
        F.lit(points - 1),
    )
    x = col("_first_x") + col("point") * col("_step")
    z = (x - col(VALUE)) / col("bandwidth")
    kernel_sums = (
        attach(counts, kde_params, keys, "inner")
        .withColumn("point", _explode_range(first_point, last_point))
        .groupBy(*cols(keys), "point")
        .agg(F.sum(col("count") * F.exp(-z * z / 2)).alias("_mass"))
    )

    grid = kde_params.withColumn("point", _explode_range(F.lit(0), F.lit(points - 1)))
    density = col("_mass") / (col("n") * col("bandwidth") * math.sqrt(2 * math.pi))
    return join_on(grid, kernel_sums, [*keys, "point"], "left").select(
        *cols(keys),
        "point",
        "n",
        "bandwidth",
        x.alias("x"),
        F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )


def _build_kde_grid(stats_df: DataFrame, keys: Sequence[str], points: int) -> DataFrame:
    bandwidth = col("std") * F.pow("n", F.lit(-0.2))
    first_x = col("min_value") - KDE_CUT * bandwidth
    last_x = col("max_value") + KDE_CUT * bandwidth
    return stats_df.filter(col("std") > 0).select(
        *cols(keys),
        "n",
        bandwidth.alias("bandwidth"),
        first_x.alias("_first_x"),
        ((last_x - first_x) / (points - 1)).alias("_step"),
    )


def _explode_range(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first.cast("int"), last.cast("int")))
