"""Descriptive statistics of numeric columns, over a whole table or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, number
from tablewright.operators.classes import any_class_names
from tablewright.operators.quantiles import (
    QUARTILES,
    quantiles,
    quantiles_and_moments,
    sketched_quantiles,
)
from tablewright.operators.reshape import (
    NAME,
    COLUMN_INDEX,
    VALUE,
    melt_numbers,
    column_name_from_index,
    pad_with_null_rows,
)

# The standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.96


@any_class_names
def moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``min_value`` and ``max_value`` per group and column in one pass."""
    long_df = melt_numbers(df, columns, by)
    grouped = (
        long_df
        if by
        else pad_with_null_rows(long_df.filter(F.isnotnull(VALUE)), columns)
    ).groupBy(*cols(by), COLUMN_INDEX)
    agg_exprs = _moment_columns(
        F.count(VALUE), F.avg(VALUE), F.stddev_samp(VALUE), F.min(VALUE), F.max(VALUE)
    )
    return grouped.agg(column_name_from_index(columns), *agg_exprs).drop(COLUMN_INDEX)


def merge_moments(
    first: DataFrame, second: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge the ``moments`` of two tables into the moments of their union, without rescanning the source rows."""
    window = Window.partitionBy(cols(keys))
    pooled_mean = F.try_divide(
        F.sum(col("n") * col("mean")).over(window), F.sum("n").over(window)
    )
    partials = first.unionByName(second).withColumn("_pooled", pooled_mean)
    ss_within = F.coalesce((col("n") - 1) * col("std") * col("std"), F.lit(0.0))
    ss_between = (
        col("n") * (col("mean") - col("_pooled")) * (col("mean") - col("_pooled"))
    )
    std = F.sqrt(F.try_divide(F.sum(ss_within + ss_between), F.sum("n") - 1))
    agg_exprs = _moment_columns(
        F.sum("n"), F.max("_pooled"), std, F.min("min_value"), F.max("max_value")
    )
    return partials.groupBy(cols(keys)).agg(*agg_exprs)


@any_class_names
def quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ``p25``, ``p50`` and ``p75`` for each group and column with non-missing values."""
    return quantiles(df, columns, QUARTILES, by).select(
        *cols(by), NAME, *_quartile_columns()
    )


@any_class_names
def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per group and column."""
    return quantiles_and_moments(df, columns, QUARTILES, by).select(
        *cols(by), NAME, *statistic_columns()
    )


def statistic_columns() -> list[Column]:
    """Return the ``describe`` columns for ``quantiles_and_moments`` output. The quartiles must be requested first."""
    *leading_stats, maximum = _unpack_moment_columns()
    return [*leading_stats, *_quartile_columns(), maximum]


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max per column in one pass."""
    approx_df = sketched_quantiles(df, columns, QUARTILES, rank_error)
    return approx_df.select(NAME, "n", "min_value", *_quartile_columns(), "max_value")


def quantile_table(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per column and probability ``p``, with the exact ``quantile_value``, ``n`` and ``mean``."""
    stats_df = quantiles_and_moments(df, columns, probabilities).select(
        NAME, "quantiles", *_unpack_moment_columns()
    )
    exploded_df = stats_df.select(
        "*",
        F.posexplode(F.lit([float(p) for p in probabilities])).alias("_position", "p"),
    )
    return exploded_df.select(
        NAME, "p", F.get("quantiles", "_position").alias("quantile_value"), "n", "mean"
    )


@any_class_names
def rate_by_class(df: DataFrame, flags: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute the mean of each 0/1 column per group, with a normal 95% confidence interval (``ci_low``, ``ci_high``)."""
    return moments(df, flags, by).select(
        *cols(by), NAME, *_rate_columns(col("n"), col("mean"), col("std"))
    )


@any_class_names
def rate_by_class_from_counts(
    df: DataFrame, value: str, count: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``rate_by_class`` from the pre-aggregated ``count`` of each flag ``value`` per group and ``column_name``."""
    n, total, sum_squares = (
        F.sum(col(count) * factor)
        for factor in (1, number(value), number(value) * number(value))
    )
    std = F.sqrt(
        F.try_divide(F.greatest(sum_squares - total * (total / n), F.lit(0.0)), n - 1)
    )
    return df.groupBy(*cols(by), NAME).agg(*_rate_columns(n, total / n, std))


def _rate_columns(n: Column, rate: Column, std: Column) -> list[Column]:
    margin = Z_95 * std / F.sqrt(n)
    return [
        n.alias("n"),
        rate.alias("rate"),
        (rate - margin).alias("ci_low"),
        (rate + margin).alias("ci_high"),
    ]


def _unpack_moment_columns() -> list[Column]:
    return _moment_columns(
        col("n"),
        *(col("moments")[name] for name in ("mean", "std", "min_value", "max_value")),
    )


def _moment_columns(
    n: Column, mean: Column, std: Column, min_value: Column, max_value: Column
) -> list[Column]:
    # Floating-point error from merging partial sums could give a constant column a small nonzero variance.
    is_constant = min_value == max_value
    return [
        n.alias("n"),
        F.when(is_constant, min_value).otherwise(mean).alias("mean"),
        F.when(is_constant & (n > 1), 0.0).otherwise(std).alias("std"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    ]


def _quartile_columns() -> list[Column]:
    return [
        F.get("quantiles", i).alias(name)
        for i, name in enumerate(("p25", "p50", "p75"))
    ]
