"""Exact quantiles and single-pass approximate quantiles.

Spark's built-in ``percentile`` collects all distinct values of a group in one task. The exact quantiles here
look up only the two neighboring values, which takes several scans. Materialize expensive inputs with ``pin`` first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import cols, double_sql, number_sql, require_columns
from tablewright.functions.predicates import all_not_missing
from tablewright.operators.classes import any_class_names
from tablewright.operators.order_statistics import values_at_ranks
from tablewright.operators.reshape import (
    NAME,
    COLUMN_INDEX,
    VALUE,
    melt_numbers,
    column_name_from_index,
    pad_with_null_rows,
)

QUARTILES = (0.25, 0.5, 0.75)

# A column's per-partition sketches are first merged into this many groups, so no single task receives all of them.
SKETCH_GROUPS = 1_024
MIN_RANK_ERROR = 0.0002

# Linear interpolation at fractional position i. Interpolating from the nearer neighbor matches pandas to the
# last digit, which matters for values exactly on an outlier fence.
_INTERPOLATION_SQL = """
    CASE WHEN i - floor(i) < 0.5
        THEN value_at[floor(i)] + (value_at[ceil(i)] - value_at[floor(i)]) * (i - floor(i))
        ELSE value_at[ceil(i)] - (value_at[ceil(i)] - value_at[floor(i)]) * (ceil(i) - i)
    END
"""


@any_class_names
def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] | str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles, linearly interpolated at the zero-based sorted position ``(n - 1) * p``.

    Returns the ``by`` columns, ``column_name``, ``n`` and the array ``quantiles`` for each group and column
    that has values. ``probabilities`` may be a SQL array expression in terms of ``n``.
    """
    return (
        quantiles_and_moments(df, columns, probabilities, by)
        .filter("n > 0")
        .drop("moments")
    )


def quantiles_and_moments(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] | str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``quantiles`` and ``moments`` in the same scans, including groups and columns with no values."""
    require_columns(df, columns)
    value_exprs = {name: number_sql(name) for name in columns}
    probs_sql = (
        probabilities
        if isinstance(probabilities, str)
        else _probabilities_sql(probabilities)
    )
    positions_sql = f"transform({probs_sql}, p -> (n - 1) * p)"
    neighbor_ranks_sql = (
        f"flatten(transform({positions_sql}, i -> array(floor(i), ceil(i))))"
    )
    order_stats_df = values_at_ranks(
        df.filter(all_not_missing(df, by)), value_exprs, neighbor_ranks_sql, by
    )
    interpolated = F.expr(
        f"transform({positions_sql}, i -> {_INTERPOLATION_SQL}) AS quantiles"
    )
    return order_stats_df.select(*cols(by), NAME, "n", "moments", interpolated)


def sketched_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles in one pass with a KLL sketch (Karnin, Lang and Liberty, 2016).

    Each estimate is an input value whose rank is off by at most ``rank_error * n``, and may differ between runs.
    Returns ``column_name``, the exact ``n``, ``min_value`` and ``max_value``, and the array ``quantiles``.
    """
    if not MIN_RANK_ERROR <= rank_error < 1:
        raise ValueError(
            f"rank_error must lie between {MIN_RANK_ERROR} and 1; use exact quantiles below that"
        )
    # At this sketch size, rank_error corresponds to seven standard deviations of the estimation error.
    sketch_size = math.ceil(8 / rank_error)
    values_df = pad_with_null_rows(
        melt_numbers(df, columns).filter(F.isnotnull(VALUE)), columns
    )
    grouped = values_df.withColumn(
        "_group", F.spark_partition_id() % SKETCH_GROUPS
    ).groupBy(COLUMN_INDEX, "_group")
    sketches_df = grouped.agg(
        F.count(VALUE),
        F.min(VALUE),
        F.max(VALUE),
        F.kll_sketch_agg_double(VALUE, sketch_size),
    )
    partials_df = sketches_df.toDF(COLUMN_INDEX, "_group", "n", "low", "high", "kll")
    merged_sketch = F.kll_merge_agg_double("kll", sketch_size)
    estimates = F.kll_sketch_get_quantile_double(
        merged_sketch, F.expr(_probabilities_sql(probabilities))
    )
    summary_df = partials_df.groupBy(COLUMN_INDEX).agg(
        column_name_from_index(columns),
        F.sum("n").alias("n"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        F.when(F.sum("n") > 0, estimates).alias("quantiles"),
    )
    return summary_df.drop(COLUMN_INDEX)


def fit_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float | None = None,
) -> dict[str, list[float | None]]:
    """Collect quantiles by column name for use as model parameters. Exact unless ``rank_error`` is given."""
    if rank_error is None:
        quantiles_df = quantiles(df, columns, probabilities)
    else:
        quantiles_df = sketched_quantiles(df, columns, probabilities, rank_error)
    quantiles_by_column = dict(quantiles_df.select(NAME, "quantiles").collect())
    return {
        name: quantiles_by_column.get(name) or [None] * len(probabilities)
        for name in columns
    }


def _probabilities_sql(probabilities: Sequence[float]) -> str:
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Give at least one probability, each between 0 and 1")
    return f"array({', '.join(map(double_sql, probabilities))})"
