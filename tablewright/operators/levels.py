"""Distinct levels and frequency counts of categorical columns. Strings are always compared exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col, nan_to_null_sql, quoted
from tablewright.operators.joins import attach, join_on
from tablewright.operators.reshape import (
    NAME,
    COLUMN_INDEX,
    VALUE,
    melt_levels,
    column_name_from_index,
    pad_with_null_rows,
)
from tablewright.sources.scratch import materialize_summary

LEVEL = "level"

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` and distinct ``level``. Missing values, if any, count as a level."""
    return melt_levels(df, columns).distinct().withColumnRenamed(VALUE, LEVEL)


def value_counts(
    df: DataFrame, column: str, drop_missing: bool = True, ascending: bool = False
) -> DataFrame:
    """Return each value's ``row_count``, ``share`` of the counted rows and ``frequency_rank``, sorted by count.

    Rank 1 is the most frequent value, and equal counts share a rank.
    """
    counts_df = materialize_summary(_count_by_level(df, [column], drop_missing))
    # n rows have fewer than sqrt(2n) distinct counts, so the ranking window stays small at any scale.
    levels_per_count_df = counts_df.groupBy(NAME, "row_count").agg(
        F.count("*").alias("_levels")
    )
    column_window = Window.partitionBy(NAME)
    num_more_frequent = F.sum("_levels").over(
        column_window.orderBy(F.desc("row_count"))
    ) - col("_levels")
    ranks_df = levels_per_count_df.select(
        "row_count",
        (
            col("row_count")
            / F.sum(col("row_count") * col("_levels")).over(column_window)
        ).alias("share"),
        (num_more_frequent + 1).alias("frequency_rank"),
    )
    ranked_df = attach(counts_df.drop(NAME), ranks_df, ["row_count"])
    return ranked_df.orderBy(
        "row_count", VALUE, ascending=[ascending, True]
    ).withColumnRenamed(VALUE, column)


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each level's ``row_count`` and ``percent`` of the column's non-missing values, rounded to two decimals."""
    counts_df = _count_by_level(df, columns, drop_missing=True)
    column_totals_df = counts_df.groupBy(NAME).agg(F.sum("row_count").alias("_total"))
    basis_points = F.rint(col("row_count") / col("_total") * 100 * 100)
    return join_on(counts_df, F.broadcast(column_totals_df), [NAME], "inner").select(
        NAME,
        col(VALUE).alias(LEVEL),
        "row_count",
        (basis_points / 100).alias("percent"),
    )


def approximate_level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-missing count ``n`` and approximate distinct count ``levels``."""
    hashes_sql = ", ".join(
        f"IF({nan_to_null_sql(df, name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        for name in columns
    )
    non_null_df = df.selectExpr(
        f"posexplode(array({hashes_sql})) AS ({COLUMN_INDEX}, {VALUE})"
    ).filter(F.isnotnull(VALUE))
    approx_distinct = F.least(
        F.hll_sketch_estimate(F.hll_sketch_agg(VALUE, _SKETCH_BITS)), F.count(VALUE)
    )
    grouped = pad_with_null_rows(non_null_df, columns).groupBy(COLUMN_INDEX)
    return grouped.agg(
        column_name_from_index(columns),
        F.count(VALUE).alias("n"),
        approx_distinct.alias("levels"),
    ).drop(COLUMN_INDEX)


def _count_by_level(
    df: DataFrame, columns: Sequence[str], drop_missing: bool
) -> DataFrame:
    melted_df = melt_levels(df, columns)
    filtered_df = melted_df.filter(F.isnotnull(VALUE)) if drop_missing else melted_df
    return filtered_df.groupBy(NAME, VALUE).agg(F.count("*").alias("row_count"))
