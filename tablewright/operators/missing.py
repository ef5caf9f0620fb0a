"""Profile missing values, drop sparse columns and rows, and impute the remaining missing values.

A value is missing if it is null or NaN. The row ``key`` column is never counted or dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    col,
    cols,
    data_columns,
    is_missing,
    count_missing,
    number,
    nan_to_null_sql,
    require_columns,
)
from tablewright.functions.predicates import all_not_missing
from tablewright.functions.scalars import percent
from tablewright.operators.joins import join_on
from tablewright.operators.projection import nan_to_null, select_columns
from tablewright.operators.quantiles import fit_quantiles
from tablewright.operators.ranking import sort_rows
from tablewright.operators.reshape import NAME
from tablewright.sources.scratch import pin


def missing_by_column(
    df: DataFrame, key: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count``, ``missing`` and ``percent_missing`` per column, optionally grouped.

    Rows with a missing grouping key form their own group. Supports streaming DataFrames.
    """
    columns = data_columns(df, key)
    counts_df = (
        nan_to_null(df, by).groupBy(cols(by)).agg(*_row_and_value_counts(df, columns))
    )
    long_df = counts_df.select(
        "*",
        F.explode(F.map_from_arrays(F.lit(columns), "_present")).alias(NAME, "present"),
    )
    missing = col("row_count") - col("present")
    missing_pct = percent(missing, col("row_count"))
    return long_df.select(
        *cols(by),
        NAME,
        "row_count",
        missing.alias("missing"),
        missing_pct.alias("percent_missing"),
    )


def is_mostly_missing(max_percent: float = 50) -> Column:
    """Return a predicate on ``missing_by_column`` output: the missing percentage exceeds ``max_percent``."""
    return col("missing") * 100 > col("row_count") * max_percent


def table_profile(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return the table's shape, with each column's ``data_type`` and its non-missing and missing counts."""
    columns = data_columns(df, key)
    dtypes = F.map_from_arrays(
        F.lit(columns),
        F.lit([df.schema[name].dataType.simpleString() for name in columns]),
    )
    return missing_by_column(df, key).select(
        NAME,
        dtypes[col(NAME)].alias("data_type"),
        "row_count",
        F.lit(len(columns)).alias("column_count"),
        (col("row_count") - col("missing")).alias("present"),
        "missing",
        "percent_missing",
    )


def missing_flags(df: DataFrame, key: str) -> DataFrame:
    """Return a ``<column>_missing`` flag per column, plus ``any_missing`` and ``missing_count``, for each row."""
    columns = data_columns(df, key)
    flags = [is_missing(df, name).alias(f"{name}_missing") for name in columns]
    count = count_missing(df, columns)
    return df.select(
        col(key), *flags, (count > 0).alias("any_missing"), count.alias("missing_count")
    )


def missing_distribution(df: DataFrame, key: str | None = None) -> DataFrame:
    """Count rows (``num_rows``) by their number and percentage of missing columns."""
    columns = data_columns(df, key)
    return _count_rows_by_missing_count(
        df.select(count_missing(df, columns).alias("num_cols_missing")), len(columns)
    )


def missing_distribution_by_row(df: DataFrame, key: str) -> DataFrame:
    """Join each row to its ``missing_distribution`` entry, most complete rows first. Scans the input once."""
    columns = data_columns(df, key)
    counts_df = pin(
        df.select(col(key), count_missing(df, columns).alias("num_cols_missing"))
    )
    # Safe to broadcast: the distribution has at most len(columns) + 1 rows.
    distribution_df = F.broadcast(_count_rows_by_missing_count(counts_df, len(columns)))
    return sort_rows(
        join_on(counts_df, distribution_df, ["num_cols_missing"], "left"),
        ["num_cols_missing"],
        key,
    )


def row_completeness(df: DataFrame, key: str) -> DataFrame:
    """Return ``column_count``, the non-missing count ``present`` and the ``missing_columns`` names for each row."""
    columns = data_columns(df, key)
    missing_names = F.array(
        *(F.when(is_missing(df, name), name) for name in columns)
    ).cast("array<string>")
    missing_df = df.select(
        col(key), F.array_compact(missing_names).alias("missing_columns")
    )
    present = len(columns) - F.array_size("missing_columns")
    return missing_df.select(
        col(key),
        F.lit(len(columns)).alias("column_count"),
        present.alias("present"),
        "missing_columns",
    )


def find_sparse_columns(
    df: DataFrame, columns: Sequence[str], max_missing: float
) -> list[str]:
    """Return the columns with fewer than ``(1 - max_missing) * row_count`` non-missing values."""
    row_count, non_missing_counts = _count_non_missing(df, columns)
    return [
        name
        for name in columns
        if non_missing_counts[name] < (1 - max_missing) * row_count
    ]


def is_dense_row(df: DataFrame, columns: Sequence[str], max_missing: float) -> Column:
    """Return a predicate for rows whose fraction of non-missing columns is at least ``1 - max_missing``."""
    return len(columns) - count_missing(df, columns) >= (1 - max_missing) * len(columns)


def drop_sparse(
    df: DataFrame,
    key: str | None,
    max_missing_in_column: float,
    max_missing_in_row: float,
) -> DataFrame:
    """Drop columns, then rows, whose fraction of missing values exceeds the given threshold."""
    _validate_fractions(max_missing_in_column, max_missing_in_row)
    pruned_df = df.drop(
        *find_sparse_columns(df, data_columns(df, key), max_missing_in_column)
    )
    return pruned_df.filter(
        is_dense_row(pruned_df, data_columns(pruned_df, key), max_missing_in_row)
    )


def filter_by_completeness(
    df: DataFrame,
    key: str | None,
    min_present_in_column: float = 0.5,
    min_present_in_row: float = 0.7,
) -> DataFrame:
    """Keep columns, then rows, that meet a minimum fraction of non-missing values.

    Unlike in ``drop_sparse``, both thresholds are rounded to integer counts (round half to even).
    """
    _validate_fractions(min_present_in_column, min_present_in_row)
    row_count, non_missing_counts = _count_non_missing(df, data_columns(df, key))
    dense_cols = [
        name
        for name, count in non_missing_counts.items()
        if count >= round(min_present_in_column * row_count)
    ]
    is_dense = len(dense_cols) - count_missing(df, dense_cols) >= round(
        min_present_in_row * len(dense_cols)
    )
    return select_columns(df, dense_cols, key).filter(is_dense)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column."""
    return df.filter(all_not_missing(df, df.columns))


def fill_constant(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Fill missing values with a constant per column. A float widens an integer column instead of being truncated."""
    fill_exprs = {
        name: F.coalesce(col(name), F.lit(value)) for name, value in fill_values.items()
    }
    return nan_to_null(df, list(fill_values)).withColumns(fill_exprs)


@dataclass(frozen=True)
class MedianFill:
    """Imputes missing values with each column's exact median. Columns with no values at fit time are not imputed."""

    medians: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MedianFill:
        """Compute the median of each column."""
        return cls(
            {
                name: median
                for name, (median,) in fit_quantiles(df, columns, [0.5]).items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values in the fitted columns."""
        return fill_constant(df, self.medians)


@dataclass(frozen=True)
class TypicalFill:
    """Imputes continuous columns with their ``means``, and categorical, count and text columns with their ``modes``.

    Ties for the mode resolve to the smallest value. Columns with no values at fit time are not imputed.
    """

    means: dict[str, float | None]
    modes: dict[str, object]

    @classmethod
    def fit(
        cls, df: DataFrame, by_mean: Sequence[str] = (), by_mode: Sequence[str] = ()
    ) -> TypicalFill:
        """Compute all means in one scan and all modes in another. Partial aggregation avoids skew from hot keys."""
        require_columns(df, [*by_mean, *by_mode])
        if overlap := set(by_mean) & set(by_mode):
            raise ValueError(
                f"Choose either the mean or the mode for {', '.join(sorted(overlap))}"
            )
        means = (
            df.agg(*(F.avg(number(name)) for name in by_mean)).first()
            if by_mean
            else ()
        )
        return cls(
            dict(zip(by_mean, means)),
            dict(zip(by_mode, _compute_modes(df, by_mode) if by_mode else ())),
        )

    def transform(self, df: DataFrame, count: str | None = None) -> DataFrame:
        """Impute the fitted columns. If ``count`` is given, add a column of that name counting imputed values per row."""
        fill_values = self.means | self.modes
        if count:
            df = df.withColumn(
                count,
                count_missing(
                    df,
                    [name for name, value in fill_values.items() if value is not None],
                ),
            )
        return fill_constant(df, fill_values)


def _compute_modes(df: DataFrame, columns: Sequence[str]) -> Sequence[object]:
    """Compute each column's mode in one pass, using grouping sets to preserve the column types."""
    aliases = [f"x{i}" for i in range(len(columns))]
    values_df = df.selectExpr(*(nan_to_null_sql(df, name) for name in columns)).toDF(
        *aliases
    )
    counts_df = values_df.groupingSets([[name] for name in aliases], *aliases).agg(
        (-F.count("*")).alias("rarity")
    )
    return counts_df.agg(
        *(
            F.min(F.when(F.isnotnull(name), F.struct("rarity", name)))[name]
            for name in aliases
        )
    ).first()


def _count_rows_by_missing_count(df: DataFrame, column_count: int) -> DataFrame:
    missing_pct = percent(col("num_cols_missing"), F.lit(column_count))
    return df.groupBy("num_cols_missing").agg(
        missing_pct.alias("pct_cols_missing"), F.count("*").alias("num_rows")
    )


def _row_and_value_counts(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    counts_sql = ", ".join(f"count({nan_to_null_sql(df, name)})" for name in columns)
    return [F.count("*").alias("row_count"), F.expr(f"array({counts_sql}) AS _present")]


def _count_non_missing(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, int]]:
    require_columns(df, columns)
    [(row_count, non_missing_counts)] = df.agg(
        *_row_and_value_counts(df, columns)
    ).collect()
    return row_count, dict(zip(columns, non_missing_counts))


def _validate_fractions(*fractions: float) -> None:
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError("Shares must lie between 0 and 1")
