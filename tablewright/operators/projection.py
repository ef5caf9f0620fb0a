"""Select, rename and cast columns. Unknown column names raise an error instead of being silently ignored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    is_floating_point,
    col,
    cols,
    data_columns,
    numeric_columns,
    nan_to_null_sql,
    quoted,
    require_columns,
    text_columns,
)


def select_columns(
    df: DataFrame, columns: Sequence[str], key: str | None = None
) -> DataFrame:
    """Select the given columns, with the row key first if provided."""
    selected_cols = (
        [key, *(name for name in columns if name != key)] if key else columns
    )
    require_columns(df, selected_cols)
    return df.select(cols(selected_cols))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns."""
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, so two columns can swap names."""
    require_columns(df, new_names)
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def select_by_type(df: DataFrame, key: str | None = None) -> dict[str, DataFrame]:
    """Return ``categorical`` (string), ``non_categorical`` and ``numeric`` projections, each with the row key."""
    categorical_cols = text_columns(df, key)
    columns_by_type = {
        "categorical": categorical_cols,
        "non_categorical": [
            name for name in data_columns(df, key) if name not in categorical_cols
        ],
        "numeric": numeric_columns(df, key),
    }
    return {
        kind: select_columns(df, columns, key)
        for kind, columns in columns_by_type.items()
    }


def truncate_to_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to 64-bit integers, truncating toward zero. Missing values become null."""
    return nan_to_null(df, columns).withColumns(
        {name: col(name).cast("bigint") for name in columns}
    )


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in the given columns (all columns by default)."""
    columns = df.columns if columns is None else columns
    require_columns(df, columns)
    return _replace(
        df,
        {
            name: nan_to_null_sql(df, name)
            for name in columns
            if is_floating_point(df, name)
        },
    )


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    quoted_names = {name: quoted(name) for name in text_columns(df)}
    return _replace(
        df, {name: f"IF({sql} = '', NULL, {sql})" for name, sql in quoted_names.items()}
    )


def _replace(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return (
        df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
        if expressions
        else df
    )
