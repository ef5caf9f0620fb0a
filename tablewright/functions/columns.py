"""Helpers for referencing columns by literal name and treating both NaN and null as missing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Return the column with this literal name."""
    return F.expr(quoted(name))


def cols(names: Iterable[str]) -> list[Column]:
    """Return the columns with these literal names."""
    return [col(name) for name in names]


def number(name: str) -> Column:
    """Cast the column to double and replace NaN with null, since Spark sorts NaN above every number."""
    return F.expr(number_sql(name))


def number_sql(name: str) -> str:
    """Return ``number`` as a SQL string, for expressions too large to build through the Column API."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def double(value: float | None) -> Column:
    """Return a fitted parameter as a double literal, or a null of type double if it is ``None``."""
    return F.expr(double_sql(value))


def double_sql(value: float | None) -> str:
    """Return ``double`` as a full-precision SQL string. Without the cast, Spark would parse it as a decimal."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def is_floating_point(df: DataFrame, name: str) -> bool:
    """Return whether the column has a floating-point type."""
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def nan_to_null_sql(df: DataFrame, name: str) -> str:
    """Return a SQL expression that replaces NaN with null and preserves the column's type."""
    if not is_floating_point(df, name):
        return quoted(name)
    return f"nanvl({quoted(name)}, CAST(NULL AS {df.schema[name].dataType.simpleString()}))"


def is_missing(df: DataFrame, name: str) -> Column:
    """Return true where the column is null or NaN. Empty strings and zeros do not count as missing."""
    return F.expr(f"{nan_to_null_sql(df, name)} IS NULL")


def count_missing(df: DataFrame, names: Sequence[str]) -> Column:
    """Count the missing values per row across the given columns."""
    return F.expr(
        balanced_sum(
            [f"int({nan_to_null_sql(df, name)} IS NULL)" for name in names] or ["0"]
        )
    )


def data_columns(df: DataFrame, key: str | None = None) -> list[str]:
    """Return all column names except the row key, which is never counted, pruned or scaled."""
    return [name for name in df.columns if name != key]


def numeric_columns(df: DataFrame, key: str | None = None) -> list[str]:
    """Return the numeric column names in schema order, excluding the row key."""
    return [
        name
        for name in data_columns(df, key)
        if isinstance(df.schema[name].dataType, NumericType)
    ]


def text_columns(df: DataFrame, key: str | None = None) -> list[str]:
    """Return the string column names in schema order, excluding the row key."""
    return [
        name
        for name in data_columns(df, key)
        if isinstance(df.schema[name].dataType, StringType)
    ]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the columns is absent from the DataFrame."""
    missing_columns = sorted(set(names) - set(df.columns))
    if missing_columns:
        raise ValueError(f"The table lacks these columns: {', '.join(missing_columns)}")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, prefixed with underscores until it collides with no existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum SQL terms as a balanced tree, since a linear chain overflows the analyzer's stack on very wide tables."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"
