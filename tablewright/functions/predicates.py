"""Filter predicates that treat NaN as missing and compare raw columns to allow predicate pushdown."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.functions.columns import (
    is_floating_point,
    col,
    quoted,
    require_columns,
)


def is_in(name: str, values: Iterable[object]) -> Column:
    """Match rows where the column equals one of the values."""
    return col(name).isin(list(values))


def is_above(name: str, threshold: float) -> Column:
    """Match rows where the column is strictly greater than the threshold. Missing values do not match."""
    return (col(name) > threshold) & ~F.isnan(col(name))


def is_below(name: str, threshold: float) -> Column:
    """Match rows where the column is strictly less than the threshold. Missing values do not match."""
    return col(name) < threshold


def is_at_most_or_missing(name: str, threshold: float) -> Column:
    """Match rows where the column is null, NaN, or less than or equal to the threshold."""
    return (col(name) <= threshold) | F.isnull(col(name)) | F.isnan(col(name))


def all_not_missing(df: DataFrame, names: Sequence[str]) -> Column:
    """Match rows where none of the columns is null or NaN."""
    require_columns(df, names)
    not_null = [f"{quoted(name)} IS NOT NULL" for name in names]
    not_nan = [
        f"NOT isnan({quoted(name)})" for name in names if is_floating_point(df, name)
    ]
    return F.expr(" AND ".join([*not_null, *not_nan]) or "true")


def is_in_year(df: DataFrame, name: str, year: int) -> Column:
    """Match dates and timestamps in the given year, or date strings that start with it."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, StringType):
        return col(name).startswith(str(year))
    start, end = (
        F.lit(datetime.date(y, 1, 1)).cast(data_type) for y in (year, year + 1)
    )
    return (col(name) >= start) & (col(name) < end)
