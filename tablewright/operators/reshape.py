"""Reshape DataFrames between wide and long format.

Most summaries unpivot their columns first. The source column then becomes another grouping key, so the
number of Spark jobs does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, number_sql, quoted, require_columns
from tablewright.functions.predicates import all_not_missing
from tablewright.operators.projection import nan_to_null

NAME = "column_name"
VALUE = "value"
COLUMN_INDEX = "_place"


def melt(
    df: DataFrame,
    columns: Sequence[str],
    ids: Sequence[str] = (),
    name: str = NAME,
    value: str = VALUE,
) -> DataFrame:
    """Unpivot ``columns`` into rows holding the ``ids``, the column name and its value. Null values are kept."""
    return nan_to_null(df, [*ids, *columns]).unpivot(
        cols(ids), cols(columns), name, value
    )


def to_matrix(
    long_df: DataFrame,
    row: str,
    column: str,
    value: str,
    levels: list[str] | None = None,
) -> DataFrame:
    """Pivot a crosstab or correlation table for display, with one column per level of ``column``.

    Passing ``levels`` fixes the output columns and their order, and avoids a scan for distinct values.
    """
    cells_df = long_df.select(
        col(row), col(column).alias("_column"), col(value).alias("_cell")
    )
    return (
        cells_df.groupBy(col(row))
        .pivot("_column", levels)
        .agg(F.max("_cell"))
        .orderBy(col(row))
    )


def melt_numbers(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns as doubles, to aggregate per group and column. Rows with a missing ``by`` key are dropped.

    Each value is tagged with its column's index in the list (``_place``), which is much cheaper to group by
    than a name. Use ``column_name_from_index`` to restore the names after aggregating.
    """
    require_columns(df, columns)
    explode_sql = f"posexplode(array({', '.join(map(number_sql, columns))})) AS ({COLUMN_INDEX}, {VALUE})"
    return df.filter(all_not_missing(df, by)).selectExpr(*map(quoted, by), explode_sql)


def column_name_from_index(columns: Sequence[str]) -> Column:
    """Return an expression that maps the ``_place`` index to its ``column_name``."""
    return F.get(F.lit(list(columns)), COLUMN_INDEX).alias(NAME)


def melt_levels(
    df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns, casting their values to string if the column types differ."""
    normalized_df = nan_to_null(df, [*ids, *columns])
    has_mixed_types = len({df.schema[name].dataType for name in columns}) > 1
    value_cols = [
        col(name).cast("string").alias(name) if has_mixed_types else col(name)
        for name in columns
    ]
    return normalized_df.unpivot(cols(ids), value_cols, NAME, VALUE)


def pad_with_null_rows(long_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append a null row for each column, so that per-column aggregations include columns with no rows."""
    index_df = long_df.sparkSession.range(0, len(columns), numPartitions=1).selectExpr(
        f"int(id) AS {COLUMN_INDEX}"
    )
    padding_df = (
        index_df
        if COLUMN_INDEX in long_df.columns
        else index_df.select(column_name_from_index(columns))
    )
    return long_df.unionByName(padding_df, allowMissingColumns=True)
