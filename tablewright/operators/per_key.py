"""Deduplicate or aggregate records to one row per key.

These operators use aggregates rather than window functions, so hot keys are partially aggregated
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols
from tablewright.operators.projection import nan_to_null


def max_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], count: str | None = None
) -> DataFrame:
    """Return the maximum of each column per key, plus a row count column named ``count`` if given.

    The maxima are independent and may come from different rows. Null keys form their own group.
    """
    count_exprs = [F.count("*").alias(count)] if count else []
    max_exprs = [F.max(col(name)).alias(name) for name in columns]
    return (
        nan_to_null(df, [*keys, *columns])
        .groupBy(cols(keys))
        .agg(*count_exprs, *max_exprs)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``, with nulls ranked lowest.

    Ties are broken by the greatest values in the remaining columns, so the result is independent of row order.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    latest_df = (
        nan_to_null(df)
        .groupBy(cols(keys))
        .agg(F.max(F.struct(cols(sort_cols))).alias("_latest"))
    )
    return latest_df.select(*cols(keys), "_latest.*").select(cols(df.columns))
