"""Outlier detection with Tukey's fences: bounds set a multiple of the interquartile range (IQR) beyond the quartiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, double, number, require_columns
from tablewright.operators.describe import quartiles
from tablewright.operators.joins import join_on
from tablewright.operators.quantiles import fit_quantiles
from tablewright.operators.reshape import (
    NAME,
    COLUMN_INDEX,
    VALUE,
    melt_numbers,
    column_name_from_index,
    pad_with_null_rows,
)

# IQR multipliers for mild and extreme outliers.
INNER_FENCE_MULTIPLIER = 1.5
OUTER_FENCE_MULTIPLIER = 3.0


@dataclass(frozen=True)
class Fences:
    """Tukey's fences for one column. If the column had no values, they are undefined and match no rows."""

    p25: float | None
    p75: float | None
    multiplier: float = INNER_FENCE_MULTIPLIER

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        multiplier: float = INNER_FENCE_MULTIPLIER,
        rank_error: float | None = None,
    ) -> Fences:
        """Compute the column's quartiles: exact by default, approximate if ``rank_error`` is given."""
        p25, p75 = fit_quantiles(df, [column], (0.25, 0.75), rank_error)[column]
        return cls(p25, p75, multiplier)

    @property
    def lower(self) -> float | None:
        """The lower fence, ``p25 - multiplier * IQR``."""
        return (
            None
            if self.p25 is None
            else self.p25 - self.multiplier * (self.p75 - self.p25)
        )

    @property
    def upper(self) -> float | None:
        """The upper fence, ``p75 + multiplier * IQR``."""
        return (
            None
            if self.p75 is None
            else self.p75 + self.multiplier * (self.p75 - self.p25)
        )

    def contain(self, column: str) -> Column:
        """Return whether the value is strictly between the fences, or null if the value or the fences are missing."""
        return (number(column) > double(self.lower)) & (
            number(column) < double(self.upper)
        )


def fence_columns(multiplier: float) -> tuple[Column, Column]:
    """Return lower and upper fence expressions for a DataFrame with ``p25`` and ``p75`` columns."""
    margin = (col("p75") - col("p25")) * multiplier
    return col("p25") - margin, col("p75") + margin


def iqr_filter(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = INNER_FENCE_MULTIPLIER,
    fences_from: str | None = None,
) -> DataFrame:
    """Keep rows strictly inside the fences, filtering one column at a time and refitting on the remaining rows.

    Each column uses its own fences, unless ``fences_from`` names a column whose fences apply to all. Fitting uses
    a cached projection of these columns, so the input is scanned once for the fences and once for the result.
    """
    required_cols = list(
        dict.fromkeys([*columns, fences_from] if fences_from else columns)
    )
    require_columns(df, required_cols)
    cached_df = df.select(cols(required_cols)).persist()
    is_inlier = F.lit(True)
    try:
        for column in columns:
            fences = Fences.fit(
                cached_df.filter(is_inlier), fences_from or column, multiplier
            )
            is_inlier &= (col(column) > double(fences.lower)) & (
                col(column) < double(fences.upper)
            )
    finally:
        cached_df.unpersist()
    return df.filter(is_inlier)


def iqr_filter_upper(
    df: DataFrame, column: str, multiplier: float = INNER_FENCE_MULTIPLIER
) -> DataFrame:
    """Keep rows strictly below the column's upper fence."""
    return df.filter(col(column) < double(Fences.fit(df, column, multiplier).upper))


def box_summary(
    df: DataFrame,
    columns: Sequence[str],
    multipliers: Sequence[float] = (INNER_FENCE_MULTIPLIER,),
    known_quartiles: DataFrame | None = None,
) -> DataFrame:
    """Compute box plot statistics for each column and ``multiplier``.

    Returns the quartiles, ``lower_fence`` and ``upper_fence``, the most extreme values on or within the fences
    (``whisker_low``, ``whisker_high``) and the counts strictly outside them (``outliers_low``, ``outliers_high``).
    Pass the columns' ``describe`` output as ``known_quartiles`` to avoid recomputing the quartiles.
    """
    quartiles_df = (
        quartiles(df, columns) if known_quartiles is None else known_quartiles
    )
    column_index = (F.array_position(F.lit(list(columns)), col(NAME)) - 1).cast("int")
    lookup_df = F.broadcast(
        quartiles_df.select(column_index.alias(COLUMN_INDEX), "p25", "p50", "p75")
    )
    values_df = join_on(
        pad_with_null_rows(melt_numbers(df, columns), columns),
        lookup_df,
        [COLUMN_INDEX],
        "left",
    )
    box_stats = F.array(
        *(_box_stats_struct(float(multiplier)) for multiplier in multipliers)
    )
    summary_df = values_df.groupBy(COLUMN_INDEX, "p25", "p50", "p75").agg(
        box_stats.alias("_boxes")
    )
    return summary_df.select(
        column_name_from_index(columns), "p25", "p50", "p75", F.inline("_boxes")
    )


def _box_stats_struct(multiplier: float) -> Column:
    value = col(VALUE)
    lower, upper = fence_columns(multiplier)
    inlier_value = F.when((value >= lower) & (value <= upper), value)
    return F.struct(
        F.lit(multiplier).alias("multiplier"),
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        F.count_if(value < lower).alias("outliers_low"),
        F.count_if(value > upper).alias("outliers_high"),
    )
