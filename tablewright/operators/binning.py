"""Discretize numeric columns into equal-frequency or equal-width bins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, double, number, require_columns
from tablewright.operators.quantiles import fit_quantiles

QUARTILE_LABELS = ("q1", "q2", "q3", "q4")


@dataclass(frozen=True)
class QuantileBins:
    """Labelled bins with edges at quantiles, in ascending order.

    A value on an edge goes to the lower bin, so ties share a bin and duplicate edges produce an
    empty bin. The outer bins are unbounded, so values outside the fitted range still get a label.
    """

    column: str
    edges: list[float | None]
    labels: list[str] = field(default_factory=lambda: list(QUARTILE_LABELS))

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        labels: Sequence[str] = QUARTILE_LABELS,
        rank_error: float | None = None,
    ) -> QuantileBins:
        """Compute the bin edges from ``df``. Quantiles are exact unless ``rank_error`` allows approximation."""
        probabilities = [i / len(labels) for i in range(1, len(labels))]
        return cls(
            column,
            fit_quantiles(df, [column], probabilities, rank_error)[column],
            list(labels),
        )

    def transform(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's bin label as the column ``name``. Missing values get a null label."""
        return df.withColumn(name, self.label())

    def label(self) -> Column:
        """Return an expression for each row's bin label."""
        return F.get(F.lit(self.labels), self._index())

    def summarize(self, df: DataFrame, name: str) -> DataFrame:
        """Return one row per bin with ``n``, ``lower_edge``, ``upper_edge`` and ``row_count``.

        The result is empty if the column has no non-missing values.
        """
        value = number(self.column)
        edges = F.array(F.min(value), *map(double, self.edges), F.max(value))
        counts = F.array(*(F.count_if(col(name) == label) for label in self.labels))
        totals_df = self.transform(df, name).agg(
            F.count(value).alias("n"), edges.alias("_edges"), counts.alias("_counts")
        )
        bins_df = totals_df.filter("n > 0").select(
            "*", F.posexplode("_counts").alias("_bin", "row_count")
        )
        return bins_df.select(
            F.get(F.lit(self.labels), "_bin").alias(name),
            "n",
            F.get("_edges", "_bin").alias("lower_edge"),
            F.get("_edges", col("_bin") + 1).alias("upper_edge"),
            "row_count",
        )

    def _index(self) -> Column:
        return sum(
            (number(self.column) > double(edge)).cast("int") for edge in self.edges
        )


@dataclass(frozen=True)
class EqualWidthBins:
    """Equal-width bins between each column's minimum and maximum, indexed from 0.

    Each bin includes its lower edge, and the last bin also includes its upper edge. The range of a constant column is
    its value plus or minus 0.5. A column with only missing values has no range.
    """

    bins: int
    ranges: dict[str, list[float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], bins: int) -> EqualWidthBins:
        """Fit the bins to the column ranges in ``df``."""
        return cls.between(compute_column_ranges(df, columns), bins)

    @classmethod
    def between(
        cls, column_ranges: Mapping[str, tuple[float | None, float | None]], bins: int
    ) -> EqualWidthBins:
        """Create the bins from each column's precomputed minimum and maximum."""
        if bins < 1:
            raise ValueError("There must be at least one bin")
        ranges = {}
        for name, (low, high) in column_ranges.items():
            if low is not None:
                margin = 0 if low < high else max(0.5, math.ulp(low))
                ranges[name] = [low - margin, high + margin]
        return cls(bins, ranges)

    def index(self, column: str) -> Column:
        """Return the bin index of the column's value, or null if the value is missing."""
        low, high = self.ranges.get(column, (None, None))
        return self.index_between(number(column), double(low), double(high))

    def position(self, column: str, bin_index: Column) -> Column:
        """Return a bin's lower edge in the column's units.

        Add 0.5 to ``bin_index`` for the midpoint, or 1 for the upper edge.
        """
        low, high = map(double, self.ranges.get(column, (None, None)))
        return low + bin_index * (high - low) / self.bins

    def index_between(self, value: Column, low: Column, high: Column) -> Column:
        """Return the bin index of ``value`` for the range given by the ``low`` and ``high`` columns."""
        raw_index = F.floor(F.try_divide((value - low) * self.bins, high - low))
        return (
            F.when(raw_index >= self.bins, self.bins - 1)
            .otherwise(raw_index)
            .cast("int")
        )


def compute_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    """Return the minimum and maximum of each column."""
    require_columns(df, columns)
    values = [number(name) for name in columns]
    [(min_values, max_values)] = df.agg(
        F.array(*map(F.min, values)), F.array(*map(F.max, values))
    ).collect()
    return dict(zip(columns, zip(min_values, max_values)))
