"""Linear feature scaling: fit on one DataFrame, such as the train split, and apply to any other."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewright.functions.columns import double, number
from tablewright.operators.binning import compute_column_ranges
from tablewright.operators.describe import moments
from tablewright.operators.reshape import NAME

SCALED_SUFFIX = "_scaled"


class LinearScaler(ABC):
    """Base class for scalers that compute ``(value - offset) / scale``.

    Nulls are preserved. A column that had no values at fit time scales to null.
    """

    @abstractmethod
    def offsets_and_units(self) -> dict[str, tuple[float | None, float | None]]:
        """Return the ``(offset, scale)`` pair for each fitted column."""

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Scale the fitted columns in place, or add them as new columns if ``suffix`` is given."""
        return df.withColumns(
            {
                name + suffix: (number(name) - double(offset)) / double(scale)
                for name, (offset, scale) in self.offsets_and_units().items()
            }
        )

    def inverse_transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Map the output columns of ``transform`` back to their original names and scale."""
        return df.withColumns(
            {
                name: number(name + suffix) * double(scale) + double(offset)
                for name, (offset, scale) in self.offsets_and_units().items()
            }
        )


@dataclass(frozen=True)
class StandardScaler(LinearScaler):
    """Computes z-scores using the population standard deviation.

    A standard deviation of zero is replaced with 1, so a constant column scales to 0.
    """

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> StandardScaler:
        """Compute each column's mean and standard deviation from its non-missing values."""
        means = dict.fromkeys(columns)
        stddevs = dict.fromkeys(columns)
        for name, n, mean, sample_std in (
            moments(df, columns).select(NAME, "n", "mean", "std").collect()
        ):
            if n > 0:
                means[name] = mean
                stddevs[name] = (
                    sample_std * math.sqrt((n - 1) / n) if sample_std else 1.0
                )
        return cls(means, stddevs)

    def offsets_and_units(self) -> dict[str, tuple[float | None, float | None]]:
        """Return the mean and standard deviation of each fitted column."""
        return {
            name: (mean, self.deviations[name]) for name, mean in self.means.items()
        }


@dataclass(frozen=True)
class MinMaxScaler(LinearScaler):
    """Maps the fitted range to [0, 1] without clipping.

    A range of zero is replaced with 1, so a constant column scales to 0.
    """

    minima: dict[str, float | None]
    maxima: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MinMaxScaler:
        """Compute each column's minimum and maximum."""
        ranges = compute_column_ranges(df, columns)
        return cls(
            {name: ranges[name][0] for name in columns},
            {name: ranges[name][1] for name in columns},
        )

    def offsets_and_units(self) -> dict[str, tuple[float | None, float | None]]:
        """Return the minimum and range of each fitted column."""
        return {
            name: (
                (None, None)
                if minimum is None
                else (minimum, (self.maxima[name] - minimum) or 1.0)
            )
            for name, minimum in self.minima.items()
        }
