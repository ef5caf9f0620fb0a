"""Ordinary least squares linear regression and its evaluation metrics.

A single pass aggregates the rows into a small matrix of centered cross-products, which is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import cols, double, number
from tablewright.functions.predicates import all_not_missing
from tablewright.operators.correlation import pair_moments
from tablewright.sources.scratch import create_literal_df

PREDICTED = "predicted"

# Singular values of the feature correlation matrix below this fraction of the largest are treated as rounding noise.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature. If fitted on no rows, it predicts null."""

    target: str
    intercept: float | None
    coefficients: dict[str, float]
    target_mean: float | None

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], target: str) -> LinearModel:
        """Fit on the rows where the target and all features are non-missing.

        Constant features get a coefficient of 0, and collinear features share their effect.
        With no such rows, the intercept is None.
        """
        columns = [*features, target]
        moments_df = pair_moments(df.filter(all_not_missing(df, columns)), columns)
        moments = {(row.x_column, row.y_column): row for row in moments_df.collect()}
        if moments[target, target].n == 0:
            return cls(target, None, dict.fromkeys(features, 0.0), None)
        means = np.array([moments[name, name].mean_x for name in columns])
        cross_products = np.array(
            [[moments[x, y].sxy for y in columns] for x in features]
        )
        scales = np.array([moments[name, name].sxx ** 0.5 or 1.0 for name in features])
        correlations = cross_products[:, :-1] / np.outer(scales, scales)
        slopes = (
            np.linalg.lstsq(
                correlations,
                cross_products[:, -1] / scales,
                rcond=_COLLINEARITY_TOLERANCE,
            )[0]
            / scales
        )
        intercept = float(means[-1] - slopes @ means[:-1])
        return cls(
            target, intercept, dict(zip(features, slopes.tolist())), float(means[-1])
        )

    def transform(self, df: DataFrame, output_col: str = PREDICTED) -> DataFrame:
        """Add a prediction column, which is null for rows with a missing feature."""
        return df.withColumn(output_col, self._prediction())

    def scores(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute ``rmse``, ``baseline_rmse`` (always predicting the training mean) and ``r2`` per group.

        ``r2`` is null where the target is constant.
        """
        actual = number(self.target)
        mse = F.avg((actual - self._prediction()) ** 2)
        baseline_mse = F.avg((actual - double(self.target_mean)) ** 2)
        return df.groupBy(cols(by)).agg(
            F.sqrt(mse).alias("rmse"),
            F.sqrt(baseline_mse).alias("baseline_rmse"),
            F.when(
                F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual))
            ).alias("r2"),
        )

    def coefficients_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` with its ``coefficient``, intercept first."""
        terms = [("intercept", self.intercept), *self.coefficients.items()]
        return create_literal_df(spark, terms, "term string, coefficient double")

    def _prediction(self) -> Column:
        return sum(
            (number(name) * double(slope) for name, slope in self.coefficients.items()),
            double(self.intercept),
        )
