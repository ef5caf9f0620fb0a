"""Single-pass least squares regression using a tall-skinny QR (TSQR) decomposition.

Each task reduces its rows to the R factor of their QR decomposition, and stacked factors are reduced the same way
(Demmel et al., 2012). Unlike the Gram matrix, R preserves precision for nearly collinear columns, such as a county code
and a census tract prefixed with it. Any penalty or subset of the terms can then be fitted without rescanning the
table.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    balanced_sum,
    double_sql,
    number,
    quoted,
    require_columns,
)
from tablewright.functions.predicates import all_not_missing
from tablewright.operators.least_squares_tasks import (
    FACTOR_SCHEMA,
    merged_factor,
    task_factor,
)

# Merge the per-partition factors in this many groups first, so that no single task receives all of them.
FACTOR_GROUPS = 128

# Singular values below this fraction of the largest one are treated as rounding noise.
_COLLINEARITY_TOLERANCE = 1e-11
# The lasso converges once its duality gap is at most this fraction of the target's variance.
_LASSO_GAP_TOLERANCE = 1e-9
_MAX_LASSO_SWEEPS = 100_000


@dataclass(frozen=True)
class PolynomialModel:
    """An intercept and one coefficient per term (a product of features). Predicts null if the intercept is ``None``."""

    intercept: float | None
    terms: list[list[str]]
    coefficients: list[float]

    def prediction(self) -> Column:
        """Return the prediction column, which is null for rows missing a feature used by any term."""
        # Represent null as NaN during the arithmetic to keep null checks out of the generated code.
        term_exprs = [
            " * ".join(
                [
                    double_sql(coefficient),
                    *(f"nvl(double({quoted(name)}), double('NaN'))" for name in term),
                ]
            )
            for term, coefficient in zip(
                [[], *self.terms], [self.intercept, *self.coefficients]
            )
        ]
        return F.expr(f"nanvl({balanced_sum(term_exprs)}, NULL)")

    def named_coefficients(self) -> list[tuple[str, float | None]]:
        """Return (term name, coefficient) pairs, intercept first. Products have names such as ``a*b``."""
        return [
            ("intercept", self.intercept),
            *zip(map("*".join, self.terms), self.coefficients),
        ]


@dataclass(frozen=True)
class LeastSquares:
    """Sufficient statistics for regressing a target on ``terms`` over ``n`` rows.

    ``means`` holds the mean of each term, followed by that of the target. ``factor`` has only a few rows, but the same
    Gram matrix as those columns after centering. Constant columns are exactly zero in it.
    """

    terms: list[tuple[str, ...]]
    n: int
    means: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], target: str, degree: int = 1
    ) -> LeastSquares:
        """Compute the statistics for all polynomial terms up to ``degree``, skipping rows with missing values."""
        column_names = [*features, target]
        require_columns(df, column_names)
        combinations = (
            itertools.combinations_with_replacement(range(len(features)), 1 + i)
            for i in range(degree)
        )
        term_indices = [*itertools.chain(*combinations), (len(features),)]
        terms = [
            tuple(column_names[index] for index in term) for term in term_indices[:-1]
        ]

        value_cols = [
            number(name).alias(f"x{index}") for index, name in enumerate(column_names)
        ]
        complete_df = df.filter(all_not_missing(df, column_names)).select(value_cols)
        factors_df = complete_df.mapInArrow(
            partial(task_factor, term_indices), FACTOR_SCHEMA
        )
        grouped = factors_df.withColumn(
            "group", F.spark_partition_id() % FACTOR_GROUPS
        ).groupBy("group")
        group_factors = grouped.applyInArrow(merged_factor, FACTOR_SCHEMA).toArrow()
        if not len(group_factors):
            return cls(
                terms,
                0,
                np.zeros(len(term_indices)),
                np.zeros((len(term_indices), len(term_indices))),
            )
        [merged] = merged_factor(group_factors).to_pylist()
        # The first input column is all ones, so R's first row gives the means and the rest factor the centered columns.
        factor = np.reshape(merged["factor"], (-1, 1 + len(term_indices)))
        has_variance = np.less(merged["low"], merged["high"])
        means = np.where(has_variance, factor[0, 1:] / factor[0, 0], merged["low"])
        return cls(terms, merged["n"], means, factor[1:, 1:] * has_variance)

    def only(self, features: Sequence[str]) -> LeastSquares:
        """Return the statistics for the same rows, with only the given features as terms."""
        terms = [(name,) for name in features]
        indices = [*map(self.terms.index, terms), -1]
        return LeastSquares(terms, self.n, self.means[indices], self.factor[:, indices])

    def correlations(self) -> list[float | None]:
        """Return each term's Pearson correlation with the target, or ``None`` if either is constant."""
        norms = np.linalg.norm(self.factor, axis=0)
        products = zip(
            (self._target @ self._columns).tolist(), (norms[:-1] * norms[-1]).tolist()
        )
        return [
            max(-1.0, min(1.0, dot_product / norm_product)) if norm_product else None
            for dot_product, norm_product in products
        ]

    def fit(self) -> PolynomialModel:
        """Fit ordinary least squares. Collinear terms get the minimum-norm solution on standardized columns."""
        norms = np.linalg.norm(self._columns, axis=0)
        scales = np.where(norms > 0, norms, np.inf)
        return self._model(
            np.linalg.lstsq(
                self._columns / scales, self._target, rcond=_COLLINEARITY_TOLERANCE
            )[0]
            / scales
        )

    def fit_ridge(self, penalty: float) -> PolynomialModel:
        """Minimize half the mean squared error plus ``penalty`` times half the coefficients' squared L2 norm."""
        if not _is_positive(penalty):
            return self.fit()
        augmented = np.vstack(
            [self._columns, np.sqrt(self.n * penalty) * np.eye(len(self.terms))]
        )
        return self._model(
            np.linalg.lstsq(
                augmented, np.pad(self._target, (0, len(self.terms))), rcond=None
            )[0]
        )

    def fit_lasso(self, penalty: float) -> PolynomialModel:
        """Minimize half the mean squared error plus ``penalty`` times the coefficients' L1 norm.

        Runs coordinate descent (Friedman, Hastie and Tibshirani, 2010) until the duality gap is within tolerance.
        """
        if not _is_positive(penalty):
            return self.fit()
        columns = self._columns
        target = self._target
        threshold = self.n * penalty
        gram = columns.T @ columns
        coefficients = np.zeros(len(self.terms))
        for _ in range(_MAX_LASSO_SWEEPS):
            residuals = target - columns @ coefficients
            neg_gradient = residuals @ columns
            dual = residuals * (
                threshold / np.abs(neg_gradient).max(initial=threshold) if self.n else 0
            )
            duality_gap = (
                (residuals @ residuals + dual @ dual) / 2
                - dual @ target
                + threshold * np.abs(coefficients).sum()
            )
            if duality_gap <= _LASSO_GAP_TOLERANCE * (target @ target):
                return self._model(coefficients)
            for term in np.flatnonzero(gram.diagonal()):
                partial_residual_dot = (
                    neg_gradient[term] + gram[term, term] * coefficients[term]
                )
                new_coefficient = (
                    np.sign(partial_residual_dot)
                    * max(abs(partial_residual_dot) - threshold, 0)
                    / gram[term, term]
                )
                neg_gradient -= gram[term] * (new_coefficient - coefficients[term])
                coefficients[term] = new_coefficient
        raise ArithmeticError(
            f"The lasso did not converge in {_MAX_LASSO_SWEEPS} sweeps; raise its penalty"
        )

    @property
    def _columns(self) -> np.ndarray:
        return self.factor[:, :-1]

    @property
    def _target(self) -> np.ndarray:
        return self.factor[:, -1]

    def _model(self, coefficients: np.ndarray) -> PolynomialModel:
        intercept = (
            float(self.means[-1] - coefficients @ self.means[:-1]) if self.n else None
        )
        return PolynomialModel(
            intercept,
            [list(term) for term in self.terms],
            (coefficients + 0.0).tolist(),
        )


def _is_positive(penalty: float) -> bool:
    if not penalty >= 0:
        raise ValueError("A penalty cannot be negative")
    return penalty > 0
