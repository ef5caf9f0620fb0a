"""Rank features by univariate F-test and by recursive feature elimination (RFE), in one pass over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.p_values import correlation_tail, p_value
from tablewright.operators.least_squares import LeastSquares
from tablewright.sources.scratch import create_literal_df

# Scores within this tolerance are tied. Ties are broken by feature name, in ascending order.
TIE_TOLERANCE = 1e-9
RANKINGS = ("f_rank", "elimination_rank")

_MIN_ROWS = 3
# Absolute correlations at or above this threshold are treated as 1, to allow for floating-point error.
_PERFECT_CORRELATION = 1 - 1e-14
_SCHEMA = "feature string, n bigint, f_statistic double, p_value double, f_rank int, elimination_rank int"


@dataclass(frozen=True)
class FeatureRanking:
    """Feature-target ``correlations`` over ``n`` rows, and the feature ``orders`` for both ``RANKINGS``.

    ``f_rank`` orders by absolute correlation. ``elimination_rank`` repeatedly fits the remaining features by least
    squares and drops the one with the smallest absolute coefficient, so the features should be standardized.
    """

    n: int
    correlations: dict[str, float | None]
    orders: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], target: str) -> FeatureRanking:
        """Rank the features, using only rows where the target and all features are non-missing."""
        ols = LeastSquares.of(df, features, target)
        correlations = dict(zip(features, ols.correlations()))
        scores = {name: abs(r or 0.0) for name, r in correlations.items()}
        univariate_order = []
        rfe_order = []
        while remaining := [name for name in features if name not in rfe_order]:
            univariate_order.append(min(_get_top_features(scores)))
            del scores[univariate_order[-1]]
            coefficients = ols.only(remaining).fit().coefficients
            rfe_order.insert(
                0,
                max(
                    _get_top_features(
                        {
                            name: -abs(coef)
                            for name, coef in zip(remaining, coefficients)
                        }
                    )
                ),
            )
        return cls(
            ols.n, correlations, dict(zip(RANKINGS, (univariate_order, rfe_order)))
        )

    def best(self, k: int, ranking: str) -> list[str]:
        """Return the top ``k`` features by one of the ``RANKINGS``, best first."""
        if ranking not in RANKINGS or not 1 <= k <= len(self.correlations):
            raise ValueError(
                f"Ask for 1 to {len(self.correlations)} features, by {' or '.join(RANKINGS)}"
            )
        return self.orders[ranking][:k]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature`` with its F-test and both 1-based ranks. Empty if ``n`` is less than three."""
        rows = []
        for name, r in self.correlations.items() if self.n >= _MIN_ROWS else ():
            r = r if r is not None and abs(r) < _PERFECT_CORRELATION else None
            f_statistic = (
                None if r is None else (self.n - 2) * r * r / ((1 - r) * (1 + r))
            )
            ranks = (1 + self.orders[ranking].index(name) for ranking in RANKINGS)
            rows.append(
                (
                    name,
                    self.n,
                    f_statistic,
                    p_value(correlation_tail, r, self.n - 2),
                    *ranks,
                )
            )
        return create_literal_df(spark, rows, _SCHEMA)


def _get_top_features(scores: Mapping[str, float]) -> list[str]:
    max_score = max(scores.values())
    return [
        name for name, score in scores.items() if score >= max_score - TIE_TOLERANCE
    ]
