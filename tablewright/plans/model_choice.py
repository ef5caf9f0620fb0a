"""Fit five regression models on train, select the best on validate, and evaluate only that model on test."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, double, number
from tablewright.functions.predicates import all_not_missing
from tablewright.operators.least_squares import LeastSquares, PolynomialModel
from tablewright.operators.splitting import SPLIT
from tablewright.sources.scratch import create_literal_df

# RMSE differences within this fraction of the baseline RMSE are rounding error and count as ties.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Penalties:
    """Regularization strengths: ``lasso`` weights the L1 norm and ``tweedie`` weights half the squared L2 norm.

    The Tweedie model uses power 0, the only power that supports a negative target, so it is a ridge regression.
    """

    lasso: float = 0.001
    tweedie: float = 1.0


class RegressionMetrics(NamedTuple):
    """Evaluation metrics for a model. ``r2`` and ``explained_variance`` are ``None`` if the target is constant."""

    rmse: float | None = None
    r2: float | None = None
    explained_variance: float | None = None


@dataclass(frozen=True)
class ModelSelection:
    """The fitted ``models`` by name, the name of the ``best`` model, and ``scores`` keyed by split and model name."""

    models: dict[str, PolynomialModel]
    best: str | None
    scores: dict[tuple[str, str], RegressionMetrics]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        validate: DataFrame,
        test: DataFrame,
        features: Sequence[str],
        target: str,
        penalties: Penalties = Penalties(),
    ) -> ModelSelection:
        """Fit all models in one pass over train and select the one with the lowest validation RMSE.

        Ties go to the first model. Rows missing the target or any feature are ignored. Only the selected model is
        scored on test.
        """
        quadratic = LeastSquares.of(train, features, target, degree=2)
        linear = quadratic.only(features)
        models = {
            "baseline": linear.only([]).fit(),
            "linear": linear.fit(),
            "lasso": linear.fit_lasso(penalties.lasso),
            "tweedie": linear.fit_ridge(penalties.tweedie),
            "quadratic": quadratic.fit(),
        }
        if not quadratic.n:
            return cls(models, None, {})
        scores = _evaluate_models(
            {"train": train, "validate": validate}, models, features, target
        )
        rmses = {
            name: scores.get(("validate", name), RegressionMetrics(0.0)).rmse
            for name in models
        }
        best = next(
            name
            for name in models
            if rmses[name] <= min(rmses.values()) + _TIE_TOLERANCE * rmses["baseline"]
        )
        return cls(
            models,
            best,
            scores
            | _evaluate_models({"test": test}, {best: models[best]}, features, target),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add one prediction column per model, named after the model."""
        return df.withColumns(
            {name: model.prediction() for name, model in self.models.items()}
        )

    def error_of_best(self, split_col: Column) -> Column:
        """Return the best model's RMSE on the split named by ``split_col``."""
        rmses = {
            split: metrics.rmse
            for (split, name), metrics in self.scores.items()
            if name == self.best
        }
        return F.coalesce(
            *(
                F.when(split_col == split, double(rmse))
                for split, rmse in rmses.items()
            ),
            double(None),
        )

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the ``coefficients`` and ``scores`` tables for all models."""
        coefficient_rows = [
            (name, *term)
            for name, model in self.models.items()
            for term in model.named_coefficients()
        ]
        score_rows = [
            (name, split, name == self.best, *metrics)
            for (split, name), metrics in self.scores.items()
        ]
        metrics_ddl = ", ".join(f"{name} double" for name in RegressionMetrics._fields)
        return {
            "coefficients": create_literal_df(
                spark, coefficient_rows, "model string, term string, coefficient double"
            ),
            "scores": create_literal_df(
                spark,
                score_rows,
                f"model string, {SPLIT} string, is_best boolean, {metrics_ddl}",
            ),
        }


def _evaluate_models(
    splits: Mapping[str, DataFrame],
    models: Mapping[str, PolynomialModel],
    features: Sequence[str],
    target: str,
) -> dict[tuple[str, str], RegressionMetrics]:
    """Compute metrics for every model on each non-empty split in a single pass."""
    columns = [*features, target]
    actual = number(target)
    tagged_dfs = (
        df.select(F.lit(split).alias("_split"), *cols(columns))
        for split, df in splits.items()
    )
    union_df = reduce(DataFrame.union, tagged_dfs)
    residuals = [
        (actual - model.prediction()).alias(name) for name, model in models.items()
    ]
    residuals_df = union_df.filter(all_not_missing(union_df, columns)).select(
        "_split", actual.alias("actual"), *residuals
    )
    variance = F.when(F.min("actual") < F.max("actual"), F.var_pop("actual"))

    def aggregate_metrics(residual: Column) -> Column:
        mse = F.avg(residual * residual)
        return F.array(
            F.sqrt(mse),
            *(1 - F.try_divide(loss, variance) for loss in (mse, F.var_pop(residual))),
        )

    rows = (
        residuals_df.groupBy("_split")
        .agg(*(aggregate_metrics(col(name)) for name in models))
        .collect()
    )
    return {
        (split, name): RegressionMetrics(*metrics)
        for split, *per_model in rows
        for name, metrics in zip(models, per_model)
    }
