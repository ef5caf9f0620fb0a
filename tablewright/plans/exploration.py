"""Entry point for exploratory analysis. Only the train split is used, to avoid leaking holdout data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.describe import describe
from tablewright.operators.joins import join_on
from tablewright.operators.measured import ProfiledTable
from tablewright.operators.reshape import NAME
from tablewright.operators.splitting import (
    VALIDATE_BASED_FRACTIONS,
    separate_splits,
    split_exact,
)
from tablewright.plans.reports import (
    BivariateReport,
    MultivariateReport,
    UnivariateReport,
)
from tablewright.sources.saved import save_tables


@dataclass(frozen=True)
class ExplorationVariables:
    """Columns to explore: the target in categorical and numeric form, categoricals, 0/1 flags and numeric measures."""

    target_class: str
    target: str
    categories: Sequence[str]
    flags: Sequence[str]
    measures: Sequence[str]


def explore_train(
    df: DataFrame,
    key: str,
    variables: ExplorationVariables,
    seed: int,
    output_dir: str | None,
) -> DataFrame:
    """Run the univariate, bivariate and multivariate reports on the train split.

    Saves the split as ``explored_train`` and each report table as ``train_<table>``. Returns one row per
    ``variable`` and ``test`` against the target, with the variable's mean, standard deviation and median.
    """
    target_class, target, categories, flags, measures = vars(variables).values()

    def save_train_split(train_df: DataFrame) -> DataFrame:
        return save_tables(output_dir, {"explored_train": train_df})["explored_train"]

    splits = separate_splits(split_exact(df, key, seed, VALIDATE_BASED_FRACTIONS))
    train = ProfiledTable.written(
        splits["train"], [*measures, target], save_train_split
    )
    reports = [
        UnivariateReport(train, categories, measures),
        BivariateReport(train, target_class, target, flags, measures),
        *([MultivariateReport(train, target_class, measures)] if measures else []),
    ]
    saved_tables = save_tables(
        output_dir,
        {
            f"train_{name}": df
            for report in reports
            for name, df in report.tables().items()
        },
    )

    stats_df = describe(train.rows, [*flags, *measures]).select(
        NAME, "mean", "std", "p50"
    )
    broadcast_stats_df = F.broadcast(stats_df.toDF("variable", "mean", "std", "median"))
    results_df = join_on(
        saved_tables["train_tests"], broadcast_stats_df, ["variable"], "left"
    )
    return results_df.select(
        "variable", "test", "n", "mean", "std", "median", "statistic", "dof", "p_value"
    )
