"""Deterministic random splits and samples.

Rows are assigned by a seeded hash of their key, so the result does not depend on row order,
partitioning or task retries. Exact sizes come from looking up the hash values at the cutoff ranks;
rows are only compared with those thresholds, so the full dataset is never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, double_sql
from tablewright.functions.predicates import all_not_missing
from tablewright.functions.scalars import seeded_hash, to_unit_interval
from tablewright.operators.classes import with_temp_class_columns
from tablewright.operators.joins import attach
from tablewright.operators.order_statistics import values_at_ranks
from tablewright.operators.projection import drop_columns, nan_to_null, select_columns
from tablewright.sources.scratch import materialize_summary

SPLIT = "split"
SPLIT_NAMES = ("train", "validate", "test")


@dataclass(frozen=True)
class SplitFractions:
    """Split sizes: ``test`` as a fraction of all rows, and either ``train`` or ``validate`` as a fraction of the rest.

    The test and validate row counts are rounded up and the train count is rounded down. Specifying the
    same proportions through ``train`` or ``validate`` can therefore give sizes that differ by one row.
    """

    test: float
    train: float | None = None
    validate: float | None = None

    def __post_init__(self) -> None:
        provided = [
            fraction for fraction in (self.train, self.validate) if fraction is not None
        ]
        if len(provided) != 1 or not all(
            0 <= fraction <= 1 for fraction in (self.test, *provided)
        ):
            raise ValueError(
                "Give a test share and either a train or a validate share, each between 0 and 1"
            )

    def held_out_rows(self) -> tuple[str, str]:
        """Return SQL expressions for the test and holdout (test plus validate) row counts, given ``n`` rows."""
        test_sql = f"ceil({double_sql(self.test)} * n)"
        if self.train is None:
            return (
                test_sql,
                f"{test_sql} + ceil({double_sql(self.validate)} * (n - {test_sql}))",
            )
        return test_sql, f"n - floor({double_sql(self.train)} * (n - {test_sql}))"

    def held_out_shares(self) -> tuple[float, float]:
        """Return the test and holdout (test plus validate) sizes as fractions of all rows."""
        validate_fraction = self.validate if self.train is None else 1 - self.train
        return self.test, self.test + (1 - self.test) * validate_fraction


# Both give 56% train, 24% validate and 20% test.
TRAIN_BASED_FRACTIONS = SplitFractions(test=0.2, train=0.7)
VALIDATE_BASED_FRACTIONS = SplitFractions(test=0.2, validate=0.3)


def split_exact(
    df: DataFrame,
    key: str,
    seed: int,
    fractions: SplitFractions = TRAIN_BASED_FRACTIONS,
    stratify: Sequence[str] = (),
) -> DataFrame:
    """Add a ``split`` column with exact split sizes, either overall or within each stratum of ``stratify``.

    Missing values form their own stratum. Rows with the same key stay together, so exact sizes require unique keys.
    """
    hashed_df = nan_to_null(df, stratify).withColumn("_draw", seeded_hash(key, seed))
    test_sql, holdout_sql = fractions.held_out_rows()
    cutoff_df = _with_split_thresholds(
        hashed_df,
        stratify,
        {"_last_test": f"{test_sql} - 1", "_last_validate": f"{holdout_sql} - 1"},
    )
    split_label = _split_name(
        col("_draw") <= col("_last_test"), col("_draw") <= col("_last_validate")
    )
    return cutoff_df.withColumn(SPLIT, split_label).drop(
        "_draw", "_last_test", "_last_validate", "_class_size"
    )


def split_stable(
    df: DataFrame,
    key: str,
    seed: int,
    fractions: SplitFractions = VALIDATE_BASED_FRACTIONS,
) -> DataFrame:
    """Add a ``split`` column with approximate sizes. Assignments do not change when rows are added or removed."""
    unit_hash = to_unit_interval(seeded_hash(key, seed))
    test_fraction, holdout_fraction = fractions.held_out_shares()
    return df.withColumn(
        SPLIT, _split_name(unit_hash < test_fraction, unit_hash < holdout_fraction)
    )


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` column is ``train``."""
    return df.filter(col(SPLIT) == "train")


def separate_splits(df: DataFrame) -> dict[str, DataFrame]:
    """Return the ``train``, ``validate`` and ``test`` DataFrames, each without the ``split`` column."""
    return {name: df.filter(col(SPLIT) == name).drop(SPLIT) for name in SPLIT_NAMES}


def separate_features_and_target(
    df: DataFrame, key: str, target: str
) -> dict[str, DataFrame]:
    """Return ``<split>_features`` (all but the target) and ``<split>_target`` (key and target) for each split."""
    tables = {}
    for name, split_df in separate_splits(df).items():
        tables[f"{name}_features"] = drop_columns(split_df, [target])
        tables[f"{name}_target"] = select_columns(split_df, [target], key)
    return tables


def sample_by_class(
    df: DataFrame, key: str, by: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows from each group, adding ``draw`` (a 1-based rank) and ``group_size``."""
    if size < 1:
        raise ValueError("The sample size must be at least 1")
    hashed_df = df.filter(all_not_missing(df, by)).withColumn(
        "_draw", seeded_hash(key, seed)
    )
    cutoff_df = _with_split_thresholds(
        hashed_df, by, {"_last_drawn": f"least(n, {size:d}) - 1"}
    )
    rank = F.row_number().over(Window.partitionBy(cols(by)).orderBy("_draw"))
    sample_df = (
        cutoff_df.filter(col("_draw") <= col("_last_drawn"))
        .withColumn("draw", rank)
        .filter(col("draw") <= size)
    )
    return sample_df.select(
        *cols(df.columns), "draw", col("_class_size").alias("group_size")
    )


def _with_split_thresholds(
    df: DataFrame, by: Sequence[str], ranks: dict[str, str]
) -> DataFrame:
    """Add ``_class_size`` and, for each entry in ``ranks``, the hash value at that rank within the row's group."""
    df, group_cols = with_temp_class_columns(df, by)
    rank_values_df = values_at_ranks(
        df, {"draw": "_draw"}, f"array({', '.join(ranks.values())})", group_cols
    )
    threshold_cols = [
        F.expr(f"value_at[{rank}] AS {name}") for name, rank in ranks.items()
    ]
    thresholds_df = rank_values_df.select(
        *group_cols, col("n").alias("_class_size"), *threshold_cols
    )
    if by:
        return attach(
            df, materialize_summary(thresholds_df), group_cols, match_nulls=True
        ).drop(*group_cols)
    [threshold_row] = thresholds_df.collect() or [dict.fromkeys(thresholds_df.columns)]
    return df.withColumns(
        {
            name: F.lit(threshold_row[name]).cast("bigint")
            for name in thresholds_df.columns
        }
    )


def _split_name(is_test: Column, is_holdout: Column) -> Column:
    return F.when(is_test, "test").when(is_holdout, "validate").otherwise("train")
