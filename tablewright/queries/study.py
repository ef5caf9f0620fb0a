"""Jobs for the property study stages downstream of the snapshot.

Given the ``output_dir`` of an earlier job, they reuse its saved CSV snapshot instead of rebuilding it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.feature_ranking import FeatureRanking
from tablewright.operators.joins import attach
from tablewright.operators.projection import empty_strings_to_null
from tablewright.operators.regression import PREDICTED, LinearModel
from tablewright.operators.reshape import NAME
from tablewright.operators.scaling import SCALED_SUFFIX
from tablewright.operators.splitting import SPLIT, separate_splits, filter_train_rows
from tablewright.plans.cleaning import clean_homes, compute_cleaning_funnel
from tablewright.plans.model_choice import ModelSelection
from tablewright.plans.preparation import (
    HOME_SEED,
    STANDARDIZED_COLUMNS,
    split_and_standardize,
)
from tablewright.plans.reports import TableOverview
from tablewright.plans.sales import ESTIMATE_ERROR
from tablewright.plans.study import (
    count_parcels,
    run_study,
    get_or_create_snapshot,
    load_study_snapshot,
)
from tablewright.queries.vocabulary import AREA, ASSESSED_VALUE
from tablewright.sources.models import models_to_df
from tablewright.sources.saved import save_tables
from tablewright.sources.scratch import (
    ScratchSpace,
    materialize_summary,
    new_scratch_path,
)
from tablewright.sources.tables import PARCEL_KEY

PLOTTED_MEASURES = ["bedroomcnt", AREA, ESTIMATE_ERROR, ASSESSED_VALUE]
SCALED_FEATURES = [name + SCALED_SUFFIX for name in STANDARDIZED_COLUMNS]


def snapshot_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the saved snapshot: shape, column types, missing values and histograms of four main measures."""
    snapshot_df = get_or_create_snapshot(
        spark, data_dir, output_dir or new_scratch_path(spark, "study")
    )
    output_columns = [
        NAME,
        "kind",
        "row_count",
        "column_count",
        "present",
        "missing",
        "percent_missing",
        "histogram",
    ]
    with ScratchSpace(spark) as scratch:
        overview = TableOverview(
            scratch.pin(empty_strings_to_null(snapshot_df)),
            PARCEL_KEY,
            PLOTTED_MEASURES,
        )
        return materialize_summary(overview.columns.select(output_columns))


def clean_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the saved snapshot, keeping single-unit homes with no nulls and adding county, age and error quartile."""
    return clean_homes(
        get_or_create_snapshot(
            spark, data_dir, output_dir or new_scratch_path(spark, "study")
        )
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows, columns and null values remaining after each cleaning step."""
    return compute_cleaning_funnel(load_study_snapshot(spark, data_dir, output_dir))


def split_standardize_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = HOME_SEED,
) -> DataFrame:
    """Split the cleaned homes and add z-scores fitted on the training set. Also save the unsplit table and each split."""
    prepared = split_and_standardize(
        clean_homes(load_study_snapshot(spark, data_dir, output_dir)), seed
    )
    save_tables(output_dir, prepared.tables("split_standardize_properties"))
    return prepared.rows


def model_estimate_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = HOME_SEED,
) -> DataFrame:
    """Predict each home's estimate error with a linear model fitted on the training set.

    Also save the model, its coefficients and its evaluation metrics for each split.
    """
    prepared = split_and_standardize(
        clean_homes(load_study_snapshot(spark, data_dir, output_dir)), seed
    )
    model = LinearModel.fit(
        filter_train_rows(prepared.rows), SCALED_FEATURES, ESTIMATE_ERROR
    )
    tables = {
        "coefficients": model.coefficients_table(spark),
        "scores": model.scores(prepared.rows, [SPLIT]),
        "models/model_estimate_error": models_to_df(
            spark, {"scaler": prepared.scaler, "model": model}
        ),
    }
    predictions_df = model.transform(prepared.rows).select(
        PARCEL_KEY, SPLIT, ESTIMATE_ERROR, PREDICTED
    )
    return attach(predictions_df, save_tables(output_dir, tables)["scores"], [SPLIT])


def compare_error_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = HOME_SEED,
) -> DataFrame:
    """Predict each home's estimate error with five models and select the best on the validation set.

    Also save the models, their coefficients and their evaluation metrics.
    """
    prepared = split_and_standardize(
        clean_homes(load_study_snapshot(spark, data_dir, output_dir)), seed
    )
    selection = ModelSelection.fit(
        **separate_splits(prepared.rows),
        features=SCALED_FEATURES,
        target=ESTIMATE_ERROR,
    )
    models_df = models_to_df(spark, {"scaler": prepared.scaler, **selection.models})
    save_tables(
        output_dir,
        {**selection.tables(spark), "models/compare_error_models": models_df},
    )
    best_model_columns = F.lit(selection.best).cast("string").alias(
        "best_model"
    ), selection.error_of_best(F.col(SPLIT)).alias("best_rmse")
    return selection.predict(prepared.rows).select(
        PARCEL_KEY, SPLIT, ESTIMATE_ERROR, *selection.models, *best_model_columns
    )


def select_error_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = HOME_SEED,
    k: int = 5,
    ranking: str = "elimination_rank",
) -> DataFrame:
    """Rank the scaled features as predictors of estimate error on the training set.

    Also save each split with only the top ``k`` features.
    """
    prepared = split_and_standardize(
        clean_homes(load_study_snapshot(spark, data_dir, output_dir)), seed
    )
    feature_ranking = FeatureRanking.fit(
        filter_train_rows(prepared.rows), SCALED_FEATURES, ESTIMATE_ERROR
    )
    splits = separate_splits(
        prepared.rows.select(
            PARCEL_KEY, ESTIMATE_ERROR, *feature_ranking.best(k, ranking), SPLIT
        )
    )
    models_df = models_to_df(
        spark, {"scaler": prepared.scaler, "ranking": feature_ranking}
    )
    split_tables = {f"selected_{name}": split_df for name, split_df in splits.items()}
    save_tables(output_dir, {**split_tables, "models/select_error_features": models_df})
    return feature_ranking.table(spark)


def property_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = HOME_SEED,
) -> DataFrame:
    """Run or resume the full study, saving every stage, and return the parcel count of each output."""
    return count_parcels(
        run_study(spark, data_dir, output_dir or new_scratch_path(spark, "study"), seed)
    )
