"""Feature engineering jobs: outlier handling, binning, encoding and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import col, double
from tablewright.functions.scalars import recode
from tablewright.operators import outliers
from tablewright.operators.binning import QuantileBins
from tablewright.operators.encoding import OneHotEncoder
from tablewright.operators.projection import nan_to_null, select_columns
from tablewright.operators.reshape import NAME
from tablewright.operators.scaling import SCALED_SUFFIX, MinMaxScaler, StandardScaler
from tablewright.operators.splitting import SPLIT, filter_train_rows
from tablewright.plans.cleaning import COUNTY_NAMES, ERROR_QUARTILE, clean_homes
from tablewright.plans.preparation import ParcelPreprocessor
from tablewright.plans.sales import LOG_ERROR
from tablewright.plans.study import load_study_snapshot
from tablewright.queries.vocabulary import (
    AREA,
    ASSESSED_VALUE,
    LAND_USE,
    LARGEST_COUNTY,
    LOT_SIZE,
    PARCEL_MEASURES,
    RANK_ERROR,
    SECOND_COUNTY,
)
from tablewright.sources.models import models_to_df
from tablewright.sources.saved import save_tables
from tablewright.sources.scratch import new_scratch_path
from tablewright.sources.tables import (
    PARCEL_KEY,
    PROPERTIES,
    SALES,
    CUSTOMERS,
    read_table,
)

TRIMMED_COLUMNS = [ASSESSED_VALUE, AREA, LOT_SIZE]
RANGE_SCALED_COLUMNS = ["latitude", "longitude", AREA, ASSESSED_VALUE, "poolcnt"]


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inner and outer IQR fences of the main measures, with outlier counts."""
    multipliers = [outliers.INNER_FENCE_MULTIPLIER, outliers.OUTER_FENCE_MULTIPLIER]
    box_stats_df = outliers.box_summary(
        read_table(spark, data_dir, PROPERTIES), PARCEL_MEASURES, multipliers
    )
    outlier_counts = [
        col("outliers_low").alias("below"),
        col("outliers_high").alias("above"),
    ]
    return box_stats_df.select(
        NAME, "multiplier", "p25", "p75", "lower_fence", "upper_fence", *outlier_counts
    )


def iqr_filter_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove IQR outliers from the parcels sequentially: by assessed value, then area, then lot size."""
    parcels_df = select_columns(
        read_table(spark, data_dir, PROPERTIES), TRIMMED_COLUMNS, PARCEL_KEY
    )
    return outliers.iqr_filter(parcels_df, TRIMMED_COLUMNS)


def shoppers_below_income_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose income is below the upper IQR fence."""
    return outliers.iqr_filter_upper(
        read_table(spark, data_dir, CUSTOMERS), "annual_income"
    )


def approx_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each parcel as ``kept`` if its lot size is within IQR fences computed from approximate quartiles."""
    lot_sizes_df = nan_to_null(
        read_table(spark, data_dir, PROPERTIES).select(PARCEL_KEY, LOT_SIZE)
    )
    fences = outliers.Fences.fit(lot_sizes_df, LOT_SIZE, rank_error=RANK_ERROR)
    is_within_fences = F.coalesce(fences.contain(LOT_SIZE), F.lit(False))
    return lot_sizes_df.withColumns(
        {"p25": double(fences.p25), "p75": double(fences.p75), "kept": is_within_fences}
    )


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sale with its log error quartile."""
    sales_df = nan_to_null(read_table(spark, data_dir, SALES))
    return QuantileBins.fit(sales_df, LOG_ERROR).transform(sales_df, ERROR_QUARTILE)


def approx_quantile_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the edges and row counts of four log error bins cut at approximate quartiles. Save the labelled sales."""
    sales_df = nan_to_null(read_table(spark, data_dir, SALES))
    bins = QuantileBins.fit(sales_df, LOG_ERROR, rank_error=RANK_ERROR)
    save_tables(
        output_dir, {"labelled_sales": bins.transform(sales_df, ERROR_QUARTILE)}
    )
    return bins.summarize(sales_df, ERROR_QUARTILE)


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each parcel's land use as an array. Save a wide table of indicator columns."""
    land_use_df = read_table(spark, data_dir, PROPERTIES).select(PARCEL_KEY, LAND_USE)
    encoder = OneHotEncoder.fit(land_use_df, LAND_USE, prefix="landuse")
    save_tables(output_dir, {"indicator_columns": encoder.transform(land_use_df)})
    return encoder.transform_to_array(land_use_df)


def county_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each cleaned home's county name and its one-hot array. Save a wide table of indicator columns."""
    homes_df = clean_homes(load_study_snapshot(spark, data_dir, output_dir))
    county_df = homes_df.select(
        PARCEL_KEY, F.lit(COUNTY_NAMES)[col("county")].alias("county_name")
    )
    encoder = OneHotEncoder.fit(county_df, "county_name", prefix="county")
    save_tables(output_dir, {"county_columns": encoder.transform(county_df)})
    indicator_names = (
        F.lit(encoder.names).cast("array<string>").alias("indicator_names")
    )
    return encoder.transform_to_array(county_df).select(
        PARCEL_KEY, "county_name", indicator_names, "indicators"
    )


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the main parcel measures to z-scores. Save the fitted means and standard deviations."""
    measures_df = select_columns(
        read_table(spark, data_dir, PROPERTIES), PARCEL_MEASURES, PARCEL_KEY
    )
    scaler = StandardScaler.fit(measures_df, PARCEL_MEASURES)
    save_tables(
        output_dir, {"models/standard_scale": models_to_df(spark, {"scaler": scaler})}
    )
    return scaler.transform(measures_df)


def measures_restored_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores of the main measures with the original values recovered by the inverse transform."""
    measures_df = select_columns(
        read_table(spark, data_dir, PROPERTIES), PARCEL_MEASURES, PARCEL_KEY
    )
    scaler = StandardScaler.fit(measures_df, PARCEL_MEASURES)
    return scaler.inverse_transform(
        scaler.transform(measures_df, SCALED_SUFFIX).drop(*PARCEL_MEASURES),
        SCALED_SUFFIX,
    )


def minmax_scale_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all parcels, fitting on the largest county and holding out the others."""
    split_label = recode(
        "fips", {LARGEST_COUNTY: "train", SECOND_COUNTY: "validate"}, default="test"
    )
    parcels_df = read_table(spark, data_dir, PROPERTIES).select(
        PARCEL_KEY, split_label.alias(SPLIT), *RANGE_SCALED_COLUMNS
    )
    return MinMaxScaler.fit(
        filter_train_rows(parcels_df), RANGE_SCALED_COLUMNS
    ).transform(parcels_df)


def apply_saved_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a preprocessor on the largest county, save it, then reload it and apply it to all parcels."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    model_path = f"{output_dir or new_scratch_path(spark, 'preparation')}/models/apply_saved_preparation"
    ParcelPreprocessor.fit(properties_df.filter(col("fips") == LARGEST_COUNTY)).save(
        spark, model_path
    )
    return ParcelPreprocessor.load(spark, model_path).transform(properties_df)
