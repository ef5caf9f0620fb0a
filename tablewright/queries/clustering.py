"""K-means clustering jobs for customers, flowers and parcels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import col, numeric_columns
from tablewright.functions.scalars import prefix_label
from tablewright.operators.correlation import correlation_matrix
from tablewright.operators.kmeans import CLUSTER, DEFAULT_SEED
from tablewright.operators.projection import select_columns
from tablewright.operators.splitting import SPLIT, filter_train_rows
from tablewright.plans.cleaning import clean_homes
from tablewright.plans.preparation import HOME_SEED, split_homes
from tablewright.plans.segments import (
    LABEL_PREFIX,
    ElbowSweep,
    ScalingComparison,
    SegmentationModel,
    SegmentationResult,
    summarize_errors_by_segment,
    standardize_complete_rows,
)
from tablewright.plans.study import load_study_snapshot
from tablewright.sources.saved import save_tables
from tablewright.sources.tables import (
    FLOWER_KEY,
    FLOWERS,
    PARCEL_KEY,
    PROPERTIES,
    SALES,
    CUSTOMER_KEY,
    CUSTOMERS,
    read_table,
)

SHOPPER_FEATURES = ["age", "spending_score"]
FLOWER_WIDTH_FEATURES = ["petal_width", "sepal_width"]
FLOWER_SHAPE_FEATURES = ["petal_width", "sepal_length", "petal_length"]
LOCATION_YEAR_FEATURES = ["latitude", "longitude", "yearbuilt"]
LOCATION_AGE_FEATURES = ["latitude", "longitude", "home_age"]

# Initial parcel cluster centers as z-scores: alternating corners of a cube centered on the mean.
PARCEL_INITIAL_CENTERS = [(-1, -1, -1), (-1, 1, 1), (1, -1, 1), (1, 1, -1)]
# Predefined centers of the four flower types, as z-scores of petal and sepal width.
FLOWER_TYPE_CENTERS = [(-1.1, 1.0), (-0.3, -1.2), (1.0, -0.5), (1.3, 1.0)]


def segment_mall_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster customers by age and spending score (k=3). Save the centers, profile and correlations."""
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    return _run_segmentation(
        "segment_mall_customers",
        customers_df,
        CUSTOMER_KEY,
        SHOPPER_FEATURES,
        3,
        output_dir,
        seed,
    )


def segment_iris_widths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster flowers by petal and sepal width (k=4). Save the centers, profile and correlations."""
    flowers_df = read_table(spark, data_dir, FLOWERS)
    return _run_segmentation(
        "segment_iris_widths",
        flowers_df,
        FLOWER_KEY,
        FLOWER_WIDTH_FEATURES,
        4,
        output_dir,
        seed,
    )


def segment_iris_three_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster flowers by three measurements (k=3). Save the centers, profile and correlations."""
    flowers_df = read_table(spark, data_dir, FLOWERS)
    return _run_segmentation(
        "segment_iris_three_features",
        flowers_df,
        FLOWER_KEY,
        FLOWER_SHAPE_FEATURES,
        3,
        output_dir,
        seed,
    )


def elbow_mall_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the customer inertia curve for k from 2 to 11. Save the centers for each k."""
    sweep = ElbowSweep.fit(
        read_table(spark, data_dir, CUSTOMERS), SHOPPER_FEATURES, seed=seed
    )
    return save_tables(output_dir, sweep.tables())["curve"]


def elbow_iris(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the flower inertia curve for k from 2 to 11. Save the centers for each k."""
    sweep = ElbowSweep.fit(
        read_table(spark, data_dir, FLOWERS), FLOWER_WIDTH_FEATURES, seed=seed
    )
    return save_tables(output_dir, sweep.tables())["curve"]


def cluster_separation(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute per-cluster and overall silhouette scores of the flower clusters for k from 2 to 11."""
    return ElbowSweep.fit(
        read_table(spark, data_dir, FLOWERS), FLOWER_WIDTH_FEATURES, seed=seed
    ).separation()


def choose_cluster_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster customers with ``k`` chosen by the elbow method. Save the inertia curve and segment tables."""
    customers_df = select_columns(
        read_table(spark, data_dir, CUSTOMERS), SHOPPER_FEATURES, CUSTOMER_KEY
    )
    sweep = ElbowSweep.fit(customers_df, SHOPPER_FEATURES, seed=seed)
    k = sweep.best_k()
    segmentation = sweep.segments(k)
    save_tables(
        output_dir,
        {"curve": sweep.curve(), **segmentation.tables("choose_cluster_count")},
    )
    return segmentation.labelled().withColumn("k", F.lit(k))


def flower_cluster_centers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the scaled center and size of each of four flower clusters."""
    segmentation = SegmentationResult.fit(
        read_table(spark, data_dir, FLOWERS), FLOWER_WIDTH_FEATURES, 4, seed
    )
    return segmentation.profile().select(
        CLUSTER, *segmentation.segmenter.kmeans.features, "members"
    )


def flower_cluster_profile(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the size and mean measurements, in centimetres, of each of three flower clusters."""
    profile_df = SegmentationResult.fit(
        read_table(spark, data_dir, FLOWERS), FLOWER_SHAPE_FEATURES, 3, seed
    ).profile()
    return profile_df.select(
        CLUSTER, "members", *(f"mean_{name}" for name in FLOWER_SHAPE_FEATURES)
    )


def shopper_halves_inertia(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the size and inertia of each of two customer segments, to identify which one to split next."""
    profile_df = SegmentationResult.fit(
        read_table(spark, data_dir, CUSTOMERS), SHOPPER_FEATURES, 2, seed
    ).profile()
    return profile_df.select(CLUSTER, "members", "inertia")


def cluster_centers_raw_units(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the centers of three customer segments in scaled and original units (years and score points)."""
    return SegmentationResult.fit(
        read_table(spark, data_dir, CUSTOMERS), SHOPPER_FEATURES, 3, seed
    ).profile_by_feature()


def cluster_overlay(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count the members of three flower clusters per grid cell, with cluster centers in centimetres."""
    segmentation = SegmentationResult.fit(
        read_table(spark, data_dir, FLOWERS), FLOWER_WIDTH_FEATURES, 3, seed
    )
    return segmentation.overlay(FLOWER_WIDTH_FEATURES).drop("x_mid", "y_mid")


def cluster_scatter_3d(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count the members of three flower clusters per 3-D grid cell, with cell midpoints and centers as z-scores."""
    return SegmentationResult.fit(
        read_table(spark, data_dir, FLOWERS), FLOWER_SHAPE_FEATURES, 3, seed
    ).overlay(FLOWER_SHAPE_FEATURES, scaled=True)


def scaled_versus_raw_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each customer's segment with and without feature scaling. Save both profiles and their overlap."""
    customers_df = select_columns(
        read_table(spark, data_dir, CUSTOMERS), SHOPPER_FEATURES, CUSTOMER_KEY
    )
    comparison = ScalingComparison.fit(customers_df, SHOPPER_FEATURES, 3, seed)
    save_tables(output_dir, comparison.tables())
    return comparison.assignments()


def assign_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flower to the nearest of four predefined centers and report the squared distance."""
    flowers_df = read_table(spark, data_dir, FLOWERS)
    _, scaler = standardize_complete_rows(flowers_df, FLOWER_WIDTH_FEATURES)
    assigned_df = SegmentationModel.from_centers(scaler, FLOWER_TYPE_CENTERS).assign(
        flowers_df, distance="squared_distance"
    )
    cluster_label = prefix_label(LABEL_PREFIX, col(CLUSTER)).alias("cluster_label")
    return assigned_df.select(FLOWER_KEY, CLUSTER, cluster_label, "squared_distance")


def kmeans_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize four parcel clusters fitted on location and year built from fixed initial centers."""
    segmentation = _fit_parcel_segments(spark, data_dir)
    kmeans = segmentation.segmenter.kmeans
    return segmentation.profile().select(
        CLUSTER,
        *kmeans.features,
        col("members").alias("parcels"),
        "inertia",
        F.lit(kmeans.iterations).alias("rounds"),
    )


def segment_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize location, year built and sale price estimation error for each of the four parcel clusters."""
    profile_df = summarize_errors_by_segment(
        _fit_parcel_segments(spark, data_dir), read_table(spark, data_dir, SALES)
    )
    mean_columns = [f"mean_{name}" for name in LOCATION_YEAR_FEATURES]
    error_columns = ["sale_rows", "error_mean", "error_std", "error_median"]
    return profile_df.select(
        CLUSTER, col("members").alias("parcels"), *mean_columns, *error_columns
    )


def segment_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = HOME_SEED,
) -> DataFrame:
    """Cluster the cleaned homes by location and age (k=4), fitting on the train split only. Save the centers."""
    homes_df = clean_homes(load_study_snapshot(spark, data_dir, output_dir))
    features_df = split_homes(homes_df, seed).select(
        PARCEL_KEY, *LOCATION_AGE_FEATURES, SPLIT
    )
    segmentation = SegmentationResult.fit(
        filter_train_rows(features_df),
        LOCATION_AGE_FEATURES,
        4,
        seed,
        merge_equal=False,
    )
    save_tables(output_dir, segmentation.tables("segment_properties"))
    return segmentation.segmenter.label(features_df)


def _run_segmentation(
    job: str,
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    output_dir: str | None,
    seed: int,
) -> DataFrame:
    segmentation = SegmentationResult.fit(
        select_columns(df, features, key), features, k, seed
    )
    save_tables(
        output_dir,
        {
            **segmentation.tables(job),
            "correlations": correlation_matrix(df, numeric_columns(df, key)),
        },
    )
    return segmentation.labelled()


def _fit_parcel_segments(spark: SparkSession, data_dir: str) -> SegmentationResult:
    parcels_df = select_columns(
        read_table(spark, data_dir, PROPERTIES), LOCATION_YEAR_FEATURES, PARCEL_KEY
    )
    return SegmentationResult.fit_from(
        parcels_df, LOCATION_YEAR_FEATURES, PARCEL_INITIAL_CENTERS, merge_equal=False
    )
