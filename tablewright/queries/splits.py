"""Jobs that split and sample rows deterministically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.predicates import all_not_missing
from tablewright.operators import splitting
from tablewright.operators.projection import select_columns
from tablewright.operators.splitting import VALIDATE_BASED_FRACTIONS, SPLIT
from tablewright.plans.preparation import prepare_shoppers, split_and_minmax
from tablewright.queries.vocabulary import ASSESSED_VALUE, LAND_USE, delinquency_flag
from tablewright.sources.saved import save_tables
from tablewright.sources.tables import (
    FLOWER_KEY,
    FLOWERS,
    PARCEL_KEY,
    PROPERTIES,
    CUSTOMER_KEY,
    CUSTOMERS,
    read_table,
)

POINTS_PER_CLASS = 200


def split_exact(spark: SparkSession, data_dir: str, seed: int = 3210) -> DataFrame:
    """Split all parcels into train, validation and test sets of exact sizes."""
    return splitting.split_exact(
        read_table(spark, data_dir, PROPERTIES).select(PARCEL_KEY), PARCEL_KEY, seed
    )


def split_stable_shares(
    spark: SparkSession, data_dir: str, seed: int = 123
) -> DataFrame:
    """Split all parcels so that existing assignments stay stable as the properties table grows."""
    return splitting.split_stable(
        read_table(spark, data_dir, PROPERTIES).select(PARCEL_KEY), PARCEL_KEY, seed
    )


def split_stratified(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """Split all parcels, stratified by land use, with exact sizes in each stratum."""
    parcels_df = read_table(spark, data_dir, PROPERTIES).select(PARCEL_KEY, LAND_USE)
    return splitting.split_exact(
        parcels_df, PARCEL_KEY, seed, VALIDATE_BASED_FRACTIONS, stratify=[LAND_USE]
    )


def split_features_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 3210
) -> DataFrame:
    """Split the customers, using spending score as the target. Also save the features and target for each split."""
    customers_df = read_table(spark, data_dir, CUSTOMERS).withColumnRenamed(
        "spending_score", "target"
    )
    split_df = splitting.split_exact(customers_df, CUSTOMER_KEY, seed)
    save_tables(
        output_dir,
        splitting.separate_features_and_target(split_df, CUSTOMER_KEY, "target"),
    )
    return select_columns(split_df, [SPLIT, *customers_df.columns], CUSTOMER_KEY)


def prepare_mall_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 3210
) -> DataFrame:
    """Remove outliers, then encode, split and scale the customers. Also save the three splits and the scaler."""
    prepared = prepare_shoppers(read_table(spark, data_dir, CUSTOMERS), seed)
    save_tables(output_dir, prepared.tables("prepare_mall_customers"))
    return prepared.rows.select(
        CUSTOMER_KEY, SPLIT, "age", "annual_income", "spending_score", "male"
    )


def prepare_flowers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 3210
) -> DataFrame:
    """Split the flowers and apply min-max scaling fitted on the training set. Also save the splits and the scaler."""
    prepared = split_and_minmax(read_table(spark, data_dir, FLOWERS), FLOWER_KEY, seed)
    save_tables(output_dir, prepared.tables("prepare_flowers"))
    return prepared.rows


def sample_by_class(spark: SparkSession, data_dir: str, seed: int = 123) -> DataFrame:
    """Randomly sample up to 200 parcels per county and tax delinquency status, for use in a swarm plot."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    assessed_df = properties_df.filter(all_not_missing(properties_df, [ASSESSED_VALUE]))
    parcels_df = assessed_df.select(
        "fips", delinquency_flag().alias("delinquent"), PARCEL_KEY, ASSESSED_VALUE
    )
    sampled_df = splitting.sample_by_class(
        parcels_df, PARCEL_KEY, ["fips", "delinquent"], POINTS_PER_CLASS, seed
    )
    return sampled_df.select(
        "fips", "delinquent", "draw", "group_size", PARCEL_KEY, ASSESSED_VALUE
    )
