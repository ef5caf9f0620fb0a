"""Univariate summary jobs: distinct values, descriptive statistics and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import (
    col,
    data_columns,
    numeric_columns,
    text_columns,
)
from tablewright.operators import describe, levels
from tablewright.operators.reshape import NAME
from tablewright.plans.sales import LOG_ERROR
from tablewright.queries.vocabulary import (
    ASSESSED_VALUE,
    CITY,
    RANK_ERROR,
    delinquency_flag,
    read_properties_with_heating,
)
from tablewright.sources.tables import (
    LOOKUPS,
    PARCEL_KEY,
    PROPERTIES,
    SALES,
    read_table,
)

ERROR_PROBABILITIES = [0, 0.001, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999, 1]


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each string column in the properties table."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    return levels.distinct_levels(properties_df, text_columns(properties_df))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcel count, proportion and frequency rank of each heating description, including nulls."""
    counts_df = levels.value_counts(
        read_properties_with_heating(spark, data_dir),
        "heatingorsystemdesc",
        drop_missing=False,
    )
    return counts_df.withColumn("frequency_rank", col("frequency_rank").cast("int"))


def code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each value in the seven lookup code columns of the properties table."""
    return levels.frequency_table(
        read_table(spark, data_dir, PROPERTIES), [code for code, _ in LOOKUPS.values()]
    )


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to help distinguish categorical from continuous columns."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    return levels.approximate_level_counts(
        properties_df, data_columns(properties_df, PARCEL_KEY)
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric property column."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    return describe.describe(properties_df, numeric_columns(properties_df, PARCEL_KEY))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric property column in a single pass."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    return describe.approximate_quartiles(
        properties_df, numeric_columns(properties_df, PARCEL_KEY), RANK_ERROR
    )


def describe_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of assessed value for each city."""
    return describe.describe(
        read_table(spark, data_dir, PROPERTIES), [ASSESSED_VALUE], by=[CITY]
    ).drop(NAME)


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and exact tail quantiles of log error across all sales."""
    return describe.quantile_table(
        read_table(spark, data_dir, SALES), [LOG_ERROR], ERROR_PROBABILITIES
    ).drop(NAME)


def rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tax delinquency rate for each city, with a 95% confidence interval."""
    parcels_df = read_table(spark, data_dir, PROPERTIES).select(
        CITY, delinquency_flag().alias("delinquent")
    )
    return describe.rate_by_class(parcels_df, ["delinquent"], by=[CITY]).drop(NAME)
