"""Jobs that aggregate full tables into small summary tables for plotting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import numeric_columns
from tablewright.operators import distributions, grids, outliers
from tablewright.operators.reshape import NAME
from tablewright.plans.sales import LOG_ERROR, join_sales_to_parcels
from tablewright.queries.vocabulary import (
    AREA,
    ASSESSED_VALUE,
    LAND_USE,
    PARCEL_MEASURES,
    delinquency_flag,
)
from tablewright.sources.scratch import ScratchSpace, materialize_summary
from tablewright.sources.tables import (
    FLOWERS,
    PARCEL_KEY,
    PROPERTIES,
    SALES,
    CUSTOMER_KEY,
    CUSTOMERS,
    read_table,
)

FLOWER_AXES = ["petal_width", "sepal_length", "petal_length"]


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram for each numeric column of the properties table."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    return grids.histogram(
        properties_df, numeric_columns(properties_df, PARCEL_KEY), bins=20
    )


def shopper_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for customer age, income and spending score."""
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    return outliers.box_summary(
        customers_df, numeric_columns(customers_df, CUSTOMER_KEY)
    ).drop("multiplier")


def letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute letter values (nested tail quantiles) of assessed value by land use, with the overall mean."""
    values_df = read_table(spark, data_dir, PROPERTIES).select(LAND_USE, ASSESSED_VALUE)
    quantiles_df = distributions.letter_values(
        values_df, [ASSESSED_VALUE], by=[LAND_USE]
    )
    return distributions.with_overall_mean(
        quantiles_df, values_df, [ASSESSED_VALUE]
    ).drop(NAME)


def letter_values_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute letter values (nested tail quantiles) of the main measures by county, in long format."""
    quantiles_df = distributions.letter_values(
        read_table(spark, data_dir, PROPERTIES), PARCEL_MEASURES, by=["fips"]
    )
    return quantiles_df.withColumnRenamed(NAME, "measurement")


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves of area and year built by county and tax delinquency status, for violin plots."""
    measure_columns = [AREA, "yearbuilt"]
    parcels_df = read_table(spark, data_dir, PROPERTIES).select(
        "fips", delinquency_flag().alias("delinquent"), *measure_columns
    )
    curves_df = distributions.density_curves(
        parcels_df, measure_columns, by=["fips", "delinquent"]
    )
    return curves_df.withColumnRenamed(NAME, "measurement")


def scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each county's sales in a 50x50 histogram of area against log error."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    sales_df = read_table(spark, data_dir, SALES)
    with ScratchSpace(spark) as scratch:
        points_df = scratch.pin(
            join_sales_to_parcels(sales_df, properties_df, ["fips", AREA]).select(
                "fips", AREA, LOG_ERROR
            )
        )
        return materialize_summary(
            grids.scatter_grid(points_df, [AREA, LOG_ERROR], bins=50, by=["fips"])
        )


def scatter_grid_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 3-D histogram of three flower measurements, with 20 bins per axis."""
    return grids.scatter_grid(
        read_table(spark, data_dir, FLOWERS), FLOWER_AXES, bins=20
    )


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2-D histogram for each pair of the main parcel measures, by county."""
    return grids.pair_grid(
        read_table(spark, data_dir, PROPERTIES), PARCEL_MEASURES, by=["fips"]
    )
