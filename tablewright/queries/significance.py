"""Bivariate analysis jobs: crosstabs, significance tests and correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import col, numeric_columns
from tablewright.functions.predicates import is_above, is_below
from tablewright.functions.scalars import indicator
from tablewright.operators import bootstrap, correlation, rank_tests, t_tests
from tablewright.operators.binning import QuantileBins
from tablewright.operators.class_rank_tests import mann_whitney_by_class
from tablewright.operators.contingency import COLUMN_LEVEL, ROW_LEVEL, ContingencyTables
from tablewright.operators.projection import select_columns
from tablewright.operators.reshape import NAME
from tablewright.plans.cleaning import ERROR_QUARTILE
from tablewright.plans.sales import LOG_ERROR, join_sales_to_parcels
from tablewright.queries.vocabulary import (
    AREA,
    ASSESSED_VALUE,
    CITY,
    LAND_USE,
    LARGEST_COUNTY,
    NEW_HOME_CUTOFF_YEAR,
    OLD_HOME_CUTOFF_YEAR,
    PARCEL_MEASURES,
    SECOND_COUNTY,
    ZIP_CODE,
    delinquency_flag,
)
from tablewright.sources.saved import save_tables
from tablewright.sources.scratch import ScratchSpace
from tablewright.sources.tables import PARCEL_KEY, PROPERTIES, SALES, read_table

RANKED_MEASURES = [AREA, ASSESSED_VALUE, "bedroomcnt", "yearbuilt"]
COMPARISONS = ["county", "delinquent", "built"]


def crosstab_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate parcels by land use and heating code, including zero-count cells and marginal totals."""
    contingency = ContingencyTables(
        read_table(spark, data_dir, PROPERTIES),
        [LAND_USE],
        against="heatingorsystemtypeid",
    )
    return contingency.crosstab().drop(NAME).toDF("land_use", "heating", "row_count")


def land_use_expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed parcel counts by land use and county, with the counts expected under independence."""
    cells_df = ContingencyTables(
        read_table(spark, data_dir, PROPERTIES), [LAND_USE], against="fips"
    ).cells()
    return cells_df.select(
        col(ROW_LEVEL).alias(LAND_USE),
        col(COLUMN_LEVEL).alias("fips"),
        "observed",
        "expected",
    )


def chi_square_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run chi-square tests of tax delinquency against pool presence, county and city. Also save the cell counts."""
    has_pool = indicator(is_above("poolcnt", 0)).cast("double").alias("has_pool")
    parcels_df = read_table(spark, data_dir, PROPERTIES).select(
        has_pool, "fips", CITY, delinquency_flag().alias("overdue")
    )
    contingency = ContingencyTables(
        parcels_df, ["has_pool", "fips", CITY], against="overdue"
    )
    save_tables(output_dir, {"cells": contingency.cells()})
    return contingency.chi_square().withColumnRenamed(NAME, "variable")


def bedrooms_by_error_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected sale counts by bedroom count and error quartile, with the chi-square test result."""
    with ScratchSpace(spark) as scratch:
        sales_df = scratch.pin(
            _load_errors_with_parcels(spark, data_dir, ["bedroomcnt"]).dropna()
        )
        binned_df = QuantileBins.fit(sales_df, LOG_ERROR).transform(
            sales_df, ERROR_QUARTILE
        )
        contingency = ContingencyTables(
            binned_df, ["bedroomcnt"], against=ERROR_QUARTILE
        )
    return contingency.tested_cells().select(
        col(ROW_LEVEL).alias("bedroomcnt"),
        col(COLUMN_LEVEL).alias(ERROR_QUARTILE),
        "observed",
        (col("observed") / col("row_total")).alias("share"),
        "expected",
        "chi2",
        "dof",
        "p_value",
    )


def mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Mann-Whitney U tests on log error by county (the two largest), tax delinquency, and old vs. new homes."""
    results_df = rank_tests.mann_whitney(
        _load_errors_with_groups(spark, data_dir), LOG_ERROR, COMPARISONS
    )
    return results_df.withColumnRenamed(NAME, "comparison")


def exact_rank_tests_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Mann-Whitney U tests on log error within each zip code, by tax delinquency and old vs. new homes.

    P-values are exact for small samples.
    """
    sales_df = _load_errors_with_groups(spark, data_dir, ZIP_CODE)
    results_df = mann_whitney_by_class(
        sales_df, LOG_ERROR, ["delinquent", "built"], [ZIP_CODE]
    )
    return select_columns(results_df, results_df.columns, key=NAME).withColumnRenamed(
        NAME, "comparison"
    )


def error_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate and test differences in mean log error by county, tax delinquency, and old vs. new homes (Welch)."""
    results_df = t_tests.welch_test(
        _load_errors_with_groups(spark, data_dir), LOG_ERROR, COMPARISONS
    )
    return results_df.withColumnRenamed(NAME, "comparison")


def spearman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of log error with area, value, bedrooms and year built across all sales."""
    sales_df = _load_errors_with_parcels(spark, data_dir, RANKED_MEASURES)
    return rank_tests.spearman(sales_df, RANKED_MEASURES, LOG_ERROR).withColumnRenamed(
        NAME, "variable"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric columns in the properties table."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    return correlation.correlation_matrix(
        properties_df, numeric_columns(properties_df, PARCEL_KEY)
    )


def pair_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line for every pair of the main measures."""
    return correlation.pair_regression(
        read_table(spark, data_dir, PROPERTIES), PARCEL_MEASURES
    )


def regression_bands(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Evaluate the regression line for each pair of main measures at 100 points, with a 95% bootstrap confidence band."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    return bootstrap.regression_bands(
        properties_df, PARCEL_MEASURES, bootstrap.BootstrapConfig(PARCEL_KEY, seed)
    )


def _load_errors_with_parcels(
    spark: SparkSession, data_dir: str, parcel_columns: list[str]
) -> DataFrame:
    properties_df = read_table(spark, data_dir, PROPERTIES)
    sales_df = read_table(spark, data_dir, SALES)
    return join_sales_to_parcels(sales_df, properties_df, parcel_columns).select(
        LOG_ERROR, *parcel_columns
    )


def _load_errors_with_groups(
    spark: SparkSession, data_dir: str, *further_columns: str
) -> DataFrame:
    group_exprs = [
        _group_index(col("fips") == LARGEST_COUNTY, col("fips") == SECOND_COUNTY),
        delinquency_flag(),
        _group_index(
            is_below("yearbuilt", OLD_HOME_CUTOFF_YEAR),
            is_above("yearbuilt", NEW_HOME_CUTOFF_YEAR),
        ),
    ]
    sales_df = _load_errors_with_parcels(
        spark, data_dir, ["fips", "taxdelinquencyflag", "yearbuilt", *further_columns]
    )
    return sales_df.withColumns(dict(zip(COMPARISONS, group_exprs)))


def _group_index(in_first_group: Column, in_second_group: Column) -> Column:
    return F.when(in_first_group, 0).when(in_second_group, 1)
