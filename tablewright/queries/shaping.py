"""Jobs that select, filter, derive, sort and reshape. They run individual study steps on the full source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.functions.columns import col
from tablewright.functions.predicates import is_in_year
from tablewright.functions.scalars import prefix_label, years_since
from tablewright.operators import projection, ranking, reshape
from tablewright.plans.cleaning import (
    COLUMN_RENAMES,
    REDUNDANT_COLUMNS,
    DEFAULT_CLEANING_CONFIG,
    INTEGER_COLUMNS,
    county_index,
)
from tablewright.plans.sales import SALE_DATE
from tablewright.plans.snapshot import COORDINATES, STUDY_YEAR, filter_geolocated
from tablewright.queries.vocabulary import (
    AREA,
    ASSESSED_VALUE,
    LAND_USE,
    PARCEL_MEASURES,
    has_overdue_tax,
)
from tablewright.sources.saved import save_tables
from tablewright.sources.tables import PARCEL_KEY, PROPERTIES, SALES, read_table


def main_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven main measures for every parcel."""
    return _select_with_key(read_table(spark, data_dir, PROPERTIES), PARCEL_MEASURES)


def plainly_named_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main measures, renamed to match the cleaned homes table."""
    return projection.rename_columns(main_measures(spark, data_dir), COLUMN_RENAMES)


def roll_without_redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the redundant columns from the properties table."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    redundant_columns = [
        name for name in properties_df.columns if name in REDUNDANT_COLUMNS
    ]
    return projection.nan_to_null(
        projection.drop_columns(properties_df, redundant_columns)
    )


def select_columns_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the categorical property columns and save the numeric ones. Both outputs include the parcel key."""
    dfs_by_type = projection.select_by_type(
        read_table(spark, data_dir, PROPERTIES), PARCEL_KEY
    )
    save_tables(output_dir, {"numeric": dfs_by_type["numeric"]})
    return dfs_by_type["categorical"]


def home_land_use_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels with one of the nine single-home land-use codes."""
    return _filter_parcels(
        spark, data_dir, DEFAULT_CLEANING_CONFIG.has_home_land_use(), [LAND_USE]
    )


def single_unit_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels with a bedroom, a bathroom, over 350 square feet, and a unit count that is missing or <= 1."""
    columns = ["bedroomcnt", "bathroomcnt", AREA, "unitcnt"]
    return _filter_parcels(
        spark, data_dir, DEFAULT_CLEANING_CONFIG.is_single_unit(), columns
    )


def parcels_below_value_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parcels assessed at under five million dollars."""
    return _filter_parcels(
        spark, data_dir, DEFAULT_CLEANING_CONFIG.is_within_caps(), [ASSESSED_VALUE]
    )


def delinquent_parcel_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual tax amount for each tax-delinquent parcel."""
    return _filter_parcels(spark, data_dir, has_overdue_tax(), ["taxamount"])


def located_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of parcels that have both a latitude and a longitude."""
    return _select_with_key(
        filter_geolocated(read_table(spark, data_dir, PROPERTIES)), COORDINATES
    )


def sales_of_study_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales dated 2017."""
    sales_df = read_table(spark, data_dir, SALES)
    return projection.nan_to_null(
        sales_df.filter(is_in_year(sales_df, SALE_DATE, STUDY_YEAR))
    )


def parcel_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each parcel's county as 0, 1 or 2."""
    return _select_with_key(
        read_table(spark, data_dir, PROPERTIES), ["fips"]
    ).withColumn("county", county_index())


def building_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's age as of 2021."""
    year_built_df = _select_with_key(
        read_table(spark, data_dir, PROPERTIES), ["yearbuilt"]
    )
    return year_built_df.withColumn(
        "home_age", years_since("yearbuilt", DEFAULT_CLEANING_CONFIG.current_year)
    )


def whole_number_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the code, count and year columns of the properties table from double to integer."""
    selected_df = _select_with_key(
        read_table(spark, data_dir, PROPERTIES), INTEGER_COLUMNS
    )
    return projection.truncate_to_integers(selected_df, INTEGER_COLUMNS)


def land_use_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each parcel's land-use code to a string label so that charts and models treat it as categorical."""
    land_use_df = _select_with_key(read_table(spark, data_dir, PROPERTIES), [LAND_USE])
    return land_use_df.withColumn(
        "land_use_label", prefix_label("landuse_", col(LAND_USE))
    )


def sort_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each parcel a row number in ascending order of assessed value."""
    values_df = _select_with_key(
        read_table(spark, data_dir, PROPERTIES), [ASSESSED_VALUE]
    )
    return ranking.number_rows(values_df, [ASSESSED_VALUE], PARCEL_KEY)


def preview_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the properties table, ordered by parcel key."""
    return ranking.head_rows(read_table(spark, data_dir, PROPERTIES), PARCEL_KEY)


def melt_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the main measures to long format, with seven rows per parcel."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    return reshape.melt(
        properties_df, PARCEL_MEASURES, ids=[PARCEL_KEY, "fips"], name="measurement"
    )


def _select_with_key(parcels: DataFrame, columns: Sequence[str]) -> DataFrame:
    return projection.nan_to_null(
        projection.select_columns(parcels, columns, PARCEL_KEY)
    )


def _filter_parcels(
    spark: SparkSession, data_dir: str, condition: Column, columns: Sequence[str]
) -> DataFrame:
    return _select_with_key(
        read_table(spark, data_dir, PROPERTIES).filter(condition), columns
    )
