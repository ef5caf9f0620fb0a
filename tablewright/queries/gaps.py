"""Jobs that profile, drop and impute missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import missing
from tablewright.operators.projection import select_columns
from tablewright.plans.cleaning import DEFAULT_VALUES
from tablewright.queries.vocabulary import (
    AREA,
    ASSESSED_VALUE,
    LOT_SIZE,
    ZIP_CODE,
    read_properties_with_heating,
)
from tablewright.sources.models import models_to_df
from tablewright.sources.saved import save_tables
from tablewright.sources.tables import (
    FLOWER_KEY,
    FLOWERS,
    PARCEL_KEY,
    PROPERTIES,
    read_table,
)


def roll_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the properties table: its shape, and each column's data type and non-missing and missing counts."""
    return missing.table_profile(read_table(spark, data_dir, PROPERTIES), PARCEL_KEY)


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the properties table and flag columns that are more than 50% missing."""
    profile_df = missing.missing_by_column(
        read_table(spark, data_dir, PROPERTIES), PARCEL_KEY
    )
    return profile_df.withColumn("mostly_missing", missing.is_mostly_missing()).drop(
        "row_count"
    )


def mostly_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the properties table that are more than 50% missing, as candidates to drop."""
    return (
        missing_by_column(spark, data_dir)
        .filter("mostly_missing")
        .drop("mostly_missing")
    )


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the missing measurements of each flower."""
    return missing.missing_flags(read_table(spark, data_dir, FLOWERS), FLOWER_KEY)


def missing_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's missing value count and the number of parcels with that count, most complete first."""
    return missing.missing_distribution_by_row(
        read_table(spark, data_dir, PROPERTIES), PARCEL_KEY
    )


def missing_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels by their number of missing values."""
    return missing.missing_distribution(
        read_table(spark, data_dir, PROPERTIES), PARCEL_KEY
    )


def drop_sparse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop columns over 60% missing, then rows over 50% missing, and report each remaining parcel's completeness."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    pruned = missing.drop_sparse(
        properties_df, PARCEL_KEY, max_missing_in_column=0.6, max_missing_in_row=0.5
    )
    return _write_pruned(pruned, output_dir)


def require_complete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep columns at least 50% complete, then rows at least 70% complete, and report each row's completeness."""
    return _write_pruned(
        missing.filter_by_completeness(
            read_table(spark, data_dir, PROPERTIES), PARCEL_KEY
        ),
        output_dir,
    )


def complete_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flowers that have all four measurements."""
    return missing.drop_incomplete_rows(read_table(spark, data_dir, FLOWERS))


def fill_default_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing unit count, heating type, lot size and building quality with the cleaning defaults."""
    parcels_df = select_columns(
        read_properties_with_heating(spark, data_dir), list(DEFAULT_VALUES), PARCEL_KEY
    )
    return missing.fill_constant(parcels_df, DEFAULT_VALUES)


def fill_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing lot size and building quality with their medians. Save the fitted imputer."""
    columns = [LOT_SIZE, "buildingqualitytypeid"]
    parcels_df = select_columns(
        read_table(spark, data_dir, PROPERTIES), columns, PARCEL_KEY
    )
    imputer = missing.MedianFill.fit(parcels_df, columns)
    save_tables(
        output_dir, {"models/fill_median": models_to_df(spark, {"fill": imputer})}
    )
    return imputer.transform(parcels_df)


def impute_mean_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute three continuous columns with their means and four discrete ones with their modes. Save the imputer."""
    mean_columns = [AREA, ASSESSED_VALUE, "taxamount"]
    mode_columns = ["heatingorsystemtypeid", ZIP_CODE, "unitcnt", "propertyzoningdesc"]
    parcels_df = select_columns(
        read_table(spark, data_dir, PROPERTIES),
        [*mean_columns, *mode_columns],
        PARCEL_KEY,
    )
    imputer = missing.TypicalFill.fit(parcels_df, mean_columns, mode_columns)
    save_tables(
        output_dir, {"models/impute_mean_mode": models_to_df(spark, {"fill": imputer})}
    )
    return imputer.transform(parcels_df, count="filled_count")


def _write_pruned(pruned: DataFrame, output_dir: str | None) -> DataFrame:
    save_tables(output_dir, {"pruned": pruned})
    return missing.row_completeness(pruned, PARCEL_KEY).withColumnRenamed(
        "column_count", "kept_columns"
    )
