"""Source table column names and predicates shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.functions.columns import col
from tablewright.functions.scalars import indicator
from tablewright.operators.joins import join_lookups
from tablewright.sources.tables import PROPERTIES, read_table

AREA = "calculatedfinishedsquarefeet"
LOT_SIZE = "lotsizesquarefeet"
ASSESSED_VALUE = "taxvaluedollarcnt"
LAND_VALUE = "landtaxvaluedollarcnt"
LAND_USE = "propertylandusetypeid"
CITY = "regionidcity"
ZIP_CODE = "regionidzip"

# The seven main measures, as named in the properties table and in the cleaned homes table.
PARCEL_MEASURES = [
    "bathroomcnt",
    "bedroomcnt",
    AREA,
    LOT_SIZE,
    "yearbuilt",
    ASSESSED_VALUE,
    LAND_VALUE,
]
HOME_MEASURES = [
    "bathrooms",
    "bedrooms",
    AREA,
    LOT_SIZE,
    "home_age",
    "home_value",
    LAND_VALUE,
]

# FIPS codes of the two counties with the most parcels.
LARGEST_COUNTY = 6037
SECOND_COUNTY = 6059

# Homes built before the first year count as old, and those built after the second as new.
OLD_HOME_CUTOFF_YEAR = 1960
NEW_HOME_CUTOFF_YEAR = 2000

# Maximum rank error of approximate quantiles, as a fraction of the row count.
RANK_ERROR = 0.001


def has_overdue_tax() -> Column:
    """Return a predicate for tax-delinquent parcels that can be pushed down to the scan."""
    return col("taxdelinquencyflag") == "Y"


def delinquency_flag() -> Column:
    """Return 1 for a tax-delinquent parcel and 0 otherwise."""
    return indicator(has_overdue_tax())


def read_properties_with_heating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the properties table joined with each parcel's heating system description."""
    heating_df = read_table(spark, data_dir, "heatingorsystemtype")
    return join_lookups(
        read_table(spark, data_dir, PROPERTIES), {"heatingorsystemtypeid": heating_df}
    )
