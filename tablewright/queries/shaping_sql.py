"""DuckDB reference queries for the shaping jobs."""

from tablewright.queries.vocabulary import PARCEL_MEASURES
from tablewright.queries.vocabulary_sql import PROPERTIES_SQL, SALES_SQL, unpivot_sql

HAS_HOME_LAND_USE = (
    "propertylandusetypeid IN (261, 262, 263, 264, 266, 268, 273, 276, 279)"
)

IS_SINGLE_UNIT = """
    bedroomcnt > 0 AND bathroomcnt > 0 AND calculatedfinishedsquarefeet > 350 AND coalesce(unitcnt <= 1, true)
"""

COUNTY_INDEX = "(CASE fips WHEN 6037 THEN 0 WHEN 6059 THEN 1 ELSE 2 END)::BIGINT"

MAIN_MEASURES = f"SELECT parcelid, {', '.join(PARCEL_MEASURES)} FROM {PROPERTIES_SQL}"

RENAMED_MEASURES = f"""
    SELECT parcelid, bathroomcnt AS bathrooms, bedroomcnt AS bedrooms, calculatedfinishedsquarefeet,
        lotsizesquarefeet, yearbuilt, taxvaluedollarcnt AS home_value, landtaxvaluedollarcnt
    FROM {PROPERTIES_SQL}
"""

PROPERTIES_WITHOUT_REDUNDANT_COLUMNS = f"""
    SELECT * EXCLUDE (
        id, calculatedbathnbr, finishedsquarefeet12, fullbathcnt, heatingorsystemtypeid,
        propertycountylandusecode, propertyzoningdesc, censustractandblock
    ) FROM {PROPERTIES_SQL}
"""

CATEGORICAL_COLUMNS = """
    SELECT parcelid, propertycountylandusecode, propertyzoningdesc, taxdelinquencyflag FROM properties_2017
"""

HOME_LAND_USE_PARCELS = f"SELECT parcelid, propertylandusetypeid FROM {PROPERTIES_SQL} WHERE {HAS_HOME_LAND_USE}"

SINGLE_UNIT_PARCELS = f"""
    SELECT parcelid, bedroomcnt, bathroomcnt, calculatedfinishedsquarefeet, unitcnt FROM {PROPERTIES_SQL} WHERE {IS_SINGLE_UNIT}
"""

PARCELS_BELOW_VALUE_CAP = f"SELECT parcelid, taxvaluedollarcnt FROM {PROPERTIES_SQL} WHERE taxvaluedollarcnt < 5000000"

DELINQUENT_PARCEL_TAXES = (
    f"SELECT parcelid, taxamount FROM {PROPERTIES_SQL} WHERE taxdelinquencyflag = 'Y'"
)

PARCELS_WITH_COORDINATES = f"SELECT parcelid, latitude, longitude FROM {PROPERTIES_SQL} WHERE latitude + longitude IS NOT NULL"

SALES_IN_STUDY_YEAR = (
    f"SELECT * FROM {SALES_SQL} WHERE starts_with(transactiondate, '2017')"
)

PARCEL_COUNTIES = (
    f"SELECT parcelid, fips, {COUNTY_INDEX} AS county FROM {PROPERTIES_SQL}"
)

BUILDING_AGES = (
    f"SELECT parcelid, yearbuilt, 2021 - yearbuilt AS home_age FROM {PROPERTIES_SQL}"
)

INTEGER_CAST_COLUMNS = f"""
    SELECT parcelid, trunc(fips)::BIGINT AS fips, trunc(regionidcounty)::BIGINT AS regionidcounty,
        trunc(regionidzip)::BIGINT AS regionidzip, trunc(bedroomcnt)::BIGINT AS bedroomcnt,
        trunc(roomcnt)::BIGINT AS roomcnt, trunc(unitcnt)::BIGINT AS unitcnt,
        trunc(buildingqualitytypeid)::BIGINT AS buildingqualitytypeid, trunc(yearbuilt)::BIGINT AS yearbuilt,
        trunc(assessmentyear)::BIGINT AS assessmentyear
    FROM {PROPERTIES_SQL}
"""

LAND_USE_LABELS = f"""
    SELECT parcelid, propertylandusetypeid, 'landuse_' || propertylandusetypeid::VARCHAR AS land_use_label FROM {PROPERTIES_SQL}
"""

PARCELS_BY_VALUE = f"""
    SELECT parcelid, taxvaluedollarcnt,
        row_number() OVER (ORDER BY taxvaluedollarcnt NULLS LAST, parcelid) - 1 AS sort_index
    FROM {PROPERTIES_SQL}
"""

FIRST_PARCELS = f"SELECT * FROM {PROPERTIES_SQL} ORDER BY parcelid LIMIT 5"

MELTED_MEASURES = f"""
    SELECT parcelid, fips, column_name AS measurement, value
    FROM {unpivot_sql(PROPERTIES_SQL, PARCEL_MEASURES, ["parcelid", "fips"])}
"""
