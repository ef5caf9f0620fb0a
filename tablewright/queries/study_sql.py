"""DuckDB reference queries for the study stages. Per-parcel split assignments are not covered."""

from tablewright.plans.cleaning import HOME_COLUMNS, REDUNDANT_COLUMNS
from tablewright.queries.acquisition_sql import SNAPSHOT_SQL
from tablewright.queries.shaping_sql import (
    COUNTY_INDEX,
    HAS_HOME_LAND_USE,
    IS_SINGLE_UNIT,
)
from tablewright.queries.vocabulary_sql import (
    PROPERTY_COLUMN_TYPES,
    histogram_counts_sql,
    unpivot_sql,
    quartile_label_sql,
)
from tablewright.sources.tables import LOOKUPS

_COLUMN_TYPES = {
    **PROPERTY_COLUMN_TYPES,
    "estimate_error": "double",
    "transactiondate": "string",
    **{description: "string" for _, description in LOOKUPS.values()},
}
_STRING_COLUMNS = tuple(
    name for name, dtype in _COLUMN_TYPES.items() if dtype == "string"
)
_FILLED_COLUMNS = (
    "unitcnt",
    "heatingorsystemdesc",
    "lotsizesquarefeet",
    "buildingqualitytypeid",
)
_PLOT_COLUMNS = [
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "estimate_error",
    "taxvaluedollarcnt",
]

# The cleaning steps, expressed over unpivoted values. ``rows_N`` and ``columns_N`` hold what remains after step N.
_CLEANING_CTES = f"""
    snapshot AS MATERIALIZED (
        SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _STRING_COLUMNS)}) FROM ({SNAPSHOT_SQL})
    ),
    gaps AS MATERIALIZED (
        SELECT parcelid, column_name FROM {unpivot_sql("snapshot", list(_COLUMN_TYPES), ["parcelid"], "VARCHAR")}
        WHERE value IS NULL
    ),
    unfilled_gaps AS (SELECT * FROM gaps WHERE column_name NOT IN {_FILLED_COLUMNS}),
    columns_1 AS (SELECT unnest({list(_COLUMN_TYPES)}) AS column_name),
    rows_2 AS (SELECT * FROM snapshot WHERE {HAS_HOME_LAND_USE}),
    rows_3 AS (SELECT * FROM rows_2 WHERE {IS_SINGLE_UNIT}),
    columns_4 AS MATERIALIZED (
        SELECT * FROM columns_1 WHERE column_name IN {HOME_COLUMNS} OR column_name NOT IN (
            SELECT column_name FROM gaps JOIN rows_3 USING (parcelid)
            GROUP BY 1 HAVING 2 * count(*) > (SELECT count(*) FROM rows_3)
        )
    ),
    rows_4 AS MATERIALIZED (
        SELECT * FROM rows_3 WHERE parcelid NOT IN (
            SELECT parcelid FROM gaps JOIN columns_4 USING (column_name) GROUP BY 1
            HAVING (SELECT count(*) FROM columns_4) - count(*) < (1 - 0.7::DOUBLE) * (SELECT count(*) FROM columns_4)
        )
    ),
    columns_5 AS (SELECT * FROM columns_4 WHERE column_name NOT IN {REDUNDANT_COLUMNS} UNION ALL SELECT 'county'),
    rows_7 AS (SELECT * FROM rows_4 WHERE taxvaluedollarcnt < 5000000),
    rows_8 AS MATERIALIZED (
        SELECT * FROM rows_7
        WHERE parcelid NOT IN (SELECT parcelid FROM unfilled_gaps JOIN columns_5 USING (column_name))
    )
"""

_CLEANING_STEPS = [
    ("snapshot", "snapshot", "columns_1", "gaps"),
    ("land_use", "rows_2", "columns_1", "gaps"),
    ("single_unit", "rows_3", "columns_1", "gaps"),
    ("sparse", "rows_4", "columns_4", "gaps"),
    ("columns", "rows_4", "columns_5", "gaps"),
    ("filled", "rows_4", "columns_5", "unfilled_gaps"),
    ("value_cap", "rows_7", "columns_5", "unfilled_gaps"),
    ("complete", "rows_8", "columns_5", "unfilled_gaps"),
]

SNAPSHOT_OVERVIEW = f"""
    WITH {_CLEANING_CTES}
    SELECT column_name, CASE WHEN column_name IN {_STRING_COLUMNS} THEN 'text' ELSE 'number' END AS kind,
        row_count, {len(_COLUMN_TYPES)} AS column_count, row_count - missing AS present, missing,
        100::DOUBLE * missing / nullif(row_count, 0) AS percent_missing, histogram
    FROM (
        SELECT column_name, (SELECT count(*) FROM snapshot) AS row_count, count(parcelid) AS missing
        FROM columns_1 LEFT JOIN gaps USING (column_name) GROUP BY column_name
    ) LEFT JOIN {histogram_counts_sql(unpivot_sql("snapshot", _PLOT_COLUMNS))} USING (column_name)
"""

CLEAN_HOMES = f"""
    WITH {_CLEANING_CTES}
    SELECT parcelid, propertylandusetypeid, latitude, longitude, trunc(fips)::BIGINT AS fips,
        trunc(regionidcounty)::BIGINT AS regionidcounty, regionidcity, trunc(regionidzip)::BIGINT AS regionidzip,
        rawcensustractandblock, trunc(bedroomcnt)::BIGINT AS bedrooms, bathroomcnt AS bathrooms,
        trunc(roomcnt)::BIGINT AS roomcnt, trunc(coalesce(unitcnt, 1))::BIGINT AS unitcnt,
        calculatedfinishedsquarefeet, coalesce(lotsizesquarefeet, 7314) AS lotsizesquarefeet,
        trunc(coalesce(buildingqualitytypeid, 6))::BIGINT AS buildingqualitytypeid,
        trunc(yearbuilt)::BIGINT AS yearbuilt, structuretaxvaluedollarcnt, landtaxvaluedollarcnt,
        taxvaluedollarcnt AS home_value, taxamount, trunc(assessmentyear)::BIGINT AS assessmentyear,
        estimate_error, transactiondate, coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc,
        {COUNTY_INDEX} AS county, trunc(2021 - yearbuilt)::BIGINT AS home_age,
        {quartile_label_sql("estimate_error", "rows_8")} AS error_quartile
    FROM rows_8
"""


def clean_homes_sql(snapshot_sql: str) -> str:
    """Return the ``CLEAN_HOMES`` query with ``snapshot_sql`` in place of the default snapshot query."""
    return CLEAN_HOMES.replace(SNAPSHOT_SQL, snapshot_sql)


CLEANING_FUNNEL = f"WITH {_CLEANING_CTES}" + " UNION ALL ".join(
    f"""
    SELECT {step} AS step, '{name}' AS step_name, (SELECT count(*) FROM {rows_cte}) AS row_count,
        (SELECT count(*) FROM {columns_cte})::INT AS column_count,
        (SELECT count(*) FROM {nulls_cte} JOIN {rows_cte} USING (parcelid) JOIN {columns_cte} USING (column_name)) AS null_cells
    """
    for step, (name, rows_cte, columns_cte, nulls_cte) in enumerate(
        _CLEANING_STEPS, start=1
    )
)

STUDY_OUTPUT_SIZES = f"""
    WITH {_CLEANING_CTES},
    tested AS (SELECT count(*) AS n, ceil(0.2::DOUBLE * count(*))::BIGINT AS test FROM rows_8),
    sizes AS (SELECT *, ceil(0.3::DOUBLE * (n - test))::BIGINT AS validate FROM tested)
    SELECT output_name, row_count, row_count AS distinct_parcels
    FROM (
        SELECT unnest(['snapshot', 'clean', 'train', 'validate', 'test']) AS output_name,
            unnest([(SELECT count(*) FROM snapshot), n, n - test - validate, validate, test]) AS row_count
        FROM sizes
    )
"""
