"""DuckDB reference queries for the acquisition jobs."""

from tablewright.queries.vocabulary_sql import (
    PROPERTIES_SQL,
    PROPERTY_COLUMN_TYPES,
    SALES_SQL,
)
from tablewright.sources.tables import LOOKUPS

_LOOKUP_JOINS = " ".join(
    f"LEFT JOIN {table} USING ({code})" for table, (code, _) in LOOKUPS.items()
)
_CODES = ", ".join(code for code, _ in LOOKUPS.values())
_DESCRIPTIONS = ", ".join(description for _, description in LOOKUPS.values())

SALE_MAXIMA = f"""
    SELECT parcelid, max(logerror) AS estimate_error, max(transactiondate) AS transactiondate
    FROM {SALES_SQL} GROUP BY parcelid
"""

SALE_HISTORY = f"SELECT parcelid, logerror, max(transactiondate) AS transactiondate FROM {SALES_SQL} GROUP BY ALL"

LATEST_SALES = f"""
    SELECT * FROM {SALES_SQL}
    QUALIFY row_number() OVER (
        PARTITION BY parcelid ORDER BY transactiondate DESC NULLS LAST, logerror DESC NULLS LAST
    ) = 1
"""


def _build_snapshot_sql(per_parcel_sql: str) -> str:
    return f"""
        SELECT p.*, estimate_error, transactiondate, {_DESCRIPTIONS}
        FROM {PROPERTIES_SQL} p JOIN ({per_parcel_sql}) s(parcelid, estimate_error, transactiondate) USING (parcelid) {_LOOKUP_JOINS}
        WHERE parcelid IN (SELECT parcelid FROM unique_properties)
            AND latitude IS NOT NULL AND longitude IS NOT NULL AND starts_with(transactiondate, '2017')
    """


SNAPSHOT_SQL = _build_snapshot_sql(SALE_MAXIMA)

LATEST_SALES_SNAPSHOT = _build_snapshot_sql(LATEST_SALES)

PROPERTY_HISTORY = f"""
    SELECT p.*, logerror, transactiondate, {_DESCRIPTIONS}
    FROM {PROPERTIES_SQL} p JOIN ({SALE_HISTORY}) USING (parcelid) {_LOOKUP_JOINS}
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

_EMPTY_STRINGS_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name, dtype in PROPERTY_COLUMN_TYPES.items()
    if dtype == "string"
)

PROPERTIES_AFTER_CSV_ROUND_TRIP = (
    f"SELECT * REPLACE ({_EMPTY_STRINGS_AS_NULL}) FROM {PROPERTIES_SQL}"
)

SNAPSHOT_WITH_RECORD_NUMBERS = f"""
    SELECT row_number() OVER (ORDER BY parcelid) - 1 AS record_number,
        * REPLACE ({_EMPTY_STRINGS_AS_NULL}, {", ".join(f"nullif({name}, '') AS {name}" for _, name in LOOKUPS.values())})
    FROM ({SNAPSHOT_SQL})
"""

REPEAT_SALES = f"""
    SELECT parcelid, sale_rows, distinct_sales, max_error, logerror AS latest_error,
        max_error IS DISTINCT FROM logerror AS differs
    FROM (SELECT parcelid, count(*) AS sale_rows, max(logerror) AS max_error FROM {SALES_SQL} GROUP BY parcelid)
    JOIN (SELECT parcelid, count(*) AS distinct_sales FROM (SELECT DISTINCT * FROM {SALES_SQL}) GROUP BY parcelid)
        USING (parcelid)
    JOIN ({LATEST_SALES}) USING (parcelid)
    WHERE sale_rows > 1
"""

SOLD_PARCEL_VALUES = f"""
    SELECT parcelid, taxvaluedollarcnt, estimate_error, transactiondate
    FROM {PROPERTIES_SQL} JOIN ({SALE_MAXIMA}) USING (parcelid)
"""

ELIGIBLE_PARCEL_VALUES = f"SELECT parcelid, taxvaluedollarcnt FROM {PROPERTIES_SQL} JOIN unique_properties USING (parcelid)"

PARCELS_SOLD_AFTER_STUDY = f"""
    SELECT * FROM {PROPERTIES_SQL} WHERE parcelid IN (SELECT parcelid FROM {SALES_SQL} WHERE starts_with(transactiondate, '2018'))
"""

CODE_DESCRIPTIONS = (
    f"SELECT parcelid, {_CODES}, {_DESCRIPTIONS} FROM properties_2017 {_LOOKUP_JOINS}"
)

ALIGNED_PARCELS = f"""
    SELECT coalesce(p.parcelid, s.parcelid) AS parcelid, p.parcelid IS NOT NULL AS in_properties,
        s.parcelid IS NOT NULL AS in_predictions, taxvaluedollarcnt, estimate_error
    FROM {PROPERTIES_SQL} p FULL JOIN ({SALE_MAXIMA}) s ON p.parcelid = s.parcelid
"""

CITY_SIZES = f"""
    SELECT parcelid, regionidcity, nullif(count(regionidcity) OVER (PARTITION BY regionidcity), 0) AS city_parcels
    FROM {PROPERTIES_SQL}
"""
