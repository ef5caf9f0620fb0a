"""DuckDB reference queries for crosstabs and correlations. P-values are not covered because DuckDB lacks ``erf``."""

from collections.abc import Sequence

from tablewright.queries.vocabulary import PARCEL_MEASURES
from tablewright.queries.vocabulary_sql import (
    PROPERTIES_SQL,
    PROPERTY_NUMERIC_COLUMNS,
    unpivot_sql,
)


def _dense_crosstab(counts_table: str) -> str:
    return f"""(
        SELECT a, b, coalesce(observed, 0) AS observed
        FROM (SELECT a, unnest((SELECT list(DISTINCT b) FROM {counts_table})) AS b FROM (SELECT DISTINCT a FROM {counts_table}))
        LEFT JOIN {counts_table} USING (a, b)
    )"""


def _value_pairs(columns: Sequence[str]) -> str:
    unpivoted_sql = unpivot_sql(PROPERTIES_SQL, columns, ["parcelid"])
    return f"""(
        SELECT a.column_name AS x_column, b.column_name AS y_column,
            a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
        FROM {unpivoted_sql} a JOIN {unpivoted_sql} b USING (parcelid)
    )"""


LAND_USE_BY_HEATING = f"""
    WITH counts AS (
        SELECT coalesce(propertylandusetypeid::VARCHAR, 'All') AS a,
            coalesce(heatingorsystemtypeid::VARCHAR, 'All') AS b, count(*) AS observed
        FROM properties_2017 WHERE propertylandusetypeid IS NOT NULL AND heatingorsystemtypeid IS NOT NULL
        GROUP BY CUBE (propertylandusetypeid, heatingorsystemtypeid)
    )
    SELECT a AS land_use, b AS heating, observed AS row_count FROM {_dense_crosstab("counts")}
"""

EXPECTED_LAND_USE_BY_COUNTY = f"""
    WITH counts AS (
        SELECT propertylandusetypeid AS a, fips AS b, count(*) AS observed
        FROM {PROPERTIES_SQL} WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
    )
    SELECT a AS propertylandusetypeid, b AS fips, observed,
        (sum(observed) OVER (PARTITION BY a) * sum(observed) OVER (PARTITION BY b))::DOUBLE
            / (sum(observed) OVER ())::DOUBLE AS expected
    FROM {_dense_crosstab("counts")}
"""

CORRELATIONS = f"""
    SELECT x_column, y_column, count(x) AS n,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM {_value_pairs(PROPERTY_NUMERIC_COLUMNS)} GROUP BY x_column, y_column
"""

REGRESSION_LINES = f"""
    SELECT x_column, y_column, count(x) AS n,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
    FROM {_value_pairs(PARCEL_MEASURES)} WHERE x_column <> y_column GROUP BY x_column, y_column
"""
