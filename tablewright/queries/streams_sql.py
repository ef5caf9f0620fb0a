"""DuckDB reference queries for the output of the streaming jobs after all input has been processed."""

from tablewright.queries.gaps_sql import MISSING_STATS_COLUMNS, PROPERTIES_LONG
from tablewright.queries.vocabulary_sql import PROPERTIES_SQL, SALES_SQL

SALE_COUNTS_AND_MAXIMA = f"""
    SELECT parcelid, count(*) AS sale_rows, max(logerror) AS estimate_error, max(transactiondate) AS transactiondate
    FROM {SALES_SQL} GROUP BY parcelid
"""

MISSING_BY_COUNTY = f"SELECT fips, column_name, count(*) AS row_count, {MISSING_STATS_COLUMNS} FROM {PROPERTIES_LONG} GROUP BY ALL"

ERROR_BY_COUNTY_AND_MONTH = f"""
    SELECT fips, left(transactiondate, 7) AS sale_month, count(*) AS n, avg(logerror) AS mean,
        stddev_samp(logerror) AS std, min(logerror) AS min_value, max(logerror) AS max_value
    FROM {SALES_SQL} JOIN {PROPERTIES_SQL} USING (parcelid)
    WHERE logerror + fips IS NOT NULL AND starts_with(transactiondate, '2017') GROUP BY ALL
"""

CUSTOMER_FIXED_SEGMENTS = """
    WITH scaled AS (
        SELECT customer_id, (age - 42) / 16 AS age_scaled, (spending_score - 52) / 32 AS spending_score_scaled
        FROM mall_customers
    ),
    measured AS (
        SELECT *, [
            pow(age_scaled - c[1], 2) + pow(spending_score_scaled - c[2], 2)
            FOR c IN [[-0.75, 0.875], [-0.25, -1], [1, 0]]
        ] AS d
        FROM scaled
    )
    SELECT * EXCLUDE (d),
        CASE WHEN d[1] IS NOT NULL THEN 'cluster_' || (list_position(d, list_min(d)) - 1)::VARCHAR END AS cluster
    FROM measured
"""
