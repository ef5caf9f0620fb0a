"""DuckDB SQL equivalents of the summary jobs. Approximate (sketch-based) results have no reference query."""

from tablewright.queries.vocabulary_sql import (
    DELINQUENCY_FLAG,
    PROPERTIES_SQL,
    PROPERTY_NUMERIC_COLUMNS,
    SALES_SQL,
    STATISTIC_COLUMNS,
    unpivot_sql,
)
from tablewright.sources.tables import LOOKUPS

_STRING_COLUMNS = [
    "propertycountylandusecode",
    "propertyzoningdesc",
    "taxdelinquencyflag",
]
_PROBABILITIES = (
    "[0, 0.001, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999, 1]::DOUBLE[]"
)


def frequency_table_sql(long_table: str) -> str:
    """Return SQL for the count and rounded percentage of each level per column of a long-format table."""
    return f"""
        SELECT column_name, value AS level, count(*) AS row_count,
            round_even(count(*)::DOUBLE / (sum(count(*)) OVER (PARTITION BY column_name))::DOUBLE * 100 * 100, 0) / 100
                AS percent
        FROM {long_table} WHERE value IS NOT NULL GROUP BY column_name, value
    """


DISTINCT_LEVELS = f"SELECT DISTINCT column_name, value AS level FROM {unpivot_sql(PROPERTIES_SQL, _STRING_COLUMNS, kind='VARCHAR')}"

HEATING_COUNTS = """
    SELECT heatingorsystemdesc, count(*) AS row_count, count(*)::DOUBLE / (sum(count(*)) OVER ())::DOUBLE AS share,
        (rank() OVER (ORDER BY count(*) DESC))::INT AS frequency_rank
    FROM properties_2017 LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid) GROUP BY heatingorsystemdesc
"""

CODE_FREQUENCIES = frequency_table_sql(
    unpivot_sql(PROPERTIES_SQL, [code for code, _ in LOOKUPS.values()], kind="BIGINT")
)

NUMERIC_STATISTICS = f"""
    SELECT column_name, count(value) AS n, {STATISTIC_COLUMNS} FROM {unpivot_sql(PROPERTIES_SQL, PROPERTY_NUMERIC_COLUMNS)} GROUP BY column_name
"""

VALUE_STATISTICS_BY_CITY = f"""
    SELECT regionidcity, count(value) AS n, {STATISTIC_COLUMNS}
    FROM {unpivot_sql(PROPERTIES_SQL, ["taxvaluedollarcnt"], ["regionidcity"])} WHERE regionidcity IS NOT NULL GROUP BY regionidcity
"""

ERROR_QUANTILES = f"""
    SELECT unnest({_PROBABILITIES}) AS p, unnest(quantile_cont(logerror, {_PROBABILITIES})) AS quantile_value,
        count(logerror) AS n, avg(logerror) AS mean
    FROM {SALES_SQL}
"""

DELINQUENCY_BY_CITY = f"""
    SELECT regionidcity, n, rate, rate - margin AS ci_low, rate + margin AS ci_high
    FROM (
        SELECT regionidcity, count(*) AS n, avg({DELINQUENCY_FLAG}) AS rate,
            1.96 * stddev_samp({DELINQUENCY_FLAG}) / sqrt(count(*)) AS margin
        FROM {PROPERTIES_SQL} WHERE regionidcity IS NOT NULL GROUP BY regionidcity
    )
"""
