"""DuckDB reference queries for the missing-value jobs."""

from tablewright.queries.vocabulary_sql import (
    FLOWERS_SQL,
    PROPERTIES_SQL,
    PROPERTY_COLUMN_TYPES,
    unpivot_sql,
)

PROPERTIES_LONG = unpivot_sql(
    PROPERTIES_SQL, list(PROPERTY_COLUMN_TYPES), ["parcelid", "fips"], kind="VARCHAR"
)

MISSING_STATS_COLUMNS = """
    count(*) - count(value) AS missing, 100::DOUBLE * (count(*) - count(value)) / count(*) AS percent_missing
"""

_COLUMN_METADATA = "(VALUES {}) header(column_name, data_type, ordinal)".format(
    ", ".join(
        f"('{name}', '{dtype}', {ordinal})"
        for ordinal, (name, dtype) in enumerate(PROPERTY_COLUMN_TYPES.items())
    )
)

PROPERTIES_PROFILE = f"""
    SELECT column_name, data_type, count(*) AS row_count, 43 AS column_count, count(value) AS present, {MISSING_STATS_COLUMNS}
    FROM {PROPERTIES_LONG} JOIN {_COLUMN_METADATA} USING (column_name) GROUP BY column_name, data_type
"""

MISSING_BY_COLUMN = f"""
    SELECT column_name, {MISSING_STATS_COLUMNS}, 2 * count(value) < count(*) AS mostly_missing
    FROM {PROPERTIES_LONG} GROUP BY column_name
"""

MOSTLY_MISSING_COLUMNS = (
    f"SELECT * EXCLUDE (mostly_missing) FROM ({MISSING_BY_COLUMN}) WHERE mostly_missing"
)

MISSING_FLAGS = f"""
    SELECT * EXCLUDE (missing_count), missing_count > 0 AS any_missing, missing_count
    FROM (
        SELECT *, sepal_length_missing::INT + sepal_width_missing::INT
            + petal_length_missing::INT + petal_width_missing::INT AS missing_count
        FROM (
            SELECT flower_id, sepal_length IS NULL AS sepal_length_missing, sepal_width IS NULL AS sepal_width_missing,
                petal_length IS NULL AS petal_length_missing, petal_width IS NULL AS petal_width_missing
            FROM {FLOWERS_SQL}
        )
    )
"""

MISSING_BY_ROW = f"""
    SELECT *, 100::DOUBLE * num_cols_missing / 43 AS pct_cols_missing,
        count(*) OVER (PARTITION BY num_cols_missing) AS num_rows
    FROM (SELECT parcelid, (count(*) - count(value))::INT AS num_cols_missing FROM {PROPERTIES_LONG} GROUP BY parcelid)
"""

MISSING_DISTRIBUTION = f"SELECT DISTINCT * EXCLUDE (parcelid) FROM ({MISSING_BY_ROW})"


def _drop_sparse_sql(min_non_null_per_column: str, min_non_null_per_row: str) -> str:
    return f"""
        WITH cells AS (SELECT * FROM {PROPERTIES_LONG} JOIN {_COLUMN_METADATA} USING (column_name))
        SELECT parcelid, count(*)::INT AS kept_columns, count(value)::INT AS present,
            coalesce(list(column_name ORDER BY ordinal) FILTER (value IS NULL), []) AS missing_columns
        FROM cells
        WHERE column_name IN (SELECT column_name FROM cells GROUP BY 1 HAVING count(value) >= {min_non_null_per_column})
        GROUP BY parcelid HAVING count(value) >= {min_non_null_per_row}
    """


WITHOUT_SPARSE_COLUMNS_AND_ROWS = _drop_sparse_sql(
    "(1 - 0.6::DOUBLE) * count(*)", "(1 - 0.5::DOUBLE) * count(*)"
)

COLUMNS_AND_ROWS_MEETING_THRESHOLDS = _drop_sparse_sql(
    "round_even(0.5::DOUBLE * count(*), 0)", "round_even(0.7::DOUBLE * count(*), 0)"
)

COMPLETE_FLOWERS = f"SELECT * FROM {FLOWERS_SQL} WHERE sepal_length + sepal_width + petal_length + petal_width IS NOT NULL"

FILLED_WITH_DEFAULTS = f"""
    SELECT parcelid, coalesce(unitcnt, 1) AS unitcnt, coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc,
        coalesce(lotsizesquarefeet, 7314) AS lotsizesquarefeet,
        coalesce(buildingqualitytypeid, 6) AS buildingqualitytypeid
    FROM {PROPERTIES_SQL} LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid)
"""

FILLED_WITH_MEDIANS = f"""
    SELECT parcelid, coalesce(lotsizesquarefeet, median(lotsizesquarefeet) OVER ()) AS lotsizesquarefeet,
        coalesce(buildingqualitytypeid, median(buildingqualitytypeid) OVER ()) AS buildingqualitytypeid
    FROM {PROPERTIES_SQL}
"""

_FILL_VALUES = {
    name: f"(SELECT avg({name}) FROM {PROPERTIES_SQL})"
    for name in ("calculatedfinishedsquarefeet", "taxvaluedollarcnt", "taxamount")
} | {
    name: f"(SELECT {name} FROM {PROPERTIES_SQL} WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    for name in (
        "heatingorsystemtypeid",
        "regionidzip",
        "unitcnt",
        "propertyzoningdesc",
    )
}
_FILLED_COLUMNS = ", ".join(
    f"coalesce(p.{name}, {value}) AS {name}" for name, value in _FILL_VALUES.items()
)
_FILL_COUNT = " + ".join(
    f"(p.{name} IS NULL AND {value} IS NOT NULL)::INT"
    for name, value in _FILL_VALUES.items()
)

FILLED_WITH_MEANS_AND_MODES = f"SELECT parcelid, {_FILLED_COLUMNS}, {_FILL_COUNT} AS filled_count FROM {PROPERTIES_SQL} p"
