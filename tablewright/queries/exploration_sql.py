"""DuckDB reference queries for the report summaries. Reports with p-values have no reference query."""

from tablewright.queries.study_sql import CLEAN_HOMES
from tablewright.queries.summaries_sql import frequency_table_sql
from tablewright.queries.vocabulary import HOME_MEASURES
from tablewright.queries.vocabulary_sql import (
    STATISTIC_COLUMNS,
    bin_index_sql,
    box_plot_stats_sql,
    histogram_counts_sql,
    letter_values_sql,
    unpivot_sql,
)

_HOMES_CTE = f"homes AS MATERIALIZED ({CLEAN_HOMES})"
_CATEGORICAL_COLUMNS = [
    "county",
    "propertylandusetypeid",
    "buildingqualitytypeid",
    "heatingorsystemdesc",
    "error_quartile",
]
_PLOT_COLUMNS = [*HOME_MEASURES, "estimate_error"]
_NUMERIC_COLUMNS = """
    propertylandusetypeid latitude longitude fips regionidcounty regionidcity regionidzip rawcensustractandblock
    bedrooms bathrooms roomcnt unitcnt calculatedfinishedsquarefeet lotsizesquarefeet buildingqualitytypeid yearbuilt
    structuretaxvaluedollarcnt landtaxvaluedollarcnt home_value taxamount assessmentyear estimate_error county home_age
""".split()

CUSTOMER_SUMMARY = f"""
    WITH cells AS {unpivot_sql("mall_customers", ["age", "annual_income", "spending_score"])}
    SELECT s.*, p25 - 1.5 * (p75 - p25) AS lower_fence, p75 + 1.5 * (p75 - p25) AS upper_fence,
        p25 - 3 * (p75 - p25) AS far_lower_fence, p75 + 3 * (p75 - p25) AS far_upper_fence, histogram
    FROM (
        SELECT column_name, count(value) AS n, count(*) - count(value) AS missing, {STATISTIC_COLUMNS}
        FROM cells GROUP BY column_name
    ) s LEFT JOIN {histogram_counts_sql("cells")} USING (column_name)
"""

HOME_FREQUENCIES = f"""
    WITH {_HOMES_CTE}
    SELECT column_name AS variable, * EXCLUDE (column_name)
    FROM ({frequency_table_sql(unpivot_sql("homes", _CATEGORICAL_COLUMNS, kind="VARCHAR"))})
"""

HOME_MEASURE_SUMMARY = f"""
    WITH {_HOMES_CTE}, cells AS {unpivot_sql("homes", HOME_MEASURES)}
    SELECT column_name AS variable, s.* EXCLUDE (column_name),
        whisker_low, whisker_high, outliers_low, outliers_high, histogram
    FROM (SELECT column_name, count(value) AS n, {STATISTIC_COLUMNS} FROM cells GROUP BY column_name) s
    JOIN {box_plot_stats_sql("cells")} USING (column_name) JOIN {histogram_counts_sql("cells")} USING (column_name)
"""

HOME_LETTER_VALUES_BY_ERROR_QUARTILE = f"""
    WITH {_HOMES_CTE}
    SELECT column_name AS measurement, * EXCLUDE (column_name)
    FROM {letter_values_sql(unpivot_sql("homes", HOME_MEASURES, ["error_quartile"]), "error_quartile")}
"""

HOME_PAIR_HISTOGRAMS_UNSCALED = f"""
    WITH {_HOMES_CTE},
    ranged AS (
        SELECT *, {bin_index_sql("value", 20, "PARTITION BY column_name")} AS bin,
            min(value) OVER (PARTITION BY column_name) AS least, max(value) OVER (PARTITION BY column_name) AS most
        FROM {unpivot_sql("homes", _PLOT_COLUMNS, ["parcelid", "error_quartile"])}
    ),
    binned AS MATERIALIZED (
        SELECT *, IF(least = most, least - 0.5, least) AS low, IF(least = most, 1, most - least) AS width,
            list_position({_PLOT_COLUMNS}, column_name) AS place
        FROM ranged
    )
    SELECT x.column_name AS x_column, y.column_name AS y_column, x.error_quartile, x.bin AS x_bin, y.bin AS y_bin,
        x.low + x.bin * x.width / 20 AS x_start, x.low + (x.bin + 1) * x.width / 20 AS x_end,
        y.low + y.bin * y.width / 20 AS y_start, y.low + (y.bin + 1) * y.width / 20 AS y_end, count(*) AS row_count
    FROM binned x JOIN binned y ON x.parcelid = y.parcelid AND x.place <= y.place GROUP BY ALL
"""

HOME_CORRELATION_MATRIX = f"""
    WITH {_HOMES_CTE}, cells AS MATERIALIZED {unpivot_sql("homes", _NUMERIC_COLUMNS, ["parcelid"])},
    pairs AS (
        SELECT x.column_name, y.column_name AS other,
            IF(min(x.value) < max(x.value) AND min(y.value) < max(y.value), corr(x.value, y.value), NULL) AS r
        FROM cells x JOIN cells y USING (parcelid) GROUP BY 1, 2
    )
    SELECT column_name, {", ".join(f"max(r) FILTER (other = '{name}') AS {name}" for name in _NUMERIC_COLUMNS)}
    FROM pairs GROUP BY column_name
"""

HOME_LEVELS_BY_ERROR_QUARTILE = f"""
    WITH {_HOMES_CTE}
    SELECT column_name AS variable, coalesce(value, 'All') AS level, value IS NULL AS is_margin,
        {", ".join(f"count(*) FILTER (error_quartile = 'q{n}') AS q{n}" for n in range(1, 5))}, count(*) AS total
    FROM {unpivot_sql("homes", _CATEGORICAL_COLUMNS[:-1], ["error_quartile"], "VARCHAR")} GROUP BY column_name, ROLLUP (value)
"""
