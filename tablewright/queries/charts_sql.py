"""DuckDB reference queries for the chart jobs."""

from tablewright.queries.vocabulary import PARCEL_MEASURES
from tablewright.queries.vocabulary_sql import (
    DELINQUENCY_FLAG,
    FLOWERS_SQL,
    PROPERTIES_SQL,
    PROPERTY_NUMERIC_COLUMNS,
    SALES_SQL,
    bin_index_sql,
    box_plot_stats_sql,
    histogram_counts_sql,
    letter_values_sql,
    unpivot_sql,
)

HISTOGRAMS = f"""
    WITH cells AS {unpivot_sql(PROPERTIES_SQL, PROPERTY_NUMERIC_COLUMNS)},
    ranges AS (
        SELECT column_name, min(value) - (min(value) = max(value))::INT / 2 AS low,
            max(value) + (min(value) = max(value))::INT / 2 AS high
        FROM cells GROUP BY column_name
    )
    SELECT column_name, bin::INT AS bin, low + bin * (high - low) / 20 AS bin_start,
        low + (bin + 1) * (high - low) / 20 AS bin_end, row_count
    FROM (
        SELECT column_name, unnest(range(20)) AS bin, unnest(histogram) AS row_count FROM {histogram_counts_sql("cells", 20)}
    )
    JOIN ranges USING (column_name)
"""

SHOPPER_BOX_PLOTS = f"SELECT * FROM {box_plot_stats_sql(unpivot_sql('mall_customers', ['age', 'annual_income', 'spending_score']))}"

VALUE_LETTER_VALUES_BY_LAND_USE = f"""
    SELECT * EXCLUDE (column_name), (SELECT avg(taxvaluedollarcnt) FROM {PROPERTIES_SQL}) AS overall_mean
    FROM {letter_values_sql(unpivot_sql(PROPERTIES_SQL, ["taxvaluedollarcnt"], ["propertylandusetypeid"]), "propertylandusetypeid")}
"""

MEASURE_LETTER_VALUES_BY_COUNTY = f"""
    SELECT column_name AS measurement, * EXCLUDE (column_name)
    FROM {letter_values_sql(unpivot_sql(PROPERTIES_SQL, PARCEL_MEASURES, ["fips"]), "fips")}
"""

DENSITY_CURVES = f"""
    WITH parcels AS (SELECT *, {DELINQUENCY_FLAG} AS delinquent FROM {PROPERTIES_SQL} WHERE fips IS NOT NULL),
    cells AS (
        SELECT * FROM {unpivot_sql("parcels", ["calculatedfinishedsquarefeet", "yearbuilt"], ["fips", "delinquent"])}
        WHERE value IS NOT NULL
    ),
    curves AS (
        SELECT column_name, fips, delinquent, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h,
            min(value) AS low, max(value) AS high, unnest(range(100))::INT AS point
        FROM cells GROUP BY column_name, fips, delinquent HAVING low < high
    ),
    grid AS (SELECT *, low - 2 * h + point * (high - low + 4 * h) / 99 AS x FROM curves)
    SELECT * REPLACE (CASE WHEN density < 1e-30 THEN 0 ELSE density END AS density)
    FROM (
        SELECT column_name AS measurement, fips, delinquent, point, n, h AS bandwidth, x,
            avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
        FROM grid JOIN cells USING (column_name, fips, delinquent) GROUP BY ALL
    )
"""

AREA_ERROR_GRID = f"""
    SELECT *, count(*) AS row_count
    FROM (
        SELECT fips, {bin_index_sql("calculatedfinishedsquarefeet", 50)} AS x_bin, {bin_index_sql("logerror", 50)} AS y_bin
        FROM {SALES_SQL} JOIN {PROPERTIES_SQL} USING (parcelid) WHERE fips + calculatedfinishedsquarefeet + logerror IS NOT NULL
    )
    GROUP BY ALL
"""

FLOWER_GRID = f"""
    SELECT *, count(*) AS row_count
    FROM (
        SELECT {bin_index_sql("petal_width", 20)} AS x_bin, {bin_index_sql("sepal_length", 20)} AS y_bin,
            {bin_index_sql("petal_length", 20)} AS z_bin
        FROM {FLOWERS_SQL} WHERE petal_width + sepal_length + petal_length IS NOT NULL
    )
    GROUP BY ALL
"""

MEASURE_PAIR_GRID = f"""
    WITH binned AS (
        SELECT *, list_position({PARCEL_MEASURES}, column_name) AS place,
            {bin_index_sql("value", 10, "PARTITION BY column_name")} AS bin
        FROM {unpivot_sql(PROPERTIES_SQL, PARCEL_MEASURES, ["parcelid", "fips"])} WHERE fips + value IS NOT NULL
    )
    SELECT x.column_name AS x_column, y.column_name AS y_column, x.fips, x.bin AS x_bin, y.bin AS y_bin,
        count(*) AS row_count
    FROM binned x JOIN binned y ON x.parcelid = y.parcelid AND x.place <= y.place GROUP BY ALL
"""
