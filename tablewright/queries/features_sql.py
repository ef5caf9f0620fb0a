"""DuckDB reference queries for the feature jobs. Jobs that use approximate quantiles have no reference query."""

from tablewright.queries.study_sql import CLEAN_HOMES
from tablewright.queries.vocabulary import PARCEL_MEASURES
from tablewright.queries.vocabulary_sql import (
    PROPERTIES_SQL,
    SALES_SQL,
    box_plot_stats_sql,
    unpivot_sql,
    quartile_label_sql,
    z_score_sql,
)


def _iqr_fence(column: str, source: str, upper: bool) -> str:
    probability, opposite_probability = (0.75, 0.25) if upper else (0.25, 0.75)
    quartile = f"quantile_cont({column}, {probability})"
    opposite_quartile = f"quantile_cont({column}, {opposite_probability})"
    return (
        f"(SELECT {quartile} + 1.5 * ({quartile} - {opposite_quartile}) FROM {source})"
    )


def _within_fences(value: str, column: str, source: str) -> str:
    return f"({value} > {_iqr_fence(column, source, upper=False)} AND {value} < {_iqr_fence(column, source, upper=True)})"


def _min_max_scale_on_train(column: str) -> str:
    train_min, train_max = (
        f"{agg_func}({column}) FILTER (split = 'train') OVER ()"
        for agg_func in ("min", "max")
    )
    return f"({column} - {train_min}) / coalesce(nullif({train_max} - {train_min}, 0), 1) AS {column}"


FENCES_AND_OUTLIER_COUNTS = " UNION ALL ".join(f"""
    SELECT column_name, {multiplier}::DOUBLE AS multiplier, p25, p75, lower_fence, upper_fence,
        outliers_low AS below, outliers_high AS above
    FROM {box_plot_stats_sql(unpivot_sql(PROPERTIES_SQL, PARCEL_MEASURES), multiplier)}
    """ for multiplier in (1.5, 3))

PARCELS_WITHIN_ALL_FENCES = f"""
    WITH a AS (SELECT parcelid, taxvaluedollarcnt, calculatedfinishedsquarefeet, lotsizesquarefeet FROM {PROPERTIES_SQL}),
    b AS (SELECT * FROM a WHERE {_within_fences("taxvaluedollarcnt", "taxvaluedollarcnt", "a")}),
    c AS (SELECT * FROM b WHERE {_within_fences("calculatedfinishedsquarefeet", "calculatedfinishedsquarefeet", "b")})
    SELECT * FROM c WHERE {_within_fences("lotsizesquarefeet", "lotsizesquarefeet", "c")}
"""

CUSTOMERS_BELOW_INCOME_FENCE = f"""
    SELECT * FROM mall_customers WHERE annual_income < {_iqr_fence("annual_income", "mall_customers", upper=True)}
"""

SALES_BY_ERROR_QUARTILE = f"""
    WITH sales AS {SALES_SQL} SELECT *, {quartile_label_sql("logerror", "sales")} AS error_quartile FROM sales
"""

LAND_USE_ONE_HOT = """
    WITH levels AS (
        SELECT DISTINCT propertylandusetypeid AS code FROM properties_2017 WHERE code IS NOT NULL ORDER BY code OFFSET 1
    ),
    coded AS (
        SELECT parcelid, propertylandusetypeid, (SELECT coalesce(list(code ORDER BY code), []) FROM levels) AS codes
        FROM properties_2017
    )
    SELECT parcelid, propertylandusetypeid,
        [(code IS NOT DISTINCT FROM propertylandusetypeid)::INT FOR code IN codes] AS indicators,
        CASE WHEN list_contains(codes, propertylandusetypeid)
            THEN 'landuse_' || propertylandusetypeid::VARCHAR END AS hot_column
    FROM coded
"""

STANDARDIZED_MEASURES = f"""
    SELECT parcelid, {", ".join(f"{z_score_sql(name)} AS {name}" for name in PARCEL_MEASURES)} FROM {PROPERTIES_SQL}
"""

Z_SCORES_WITH_ORIGINAL_MEASURES = f"""
    SELECT parcelid, {", ".join(f"{z_score_sql(name)} AS {name}_scaled" for name in PARCEL_MEASURES)},
        {", ".join(PARCEL_MEASURES)}
    FROM {PROPERTIES_SQL}
"""

SCALED_TO_LARGEST_COUNTY = f"""
    SELECT parcelid, split, {_min_max_scale_on_train("latitude")}, {_min_max_scale_on_train("longitude")},
        {_min_max_scale_on_train("calculatedfinishedsquarefeet")}, {_min_max_scale_on_train("taxvaluedollarcnt")},
        {_min_max_scale_on_train("poolcnt")}
    FROM (SELECT *, CASE fips WHEN 6037 THEN 'train' WHEN 6059 THEN 'validate' ELSE 'test' END AS split FROM {PROPERTIES_SQL})
"""

PREPARED_BY_LARGEST_COUNTY = f"""
    WITH fitted AS (SELECT * FROM {PROPERTIES_SQL} WHERE fips = 6037)
    SELECT parcelid, lot_size, NOT {_within_fences("lot_size", "lotsizesquarefeet", "fitted")} AS lot_outlier,
        {quartile_label_sql("taxvaluedollarcnt", "fitted")} AS value_quartile,
        (calculatedfinishedsquarefeet - (SELECT avg(calculatedfinishedsquarefeet) FROM fitted))
            / (SELECT coalesce(nullif(stddev_pop(calculatedfinishedsquarefeet), 0), 1) FROM fitted) AS area_scaled
    FROM (SELECT *, coalesce(lotsizesquarefeet, (SELECT median(lotsizesquarefeet) FROM fitted)) AS lot_size FROM {PROPERTIES_SQL})
"""

COUNTY_ONE_HOT = f"""
    WITH named AS MATERIALIZED (
        SELECT parcelid, ['Los_Angeles', 'Orange', 'Ventura'][county + 1] AS county_name FROM ({CLEAN_HOMES})
    ),
    found AS (SELECT list_sort(list(DISTINCT county_name))[2:] AS levels FROM named)
    SELECT parcelid, county_name, ['county_' || level FOR level IN levels] AS indicator_names,
        [(level = county_name)::INT FOR level IN levels] AS indicators
    FROM named, found
"""
