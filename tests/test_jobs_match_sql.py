"""Tests that every job expressible in SQL matches its reference query run in DuckDB."""

import pytest

from tablewright.queries import (
    acquisition,
    acquisition_sql,
    charts,
    charts_sql,
    clustering,
    clustering_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    gaps,
    gaps_sql,
    shaping,
    shaping_sql,
    significance,
    significance_sql,
    streams,
    streams_sql,
    study,
    study_sql,
    summaries,
    summaries_sql,
)
from tests.helpers import assert_matches_sql

JOB_SQL_PAIRS = [
    (acquisition.property_snapshot, acquisition_sql.SNAPSHOT_SQL),
    (acquisition.property_snapshot_latest, acquisition_sql.LATEST_SALES_SNAPSHOT),
    (acquisition.property_snapshot_bucketed, acquisition_sql.SNAPSHOT_SQL),
    (acquisition.property_history, acquisition_sql.PROPERTY_HISTORY),
    (acquisition.csv_round_trip, acquisition_sql.PROPERTIES_AFTER_CSV_ROUND_TRIP),
    (
        acquisition.single_file_csv_exchange,
        acquisition_sql.SNAPSHOT_WITH_RECORD_NUMBERS,
    ),
    (acquisition.parcel_sale_maxima, acquisition_sql.SALE_MAXIMA),
    (acquisition.parcel_sale_history, acquisition_sql.SALE_HISTORY),
    (acquisition.latest_transaction, acquisition_sql.LATEST_SALES),
    (acquisition.repeat_sale_audit, acquisition_sql.REPEAT_SALES),
    (acquisition.sold_parcel_values, acquisition_sql.SOLD_PARCEL_VALUES),
    (acquisition.admitted_parcel_values, acquisition_sql.ELIGIBLE_PARCEL_VALUES),
    (acquisition.parcels_sold_after_study, acquisition_sql.PARCELS_SOLD_AFTER_STUDY),
    (acquisition.parcel_code_descriptions, acquisition_sql.CODE_DESCRIPTIONS),
    (acquisition.align_parcel_tables, acquisition_sql.ALIGNED_PARCELS),
    (acquisition.attach_city_size, acquisition_sql.CITY_SIZES),
    (shaping.main_measures, shaping_sql.MAIN_MEASURES),
    (shaping.plainly_named_measures, shaping_sql.RENAMED_MEASURES),
    (
        shaping.roll_without_redundant_columns,
        shaping_sql.PROPERTIES_WITHOUT_REDUNDANT_COLUMNS,
    ),
    (shaping.select_columns_by_type, shaping_sql.CATEGORICAL_COLUMNS),
    (shaping.home_land_use_parcels, shaping_sql.HOME_LAND_USE_PARCELS),
    (shaping.single_unit_parcels, shaping_sql.SINGLE_UNIT_PARCELS),
    (shaping.parcels_below_value_cap, shaping_sql.PARCELS_BELOW_VALUE_CAP),
    (shaping.delinquent_parcel_taxes, shaping_sql.DELINQUENT_PARCEL_TAXES),
    (shaping.located_parcels, shaping_sql.PARCELS_WITH_COORDINATES),
    (shaping.sales_of_study_year, shaping_sql.SALES_IN_STUDY_YEAR),
    (shaping.parcel_counties, shaping_sql.PARCEL_COUNTIES),
    (shaping.building_ages, shaping_sql.BUILDING_AGES),
    (shaping.whole_number_columns, shaping_sql.INTEGER_CAST_COLUMNS),
    (shaping.land_use_labels, shaping_sql.LAND_USE_LABELS),
    (shaping.sort_properties, shaping_sql.PARCELS_BY_VALUE),
    (shaping.preview_properties, shaping_sql.FIRST_PARCELS),
    (shaping.melt_measures, shaping_sql.MELTED_MEASURES),
    (gaps.roll_profile, gaps_sql.PROPERTIES_PROFILE),
    (gaps.missing_by_column, gaps_sql.MISSING_BY_COLUMN),
    (gaps.mostly_missing_columns, gaps_sql.MOSTLY_MISSING_COLUMNS),
    (gaps.missing_flags, gaps_sql.MISSING_FLAGS),
    (gaps.missing_by_row, gaps_sql.MISSING_BY_ROW),
    (gaps.missing_distribution, gaps_sql.MISSING_DISTRIBUTION),
    (gaps.drop_sparse, gaps_sql.WITHOUT_SPARSE_COLUMNS_AND_ROWS),
    (gaps.require_complete, gaps_sql.COLUMNS_AND_ROWS_MEETING_THRESHOLDS),
    (gaps.complete_flowers, gaps_sql.COMPLETE_FLOWERS),
    (gaps.fill_default_values, gaps_sql.FILLED_WITH_DEFAULTS),
    (gaps.fill_median, gaps_sql.FILLED_WITH_MEDIANS),
    (gaps.impute_mean_mode, gaps_sql.FILLED_WITH_MEANS_AND_MODES),
    (features.iqr_bounds, features_sql.FENCES_AND_OUTLIER_COUNTS),
    (features.iqr_filter_sequential, features_sql.PARCELS_WITHIN_ALL_FENCES),
    (features.shoppers_below_income_fence, features_sql.CUSTOMERS_BELOW_INCOME_FENCE),
    (features.quantile_bins, features_sql.SALES_BY_ERROR_QUARTILE),
    (features.one_hot_encode, features_sql.LAND_USE_ONE_HOT),
    (features.county_indicators, features_sql.COUNTY_ONE_HOT),
    (features.standard_scale, features_sql.STANDARDIZED_MEASURES),
    (
        features.measures_restored_from_scores,
        features_sql.Z_SCORES_WITH_ORIGINAL_MEASURES,
    ),
    (features.minmax_scale_splits, features_sql.SCALED_TO_LARGEST_COUNTY),
    (features.apply_saved_preparation, features_sql.PREPARED_BY_LARGEST_COUNTY),
    (study.snapshot_summary, study_sql.SNAPSHOT_OVERVIEW),
    (study.clean_properties, study_sql.CLEAN_HOMES),
    (study.cleaning_funnel, study_sql.CLEANING_FUNNEL),
    (study.property_study_run, study_sql.STUDY_OUTPUT_SIZES),
    (summaries.distinct_levels, summaries_sql.DISTINCT_LEVELS),
    (summaries.value_counts, summaries_sql.HEATING_COUNTS),
    (summaries.code_frequencies, summaries_sql.CODE_FREQUENCIES),
    (summaries.describe_numeric, summaries_sql.NUMERIC_STATISTICS),
    (summaries.describe_by_city, summaries_sql.VALUE_STATISTICS_BY_CITY),
    (summaries.column_quantiles, summaries_sql.ERROR_QUANTILES),
    (summaries.rate_by_class, summaries_sql.DELINQUENCY_BY_CITY),
    (charts.histograms, charts_sql.HISTOGRAMS),
    (charts.shopper_boxes, charts_sql.SHOPPER_BOX_PLOTS),
    (charts.letter_values, charts_sql.VALUE_LETTER_VALUES_BY_LAND_USE),
    (charts.letter_values_by_county, charts_sql.MEASURE_LETTER_VALUES_BY_COUNTY),
    (charts.density_by_class, charts_sql.DENSITY_CURVES),
    (charts.scatter_grid, charts_sql.AREA_ERROR_GRID),
    (charts.scatter_grid_3d, charts_sql.FLOWER_GRID),
    (charts.pair_grid, charts_sql.MEASURE_PAIR_GRID),
    (significance.crosstab_with_margins, significance_sql.LAND_USE_BY_HEATING),
    (
        significance.land_use_expected_counts,
        significance_sql.EXPECTED_LAND_USE_BY_COUNTY,
    ),
    (significance.correlation_matrix, significance_sql.CORRELATIONS),
    (significance.pair_regression, significance_sql.REGRESSION_LINES),
    (exploration.mall_summary_report, exploration_sql.CUSTOMER_SUMMARY),
    (exploration.univariate_categorical_report, exploration_sql.HOME_FREQUENCIES),
    (exploration.univariate_numeric_report, exploration_sql.HOME_MEASURE_SUMMARY),
    (
        exploration.multivariate_report,
        exploration_sql.HOME_LETTER_VALUES_BY_ERROR_QUARTILE,
    ),
    (exploration.pair_plot_in_units, exploration_sql.HOME_PAIR_HISTOGRAMS_UNSCALED),
    (exploration.correlation_heat_map, exploration_sql.HOME_CORRELATION_MATRIX),
    (
        exploration.error_quartile_crosstabs,
        exploration_sql.HOME_LEVELS_BY_ERROR_QUARTILE,
    ),
    (clustering.assign_nearest_center, clustering_sql.NEAREST_FLOWER_TYPE),
    (streams.stream_transaction_maxima, streams_sql.SALE_COUNTS_AND_MAXIMA),
    (streams.stream_property_snapshot, acquisition_sql.SNAPSHOT_SQL),
    (streams.stream_missing_profile, streams_sql.MISSING_BY_COUNTY),
    (streams.stream_error_by_county, streams_sql.ERROR_BY_COUNTY_AND_MONTH),
    (streams.stream_assign_segments, streams_sql.CUSTOMER_FIXED_SEGMENTS),
]

parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), JOB_SQL_PAIRS, ids=[job.__name__ for job, _ in JOB_SQL_PAIRS]
)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)


@parametrize_jobs
def test_matches_sql_on_edge_case_data(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
