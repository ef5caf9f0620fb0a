"""Tests that on empty input, jobs return only their fixed rows (per column, test or cluster), if they have any."""

import pytest

from tablewright.queries import (
    acquisition,
    charts,
    clustering,
    exploration,
    features,
    gaps,
    significance,
    splits,
    study,
    summaries,
)
from tests.helpers import assert_rows


@pytest.mark.parametrize(
    ("job", "row_count", "figures"),
    [
        (summaries.describe_numeric, 40, {"n": 0, "mean": None, "p50": None}),
        (summaries.approx_quartiles, 40, {"n": 0, "p50": None}),
        (summaries.approx_level_counts, 43, {"n": 0, "levels": 0}),
        (summaries.column_quantiles, 11, {"n": 0, "quantile_value": None}),
        (features.iqr_bounds, 14, {"upper_fence": None, "above": 0}),
        (
            significance.crosstab_with_margins,
            1,
            {"land_use": "All", "heating": "All", "row_count": 0},
        ),
        (
            significance.chi_square_tests,
            3,
            {"n": 0, "chi2": None, "dof": None, "p_value": None},
        ),
        (significance.mann_whitney_test, 3, {"n0": 0, "u": None, "p_two_sided": None}),
        (significance.spearman_test, 4, {"n": 0, "rho": None}),
        (significance.error_t_tests, 3, {"n0": 0, "mean0": None, "p_value": None}),
        (exploration.correlation_heat_map, 24, {"latitude": None}),
        (
            exploration.error_quartile_crosstabs,
            4,
            {"level": "All", "is_margin": True, "q1": 0, "total": 0},
        ),
        (significance.correlation_matrix, 1600, {"n": 0, "correlation": None}),
        (exploration.mall_summary_report, 3, {"n": 0, "missing": 0, "histogram": None}),
        (study.cleaning_funnel, 8, {"row_count": 0, "null_cells": 0}),
        (study.property_study_run, 5, {"row_count": 0, "distinct_parcels": 0}),
        (clustering.elbow_iris, 10, {"n": 0, "inertia": 0.0}),
        (
            clustering.segment_error_profile,
            4,
            {"parcels": 0, "sale_rows": 0, "error_median": None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_empty_input_returns_fixed_rows(spark, empty_dir, job, row_count, figures):
    assert_rows(
        job(spark, empty_dir).select(*figures), [tuple(figures.values())] * row_count
    )


@pytest.mark.parametrize(
    "job",
    [
        features.approx_quantile_bins,
        features.one_hot_encode,
        splits.prepare_mall_customers,
        charts.histograms,
        charts.density_by_class,
        exploration.univariate_numeric_report,
        exploration.bivariate_report,
        clustering.cluster_centers_raw_units,
        clustering.cluster_overlay,
        clustering.cluster_scatter_3d,
        exploration.explore_train_split,
        exploration.pair_plot_in_units,
        features.county_indicators,
        study.model_estimate_error,
        study.compare_error_models,
        study.select_error_features,
        significance.regression_bands,
        significance.exact_rank_tests_by_zip,
        exploration.bootstrap_rate_bars,
        clustering.cluster_separation,
        acquisition.single_file_csv_exchange,
        acquisition.property_snapshot_bucketed,
        gaps.impute_mean_mode,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
