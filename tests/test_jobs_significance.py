"""Tests that jobs reporting p-values match brute-force implementations on edge-case data."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tablewright.queries import exploration, significance
from tablewright.queries.study_sql import CLEAN_HOMES
from tablewright.queries.vocabulary import HOME_MEASURES
from tablewright.sources.scratch import get_shared_folder
from tablewright.sources.tables import PROPERTIES, SALES
from tests import brute_force
from tests.helpers import assert_rows, load, run_sql


@pytest.fixture(scope="module")
def sales(odd_dir):
    return (
        load(odd_dir, SALES)
        .dropna(subset="logerror")
        .merge(load(odd_dir, PROPERTIES), on="parcelid")
    )


@pytest.fixture(scope="module")
def homes(odd_dir):
    return run_sql(CLEAN_HOMES, odd_dir).to_pandas()


def build_group_masks(homes):
    return {
        "county_1": homes.county == 1,
        "county_2": homes.county == 2,
        "before_1960": homes.yearbuilt < 1960,
    }


def expected_group_tests(homes, mask):
    chi2_test = brute_force.chi_square(mask, homes.error_quartile)[1:]
    u_test = brute_force.mann_whitney(
        homes.estimate_error[~mask], homes.estimate_error[mask]
    )[2:4]
    return *chi2_test, *u_test


def test_chi_square_of_tax_delinquency_by_pool_county_and_city(spark, odd_dir):
    properties = load(odd_dir, PROPERTIES)
    variables = {
        "has_pool": properties.poolcnt > 0,
        "fips": properties.fips,
        "regionidcity": properties.regionidcity,
    }
    is_delinquent = properties.taxdelinquencyflag == "Y"
    expected = [
        (name, *brute_force.chi_square(levels, is_delinquent))
        for name, levels in variables.items()
    ]
    assert_rows(significance.chi_square_tests(spark, odd_dir), expected)


def test_chi_square_of_bedrooms_by_error_quartile(spark, odd_dir, sales):
    valid_sales = sales.dropna(subset="bedroomcnt")
    edges = valid_sales.logerror.quantile([0.25, 0.5, 0.75]).to_numpy()
    quartile = pd.Series(
        [f"q{1 + idx}" for idx in np.searchsorted(edges, valid_sales.logerror)],
        valid_sales.index,
    )
    observed = pd.crosstab(valid_sales.bedroomcnt, quartile)
    expected_counts = brute_force.expected_counts(observed)
    chi2_test = brute_force.chi_square(valid_sales.bedroomcnt, quartile)[1:]
    expected = [
        (
            bedrooms,
            label,
            count,
            count / observed.loc[bedrooms].sum(),
            expected_counts.loc[bedrooms, label],
            *chi2_test,
        )
        for (bedrooms, label), count in observed.stack().items()
    ]
    assert_rows(significance.bedrooms_by_error_quartile(spark, odd_dir), expected)


def test_mann_whitney_of_error_between_groups(spark, odd_dir, sales):
    is_delinquent = sales.taxdelinquencyflag == "Y"
    group_masks = {
        "county": (sales.fips == 6037, sales.fips == 6059),
        "delinquent": (~is_delinquent, is_delinquent),
        "built": (sales.yearbuilt < 1960, sales.yearbuilt > 2000),
    }
    errors = sales.logerror
    expected = [
        (name, *brute_force.mann_whitney(errors[a], errors[b]))
        for name, (a, b) in group_masks.items()
    ]
    assert_rows(significance.mann_whitney_test(spark, odd_dir), expected)


def test_spearman_correlation_with_error(spark, odd_dir, sales):
    expected = [
        (name, *brute_force.spearman(sales[name], sales.logerror))
        for name in significance.RANKED_MEASURES
    ]
    assert_rows(significance.spearman_test(spark, odd_dir), expected)


def test_bivariate_categorical_report(spark, odd_dir, homes):
    expected = []
    for name, mask in build_group_masks(homes).items():
        observed = pd.crosstab(mask, homes.error_quartile)
        expected_counts = brute_force.expected_counts(observed)
        for label, (n0, n1) in observed.items():
            expected.append(
                (
                    name,
                    label,
                    n0,
                    n1,
                    *expected_counts[label],
                    n1 / (n0 + n1),
                    *expected_group_tests(homes, mask),
                )
            )
    assert_rows(exploration.bivariate_categorical_report(spark, odd_dir), expected)


def test_bivariate_numeric_report(spark, odd_dir, homes):
    spearman_stats = {
        name: brute_force.spearman(homes[name], homes.estimate_error)[1:]
        for name in HOME_MEASURES
    }
    expected = [
        (name, label, *values.describe(), homes[name].mean(), *spearman_stats[name])
        for name in HOME_MEASURES
        for label, values in homes.groupby("error_quartile")[name]
    ]
    assert_rows(exploration.bivariate_numeric_report(spark, odd_dir), expected)


def test_bivariate_report_covers_all_variables(spark, odd_dir, homes):
    expected = []
    for name, mask in build_group_masks(homes).items():
        chi2, dof, chi2_p, u, u_p = expected_group_tests(homes, mask)
        expected.append((name, "chi_square", len(homes), chi2, dof, chi2_p))
        expected.append((name, "mann_whitney", len(homes), u, None, u_p))
    for name in HOME_MEASURES:
        n, rho, p = brute_force.spearman(homes[name], homes.estimate_error)
        expected.append((name, "spearman", n, rho, None, p))
    assert_rows(exploration.bivariate_report(spark, odd_dir), expected)


def test_welch_t_tests(spark, odd_dir, sales):
    is_delinquent = sales.taxdelinquencyflag == "Y"
    group_masks = {
        "county": (sales.fips == 6037, sales.fips == 6059),
        "delinquent": (~is_delinquent, is_delinquent),
        "built": (sales.yearbuilt < 1960, sales.yearbuilt > 2000),
    }
    expected = []
    for name, (x_mask, y_mask) in group_masks.items():
        x = sales.logerror[x_mask]
        y = sales.logerror[y_mask]
        a, b = x.var() / len(x), y.var() / len(y)
        t = (x.mean() - y.mean()) / np.sqrt(a + b)
        dof = (a + b) ** 2 / (a**2 / (len(x) - 1) + b**2 / (len(y) - 1))
        p_value = brute_force.correlation_tail(t / np.sqrt(t * t + dof), dof)
        expected.append(
            (
                name,
                len(x),
                len(y),
                x.mean(),
                y.mean(),
                x.std(),
                y.std(),
                t,
                dof,
                p_value,
            )
        )
    assert_rows(significance.error_t_tests(spark, odd_dir), expected, tolerance=1e-6)


@pytest.mark.parametrize(
    "job",
    [
        significance.spearman_test,
        significance.mann_whitney_test,
        significance.bedrooms_by_error_quartile,
    ],
)
def test_significance_jobs_leave_no_scratch_files(spark, sample_dir, job):
    files_before = set(Path(get_shared_folder(spark)).glob("*/*"))
    assert job(spark, sample_dir).collect()
    assert set(Path(get_shared_folder(spark)).glob("*/*")) == files_before
