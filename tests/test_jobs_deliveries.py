"""Tests that jobs save their side outputs on every run and that the saved values are correct."""

import logging

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.preparation import STANDARDIZED_COLUMNS
from tablewright.queries import (
    clustering,
    exploration,
    features,
    gaps,
    shaping,
    significance,
    study,
)
from tablewright.queries.study_sql import CLEAN_HOMES
from tablewright.queries.vocabulary import (
    HOME_MEASURES,
    LAND_USE,
    LOT_SIZE,
    PARCEL_MEASURES,
)
from tablewright.sources.models import load_models
from tablewright.sources.saved import SavedTable
from tablewright.sources.tables import FLOWERS, PROPERTIES, SALES, CUSTOMERS
from tests import brute_force
from tests.helpers import assert_rows, load, run_sql


@pytest.fixture(scope="module")
def homes(odd_dir):
    return run_sql(CLEAN_HOMES, odd_dir).to_pandas()


@pytest.fixture(scope="module")
def roll(odd_dir):
    return load(odd_dir, PROPERTIES).set_index("parcelid").sort_index()


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    """Return a single output directory for all jobs, so they reuse the same snapshot."""
    return str(tmp_path_factory.mktemp("output"))


@pytest.fixture(scope="module")
def saved(spark, output):
    return lambda name: SavedTable(spark, f"{output}/{name}").read().toPandas()


@pytest.fixture(scope="module")
def standardized(spark, odd_dir, output):
    return (
        study.split_standardize_properties(spark, odd_dir, output)
        .toPandas()
        .set_index("parcelid")
        .sort_index()
    )


def assert_medians_per_quartile(letter_values, homes):
    expected = homes.groupby("error_quartile")[HOME_MEASURES].median().stack()
    actual = letter_values.groupby(["error_quartile", "column_name"])["median"].first()
    assert actual.to_dict() == pytest.approx(expected.to_dict())


def assert_bins_cover_all_homes(bins, homes, pairs):
    assert (
        list(bins.groupby(["x_column", "y_column"]).row_count.sum())
        == [len(homes)] * pairs
    )
    assert bins.groupby("x_column").x_end.max().to_dict() == pytest.approx(
        homes[HOME_MEASURES].max().to_dict()
    )


def test_job_without_output_dir_writes_to_scratch_dir(spark, odd_dir, roll, caplog):
    with caplog.at_level(logging.INFO, "tablewright"):
        shaping.select_columns_by_type(spark, odd_dir)
    [path] = (
        record.args[-1]
        for record in caplog.records
        if record.name.startswith("tablewright")
    )
    numeric = (
        SavedTable(spark, path).read().toPandas().set_index("parcelid").sort_index()
    )
    pd.testing.assert_frame_equal(numeric, roll.select_dtypes("number"))


def test_imputer_and_scaler_are_saved_under_separate_names(
    spark, odd_dir, output, roll
):
    gaps.fill_median(spark, odd_dir, output)
    features.standard_scale(spark, odd_dir, output)
    scaler = load_models(spark, f"{output}/models/standard_scale")["scaler"]
    assert (
        load_models(spark, f"{output}/models/fill_median")["fill"].medians[LOT_SIZE]
        == roll[LOT_SIZE].median()
    )
    assert scaler.means == pytest.approx(roll[PARCEL_MEASURES].mean().to_dict())
    assert scaler.deviations == pytest.approx(
        roll[PARCEL_MEASURES].std(ddof=0).to_dict()
    )


def test_saves_pruned_table(spark, odd_dir, output, saved, roll):
    gaps.require_complete(spark, odd_dir, output)
    dense_columns = roll.dropna(axis=1, thresh=round(0.5 * len(roll)))
    expected = dense_columns.dropna(thresh=round(0.7 * dense_columns.shape[1]))
    pruned = saved("pruned").set_index("parcelid")
    assert list(pruned) == list(expected) and sorted(pruned.index) == list(
        expected.index
    )


def test_saves_labelled_sales(spark, odd_dir, output, saved):
    bins = (
        features.approx_quantile_bins(spark, odd_dir, output)
        .toPandas()
        .set_index("error_quartile")
    )
    sales = saved("labelled_sales")
    assert len(sales) == len(load(odd_dir, SALES))
    assert (
        sales.groupby("error_quartile").logerror.max().to_dict()
        == bins.upper_edge[bins.row_count > 0].to_dict()
    )


def test_saves_wide_one_hot_tables(spark, odd_dir, output, saved, roll, homes):
    features.one_hot_encode(spark, odd_dir, output)
    features.county_indicators(spark, odd_dir, output)
    land_use_counts = roll[LAND_USE].value_counts().sort_index().iloc[1:]
    assert (
        saved("indicator_columns").iloc[:, 2:].sum().to_dict()
        == land_use_counts.rename("landuse_{:.0f}".format).to_dict()
    )
    county_counts = {
        "county_Orange": sum(homes.county == 1),
        "county_Ventura": sum(homes.county == 2),
    }
    assert saved("county_columns").iloc[:, 2:].sum().to_dict() == county_counts


def test_saves_chi_square_contingency_cells(spark, odd_dir, output, saved, roll):
    significance.chi_square_tests(spark, odd_dir, output)
    observed = pd.crosstab(roll.fips, roll.taxdelinquencyflag == "Y")
    cells = (
        saved("cells")
        .query("column_name == 'fips'")
        .pivot(index="row_level", columns="column_level")
    )
    np.testing.assert_array_equal(cells.observed, observed)
    np.testing.assert_allclose(cells.expected, brute_force.expected_counts(observed))


def test_saves_customer_summary_tables(spark, odd_dir, output, saved):
    exploration.mall_summary_report(spark, odd_dir, output)
    customers = load(odd_dir, CUSTOMERS).drop(columns="customer_id")
    assert (
        saved("profile").set_index("column_name").missing.to_dict()
        == customers.isna().sum().to_dict()
    )
    assert sorted(saved("frequencies").row_count) == sorted(
        customers.gender.value_counts()
    )
    assert (
        saved("boxes").set_index("column_name").p50.to_dict()
        == customers.median(numeric_only=True).to_dict()
    )


@pytest.mark.parametrize(
    ("job", "flags", "measures"),
    [
        (exploration.bivariate_categorical_report, "", None),
        (exploration.bivariate_numeric_report, None, ""),
        (exploration.bivariate_report, "flag_", "measure_"),
    ],
)
def test_saves_bivariate_tables(
    spark, odd_dir, output, saved, homes, job, flags, measures
):
    job(spark, odd_dir, output)
    if flags is not None:
        margins = saved(f"{flags}crosstabs").query(
            "row_level == 'All' and column_level == 'All'"
        )
        assert list(margins.row_count) == [len(homes)] * 3
        before_1960 = (homes.yearbuilt < 1960).groupby(homes.error_quartile)
        rates = (
            saved(f"{flags}rates")
            .query("column_name == 'before_1960'")
            .set_index("error_quartile")
        )
        assert rates.ci_high.to_dict() == pytest.approx(
            (before_1960.mean() + 1.96 * before_1960.sem()).to_dict()
        )
    if measures is not None:
        assert_medians_per_quartile(saved(f"{measures}letter_values"), homes)
        assert_bins_cover_all_homes(saved(f"{measures}scatter"), homes, pairs=7)


def test_saves_multivariate_tables(spark, odd_dir, output, saved, homes):
    exploration.multivariate_report(spark, odd_dir, output)
    assert_bins_cover_all_homes(saved("pair_grid"), homes, pairs=28)
    age_curve = (
        saved("densities")
        .query("column_name == 'home_age' and error_quartile == 'q1'")
        .sort_values("x")
    )
    assert (age_curve.density * age_curve.x.diff()).sum() == pytest.approx(1, abs=0.02)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (clustering.segment_mall_customers, CUSTOMERS),
        (clustering.segment_iris_widths, FLOWERS),
        (clustering.segment_iris_three_features, FLOWERS),
    ],
)
def test_saves_segment_tables(spark, odd_dir, output, saved, job, table):
    labelled = job(spark, odd_dir, output).toPandas()
    means = labelled.iloc[:, 1:].groupby("cluster").mean()
    raw_cols, scaled_cols = np.split(means.columns, 2)
    np.testing.assert_allclose(
        saved("profile").sort_values("cluster")["mean_" + raw_cols], means[raw_cols]
    )
    np.testing.assert_allclose(
        saved("centers").sort_values("cluster")[scaled_cols],
        means[scaled_cols],
        atol=0.02,
    )
    correlations = saved("correlations").set_index(["x_column", "y_column"]).correlation
    expected = load(odd_dir, table).iloc[:, 1:].corr(numeric_only=True).stack()
    assert correlations.to_dict() == pytest.approx(expected.to_dict())


def test_splits_and_scaler_are_preserved_when_jobs_share_output_dir(
    spark, odd_dir, output, saved, standardized
):
    segmented = (
        clustering.segment_properties(spark, odd_dir, output)
        .toPandas()
        .query("split == 'train'")
    )
    center_ages = saved("centers").sort_values("cluster").home_age
    np.testing.assert_allclose(
        center_ages, segmented.groupby("cluster").home_age.mean(), atol=0.5
    )
    scaler = load_models(spark, f"{output}/models/split_standardize_properties")[
        "scaler"
    ]
    assert tuple(scaler.means) == STANDARDIZED_COLUMNS
    assert sorted(saved("unsplit").parcelid) == list(standardized.index)
    for name, rows in standardized.groupby("split"):
        assert sorted(saved(name).parcelid) == list(rows.index)


def test_exploration_uses_only_train_split(spark, odd_dir, output, saved, standardized):
    result = exploration.explore_train_split(spark, odd_dir, output)
    train = standardized.query("split == 'train'")
    flags = {
        "county_1": train.county == 1,
        "county_2": train.county == 2,
        "before_1960": train.yearbuilt < 1960,
    }
    error, expected = train.estimate_error, []
    for name, values in {
        **flags,
        **{name: train[name] for name in HOME_MEASURES},
    }.items():
        if name in flags:
            u_test = brute_force.mann_whitney(error[~values], error[values])
            tests = {
                "chi_square": brute_force.chi_square(values, train.error_quartile)[1:]
            }
            tests["mann_whitney"] = (u_test[2], None, u_test[3])
        else:
            _, rho, p_value = brute_force.spearman(values, error)
            tests = {"spearman": (rho, None, p_value)}
        summary_stats = (len(train), values.mean(), values.std(), values.median())
        expected += [
            (name, test, *summary_stats, *test_stats)
            for test, test_stats in tests.items()
        ]
    assert_rows(result, expected, tolerance=1e-6)
    assert sorted(saved("explored_train").parcelid) == list(train.index)
    row_counts = saved("train_frequencies").groupby("column_name").row_count.sum()
    assert set(row_counts) == set(saved("train_summary").n) == {len(train)}
    assert_medians_per_quartile(saved("train_letter_values"), train)
    assert_bins_cover_all_homes(saved("train_measure_scatter"), train, pairs=7)


def test_linear_model_matches_least_squares_fit_on_train_split(
    spark, odd_dir, output, saved, standardized
):
    result = (
        study.model_estimate_error(spark, odd_dir, output)
        .toPandas()
        .set_index("parcelid")
        .sort_index()
    )
    design = standardized.filter(like="_scaled").assign(intercept=1.0)
    error = standardized.estimate_error
    is_train = standardized.split == "train"
    ols_pred = (
        design @ np.linalg.lstsq(design[is_train], error[is_train], rcond=1e-10)[0]
    )
    actual_sse, min_sse = (
        ((error - pred)[is_train] ** 2).sum() for pred in (result.predicted, ols_pred)
    )
    assert actual_sse == pytest.approx(min_sse, rel=1e-9)
    coefficients = saved("coefficients").set_index("term").coefficient
    np.testing.assert_allclose(design @ coefficients, result.predicted, atol=1e-12)
    for name, rows in result.groupby("split"):
        mse = ((rows.estimate_error - rows.predicted) ** 2).mean()
        baseline_mse = ((rows.estimate_error - error[is_train].mean()) ** 2).mean()
        scores = [
            mse**0.5,
            baseline_mse**0.5,
            1 - mse / rows.estimate_error.var(ddof=0),
        ]
        np.testing.assert_allclose(
            rows[["rmse", "baseline_rmse", "r2"]], [scores] * len(rows)
        )
        np.testing.assert_allclose(saved("scores").set_index("split").loc[name], scores)
