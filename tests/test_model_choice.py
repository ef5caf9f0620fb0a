"""Tests that single-pass regressions and feature rankings match fits on the raw rows."""

import itertools

import numpy as np
import pytest

from tablewright.operators.feature_ranking import FeatureRanking
from tablewright.operators.least_squares import LeastSquares
from tablewright.plans.model_choice import ModelSelection
from tablewright.queries import study
from tablewright.sources.models import load_models
from tablewright.sources.saved import SavedTable
from tests.helpers import NAN, assert_rows

MODELS = ["baseline", "linear", "lasso", "tweedie", "quadratic"]


@pytest.fixture(scope="module")
def larger_dir(sample_dir):
    return sample_dir.replace("sf0.001", "sf0.01")


@pytest.fixture(scope="module")
def homes(spark, larger_dir):
    return (
        study.split_standardize_properties(spark, larger_dir)
        .toPandas()
        .set_index("parcelid")
        .sort_index()
    )


def center_train_data(homes):
    x, y = (
        homes[homes.split == "train"][cols].to_numpy()
        for cols in (study.SCALED_FEATURES, "estimate_error")
    )
    return x - x.mean(axis=0), y - y.mean()


def least_squares_loss(x, y):
    x = x - x.mean(axis=0)
    return np.mean(np.square(y - x @ np.linalg.lstsq(x, y, rcond=1e-13)[0])) / 2


def test_models_minimize_loss_and_best_is_selected_on_validation_split(
    spark, larger_dir, homes, tmp_path
):
    result = (
        study.compare_error_models(spark, larger_dir, str(tmp_path))
        .toPandas()
        .set_index("parcelid")
        .sort_index()
    )
    models, (x, y) = load_models(
        spark, f"{tmp_path}/models/compare_error_models"
    ), center_train_data(homes)
    residuals = result[MODELS].rsub(homes.estimate_error, axis=0)
    train_resid = residuals[homes.split == "train"]
    rmse = np.sqrt(np.square(residuals).groupby(homes.split).mean())
    assert list(result.split) == list(homes.split) and np.allclose(
        train_resid.mean(), 0
    )

    products = [
        x[:, i] * x[:, j]
        for i, j in itertools.combinations_with_replacement(range(16), 2)
    ]
    for name, terms in {
        "linear": x,
        "quadratic": np.column_stack([x, *products]),
    }.items():
        assert np.square(train_resid[name]).mean() / 2 == pytest.approx(
            least_squares_loss(terms, y), abs=1e-7 * y.var()
        )
    assert train_resid.tweedie @ x / len(y) == pytest.approx(
        models["tweedie"].coefficients, abs=1e-12
    )
    neg_gradient = train_resid.lasso @ x / len(y)
    lasso_coefs = np.array(models["lasso"].coefficients)
    assert (
        0 < np.count_nonzero(lasso_coefs) < 16
        and np.abs(neg_gradient).max() < 0.001 + 1e-8
    )
    assert neg_gradient[lasso_coefs != 0] == pytest.approx(
        0.001 * np.sign(lasso_coefs[lasso_coefs != 0]), abs=1e-8
    )

    best_model = rmse.loc["validate"].idxmin()
    assert set(result.best_model) == {best_model} and np.allclose(
        result.best_rmse, homes.split.map(rmse[best_model])
    )
    expected = []
    for split, name in [
        *itertools.product(["train", "validate"], MODELS),
        ("test", best_model),
    ]:
        resid = residuals[name][homes.split == split]
        y_var = homes.estimate_error[homes.split == split].var(ddof=0)
        r2_and_explained_variance = (
            1 - np.square(resid).mean() / y_var,
            1 - resid.var(ddof=0) / y_var,
        )
        expected.append(
            (
                name,
                split,
                name == best_model,
                rmse[name][split],
                *r2_and_explained_variance,
            )
        )
    assert_rows(
        SavedTable(spark, f"{tmp_path}/scores").read(), expected, tolerance=1e-6
    )
    assert (
        SavedTable(spark, f"{tmp_path}/coefficients").read().count() == 1 + 3 * 17 + 153
    )


def test_feature_ranking_matches_refitting_on_raw_rows(
    spark, larger_dir, homes, tmp_path
):
    ranked = study.select_error_features(
        spark, larger_dir, str(tmp_path), k=3
    ).toPandas()
    x, y = center_train_data(homes)
    r = np.array(
        [np.corrcoef(column, y)[0, 1] if np.ptp(column) else NAN for column in x.T]
    )
    assert list(ranked.feature) == study.SCALED_FEATURES and set(ranked.n) == {len(y)}
    assert np.allclose(
        ranked.f_statistic, (len(y) - 2) * r**2 / (1 - r**2), equal_nan=True
    )
    by_abs_correlation = sorted(
        zip(-np.round(np.abs(np.nan_to_num(r)), 10), study.SCALED_FEATURES)
    )
    assert list(ranked.sort_values("f_rank").feature) == [
        name for _, name in by_abs_correlation
    ]

    remaining = sorted(study.SCALED_FEATURES, reverse=True)
    expected_order = []
    while remaining:
        coefs = np.linalg.lstsq(
            x[:, list(map(study.SCALED_FEATURES.index, remaining))], y, rcond=1e-11
        )[0]
        expected_order.insert(0, remaining.pop(np.round(np.abs(coefs), 10).argmin()))
    assert list(ranked.sort_values("elimination_rank").feature) == expected_order
    for split, rows in homes.groupby("split"):
        saved_df = SavedTable(spark, f"{tmp_path}/selected_{split}").read()
        assert_rows(
            saved_df, rows[["estimate_error", *expected_order[:3]]].itertuples()
        )


def test_constant_collinear_and_perfectly_correlated_features(spark, table):
    rows = [(0.1, float(x), float(-x), float(x % 3), 2.0 * x) for x in range(9)] + [
        (0.1, NAN, 1.0, 1.0, 50.0)
    ]
    df = table(
        "flat double, b double, a double, noise double, y double", rows
    ).repartition(4)
    ranking = FeatureRanking.fit(df, ["flat", "b", "a", "noise"], "y")
    expected = [
        ("a", None, 1, 1),
        ("b", None, 2, 2),
        ("flat", None, 4, 3),
        ("noise", 7 / 9, 3, 4),
    ]
    assert_rows(
        ranking.table(spark).select(
            "feature", "f_statistic", "f_rank", "elimination_rank"
        ),
        expected,
    )
    assert LeastSquares.of(
        df, ["flat", "b", "a"], "y"
    ).fit().coefficients == pytest.approx([0, 1, -1])
    assert (
        FeatureRanking.fit(df.filter("y < 3"), ["a"], "y").table(spark).collect() == []
    )


def test_least_squares_is_accurate_for_nearly_collinear_columns(table):
    rng = np.random.default_rng(0)
    base, perturbation = rng.normal(size=(2, 200))
    df = table(
        "code double, tract double, y double",
        zip(base, base + 1e-8 * perturbation, perturbation),
    )
    assert LeastSquares.of(
        df, ["code", "tract"], "y"
    ).fit().coefficients == pytest.approx([-1e8, 1e8], rel=1e-6)


def test_selection_prefers_simpler_model_on_ties_and_ignores_test_split(table):
    line, curve = (
        table("x double, y double", [(float(x), float(x**power)) for x in range(6)])
        for power in (1, 2)
    )
    line_result, curve_result = (
        ModelSelection.fit(line, line, test_df, ["x"], "y") for test_df in (line, curve)
    )
    assert (
        line_result.best == curve_result.best == "linear"
        and line_result.models == curve_result.models
    )
    assert [name for split, name in curve_result.scores if split == "test"] == [
        "linear"
    ]
    untrained = ModelSelection.fit(line.limit(0), line, line, ["x"], "y")
    assert untrained.best is None and set(
        untrained.predict(line).select(MODELS).collect()
    ) == {(None,) * 5}
