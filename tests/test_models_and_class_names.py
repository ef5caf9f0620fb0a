"""Tests for edge cases in Welch's t-test and linear models, and for class column name collisions."""

import pytest

from tablewright.operators.describe import describe
from tablewright.operators.distributions import letter_values
from tablewright.operators.regression import LinearModel
from tablewright.operators.splitting import split_exact
from tablewright.operators.t_tests import welch_test
from tests.helpers import NAN, assert_rows


def test_welch_requires_two_rows_per_group_and_nonzero_variance(table):
    rows = [(0.1, 0, 0), (0.1, 0, 0), (0.3, 1, 0), (0.3, 1, 1), (NAN, 1, 1)]
    df = table("x double, constant int, single int", rows)
    result_df = welch_test(df, "x", ["constant", "single"]).select(
        "n1", "std1", "t", "dof", "p_value"
    )
    assert_rows(result_df, [(2, 0.0, None, None, None), (1, None, None, None, None)])


def test_linear_model_handles_constant_and_collinear_features(spark):
    df = spark.range(20).selectExpr(
        "id AS a", "2021 - id AS b", "7 AS c", "3 * id + 1 AS y", "id < 19 AS early"
    )
    model = LinearModel.fit(df, ["a", "b", "c"], "y")
    assert model.coefficients == pytest.approx({"a": 1.5, "b": -1.5, "c": 0})
    assert_rows(
        model.scores(df, ["early"]).select("early", "rmse", "r2"),
        [(True, 0, 1), (False, 0, None)],
    )


@pytest.mark.parametrize(
    ("name", "shown"),
    [("value", "value"), ("n", "n_class"), ("column_name", "column_name_class")],
)
def test_class_column_can_share_name_with_internal_column(spark, name, shown):
    df = spark.range(100).selectExpr("id", f"id % 2 AS {name}")
    assert_rows(
        describe(df, ["id"], by=[name]).select(shown, "n", "p50"),
        [(0, 50, 49), (1, 50, 50)],
    )
    assert_rows(
        letter_values(df, ["id"], [name]).select(shown, "median").distinct(),
        [(0, 49), (1, 50)],
    )
    split_df = split_exact(df, "id", seed=1, stratify=[name])
    assert split_df.columns == ["id", name, "split"]
    assert_rows(
        split_df.filter("split = 'test'").groupBy(name).count(), [(0, 10), (1, 10)]
    )
