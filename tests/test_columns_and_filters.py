"""Tests for projections, predicates and scalar functions."""

import datetime

import pytest

from tablewright.functions.columns import col, count_missing
from tablewright.functions.predicates import (
    is_above,
    all_not_missing,
    is_at_most_or_missing,
    is_below,
    is_in_year,
    is_in,
)
from tablewright.functions.scalars import prefix_label, recode, years_since
from tablewright.operators import projection
from tablewright.operators.describe import describe
from tablewright.operators.missing import drop_sparse
from tablewright.operators.reshape import melt
from tablewright.operators.scaling import StandardScaler
from tests.helpers import NAN, assert_rows


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def test_comparisons_treat_nan_as_missing(column):
    df = column([0.0, 1.0, 2.0, NAN, None])
    assert collect_ids(df.filter(is_above("x", 1))) == [2]
    assert collect_ids(df.filter(is_below("x", 1))) == [0]
    assert collect_ids(df.filter(is_at_most_or_missing("x", 1))) == [0, 1, 3, 4]
    assert collect_ids(df.filter(is_in("x", [1, 5]))) == [1]
    assert collect_ids(df.filter(all_not_missing(df, ["x"]))) == [0, 1, 2]


@pytest.mark.parametrize("kind", ["date", "timestamp_ntz", "string"])
def test_year_filter_includes_first_and_last_day(table, kind):
    dates = map(
        datetime.date.fromisoformat,
        ["2016-12-31", "2017-01-01", "2017-12-31", "2018-01-01"],
    )
    df = table("id int, day date", enumerate([*dates, None])).withColumn(
        "day", col("day").cast(kind)
    )
    assert collect_ids(df.filter(is_in_year(df, "day", 2017))) == [1, 2]


def test_scalar_functions(column):
    result = column([1.0, 1990.0, NAN, None]).select(
        recode("x", {1: "one"}, "other"),
        years_since("x", 2021),
        prefix_label("row_", col("id")),
    )
    expected = [
        ("one", 2020.0, "row_0"),
        ("other", 31.0, "row_1"),
        ("other", None, "row_2"),
        ("other", None, "row_3"),
    ]
    assert_rows(result, expected)


def test_truncation_rounds_toward_zero(column):
    result = projection.truncate_to_integers(column([2.9, -2.9, NAN, None]), ["x"])
    assert_rows(result, [(0, 2), (1, -2), (2, None), (3, None)])


@pytest.mark.parametrize(
    "misuse",
    [
        lambda df: projection.select_columns(df, ["typo"]),
        lambda df: projection.drop_columns(df, ["typo"]),
        lambda df: projection.rename_columns(df, {"typo": "y"}),
        lambda df: describe(df, ["typo"]),
    ],
)
def test_rejects_unknown_columns(column, misuse):
    with pytest.raises(ValueError, match="typo"):
        misuse(column([1.0]))


def test_rename_columns_can_swap_names(column):
    assert projection.rename_columns(
        column([5.0]), {"id": "x", "x": "id"}
    ).first().asDict() == {"x": 0, "id": 5.0}


def test_select_by_type_splits_categorical_and_numeric_columns(table):
    dfs_by_type = projection.select_by_type(
        table("id int, code string, size float, sold boolean", []), "id"
    )
    assert {kind: df.columns for kind, df in dfs_by_type.items()} == {
        "categorical": ["id", "code"],
        "non_categorical": ["id", "size", "sold"],
        "numeric": ["id", "size"],
    }


def test_nan_to_null_preserves_data_type(table):
    result = projection.nan_to_null(table("x float", [(NAN,), (0.5,)]))
    assert result.dtypes == [("x", "float")]
    assert_rows(result, [(None,), (0.5,)])


def test_melt_keeps_missing_values(table):
    long_df = melt(
        table("id int, a double, b double", [(1, 2.0, NAN)]), ["a", "b"], ["id"]
    )
    assert_rows(long_df, [(1, "a", 2.0), (1, "b", None)])


def test_supports_column_names_with_dots_and_spaces(table):
    df = table(
        "`row id` int, `size.1` double, `kind.1` string", [(1, 1.0, "a"), (2, 3.0, "a")]
    )
    statistics = describe(df, ["size.1"], ["kind.1"])
    assert_rows(
        statistics.select(col("kind.1"), "column_name", "p50"), [("a", "size.1", 2.0)]
    )
    assert_rows(
        StandardScaler.fit(df, ["size.1"]).transform(df),
        [(1, -1.0, "a"), (2, 1.0, "a")],
    )
    assert drop_sparse(df, "row id", 0.5, 0.5).count() == 2


def test_counts_missing_values_across_1000_columns(spark):
    wide_df = spark.range(1).selectExpr(
        *(f"IF(id = {i % 2}, NULL, 1D) AS c{i}" for i in range(1000))
    )
    assert wide_df.select(count_missing(wide_df, wide_df.columns)).first()[0] == 500
