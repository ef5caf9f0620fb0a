"""Tests for profiling, dropping and imputing missing values."""

import pytest

from tablewright.operators import missing
from tests.helpers import NAN, assert_rows


@pytest.fixture
def gappy(table):
    rows = [
        (1, 1.0, 1, "", None),
        (2, 2.0, 0, None, None),
        (3, 3.0, None, None, NAN),
        (4, NAN, None, None, None),
        (5, 5.0, 5, "e", None),
    ]
    return table("id int, a double, b int, c string, d double", rows)


def shape(df):
    return df.columns, sorted(row.id for row in df.collect())


def test_missing_by_column(gappy):
    profile_df = missing.missing_by_column(gappy, "id")
    assert_rows(
        profile_df,
        [("a", 5, 1, 20.0), ("b", 5, 2, 40.0), ("c", 5, 3, 60.0), ("d", 5, 5, 100.0)],
    )
    assert_rows(
        profile_df.filter(missing.is_mostly_missing(60)).select("column_name"), [("d",)]
    )


def test_missing_by_column_with_empty_input(column):
    assert_rows(missing.missing_by_column(column([]), "id"), [("x", 0, 0, None)])


def test_missing_distribution_by_row_is_sorted(gappy):
    expected = [
        (1, 1, 25.0, 2),
        (5, 1, 25.0, 2),
        (2, 2, 50.0, 1),
        (3, 3, 75.0, 1),
        (4, 4, 100.0, 1),
    ]
    assert missing.missing_distribution_by_row(gappy, "id").collect() == expected


def test_drop_sparse_drops_columns_before_rows(gappy):
    assert shape(missing.drop_sparse(gappy, "id", 0.5, 0.7)) == (
        ["id", "a", "b"],
        [1, 2, 3, 5],
    )


def test_drop_sparse_does_not_round_threshold(table):
    schema = "id int, " + ", ".join(f"c{i} int" for i in range(10))
    df = table(schema, [(3, *[1] * 3, *[None] * 7), (4, *[1] * 4, *[None] * 6)])
    # In floating point, (1 - 0.7) * 10 is slightly greater than 3.
    assert shape(missing.drop_sparse(df, "id", 1, 0.7))[1] == [4]


def test_filter_by_completeness_rounds_half_to_even(gappy):
    assert shape(missing.filter_by_completeness(gappy, "id")) == (
        ["id", "a", "b", "c"],
        [1, 2, 5],
    )


def test_dropping_all_value_columns_preserves_keys(column):
    pruned_df = missing.drop_sparse(column([None, None]), "id", 0.5, 0.5)
    assert_rows(
        missing.row_completeness(pruned_df, "id"), [(0, 0, 0, []), (1, 0, 0, [])]
    )


def test_drop_sparse_rejects_out_of_range_thresholds(gappy):
    with pytest.raises(ValueError, match="between 0 and 1"):
        missing.drop_sparse(gappy, "id", 50, 70)


def test_incomplete_rows_are_dropped(gappy):
    assert shape(missing.drop_incomplete_rows(gappy.drop("d")))[1] == [1, 5]


def test_fractional_fill_value_is_not_truncated_in_integer_column(gappy):
    assert_rows(
        missing.fill_constant(gappy, {"a": 0, "b": 2.5})
        .filter("id = 4")
        .select("a", "b"),
        [(0.0, 2.5)],
    )


def test_median_imputer(gappy):
    imputer = missing.MedianFill.fit(gappy, ["a", "d"])
    assert imputer.medians == {"a": 2.5, "d": None}
    assert_rows(
        imputer.transform(gappy).filter("id IN (3, 4)").select("a", "d"),
        [(3.0, None), (2.5, None)],
    )


def test_mean_mode_imputer_fills_only_missing_values_and_breaks_ties_by_smallest_value(
    table,
):
    rows = [(1, 2**60, 0.0, "a", None), (2, 3, NAN, "Z", None)] * 2
    rows += [(None, None, NAN, None, None), (None, None, None, "", None)]
    df = table(
        "size int, `the.code` bigint, units double, note string, blank double", rows
    )
    imputer = missing.TypicalFill.fit(
        df, by_mean=["size"], by_mode=["the.code", "units", "note", "blank"]
    )
    assert imputer == missing.TypicalFill(
        {"size": 1.5}, {"the.code": 3, "units": 0.0, "note": "Z", "blank": None}
    )
    filled = [
        (1, 2**60, 0, "a", None, 0),
        (2, 3, 0, "Z", None, 1),
        (1.5, 3, 0, "Z", None, 4),
        (1.5, 3, 0, "", None, 3),
    ]
    assert_rows(imputer.transform(df, count="filled").distinct(), filled)
