"""Tests for outlier filtering, binning, one-hot encoding and scaling."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.operators.binning import QuantileBins
from tablewright.operators.encoding import OneHotEncoder
from tablewright.operators.outliers import (
    Fences,
    box_summary,
    iqr_filter,
    iqr_filter_upper,
)
from tablewright.operators.scaling import MinMaxScaler, StandardScaler
from tests.helpers import NAN, assert_rows

# The quartiles are 2 and 4, so -1 and 7 lie exactly on the IQR fences.
VALUES_AT_IQR_FENCES = [-1.0, 2.0, 3.0, 4.0, 7.0]


def values(df, column_name="x"):
    return [row[column_name] for row in df.orderBy("id").collect()]


def test_computes_iqr_fences(column):
    fences = Fences.fit(column([1.0, 2.0, 3.0, 10.0]), "x")
    assert (fences.lower, fences.upper) == (-2.75, 9.25)


def test_iqr_filters_are_exclusive_and_whiskers_are_inclusive(column):
    df = column([*VALUES_AT_IQR_FENCES, NAN, None])
    assert values(iqr_filter(df, ["x"])) == [2.0, 3.0, 4.0]
    assert values(iqr_filter_upper(df, "x")) == [-1.0, 2.0, 3.0, 4.0]
    assert_rows(
        box_summary(df, ["x"]), [("x", 2.0, 3.0, 4.0, 1.5, -1.0, 7.0, -1.0, 7.0, 0, 0)]
    )


def test_iqr_filter_uses_fences_from_another_column(table):
    df = table(
        "id int, x double, y double",
        [(i, x, x + 3.5) for i, x in enumerate(VALUES_AT_IQR_FENCES)],
    )
    assert values(iqr_filter(df, ["y"], fences_from="x"), "y") == [2.5, 5.5, 6.5]


def test_quantile_bins_are_right_closed(column):
    bins = QuantileBins.fit(column([1.0, 2.0, 3.0, 4.0, 5.0]), "x")
    binned_df = bins.transform(column([-9.0, 2.0, 3.0, 4.0, 99.0, NAN]), "bin")
    assert values(binned_df, "bin") == ["q1", "q1", "q2", "q3", "q4", None]


def test_duplicate_edges_produce_empty_bins(column):
    df = column([1.0, 1.0, 1.0, 1.0, 5.0])
    summary = QuantileBins.fit(df, "x", ["low", "middle", "high"]).summarize(df, "bin")
    assert_rows(
        summary,
        [("low", 5, 1.0, 1.0, 4), ("middle", 5, 1.0, 1.0, 0), ("high", 5, 1.0, 5.0, 1)],
    )


def test_one_hot_encodes_first_unseen_and_missing_levels_as_zeros(table):
    encoder = OneHotEncoder.fit(
        table("kind string", zip(["c", "a", "b.1", None])), "kind"
    )
    encoded = encoder.transform(
        table("kind string", zip(["a", "b.1", "c", "new", None]))
    )
    assert encoded.columns == ["kind", "kind_b.1", "kind_c"]
    assert_rows(
        encoded, [("a", 0, 0), ("b.1", 1, 0), ("c", 0, 1), ("new", 0, 0), (None, 0, 0)]
    )


def test_one_hot_rejects_column_exceeding_max_levels(column):
    with pytest.raises(ValueError, match="more than 2 levels"):
        OneHotEncoder.fit(column([1.0, 2.0, 3.0]), "x", max_levels=2)


def test_one_hot_has_no_cardinality_limit_by_default(spark):
    encoder = OneHotEncoder.fit(spark.range(10_001), "id", drop_first=False)
    [row] = encoder.transform_to_array(spark.range(10_000, 10_001)).collect()
    assert (row.hot_column, row.indicators) == ("id_10000", [0] * 10_000 + [1])


def test_z_scores_use_population_stddev(column):
    scaler = StandardScaler.fit(column([1.0, 2.0, 3.0, 10.0, NAN]), ["x"])
    assert (scaler.means["x"], scaler.deviations["x"]) == pytest.approx((4, 3.535534))


def test_min_max_does_not_clip(column):
    scaler = MinMaxScaler.fit(column([1.0, 5.0, NAN]), ["x"])
    assert values(scaler.transform(column([0.0, 3.0, 9.0, NAN]))) == [
        -0.25,
        0.5,
        2.0,
        None,
    ]


@pytest.mark.parametrize("kind", [StandardScaler, MinMaxScaler])
def test_constant_column_uses_unit_scale_and_null_column_returns_null(column, kind):
    assert values(
        kind.fit(column([0.1] * 21), ["x"]).transform(column([0.1, 2.1]))
    ) == [0.0, 2.0]
    assert values(kind.fit(column([None]), ["x"]).transform(column([1.0]))) == [None]


@pytest.mark.parametrize("kind", [StandardScaler, MinMaxScaler])
@given(numbers=st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=20))
def test_inverse_transform_restores_original_values(column, kind, numbers):
    scaler = kind.fit(column(numbers), ["x"])
    assert values(
        scaler.inverse_transform(scaler.transform(column(numbers)))
    ) == pytest.approx(numbers, abs=1e-6)
