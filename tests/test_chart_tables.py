"""Tests for the summary tables used by histograms, grids, letter-value plots and density curves."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.operators import grids
from tablewright.operators.distributions import density_curves, letter_values
from tests.helpers import NAN, assert_rows


def test_last_bin_includes_maximum(column):
    result = grids.histogram_arrays(column([1.0, 2.0, 3.0, 10.0, NAN]), ["x"])
    assert_rows(result, [("x", 1.0, 10.0, [1, 1, 1, 0, 0, 0, 0, 0, 0, 1])])


def test_constant_column_has_unit_range_and_null_column_has_no_bins(table):
    result = grids.histogram(
        table("same int, none double", [(5, None)] * 3), ["same", "none"], bins=2
    )
    assert_rows(result, [("same", 0, 4.5, 5.0, 0), ("same", 1, 5.0, 5.5, 3)])


@given(st.lists(st.floats(-1e12, 1e12), min_size=1, max_size=30))
def test_bin_counts_sum_to_row_count(column, values):
    assert sum(grids.histogram_arrays(column(values), ["x"]).first().histogram) == len(
        values
    )


def test_constant_too_large_for_unit_range_is_still_binned(column):
    assert sum(grids.histogram_arrays(column([1e20] * 3), ["x"]).first().histogram) == 3


def test_scatter_grid_uses_complete_rows_and_pair_grid_uses_available_values(table):
    df = table("x double, y double", [(0, 0), (1, 4), (2, None)])
    assert_rows(grids.scatter_grid(df, ["x", "y"], bins=4), [(0, 0, 1), (3, 3, 1)])
    assert_rows(
        grids.pair_grid(df, ["x"], bins=4, against="y"),
        [("x", "y", 0, 0, 1), ("x", "y", 2, 3, 1)],
    )


@pytest.mark.parametrize(("n", "depth"), [(1, 1), (31, 1), (32, 2), (64, 3)])
def test_letter_value_depth_increases_as_row_count_doubles(column, n, depth):
    tails = [(level, (n - 1) / 2 ** (level + 1)) for level in range(1, depth + 1)]
    expected = [
        ("x", level, n, (n - 1) / 2, tail, n - 1 - tail) for level, tail in tails
    ]
    assert_rows(letter_values(column(map(float, range(n))), ["x"]), expected)


def test_density_integrates_to_one_and_requires_two_distinct_values(table):
    values = np.random.default_rng(1).normal(size=500).round(1)
    df = table(
        "kind string, x double",
        [*(("wide", x) for x in values), ("flat", 0.1), ("flat", 0.1), ("lone", 1.0)],
    )
    curve = density_curves(df, ["x"], ["kind"]).toPandas().sort_values("point")
    assert set(curve.kind) == {"wide"} and len(curve) == 100
    assert np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=0.001)
