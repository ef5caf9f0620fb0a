"""Check value counts, significance tests and correlations against known values and brute-force references."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.functions import p_values
from tablewright.operators import levels
from tablewright.operators.contingency import ContingencyTables
from tablewright.operators.correlation import correlation_matrix, pair_regression
from tablewright.operators.rank_tests import mann_whitney, spearman
from tablewright.operators.reshape import to_matrix
from tablewright.sources import scratch
from tests import brute_force
from tests.helpers import NAN, assert_rows


@pytest.fixture
def counted(table):
    """Return a factory that builds ContingencyTables from a matrix of cell counts."""

    def build(counts):
        rows = [
            (a, b) for (a, b), count in np.ndenumerate(counts) for _ in range(count)
        ]
        return ContingencyTables(
            table("a int, b int", [*rows, (None, 0), (9, None)]), ["a"], against="b"
        )

    return build


@pytest.fixture
def two_sides(table):
    """Return a function that runs the Mann-Whitney U test on two samples, plus rows the test should ignore."""

    def run(sample_a, sample_b):
        rows = [
            *((0, x) for x in sample_a),
            *((1, x) for x in sample_b),
            (2, 1.0),
            (None, 1.0),
            (0, NAN),
        ]
        return mann_whitney(table("flag int, x double", rows), "x", ["flag"]).first()

    return run


@pytest.mark.parametrize("dof", [1, 2, 3, 10, 149, 5000])
@pytest.mark.parametrize("ratio", [0.1, 0.99, 1.1, 3, 40])
def test_chi_square_tail(dof, ratio):
    expected = brute_force.chi_square_tail(dof * ratio, dof)
    assert p_values.p_value(
        p_values.chi_square_tail, dof * ratio, dof
    ) == pytest.approx(expected, rel=1e-8, abs=0)


@pytest.mark.parametrize("dof", [1, 2, 7, 300, 99_999, 100_001, 3_000_000])
@pytest.mark.parametrize("t", [0.01, 1.7, 1.8, 6, 30])
def test_correlation_tail(dof, t):
    rho = -t / np.sqrt(dof + t * t)
    assert p_values.correlation_tail(rho, dof) == pytest.approx(
        brute_force.correlation_tail(rho, dof), rel=1e-7, abs=0
    )


def test_correlation_tail_converges_to_normal_for_large_dof():
    assert p_values.correlation_tail(2e-6, 10**12) == pytest.approx(
        2 * brute_force.normal_tail(2), rel=1e-9
    )


def test_frequency_table_excludes_missing_values(table):
    result = levels.frequency_table(
        table("kind string", zip(["b", "a", "a", None])), ["kind"]
    )
    assert_rows(result, [("kind", "a", 2, 66.67), ("kind", "b", 1, 33.33)])


def test_value_counts_assigns_same_rank_to_ties(column):
    df = column([1.0, 1.0, NAN, None, 3.0])
    with_missing = levels.value_counts(df, "x", drop_missing=False)
    assert with_missing.collect() == [(None, 2, 0.4, 1), (1, 2, 0.4, 1), (3, 1, 0.2, 3)]
    assert levels.value_counts(df, "x", ascending=True).collect() == [
        (3, 1, 1 / 3, 2),
        (1, 2, 2 / 3, 1),
    ]


def test_chi_square_applies_continuity_correction_to_2x2_table(counted):
    contingency = counted([[10, 20], [30, 40]])
    assert_rows(
        contingency.chi_square(), [("a", 100, 0.446429, 1, 0.504036)], tolerance=1e-5
    )
    assert_rows(
        contingency.cells().select("observed", "expected"),
        [(10, 12), (20, 18), (30, 28), (40, 42)],
    )


@pytest.mark.parametrize(
    "counts",
    [[[9, 0], [0, 4]], [[5, 5], [5, 6]], [[3, 0, 1], [0, 7, 0], [2, 2, 0]], [[4, 2]]],
)
def test_chi_square_accounts_for_empty_cells(counted, counts):
    a, b = zip(*(cell for cell, count in np.ndenumerate(counts) for _ in range(count)))
    assert_rows(
        counted(counts).chi_square(),
        [("a", *brute_force.chi_square(pd.Series(a), pd.Series(b)))],
    )


@pytest.mark.parametrize("inline_rows", [scratch.INLINE_SUMMARY_ROWS, 1])
def test_crosstab_includes_empty_cells_and_margins(counted, monkeypatch, inline_rows):
    monkeypatch.setattr(scratch, "INLINE_SUMMARY_ROWS", inline_rows)
    crosstab = counted([[2, 0], [1, 3]]).crosstab()
    matrix = to_matrix(crosstab, "row_level", "column_level", "row_count")
    assert crosstab.count() == 9 and matrix.columns == ["row_level", "0", "1", "All"]
    assert matrix.collect() == [("0", 2, 0, 2), ("1", 1, 3, 4), ("All", 3, 3, 6)]


def test_mann_whitney_with_ties(two_sides):
    result = two_sides([1.0, 2.0, 2.0, 4.0], [2.0, 3.0, 5.0, 6.0, 7.0])
    assert (result.n0, result.n1, result.u, result.p_two_sided) == pytest.approx(
        (4, 5, 3, 0.105364), rel=1e-5
    )


def test_mann_whitney_is_undefined_for_empty_sample_or_constant_values(two_sides):
    assert two_sides([1.0], [])[1:] == (1, 0, None, None, None, None)
    assert two_sides([1.0, 1.0], [1.0])[1:] == (2, 1, 1.0, None, None, None)


@given(*[st.lists(st.integers(0, 5).map(float), min_size=1, max_size=10)] * 2)
def test_u_statistics_sum_to_product_of_sample_sizes(two_sides, sample_a, sample_b):
    assert two_sides(sample_a, sample_b).u + two_sides(sample_b, sample_a).u == len(
        sample_a
    ) * len(sample_b)


def test_spearman_ranks_pairwise_complete_rows(table):
    rows = zip(
        [5, 6, 7, 8, 7],
        [1, 2, 3, 4, 5],
        [9, 4, NAN, 1, None],
        [2] * 5,
        [1, 2, None, None, None],
        [None] * 5,
    )
    df = table(
        "y double, tied double, falling double, constant double, two double, none double",
        rows,
    )
    expected = [
        ("tied", 5, 0.820783, 0.088587),
        ("falling", 3, -1.0, 0.0),
        ("constant", 5, None, None),
        ("two", 2, 1.0, None),
        ("none", 0, None, None),
    ]
    assert_rows(spearman(df, df.columns[1:], "y"), expected, tolerance=1e-5)


def test_correlation_is_numerically_stable_for_large_offsets_and_constant_subsets(
    spark,
):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=2000)
    is_outlier = rng.random(2000) < 0.05
    pdf = pd.DataFrame(
        {
            "offset": 6e13 + np.round(noise * 100),
            "two_clumps": np.round(noise * 8) + is_outlier * 1e12,
            "step": np.where(is_outlier, 0.1, 7.3),
            "only_remote": np.where(is_outlier, noise + rng.normal(size=2000), np.nan),
        }
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    result = correlation_matrix(
        spark.createDataFrame(pdf).repartition(5), list(pdf)
    ).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    assert len(result) == 16
    for x, y, n, correlation in result:
        pair = pd.DataFrame({"x": pdf[x], "y": pdf[y]}).dropna()
        expected = (
            None
            if pair.nunique().min() == 1
            else pytest.approx((pair - pair.iloc[0]).corr().x.y, abs=1e-9)
        )
        assert (n, correlation) == (len(pair), expected), (x, y)


def test_regression_with_constant_predictor_or_response(table):
    df = table(
        "x double, y double, flat double",
        [(0, 1, 0.1), (1, 3, 0.1), (2, 5, 0.1), (NAN, 9, None)],
    )
    fits = {(x, y): fit for x, y, *fit in pair_regression(df, df.columns).collect()}
    assert fits["x", "y"] == pytest.approx([3, 2, 1])
    assert (fits["x", "flat"], fits["flat", "x"]) == ([3, 0.0, 0.1], [3, None, None])
