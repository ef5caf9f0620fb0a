"""Tests for exact quantiles and ranks. Thresholds are lowered so small inputs exercise the large-table code paths."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.operators import joins, order_statistics, quantiles
from tablewright.operators.describe import (
    describe,
    merge_moments,
    moments,
    rate_by_class,
)
from tablewright.operators.ranking import (
    centered_rank,
    head_rows,
    number_rows,
    compute_rank_sums,
    with_running_totals,
)
from tablewright.sources import scratch
from tablewright.sources.scratch import ScratchSpace
from tests.helpers import NAN, assert_rows

PROBABILITIES = [0, 0.001, 0.25, 0.5, 0.75, 0.9, 1]

random = np.random.default_rng(0)
EDGE_CASE_COLUMNS = {
    "heavy_tails": random.standard_cauchy(3000),
    "far_from_zero": 1e15 + random.integers(0, 500, 3000) / 8,
    "one_hot_value": np.where(
        random.random(3000) < 0.6, 2.5, random.normal(2.5, 1e-9, 3000)
    ),
    "all_magnitudes": random.choice([-1, 1], 3000)
    * 10.0 ** random.uniform(-320, 307, 3000),
    "nested_clumps": 1
    + random.random(3000) * 10.0 ** random.choice([-3, -7, -11, -14], 3000),
    "signed_zeros": random.choice([-0.0, 0.0, 5e-324, -1.0], 3000),
}


@pytest.fixture
def many_blocks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_describe_interpolates_and_skips_missing_values(column):
    result_df = describe(column([1.0, 2.0, 3.0, 10.0, NAN, None]), ["x"])
    assert_rows(
        result_df, [("x", 4, 4.0, 4.08248290463863, 1.0, 1.75, 2.5, 4.75, 10.0)]
    )


def test_describe_keeps_all_null_groups_and_drops_null_group_keys(table):
    df = table(
        "kind string, x double",
        [("one", 0.1), ("none", None), (None, 5.0), *[("same", 0.1)] * 7],
    )
    expected = [
        ("one", "x", 1, 0.1, None, *[0.1] * 5),
        ("none", "x", 0, *[None] * 7),
        ("same", "x", 7, 0.1, 0.0, *[0.1] * 5),
    ]
    assert sorted(describe(df, ["x"], ["kind"]).collect()) == sorted(expected)


def test_describe_can_group_by_described_column(column):
    assert_rows(
        describe(column([1.0, 1.0, 2.0]), ["x"], ["x"]).select("x", "n", "p50"),
        [(1, 2, 1), (2, 1, 2)],
    )


@pytest.mark.parametrize("sortable_rows", [order_statistics.SORTABLE_ROWS, 3])
def test_quantiles_are_exact_on_edge_case_distributions(
    spark, monkeypatch, sortable_rows
):
    monkeypatch.setattr(order_statistics, "SORTABLE_ROWS", sortable_rows)
    df = spark.createDataFrame(pd.DataFrame(EDGE_CASE_COLUMNS))
    actual = quantiles.fit_quantiles(df, df.columns, PROBABILITIES)
    for name, values in EDGE_CASE_COLUMNS.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, PROBABILITIES), rtol=1e-15, err_msg=name
        )


def test_quantiles_with_too_many_groups_to_inline_or_broadcast(table, monkeypatch):
    monkeypatch.setattr(scratch, "INLINE_SUMMARY_ROWS", 5)
    monkeypatch.setattr(order_statistics, "SORTABLE_ROWS", 50)
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: False)
    pdf = pd.DataFrame(
        {
            "kind": np.maximum(np.arange(3000) % 60, 20),
            "x": EDGE_CASE_COLUMNS["far_from_zero"],
        }
    )
    result_df = quantiles.quantiles(
        table("kind bigint, x double", pdf.itertuples(index=False)),
        ["x"],
        [0.5],
        ["kind"],
    )
    assert {row.kind: row.quantiles[0] for row in result_df.collect()} == pdf.groupby(
        "kind"
    ).x.median().to_dict()


def test_ranks_distinguish_integers_beyond_double_precision(table, monkeypatch):
    monkeypatch.setattr(order_statistics, "SORTABLE_ROWS", 3)
    values = [-(2**63), *range(2**63 - 20, 2**63)]
    result_df = order_statistics.values_at_ranks(
        table("x bigint", zip(values)), {"x": "x"}, "array(0L, 7L, n - 1)"
    )
    assert result_df.first().value_at == {0: values[0], 7: values[7], 20: values[20]}


@given(st.lists(st.floats(-1e9, 1e9), min_size=1, max_size=40), st.floats(0, 1))
def test_any_quantile_matches_numpy(column, values, p):
    assert quantiles.fit_quantiles(column(values), ["x"], [p])["x"] == pytest.approx(
        [np.quantile(values, p)], abs=1e-6
    )


def test_invalid_probability_or_rank_error_raises(column):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.fit_quantiles(column([1.0]), ["x"], [1.5])
    with pytest.raises(ValueError, match="rank_error"):
        quantiles.fit_quantiles(column([1.0]), ["x"], [0.5], rank_error=1e-9)


def test_merged_moments_match_moments_of_union(column):
    first = [1e9 + 1, 1e9 + 2, None]
    second = [1e9 + 7]
    merged_df = merge_moments(
        moments(column(first), ["x"]), moments(column(second), ["x"]), ["column_name"]
    )
    assert_rows(
        merged_df, [("x", 3, 1e9 + 10 / 3, np.std([1, 2, 7], ddof=1), 1e9 + 1, 1e9 + 7)]
    )


def test_rate_has_no_confidence_interval_for_single_row(table):
    rates_df = rate_by_class(
        table("kind string, flag int", [("a", 0), ("a", 1), ("b", 1)]),
        ["flag"],
        ["kind"],
    )
    assert_rows(
        rates_df,
        [("a", "flag", 2, 0.5, -0.48, 1.48), ("b", "flag", 1, 1.0, None, None)],
    )


def test_row_numbers_across_partitions_handle_ties_and_sort_missing_last(
    column, many_blocks
):
    values = [[None, NAN, 4.0, 4.0, float(i % 50)][i % 5] for i in range(1000)]
    expected = pd.Series(values, dtype=float).sort_values(kind="stable").index
    assert_rows(
        number_rows(column(values), ["x"], "id").select("sort_index", "id"),
        enumerate(expected),
    )


def test_average_ranks_across_partitions_match_pandas(table, many_blocks):
    pdf = pd.DataFrame(
        {"kind": np.arange(900) % 2, "x": np.maximum(np.arange(900) * 7 % 301, 100)}
    )
    counts_df = (
        table("kind bigint, x bigint", pdf.itertuples(index=False))
        .groupBy("kind", "x")
        .count()
    )
    expected = pdf.assign(rank=pdf.groupby("kind").x.rank() - 451 / 2).drop_duplicates()
    with ScratchSpace(counts_df.sparkSession) as scratch:
        ranked_df = with_running_totals(counts_df, "x", ["count"], scratch, by=["kind"])
        assert_rows(
            ranked_df.select("kind", "x", centered_rank("count")),
            expected.itertuples(index=False),
        )


def test_rank_sums_across_partitions_match_pandas(table, many_blocks):
    indices = np.arange(900)
    pdf = pd.DataFrame(
        {
            "kind": indices % 2,
            "x": np.maximum(indices * 7 % 301, 100),
            "y": indices % 11,
        }
    )
    grouped = table(
        "kind bigint, x bigint, y bigint", pdf.itertuples(index=False)
    ).groupBy("kind", "x")
    counts_df = grouped.agg(
        *map(F.expr, ["count(*) AS ties", "sum(y) AS y", "sum(y * y) AS yy"])
    )
    rank_sums = compute_rank_sums(counts_df, "x", [("ties", "y", "yy")], by=["kind"])
    for kind, group in pdf.groupby("kind"):
        ranks = group.x.rank() - 451 / 2
        assert rank_sums[kind, 0] == (
            450,
            ranks @ ranks,
            group.y.sum(),
            group.y @ group.y,
            ranks @ group.y,
        )


def test_ranks_handle_extreme_double_values(table):
    largest = np.finfo(float).max
    values = [
        -np.inf,
        -largest,
        -1e-310,
        0.0,
        5e-324,
        1e-310,
        np.nextafter(largest, 0),
        largest,
        np.inf,
    ]
    result_df = order_statistics.values_at_ranks(
        table("x double", zip(values)), {"x": "x"}, "sequence(0L, n - 1)"
    )
    assert result_df.first().value_at == dict(enumerate(values))


def test_head_rows_uses_key_order_not_storage_order(table):
    assert_rows(
        head_rows(table("id int, x double", [(3, 1.0), (1, NAN), (2, 2.0)]), "id", 2),
        [(1, None), (2, 2.0)],
    )
