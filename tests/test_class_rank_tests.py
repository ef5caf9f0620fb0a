"""Check per-class rank-sum tests against full enumeration for exact cases and the normal approximation otherwise."""

import itertools
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.functions.rank_sum_tails import exact_tail_probabilities
from tablewright.operators.class_rank_tests import mann_whitney_by_class
from tablewright.queries import significance
from tests.helpers import NAN, assert_rows, load

group_samples = st.lists(st.integers(0, 4), min_size=1, max_size=6)


def u_statistic(first, second):
    return float(sum((a > b) + (a == b) / 2 for a in first for b in second))


def exact_rank_sum_test(first, second):
    """Compute a reference Mann-Whitney result, using integer dynamic programming over rank sums for exact cases."""
    n0 = len(first)
    n1 = len(second)
    n = len(first) + len(second)
    u = u_statistic(first, second)
    if not n0 or not n1:
        return n0, n1, None, None, None, None, None
    if min(n0, n1) <= 8 and n <= 1000:
        min_size = min(n0, n1)
        rank_sum_counts = [Counter([0]), *(Counter() for _ in range(min(n0, n1)))]
        for rank, size in itertools.product(
            pd.Series([*first, *second]).rank(), range(min_size, 0, -1)
        ):
            rank_sum_counts[size].update(
                {
                    total + rank: count
                    for total, count in rank_sum_counts[size - 1].items()
                }
            )
        u_counts = {
            total - min_size * (min_size + 1) / 2: count
            for total, count in rank_sum_counts[min_size].items()
        }
        u_counts = (
            u_counts
            if n0 <= n1
            else {n0 * n1 - value: count for value, count in u_counts.items()}
        )
        tail_counts = [
            sum(count for value, count in u_counts.items() if sign * value >= sign * u)
            for sign in (1, -1)
        ]
        method, (p_greater, p_less) = "exact", (
            count / math.comb(n, n0) for count in tail_counts
        )
    else:
        tie_correction = sum(
            size**3 - size for size in Counter([*first, *second]).values()
        )
        if not (
            stddev := math.sqrt(n0 * n1 / 12 * (n + 1 - tie_correction / (n * (n - 1))))
        ):
            return n0, n1, u, "normal", None, None, None
        shifts = (sign * (u - n0 * n1 / 2) - 0.5 for sign in (1, -1))
        method, (p_greater, p_less) = "normal", (
            math.erfc(shift / stddev / math.sqrt(2)) / 2 for shift in shifts
        )
    return n0, n1, u, method, min(1.0, 2 * p_greater, 2 * p_less), p_greater, p_less


@settings(max_examples=150)
@given(group_samples, group_samples)
def test_exact_tail_probabilities_match_full_enumeration(first, second):
    values = [*first, *second]
    u = u_statistic(first, second)
    u_values = []
    for indices in itertools.combinations(range(len(values)), len(first)):
        u_values.append(
            u_statistic(
                np.take(values, indices).tolist(), np.delete(values, indices).tolist()
            )
        )
    tie_counts = [count for _, count in sorted(Counter(values).items())]
    assert exact_tail_probabilities(len(first), u, tie_counts) == pytest.approx(
        (np.mean(np.array(u_values) >= u), np.mean(np.array(u_values) <= u))
    )


def test_extreme_tail_probability_retains_precision():
    assert exact_tail_probabilities(992, 0, [1] * 1000) == pytest.approx(
        (1, 1 / math.comb(1000, 8)), rel=1e-12, abs=0
    )


def test_rank_tests_by_zip_match_reference(spark, odd_dir):
    sales = (
        load(odd_dir, "predictions_2017")
        .dropna(subset="logerror")
        .merge(load(odd_dir, "properties_2017"))
    )
    expected = []
    for zip_code, rows in sales.groupby("regionidzip"):
        is_delinquent = rows.taxdelinquencyflag == "Y"
        year_built = rows.yearbuilt
        for name, masks in {
            "delinquent": (~is_delinquent, is_delinquent),
            "built": (year_built < 1960, year_built > 2000),
        }.items():
            expected.append(
                (
                    name,
                    zip_code,
                    *exact_rank_sum_test(
                        *(rows.logerror[mask].tolist() for mask in masks)
                    ),
                )
            )
    assert_rows(significance.exact_rank_tests_by_zip(spark, odd_dir), expected)


def test_classes_at_exact_size_limits_across_many_partitions(spark, table):
    rng = np.random.default_rng(0)
    sizes = {
        "full": (998, 2),
        "beyond": (999, 2),
        "eight": (8, 30),
        "nine": (9, 30),
        "one-sided": (3, 0),
    }
    classes = {
        name: [rng.integers(400, size=n).tolist() for n in group_sizes]
        for name, group_sizes in sizes.items()
    }
    classes |= {
        "tied": [[5] * 3, [5] * 4],
        "many tied": [[5] * 20, [5] * 20],
        "no side": [[], []],
    }
    rows = [
        (name, group, float(x))
        for name, samples in classes.items()
        for group in (0, 1)
        for x in samples[group]
    ]
    rows += [
        ("eight", 2, 1.5),
        ("eight", 0, NAN),
        (None, 0, 1.0),
        ("no side", None, 1.0),
        ("unmeasured", 0, None),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = mann_whitney_by_class(
            table("u string, flag int, x double", rows), "x", ["flag"], ["u"]
        )
        assert_rows(
            result,
            [
                (name, "flag", *exact_rank_sum_test(*samples))
                for name, samples in classes.items()
            ],
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
