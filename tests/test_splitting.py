"""Tests that splits and samples are deterministic, depending only on the keys and the seed."""

from collections import Counter

import pytest

from tablewright.operators.splitting import (
    TRAIN_BASED_FRACTIONS,
    VALIDATE_BASED_FRACTIONS,
    SplitFractions,
    sample_by_class,
    split_exact,
    split_stable,
)
from tests.brute_force import expected_split_sizes
from tests.helpers import NAN, get_physical_plan


def collect_split_assignments(df):
    return dict(df.select("id", "split").collect())


# With 113 rows, 90 remain after the test split, and the train-based and validate-based sizes differ by one row.
@pytest.mark.parametrize("n", [0, 1, 2, 113])
@pytest.mark.parametrize("shares", [TRAIN_BASED_FRACTIONS, VALIDATE_BASED_FRACTIONS])
def test_split_sizes_are_exact(spark, n, shares):
    splits = collect_split_assignments(split_exact(spark.range(n), "id", 1, shares))
    assert Counter(splits.values()) == expected_split_sizes(
        n, by_train_share=shares is TRAIN_BASED_FRACTIONS
    )


def test_split_assignment_depends_on_seed_but_not_row_order(spark):
    df = spark.range(500).selectExpr("concat('key-', id) AS id")
    baseline = collect_split_assignments(split_exact(df, "id", 1))
    assert baseline == collect_split_assignments(
        split_exact(df.orderBy(df.id.desc()).repartition(3), "id", 1)
    )
    assert baseline != collect_split_assignments(split_exact(df, "id", 2))


def test_exact_split_plan_has_no_shuffle(spark):
    assert "Exchange" not in get_physical_plan(split_exact(spark.range(500), "id", 1))


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    assert collect_split_assignments(
        split_stable(spark.range(300), "id", 1)
    ).items() <= (
        collect_split_assignments(split_stable(spark.range(900), "id", 1)).items()
    )


def test_stratified_split_treats_nan_and_null_as_one_class(column):
    splits = collect_split_assignments(
        split_exact(column([NAN, None] * 5 + [1.0]), "id", 1, stratify=["x"])
    )
    assert splits.pop(10) == "test"
    assert Counter(splits.values()) == expected_split_sizes(10, by_train_share=True)


def test_zero_fraction_produces_empty_split(spark):
    splits = collect_split_assignments(
        split_exact(spark.range(10), "id", 1, SplitFractions(test=0, validate=0.5))
    )
    assert Counter(splits.values()) == {"train": 5, "validate": 5}


def test_train_and_validate_fractions_are_mutually_exclusive():
    with pytest.raises(ValueError, match="either"):
        SplitFractions(test=0.2, train=0.7, validate=0.3)


def test_sample_is_deterministic_and_evenly_distributed_across_keys(spark):
    class_expr = (
        "CASE WHEN id < 3000 THEN 'large' WHEN id < 3002 THEN 'small' END AS kind"
    )
    df = spark.range(3003).selectExpr("id", class_expr)
    sampled_rows = sorted(sample_by_class(df, "id", ["kind"], 300, seed=1).collect())
    assert sampled_rows == sorted(
        sample_by_class(df.repartition(5), "id", ["kind"], 300, seed=1).collect()
    )
    assert Counter((row.kind, row.group_size) for row in sampled_rows) == {
        ("large", 3000): 300,
        ("small", 2): 2,
    }
    assert 120 < sum(row.id < 1500 for row in sampled_rows) < 180
