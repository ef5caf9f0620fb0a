"""Tests for joins and per-key aggregations, including salting of hot keys."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators import joins
from tablewright.operators.per_key import latest_per_key, max_per_key
from tests.helpers import NAN, assert_rows, get_physical_plan

SALES = [
    (1, 0.5, "2017-01-10"),
    (1, -0.1, "2017-06-01"),
    (2, NAN, "2018-05-01"),
    (2, 0.2, "2018-05-01"),
    (3, None, None),
]


@pytest.fixture
def sales(table):
    return table("key int, error double, day string", SALES)


@pytest.fixture
def shuffled_joins(spark, monkeypatch):
    """Force shuffle joins by treating every dimension table as too large to broadcast."""
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: False)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2_000)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table and its dimension table.

    A third of the fact rows have key 0, a third have a null key, and half of the rest have no dimension match.
    """
    facts = spark.range(0, 60_000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    return facts, spark.range(0, 60_000, 2).selectExpr("id AS key", "id + 1 AS detail")


def test_max_per_key_is_columnwise_and_latest_per_key_keeps_whole_row(sales):
    assert_rows(
        max_per_key(sales, ["key"], ["error", "day"]),
        [(1, 0.5, "2017-06-01"), SALES[3], SALES[4]],
    )
    assert_rows(latest_per_key(sales, ["key"], ["day"]), [SALES[1], SALES[3], SALES[4]])


def test_small_dimensions_are_broadcast(skewed):
    plan = get_physical_plan(joins.attach(*skewed, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(shuffled_joins, skewed, how):
    facts, dimension = skewed
    assert_rows(
        joins.attach(facts, dimension, ["key"], how),
        facts.join(dimension, "key", how).collect(),
    )


def test_salting_spreads_hot_and_null_keys_across_partitions(shuffled_joins, skewed):
    joined = (
        joins.attach(*skewed, ["key"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert joined.task.value_counts(normalize=True).max() < 0.3
    assert (
        joined.task[joined.key == 0].nunique() > 4
        and joined.task[joined.key.isna()].nunique() > 4
    )


def test_salt_count_per_hot_key_is_capped(shuffled_joins, skewed):
    for num_partitions, expected_salts in ((3, 3), (16, 8)):
        assert_rows(
            joins._find_hot_keys(skewed[0].coalesce(num_partitions), ["key"]),
            [(0, expected_salts), (None, expected_salts)],
        )


def test_input_columns_do_not_collide_with_temporary_columns(shuffled_joins, table):
    facts = table("key int, _salt int, _salts int, _right_key_0 int", [(1, 2, 3, 4)])
    assert_rows(
        joins.attach(facts, table("key int, __salt int", [(1, 5)]), ["key"]),
        [(1, 2, 3, 4, 5)],
    )


def test_null_safe_shuffle_join_matches_null_keys(shuffled_joins, skewed, table):
    null_key_df = table("key bigint, detail string", [(None, "none")])
    assert (
        joins.attach(skewed[0], null_key_df, ["key"], "inner", match_nulls=True).count()
        == 20_000
    )


def test_lookup_join_keeps_rows_with_null_or_unmatched_codes(table):
    df = table("id int, code int", [(1, 7), (2, 8), (3, None)])
    joined = joins.join_lookups(
        df, {"code": table("code int, text string", [(7, "seven")])}
    )
    assert_rows(joined, [(1, 7, "seven"), (2, 8, None), (3, None, None)])


def test_membership_join_does_not_duplicate_rows(column, table):
    assert_rows(
        joins.join_membership(
            column([5.0, 6.0]), table("id bigint", [(1,), (1,), (9,)]), "id"
        ),
        [(1, 6.0)],
    )


def test_aligned_join_flags_which_tables_contain_each_key(column, table):
    tables = {
        "a": column([5.0, None]),
        "b": table("id bigint, y int", [(1, None), (2, 3)]),
    }
    left_rows = [(0, 5.0, True, None, False), (1, None, True, None, True)]
    assert_rows(
        joins.join_aligned(tables, "id"), [*left_rows, (2, None, False, 3, True)]
    )
    assert_rows(joins.join_aligned(tables, "id", "left"), left_rows)


def test_group_size_is_null_for_null_or_nan_keys(column):
    result = joins.attach_group_size(column([1.0, 1.0, 2.0, NAN, None]), ["x"], "size")
    assert_rows(
        result,
        [(0, 1.0, 2), (1, 1.0, 2), (2, 2.0, 1), (3, None, None), (4, None, None)],
    )
