"""Tests for physical plans: predicate pushdown, column pruning, shuffles and broadcast joins."""

import re

import pytest
from pyspark.sql import functions as F

from tablewright.functions.columns import numeric_columns
from tablewright.operators import kmeans
from tablewright.operators.describe import describe
from tablewright.plans.sales import get_history_changes, build_sale_history, sale_maxima
from tablewright.plans.snapshot import ReferenceTables, acquire_snapshot
from tablewright.queries import (
    acquisition,
    charts,
    features,
    shaping,
    splits,
    summaries,
)
from tablewright.sources.scratch import pin
from tablewright.sources.tables import PARCEL_KEY, PROPERTIES, SALES, read_table
from tests.helpers import get_physical_plan


@pytest.fixture
def as_if_huge(spark):
    """Disable automatic broadcast joins to simulate large tables, and prevent truncation of plan strings."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


def test_snapshot_shuffles_each_large_table_once(spark, sample_dir, as_if_huge):
    plan = get_physical_plan(acquire_snapshot(spark, sample_dir))
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("BroadcastHashJoin"),
    ) == (3, 7)
    assert "partial_max(logerror" in plan


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (acquisition.property_snapshot_latest, "IsNotNull(latitude)"),
        (shaping.sales_of_study_year, "StringStartsWith(transactiondate,2017)"),
        (shaping.home_land_use_parcels, "In(propertylandusetypeid"),
        (
            shaping.single_unit_parcels,
            "GreaterThan(calculatedfinishedsquarefeet,350.0)",
        ),
        (shaping.delinquent_parcel_taxes, "EqualTo(taxdelinquencyflag,Y)"),
        (features.iqr_filter_sequential, "LessThan(lotsizesquarefeet"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, as_if_huge, job, pushed):
    assert any(
        pushed in filters
        for filters in re.findall(
            "PushedFilters: .*", get_physical_plan(job(spark, sample_dir))
        )
    )


@pytest.mark.parametrize(
    "job",
    [summaries.describe_by_city, charts.letter_values, acquisition.attach_city_size],
)
def test_scans_prune_unused_columns(spark, sample_dir, as_if_huge, job):
    schemas = re.findall(
        "ReadSchema: struct<(.*)>", get_physical_plan(job(spark, sample_dir))
    )
    assert schemas and all(len(schema.split(",")) <= 2 for schema in schemas)


@pytest.mark.parametrize(
    "job",
    [
        splits.split_stratified,
        features.quantile_bins,
        features.standard_scale,
        acquisition.attach_city_size,
    ],
)
def test_applying_fitted_values_does_not_shuffle(spark, sample_dir, as_if_huge, job):
    assert not re.search(
        r"\bExchange|Python|Window", get_physical_plan(job(spark, sample_dir))
    )


def test_describe_scan_count_does_not_grow_with_column_count(spark, sample_dir):
    df = read_table(spark, sample_dir, PROPERTIES)
    narrow_plan, wide_plan = (
        get_physical_plan(describe(df, cols))
        for cols in (["latitude"], numeric_columns(df, PARCEL_KEY))
    )
    assert narrow_plan.count("FileScan") <= wide_plan.count("FileScan") == 1


def find_unfiltered_shuffled_scans(plan):
    """Return the scans in a plan string that feed a shuffle without first passing through a broadcast semi-join."""
    ancestors, unfiltered_scans = [], []
    for line in plan.splitlines():
        depth = re.search("[A-Z]|$", line).start()
        ancestors = [
            *((level, node) for level, node in ancestors if level < depth),
            (depth, line[depth:]),
        ]
        shuffles_and_semi_joins = [
            node
            for _, node in ancestors
            if re.match("Exchange|BroadcastHashJoin.*LeftSemi", node)
        ]
        if (
            "FileScan" in line
            and shuffles_and_semi_joins
            and shuffles_and_semi_joins[-1].startswith("Exchange")
        ):
            unfiltered_scans.append(line)
    return unfiltered_scans


def test_small_batch_does_not_shuffle_full_history(spark, sample_dir, as_if_huge):
    history_df = read_table(spark, sample_dir, SALES)
    plan = get_physical_plan(
        get_history_changes(history_df, pin(build_sale_history(history_df.limit(50))))
    )
    assert SALES in plan and find_unfiltered_shuffled_scans(plan)
    assert not any(SALES in scan for scan in find_unfiltered_shuffled_scans(plan))


def test_small_batch_does_not_shuffle_full_reference_tables(
    spark, sample_dir, as_if_huge
):
    ref_tables = ReferenceTables.read(spark, sample_dir)
    batch_df = pin(sale_maxima(read_table(spark, sample_dir, SALES).limit(50)))
    full_plan, filtered_plan = (
        get_physical_plan(tables.describe(batch_df))
        for tables in (ref_tables, ref_tables.narrowed_to(batch_df))
    )
    assert [
        sum(sample_dir in scan for scan in find_unfiltered_shuffled_scans(plan))
        for plan in (full_plan, filtered_plan)
    ] == [2, 0]


@pytest.mark.parametrize("merge_equal", [True, False])
def test_kmeans_points_are_shuffled_only_when_merging_duplicates(
    spark, sample_dir, merge_equal
):
    properties_df = read_table(spark, sample_dir, PROPERTIES)
    with kmeans._cache_weighted_points(
        properties_df, ["latitude", "longitude"], F.lit(0), merge_equal
    ) as points_df:
        assert ("Exchange" in get_physical_plan(points_df)) == merge_equal
