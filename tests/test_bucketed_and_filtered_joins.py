"""Tests that bucketed tables and Bloom filters reduce shuffling without changing results."""

import pytest
from pyspark.sql import functions as F

from tablewright import cli
from tablewright.operators import bloom, joins
from tablewright.operators.bloom import BloomFilter, BloomFilterLayout
from tablewright.plans.sales import get_history_changes, build_sale_history
from tablewright.plans.snapshot import acquire_snapshot
from tablewright.queries import acquisition, acquisition_sql
from tablewright.sources.bucketed import get_bucket_count, read_bucketed, write_bucketed
from tablewright.sources.scratch import pin
from tablewright.sources.sizes import estimate_size_bytes
from tablewright.sources.tables import (
    UNIQUE_PROPERTIES,
    LOOKUPS,
    PROPERTIES,
    SALES,
    read_table,
)
from tests.helpers import (
    NAN,
    assert_matches_sql,
    assert_rows,
    count_exchanges_above,
    get_physical_plan,
)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Simulate large inputs by broadcasting only lookup tables and tiny DataFrames, and disable plan truncation."""
    lookup_columns = list(map(list, LOOKUPS.values()))
    monkeypatch.setattr(
        joins,
        "fits_broadcast",
        lambda df: df.columns in lookup_columns or estimate_size_bytes(df) < 2_000,
    )
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)


@pytest.fixture(scope="module")
def bucketed_dir(spark, odd_dir, tmp_path_factory):
    """Write tables with fewer buckets than shuffle partitions, which can cause Spark to shuffle the bucketed side."""
    output_dir = str(tmp_path_factory.mktemp("bucketed"))
    cli.main(["bucket", "--data", odd_dir, "--output", output_dir, "--buckets", "4"])
    return output_dir


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (acquire_snapshot, acquisition_sql.SNAPSHOT_SQL),
        (acquisition.property_snapshot_latest, acquisition_sql.LATEST_SALES_SNAPSHOT),
        (acquisition.property_history, acquisition_sql.PROPERTY_HISTORY),
        (acquisition.sold_parcel_values, acquisition_sql.SOLD_PARCEL_VALUES),
        (acquisition.admitted_parcel_values, acquisition_sql.ELIGIBLE_PARCEL_VALUES),
        (acquisition.align_parcel_tables, acquisition_sql.ALIGNED_PARCELS),
    ],
    ids=["snapshot", "latest", "history", "aggregate", "membership", "aligned"],
)
def test_jobs_do_not_shuffle_bucketed_properties(
    spark, odd_dir, bucketed_dir, as_if_huge, job, sql
):
    assert count_exchanges_above(job(spark, odd_dir), PROPERTIES) > 0
    result = job(spark, bucketed_dir)
    assert "Bucketed: true" in get_physical_plan(result)
    assert (
        count_exchanges_above(result, PROPERTIES)
        == count_exchanges_above(result, UNIQUE_PROPERTIES)
        == 0
    )
    assert_matches_sql(result, sql, odd_dir)


@pytest.mark.parametrize("folder", ["odd_dir", "bucketed_dir"])
def test_falls_back_to_spillable_join_when_too_large_to_hash(
    spark, odd_dir, as_if_huge, monkeypatch, request, folder
):
    data_dir = request.getfixturevalue(folder)
    hash_join_df = acquire_snapshot(spark, data_dir)
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", 100)
    merge_join_df = acquire_snapshot(spark, data_dir)
    assert "ShuffledHashJoin" in get_physical_plan(
        hash_join_df
    ) and "ShuffledHashJoin" not in get_physical_plan(merge_join_df)
    assert count_exchanges_above(merge_join_df, PROPERTIES) == count_exchanges_above(
        hash_join_df, PROPERTIES
    )
    assert_matches_sql(merge_join_df, acquisition_sql.SNAPSHOT_SQL, odd_dir)


def test_bucketed_table_is_reregistered_from_files(spark, tmp_path):
    df = spark.range(100).selectExpr("id AS `the key`", "array(id) AS `it's`")
    path = f"{tmp_path}/someone's table"
    write_bucketed(df, path, "the key", 4)
    reloaded_df = read_bucketed(spark.newSession(), path)
    assert (
        get_bucket_count(reloaded_df, ["the key"]) == len(reloaded_df.inputFiles()) == 4
    )
    assert (
        get_bucket_count(reloaded_df, ["it's"])
        is get_bucket_count(reloaded_df.repartition(3), ["the key"])
        is None
    )
    for stored_df in (reloaded_df, spark.read.parquet(path)):
        assert_rows(stored_df, df.collect())
    assert read_bucketed(spark, str(tmp_path)) is None
    with pytest.raises(FileExistsError):
        write_bucketed(df, path, "the key", 4)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_hot_keys_do_not_skew_bucketed_join(
    spark, tmp_path, as_if_huge, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2_000)
    facts = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    dimension = write_bucketed(
        spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS detail"),
        tmp_path,
        "key",
        4,
    )
    joined = joins.attach(facts, dimension, ["key"], how)
    assert count_exchanges_above(joined, tmp_path.name) == 0
    assert_rows(joined, facts.join(dimension, "key", how).collect())
    assert (
        joined.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts(normalize=True)
        .max()
        < 0.15
    )


@pytest.mark.parametrize(("max_bytes", "false_share"), [(None, 0.01), (32 * 1024, 0.2)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_bytes, false_share
):
    layout = BloomFilterLayout.for_keys(50_000, max_bytes)
    bloom_filter = BloomFilter.build(spark.range(0, 250_000, 5), layout)
    assert (
        bloom_filter.pages.select(F.sum(F.size("words"))).first()[0]
        == layout.words
        <= (max_bytes or 110_000) / 8
    )
    match_counts = dict(
        bloom_filter.likely_members(spark.range(250_000), ["id"])
        .groupBy(F.col("id") % 5 == 0)
        .count()
        .collect()
    )
    assert match_counts[True] == 50_000 and match_counts[False] < false_share * 200_000


def test_keys_match_across_types_signed_zeros_and_nulls(table, monkeypatch):
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: False)
    keys_df = table("a int, b float", [(1, -0.0), (None, NAN), (2, None)])
    rows = [
        (1, 0.0, "zero"),
        (None, NAN, "gaps"),
        (2, None, "null"),
        (2**40, 0.0, "wide"),
        (3, 3.0, "other"),
    ]
    filtered_df = joins.prefilter_by_keys(
        table("a bigint, b double, _page string", rows), keys_df, ["a", "b"]
    )
    assert_rows(filtered_df.select("_page"), [("zero",), ("gaps",), ("null",)])
    collated_dfs = [
        table("name string", [(name,)]).selectExpr(
            "collate(name, 'UTF8_LCASE') AS name"
        )
        for name in "aA"
    ]
    assert joins.join_membership(*collated_dfs, "name").count() == 1


def test_skips_bloom_filter_with_high_false_positive_rate(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 4_096)
    df = spark.range(10)
    assert joins.prefilter_by_keys(df, spark.range(100_000), ["id"]) is df


def test_membership_join_prefilters_before_shuffle_without_losing_matches(
    spark, as_if_huge
):
    entities = spark.range(200_000).selectExpr("id", "id * 2 AS detail")
    members = spark.range(0, 300_000, 20)
    result = joins.join_membership(entities, members.union(members), "id")
    plan = get_physical_plan(result)
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
        < plan.index("Range (0, 200000")
    )
    assert_rows(result, [(key, 2 * key) for key in range(0, 200_000, 20)])
    assert 10_000 <= joins.prefilter_by_keys(entities, members, ["id"]).count() < 12_000


def test_batch_too_large_to_broadcast_prefilters_history_before_shuffle(
    spark, odd_dir, as_if_huge
):
    sales = read_table(spark, odd_dir, SALES)
    history_df, batch_df = (
        pin(build_sale_history(sales.filter(predicate)))
        for predicate in ("parcelid % 4 > 0", "parcelid % 2 = 0")
    )
    assert not joins.fits_broadcast(batch_df.drop("transactiondate"))
    changes_df = get_history_changes(history_df, batch_df)
    assert "_words" in get_physical_plan(changes_df)
    assert_rows(changes_df, batch_df.filter("parcelid % 4 = 0").collect())
