"""Equi-joins that minimize shuffling and handle skewed join keys."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, unique_column_name
from tablewright.functions.predicates import all_not_missing
from tablewright.operators.bloom import BloomFilter, BloomFilterLayout
from tablewright.operators.projection import nan_to_null
from tablewright.sources.bucketed import get_bucket_count, copartition
from tablewright.sources.scratch import pin, materialize_summary
from tablewright.sources.sizes import estimate_size_bytes, fits_broadcast

# In a shuffle join, keys with more rows than this are salted across several tasks.
ROWS_PER_SALT = 50_000
# Fraction of rows sampled to detect hot keys. Sampling affects only partitioning, never the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01
# Maximum number of hot keys to salt, most frequent first. Any other key holds under 1/5000 of the rows.
MAX_HOT_KEYS = 5_000
# Maximum build-side size per task in a hash join, measured on disk. The in-memory size is several times larger.
HASHED_BYTES_PER_TASK = 32 * 1024 * 1024


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on key columns of the same name, preserving the left table's column order."""
    aliases = {
        name: _make_temp_column_name(left, right, f"_right_key_{i}")
        for i, name in enumerate(on)
    }
    conditions = [
        col(a).eqNullSafe(col(b)) if match_nulls else col(a) == col(b)
        for a, b in aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    ).drop(*aliases.values())


def attach(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    hot_keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a dimension table that has one or a few rows per join key.

    A dimension within the broadcast threshold is broadcast, so the facts are not shuffled. Otherwise, both
    sides are shuffled and hot keys are salted across tasks. Detecting hot keys takes an extra scan of the
    facts, unless ``hot_keys_from`` provides a cheaper table with the same hot keys. A dimension bucketed by
    the join key is not shuffled: only its hot-key rows are extracted and joined to their facts separately.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(
            f"attach supports inner, left and left_semi joins, not {how!r}"
        )
    if fits_broadcast(dimension):
        return join_on(facts, F.broadcast(dimension), on, how, match_nulls)

    salt_col, num_salts_col = (
        _make_temp_column_name(facts, dimension, name) for name in ("_salt", "_salts")
    )
    hot_keys = F.broadcast(
        _find_hot_keys(facts if hot_keys_from is None else hot_keys_from, on).toDF(
            *on, num_salts_col
        )
    )
    if get_bucket_count(dimension, on) and not match_nulls:
        hot_facts, cold_facts = (
            join_on(facts, hot_keys, on, join_type, match_nulls=True)
            for join_type in ("left_semi", "left_anti")
        )
        hot_dimension = pin(join_on(dimension, hot_keys, on, "left_semi"))
        dimension, cold_facts = copartition([dimension, cold_facts], on)
        return join_on(cold_facts, dimension, on, how).union(
            attach(hot_facts, hot_dimension, on, how)
        )

    num_salts = F.coalesce(col(num_salts_col), F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_on(df, hot_keys, on, "left", match_nulls=True)
            .withColumn(salt_col, salt)
            .drop(num_salts_col)
        )

    # Salt by input partition ID: it spreads duplicate rows and is deterministic across task retries.
    salted_facts = add_salt(facts, F.spark_partition_id() % num_salts)
    replicated_dimension = add_salt(
        dimension, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_on(
        salted_facts, replicated_dimension, [*on, salt_col], how, match_nulls
    ).drop(salt_col)


def prefilter_by_keys(
    table: DataFrame, keys_source: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``table`` at scan time to the join keys in ``keys_source``, ahead of a join. Null keys match.

    Keys small enough to broadcast are applied with an exact semi join. Larger key sets use a size-bounded Bloom
    filter, which scans ``keys_source`` twice and leaves a few false positives for the join to drop. If even the
    largest filter would be saturated, the table is returned unfiltered.
    """
    keys = keys_source.select(cols(on))
    if fits_broadcast(keys):
        return join_on(table, F.broadcast(keys), on, "left_semi", match_nulls=True)
    # Equal values hash identically only if they have the same type and no collation that equates different bytes.
    common_schema = keys.union(table.select(cols(on))).schema
    key_count = keys.count()
    layout = BloomFilterLayout.for_keys(key_count)
    if layout.is_saturated_by(key_count) or " collate " in common_schema.simpleString():
        return table
    cast_keys = keys.select(
        [col(field.name).cast(field.dataType) for field in common_schema]
    )
    return BloomFilter.build(cast_keys, layout).likely_members(table, on)


def hint_hash_join_if_small(
    build_df: DataFrame, probe_df: DataFrame, key: str
) -> DataFrame:
    """Add a shuffle hash join hint to ``build_df``, which must be unique by key, to avoid sorting ``probe_df``.

    Hash tables cannot spill, so if the size per task is too large, the hint is omitted in favor of a sort-merge join.
    """
    num_tasks = get_bucket_count(probe_df, [key]) or int(
        probe_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        build_df.hint("shuffle_hash")
        if estimate_size_bytes(build_df) <= num_tasks * HASHED_BYTES_PER_TASK
        else build_df
    )


def join_lookups(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left join each lookup table on the code column it is keyed by. Rows with a null or unknown code are kept."""
    for code_col, lookup in lookups.items():
        df = attach(df, lookup, [code_col])
    return df


def join_aggregate(entities: DataFrame, aggregates: DataFrame, key: str) -> DataFrame:
    """Inner join entities to their aggregated facts, dropping those with none. Both sides must be unique by key."""
    return join_on(*copartition([entities, aggregates], [key]), [key], "inner")


def join_membership(
    entities: DataFrame, members: DataFrame, key: str, prefilter: bool = True
) -> DataFrame:
    """Keep the entities whose key appears in ``members``, using a left semi join.

    If ``members`` is too large to broadcast, only the entities that pass its Bloom filter are shuffled for the exact
    join. Bucketed entities are not shuffled at all. Disable ``prefilter`` if an aggregation has already partitioned
    the entities by the key, or if nearly all of them match.
    """
    members = members.select(col(key))
    if not fits_broadcast(members):
        if get_bucket_count(entities, [key]):
            entities, members = copartition([entities, members], [key])
        elif prefilter:
            entities = prefilter_by_keys(entities, members, [key])
    return join_on(entities, members, [key], "left_semi")


def join_aligned(
    tables: Mapping[str, DataFrame], key: str, how: str = "full"
) -> DataFrame:
    """Join tables that have one row per key, adding an ``in_<name>`` flag for whether each table contains the key."""
    flags = [f"in_{name}" for name in tables]
    flagged_dfs = [
        table.withColumn(flag, F.lit(True))
        for flag, table in zip(flags, tables.values())
    ]
    return reduce(
        lambda left, right: left.join(right, key, how), copartition(flagged_dfs, [key])
    ).fillna(False, flags)


def attach_group_size(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Add a column with the row count of each row's ``by`` group, or null if any grouping value is missing."""
    group_sizes = (
        df.filter(all_not_missing(df, by))
        .groupBy(cols(by))
        .agg(F.count("*").alias(name))
    )
    return attach(nan_to_null(df, by), materialize_summary(group_sizes), by)


def _make_temp_column_name(left: DataFrame, right: DataFrame, name: str) -> str:
    """Return a column name that is not used in either DataFrame."""
    candidate = unique_column_name(left, unique_column_name(right, name))
    return name if candidate == name else _make_temp_column_name(left, right, candidate)


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return each hot key followed by its salt count, capped by its input partition span and the shuffle partitions."""
    key_cols = [f"key{i}" for i in range(len(on))]
    sample_df = (
        facts.select(*cols(on), F.spark_partition_id())
        .toDF(*key_cols, "sender")
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    )
    required_salts = F.ceil(F.count("*") / (HOT_KEY_SAMPLE_FRACTION * ROWS_PER_SALT))
    input_partition_span = F.max("sender") - F.min("sender") + 1
    shuffle_partitions = F.lit(
        int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    num_salts = F.least(required_salts, input_partition_span, shuffle_partitions).cast(
        "int"
    )
    hot_keys = (
        sample_df.groupBy(key_cols).agg(num_salts.alias("salts")).filter("salts > 1")
    )
    return materialize_summary(hot_keys.orderBy(F.desc("salts")).limit(MAX_HOT_KEYS))
