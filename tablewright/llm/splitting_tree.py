"""Allocate exact per-source block quotas to shards, simulating a global shuffle without running one.

If all blocks were shuffled and the sequence split in two, the per-source block counts in the first part would follow
the multivariate hypergeometric distribution. Sampling those counts directly, then recursing into each part, gives
every shard's allocation. Only counts are shuffled: each tree node is one row with an entry per remaining source.
Sources are hash-partitioned across trees of bounded width, so row size does not grow with the number of sources.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on the average number of sources per tree.
SOURCES_PER_TREE = 256

# Outcomes more than _TAIL_CUTOFF * (standard deviation + 1) from the mean have negligible probability.
_TAIL_CUTOFF = 12
# Repartition the nodes every this many levels, before a single task accumulates too many.
_LEVELS_PER_STAGE = 8


def allocate_to_shards(
    quotas: DataFrame,
    n_shards: int,
    seed: int,
    sources_per_tree: int = SOURCES_PER_TREE,
) -> DataFrame:
    """Split each ``source``'s ``blocks`` quota across shards whose sizes differ by at most one block per tree.

    Each source's blocks are numbered from 0. An output row assigns ``blocks`` consecutive blocks, starting at
    ``first``, to a ``shard``.
    """
    quota = F.struct(
        "source",
        F.lit(0).cast("bigint").alias("first"),
        F.col("blocks").cast("bigint").alias("blocks"),
    )
    positive_quotas = quotas.filter("blocks > 0")
    n_trees = max(1, math.ceil(positive_quotas.count() / sources_per_tree))
    partitioned_quotas = _repartition_nodes(
        positive_quotas.withColumn(
            "tree", F.pmod(F.xxhash64("source"), F.lit(n_trees))
        ),
        "tree",
    )
    roots = partitioned_quotas.groupBy("tree").agg(
        F.sort_array(F.collect_list(quota)).alias("quotas")
    )
    nodes = roots.withColumns({"shard": F.lit(0), "shards": F.lit(n_shards)})

    n_left_shards = F.expr("int(shards div 2)")
    total_blocks = F.aggregate(
        "quotas", F.lit(0).cast("bigint"), lambda acc, entry: acc + entry["blocks"]
    )
    left_total = F.expr(
        "total div shards * (shards div 2) + total % shards * (shards div 2) div shards"
    )
    node_seed = F.xxhash64(F.lit(seed), "tree", "shard", "shards")
    left_counts = sample_multivariate_hypergeometric(
        F.col("quotas.blocks"), F.col("total"), left_total, node_seed
    )
    left_child = _child_node(
        F.col("shard"), n_left_shards, lambda entry, n: (entry["first"], n)
    )
    right_child = _child_node(
        F.col("shard") + n_left_shards,
        F.col("shards") - n_left_shards,
        lambda entry, n: (entry["first"] + n, entry["blocks"] - n),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        sampled_nodes = nodes.withColumn("total", total_blocks).withColumn(
            "drawn", left_counts
        )
        nodes = sampled_nodes.select(
            "tree", F.inline(F.array(left_child, right_child))
        ).filter("size(quotas) > 0")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = _repartition_nodes(nodes, "tree", "shard")
    # Rounding favors the same leaves in every tree, so rotate shard IDs by a per-tree offset to avoid skew.
    rotated_shard = (
        F.col("shard") + F.pmod(F.xxhash64(F.lit(seed), "tree"), F.lit(n_shards))
    ) % n_shards
    return _repartition_nodes(
        nodes.withColumn("shard", rotated_shard.cast("int")), "shard"
    ).select("shard", F.inline("quotas"))


def sample_multivariate_hypergeometric(
    counts: Column, total: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the per-category counts among ``n_draws`` items drawn without replacement, one category at a time."""

    def make_state(
        population: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return F.struct(
            population.alias("population"),
            remaining_draws.alias("wanted"),
            samples.alias("drawn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        population = acc["population"]
        remaining_draws = acc["wanted"]
        samples = acc["drawn"]
        sample = sample_hypergeometric(
            population, count, remaining_draws, F.xxhash64(seed, F.size(samples))
        )
        next_state = F.transform(
            F.array(sample),
            lambda n: make_state(
                population - count, remaining_draws - n, F.array_append(samples, n)
            ),
        )
        return next_state[0]

    initial_state = make_state(total, n_draws, F.array()).cast(
        "struct<population: bigint, wanted: bigint, drawn: array<bigint>>"
    )
    return F.aggregate(counts, initial_state, sample_category)["drawn"]


def sample_hypergeometric(
    population: Column, n_marked: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``n_marked`` items are among ``n_draws`` items drawn without replacement.

    Uses weighted reservoir sampling over the outcomes in order: each replaces the current choice with probability
    equal to its share of the cumulative mass. This needs only ratios of consecutive probabilities, not factorials.
    """
    mean = n_draws * (n_marked / population)
    max_deviation = _TAIL_CUTOFF * (
        1 + F.sqrt(mean * (1 - n_marked / population) * (1 - n_draws / population))
    )
    lower_bound = F.greatest(
        F.lit(0), n_draws + n_marked - population, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(n_marked, n_draws, F.ceil(mean + max_deviation))

    def update_reservoir(acc: Column, k: Column) -> Column:
        prev_pmf_ratio = (
            k
            / (n_marked - k + 1)
            * (population - n_marked - n_draws + k)
            / (n_draws - k + 1)
        )
        cdf_over_pmf = 1 + acc["seen"] * prev_pmf_ratio
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, k), 11) + 0.5) / 2.0**53
        choice = F.when(uniform * cdf_over_pmf <= 1, k).otherwise(acc["choice"])
        return F.struct(choice.alias("choice"), cdf_over_pmf.alias("seen"))

    initial_state = F.struct(lower_bound, F.lit(0.0)).cast(
        "struct<choice: bigint, seen: double>"
    )
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["choice"]


def _child_node(
    first_shard: Column,
    n_shards: Column,
    get_block_range: Callable[[Column, Column], tuple[Column, Column]],
) -> Column:
    def build_quota(entry: Column, left_count: Column) -> Column:
        first_block, n_blocks = get_block_range(entry, left_count)
        return F.struct(
            entry["source"].alias("source"),
            first_block.alias("first"),
            n_blocks.alias("blocks"),
        )

    quotas = F.filter(
        F.zip_with("quotas", "drawn", build_quota), lambda entry: entry["blocks"] > 0
    )
    return F.struct(
        first_shard.alias("shard"), n_shards.alias("shards"), quotas.alias("quotas")
    )


def _repartition_nodes(nodes: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count.

    Node rows are small but expensive to process, so adaptive query execution must not coalesce their partitions.
    """
    return nodes.repartition(
        int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
