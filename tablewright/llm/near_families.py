"""Find all links within large families of similar texts, using each text's differences from a consensus shingle set.

Templated pages can all have pairwise similarity just below the threshold, where sketches cannot prune any pairs.
However, the symmetric difference of two sets equals that of their differences from any common reference set, and those
are small. For threshold ``t``, define a set's *excess* as its number of differences minus ``(1 - t) / (1 + t)`` times
its size. Two sets are linked if and only if their number of shared differences is at least their mean excess. So:

1. Pairs that need no shared differences are connected through the *hub*, the member with the smallest excess, using
   one link per member.
2. Every other link requires shared differences, so differences that occur in only one member are dropped.
3. Prefix filtering: with the remaining differences sorted rarest first, linked members share one of their first few,
   their blocking *keys* (Bayardo, Ma and Srikant, 2007). A member with too few for any link has no keys and is skipped.
4. Members are hashed into cells by blocking key, and cells are split into tiles of bounded size. A task counts shared
   differences within a tile and returns only links that merge components, so pairs are never materialized as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.arrays import expand_counts, counts_to_offsets
from tablewright.llm.components import connected_components
from tablewright.llm.shingles import SimilaritySettings
from tablewright.operators.joins import attach
from tablewright.sources.scratch import ScratchSpace

# The consensus set holds the shingles found in a majority of this many members. It affects speed only, not the links.
CONSENSUS_SAMPLE_SIZE = 15
# A tile is two blocks of about this weight. A member's weight is its number of recurring differences plus MEMBER_WEIGHT.
BLOCK_WEIGHT = 128 * 1024
MEMBER_WEIGHT = 32


def assign_families(large_buckets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``node`` with its ``component`` and a ``family`` id shared by all members of a bucket."""
    center_roots = connected_components(
        large_buckets.select("center", "best_center"), scratch
    ).toDF("best_center", "root")
    nodes = attach(
        large_buckets.select("node", "component", "best_center"),
        center_roots,
        ["best_center"],
    )
    return nodes.selectExpr(
        "node", "component", "nvl(root, best_center).node AS family"
    ).distinct()


def find_links_within_families(
    family_members: DataFrame, similarity: SimilaritySettings, scratch: ScratchSpace
) -> DataFrame:
    """Return component pairs that give the same connectivity as the full set of links within each ``family``.

    ``family_members`` has one row per ``node``, with its ``family``, current ``component``, ``text`` and shingle set
    ``size``.
    """
    ratio = similarity.ratio
    # Scale excesses by this factor to make them integers.
    scale = ratio.denominator + ratio.numerator
    excess = F.size("differences").cast("bigint") * scale - F.col("size") * (
        ratio.denominator - ratio.numerator
    )
    members = scratch.pin(
        _with_shingle_differences(family_members, similarity, scratch).withColumn(
            "excess", excess
        )
    )
    hubs = scratch.pin(
        members.groupBy("family").agg(
            F.min(F.struct("excess", "component")).alias("hub")
        )
    )
    members = attach(members, hubs, ["family"], "inner")

    is_linked_to_hub = (F.col("excess") + F.col("hub.excess") <= 0) | (
        F.col("component") == F.col("hub.component")
    )
    keyed = scratch.pin(
        _with_blocking_keys(
            members.withColumn("at_hub", is_linked_to_hub), scale, scratch
        )
    )
    tiles = _in_tiles(keyed, scratch).groupBy("cell", "tile")
    tile_links = tiles.applyInArrow(
        lambda tile: _build_spanning_forest(scale, tile),
        "component bigint, other bigint",
    )
    return tile_links.union(
        members.filter(is_linked_to_hub).select("component", "hub.component")
    )


def _with_shingle_differences(
    family_members: DataFrame, similarity: SimilaritySettings, scratch: ScratchSpace
) -> DataFrame:
    """Replace ``text`` with ``differences``, the hashed symmetric difference of its shingles and the consensus set."""
    texts = scratch.pin(family_members)
    shingles = similarity.shingles(F.col("text"))
    sample_rank = F.row_number().over(
        Window.partitionBy("family").orderBy(F.xxhash64("node"))
    )
    sample = texts.select("family", "node", sample_rank.alias("place")).filter(
        F.col("place") <= CONSENSUS_SAMPLE_SIZE
    )
    sample = scratch.pin(
        sample.select(
            "node", F.count("*").over(Window.partitionBy("family")).alias("voters")
        )
    )
    sample_shingles = attach(texts, sample, ["node"], "inner").select(
        "family", "voters", F.explode(shingles).alias("shingle")
    )
    majority_shingles = (
        sample_shingles.groupBy(sample_shingles.columns)
        .count()
        .filter("2 * count > voters")
    )
    consensus_sets = scratch.pin(
        majority_shingles.groupBy("family").agg(
            F.collect_list("shingle").alias("model")
        )
    )

    consensus = F.coalesce("model", F.array())
    symmetric_difference = F.concat(
        F.array_except("shingles", consensus), F.array_except(consensus, "shingles")
    )
    differences = F.transform(
        symmetric_difference, lambda shingle: F.xxhash64("family", shingle)
    )
    with_consensus = attach(
        texts.withColumn("shingles", shingles).drop("text"),
        consensus_sets,
        ["family"],
        hot_keys_from=texts,
    )
    return with_consensus.select(
        "node", "family", "component", "size", differences.alias("differences")
    )


def _with_blocking_keys(
    members: DataFrame, scale: int, scratch: ScratchSpace
) -> DataFrame:
    """Keep members with enough ``recurring`` differences to form a link, and add their blocking ``keys``."""
    exploded = members.withColumn("difference", F.explode("differences"))
    counts = scratch.pin(exploded.groupBy("difference").count().filter("count > 1"))
    min_overlap = F.greatest(
        F.lit(1), F.expr(f"(excess + hub.excess + {2 * scale - 1}) DIV {2 * scale}")
    ).alias("needed")
    component = (
        F.when(F.col("at_hub"), F.col("hub.component"))
        .otherwise(F.col("component"))
        .alias("component")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "difference")))[
        "difference"
    ].alias("recurring")
    with_counts = attach(
        exploded.select("node", "difference"), counts, ["difference"], "inner"
    )
    member_attributes = members.select(
        "node", "family", component, "excess", "at_hub", min_overlap
    )
    candidates = (
        with_counts.groupBy("node")
        .agg(rarest_first)
        .join(member_attributes, "node")
        .filter("size(recurring) >= needed")
    )
    return candidates.withColumn(
        "keys", F.expr("slice(recurring, 1, size(recurring) - needed + 1)")
    )


def _in_tiles(keyed: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per member, ``cell`` and ``tile``.

    Any two members with a common key share a tile, unless both are already linked to the hub.
    """
    weighted = keyed.withColumn(
        "weight", F.size("recurring").cast("bigint") + MEMBER_WEIGHT
    )
    total_weight = F.sum("weight")
    replicated_weight = F.sum(F.col("weight") * F.size("keys"))
    # With a single cell, a member is replicated once per block of its family; with many cells, once per key.
    num_cells = F.when(
        total_weight / BLOCK_WEIGHT <= replicated_weight / total_weight, 1
    ).otherwise(F.ceil(replicated_weight / BLOCK_WEIGHT))
    cell_counts = scratch.pin(weighted.groupBy("family").agg(num_cells.alias("cells")))
    cell_ids = F.array_distinct(
        F.transform("keys", lambda key: F.xxhash64("family", F.pmod(key, "cells")))
    )
    with_cells = attach(weighted, cell_counts, ["family"], "inner").withColumn(
        "cell", F.explode(cell_ids)
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / BLOCK_WEIGHT
        )

    block_counts = with_cells.groupBy("cell").agg(
        count_blocks(~F.col("at_hub")).alias("apart"),
        count_blocks(F.col("at_hub")).alias("joined"),
    )
    with_block_pairs = attach(
        with_cells, scratch.pin(block_counts.filter("apart > 0")), ["cell"], "inner"
    ).selectExpr(
        *("cell", "component", "excess", "recurring"),
        "IF(at_hub, apart + pmod(xxhash64(node), joined), pmod(xxhash64(node), apart)) AS block",
        "explode(sequence(0, apart + IF(at_hub, 0, joined) - 1)) AS facing",
    )
    return with_block_pairs.withColumn(
        "tile", F.sort_array(F.array("block", "facing"))
    ).drop("block", "facing")


def _build_spanning_forest(scale: int, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the links between a tile's components.

    Members of the largest component are not probed, since their links are found from the other endpoint.
    """
    labels = tile["component"].to_numpy().astype(np.int64)
    excesses = tile["excess"].to_numpy()
    differences, member_indices = (
        kernel(tile["recurring"]).to_numpy()
        for kernel in (pc.list_flatten, pc.list_parent_indices)
    )
    offsets = counts_to_offsets(np.bincount(member_indices))
    sort_order = np.argsort(differences)
    postings = member_indices[sort_order]
    starts, stops = (
        np.searchsorted(differences[sort_order], differences, side)
        for side in ("left", "right")
    )

    component_ids, component_sizes = np.unique(labels, return_counts=True)
    links = []
    for member in np.flatnonzero(labels != component_ids[component_sizes.argmax()]):
        member_slice = slice(offsets[member], offsets[member + 1])
        list_indices, positions = expand_counts(
            stops[member_slice] - starts[member_slice]
        )
        overlap_counts = np.bincount(
            postings[starts[member_slice][list_indices] + positions],
            minlength=len(labels),
        )
        is_linked = 2 * scale * overlap_counts >= excesses[member] + excesses
        for other_label in np.unique(labels[is_linked & (labels != labels[member])]):
            links.append((labels[member], other_label))
            labels[labels == other_label] = labels[member]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T), ["component", "other"]
    )
