"""Generate candidate pairs by locality-sensitive hashing (LSH) of sketches, with a bounded number of pairs per set.

Sets whose sketches match on a full band of registers share a bucket. Comparing each set with the most central member
of any of its buckets connects a group of near-duplicates with one comparison per set. After that, only buckets that
still span multiple components can contain a link that changes the result. The remaining pairs are enumerated for small
buckets; large buckets are handled by ``near_families``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.frames import let
from tablewright.llm.setsketch import NUM_REGISTERS
from tablewright.llm.shingles import SimilaritySettings
from tablewright.operators.joins import attach
from tablewright.sources.scratch import ScratchSpace

# Maximum probability that banding misses a pair exactly at the threshold. More similar pairs are missed far less often.
MAX_FALSE_NEGATIVE_RATE = 1e-5


def choose_band_width(threshold: float) -> int:
    """Return the most registers per band that satisfy ``MAX_FALSE_NEGATIVE_RATE``, minimizing false positives."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (NUM_REGISTERS // width)
            <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def find_shared_buckets(
    sets: DataFrame, similarity: SimilaritySettings, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per ``node`` and shared ``bucket``, with the set's ``size`` and the bucket size (``members``).

    A bucket's ``center`` is the member with the most collisions across all its buckets. The best center sorts first.
    """
    band_bytes = 2 * choose_band_width(similarity.threshold)
    band_starts = F.lit(list(range(1, 2 * NUM_REGISTERS - band_bytes + 2, band_bytes)))

    def hash_bands(registers: Column) -> Column:
        return F.transform(
            band_starts,
            lambda start: F.xxhash64(start, F.substring(registers, start, band_bytes)),
        )

    banded = sets.select(
        "node", "size", F.explode(let(F.col("registers"), hash_bands)).alias("bucket")
    )
    shared_bucket_sizes = scratch.pin(
        banded.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    buckets = scratch.pin(attach(banded, shared_bucket_sizes, ["bucket"], "inner"))

    with_collision_counts = buckets.withColumn(
        "mates", F.sum(F.col("members") - 1).over(Window.partitionBy("node"))
    )
    centers = with_collision_counts.groupBy("bucket").agg(
        F.min(F.expr("struct(-mates AS rank, node)")).alias("center")
    )
    return scratch.pin(attach(buckets, centers, ["bucket"], "inner"))


def select_best_centers(buckets: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``best_center`` across its buckets, which may be the node itself."""
    return buckets.groupBy("node").agg(F.min("center").alias("best_center"))


def find_multi_component_buckets(
    members: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Filter ``members`` to the buckets that span more than one ``component``."""
    has_multiple_components = (F.min("component") < F.max("component")).alias(
        "is_divided"
    )
    bucket_ids = scratch.pin(
        members.groupBy("bucket")
        .agg(has_multiple_components)
        .filter("is_divided")
        .select("bucket")
    )
    return scratch.pin(attach(members, bucket_ids, ["bucket"], "left_semi"))


def generate_candidate_pairs(
    small_buckets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return distinct (``node``, ``other``) pairs that share a bucket but neither ``component`` nor ``family``.

    Pairs whose set sizes differ too much to reach the similarity threshold are excluded.
    """
    member = F.struct("node", "component", "family", "size")
    members_by_bucket = small_buckets.groupBy("bucket").agg(
        F.collect_list(member).alias("members")
    )
    pairs = members_by_bucket.withColumn("one", F.explode("members")).withColumn(
        "two", F.explode("members")
    )
    needs_comparison = F.expr(
        "one.component < two.component AND (one.family = two.family) IS NOT TRUE"
    )
    passes_size_filter = similarity.is_reached(
        F.least("one.size", "two.size"), F.col("one.size"), F.col("two.size")
    )
    return (
        pairs.filter(needs_comparison & passes_size_filter)
        .selectExpr("one.node", "two.node AS other")
        .distinct()
    )
