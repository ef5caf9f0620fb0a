"""Find and remove near-duplicate documents.

Each distinct shingle set gets a SetSketch. LSH banding of its registers generates candidate pairs, the joint likelihood
of two sketches prunes clearly dissimilar pairs, and the rest are verified on their full sets. Verification scans the
texts a second time, filtering out those that share no bucket before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, unique_column_name
from tablewright.llm.components import connected_components
from tablewright.llm.frames import ROW_KEY, row_key, with_struct_fields, join_results
from tablewright.llm.near_candidates import (
    select_best_centers,
    find_multi_component_buckets,
    generate_candidate_pairs,
    find_shared_buckets,
)
from tablewright.llm.near_families import assign_families, find_links_within_families
from tablewright.llm.shingles import SimilaritySettings
from tablewright.operators.joins import attach, prefilter_by_keys
from tablewright.sources.scratch import ScratchSpace, pin

# Buckets larger than this are searched using each member's differences from a consensus set, instead of pairwise.
LARGE_BUCKET_THRESHOLD = 16


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    crowded_bucket: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    ``kept`` is true if the row has that id. Every link is verified. The false negative rate is about 1 in 100,000 at
    the threshold and falls quickly above it. Texts are compared in full, regardless of length.

    A null text, or one without words, has no shingles and matches nothing. Null ids sort last. Rows that share an id
    are separate documents, and rows that tie for the smallest id are all ``kept``. Empty input returns no rows. Other
    columns are not read.
    """
    groups = _assign_groups(docs, similarity, id_column, text_column, crowded_bucket)
    row_id = F.col("own.id")
    canonical_id = F.col("first.id")
    return groups.select(
        row_id.alias(id_column),
        F.col("size").alias("n_shingles"),
        canonical_id.alias("component_id"),
        row_id.eqNullSafe(canonical_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from ``find_near_duplicate_groups``, preserving all columns.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    groups = _assign_groups(
        docs, similarity, id_column, text_column, LARGE_BUCKET_THRESHOLD
    )
    canonical_keys = (
        groups.filter("own <=> first")
        .select([f"own.{name}" for name in ROW_KEY])
        .distinct()
    )
    flag_column = unique_column_name(docs, "_is_first")
    flagged = join_results(
        docs,
        canonical_keys,
        id_column,
        text_column,
        lambda match: {flag_column: match.isNotNull()},
        once_per_key=True,
    )
    return flagged.filter(col(flag_column)).drop(flag_column)


def _assign_groups(
    docs: DataFrame,
    similarity: SimilaritySettings,
    id_column: str,
    text_column: str,
    crowded_bucket: int,
) -> DataFrame:
    """Return each row's shingle set ``size``, its identifier (``own``) and its group's canonical identifier (``first``)."""
    key_columns = row_key(id_column, text_column)
    identifier = F.struct(
        col(id_column).isNull().alias("lacks_id"),
        col(id_column).alias("id"),
        *key_columns,
    )
    keyed_docs = docs.select(identifier.alias("own"), col(text_column).alias("text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.pin(
            with_struct_fields(keyed_docs, similarity.sketch(F.col("text"))).drop(
                "text"
            )
        )
        # Collapse identical sets into one node, so exact duplicates add no cost downstream.
        distinct_sets = (
            sketches.filter("size > 0")
            .groupBy("digest", "size", "registers")
            .agg(F.min("own").alias("first"))
        )
        sets = scratch.pin(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )

        texts = docs.select(*key_columns, col(text_column).alias("text"))
        components = _find_components(sets, texts, similarity, crowded_bucket, scratch)
        labeled_sets = scratch.pin(
            _with_component(sets.select("node", "digest", "first"), components)
        )
        canonical_ids = labeled_sets.groupBy("component").agg(
            F.min("first").alias("first")
        )
        canonical_by_digest = scratch.pin(
            attach(
                labeled_sets.select("digest", "component"), canonical_ids, ["component"]
            ).drop("component")
        )
        with_canonical = attach(
            sketches.drop("registers"), canonical_by_digest, ["digest"]
        )
        return pin(
            with_canonical.select(
                "size", "own", F.coalesce("first", "own").alias("first")
            )
        )


def _find_components(
    sets: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    crowded_bucket: int,
    scratch: ScratchSpace,
) -> DataFrame:
    buckets = find_shared_buckets(sets, similarity, scratch)
    keyed_sets = sets.select(
        "node", "size", "registers", *(f"first.{name}" for name in ROW_KEY)
    )
    candidate_sets = scratch.pin(keyed_sets.join(select_best_centers(buckets), "node"))
    candidate_texts = prefilter_by_keys(texts, candidate_sets, ROW_KEY).dropDuplicates(
        ROW_KEY
    )
    candidates = scratch.pin(
        candidate_texts.join(candidate_sets, ROW_KEY).drop(*ROW_KEY)
    )

    center_pairs = candidates.withColumn("other", F.col("best_center.node")).filter(
        "node <> other"
    )
    center_links = scratch.pin(_verify_candidates(center_pairs, candidates, similarity))
    # Until the final connected components step, a set's component is just the center it is linked to.
    nodes = _with_component(
        candidates.select("node", "best_center"), center_links.toDF("node", "component")
    )
    unresolved_buckets = find_multi_component_buckets(
        scratch.pin(buckets.join(scratch.pin(nodes), "node")), scratch
    )

    is_large_bucket = F.col("members") > crowded_bucket
    family_members = scratch.pin(
        assign_families(unresolved_buckets.filter(is_large_bucket), scratch)
    )
    small_buckets = unresolved_buckets.filter(~is_large_bucket).join(
        family_members.drop("component"), "node", "left"
    )
    links = center_links
    remaining_pairs = scratch.pin(generate_candidate_pairs(small_buckets, similarity))
    if not remaining_pairs.isEmpty():
        # A set can appear in many pairs, so filter on the sketches before joining the texts.
        with_sketches = _beside_other(
            remaining_pairs.join(candidates, "node"),
            candidates.drop("text"),
            hot_keys_from=remaining_pairs,
        )
        plausible_pairs = with_sketches.filter(
            similarity.may_be_reached(
                *_pair_columns("registers"), *_pair_columns("size")
            )
        )
        with_texts = scratch.pin(plausible_pairs.select("node", "other")).join(
            candidates, "node"
        )
        links = links.union(
            _verify_candidates(
                with_texts, candidates, similarity, hot_keys_from=remaining_pairs
            )
        )
    if not family_members.isEmpty():
        with_texts = candidates.select("node", "size", "text").join(
            family_members, "node"
        )
        links = links.union(find_links_within_families(with_texts, similarity, scratch))
    return connected_components(links, scratch)


def _verify_candidates(
    pairs: DataFrame,
    candidates: DataFrame,
    similarity: SimilaritySettings,
    hot_keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return the (``node``, ``other``) pairs that meet the similarity threshold."""
    is_linked = similarity.are_linked(
        *map(_pair_columns, ("text", "registers", "size"))
    )
    return (
        _beside_other(pairs, candidates, hot_keys_from)
        .filter(is_linked)
        .select("node", "other")
    )


def _beside_other(
    pairs: DataFrame, candidates: DataFrame, hot_keys_from: DataFrame | None
) -> DataFrame:
    prefixed_candidates = candidates.toDF(
        *("other" if name == "node" else f"other_{name}" for name in candidates.columns)
    )
    return attach(
        pairs, prefixed_candidates, ["other"], "inner", hot_keys_from=hot_keys_from
    )


def _pair_columns(name: str) -> list[Column]:
    return [F.col(name), F.col(f"other_{name}")]


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
