"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so a node's neighbors are never collected in a single task. The edge count
never grows, and even a long chain converges in a logarithmic number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import attach
from tablewright.sources.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. That smallest node gets no row of its own.

    ``edges`` has two node columns and is treated as undirected. The result is materialized in ``scratch``.
    """
    node_columns = edges.columns
    canonical_edges = edges.select(
        F.greatest(*node_columns).alias("high"), F.least(*node_columns).alias("low")
    )
    edges = scratch.pin(canonical_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges, previous_edges = scratch.pin(step(edges).distinct()), edges
            scratch.release(previous_edges)
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").isEmpty()


def _min_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined_df = attach(edges, _min_neighbors(edges, "low"), ["low"])
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined_df = attach(edges, _min_neighbors(edges, "high"), ["high"], "inner")
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(new_high.alias("high"), F.col("smallest").alias("low"))
