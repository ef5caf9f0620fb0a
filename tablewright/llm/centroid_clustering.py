"""K-means over embeddings, using exact integer arithmetic so that results are reproducible on any Spark cluster.

Each vector is materialized once with its distances to a few fixed pivots. In each iteration, tasks use these to bound
the distance to each centroid, compute exact distances only for unpruned centroids, and emit partial sums per cluster
for Spark to aggregate. Vectors are never shuffled, and even a heavily skewed cluster emits just one row per task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tablewright.functions.columns import col
from tablewright.llm.ptolemaic import NearestCentroids, Pivots, find_nearest_centroids
from tablewright.llm.vectors import (
    as_list_array,
    as_matrix,
    slice_batches,
    is_finite,
    quantize,
)
from tablewright.sources.scratch import ScratchSpace, create_literal_df, pin

# Approximate number of distance bounds or vector components that a task holds in memory at once.
MAX_BATCH_VALUES = 128 * 1024

_CLUSTER_SUMS_SCHEMA = (
    "cluster int, members bigint, measured bigint, total array<bigint>"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClusterSettings:
    """K-means settings. Vectors have ``dimensions`` components, each quantized as ``floor(scale * x)``."""

    clusters: int
    dimensions: int
    rounds: int = 10
    scale: int = 1024
    seed: int = 0
    pivots: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.dimensions, self.scale) < 1
            or min(self.rounds, self.pivots) < 0
        ):
            raise ValueError(
                "Clusters, dimensions and scale must be positive, and rounds and pivots not negative"
            )


@dataclass(frozen=True)
class ClusteringResult:
    """The result of ``cluster_vectors``.

    ``members`` has one row per vector, with its id, ``cluster`` and squared ``distance`` to the assigned centroid.
    ``clusters`` has one row per ``cluster``, including empty ones, with its ``centroid``, ``size`` and ``inertia``.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    df: DataFrame,
    settings: ClusterSettings,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> ClusteringResult:
    """Run Lloyd's algorithm on all vectors, then assign them to the final centroids.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``, in hash order. Each iteration
    assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each non-empty cluster's
    centroid to the floor of its mean. Iteration stops early only when no centroid changes, so the result is the same.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are skipped. Duplicate rows
    each count. During initialization, null ids sort last and equal ids are ordered by vector. With fewer vectors than
    ``clusters`` there is one cluster per vector, and empty input yields none. Other columns are not read. Components
    large enough for a squared distance to overflow 64 bits raise an error; lower ``scale`` to avoid this.
    """
    spark = df.sparkSession
    vector = col(vector_column)
    valid_df = df.filter(
        (F.array_size(vector) == settings.dimensions) & is_finite(vector)
    )
    points_df = valid_df.select(
        col(id_column).alias("id"), quantize(vector, settings.scale).alias("vector")
    )
    centroids = _init_centroids(points_df, settings)
    pivots = Pivots.spread_over(centroids, settings.pivots)
    with ScratchSpace(spark) as scratch:
        schema = points_df.select("id", "vector").schema.add(
            "to_pivots", ArrayType(LongType())
        )
        cached_df = scratch.pin(
            points_df.mapInArrow(partial(_with_pivot_distances, pivots), schema)
        )
        for _ in range(settings.rounds):
            centroids, previous_centroids = (
                _update_centroids(cached_df, pivots, centroids),
                centroids,
            )
            if np.array_equal(centroids, previous_centroids):
                break
        schema = (
            points_df.select("id")
            .schema.add("cluster", "integer")
            .add("distance", "long")
        )
        members_df = pin(
            cached_df.mapInArrow(
                partial(
                    _assign_clusters, pivots, spark.sparkContext.broadcast(centroids)
                ),
                schema,
            )
        )

    cluster_stats = (
        members_df.groupBy("cluster").agg(F.count("*"), F.sum("distance")).collect()
    )
    stats_by_cluster = {
        cluster: (size, inertia) for cluster, size, inertia in cluster_stats
    }
    rows = [
        (i, centroid, *stats_by_cluster.get(i, (0, 0)))
        for i, centroid in enumerate(centroids.tolist())
    ]
    clusters_df = create_literal_df(
        spark, rows, "cluster int, centroid array<bigint>, size bigint, inertia bigint"
    )
    return ClusteringResult(members_df.withColumnRenamed("id", id_column), clusters_df)


def _init_centroids(points_df: DataFrame, settings: ClusterSettings) -> np.ndarray:
    id_hash = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("id").cast("string")), 256
    )
    sample_df = (
        points_df.withColumn("draw", id_hash)
        .orderBy(F.asc_nulls_last("draw"), "vector")
        .limit(settings.clusters)
    )
    return np.array([row.vector for row in sample_df.collect()], np.int64).reshape(
        -1, settings.dimensions
    )


def _update_centroids(
    cached_df: DataFrame, pivots: Pivots, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    centroids_bc = cached_df.sparkSession.sparkContext.broadcast(centroids)
    partial_sums_df = cached_df.drop("id").mapInArrow(
        partial(_sum_per_cluster, pivots, centroids_bc), _CLUSTER_SUMS_SCHEMA
    )
    components_df = partial_sums_df.select(
        "*", F.posexplode("total").alias("axis", "component")
    )
    sums = (
        components_df.groupBy("cluster", "axis")
        .sum("component", "members", "measured")
        .toArrow()
    )
    centroids_bc.destroy()

    clusters, axes, totals, member_counts, distance_counts = (
        column.to_numpy() for column in sums.columns
    )
    _log.info(
        "Measured %d of %d distances",
        distance_counts[axes == 0].sum(),
        member_counts[axes == 0].sum() * len(centroids),
    )
    new_centroids = centroids.copy()
    new_centroids[clusters, axes] = totals // member_counts
    return new_centroids


def _with_pivot_distances(
    pivots: Pivots, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dimensions = pivots.points.shape[1]
    limit = math.isqrt((2**63 - 2) // dimensions) // 2
    for batch in slice_batches(batches, 1 + MAX_BATCH_VALUES // dimensions):
        vectors = as_matrix(batch["vector"], dimensions)
        if vectors.min() < -limit or vectors.max() > limit:
            raise ValueError(
                f"A scaled component exceeds {limit}, so squared distances may not fit in 64 bits"
            )
        yield batch.append_column(
            "to_pivots", as_list_array(pivots.squared_distances(vectors))
        )


def _iter_assignments(
    pivots: Pivots, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, NearestCentroids]]:
    centroid_pivot_distances = pivots.squared_distances(centroids)
    for batch in slice_batches(batches, 1 + MAX_BATCH_VALUES // max(centroids.shape)):
        vectors = as_matrix(batch["vector"], centroids.shape[1])
        bounds = pivots.lower_bounds(
            as_matrix(batch["to_pivots"], len(pivots.points)), centroid_pivot_distances
        )
        yield batch, vectors, find_nearest_centroids(vectors, centroids, bounds)


def _sum_per_cluster(
    pivots: Pivots, centroids: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros_like(centroids.value)
    member_counts, distance_counts = np.zeros((2, len(totals)), np.int64)
    for _, vectors, nearest in _iter_assignments(pivots, centroids.value, batches):
        order = np.argsort(nearest.clusters)
        clusters, starts, sizes = np.unique(
            nearest.clusters[order], return_index=True, return_counts=True
        )
        totals[clusters] += np.add.reduceat(vectors[order], starts)
        distance_counts[clusters] += np.add.reduceat(nearest.measured[order], starts)
        member_counts[clusters] += sizes
    nonempty_ids = np.flatnonzero(member_counts).astype(np.int32)
    columns = [
        nonempty_ids,
        member_counts[nonempty_ids],
        distance_counts[nonempty_ids],
        as_list_array(totals[nonempty_ids]),
    ]
    yield pa.record_batch(columns, ["cluster", "members", "measured", "total"])


def _assign_clusters(
    pivots: Pivots, centroids: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, _, nearest in _iter_assignments(pivots, centroids.value, batches):
        columns = [batch["id"], nearest.clusters.astype(np.int32), nearest.distances]
        yield pa.record_batch(columns, ["id", "cluster", "distance"])
