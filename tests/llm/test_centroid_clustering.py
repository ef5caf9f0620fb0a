"""Tests that Ptolemaic pruning preserves cluster assignments and that results match standard Lloyd's k-means."""

import numpy as np
import pytest

from tablewright.llm.centroid_clustering import ClusterSettings, cluster_vectors
from tablewright.llm.ptolemaic import Pivots, find_nearest_centroids
from tests.helpers import NAN, assert_rows
from tests.llm import brute_force

SCHEMA = "vec_id bigint, embedding array<double>"


def assign_to_centroids(vectors, centroids, pivots):
    bounds = pivots.lower_bounds(
        pivots.squared_distances(vectors), pivots.squared_distances(centroids)
    )
    squared_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    nearest = find_nearest_centroids(vectors, centroids, bounds)
    assert (bounds <= np.sqrt(squared_distances)).all()
    assert (nearest.clusters == squared_distances.argmin(axis=1)).all() and (
        nearest.distances == squared_distances.min(axis=1)
    ).all()
    return nearest


def assert_matches_brute_force(df, rows, settings):
    clustering = cluster_vectors(df, settings)
    members, centroids = brute_force.integer_kmeans(
        rows, settings.clusters, settings.dimensions, settings.rounds, settings.seed
    )
    assert_rows(clustering.members, members)
    distances_by_cluster = [
        [distance for _, label, distance in members if label == cluster]
        for cluster in range(len(centroids))
    ]
    assert_rows(
        clustering.clusters,
        [
            (n, centroids[n], len(distances), sum(distances))
            for n, distances in enumerate(distances_by_cluster)
        ],
    )


@pytest.mark.parametrize("unit", [1, 3, 9_999_991])
def test_tight_bounds_do_not_prune_tied_centroids(unit):
    # Ptolemy's inequality is an equality for collinear points, so rounding a bound up would prune a tied centroid.
    points = np.outer(np.arange(-40, 41), [unit, 2 * unit, unit])
    assign_to_centroids(
        points, points[[50, 30, 34, 70, 30, 10]], Pivots(points[[0, 80, 33, 60]])
    )


def test_bounds_prune_most_distance_computations_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (32, 16))
    vectors = centroids[rng.integers(32, size=2_000)] + rng.integers(
        -60, 60, (2_000, 16)
    )
    assert (
        assign_to_centroids(
            vectors, centroids, Pivots.spread_over(centroids, 8)
        ).measured.mean()
        < 1.5
    )


@pytest.mark.parametrize("pivots", [0, 8])
def test_clusters_match_brute_force_with_invalid_and_duplicate_rows(table, pivots):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.normal(size=(200, 3)).tolist(),
        *rng.integers(-2, 3, (100, 3)).astype(float).tolist(),
    ]
    vectors += [[0.5, 0.5, -0.5]] * 150
    vectors += [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 0.0],
        [NAN, 0.0, 0.0],
        [0.0, -np.inf, 0.0],
        [0.0] * 3,
    ]
    rows = [
        *enumerate(vectors),
        (7, vectors[7]),
        (7, vectors[8]),
        (None, [9.0, 9.0, 9.0]),
    ]
    df = table(
        f"{SCHEMA}, cluster string, id int, vector int",
        [(*row, "x", 1, 2) for row in rows],
    ).repartition(3)
    assert_matches_brute_force(
        df,
        rows,
        ClusterSettings(clusters=12, dimensions=3, rounds=4, seed=5, pivots=pivots),
    )


def test_handles_fewer_vectors_than_clusters_and_empty_cluster(table):
    rows = [(1, [-0.0001]), (2, [-0.0001]), (None, [3.0])]
    assert_matches_brute_force(
        table(SCHEMA, rows), rows, ClusterSettings(clusters=8, dimensions=1)
    )


def test_handles_empty_input(table):
    clustering = cluster_vectors(
        table(SCHEMA, []), ClusterSettings(clusters=3, dimensions=2)
    )
    assert clustering.members.collect() == clustering.clusters.collect() == []


def test_raises_when_distances_could_overflow(table):
    with pytest.raises(Exception, match="may not fit in 64 bits"):
        cluster_vectors(
            table(SCHEMA, [(1, [1e9]), (2, [-1e9])]),
            ClusterSettings(clusters=1, dimensions=1),
        )
