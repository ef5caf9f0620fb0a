"""Tests for cell-based k-means updates and silhouette scores.

Cell-based updates must match per-point updates while scanning few individual points, and silhouette scores must
match a brute-force pairwise computation.
"""

import numpy as np
import pyarrow as pa
import pytest

from tablewright.operators import kmeans_cells, kmeans_tasks
from tablewright.operators.kmeans import KMeansModel, compute_silhouette_scores
from tablewright.queries import clustering
from tests.helpers import NAN, assert_rows, load


def assert_same_centroid_updates(points, weights, centers):
    batch = pa.record_batch(
        [*points.T.copy(), weights], [*map(str, range(points.shape[1])), "weight"]
    )
    cells = list(kmeans_cells.into_cells([batch]))
    models = {0: centers}
    [by_cell], [by_point] = kmeans_cells.cell_pulls(
        models, cells
    ), kmeans_tasks.center_pulls(models, [batch])
    assert by_cell["weight"] == by_point["weight"] and np.allclose(
        by_cell.to_pandas(), by_point.to_pandas()
    )
    return cells


def pairwise_silhouettes(points, centers):
    """Return (size, mean silhouette, overall mean silhouette) for each cluster."""
    labels = np.square(points[:, None] - centers).sum(axis=2).argmin(axis=1)
    distances = np.square(points[:, None] - points).sum(axis=2)
    scores = np.zeros(len(points))
    for i, label in enumerate(labels):
        inter_dists = [
            distances[i, labels == other].mean() for other in set(labels) - {label}
        ]
        if inter_dists and (labels == label).sum() > 1:
            intra_dist = distances[i, labels == label].sum() / (
                (labels == label).sum() - 1
            )
            scores[i] = (min(inter_dists) - intra_dist) / max(
                min(inter_dists), intra_dist
            )
    scores_by_cluster = [scores[labels == cluster] for cluster in range(len(centers))]
    return [
        (len(group), group.mean() if len(group) else None, scores.mean())
        for group in scores_by_cluster
    ]


def test_only_boundary_cells_are_scanned_per_point(monkeypatch):
    rng, scanned_counts = np.random.default_rng(0), []

    def spy_member_totals(points, weights, centers):
        scanned_counts.append(len(weights))
        return kmeans_tasks.member_totals(points, weights, centers)

    monkeypatch.setattr(kmeans_cells, "member_totals", spy_member_totals)
    points = rng.normal(size=(200_000, 2))
    cells = assert_same_centroid_updates(
        points, rng.integers(1, 4, len(points)).astype(float), points[:5]
    )
    assert (
        sum(map(len, cells)) < len(points) / 32
        and sum(scanned_counts) < len(points) / 10
    )


@pytest.mark.parametrize(
    "centers",
    [[[0, 0]], [[1, 0], [-1, 0], [0, 1]], [[2, 2], [2, 2], [-2, 0], [90, 90]]],
)
def test_boundary_points_and_duplicate_centers_resolve_to_lowest_cluster_id(centers):
    points = np.random.default_rng(1).integers(-3, 4, (9_000, 2)).astype(float)
    assert_same_centroid_updates(points, np.ones(len(points)), np.array(centers, float))


def test_iris_silhouettes_match_pairwise_computation(spark, odd_dir):
    widths = (
        load(odd_dir, "iris_flowers")[clustering.FLOWER_WIDTH_FEATURES]
        .dropna()
        .to_numpy()
    )
    points = (widths - widths.mean(axis=0)) / widths.std(axis=0)
    result = clustering.cluster_separation(spark, odd_dir)
    expected = []
    for k, rows in result.orderBy("k", "cluster").toPandas().groupby("k"):
        scores = pairwise_silhouettes(
            points, rows[["petal_width_scaled", "sepal_width_scaled"]].to_numpy()
        )
        expected += [
            (k, cluster, len(points), *scores[cluster]) for cluster in range(k)
        ]
    assert len(expected) == sum(range(2, 12))
    assert_rows(result.drop("petal_width_scaled", "sepal_width_scaled"), expected)


def test_silhouettes_handle_singletons_empty_clusters_and_single_cluster(column):
    values = [0.0, 0.0, 0.0, 1.0, 4.0, 4.0, 20.0]
    centers_by_k = {1: [[0.0]], 4: [[0.0], [99.0], [2.0], [21.0]]}
    result = compute_silhouette_scores(
        column([*values, NAN]),
        {k: KMeansModel(["x"], centers) for k, centers in centers_by_k.items()},
    )
    expected = [
        row
        for centers in centers_by_k.values()
        for row in pairwise_silhouettes(np.array(values)[:, None], centers)
    ]
    assert_rows(result.select("members", "cluster_silhouette", "silhouette"), expected)
