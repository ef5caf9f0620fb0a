"""Tests for k-means fitting and cluster assignment."""

import numpy as np
import pandas as pd
import pytest

from tablewright.operators.kmeans import (
    KMeansModel,
    find_elbow,
    fit_kmeans,
    fit_kmeans_from_centers,
    inertia_curve,
    sweep_kmeans,
)
from tablewright.plans.segments import ElbowSweep, SegmentationResult
from tests.brute_force import best_inertia, squared_distances
from tests.helpers import NAN, assert_rows

XY = ["x", "y"]


@pytest.fixture
def points(table):
    return lambda rows: table("x double, y double", rows)


def make_blobs(centers, sizes):
    rng = np.random.default_rng(5)
    return np.concatenate(
        [rng.normal(center, 1, (size, 2)) for center, size in zip(centers, sizes)]
    )


def test_finds_three_well_separated_clusters(points):
    df = points(
        [(0, 0), (0, 2), (10, 0), (10, 2), (20, 20), (20, 22), (NAN, 1), (1, None)]
    )
    model = fit_kmeans(df, XY, 3)
    assert model.centers == [[0, 1], [10, 1], [20, 21]]
    assert_rows(inertia_curve(df, {3: model}), [(3, 6, 6.0)])


def test_ties_get_lowest_cluster_id_and_missing_features_get_null(points):
    assigned = KMeansModel(XY, [[2, 0], [0, 0]]).transform(
        points([(1, 0), (0, 1), (NAN, 0), (0, None)]), distance="d"
    )
    assert_rows(
        assigned.select("cluster", "d"),
        [(0, 1.0), (1, 1.0), (None, None), (None, None)],
    )


def test_duplicate_points_add_weight_and_empty_cluster_keeps_its_center(points):
    df = points([(0, 0)] * 3 + [(4, 0)])
    model = fit_kmeans_from_centers(df, KMeansModel(XY, [[0, 0], [99, 99]]))
    assert (model.centers, model.iterations) == ([[1, 0], [99, 99]], 2)
    assert_rows(
        model.profile(df, ["x"]), [(0, 1, 0, 4, 12.0, 1.0), (1, 99, 99, 0, 0.0, None)]
    )


def test_inertia_is_zero_with_at_most_k_distinct_points(points):
    df = points([(0.1, 0.7)] * 7 + [(0.3, 0.2)] * 3 + [(1e6, 0.2)])
    assert [
        row.inertia for row in inertia_curve(df, sweep_kmeans(df, XY, [3, 5])).collect()
    ] == [0, 0]


def test_model_fit_without_valid_rows_assigns_null_cluster(points):
    model = fit_kmeans(points([(NAN, 1)]), XY, 2)
    assert_rows(model.transform(points([(1, 1)])), [(1, 1, None)])


@pytest.mark.parametrize("merge_equal", [True, False])
def test_initialization_finds_small_distant_cluster(spark, merge_equal):
    values = make_blobs([(0, 0), (6, 0), (3, 5), (400, 400)], [4000, 3000, 3000, 3])
    df = spark.createDataFrame(pd.DataFrame(values, columns=XY))
    model = fit_kmeans(df, XY, 4, merge_equal=merge_equal)
    assert squared_distances(values, model.centers).min(
        axis=1
    ).sum() < 1.01 * best_inertia(values[:-3], 3, starts=3)
    np.testing.assert_allclose(
        model.centers, fit_kmeans(df.repartition(3), XY, 4).centers
    )


def test_extreme_outlier_does_not_mask_other_clusters(spark):
    values = make_blobs([(0, 0), (3, 0), (1e12, 1e12)], [3000, 3000, 1])
    labelled = (
        SegmentationResult.fit(
            spark.createDataFrame(pd.DataFrame(values, columns=XY)), XY, 3
        )
        .labelled()
        .toPandas()
    )
    means = labelled.groupby("cluster")[XY].mean()
    nearest = means.index[
        squared_distances(labelled[XY].to_numpy(), means).argmin(axis=1)
    ]
    assert len(means) == 3 and (nearest == labelled.cluster).mean() >= 0.99


def test_fit_leaves_no_cached_data(spark, points):
    fit_kmeans(points([(0, 0), (1, 1)]), XY, 2)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_elbow_finds_true_number_of_clusters(points):
    df = points(make_blobs([(0, 0), (20, 0), (0, 20), (20, 20)], [50] * 4).tolist())
    assert ElbowSweep.fit(df, XY).best_k() == 4
    assert find_elbow({2: 0.0, 3: 0.0, 4: 0.0}) == 2


def test_rejects_centers_with_wrong_dimension():
    with pytest.raises(ValueError, match="one coordinate per feature"):
        KMeansModel(XY, [[1.0]])
