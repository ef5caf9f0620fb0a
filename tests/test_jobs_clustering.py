"""Tests that clustering jobs match the quality of a multi-restart reference k-means on edge-case data."""

import numpy as np
import pandas as pd
import pytest

from tablewright.queries import clustering
from tablewright.queries.clustering import (
    FLOWER_SHAPE_FEATURES,
    FLOWER_WIDTH_FEATURES,
    LOCATION_AGE_FEATURES,
    LOCATION_YEAR_FEATURES,
    SHOPPER_FEATURES,
)
from tablewright.sources.saved import SavedTable
from tablewright.sources.tables import FLOWERS, PROPERTIES, SALES, CUSTOMERS
from tests.brute_force import (
    best_inertia,
    lloyd_kmeans,
    expected_split_sizes,
    squared_distances,
    standardize,
)
from tests.helpers import assert_rows, load


def scaled(features):
    return [f"{name}_scaled" for name in features]


def load_complete_rows(data_dir, table_name, features):
    return load(data_dir, table_name)[features].dropna()


def assert_near_optimal_clustering(points, labels, k):
    """Assert that nearly all points are assigned to their nearest centroid and that inertia is near optimal."""
    unique_labels, cluster_ids = np.unique(labels, return_inverse=True)
    assert len(unique_labels) == k
    distances = squared_distances(
        points,
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(k)],
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
    assert distances[np.arange(len(points)), cluster_ids].sum() <= 1.02 * best_inertia(
        points, k
    )


@pytest.mark.parametrize(
    ("job", "table", "features", "k"),
    [
        (clustering.segment_mall_customers, CUSTOMERS, SHOPPER_FEATURES, 3),
        (clustering.segment_iris_widths, FLOWERS, FLOWER_WIDTH_FEATURES, 4),
        (clustering.segment_iris_three_features, FLOWERS, FLOWER_SHAPE_FEATURES, 3),
    ],
)
def test_segments_are_near_optimal(spark, odd_dir, job, table, features, k):
    result = job(spark, odd_dir).toPandas()
    assert len(result) == len(load_complete_rows(odd_dir, table, features))
    assert set(result.cluster) == {f"cluster_{cluster_id}" for cluster_id in range(k)}
    np.testing.assert_allclose(
        result[scaled(features)], standardize(result[features]), atol=1e-9
    )
    assert_near_optimal_clustering(standardize(result[features]), result.cluster, k)


@pytest.mark.parametrize(
    ("job", "table", "features"),
    [
        (clustering.elbow_mall_customers, CUSTOMERS, SHOPPER_FEATURES),
        (clustering.elbow_iris, FLOWERS, FLOWER_WIDTH_FEATURES),
    ],
)
def test_elbow_inertia_matches_saved_centers(
    spark, odd_dir, tmp_path, job, table, features
):
    points = standardize(load_complete_rows(odd_dir, table, features))
    curve = job(spark, odd_dir, str(tmp_path)).collect()
    centers = SavedTable(spark, f"{tmp_path}/centers").read().toPandas()
    assert [(k, n) for k, n, _ in curve] == [(k, len(points)) for k in range(2, 12)]
    for k, _, inertia in curve:
        saved_centers = centers[centers.k == k][scaled(features)]
        assert inertia == pytest.approx(
            squared_distances(points, saved_centers).min(axis=1).sum()
        )
        assert inertia <= 1.05 * best_inertia(points, k)


@pytest.mark.parametrize(
    ("job", "table", "features"),
    [
        (clustering.elbow_mall_customers, CUSTOMERS, SHOPPER_FEATURES),
        (clustering.elbow_iris, FLOWERS, FLOWER_WIDTH_FEATURES),
    ],
)
def test_elbow_inertia_is_near_best_of_ten_restarts_on_largest_tables(
    spark, sample_dir, job, table, features
):
    data_dir = sample_dir.replace("sf0.001", "sf0.1")
    points = standardize(load_complete_rows(data_dir, table, features))
    for k, _, inertia in job(spark, data_dir).collect():
        assert inertia <= 1.05 * best_inertia(points, k, starts=10)


def test_selected_k_is_interior_point_of_elbow_curve(spark, odd_dir):
    result = clustering.choose_cluster_count(spark, odd_dir).toPandas()
    [k] = set(result.k)
    assert 2 < k < 11
    assert_near_optimal_clustering(
        standardize(result[SHOPPER_FEATURES]), result.cluster, k
    )


def test_cluster_sizes_match_nearest_center_assignments(spark, odd_dir):
    points = standardize(load_complete_rows(odd_dir, FLOWERS, FLOWER_WIDTH_FEATURES))
    centers = (
        clustering.flower_cluster_centers(spark, odd_dir)
        .toPandas()
        .sort_values("cluster")
    )
    labels = squared_distances(points, centers[scaled(FLOWER_WIDTH_FEATURES)]).argmin(
        axis=1
    )
    assert list(centers.members) == list(np.bincount(labels))
    assert_near_optimal_clustering(points, labels, 4)


def test_profile_reports_raw_means_of_near_optimal_clusters(spark, odd_dir):
    flowers = load_complete_rows(odd_dir, FLOWERS, FLOWER_SHAPE_FEATURES)
    profile = (
        clustering.flower_cluster_profile(spark, odd_dir)
        .toPandas()
        .sort_values("cluster")
    )
    means = profile[[f"mean_{name}" for name in FLOWER_SHAPE_FEATURES]].set_axis(
        FLOWER_SHAPE_FEATURES, axis=1
    )
    labels = squared_distances(
        standardize(flowers), standardize(means, flowers)
    ).argmin(axis=1)
    np.testing.assert_allclose(means, flowers.groupby(labels).mean())
    assert_near_optimal_clustering(standardize(flowers), labels, 3)


def test_two_cluster_inertia_is_near_optimal(spark, odd_dir):
    points = standardize(load_complete_rows(odd_dir, CUSTOMERS, SHOPPER_FEATURES))
    result = clustering.shopper_halves_inertia(spark, odd_dir).toPandas()
    assert result.members.sum() == len(points)
    assert result.inertia.sum() == pytest.approx(best_inertia(points, 2), rel=0.01)


def test_centers_in_raw_units(spark, odd_dir):
    customers = load_complete_rows(odd_dir, CUSTOMERS, SHOPPER_FEATURES)
    result = clustering.cluster_centers_raw_units(spark, odd_dir).toPandas()
    np.testing.assert_allclose(result.feature_mean, customers.mean()[result.feature])
    np.testing.assert_allclose(
        result.feature_std, customers.std(ddof=0)[result.feature]
    )
    np.testing.assert_allclose(
        result.center_raw,
        result.center_scaled * result.feature_std + result.feature_mean,
    )
    assert (
        (result.center_raw - result.member_mean).abs() <= 0.02 * result.feature_std
    ).all()
    assert result.groupby("feature").members.sum().to_dict() == dict.fromkeys(
        SHOPPER_FEATURES, len(customers)
    )


def test_overlay_counts_each_cluster_per_non_empty_cell(spark, odd_dir):
    flowers = load_complete_rows(odd_dir, FLOWERS, FLOWER_WIDTH_FEATURES)
    overlay = clustering.cluster_overlay(spark, odd_dir)
    centers = (
        overlay.toPandas()
        .groupby("cluster")[["center_x", "center_y"]]
        .first()
        .set_axis(FLOWER_WIDTH_FEATURES, axis=1)
    )
    labels = squared_distances(
        standardize(flowers), standardize(centers, flowers)
    ).argmin(axis=1)
    bins = np.floor(
        20 * (flowers - flowers.min()) / (flowers.max() - flowers.min())
    ).clip(upper=19)
    cell_counts = pd.crosstab([bins.petal_width, bins.sepal_width], labels)
    expected = [
        (x, y, cluster, cell_counts.sum(axis=1)[x, y], count, *centers.loc[cluster])
        for (x, y, cluster), count in cell_counts.stack().items()
    ]
    assert_rows(overlay, expected)


def test_3d_overlay_reports_cells_and_centers_in_scaled_units(spark, odd_dir):
    flowers = load_complete_rows(odd_dir, FLOWERS, FLOWER_SHAPE_FEATURES)
    overlay = clustering.cluster_scatter_3d(spark, odd_dir)
    centers = (
        overlay.toPandas()
        .groupby("cluster")[["center_x", "center_y", "center_z"]]
        .first()
    )
    labels = squared_distances(standardize(flowers), centers).argmin(axis=1)
    assert_near_optimal_clustering(standardize(flowers), labels, 3)
    minimums = flowers.min()
    ranges = flowers.max() - flowers.min()
    bins = np.floor(20 * (flowers - minimums) / ranges).clip(upper=19)
    expected = []
    for cell, counts in pd.crosstab(
        [bins[name] for name in FLOWER_SHAPE_FEATURES], labels
    ).iterrows():
        midpoint = (
            minimums + (np.array(cell) + 0.5) * ranges / 20 - flowers.mean()
        ) / flowers.std(ddof=0)
        expected += [
            (*cell, cluster, counts.sum(), n, *midpoint, *centers.loc[cluster])
            for cluster, n in counts.items()
        ]
    assert_rows(overlay, expected)


def test_raw_and_scaled_clusters_are_near_optimal_in_their_feature_spaces(
    spark, odd_dir, tmp_path
):
    result = clustering.scaled_versus_raw_clusters(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    assert_near_optimal_clustering(
        result[SHOPPER_FEATURES].to_numpy(float), result.raw_cluster, 3
    )
    assert_near_optimal_clustering(
        standardize(result[SHOPPER_FEATURES]), result.scaled_cluster, 3
    )
    overlap = [
        (*pair, count)
        for pair, count in result.value_counts(
            ["raw_cluster", "scaled_cluster"]
        ).items()
    ]
    assert_rows(SavedTable(spark, f"{tmp_path}/overlap").read(), overlap)


def test_clusters_fit_on_train_split_label_held_out_properties(spark, odd_dir):
    result = clustering.segment_properties(spark, odd_dir).toPandas()
    train = result[result.split == "train"]
    assert result.split.value_counts().to_dict() == expected_split_sizes(
        len(result), by_train_share=False
    )
    points = standardize(result[LOCATION_AGE_FEATURES], train[LOCATION_AGE_FEATURES])
    np.testing.assert_allclose(result[scaled(LOCATION_AGE_FEATURES)], points, atol=1e-9)
    assert_near_optimal_clustering(
        standardize(train[LOCATION_AGE_FEATURES]), train.cluster, 4
    )
    centers = train.groupby("cluster")[scaled(LOCATION_AGE_FEATURES)].mean()
    assert list(
        centers.index[squared_distances(points, centers).argmin(axis=1)]
    ) == list(result.cluster)


@pytest.fixture(scope="module")
def parcel_clusters(odd_dir):
    parcels = load(odd_dir, PROPERTIES).dropna(subset=LOCATION_YEAR_FEATURES)
    points = standardize(parcels[LOCATION_YEAR_FEATURES])
    centers, iterations = lloyd_kmeans(
        points, clustering.PARCEL_INITIAL_CENTERS, tolerance=1e-4
    )
    distances = squared_distances(points, centers)
    return (
        parcels.assign(cluster=distances.argmin(axis=1), cost=distances.min(axis=1)),
        centers,
        iterations,
    )


def test_kmeans_with_initial_centers_matches_reference_lloyd(
    spark, odd_dir, parcel_clusters
):
    parcels, centers, iterations = parcel_clusters
    expected = [
        (cluster, *centers[cluster], len(members), members.cost.sum(), iterations)
        for cluster, members in parcels.groupby("cluster")
    ]
    assert_rows(clustering.kmeans_from_start(spark, odd_dir), expected)


def test_log_error_statistics_per_parcel_cluster(spark, odd_dir, parcel_clusters):
    expected = []
    for cluster, members in parcel_clusters[0].groupby("cluster"):
        log_errors = (
            load(odd_dir, SALES).merge(members, on="parcelid").logerror.dropna()
        )
        statistics = (
            len(log_errors),
            log_errors.mean(),
            log_errors.std(),
            log_errors.median(),
        )
        expected.append(
            (
                cluster,
                len(members),
                *members[LOCATION_YEAR_FEATURES].mean(),
                *statistics,
            )
        )
    assert_rows(clustering.segment_error_profile(spark, odd_dir), expected)
