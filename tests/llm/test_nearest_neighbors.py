"""Tests that the vector index is balanced and that searches meet their recall target without a full scan."""

import numpy as np
import pytest

from tablewright.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from tablewright.llm.nearest_neighbors import IndexSettings, SearchSettings, VectorIndex
from tablewright.llm.vectors import all_squared_distances
from tests.helpers import NAN, assert_rows
from tests.llm import brute_force

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.fixture(scope="module")
def topics():
    """Return unnormalized vectors in 60 clusters, one of which is dense and contains a third of the vectors."""
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(60, 16))
    diffuse_points = centers[rng.integers(60, size=4_000)] + rng.normal(
        scale=0.3, size=(4_000, 16)
    )
    dense_points = centers[0] + rng.normal(scale=0.01, size=(2_000, 16))
    return list(
        enumerate(
            rng.permutation(np.concatenate([diffuse_points, dense_points])).tolist()
        )
    )


@pytest.fixture(scope="module")
def index(table, topics):
    return VectorIndex.build(
        table(SCHEMA, topics), IndexSettings(list_size=16, sample_per_list=12)
    )


def test_centroids_are_balanced_with_duplicate_points():
    points = np.concatenate([np.zeros((300, 2)), np.arange(1, 201).reshape(100, 2)])
    assert (fit_balanced_centroids(points, 8) == 0).all(axis=1).sum() == 6


def test_graph_search_finds_centroids_within_distance_ratio_across_distant_clusters():
    rng = np.random.default_rng(4)
    points = 30 * rng.normal(size=(40, 8))[rng.integers(40, size=3_200)] + rng.normal(
        size=(3_200, 8)
    )
    centroids, queries = points[200:], points[:200]
    squared_distances = all_squared_distances(queries, centroids)
    expected = set(
        zip(
            *np.nonzero(
                squared_distances
                <= 1.3**2 * squared_distances.min(axis=1, keepdims=True)
            )
        )
    )
    actual = set(zip(*CentroidGraph.over(centroids).search(queries, 1.3)[:2]))
    assert len(actual & expected) > 0.99 * max(len(actual), len(expected))


def test_all_vectors_are_indexed_and_posting_lists_are_balanced(index, topics):
    replica_counts = np.array([len(row.lists) for row in index.vectors.collect()])
    assert len(replica_counts) == len(topics) and set(replica_counts) == {1, 2, 3}
    assert (
        index.list_sizes.sum() == replica_counts.sum()
        and index.list_sizes.max() < 4 * index.list_sizes.mean()
    )


def test_recall_generalizes_beyond_tuning_queries_and_reloaded_index_matches_with_smaller_tasks(
    spark, table, index, topics, tmp_path, without_broadcasts
):
    queries = topics[::5]
    result = index.search(table(SCHEMA, queries), 10)
    actual = result.neighbors.collect()
    expected = brute_force.nearest_neighbors(queries, topics, 10)
    true_positives = {(query, *hit) for query, _, *hit in actual} & {
        (query, *hit) for query, _, *hit in expected
    }
    assert len(actual) == len(expected) and len(true_positives) >= 0.9 * len(expected)
    assert result.recall >= 0.95 and result.scanned < 0.3

    index.save(str(tmp_path))
    loaded = VectorIndex.load(spark, str(tmp_path))
    small_tasks = SearchSettings(shard_postings=150, block_queries=100)
    assert_rows(
        loaded.search(table(SCHEMA, queries), 10, small_tasks).neighbors,
        actual,
        tolerance=0,
    )


@pytest.mark.parametrize("k", [3, 500])
def test_ties_duplicates_and_invalid_rows_match_brute_force(table, k):
    vectors = (
        np.random.default_rng(5).integers(-2, 3, (60, 3)).astype(float).tolist()
        + [[2.0, 2.0, 1.0]] * 40
    )
    vectors += [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [NAN, 1.0, 1.0],
        [np.inf, 1.0, 1.0],
    ]
    rows = [
        *enumerate(vectors),
        (7, vectors[7]),
        (7, [3.0, 3.0, 3.0]),
        (7, [3.0, 3.0, 2.0]),
        (None, [9.0, 9.0, 9.0]),
    ]
    wrong_dimension_rows = [(200, [50.0, 50.0])]
    df = table(
        f"{SCHEMA}, id string, score int",
        [(*row, "x", 1) for row in rows + wrong_dimension_rows],
    )
    assert_rows(
        VectorIndex.build(df).search(df, k).neighbors,
        brute_force.nearest_neighbors(rows, rows, k),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(table, rows):
    assert (
        VectorIndex.build(table(SCHEMA, rows))
        .search(table(SCHEMA, [(1, [2.0])]), 5)
        .neighbors.collect()
        == []
    )
