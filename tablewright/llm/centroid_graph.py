"""The part of a vector index that every task holds in memory: balanced centroids and a graph for searching them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tablewright.llm.arrays import expand_counts, positions_in_runs
from tablewright.llm.vectors import all_squared_distances, paired_squared_distances

# Each centroid links to LINKS_PER_NODE previously inserted ones, and a search keeps at least BEAM_WIDTH candidates.
LINKS_PER_NODE = 12
BEAM_WIDTH = 16

_SPLIT_ITERATIONS = 6
_CENTROID_BATCH_SIZE = 256


def fit_balanced_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Return the centroids of up to ``count`` equal-sized clusters, using bisecting k-means with fixed split sizes.

    Centroids are returned in the leaf order of the split tree, so adjacent ones tend to be close in space.
    """
    count = min(count, len(points))
    if count <= 1:
        return points.mean(axis=0, keepdims=True, dtype=np.float64).astype(points.dtype)
    left_count = count // 2
    split_index = len(points) * left_count // count
    centered = points - points.mean(axis=0)
    direction = centered[np.square(centered).sum(axis=1).argmax()]
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            np.argsort(centered @ direction, kind="stable"), [split_index]
        )
        direction = centered[right].mean(axis=0) - centered[left].mean(axis=0)
    halves = fit_balanced_centroids(points[left], left_count), fit_balanced_centroids(
        points[right], count - left_count
    )
    return np.concatenate(halves)


class CentroidMatches(NamedTuple):
    """Point-centroid pairs with their squared distances, sorted by point and then by ascending distance."""

    points: np.ndarray
    centroids: np.ndarray
    distances: np.ndarray


class CentroidGraph(NamedTuple):
    """A navigable small world (NSW) graph over centroids (Malkov et al., 2014).

    Nodes are inserted in random order, each with bidirectional edges to its nearest existing nodes. Early edges are
    long-range and later ones are local, so the graph is connected and a greedy search from ``entries`` visits few
    nodes. The neighbors of node ``i`` are ``targets[offsets[i]:offsets[i + 1]]``.
    """

    centroids: np.ndarray
    entries: np.ndarray
    offsets: np.ndarray
    targets: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build the graph from a non-empty array of centroids."""
        order = np.random.default_rng(0).permutation(len(centroids))
        edges = []
        for start in range(0, len(order), _CENTROID_BATCH_SIZE):
            batch = np.arange(start, min(start + _CENTROID_BATCH_SIZE, len(order)))
            distances = all_squared_distances(
                centroids[order[batch]], centroids[order[: batch[-1] + 1]]
            )
            distances[np.arange(distances.shape[1]) >= batch[:, None]] = np.inf
            nearest = np.argpartition(
                distances, min(LINKS_PER_NODE, batch[-1]), axis=1
            )[:, :LINKS_PER_NODE]
            rows, columns = np.nonzero(nearest < batch[:, None])
            edges.append(order[np.stack([batch[rows], nearest[rows, columns]])])
        sources, targets = np.concatenate(
            [*edges, *(pairs[::-1] for pairs in edges)], axis=1
        )
        source_order = np.argsort(sources, kind="stable")
        offsets = np.searchsorted(sources[source_order], np.arange(len(order) + 1))
        return cls(
            centroids,
            order[:BEAM_WIDTH],
            offsets,
            targets[source_order].astype(np.int32),
        )

    def search(
        self, points: np.ndarray, ratio: float, at_least: int = 1
    ) -> CentroidMatches:
        """Find each point's centroids within ``ratio`` times the nearest distance, and no fewer than ``at_least``."""
        rows, nodes, distances = self._walk(points, max(BEAM_WIDTH, at_least), ratio)
        order = np.lexsort((nodes, distances, rows))
        rows = rows[order]
        nodes = nodes[order]
        distances = distances[order]
        ranks = positions_in_runs(rows)
        is_match = (
            distances <= ratio**2 * distances[np.arange(len(rows)) - ranks]
        ) | (ranks < at_least)
        return CentroidMatches(rows[is_match], nodes[is_match], distances[is_match])

    def _walk(
        self, points: np.ndarray, beam_width: int, ratio: float
    ) -> tuple[np.ndarray, ...]:
        """Run beam search for all points at once, expanding nodes in the top ``beam_width`` or within ``ratio``."""
        num_nodes = len(self.centroids)
        visited = np.zeros(len(points) * num_nodes, bool)
        best_distances = np.full((len(points), beam_width), np.inf)
        frontier = np.add.outer(
            np.arange(len(points)) * num_nodes, self.entries
        ).ravel()
        candidates = []
        while len(frontier):
            visited[frontier] = True
            rows, nodes = np.divmod(frontier, num_nodes)
            distances = paired_squared_distances(
                points, rows, self.centroids, nodes
            ).astype(np.float64)
            positions = positions_in_runs(rows)
            merged_distances = np.pad(
                best_distances,
                [(0, 0), (0, positions.max() + 1)],
                constant_values=np.inf,
            )
            merged_distances[rows, beam_width + positions] = distances
            best_distances = np.partition(merged_distances, beam_width - 1, axis=1)[
                :, :beam_width
            ]

            should_expand = (
                distances
                <= np.maximum(
                    best_distances[:, -1], ratio**2 * best_distances.min(axis=1)
                )[rows]
            )
            rows = rows[should_expand]
            nodes = nodes[should_expand]
            candidates.append((rows, nodes, distances[should_expand]))
            sources, positions = expand_counts(
                self.offsets[nodes + 1] - self.offsets[nodes]
            )
            frontier = (
                rows[sources] * num_nodes
                + self.targets[self.offsets[nodes][sources] + positions]
            )
            frontier = np.sort(frontier[~visited[frontier]])
            frontier = frontier[positions_in_runs(frontier) == 0]
        return tuple(map(np.concatenate, zip(*candidates)))
