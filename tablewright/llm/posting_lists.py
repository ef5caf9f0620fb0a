"""Executor-side code for the vector index: assign vectors to posting lists, select lists to probe, and scan them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from tablewright.llm.arrays import run_start_mask, expand_counts, positions_in_runs
from tablewright.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from tablewright.llm.vectors import (
    all_squared_distances,
    as_list_array,
    as_matrix,
    slice_batches,
)

# Number of queries per graph search batch. Inner products are computed in batches of about MAX_BATCH_SCORES.
GRAPH_SEARCH_BATCH_SIZE = 128
MAX_BATCH_SCORES = 256 * 1024

_MAX_BATCH_DISTANCES = 2 * 1024 * 1024
_ROWS_PER_EXACT_SCAN = 8_192


def project_to_sphere(
    vectors: pa.Array | pa.ChunkedArray, radius: float | None = None
) -> np.ndarray:
    """Project onto a unit sphere with one extra dimension, where nearest means largest inner product (Bachrach et al., 2014).

    Indexed vectors are divided by ``radius``, an upper bound on their norms. Queries omit it and use their own norm.
    """
    matrix = _to_float64_matrix(vectors)
    if radius is None:
        return np.pad(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True), [(0, 0), (0, 1)]
        ).astype(np.float32)
    extra_coordinate = np.sqrt(
        np.maximum(1 - np.square(matrix / radius).sum(axis=1), 0)
    )
    return np.column_stack([matrix / radius, extra_coordinate]).astype(np.float32)


def with_regions(
    radius: float, regions: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the nearest ``region`` for each ``vector``."""
    for batch in batches:
        nearest = all_squared_distances(
            project_to_sphere(batch["vector"], radius), regions
        ).argmin(axis=1)
        yield batch.append_column("region", pa.array(nearest, pa.int32()))


def fit_region_centroids(
    radius: float, samples_per_list: float, sample: pa.Table
) -> pa.Table:
    """Fit one ``centroid`` per ``samples_per_list`` sampled vectors in a region. ``place`` is its index in the region."""
    points = project_to_sphere(sample.sort_by("digest")["vector"], radius)
    centroids = fit_balanced_centroids(
        points, max(1, round(len(points) / samples_per_list))
    )
    indices = np.arange(len(centroids), dtype=np.int32)
    return pa.table(
        [sample["region"][: len(indices)], indices, as_list_array(centroids)],
        ["region", "place", "centroid"],
    )


def with_lists(
    centroids: Broadcast,
    radius: float,
    ratio: float,
    replicas: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add the ``lists`` assigned to each ``vector``: the nearest list, plus the next nearest if it is near a boundary."""
    replicas = min(replicas, len(centroids.value))
    for batch in slice_batches(
        batches, 1 + _MAX_BATCH_DISTANCES // len(centroids.value)
    ):
        distances = all_squared_distances(
            project_to_sphere(batch["vector"], radius), centroids.value
        )
        nearest = np.argpartition(distances, replicas - 1, axis=1)[:, :replicas]
        nearest_distances = np.take_along_axis(distances, nearest, axis=1)
        rows, columns = np.nonzero(
            nearest_distances <= ratio**2 * nearest_distances.min(axis=1, keepdims=True)
        )
        yield batch.append_column(
            "lists", _to_list_array(nearest[rows, columns], run_start_mask(rows))
        )


class PruningSettings(NamedTuple):
    """A query scans the lists within ``ratio`` of its nearest centroid distance, and at least ``min_lists`` lists.

    If those hold fewer than ``min_postings`` postings, results could be incomplete, so it falls back to a full scan.
    """

    ratio: float
    min_lists: int
    min_postings: int


def select_probes(
    graph: CentroidGraph,
    list_sizes: np.ndarray,
    points: np.ndarray,
    pruning: PruningSettings,
) -> tuple[np.ndarray, ...]:
    """Return the sorted (query index, list id) pairs to scan, as two parallel arrays."""
    query_indices, list_ids, _ = graph.search(
        points, pruning.ratio, at_least=pruning.min_lists
    )
    full_scan_queries = np.flatnonzero(
        np.bincount(query_indices, list_sizes[list_ids]) < pruning.min_postings
    )
    full_scan_pairs = np.add.outer(
        full_scan_queries * len(list_sizes), np.arange(len(list_sizes))
    )
    pairs = np.union1d(query_indices * len(list_sizes) + list_ids, full_scan_pairs)
    return np.divmod(pairs[list_sizes[pairs % len(list_sizes)] > 0], len(list_sizes))


def route_to_shards(
    graph_arrays: Broadcast,
    offsets: np.ndarray,
    shard_size: int,
    pruning: PruningSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed ``shard``, with the ``lists`` to scan there. Lists start at ``offsets``."""
    graph = CentroidGraph(*graph_arrays.value)
    list_sizes = np.diff(offsets)
    first_shards = offsets[:-1] // shard_size
    last_shards = (offsets[1:] - 1) // shard_size
    for batch in slice_batches(batches, GRAPH_SEARCH_BATCH_SIZE):
        query_indices, list_ids = select_probes(
            graph, list_sizes, project_to_sphere(batch["vector"]), pruning
        )
        probe_indices, shard_offsets = expand_counts(
            1 + last_shards[list_ids] - first_shards[list_ids]
        )
        query_indices, list_ids, shards = (
            query_indices[probe_indices],
            list_ids[probe_indices],
            first_shards[list_ids[probe_indices]] + shard_offsets,
        )
        is_group_start = run_start_mask(query_indices) | run_start_mask(shards)
        routed = batch.take(query_indices[is_group_start]).append_column(
            "shard", pa.array(shards[is_group_start])
        )
        yield routed.append_column("lists", _to_list_array(list_ids, is_group_start))


def scan_lists(k: int, queries: pa.Table, postings: pa.Table) -> pa.Table:
    """Return each query's top ``k`` hits among the postings whose ``list`` is in the query's ``lists``."""
    postings = postings.sort_by("list")
    top_k = _TopKAccumulator(k, queries, postings)
    probe_lists = pc.list_flatten(queries["lists"]).to_numpy()
    query_indices = pc.list_parent_indices(queries["lists"]).to_numpy()
    order = np.argsort(probe_lists, kind="stable")
    probe_lists = probe_lists[order]
    query_indices = query_indices[order]
    list_ids = postings["list"].to_numpy()
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(list_ids)), len(list_ids)]
    ):
        top_k.compare(
            query_indices[
                slice(
                    *np.searchsorted(
                        probe_lists, [list_ids[start], list_ids[start] + 1]
                    )
                )
            ],
            start,
            stop,
        )
    return top_k.winners()


def scan_everything(
    k: int, queries: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` hits from a brute-force scan of every batch of vectors."""
    for batch in slice_batches(batches, _ROWS_PER_EXACT_SCAN):
        top_k = _TopKAccumulator(k, queries, pa.Table.from_batches([batch]))
        # Scan short ranges first, so that the top scores from each range prune most of the next.
        for start, stop in pairwise(
            sorted({0, *(len(batch) >> shift for shift in range(0, 10, 2))})
        ):
            top_k.compare(np.arange(len(queries)), start, stop)
        yield from top_k.winners().to_batches()


class _TopKAccumulator:
    """Track the top ``k`` postings per query. Postings with the query's own id are kept but do not count toward ``k``."""

    def __init__(self, k: int, queries: pa.Table, postings: pa.Table) -> None:
        self._k = k
        self._queries = queries
        self._postings = postings
        self._asked = _to_float64_matrix(queries["vector"])
        self._stored = _to_float64_matrix(postings["vector"])
        self._floors = np.full(len(queries), -np.inf)
        self._entries = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._pending = 0

    def compare(self, query_indices: np.ndarray, start: int, stop: int) -> None:
        """Score the given queries against the postings in ``[start, stop)``."""
        chunk_size = 1 + MAX_BATCH_SCORES // (stop - start)
        for chunk in (
            query_indices[offset : offset + chunk_size]
            for offset in range(0, len(query_indices), chunk_size)
        ):
            scores = self._asked[chunk] @ self._stored[start:stop].T
            rows, columns = np.nonzero(scores >= self._floors[chunk, None])
            self._entries.append((chunk[rows], start + columns, scores[rows, columns]))
            self._pending += len(rows)
            if self._pending > 2 * self._k * len(self._floors):
                self._thin_out()

    def winners(self) -> pa.Table:
        """Return the top hits as ``query_id``, ``query_digest``, and the posting's ``id``, ``digest`` and ``score``."""
        query_indices, posting_indices, _ = self._thin_out()
        # Recompute scores by summing left to right, so that rounding does not depend on how the vectors were batched.
        scores = np.zeros(len(query_indices))
        for query_components, posting_components in zip(self._asked.T, self._stored.T):
            scores += (
                query_components[query_indices] * posting_components[posting_indices]
            )
        keys = ["id", "digest"]
        columns = [
            *self._queries.select(keys).take(query_indices),
            *self._postings.select(keys).take(posting_indices),
            scores,
        ]
        return pa.table(columns, ["query_id", "query_digest", *keys, "score"])

    def _thin_out(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_indices, posting_indices, scores = map(
            np.concatenate, zip(*self._entries)
        )
        ids, digests = (
            self._postings[name].to_numpy()[posting_indices]
            for name in ("id", "digest")
        )
        order = np.lexsort((digests, ids, query_indices))
        order = order[
            np.any(
                [run_start_mask(key[order]) for key in (query_indices, ids, digests)],
                axis=0,
            )
        ]
        order = order[np.lexsort((-scores[order], query_indices[order]))]
        query_indices, posting_indices, scores = (
            query_indices[order],
            posting_indices[order],
            scores[order],
        )

        counts_toward_k = ids[order] != self._queries["id"].to_numpy()[query_indices]
        prefix_counts = np.cumsum(counts_toward_k) - counts_toward_k
        ranks = (
            prefix_counts
            - prefix_counts[
                np.arange(len(query_indices)) - positions_in_runs(query_indices)
            ]
        )
        is_kth = counts_toward_k & (ranks == self._k - 1)
        self._floors[query_indices[is_kth]] = scores[is_kth]
        in_top_k = ranks < self._k
        self._entries, self._pending = [
            (query_indices[in_top_k], posting_indices[in_top_k], scores[in_top_k])
        ], 0
        return self._entries[0]


def _to_float64_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return as_matrix(vectors, len(vectors[0]) if len(vectors) else 0).astype(np.float64)


def _to_list_array(list_ids: np.ndarray, is_group_start: np.ndarray) -> pa.ListArray:
    offsets = np.append(np.flatnonzero(is_group_start), len(list_ids))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), list_ids.astype(np.int32))
