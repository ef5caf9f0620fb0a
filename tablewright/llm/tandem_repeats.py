"""Find all runs (maximal repetitions) in an integer sequence from its branching squares (Stoye and Gusfield, 2002).

A *square*, or tandem repeat, is a substring immediately followed by a copy of itself. It is *branching* if it cannot
be shifted right, which makes it the last square of a run. The suffixes starting at its two halves then diverge after
exactly one period, so they are in different children of an LCP interval whose depth is that period. An enhanced suffix
array (Abouelhoda, Kurtz and Ohlebusch, 2004) represents those children as rank ranges, so no suffix tree is built.
Testing only the smaller side of each split takes O(n log n) lookups in total.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tablewright.llm.arrays import run_start_mask, expand_counts, counts_to_offsets
from tablewright.llm.suffix_array import suffix_array_with_lcp

# Approximate number of suffixes tested per batch. This bounds memory usage on very long texts.
TESTS_AT_ONCE = 256 * 1024

_INITIAL_ROTATIONS = 4


class Runs(NamedTuple):
    """Maximal repetitions of at least two periods, each with its smallest period, sorted by start and then period."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray

    def where(self, selector: np.ndarray) -> Runs:
        """Return the runs selected by a boolean mask or an index array."""
        return Runs(*(field[selector] for field in self))


def find_runs(symbols: np.ndarray) -> Runs:
    """Return every run in the sequence exactly once."""
    empty = np.empty(0, np.int64)
    run_batches = [(empty, empty, empty)]
    starts, periods = map(
        np.concatenate, zip((empty, empty), *_iter_branching_squares(symbols))
    )
    order = np.lexsort((periods, starts + 2 * periods))
    ends = (starts + 2 * periods)[order]
    periods = periods[order]
    # The shortest square at each end position has a minimal period. Longer squares within its run are redundant and
    # are skipped.
    while len(ends):
        is_shortest = run_start_mask(ends)
        run_ends = ends[is_shortest]
        run_periods = periods[is_shortest]
        run_starts = _rotate_left(symbols, run_ends - 2 * run_periods, run_periods)
        run_batches.append((run_starts, run_ends - run_starts, run_periods))
        starts_before_run = ends - 2 * periods < run_starts[np.cumsum(is_shortest) - 1]
        ends = ends[starts_before_run]
        periods = periods[starts_before_run]
    runs = Runs(*map(np.concatenate, zip(*run_batches)))
    return runs.where(np.lexsort((runs.periods, runs.starts)))


def _iter_branching_squares(
    symbols: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and periods of the branching squares, in batches."""
    suffix_array, lcp = suffix_array_with_lcp(symbols)
    # The extra entry is a sentinel rank for out-of-bounds positions.
    ranks = np.full(len(symbols) + 1, -1)
    ranks[suffix_array] = np.arange(len(suffix_array))

    depths, starts, split_points, stops = _lcp_interval_splits(lcp)
    left_is_smaller = split_points - starts <= stops - split_points
    smaller_start, larger_start = np.where(
        left_is_smaller, [starts, split_points], [split_points, starts]
    )
    smaller_size = np.minimum(split_points - starts, stops - split_points)
    larger_size = stops - starts - smaller_size

    batch_starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(smaller_size)[:-1] // TESTS_AT_ONCE)
    )
    for batch in np.split(np.arange(len(depths)), batch_starts[1:]):
        group_indices, offsets = expand_counts(smaller_size[batch])
        split_indices = batch[group_indices]
        suffixes = suffix_array[smaller_start[split_indices] + offsets]
        depth = depths[split_indices]
        for candidates in (suffixes + depth, np.maximum(suffixes - depth, -1)):
            relative_ranks = ranks[candidates] - larger_start[split_indices]
            is_square = (relative_ranks >= 0) & (
                relative_ranks < larger_size[split_indices]
            )
            yield np.minimum(suffixes, candidates)[is_square], depth[is_square]


def _lcp_interval_splits(
    lcp: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(depth, start, split_point, stop)`` arrays for every child of an LCP interval except its first.

    The preceding siblings cover the ranks ``[start, split_point)``, and the child covers ``[split_point, stop)``.
    """
    padded_lcp = np.concatenate(([0], lcp, [0]))
    split_points = np.flatnonzero(padded_lcp)
    depths = padded_lcp[split_points]
    last_index = len(padded_lcp) - 1
    starts = _find_last_below(padded_lcp, split_points - 1, depths)
    stops = last_index - _find_last_below(
        padded_lcp[::-1], last_index - split_points - 1, depths + 1
    )
    return depths, starts, split_points, stops


def _find_last_below(
    values: np.ndarray, indices: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each index, return the last index at or before it whose value is below the corresponding threshold.

    ``values[0]`` must be below every threshold.
    """
    result = indices.copy()
    if len(unresolved := np.flatnonzero(values[indices] >= thresholds)):
        pair_minima = np.minimum(values[:-1:2], values[1::2])
        right_indices = (
            2
            * _find_last_below(
                pair_minima, (indices[unresolved] - 1) // 2, thresholds[unresolved]
            )
            + 1
        )
        result[unresolved] = right_indices - (
            values[right_indices] >= thresholds[unresolved]
        )
    return result


def _rotate_left(
    symbols: np.ndarray, starts: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Shift each square left for as long as it remains a square, doubling the stride, and return the new starts."""
    starts, active, stride = starts.copy(), np.arange(len(starts)), _INITIAL_ROTATIONS
    while len(active):
        positions = starts[active, None] - np.arange(1, stride + 1)
        clamped = np.maximum(positions, 0)
        is_mismatch = (positions < 0) | (
            symbols[clamped] != symbols[clamped + periods[active, None]]
        )
        is_done = is_mismatch.any(axis=1)
        starts[active] -= np.where(is_done, is_mismatch.argmax(axis=1), stride)
        active, stride = active[~is_done], 2 * stride
    return starts
