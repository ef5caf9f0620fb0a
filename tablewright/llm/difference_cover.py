"""Blockwise suffix sorting with a difference cover (Karkkainen, 2007), for a block of text that fits in a task.

For any two positions there is a shift below ``PERIOD`` that maps both to positions sampled by the cover. The
sampled suffixes are ranked once. Two suffixes that share their first ``PERIOD`` bytes can then be ordered with one
rank comparison, regardless of their common prefix length, so each bucket of suffixes can be sorted independently.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm.arrays import run_start_mask
from tablewright.llm.suffix_array import suffix_ranks

PERIOD = 64
# Every residue modulo PERIOD is the difference of two of these values.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

# Maps the gap between two positions to a cover residue r such that (r + gap) % PERIOD is also in the cover.
_COVER_RESIDUE_BY_GAP = np.array(
    [next(r for r in COVER if (r + gap) % PERIOD in COVER) for gap in range(PERIOD)]
)
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts the suffixes of a text, treating the text as infinitely padded with zero bytes."""

    def __init__(self, text: bytes) -> None:
        n_periods = len(text) // PERIOD + 2
        self._text = np.frombuffer(
            text.ljust((n_periods + 1) * PERIOD, b"\0"), np.uint8
        )
        # One row per residue: a row's PERIOD-byte prefixes concatenate to its suffixes, and it ends in the padding.
        sample = np.add.outer(COVER, PERIOD * np.arange(n_periods))
        self._sample_ranks = suffix_ranks(self._heads(sample.ravel())).reshape(
            sample.shape
        )

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Return the indices into ``starts`` that sort its suffixes. The start positions must be distinct."""
        prefixes = self._heads(starts)
        order = np.argsort(prefixes, kind="stable")
        is_group_start = run_start_mask(prefixes[order])
        unresolved = np.arange(len(starts))
        # Run one quicksort partition step on all groups of tied suffixes at once, until no ties remain.
        while (is_tied := ~(is_group_start & np.roll(is_group_start, -1))).any():
            unresolved = unresolved[is_tied]
            is_group_start = is_group_start[is_tied]
            group_starts = np.flatnonzero(is_group_start)
            group_ids = np.cumsum(is_group_start) - 1
            pivots = unresolved[
                group_starts + np.diff(group_starts, append=len(unresolved)) // 2
            ]
            sort_keys = 3 * group_ids + self._compare_tied(
                starts[order[unresolved]], starts[order[pivots]][group_ids]
            )
            permutation = np.argsort(sort_keys, kind="stable")
            order[unresolved] = order[unresolved[permutation]]
            is_group_start = run_start_mask(sort_keys[permutation])
        return order

    def agree(self, first: np.ndarray, second: np.ndarray, length: int) -> np.ndarray:
        """Return whether each pair of suffixes has the same first ``length`` bytes."""
        windows = sliding_window_view(self._text, length)
        candidates = np.flatnonzero(windows[first, -1] == windows[second, -1])
        is_match = np.zeros(len(first), bool)
        is_match[candidates] = (
            windows[first[candidates]] == windows[second[candidates]]
        ).all(axis=1)
        return is_match

    def _heads(self, starts: np.ndarray) -> np.ndarray:
        return (
            sliding_window_view(self._text, PERIOD)[starts].view(f"S{PERIOD}").ravel()
        )

    def _compare_tied(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        shift = (_COVER_RESIDUE_BY_GAP[(second - first) % PERIOD] - first) % PERIOD
        return np.sign(
            self._sample_rank(first + shift) - self._sample_rank(second + shift)
        )

    def _sample_rank(self, positions: np.ndarray) -> np.ndarray:
        return self._sample_ranks[_COVER_INDEX[positions % PERIOD], positions // PERIOD]
