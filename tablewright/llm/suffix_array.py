"""Build suffix arrays of integer sequences that fit in one task, using prefix doubling (Manber and Myers, 1993)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tablewright.llm.arrays import run_start_mask


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
    return ranks


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Return the lexicographic rank of each suffix (the inverse suffix array)."""
    for ranks in _iter_prefix_ranks(symbols):
        final_ranks = ranks
    return final_ranks


def suffix_array_with_lcp(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each sorted suffix with the next."""
    ranks_by_level = [
        np.append(ranks, -1).astype(np.int32) for ranks in _iter_prefix_ranks(symbols)
    ]
    suffix_array = np.argsort(ranks_by_level.pop()[:-1])
    lcp = np.zeros(len(suffix_array[1:]), np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) << level
    return suffix_array, lcp


def _iter_prefix_ranks(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the ranks of all suffixes by their first 1, 2, 4, ... symbols, until all ranks are unique."""
    ranks, prefix_length = dense_ranks(symbols), 1
    yield ranks
    while ranks.max(initial=-1) < len(ranks) - 1:
        pair_keys = ranks * (len(ranks) + 1)
        pair_keys[:-prefix_length] += ranks[prefix_length:] + 1
        ranks = dense_ranks(pair_keys)
        prefix_length = 2 * prefix_length
        yield ranks
