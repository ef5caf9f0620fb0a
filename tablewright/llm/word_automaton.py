"""A word-level Aho-Corasick automaton stored in flat arrays, with 16 bytes per state and no per-pattern objects.

States are numbered breadth-first from the root, 0. The edge into state ``s`` is ``edges[s - 1]``, which packs the
parent state and the word ID into one integer. That array is sorted by construction, so a transition is a binary search
and can be vectorized across many positions in a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A scan splits its input into lanes of this many words and advances all lanes in lockstep.
LANE_WORDS = 64

_NOT_FOUND = -1


class WordAutomaton(NamedTuple):
    """Finds all occurrences of a set of patterns, each a sequence of word hashes.

    Per state, ``fallbacks`` holds the failure link (the state of its longest proper suffix) and ``outputs`` the longest
    pattern that ends there. Per pattern, ``lengths`` holds the word count and ``shorter`` the longest other pattern
    that is a suffix of it.
    """

    vocabulary: np.ndarray
    edges: np.ndarray
    fallbacks: np.ndarray
    outputs: np.ndarray
    lengths: np.ndarray
    shorter: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[WordAutomaton, np.ndarray]:
        """Build an automaton from the given spans of ``hashes``, and return it with each span's pattern ID."""
        vocabulary, word_ids = np.unique(hashes, return_inverse=True)
        edges, (fallbacks, outputs) = np.zeros(lengths.sum(), np.int64), np.zeros(
            (2, lengths.sum() + 1), np.int32
        )
        outputs[0], no_patterns = _NOT_FOUND, np.empty(0, np.int32)
        automaton = cls(
            vocabulary, edges[:0], fallbacks[:1], outputs[:1], no_patterns, no_patterns
        )
        states = np.zeros(len(starts), np.int64)
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edge_keys = (
                states[active] * len(vocabulary) + word_ids[starts[active] + depth]
            )
            level_edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            first = len(automaton.fallbacks)
            stop = len(automaton.fallbacks) + len(level_edges)
            states[active], edges[first - 1 : stop - 1] = (
                first + edge_indices,
                level_edges,
            )
            if depth:
                parents, labels = np.divmod(level_edges, len(vocabulary))
                fallbacks[first:stop] = automaton._advanced(fallbacks[parents], labels)
            outputs[first:stop] = outputs[fallbacks[first:stop]]

            final_states = np.unique(states[lengths == depth + 1])
            pattern_lengths = np.append(
                automaton.lengths, np.full(len(final_states), depth + 1, np.int32)
            )
            suffix_ids = np.append(automaton.shorter, outputs[final_states])
            outputs[final_states] = len(automaton.lengths) + np.arange(
                len(final_states)
            )
            automaton = cls(
                vocabulary,
                edges[: stop - 1],
                fallbacks[:stop],
                outputs[:stop],
                pattern_lengths,
                suffix_ids,
            )
        return automaton, outputs[states]

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and pattern ID of every match in a sequence of word hashes."""
        end_indices = np.arange(len(hashes))
        pattern_ids = self.outputs[self._states(hashes)]
        results = []
        while not results or len(end_indices):
            end_indices = end_indices[pattern_ids != _NOT_FOUND]
            pattern_ids = pattern_ids[pattern_ids != _NOT_FOUND]
            results.append((end_indices + 1 - self.lengths[pattern_ids], pattern_ids))
            pattern_ids = self.shorter[pattern_ids]
        return tuple(map(np.concatenate, zip(*results)))

    def _states(self, hashes: np.ndarray) -> np.ndarray:
        """Return the state after each word.

        A state never depends on more words than the longest pattern has, so each lane needs only that much context.
        """
        if not len(self.lengths) or not len(hashes):
            return np.zeros(len(hashes), np.int64)
        overlap = self.lengths[-1] - 1
        word_ids = np.pad(
            _find_indices(self.vocabulary, hashes),
            (overlap, -len(hashes) % LANE_WORDS),
            constant_values=_NOT_FOUND,
        )
        lanes = sliding_window_view(word_ids, overlap + LANE_WORDS)[::LANE_WORDS]
        states = [np.zeros(len(lanes), np.int64)]
        for next_word_ids in lanes.T:
            states.append(self._advanced(states[-1], next_word_ids))
        return np.column_stack(states[-LANE_WORDS:]).ravel()[: len(hashes)]

    def _advanced(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state by its word, following failure links until an edge matches or the root is reached."""
        next_states = np.zeros(len(states), np.int64)
        pending = np.flatnonzero(word_ids != _NOT_FOUND)
        states = states[pending]
        while len(pending):
            next_states[pending] = (
                _find_indices(
                    self.edges,
                    states.astype(np.int64) * len(self.vocabulary) + word_ids[pending],
                )
                + 1
            )
            needs_fallback = (next_states[pending] == 0) & (states > 0)
            pending = pending[needs_fallback]
            states = self.fallbacks[states[needs_fallback]]
        return next_states


def _find_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or ``_NOT_FOUND`` if it is absent."""
    indices = np.searchsorted(sorted_array[:-1], values)
    return np.where(sorted_array[indices] == values, indices, _NOT_FOUND)
