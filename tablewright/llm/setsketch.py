"""SetSketch (Ertl, 2021): 16-bit registers that can be merged like HyperLogLog's and compared like MinHash's.

Each set element draws an exponential random value per register. The register stores the minimum, quantized to a
power of ``BASE``. Two sets match in a register with a probability slightly above their Jaccard similarity, and the
sketch of a union is the register-wise maximum of the individual sketches.
"""

from __future__ import annotations

import math

import numpy as np

from tablewright.llm.arrays import GOLDEN_GAMMA, mix64

NUM_REGISTERS = 256
# The paper's parameters for 16-bit registers, which support cardinalities from 1 to 10^18.
BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = 2**16 - 1

# Elements are sketched in batches of this size and the results merged, to bound memory use on very large sets.
MAX_BATCH_ELEMENTS = 32 * 1024

_SEARCH_STEPS = 24


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set. Set ``i`` holds the 64-bit hashes ``elements[offsets[i]:offsets[i + 1]]``."""
    set_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    sketches = np.zeros((len(offsets) - 1, NUM_REGISTERS), np.uint16)
    for start in range(0, len(elements), MAX_BATCH_ELEMENTS):
        batch = slice(start, start + MAX_BATCH_ELEMENTS)
        batch_sets = slice(set_indices[start], set_indices[batch][-1] + 1)
        sketches[batch_sets] = merge(
            sketches[batch_sets],
            _sketch(elements[batch], set_indices[batch] - batch_sets.start),
        )
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each union."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of non-empty sets, given their sketches and exact sizes.

    It counts how often each sketch has the greater register, which is more informative than counting only matches.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._greater = (left > right).sum(axis=1)
        self._smaller = (left < right).sum(axis=1)
        self._first_share = left_sizes / (left_sizes + right_sizes)
        self.upper_bound = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of each pair at the given similarity."""
        u, v = self._first_share, 1 - self._first_share
        p_greater = _greater_register_probability(u - v * similarity)
        p_smaller = _greater_register_probability(v - u * similarity)
        counts = (
            self._greater,
            self._smaller,
            NUM_REGISTERS - self._greater - self._smaller,
        )
        probabilities = (p_greater, p_smaller, 1 - p_greater - p_smaller)
        return sum(
            count * np.log(np.maximum(p, 1e-300))
            for count, p in zip(counts, probabilities)
        )

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum-likelihood similarity. Uses ternary search, as the log-likelihood is concave."""
        low = np.zeros_like(self.upper_bound)
        high = self.upper_bound
        for _ in range(_SEARCH_STEPS):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            is_increasing = self.log_at(mid_low) < self.log_at(mid_high)
            low = np.where(is_increasing, mid_low, low)
            high = np.where(is_increasing, high, mid_high)
        return (low + high) / 2


def _greater_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the greater register, given the fraction of the union exclusive to it."""
    return -np.log1p(-np.maximum(exclusive_fraction, 0) * (BASE - 1) / BASE) / math.log(
        BASE
    )


def _sketch(elements: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
    """Compute the registers for one batch of elements.

    Each element generates increasing values with exponential spacing, each assigned to a random register. It stops
    early once its value exceeds all the register minima of its set, which takes one or two draws in a large set.
    """
    minima = np.full((set_indices[-1] + 1, NUM_REGISTERS), np.inf)
    last_values, n_draws = np.zeros(len(elements)), 0
    while len(elements):
        draw_indices = np.arange(n_draws, n_draws + 1 + n_draws // 3, dtype=np.uint64)
        random_bits = mix64(np.add.outer((draw_indices + 1) * GOLDEN_GAMMA, elements))
        gaps = -np.log(((random_bits >> 11).view(np.int64) + 0.5) / 2.0**53)
        values = last_values + (
            np.cumsum(gaps, axis=0) if len(draw_indices) > 1 else gaps
        )
        register_indices = set_indices * NUM_REGISTERS + (
            random_bits & np.uint64(NUM_REGISTERS - 1)
        ).view(np.int64)
        np.minimum.at(minima.ravel(), register_indices.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_values = values[-1, active]
        n_draws += len(draw_indices)
    register_values = np.floor(
        1 - np.log(minima / (RATE * NUM_REGISTERS)) / math.log(BASE)
    )
    return np.clip(register_values, 0, MAX_REGISTER_VALUE).astype(np.uint16)
