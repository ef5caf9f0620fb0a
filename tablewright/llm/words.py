"""Tokenize and hash batches of texts without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import (
    GOLDEN_GAMMA,
    count_per_group,
    sliding_uint64_view,
    expand_counts,
    counts_to_offsets,
    mix64,
)

WHITESPACE = b" \t\n\x0b\x0c\r"

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of UTF-8 texts split into words on the bytes in ``separators``, which must include the space.

    ``data`` holds the texts joined by spaces. Text ``i`` begins at byte ``text_offsets[i]`` and contains
    the words from ``offsets[i]`` up to ``offsets[i + 1]``. Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        lower_case: bool = False,
    ) -> None:
        joined = b" ".join([b"", *texts, b" " * 8])
        self.data = joined.lower() if lower_case else joined
        self.text_offsets = 1 + counts_to_offsets([len(text) + 1 for text in texts])
        self.is_separator = self._flag(separators)
        boundaries = np.flatnonzero(self.is_separator[1:] != self.is_separator[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        raw_hashes = chunks[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        raw_hashes += lengths.view(np.uint64) * GOLDEN_GAMMA

        long_words = np.flatnonzero(lengths > 8)
        group_ids, chunk_indices = expand_counts((lengths[long_words] - 1) // 8)
        word_indices = long_words[group_ids]
        byte_offsets = 8 * (chunk_indices + 1)
        tail_chunks = (
            chunks[self.starts[word_indices] + byte_offsets]
            & _BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(
            raw_hashes,
            word_indices,
            mix64(tail_chunks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(raw_hashes)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of ``width`` words. A shorter, non-empty text is one window."""
        is_window_start = self.remaining >= width
        is_window_start[self.offsets[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_window_start)

    def gram_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words that starts at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, width):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-shift] += self.hashes[shift:] * (
                self.remaining[:-shift] > shift
            )
        return mix64(ngram_hashes)

    def to_arrow(self) -> pa.LargeStringArray:
        """Return the words as an Arrow string array, for exact comparisons or joins."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return segments.take(np.arange(0, len(segments), 2))

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_values``, which must not include the space."""
        return count_per_group(self._flag(byte_values), self.text_offsets)

    def word_chars(self) -> np.ndarray:
        """Count the code points in each text's words."""
        word_bytes = np.diff(counts_to_offsets(self.ends - self.starts)[self.offsets])
        return word_bytes - np.diff(
            np.searchsorted(self._continuation_bytes, self.text_offsets)
        )

    def char_offsets(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within their respective texts."""
        text_starts = self.text_offsets[text_indices]
        continuation_counts = np.searchsorted(
            self._continuation_bytes, [text_starts, positions]
        )
        return (
            positions - text_starts - (continuation_counts[1] - continuation_counts[0])
        )

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero((np.frombuffer(self.data, np.uint8) & 0xC0) == 0x80)

    def _flag(self, byte_values: bytes) -> np.ndarray:
        lookup_table = np.zeros(256, bool)
        lookup_table[list(byte_values)] = True
        return np.frombuffer(self.data.translate(lookup_table.tobytes()), bool)
