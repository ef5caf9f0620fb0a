"""Executor-side substring deduplication: assign suffixes to buckets and find repeated windows within each bucket.

A suffix's *window* is its first ``length`` bytes, and its *anchor* (minimizer) is the substring of that window with
the smallest hash. Identical windows have identical anchors, so the anchor hash serves as the bucket key. Consecutive
suffixes usually share an anchor, so each run of them is shuffled as one *segment* (an element of the ``pieces``
column) instead of one window per suffix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewright.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    sliding_uint64_view,
    expand_counts,
    merge_spans,
    counts_to_offsets,
)
from tablewright.llm.difference_cover import SuffixSorter
from tablewright.llm.frames import as_bytes, build_struct_lists
from tablewright.llm.words import TokenizedTexts

SEGMENTS_SCHEMA = "pieces array<struct<start: int, bytes: int, anchors: int, bucket: bigint, content: bigint>>"
TIES_SCHEMA = "bucket bigint, content bigint, first int, last int"

MIN_ANCHOR_BYTES = 8
WORD_CODE_BYTES = 4
# A block is filled with whole buckets until it reaches this size. Its suffixes are sorted in batches of about
# SUFFIX_SORT_BATCH_SIZE.
BLOCK_BYTES = 256 * 1024
SUFFIX_SORT_BATCH_SIZE = 4_096

_WINDOWS_PER_CHUNK = 32 * 1024
_POSITION_MASK = np.uint64(2**32 - 1)


def code_words(texts: list[bytes]) -> dict[str, object]:
    """Encode each word of each text as ``WORD_CODE_BYTES`` hash bytes, with the high bit set only on the first byte."""
    words = TokenizedTexts(texts)
    codes = (words.hashes & np.uint64(0x7F7F7F7F) | np.uint64(0x80)).astype("<u4")
    return {
        "data": [
            text_codes.tobytes() for text_codes in np.split(codes, words.offsets[1:-1])
        ]
    }


def cut_into_pieces(
    length: int, anchor_bytes: int, texts: list[bytes]
) -> dict[str, object]:
    """Split each text into segments, so that every window belongs to exactly one segment.

    ``content`` is a hash of the segment's bytes, and ``anchors`` is the number of anchor positions its windows use.
    """
    data = b"".join(texts)
    text_offsets = counts_to_offsets([len(text) for text in texts])
    anchor_changes, buckets = _find_anchor_changes(data, length, anchor_bytes)
    window_ends = np.maximum(text_offsets[1:] - length + 1, text_offsets[:-1])
    boundaries = np.unique(
        np.concatenate(
            [anchor_changes[run_start_mask(buckets)], text_offsets, window_ends]
        )
    )
    # Periodic text never changes bucket. Capping segments at the number of windows that one anchor can cover leaves
    # such text with few distinct segments.
    max_windows = length - anchor_bytes + 1
    run_indices, segment_indices = expand_counts(-(-np.diff(boundaries) // max_windows))
    starts = boundaries[run_indices] + max_windows * segment_indices
    stops = np.minimum(starts + max_windows, boundaries[run_indices + 1])
    text_indices = np.searchsorted(text_offsets, starts, side="right") - 1
    within_text = starts < window_ends[text_indices]
    starts, stops, text_indices = (
        starts[within_text],
        stops[within_text],
        text_indices[within_text],
    )

    ends = stops + length - 1
    first_anchor_indices = np.searchsorted(anchor_changes, starts, side="right") - 1
    content_hashes = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    fields = {
        "start": (starts - text_offsets[text_indices]).astype(np.int32),
        "bytes": (ends - starts).astype(np.int32),
        "anchors": (
            np.searchsorted(anchor_changes, stops) - first_anchor_indices
        ).astype(np.int32),
        "bucket": buckets[first_anchor_indices].view(np.int64),
        "content": np.array(content_hashes, np.uint64).view(np.int64),
    }
    return {"pieces": build_struct_lists(text_indices, len(texts), fields)}


def cut_words_into_pieces(
    length: int, anchor_bytes: int, texts: list[bytes]
) -> dict[str, object]:
    """Encode the texts with ``code_words``, then segment them with ``cut_into_pieces``."""
    return cut_into_pieces(length, anchor_bytes, code_words(texts)["data"])


def find_ties(
    length: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of suffixes whose window is repeated, as ``first`` and ``last`` offsets within their segment.

    The batches must contain distinct segments sorted by ``bucket``, with ``content``, ``copies`` and ``data`` columns.
    If ``stride`` is ``WORD_CODE_BYTES``, the data is ``code_words`` output and only word-aligned suffixes are sorted.
    """
    for block in _iter_blocks(batches):
        segments = as_bytes(block["data"])
        data, offsets = b"".join(segments), counts_to_offsets(
            [len(segment) for segment in segments]
        )
        segment_indices, window_offsets = expand_counts(np.diff(offsets) - length + 1)
        starts = offsets[segment_indices] + window_offsets
        if stride > 1:
            is_word_start = np.frombuffer(data, np.uint8)[starts] >= 0x80
            segment_indices, starts = (
                segment_indices[is_word_start],
                starts[is_word_start],
            )
        is_repeated = block["copies"].to_numpy()[segment_indices] > 1

        sorter = SuffixSorter(data)
        for begin, end in _bucket_aligned_ranges(
            block["bucket"].to_numpy()[segment_indices],
            np.arange(len(starts)),
            SUFFIX_SORT_BATCH_SIZE,
        ):
            order = begin + sorter.sort(starts[begin:end])
            matches_next = sorter.agree(starts[order[:-1]], starts[order[1:]], length)
            is_repeated[order[:-1][matches_next]] = is_repeated[
                order[1:][matches_next]
            ] = True

        run_starts, run_stops = merge_spans(
            starts[is_repeated], starts[is_repeated] + stride
        )
        segment_indices = np.searchsorted(offsets, run_starts, side="right") - 1
        run_bounds = [
            (positions - offsets[segment_indices]).astype(np.int32)
            for positions in (run_starts, run_stops - stride)
        ]
        keys = [
            block[name].to_numpy()[segment_indices] for name in ("bucket", "content")
        ]
        yield pa.record_batch(
            [*keys, *run_bounds], ["bucket", "content", "first", "last"]
        )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        byte_offsets = counts_to_offsets(pc.binary_length(table["data"]).to_numpy())[
            :-1
        ]
        *complete_ranges, (last_begin, _) = _bucket_aligned_ranges(
            table["bucket"].to_numpy(), byte_offsets, BLOCK_BYTES
        )
        yield from (table[begin:end] for begin, end in complete_ranges)
        pending_batches = table[last_begin:].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _bucket_aligned_ranges(
    buckets: np.ndarray, offsets: np.ndarray, target_size: int
) -> list[tuple[int, int]]:
    """Return row ranges that never split a bucket and exceed ``target_size`` by less than one bucket."""
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    boundaries = bucket_starts[run_start_mask(offsets[bucket_starts] // target_size)]
    return list(pairwise([*boundaries.tolist(), len(buckets)]))


def _find_anchor_changes(
    data: bytes, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of windows whose anchor position differs from the previous window's, and the anchor hashes."""
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for begin in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        base_hashes = (
            sliding_uint64_view(data[begin : begin + _WINDOWS_PER_CHUNK + length - 1])
            * GOLDEN_GAMMA
        )
        hashes = _sliding_window_reduce(
            base_hashes ^ (base_hashes >> 29),
            MIN_ANCHOR_BYTES,
            anchor_bytes,
            _combine_hashes,
        )
        packed_keys = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = _sliding_window_reduce(
            packed_keys,
            1,
            length - anchor_bytes + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        window_starts = np.flatnonzero(run_start_mask(min_keys))
        anchor_starts = (min_keys[window_starts] & _POSITION_MASK).view(np.int64)
        chunk_results.append(
            (begin + window_starts, begin + anchor_starts, hashes[anchor_starts])
        )
    window_starts, anchor_starts, hashes = map(np.concatenate, zip(*chunk_results))
    is_new_anchor = run_start_mask(anchor_starts)
    return window_starts[is_new_anchor], hashes[is_new_anchor]


def _sliding_window_reduce(
    values: np.ndarray,
    covered: int,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Combine values that each span ``covered`` positions into values that span ``window_size``, by doubling."""
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:], covered)
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    combined = left * np.uint64(pow(int(GOLDEN_GAMMA), covered + 1, 2**64))
    combined += right
    return combined
