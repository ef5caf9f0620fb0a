"""Line fingerprints for near-duplicate detection. A lightly edited copy of a line nearly always shares one with it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tablewright.llm.arrays import run_start_mask, counts_to_offsets
from tablewright.llm.frames import make_text_udf
from tablewright.llm.words import TokenizedTexts

FINGERPRINT_WORDS = 6
# At this length or more, a line's first and last n-grams do not overlap, so no single edit changes every fingerprint.
LONG_LINE_WORDS = 2 * FINGERPRINT_WORDS


def line_fingerprints(line: Column) -> Column:
    """Return a struct with the line's word count (``n_words``) and fingerprints (``marks``).

    A long line has four fingerprints, each the hash of an n-gram of ``FINGERPRINT_WORDS`` words: the first, the last,
    and the longest in bytes starting in each half of the line. A shorter line has a single fingerprint covering the
    whole line, and a blank line has none.
    """
    return make_text_udf(_compute_fingerprints, "n_words bigint, marks array<bigint>")(
        line
    )


def _compute_fingerprints(lines: list[bytes]) -> dict[str, object]:
    words = TokenizedTexts(lines)
    is_long = words.counts >= LONG_LINE_WORDS
    starts = np.flatnonzero(
        is_long[words.owners] & (words.remaining >= FINGERPRINT_WORDS)
    )
    half_ids = 2 * words.owners[starts] + (
        2 * words.remaining[starts] <= words.counts[words.owners[starts]]
    )
    cumulative_bytes = counts_to_offsets(words.ends - words.starts)
    longest_first = np.lexsort(
        (
            cumulative_bytes[starts] - cumulative_bytes[starts + FINGERPRINT_WORDS],
            half_ids,
        )
    )
    longest = starts[longest_first[run_start_mask(half_ids)]]

    long_starts = np.concatenate(
        [
            words.offsets[:-1][is_long],
            longest,
            words.offsets[1:][is_long] - FINGERPRINT_WORDS,
        ]
    )
    short_starts = words.offsets[:-1][~is_long & (words.counts > 0)]
    positions = np.concatenate([long_starts, short_starts])
    hashes = np.concatenate(
        [
            words.gram_hashes(FINGERPRINT_WORDS)[long_starts],
            words.gram_hashes(LONG_LINE_WORDS)[short_starts],
        ]
    )
    order = np.argsort(positions)
    offsets = np.searchsorted(positions[order], words.offsets).astype(np.int32)
    return {
        "n_words": words.counts,
        "marks": pa.ListArray.from_arrays(offsets, hashes[order].view(np.int64)),
    }
