"""Rule-based quality checks that flag short or repetitive documents.

Rules based on a few fixed n-gram sizes cannot measure the length of a repeat. A suffix array over a document's words
finds maximal repeats of every length in one pass. Documents are evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.llm.arrays import GOLDEN_GAMMA
from tablewright.llm.frames import make_text_udf, with_struct_fields
from tablewright.llm.suffix_array import dense_ranks, suffix_array_with_lcp
from tablewright.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_covered_words bigint, longest_repeat bigint
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. Lengths are in words.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` percent of them in
    repeated windows of ``window_words``. In addition, maximal repeats of at least ``min_repeat_words`` may cover at
    most ``max_covered_fraction`` of the words, and none may be longer than ``max_repeat_words``.
    """

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat_words: int = 4
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 250

    def __post_init__(self) -> None:
        if not 1 <= self.min_repeat_words <= self.window_words:
            raise ValueError("min_repeat_words must lie between 1 and window_words")


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add quality metrics and the ``base_failed`` and ``kept`` flags to each document.

    Words are split on ASCII whitespace and compared case-sensitively. Occurrences of a repeat may overlap, and
    all of them count, including the first. The metrics are:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them
    - ``n_symbols``: characters in ``SYMBOLS``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words in repeats of at least ``rules.window_words``
    - ``n_covered_words`` and ``covered_fraction``: words in repeats of at least ``rules.min_repeat_words``
    - ``longest_repeat``: the length of the longest such repeat, or 0

    All metrics are 0 for null or empty text. Each input row produces exactly one output row, even for very long or
    duplicate texts, and empty input produces empty output. Existing columns with the same names are overwritten.
    """
    metrics_df = with_struct_fields(
        docs,
        make_text_udf(partial(_compute_metrics, rules), _METRICS_SCHEMA)(
            col(text_column)
        ),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * n_words
    )
    covered_fraction = F.col("n_covered_words") / F.greatest(n_words, F.lit(1))
    is_repetitive = (covered_fraction > rules.max_covered_fraction) | (
        F.col("longest_repeat") > rules.max_repeat_words
    )
    return metrics_df.withColumns(
        {
            "covered_fraction": covered_fraction,
            "base_failed": base_failed,
            "kept": ~base_failed & ~is_repetitive,
        }
    )


def find_maximal_repeats(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length, in words, of each repeat occurrence not contained in a longer one, in text order.

    The suffix array is built over n-grams of ``min_words`` words, salted per text so that repeats never match across
    texts. An n-gram that occurs once cannot be part of a repeat, so only the first of each run of unique n-grams is
    sorted, as a sentinel that terminates the preceding repeat.
    """
    ngram_ids = dense_ranks(
        words.gram_hashes(min_words) + words.owners.view(np.uint64) * GOLDEN_GAMMA
    )
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    positions = np.flatnonzero(is_repeated | np.roll(is_repeated, 1))
    suffix_array, lcp = suffix_array_with_lcp(ngram_ids[positions])

    # The deepest LCP interval containing a suffix gives the longest repeat starting at that position.
    max_lcp = np.zeros(len(positions), np.int64)
    max_lcp[suffix_array[1:]] = lcp
    max_lcp[suffix_array[:-1]] = np.maximum(max_lcp[suffix_array[:-1]], lcp)
    is_left_maximal = (max_lcp > 0) & (np.diff(max_lcp, prepend=0) >= 0)
    return positions[is_left_maximal], max_lcp[is_left_maximal] + min_words - 1


def _compute_metrics(rules: QualityRules, texts: list[bytes]) -> dict[str, object]:
    words = TokenizedTexts(texts)
    starts, lengths = find_maximal_repeats(words, rules.min_repeat_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)
    fills_window = lengths >= rules.window_words
    return {
        "n_words": words.counts,
        "word_chars": words.word_chars(),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_covered_words(
            words, starts[fills_window], lengths[fills_window]
        ),
        "n_covered_words": _count_covered_words(words, starts, lengths),
        "longest_repeat": longest_repeat,
    }


def _count_covered_words(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count the words covered by at least one span in each text. Spans must be sorted and must not be nested."""
    newly_covered = np.minimum(lengths, np.diff(starts + lengths, prepend=0))
    return np.bincount(words.owners[starts], newly_covered, len(words.counts)).astype(
        np.int64
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
