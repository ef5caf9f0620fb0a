"""Sparse document features: hashed words, text statistics and hashed metadata."""

from __future__ import annotations

import string

import numpy as np

from tablewright.llm.arrays import distinct_per_group, expand_counts
from tablewright.llm.factorization_machine import SparseRows
from tablewright.llm.words import TokenizedTexts

WORD_FEATURES = 2**17
METADATA_FEATURES = 2**12
# Each statistic in [0, 1] is interpolated between the two nearest knots, so its effect can be piecewise linear.
KNOTS = 9

# Uppercase letters, digits, ordinary punctuation, emphatic punctuation, markup symbols and line breaks.
CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+<=>@[\\]^_{|}~",
    b"\n",
)

_NUM_STATISTICS = len(CHARACTER_CLASSES) + 5
_KNOT_FEATURE_OFFSET = WORD_FEATURES + METADATA_FEATURES
_BIAS_FEATURE_INDEX = _KNOT_FEATURE_OFFSET + _NUM_STATISTICS * KNOTS
FEATURE_COUNT = _BIAS_FEATURE_INDEX + 1


def extract_document_features(
    texts: list[bytes], metadata_hashes: list[np.ndarray]
) -> SparseRows:
    """Return one sparse feature row per text.

    Word features are the square roots of the relative term frequencies, so they have unit L2 norm at any text length.
    """
    words = TokenizedTexts(texts)
    buckets = (words.hashes & np.uint64(WORD_FEATURES - 1)).astype(np.int32)
    word_features, term_counts, offsets = distinct_per_group(buckets, words.offsets)
    text_indices, _ = expand_counts(np.diff(offsets))
    term_freqs = term_counts / words.counts[text_indices]

    scaled_stats = _compute_text_statistics(words, text_indices, term_freqs) * (
        KNOTS - 1
    )
    lower_knots = np.minimum(scaled_stats.astype(np.int64), KNOTS - 2)
    knot_features = (
        _KNOT_FEATURE_OFFSET + KNOTS * np.arange(_NUM_STATISTICS) + lower_knots
    )
    metadata_features = [
        WORD_FEATURES + hashes % METADATA_FEATURES for hashes in metadata_hashes
    ]
    indicators = [np.full(len(texts), _BIAS_FEATURE_INDEX), *metadata_features]
    fixed_features = np.column_stack([knot_features, knot_features + 1, *indicators])
    fixed_values = np.column_stack(
        [
            1 + lower_knots - scaled_stats,
            scaled_stats - lower_knots,
            np.ones((len(texts), len(indicators))),
        ]
    )

    row_starts = np.repeat(offsets[:-1], fixed_features.shape[1])
    return SparseRows(
        offsets + fixed_features.shape[1] * np.arange(len(offsets)),
        np.insert(word_features.astype(np.int64), row_starts, fixed_features.ravel()),
        np.insert(
            np.sqrt(term_freqs).astype(np.float32), row_starts, fixed_values.ravel()
        ),
    )


def _compute_text_statistics(
    words: TokenizedTexts, text_indices: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """A row per text, scaled to lie between 0 and 1. ``shares`` are those of the distinct words of ``owners``."""
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(words.word_chars(), 1)
    _, _, trigram_offsets = distinct_per_group(words.gram_hashes(3), words.offsets)
    log_length = np.log2(1 + words.counts) / 16
    mean_word_length = n_chars / n_words / 16
    distinct_word_ratio = np.bincount(text_indices, minlength=n_texts) / n_words
    distinct_trigram_ratio = np.diff(trigram_offsets) / n_words
    term_freq_norm = np.sqrt(np.bincount(text_indices, np.square(term_freqs), n_texts))
    char_class_stats = [
        np.sqrt(words.count_bytes(char_class) / n_chars)
        for char_class in CHARACTER_CLASSES
    ]
    columns = [
        log_length,
        mean_word_length,
        distinct_word_ratio,
        distinct_trigram_ratio,
        term_freq_norm,
        *char_class_stats,
    ]
    return np.clip(np.column_stack(columns), 0, 1)
