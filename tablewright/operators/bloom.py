"""A blocked Bloom filter of join keys, for key sets that are too large to broadcast directly.

Each key sets a few bits of a single 64-bit word (Putze, Sanders and Singler, 2007), so building the filter is one
``bit_or`` aggregation and probing it is one lookup. The words are stored in pages, one per row, and probing is a
broadcast semi-join against the pages. Both sides stay in generated code, and the probed table is not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablewright.functions.columns import col, cols, unique_column_name
from tablewright.sources.scratch import pin

# This many bits per key gives a false positive rate of about 1 in 200.
BITS_PER_KEY = 16
# Maximum filter size. Exceeding a filter's capacity raises the false positive rate but never causes false negatives.
MAX_FILTER_BYTES = 64 * 1024 * 1024
PAGE_WORDS = 512

_MAX_BITS_PER_KEY_SET = 6


@dataclass(frozen=True)
class BloomFilterLayout:
    """The number of ``pages`` in a filter and the number of ``bits`` that each key sets."""

    pages: int
    bits: int

    @classmethod
    def for_keys(cls, count: int, max_bytes: int | None = None) -> BloomFilterLayout:
        """Size a filter for ``count`` distinct keys, capped at ``max_bytes`` (``MAX_FILTER_BYTES`` by default)."""
        page_bits = 64 * PAGE_WORDS
        max_pages = 8 * (max_bytes or MAX_FILTER_BYTES) // page_bits
        num_pages = max(1, min(math.ceil(count * BITS_PER_KEY / page_bits), max_pages))
        optimal_bits = round(math.log(2) * num_pages * page_bits / max(count, 1))
        return cls(num_pages, min(max(optimal_bits, 1), _MAX_BITS_PER_KEY_SET))

    @property
    def words(self) -> int:
        """The filter's size in 64-bit words."""
        return self.pages * PAGE_WORDS

    def is_saturated_by(self, count: int) -> bool:
        """Return whether ``count`` distinct keys would push the estimated false positive rate above 50%."""
        return (-math.expm1(-self.bits * count / (64 * self.words))) ** self.bits > 0.5

    def word_and_mask(self, key: Sequence[Column]) -> tuple[Column, Column]:
        """Return the index of the key's word and the bitmask that the key sets in it."""
        mask_hash = F.xxhash64(*key, F.lit(1))
        bit_positions = (
            F.shiftrightunsigned(mask_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(self.bits)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        return F.pmod(F.xxhash64(*key), self.words), reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits
        )


@dataclass(frozen=True)
class BloomFilter:
    """A key membership filter with no false negatives and few false positives. Null is treated as a regular value."""

    pages: DataFrame
    shape: BloomFilterLayout
    key_types: Sequence[DataType]

    @classmethod
    def build(cls, keys_df: DataFrame, shape: BloomFilterLayout) -> BloomFilter:
        """Build a filter from ``keys_df``, using all of its columns as the key. Duplicate keys are merged map-side."""
        word_index, mask = shape.word_and_mask(cols(keys_df.columns))
        zeros_df = keys_df.sparkSession.range(shape.words).select("id", F.lit(0))
        words_df = (
            keys_df.select(word_index, mask)
            .union(zeros_df)
            .toDF("word", "mask")
            .groupBy("word")
            .agg(F.bit_or("mask"))
        )
        ordered_masks = F.sort_array(F.collect_list(F.struct("word", "mask")))["mask"]
        pages_df = (
            words_df.toDF("word", "mask")
            .groupBy(F.expr(f"word DIV {PAGE_WORDS}"))
            .agg(ordered_masks)
        )
        return cls(
            pin(pages_df.toDF("page", "words")),
            shape,
            [field.dataType for field in keys_df.schema],
        )

    def likely_members(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose join key ``on`` may be in the filter."""
        word_index, mask = self.shape.word_and_mask(
            [col(name).cast(dtype) for name, dtype in zip(on, self.key_types)]
        )
        page_column = unique_column_name(df, "_page")
        words_column = unique_column_name(df, "_words")
        page_matches = F.call_function("div", word_index, F.lit(PAGE_WORDS)) == col(
            page_column
        )
        has_all_bits = (
            col(words_column)[word_index % PAGE_WORDS].bitwiseAND(mask) == mask
        )
        return df.join(
            F.broadcast(self.pages.toDF(page_column, words_column)),
            page_matches & has_all_bits,
            "left_semi",
        )
