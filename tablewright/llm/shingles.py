"""Column functions for extracting, sketching and comparing the word shingle sets of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tablewright.llm.arrays import distinct_per_group
from tablewright.llm.frames import as_bytes, make_text_udf
from tablewright.llm.setsketch import NUM_REGISTERS, JointLikelihood, sketch_sets
from tablewright.llm.words import TokenizedTexts

# A pair is pruned only if the log-likelihood at the similarity threshold is this far below that at the sketch estimate.
# This equals five standard errors, a false negative rate of about 3 in 10 million for pairs exactly at the threshold.
LOG_ODDS_THRESHOLD = 12.5


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate criteria: two texts match if their shingle sets have a Jaccard similarity >= ``threshold``.

    A shingle is ``shingle_words`` consecutive words, or all the words of a shorter text. Words are split on ASCII
    whitespace, and only A-Z are lowercased. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Ask for at least one word per shingle, and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_reached(
        self, n_shared: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check whether two sets with ``n_shared`` common shingles meet the threshold, in exact integer arithmetic."""
        return (
            n_shared * self.ratio.denominator
            >= (left_size + right_size - n_shared) * self.ratio.numerator
        )

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's ``size``, 128-bit ``digest`` and SetSketch ``registers``."""
        return make_text_udf(
            self._sketch, "size bigint, digest binary, registers binary"
        )(text)

    def shingles(self, text: Column) -> Column:
        """Return the hashes of the text's distinct shingles."""
        return make_text_udf(self._list, "shingles array<bigint>")(text)["shingles"]

    def may_be_reached(
        self,
        left_sketch: Column,
        right_sketch: Column,
        left_size: Column,
        right_size: Column,
    ) -> Column:
        """Check whether a pair could meet the threshold. False if the sketches' joint likelihood rules it out."""
        return make_text_udf(self._judge, "plausible boolean")(
            left_sketch, right_sketch, left_size, right_size
        )["plausible"]

    def are_linked(
        self,
        texts: Sequence[Column],
        registers: Sequence[Column],
        sizes: Sequence[Column],
    ) -> Column:
        """Check whether the exact Jaccard similarity of two texts meets the threshold.

        Full shingle sets are computed only for pairs that pass the sketch prefilter.
        """
        n_shared = make_text_udf(self._intersect, "shared bigint")(
            *texts, *registers, *sizes
        )["shared"]
        return self.is_reached(n_shared, *sizes)

    def sets_of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets."""
        words = TokenizedTexts(texts, lower_case=True)
        starts = words.window_starts(self.shingle_words)
        hashes = words.gram_hashes(self.shingle_words)[starts]
        shingles, _, offsets = distinct_per_group(
            hashes, np.searchsorted(starts, words.offsets)
        )
        return shingles, offsets

    def _sketch(self, texts: list[bytes]) -> dict[str, object]:
        shingles, offsets = self.sets_of(texts)
        return {
            "size": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ],
            "registers": [
                row.tobytes() for row in sketch_sets(shingles, offsets).astype("<u2")
            ],
        }

    def _list(self, texts: list[bytes]) -> dict[str, object]:
        shingles, offsets = self.sets_of(texts)
        return {
            "shingles": pa.ListArray.from_arrays(
                offsets.astype(np.int32), shingles.view(np.int64)
            )
        }

    def _judge(
        self, left_sketches: list[bytes], right_sketches: pa.Array, *sizes: pa.Array
    ) -> dict[str, object]:
        sketches = [
            np.frombuffer(b"".join(rows), "<u2").reshape(-1, NUM_REGISTERS)
            for rows in (left_sketches, as_bytes(right_sketches))
        ]
        likelihood = JointLikelihood(
            *sketches, *(column.to_numpy() for column in sizes)
        )
        estimate = likelihood.estimate()
        log_odds = likelihood.log_at(estimate) - likelihood.log_at(
            np.maximum(estimate, self.threshold)
        )
        return {"plausible": log_odds < LOG_ODDS_THRESHOLD}

    def _intersect(
        self, left_texts: list[bytes], right_texts: pa.Array, *sketch_columns: pa.Array
    ) -> dict[str, object]:
        is_candidate = self._judge(as_bytes(sketch_columns[0]), *sketch_columns[1:])[
            "plausible"
        ]
        candidate_pairs = list(
            compress(zip(left_texts, as_bytes(right_texts)), is_candidate)
        )
        distinct_texts = list({text for pair in candidate_pairs for text in pair})
        shingles, offsets = self.sets_of(distinct_texts)
        shingle_sets = dict(zip(distinct_texts, np.split(shingles, offsets[1:-1])))
        n_shared = np.zeros(len(left_texts), np.int64)
        n_shared[is_candidate] = [
            len(np.intersect1d(shingle_sets[a], shingle_sets[b], assume_unique=True))
            for a, b in candidate_pairs
        ]
        return {"shared": n_shared}
