"""Detect consecutively repeated word sequences in documents and collapse each run to a single period.

Faulty text generators and keyword stuffing produce these loops, and models trained on them learn to repeat themselves.
Documents are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablewright.functions.columns import col
from tablewright.llm.frames import build_struct_lists, make_text_udf, with_struct_fields
from tablewright.llm.tandem_repeats import Runs, find_runs
from tablewright.llm.words import TokenizedTexts

_RUNS_SCHEMA = """
    n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    n_dropped bigint, collapsed_text string
"""


@dataclass(frozen=True)
class RunThresholds:
    """A run qualifies if it has at least ``min_words`` words and spans at least ``min_rounds`` periods."""

    min_words: int = 6
    min_rounds: float = 4

    def __post_init__(self) -> None:
        if self.min_rounds < 2:
            raise ValueError("A run goes through its period at least twice")


def collapse_periodic_runs(
    docs: DataFrame, limits: RunThresholds = RunThresholds(), text_column: str = "text"
) -> DataFrame:
    """Add columns with each document's periodic runs and its text with those runs collapsed.

    Text is split into words on ASCII whitespace, and words are compared exactly. A run is a maximal span of words with
    smallest period ``q`` that meets the thresholds in ``limits``. Runs may overlap or nest.

    - ``n_words`` and ``runs``: each run's ``start``, ``length`` and ``period`` in words, sorted by start, then period
    - ``n_dropped``: the number of words that fall after the first ``q`` words of any run
    - ``collapsed_text``: the remaining words, joined by single spaces

    Null or empty text has no words or runs and collapses to an empty string. Long texts are searched in full. Each
    input row produces one output row, regardless of duplicates or its other values, and empty input produces no rows.
    Input columns with the same names as the added columns are overwritten.
    """
    return with_struct_fields(
        docs,
        make_text_udf(partial(_collapse_runs_batch, limits), _RUNS_SCHEMA)(
            col(text_column)
        ),
    )


def _collapse_runs_batch(
    limits: RunThresholds, texts: list[bytes]
) -> dict[str, object]:
    words = TokenizedTexts(texts)
    tokens = words.to_arrow()
    token_ids = tokens.dictionary_encode().indices.to_numpy()
    # Give each text a disjoint range of token ids so that no run or common prefix crosses a document boundary.
    runs = find_runs(words.owners * len(token_ids) + token_ids)
    runs = runs.where(
        runs.lengths >= np.maximum(limits.min_words, limits.min_rounds * runs.periods)
    )

    kept_indices = np.flatnonzero(~_repeated_word_mask(runs, len(token_ids)))
    kept_offsets = np.searchsorted(kept_indices, words.offsets)
    kept_words = pa.LargeListArray.from_arrays(kept_offsets, tokens.take(kept_indices))
    doc_indices = words.owners[runs.starts]
    fields = {
        "start": runs.starts - words.offsets[doc_indices],
        "length": runs.lengths,
        "period": runs.periods,
    }
    return {
        "n_words": words.counts,
        "runs": build_struct_lists(doc_indices, len(texts), fields),
        "n_dropped": words.counts - np.diff(kept_offsets),
        "collapsed_text": pc.binary_join(kept_words, pa.scalar(" ", tokens.type)),
    }


def _repeated_word_mask(runs: Runs, n_words: int) -> np.ndarray:
    start_counts, end_counts = (
        np.bincount(runs.starts + offset, minlength=n_words + 1)
        for offset in (runs.periods, runs.lengths)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0
