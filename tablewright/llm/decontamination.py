"""Find the passages of a corpus that also occur in the questions and answers of evaluation benchmarks.

Every benchmark word n-gram is a pattern in a single Aho-Corasick automaton. Tasks normalize their documents,
scan them once, and map the matches back to offsets in the original text. The corpus is not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols
from tablewright.llm.arrays import merge_spans
from tablewright.llm.frames import build_struct_lists, make_text_udf, with_struct_fields
from tablewright.llm.word_automaton import WordAutomaton
from tablewright.llm.words import TokenizedTexts

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
WINDOW_WORDS = 10
# Every Python worker loads the automaton. For ten-word windows of prose it is up to 30 times the benchmark text size.
MAX_BENCHMARK_BYTES = 64 * 1024 * 1024

_SPANS_TYPE = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_OVERLAP_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, items array<string>"
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark, ignoring punctuation, spacing and ASCII case.

    A window is ``window_words`` consecutive words from one of an item's ``item_text_columns``, such as its question
    or answer; a shorter text is a single window. A document word is a hit if it is part of a window match.

    - ``n_words``, ``n_hit``: the number of words and of hits
    - ``contaminated``: whether the document has any hit
    - ``spans``: the runs of consecutive hits, with ``start`` and ``end`` in code points of the original text
    - ``items``: the distinct ids of the matched items, as sorted strings

    The corpus is scanned once regardless of benchmark size. The automaton is broadcast, so a benchmark with more than
    ``max_benchmark_bytes`` of text (about ten million words by default) raises ``ValueError``. Increase the limit
    as far as worker memory allows.

    Null and empty texts have no words, in either input. An item with a null id produces hits but is not listed in
    ``items``. Each input row produces one output row, including very long texts and duplicates. An empty benchmark
    matches nothing, and an empty corpus returns no rows. Existing columns with the output names are overwritten.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    item_texts = F.explode(F.array(cols(item_text_columns)).cast("array<binary>"))
    items = (
        benchmark.select(col(item_column).cast("string"), item_texts)
        .toDF("id", "text")
        .filter("length(text) > 0")
    )
    if (
        size := items.agg(F.sum(F.length("text"))).first()[0] or 0
    ) > max_benchmark_bytes:
        raise ValueError(
            f"The benchmark has {size} bytes of text, and max_benchmark_bytes is {max_benchmark_bytes}"
        )
    matcher = docs.sparkSession.sparkContext.broadcast(
        _build_matcher(items.collect(), window_words)
    )
    scanned = with_struct_fields(
        docs, make_text_udf(partial(_scan, matcher), _OVERLAP_SCHEMA)(col(text_column))
    )
    return scanned.withColumn("contaminated", F.col("n_hit") > 0)


def _build_matcher(
    items: Sequence[tuple[str | None, bytes]], window_words: int
) -> tuple[tuple, np.ndarray, np.ndarray]:
    """Return the automaton's arrays, the item ids grouped by pattern, and each pattern's offset into those ids."""
    words = TokenizedTexts([text for _, text in items], SEPARATORS, lower_case=True)
    starts = words.window_starts(window_words)
    automaton, patterns = WordAutomaton.build(
        words.hashes, starts, np.minimum(words.remaining[starts], window_words)
    )
    patterns, item_idx = np.divmod(
        np.unique(patterns.astype(np.int64) * len(items) + words.owners[starts]),
        len(items),
    )
    item_ids = np.array([item_id for item_id, _ in items], object)[item_idx]
    return (
        tuple(automaton),
        item_ids,
        np.searchsorted(patterns, np.arange(len(automaton.lengths) + 1)),
    )


def _scan(matcher: Broadcast, texts: list[bytes]) -> dict[str, object]:
    arrays, item_ids, id_offsets = matcher.value
    automaton = WordAutomaton(*arrays)
    words = TokenizedTexts(texts, SEPARATORS, lower_case=True)
    match_starts, patterns = automaton.matches(words.hashes)
    within_one_text = automaton.lengths[patterns] <= words.remaining[match_starts]
    match_starts = match_starts[within_one_text]
    patterns = patterns[within_one_text]

    matched_items = [set() for _ in texts]
    for text_idx, pattern in set(
        zip(words.owners[match_starts].tolist(), patterns.tolist())
    ):
        matched_items[text_idx].update(
            item_ids[id_offsets[pattern] : id_offsets[pattern + 1]]
        )
    spans = _compute_hit_spans(words, match_starts, automaton.lengths[patterns])
    return {
        "n_words": words.counts,
        "items": [sorted(ids - {None}) for ids in matched_items],
        **spans,
    }


def _compute_hit_spans(
    words: TokenizedTexts, match_starts: np.ndarray, lengths: np.ndarray
) -> dict[str, object]:
    # Shift word positions by their text's index so that spans from adjacent texts are not merged.
    shifted_starts = match_starts + words.owners[match_starts]
    starts, ends = merge_spans(shifted_starts, shifted_starts + lengths)
    text_idx = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), starts, side="right"
        )
        - 1
    )
    starts, ends = starts - text_idx, ends - text_idx
    spans = {
        "first_word": starts - words.offsets[text_idx],
        "n_words": ends - starts,
        "start": words.char_offsets(words.starts[starts], text_idx),
        "end": words.char_offsets(words.ends[ends - 1], text_idx),
    }
    n_hit = np.bincount(text_idx, ends - starts, len(words.counts)).astype(np.int64)
    return {
        "n_hit": n_hit,
        "spans": build_struct_lists(text_idx, len(words.counts), spans),
    }
