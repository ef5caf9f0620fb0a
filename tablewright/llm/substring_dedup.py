"""Remove every long substring that occurs more than once in a corpus, using a bucketed suffix array.

Suffixes that share a long prefix are adjacent in a suffix array. The corpus does not fit on one machine, so the full
array is never built: suffixes are partitioned into buckets that keep such neighbors together, and each bucket is
sorted independently.

1. Split the texts into segments, each a run of suffixes in one bucket, and record only their offsets and hashes.
2. Skip buckets with a single anchor in the whole corpus, since they cannot contain duplicates. This covers most buckets.
3. Deduplicate the segments of the remaining buckets, and fetch the bytes of each distinct segment.
4. Sort each bucket's suffixes with a difference cover, and report those whose window matches an adjacent suffix's.
5. Split any bucket that is too large for a task by repeating from step 1 with a longer anchor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.llm.frames import (
    ROW_KEY,
    let,
    row_key,
    make_text_udf,
    with_struct_fields,
    join_results,
)
from tablewright.llm.suffix_buckets import (
    MIN_ANCHOR_BYTES,
    SEGMENTS_SCHEMA,
    TIES_SCHEMA,
    WORD_CODE_BYTES,
    code_words,
    cut_into_pieces,
    cut_words_into_pieces,
    find_ties,
)
from tablewright.operators.joins import attach, prefilter_by_keys
from tablewright.sources.scratch import ScratchSpace, pin, materialize_summary

MIN_REPEAT_BYTES = 400
MAX_BUCKET_BYTES = 256 * 1024
# Anchor length for each pass, as a fraction of the window length. In the last pass, a bucket holds one distinct window.
ANCHOR_FRACTIONS = (0.32, 0.96, 1.0)

_SEGMENT_KEY = ["bucket", "content"]


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. Adds the columns ``spans`` (the maximal removed ranges, as ``start`` and ``end`` byte offsets),
    ``kept_bytes``, and ``kept_text``, in which partially removed characters are replaced with U+FFFD.

    A passage with short words or different line wrapping can repeat without sharing that many bytes. If
    ``passage_words`` is set, a second, word-level suffix array adds ``passages``: the word ranges, from ``start`` to
    ``end``, covered by repeated n-grams of that many words. These are reported but not removed.

    Null text is treated as empty, and long text is never truncated. Each input row produces one output row regardless
    of its id, and duplicate rows count as repeats of each other. Empty input returns no rows. Input columns with the
    same names as the added columns are overwritten.
    """
    if min_bytes < MIN_ANCHOR_BYTES or (
        passage_words is not None and passage_words < 2
    ):
        raise ValueError(
            f"Repeats must be at least {MIN_ANCHOR_BYTES} bytes long, and passages two words"
        )
    data = F.coalesce(col(text_column), F.lit("")).cast("binary")
    texts = docs.select(
        *row_key(id_column, text_column),
        F.lit(1).cast("bigint").alias("copies"),
        data.alias("data"),
    )

    def find_repeated_spans(windows: _WindowSettings) -> DataFrame:
        anchors = sorted(
            {
                max(round(fraction * windows.length), MIN_ANCHOR_BYTES)
                for fraction in ANCHOR_FRACTIONS
            }
        )
        with ScratchSpace(docs.sparkSession) as scratch:
            return pin(
                _spans(
                    _find_repeated_windows(
                        texts, windows, anchors, max_bucket_bytes, scratch
                    ),
                    windows.length,
                )
            )

    repeats = find_repeated_spans(_WindowSettings(min_bytes))
    if passage_words:
        encoded_spans = find_repeated_spans(
            _WindowSettings(
                passage_words * WORD_CODE_BYTES, WORD_CODE_BYTES, needs_coding=True
            )
        )
        to_word_offsets = f"span -> struct(span.start DIV {WORD_CODE_BYTES} AS start, span.end DIV {WORD_CODE_BYTES} AS end)"
        passages = encoded_spans.selectExpr(
            *ROW_KEY, f"transform(spans, {to_word_offsets}) AS passages"
        )
        repeats = repeats.join(passages, ROW_KEY, "full")

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        kept_text = F.when(result["spans"].isNull(), data.cast("string")).otherwise(
            _remove_spans(data, spans)
        )
        passage_columns = (
            {"passages": F.coalesce(result["passages"], F.array())}
            if passage_words
            else {}
        )
        return {
            "spans": spans,
            "kept_bytes": kept_text.cast("binary"),
            "kept_text": F.make_valid_utf8(kept_text),
            **passage_columns,
        }

    return join_results(docs, repeats, id_column, text_column, build_output_columns)


class _WindowSettings(NamedTuple):
    """Window ``length`` and ``stride`` in bytes, applied to the raw text or, with ``needs_coding``, its word codes."""

    length: int
    stride: int = 1
    needs_coding: bool = False


def _find_repeated_windows(
    texts: DataFrame,
    windows: _WindowSettings,
    anchors: Sequence[int],
    max_bucket_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the start offsets of repeated windows, as ranges from ``first`` to ``last`` keyed by ``ROW_KEY``."""
    (anchor, *longer_anchors), (length, stride, _) = anchors, windows
    occurrences = _pieces_of_shared_buckets(texts, windows, anchor, scratch)
    segments = scratch.pin(_deduplicate_segments(occurrences, texts, windows, scratch))
    bucket_sizes = segments.groupBy("bucket").agg(F.sum("bytes").alias("bucket_bytes"))
    oversized = materialize_summary(
        bucket_sizes.filter(
            (F.col("bucket_bytes") > max_bucket_bytes) & F.lit(bool(longer_anchors))
        )
    )
    flagged = attach(segments, oversized, ["bucket"])

    sortable = flagged.filter("bucket_bytes IS NULL").select(
        *_SEGMENT_KEY, "copies", "data"
    )
    partitioned = sortable.repartition("bucket").sortWithinPartitions("bucket")
    ties = partitioned.mapInArrow(partial(find_ties, length, stride), TIES_SCHEMA)
    if not oversized.isEmpty():
        # Identical windows always share a bucket, so these buckets' segments can be processed as a separate corpus.
        subcorpus = (
            flagged.filter("bucket_bytes IS NOT NULL")
            .select(*_SEGMENT_KEY, "copies", "data")
            .toDF(*texts.columns)
        )
        subcorpus_runs = _find_repeated_windows(
            subcorpus,
            _WindowSettings(length, stride),
            longer_anchors,
            max_bucket_bytes,
            scratch,
        )
        merged_runs = (
            _spans(subcorpus_runs, stride)
            .select(*ROW_KEY, F.inline("spans"))
            .withColumn("end", F.col("end") - stride)
        )
        ties = ties.unionByName(merged_runs.toDF(*ties.columns))

    matches = attach(occurrences, scratch.pin(ties), _SEGMENT_KEY, "inner")
    scratch.release(segments)
    return matches.select(
        *ROW_KEY,
        *((F.col("start") + F.col(name)).alias(name) for name in ("first", "last")),
    )


def _pieces_of_shared_buckets(
    texts: DataFrame, windows: _WindowSettings, anchor: int, scratch: ScratchSpace
) -> DataFrame:
    # Encode and segment in a single UDF, because each UDF in a stage needs its own Python worker.
    segment_fn = cut_words_into_pieces if windows.needs_coding else cut_into_pieces
    segment_udf = make_text_udf(
        partial(segment_fn, windows.length, anchor), SEGMENTS_SCHEMA
    )
    segments_by_text = scratch.pin(
        with_struct_fields(texts, segment_udf("data")).drop("data")
    )
    occurrences = segments_by_text.select(*ROW_KEY, "copies", F.inline("pieces"))
    anchor_counts = occurrences.groupBy("bucket").agg(
        F.sum(F.col("copies") * F.col("anchors")).alias("anchors")
    )
    shared_buckets = scratch.pin(anchor_counts.filter("anchors > 1").select("bucket"))
    candidates = scratch.pin(
        attach(occurrences.drop("anchors"), shared_buckets, ["bucket"], "left_semi")
    )
    scratch.release(segments_by_text)
    return candidates


def _deduplicate_segments(
    occurrences: DataFrame,
    texts: DataFrame,
    windows: _WindowSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each distinct segment with its total ``copies`` and its ``data``, read from the first text containing it."""
    first_location = F.min(F.struct(*ROW_KEY, "start", "bytes")).alias("place")
    distinct_segments = occurrences.groupBy(_SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"), first_location
    )
    segment_list = F.collect_list(
        F.struct(*_SEGMENT_KEY, "copies", "place.start", "place.bytes")
    ).alias("wanted")
    segments_by_text = scratch.pin(
        distinct_segments.groupBy(
            *(F.col("place")[name].alias(name) for name in ROW_KEY)
        ).agg(segment_list)
    )
    source_texts = (
        prefilter_by_keys(texts, segments_by_text, ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .join(segments_by_text, ROW_KEY)
    )
    if windows.needs_coding:
        source_texts = with_struct_fields(
            source_texts, make_text_udf(code_words, "data binary")("data")
        )

    def extract_segments(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda segment: segment.withField(
                "data", F.substring(data, segment["start"] + 1, segment["bytes"])
            ),
        )

    return source_texts.select(F.inline(let(F.col("data"), extract_segments))).drop(
        "start"
    )


def _spans(runs: DataFrame, width: int) -> DataFrame:
    """Return the merged ``spans`` per ``ROW_KEY``, where each start offset in ``runs`` covers ``width`` bytes."""
    span = F.struct(F.col("first").alias("start"), (F.col("last") + width).alias("end"))
    spans_by_text = runs.groupBy(ROW_KEY).agg(
        F.sort_array(F.collect_set(span)).alias("covered")
    )
    return spans_by_text.select(*ROW_KEY, _merge_spans(F.col("covered")).alias("spans"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both their starts and their ends must be in ascending order."""
    first_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["start"] > F.get(spans, i - 1)["end"], F.lit(True)
        ),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside all spans, as a string that may not be valid UTF-8."""

    def extract_gaps(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text_bytes))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    return F.array_join(let(data, extract_gaps), "")
