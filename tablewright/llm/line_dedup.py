"""Remove boilerplate lines, defined as lines that occur on many distinct sites.

Counting distinct sites rather than occurrences preserves lines repeated within one site, while catching licenses,
cookie notices and similar text. Sites are counted with one HyperLogLog sketch per line hash. Tasks build partial
sketches and Spark merges them, so even the most frequent line costs only one small sketch per task. An exact distinct
count is computed only for lines whose estimate is too close to the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.llm.frames import (
    ROW_KEY,
    let,
    row_key,
    with_struct_fields,
    join_results,
)
from tablewright.llm.line_marks import LONG_LINE_WORDS, line_fingerprints
from tablewright.llm.words import WHITESPACE
from tablewright.operators.joins import attach, prefilter_by_keys
from tablewright.sources.scratch import ScratchSpace, pin

MIN_SITES = 10
# A sketch has at most 2**SKETCH_PRECISION registers.
SKETCH_PRECISION = 10
# Estimates within this many standard errors of the threshold are verified with an exact count.
MARGIN_STANDARD_ERRORS = 6

# A document is an original if at least OWN_SHARE_IN_LONG_LINES of its words are in long original lines, or at least
# OWN_SHARE are in any original lines. One edit can make a short copied line look original, but rarely a long one.
OWN_SHARE_IN_LONG_LINES, OWN_SHARE = 0.02, 0.5
# Among thousands of edited copies, a few are misclassified as originals. Ignore originals that account for less than
# this fraction of a line's occurrences.
MIN_ORIGINAL_FRACTION = 0.1


def remove_cross_site_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    sketch_precision: int = SKETCH_PRECISION,
    spare_reprints: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites, adding ``kept_text``, ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and lines are trimmed for comparison. Every occurrence of a matching line is removed.
    The remaining lines keep their order and spacing, and blank lines are never removed.

    An article copied to many sites consists of such lines, so it would be removed from all of them. With
    ``spare_reprints``, all cross-site lines are removed only from *originals*: documents with enough original lines,
    meaning lines with no ``line_fingerprints`` hash on ``min_sites`` or more sites. The other documents are exact or
    edited reprints. Their lines are removed only if they also occur in originals on at least ``min_sites`` sites,
    as the notices around an article do.

    A null text has no lines and stays null; an empty text is one blank line. All rows with a null site count as one
    site. Each input row produces one output row, regardless of its id, text length or duplicates, and an empty
    input returns no rows. Existing columns with the output names are overwritten.
    """
    lines = F.split(col(text_column), "\n")
    line_hashes = F.transform(lines, _line_hash).alias("lines")
    with ScratchSpace(docs.sparkSession) as scratch:
        site_hash = F.xxhash64(col(site_column)).alias("site")
        hashed = scratch.pin(
            docs.select(*row_key(id_column, text_column), site_hash, line_hashes)
        )
        occurrences = hashed.select(
            *ROW_KEY, "site", F.posexplode("lines").alias("position", "line")
        ).dropna()
        find_cross_site = partial(
            _find_cross_site_lines,
            min_sites=min_sites,
            precision=sketch_precision,
            scratch=scratch,
        )
        removals = attach(
            occurrences, find_cross_site(occurrences), ["line"], "left_semi"
        )
        if spare_reprints:
            texts = docs.select(
                *row_key(id_column, text_column),
                site_hash,
                col(text_column).alias("text"),
            )
            removals = _exempt_reprints(
                scratch.pin(removals), texts, find_cross_site, scratch
            )
        results = pin(
            removals.groupBy(ROW_KEY).agg(
                F.sort_array(F.collect_set("position")).alias("positions")
            )
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        cleaned_text = F.array_join(
            _remove_at_positions(lines, result["positions"]), "\n"
        )
        return {
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint"),
            "n_removed": F.coalesce(F.array_size(result["positions"]), F.lit(0)).cast(
                "bigint"
            ),
            "kept_text": F.when(
                result["positions"].isNull(), col(text_column)
            ).otherwise(cleaned_text),
        }

    return join_results(docs, results, id_column, text_column, build_output_columns)


def _line_hash(line: Column) -> Column:
    content = F.btrim(line, F.lit(WHITESPACE.decode()))
    return let(content, lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)))


def _find_cross_site_lines(
    occurrences: DataFrame, min_sites: int, precision: int, scratch: ScratchSpace
) -> DataFrame:
    error_margin = math.ceil(
        min_sites * MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    )
    sketch = F.hll_sketch_agg("site", precision)
    estimates = occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(sketch).alias("sites")
    )
    candidates = scratch.pin(
        estimates.filter(F.col("sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("sites") >= min_sites + error_margin
    borderline = attach(
        occurrences.select("line", "site"),
        candidates.filter(~is_above_margin),
        ["line"],
        "left_semi",
    )
    exact_counts = borderline.groupBy("line").agg(
        F.count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.filter(F.col("sites") >= min_sites)
    return scratch.pin(
        candidates.filter(is_above_margin).unionByName(confirmed).select("line")
    )


def _exempt_reprints(
    removals: DataFrame,
    texts: DataFrame,
    find_cross_site: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    """Filter ``removals`` to lines in originals, plus lines in reprints that are also boilerplate among originals."""
    doc_keys = scratch.pin(removals.select(ROW_KEY).distinct())
    classified = scratch.pin(
        removals.join(
            _flag_originals(texts, doc_keys, find_cross_site, scratch), ROW_KEY
        )
    )
    original_shares = classified.groupBy("line").agg(
        F.avg(F.col("is_original").cast("int")).alias("share")
    )
    candidates = original_shares.filter(F.col("share") >= MIN_ORIGINAL_FRACTION)
    boilerplate = scratch.pin(
        candidates.join(find_cross_site(classified.filter("is_original")), "line")
    )
    return attach(classified, boilerplate, ["line"]).filter(
        "is_original OR share IS NOT NULL"
    )


def _flag_originals(
    texts: DataFrame,
    doc_keys: DataFrame,
    find_cross_site: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute ``is_original`` for each document in ``doc_keys`` from the site counts of its line fingerprints.

    Only the documents in ``doc_keys`` contribute to those counts.
    """
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("position", "text")
    lines = prefilter_by_keys(texts, doc_keys, ROW_KEY).select(
        *ROW_KEY, "site", exploded_lines
    )
    fingerprinted = with_struct_fields(lines, line_fingerprints(F.col("text"))).drop(
        "text"
    )
    hashes = (
        scratch.pin(fingerprinted.join(doc_keys, ROW_KEY))
        .withColumn("line", F.explode("marks"))
        .drop("marks")
    )
    flagged = attach(
        hashes,
        find_cross_site(hashes).withColumn("is_widespread", F.lit(True)),
        ["line"],
    )
    per_line = flagged.groupBy(*ROW_KEY, "position", "n_words").agg(
        (F.count("is_widespread") == 0).alias("is_own")
    )

    def word_share(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_words")).otherwise(0)) / F.sum(
            "n_words"
        )

    is_own = F.col("is_own")
    is_long = F.col("n_words") >= LONG_LINE_WORDS
    is_original = (word_share(is_own & is_long) >= OWN_SHARE_IN_LONG_LINES) | (
        word_share(is_own) >= OWN_SHARE
    )
    return per_line.groupBy(ROW_KEY).agg(is_original.alias("is_original"))


def _remove_at_positions(array: Column, positions: Column) -> Column:
    """Remove the elements at the sorted ``positions`` in linear time by concatenating the slices between them."""

    def split_at_positions(elements: Column) -> Column:
        lefts = F.array_prepend(positions, -1)
        rights = F.array_append(positions, F.size(elements))
        return F.zip_with(
            lefts,
            rights,
            lambda left, right: F.slice(elements, left + 2, right - left - 1),
        )

    return F.flatten(let(array, split_at_positions))
