"""Compute order statistics (the values at given ranks) without sorting the data.

Uses iterative histogram refinement, so only aggregated counts are shuffled:

1. Bucket the values into narrow bands by magnitude. Cumulative counts identify the bands containing a target rank.
2. While such a span is still large, subdivide it into finer buckets (slots), and keep those containing
   a target rank as the next spans.
3. Count the distinct values in the remaining spans and look up the target ranks.

This takes two scans for up to a few million values per group, plus one for each further factor of 4096.
The cumulative count window is bounded regardless of group size: all doubles fit in about half a million bands.

Each span is one row describing ``_size`` values from ``_low`` to ``_high``, with starting rank ``_start``
and target ranks ``_ranks``. A span is unresolved while it contains more than one distinct value. A span
with a single distinct value is resolved immediately, regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import cols, quoted
from tablewright.operators.joins import attach
from tablewright.operators.reshape import (
    COLUMN_INDEX,
    VALUE,
    column_name_from_index,
    pad_with_null_rows,
)
from tablewright.sources.scratch import pin, materialize_summary

# Values fall in the same band if they are equal when rounded to this many significant bits.
BAND_BITS = 8
SLOTS_PER_SPAN = 4096
# Maximum row count at which a span's distinct values are sorted in a single task.
SORTABLE_ROWS = 100_000

# Veltkamp splitting rounds using basic arithmetic, which is much cheaper than a logarithm. The value is scaled
# down first so that the product cannot overflow. The band is monotonically non-decreasing in the value.
_SCALED = f"double({VALUE}) * {2.0 ** (BAND_BITS - 54)}D"
_STRETCHED = f"{_SCALED} * {2 ** (53 - BAND_BITS) + 1}D"
_BAND_SQL = f"coalesce(nanvl({_STRETCHED} - ({_STRETCHED} - {_SCALED}), {_SCALED}), 0D) AS _band"
_SPAN_STATS_SQL = (
    f"count({VALUE}) AS _size",
    f"min({VALUE}) AS _low",
    f"max({VALUE}) AS _high",
)
_IS_UNRESOLVED = "_low < _high"


def values_at_ranks(
    df: DataFrame, columns: Mapping[str, str], ranks_sql: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the values at zero-based ranks per group and column. Null keys form a group; null values are ignored.

    ``columns`` maps each name to a deterministic SQL expression yielding doubles without NaN, or integers
    in all columns. ``ranks_sql`` is a SQL array expression in terms of ``n``, the number of values.
    The result has the ``by`` columns, ``column_name``, ``n`` (possibly 0) and the map ``value_at``. The first scan also
    computes the struct ``moments``: ``mean``, sample standard deviation ``std``, ``min_value`` and ``max_value``.
    """
    keys, pending_exprs = [*by, COLUMN_INDEX], dict(enumerate(columns.values()))
    long_df = _melt_with_bands(df, pending_exprs, by)
    buckets_df = _aggregate_bands(
        (
            long_df
            if by
            else pad_with_null_rows(long_df.filter(F.isnotnull(VALUE)), list(columns))
        ),
        keys,
        ranks_sql,
    )
    while True:
        spans = materialize_summary(_select_target_spans(buckets_df, keys))
        max_sizes = _get_max_unresolved_span_sizes(spans)
        pending_exprs = {i: pending_exprs[i] for i in max_sizes}
        buckets_df = (
            _subdivide_spans(spans, _melt_with_bands(df, pending_exprs, by), keys)
            if pending_exprs
            else spans
        )
        if max(max_sizes.values(), default=0) <= SORTABLE_ROWS:
            break

    resolved_df = _select_target_spans(buckets_df.repartition(*cols(keys)), keys)
    value_at = F.expr(
        "map_from_entries(flatten(collect_list(transform(_ranks, r -> struct(r, _low))))) AS value_at"
    )
    return (
        resolved_df.groupBy(*cols(keys), "n", "moments")
        .agg(column_name_from_index(list(columns)), value_at)
        .drop(COLUMN_INDEX)
    )


def _melt_with_bands(
    df: DataFrame, exprs_by_index: Mapping[int, str], by: Sequence[str]
) -> DataFrame:
    """Unpivot the column expressions to long format and add each value's ``_band``."""
    long_df = df.selectExpr(
        *map(quoted, by),
        f"posexplode(array({', '.join(exprs_by_index.values())})) AS (_nth, {VALUE})",
    )
    index_sql = f"array({', '.join(map(str, exprs_by_index))})[_nth] AS {COLUMN_INDEX}"
    return long_df.selectExpr(*map(quoted, by), index_sql, VALUE, _BAND_SQL)


def _aggregate_bands(
    values: DataFrame, keys: Sequence[str], ranks_sql: str
) -> DataFrame:
    """Build the initial buckets, one per band, treating each group as a single span."""
    agg_exprs = (
        *_SPAN_STATS_SQL,
        f"avg({VALUE}) AS _mean",
        f"var_pop({VALUE}) AS _variance",
    )
    bands_df = values.groupBy(*cols(keys), "_band").agg(*map(F.expr, agg_exprs))
    window_sql = f"OVER ({_partition_by(keys)})"
    totals_df = bands_df.selectExpr(
        "*", f"sum(_size) {window_sql} AS n", f"sum(_size * _mean) {window_sql} AS _sum"
    )
    sum_squares_sql = (
        f"sum(_size * (_variance + pow(_mean - try_divide(_sum, n), 2))) {window_sql}"
    )
    moments_sql = f"""struct(
        try_divide(_sum, n) AS mean, sqrt(try_divide({sum_squares_sql}, n - 1)) AS std,
        min(_low) {window_sql} AS min_value, max(_high) {window_sql} AS max_value
    ) AS moments"""
    buckets_df = totals_df.selectExpr(
        "*", moments_sql, "0L AS _start", f"array_distinct({ranks_sql}) AS _ranks"
    )
    return buckets_df.drop("_mean", "_variance", "_sum")


def _select_target_spans(buckets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive each bucket's ``_start`` and ``_ranks`` from its parent span, and keep buckets with a target rank.

    A group with no values keeps its single empty bucket.
    """
    offset_sql = (
        f"sum(_size) OVER ({_partition_by([*keys, '_start'])} ORDER BY _low) - _size"
    )
    offset_df = buckets_df.withColumn("_start", F.expr(f"_start + {offset_sql}"))
    spans = offset_df.withColumn(
        "_ranks", F.expr("filter(_ranks, r -> r >= _start AND r < _start + _size)")
    )
    return spans.filter("array_size(_ranks) > 0 OR n = 0")


def _get_max_unresolved_span_sizes(spans: DataFrame) -> dict[int, int]:
    """Return the largest unresolved span size by column index. Omitted columns need no further scans."""
    sizes_df = spans.filter(_IS_UNRESOLVED).select(COLUMN_INDEX, "_size")
    return dict(
        sorted(
            (
                sizes_df
                if spans.isLocal()
                else sizes_df.groupBy(COLUMN_INDEX).max("_size")
            ).collect()
        )
    )


def _subdivide_spans(
    spans: DataFrame, values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split large unresolved spans into equal-width buckets, and small ones into their distinct values."""
    # Materialize the few unresolved spans of a skewed group separately from the many resolved ones,
    # so that they can still be broadcast.
    unresolved_df = (
        spans.filter(_IS_UNRESOLVED)
        if spans.isLocal()
        else pin(spans.filter(_IS_UNRESOLVED))
    )
    bounds_df = unresolved_df.select(
        *cols(keys), "_band", "_start", "_size", "_low", "_high"
    )
    candidates_df = attach(
        values, bounds_df, [*keys, "_band"], "inner", match_nulls=len(keys) > 1
    )
    in_range_df = candidates_df.filter(f"{VALUE} BETWEEN _low AND _high")
    slot_sql = f"IF(_size <= {SORTABLE_ROWS}, {VALUE}, floor(({VALUE} - _low) / (_high - _low) * {SLOTS_PER_SPAN}))"
    slots_df = in_range_df.groupBy(
        *cols(keys), "_start", F.expr(f"{slot_sql} AS _slot")
    ).agg(*map(F.expr, _SPAN_STATS_SQL))
    # Join the span's wide columns after aggregating, to avoid copying them onto every value.
    metadata_df = unresolved_df.drop("_size", "_low", "_high")
    buckets_df = attach(
        slots_df.drop("_slot"),
        metadata_df,
        [*keys, "_start"],
        "inner",
        match_nulls=True,
        hot_keys_from=bounds_df,
    )
    return buckets_df.unionByName(spans.filter(f"({_IS_UNRESOLVED}) IS NOT TRUE"))


def _partition_by(columns: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(map(quoted, columns))}"
