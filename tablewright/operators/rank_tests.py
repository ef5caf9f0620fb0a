"""Significance tests on ranks.

Rows are first counted per distinct value, so a value that a third of the table shares is ranked as
one row. All variables of a call go through the same jobs, which end in one row per variable.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, number, require_columns
from tablewright.functions.p_values import correlation_tail, normal_tail, p_value
from tablewright.functions.predicates import all_not_missing
from tablewright.operators.joins import attach
from tablewright.operators.ranking import (
    RankSums,
    centered_rank,
    compute_rank_sums,
    with_running_totals,
)
from tablewright.operators.reshape import NAME, COLUMN_INDEX, VALUE
from tablewright.sources.scratch import ScratchSpace, create_literal_df

_MANN_WHITNEY_SCHEMA = f"{NAME} string, n0 bigint, n1 bigint, u double, p_two_sided double, p_greater double, p_less double"
_SPEARMAN_SCHEMA = f"{NAME} string, n bigint, rho double, p_value double"


def mann_whitney(df: DataFrame, measure: str, flags: Sequence[str]) -> DataFrame:
    """Test whether the measure differs between the rows with flag 0 and those with flag 1.

    Rows with any other flag value are ignored. Per flag (``column_name``) this gives the sizes ``n0`` and
    ``n1`` and ``u``, the number of pairs in which side 0 is greater, ties counting half. ``p_two_sided``,
    ``p_greater`` and ``p_less`` use the normal approximation with tie and continuity corrections.
    """
    places = range(len(flags))
    ties = [F.expr(f"count_if(x{place} IN (0, 1)) AS ties{place}") for place in places]
    on_first_side = [
        F.expr(f"count_if(x{place} = 0) AS first{place}") for place in places
    ]
    counts = (
        _select_indexed_columns(df, flags, measure)
        .groupBy("target")
        .agg(*ties, *on_first_side)
    )
    # A row scores 1 on side 0 and nothing on side 1, so the scores are their own squares.
    sums = compute_rank_sums(
        counts,
        "target",
        [(f"ties{place}", f"first{place}", f"first{place}") for place in places],
    )
    tests = [
        (flag, *_rank_sum_test(sums[(place,)])) for place, flag in enumerate(flags)
    ]
    return create_literal_df(df.sparkSession, tests, _MANN_WHITNEY_SCHEMA)


def spearman(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """The rank correlation ``rho`` of each column with the target, its ``n`` and two-sided ``p_value``.

    Each column is ranked, together with the target, over the rows where both are present. Only the target's
    ranks go back to the rows. They are then summed per value of the column, and those values are ranked.
    The input is read once.
    """
    with ScratchSpace(df.sparkSession) as scratch:
        pairs = _with_target_ranks(
            scratch.pin(_select_indexed_columns(df, columns, target)), scratch
        )
        per_value = pairs.groupBy(COLUMN_INDEX, VALUE).agg(
            F.count("*").alias("ties"),
            F.sum("y").alias("y"),
            F.sum(col("y") * col("y")).alias("yy"),
        )
        sums = compute_rank_sums(
            per_value, VALUE, [("ties", "y", "yy")], by=[COLUMN_INDEX]
        )
    tests = [
        (name, *_correlation_test(sums[place, 0])) for place, name in enumerate(columns)
    ]
    return create_literal_df(df.sparkSession, tests, _SPEARMAN_SCHEMA)


def _select_indexed_columns(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """The rows that have a target, as the doubles ``target``, ``x0``, ``x1`` and so on."""
    require_columns(df, columns)
    rows = df.filter(all_not_missing(df, [target])).select(
        number(target), *map(number, columns)
    )
    return rows.toDF("target", *(f"x{place}" for place in range(len(columns))))


def _with_target_ranks(rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """The present values in long form, each beside ``y``: its target's centered rank among that column's rows."""
    places = range(len(rows.columns) - 1)
    counts = rows.groupBy("target").agg(
        *(F.expr(f"count(x{place}) AS ties{place}") for place in places)
    )
    weights = counts.columns[1:]
    ranks = with_running_totals(counts, "target", weights, scratch).select(
        "target", *map(centered_rank, weights)
    )
    ranked = attach(
        rows,
        ranks.toDF("target", *(f"y{place}" for place in places)),
        ["target"],
        "inner",
    )

    stacked = ", ".join(f"{place}, x{place}, y{place}" for place in places)
    return ranked.selectExpr(
        f"stack({len(places)}, {stacked}) AS ({COLUMN_INDEX}, {VALUE}, y)"
    ).filter(F.isnotnull(VALUE))


def _rank_sum_test(sums: RankSums) -> tuple:
    n0 = int(sums.scores)
    n1 = sums.n - n0
    if n0 == 0 or n1 == 0:
        return n0, n1, None, None, None, None
    excess = sums.products
    u = n0 * n1 / 2 + excess
    deviation = math.sqrt(n0 * n1 / (sums.n * (sums.n - 1)) * sums.squared_ranks)
    if deviation == 0:
        return n0, n1, u, None, None, None
    greater, less = (
        p_value(normal_tail, (shift - 0.5) / deviation) for shift in (excess, -excess)
    )
    return n0, n1, u, min(1.0, 2 * min(greater, less)), greater, less


def _correlation_test(sums: RankSums) -> tuple:
    scale = math.sqrt(sums.squared_ranks * sums.squared_scores)
    if scale == 0:
        return sums.n, None, None
    rho = max(-1.0, min(1.0, sums.products / scale))
    return (
        sums.n,
        rho,
        p_value(correlation_tail, rho, sums.n - 2) if sums.n > 2 else None,
    )
