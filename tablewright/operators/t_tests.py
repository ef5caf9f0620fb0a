"""Welch's t-test for the equality of two group means, without assuming equal variances."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablewright.functions.columns import number, require_columns
from tablewright.functions.p_values import p_value, student_tail
from tablewright.operators.describe import moments
from tablewright.operators.reshape import NAME
from tablewright.sources.scratch import create_literal_df

_SCHEMA = f"""
    {NAME} string, n0 bigint, n1 bigint, mean0 double, mean1 double, std0 double, std1 double,
    t double, dof double, p_value double
"""


def welch_test(df: DataFrame, measure: str, flags: Sequence[str]) -> DataFrame:
    """Compare the mean of ``measure`` between rows with flag 0 and rows with flag 1, for all flags in one pass.

    Returns each group's count, mean and sample standard deviation, plus ``t``, ``dof`` and the two-sided ``p_value``.
    The last three are null if either group has fewer than two rows or both have zero variance. Rows with any other
    flag value are ignored.
    """
    require_columns(df, [measure, *flags])
    group_cols = [
        F.when(number(flag) == flag_value, number(measure))
        for flag in flags
        for flag_value in (0, 1)
    ]
    aliases = [f"side{index}" for index in range(len(group_cols))]
    stats_by_alias = {
        row[NAME]: row
        for row in moments(df.select(group_cols).toDF(*aliases), aliases).collect()
    }
    group_stats = [stats_by_alias[alias] for alias in aliases]
    pairs = zip(flags, group_stats[0::2], group_stats[1::2])
    results = [
        (flag, a.n, b.n, a.mean, b.mean, a.std, b.std, *_compute_welch_statistics(a, b))
        for flag, a, b in pairs
    ]
    return create_literal_df(df.sparkSession, results, _SCHEMA)


def _compute_welch_statistics(
    group_a: Row, group_b: Row
) -> tuple[float | None, float | None, float | None]:
    if min(group_a.n, group_b.n) < 2 or group_a.std == group_b.std == 0:
        return None, None, None
    std_errors = [group.std / math.sqrt(group.n) for group in (group_a, group_b)]
    combined_se = math.hypot(*std_errors)
    t = (group_a.mean - group_b.mean) / combined_se
    dof = 1 / sum(
        (se / combined_se) ** 4 / (group.n - 1)
        for se, group in zip(std_errors, (group_a, group_b))
    )
    return t, dof, p_value(student_tail, t, dof)
