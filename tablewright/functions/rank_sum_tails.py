"""Column function for Mann-Whitney U p-values: exact given the tie group sizes, otherwise a normal approximation."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions import p_values
from tablewright.functions.p_values import normal_tail, p_value

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(p_values)

_P_VALUE_FIELDS = ("p_two_sided", "p_greater", "p_less")


def rank_sum_p_values(
    n0: Column, n1: Column, u: Column, cubes: Column, ties: Column
) -> Column:
    """Return a struct of ``p_two_sided``, ``p_greater`` and ``p_less``.

    The p-values are exact when ``ties`` lists the row count of each distinct value, in ascending value order. When it
    is null, they use the normal approximation with a tie correction from ``cubes``, the sum of the cubed counts.
    """
    return F.arrow_udf(
        _compute_p_values_batch, ", ".join(f"{name} double" for name in _P_VALUE_FIELDS)
    )(n0, n1, u, cubes, ties)


def exact_tail_probabilities(
    n0: int, u: float, ties: Sequence[int]
) -> tuple[float, float]:
    """Return P(U >= u) and P(U <= u) over all ways of assigning ``n0`` rows to group 0."""
    n1 = sum(ties) - n0
    if n0 > n1:
        return exact_tail_probabilities(n1, n0 * n1 - u, ties)[::-1]
    if 2 * u > n0 * n1:
        return exact_tail_probabilities(n0, n0 * n1 - u, ties[::-1])[::-1]

    # Doubling the zero-based ranks makes every midrank an integer. Rank sums above the observed one are not needed.
    observed_sum = round(2 * u) + n0 * (n0 - 1)
    ranks = np.repeat(2 * np.cumsum(ties) - np.asarray(ties) - 1, ties)
    subset_counts = np.zeros((n0 + 1, observed_sum + 1))
    subset_counts[0, 0] = 1
    for rank in ranks[ranks <= observed_sum]:
        subset_counts[1:, rank:] += subset_counts[:-1, : observed_sum + 1 - rank]
    pmf = subset_counts[n0] / float(math.comb(n0 + n1, n0))
    return 1 - pmf[:-1].sum(), min(1.0, pmf.sum())


def _compute_p_values_batch(*columns: pa.Array) -> pa.Array:
    results = map(_compute_p_values, *(column.to_pylist() for column in columns))
    return pa.array(
        list(results), pa.struct([(name, pa.float64()) for name in _P_VALUE_FIELDS])
    )


def _compute_p_values(
    n0: int, n1: int, u: float, cubes: float, ties: Sequence[int] | None
) -> tuple[float, float, float] | None:
    n = n0 + n1
    is_constant = cubes > (n - 0.5) ** 3
    if not n0 or not n1 or (is_constant and not ties):
        return None
    if ties:
        p_greater, p_less = exact_tail_probabilities(n0, u, ties)
    else:
        centered_u = u - n0 * n1 / 2
        stddev = math.sqrt(n0 * n1 * (n**3 - cubes) / (12 * n * (n - 1)))
        p_greater, p_less = (
            p_value(normal_tail, (delta - 0.5) / stddev)
            for delta in (centered_u, -centered_u)
        )
    return min(1.0, 2 * min(p_greater, p_less)), p_greater, p_less
