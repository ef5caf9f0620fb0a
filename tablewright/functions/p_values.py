"""Tail probabilities for the significance tests.

Spark SQL has no error or gamma function, so Spark aggregates the data to one statistic per test and these
functions convert that statistic to a p-value. Section numbers refer to the NIST Digital Library of
Mathematical Functions.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Callable, Iterable

MIN_P_VALUE = 1e-300
_CONVERGENCE_TOLERANCE = 1e-15
_NORMAL_APPROX_MIN_DOF = 100_000


def p_value(tail_fn: Callable[..., float], *args: float | None) -> float | None:
    """Evaluate a tail function. Return ``None`` if any argument is ``None``, and 0 below ``MIN_P_VALUE``."""
    if None in args:
        return None
    p = tail_fn(*args)
    return p if p >= MIN_P_VALUE else 0.0


def normal_tail(z: float) -> float:
    """Return P(Z > z) for a standard normal Z."""
    return math.erfc(z / math.sqrt(2)) / 2


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return P(X > statistic) using the incomplete gamma function's series (8.7.1) or continued fraction (8.9.2)."""
    if dof == 0 or statistic <= 0:
        return 1.0
    a, x = dof / 2, statistic / 2
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x > a + 1:
        terms = ((i * (a - i), x - a + 2 * i + 1) for i in itertools.count(1))
        return scale / _continued_fraction(x - a + 1, terms)
    series = itertools.accumulate(
        itertools.count(1), lambda term, i: term * x / (a + i), initial=1.0
    )
    return 1 - scale / a * math.fsum(
        itertools.takewhile(lambda term: term > _CONVERGENCE_TOLERANCE**2, series)
    )


def correlation_tail(rho: float, dof: int) -> float:
    """Return P(|T| > |t|) for Student's t = rho * sqrt(dof / (1 - rho^2))."""
    return _two_sided_t_tail(rho * rho, (1 - rho) * (1 + rho), dof)


def student_tail(t: float, dof: float) -> float:
    """Return P(|T| > |t|) for Student's T. The degrees of freedom may be fractional."""
    return _two_sided_t_tail(t * t / (t * t + dof), dof / (t * t + dof), dof)


def _two_sided_t_tail(explained: float, unexplained: float, dof: float) -> float:
    """Return the two-sided t tail from t^2 / (t^2 + dof) and its complement, passed separately to keep precision."""
    if unexplained <= 0:
        return 0.0
    if explained == 0:
        return 1.0
    if dof > _NORMAL_APPROX_MIN_DOF:
        # Use Hill's normalizing expansion (1970), since log-gamma differences lose precision at large dof.
        a = dof - 0.5
        y = a * math.log1p(explained / unexplained)
        return 2 * normal_tail(math.sqrt(y) * (1 + (y + 3) / (48 * a * a)))
    if explained < 3 / (dof + 5):
        return 1 - _incomplete_beta(explained, 0.5, dof / 2)
    return _incomplete_beta(unexplained, dof / 2, 0.5)


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularized I_x(a, b) by its continued fraction (8.17.22), which converges fast below the mean."""

    def numerator(i: int) -> float:
        m = i // 2
        factor = -(a + m) * (a + b + m) if i % 2 else m * (b - m)
        return factor * x / ((a + i - 1) * (a + i))

    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    scale = math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a
    return scale / _continued_fraction(
        1.0, ((numerator(i), 1.0) for i in itertools.count(1))
    )


def _continued_fraction(b0: float, terms: Iterable[tuple[float, float]]) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` using Lentz's method."""
    value, c, d = b0, b0, 0.0
    for a, b in terms:
        c = (b + a / c) or sys.float_info.min
        d = 1 / ((b + a * d) or sys.float_info.min)
        value *= c * d
        if not abs(c * d - 1) > _CONVERGENCE_TOLERANCE:
            break
    return value
