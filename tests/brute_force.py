"""Brute-force reference implementations of the statistics, written directly from their definitions."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd


def upper_tail(log_density, lower_bound: float) -> float:
    """Integrate a density from ``lower_bound`` to infinity using double-exponential quadrature."""
    t = np.linspace(-5, 5, 40_001)
    offsets = np.exp(np.pi / 2 * np.sinh(t))
    area = np.sum(
        np.exp(log_density(lower_bound + offsets)) * offsets * np.pi / 2 * np.cosh(t)
    ) * (t[1] - t[0])
    return float(area) if area >= 1e-300 else 0.0


def normal_tail(z: float) -> float:
    return upper_tail(lambda x: -x * x / 2 - math.log(2 * math.pi) / 2, z)


def chi_square_tail(statistic: float, dof: int) -> float:
    a = dof / 2
    return upper_tail(lambda x: (a - 1) * np.log(x) - x - math.lgamma(a), statistic / 2)


def correlation_tail(rho: float, dof: int) -> float:
    log_normalizer = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    t = abs(rho) * math.sqrt(dof / (1 - rho * rho))
    return 2 * upper_tail(
        lambda x: log_normalizer - (dof + 1) / 2 * np.log1p(x * x / dof), t
    )


def expected_counts(observed: pd.DataFrame) -> pd.DataFrame:
    marginal_products = np.outer(observed.sum(axis=1), observed.sum(axis=0))
    return pd.DataFrame(
        marginal_products / observed.to_numpy().sum(), observed.index, observed.columns
    )


def chi_square(rows: pd.Series, columns: pd.Series) -> tuple[int, float, int, float]:
    """Return ``n``, the chi-square statistic, degrees of freedom and p-value from the dense contingency table."""
    observed = pd.crosstab(rows, columns)
    expected = expected_counts(observed)
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    deviations = ((observed - expected).abs() - (0.5 if dof == 1 else 0)).clip(lower=0)
    statistic = float((deviations**2 / expected).to_numpy().sum())
    return (
        int(observed.to_numpy().sum()),
        statistic,
        dof,
        chi_square_tail(statistic, dof) if dof else 1.0,
    )


def mann_whitney(
    x: pd.Series, y: pd.Series
) -> tuple[int, int, float, float, float, float]:
    """Return both sample sizes, ``u`` from pairwise comparisons, and the two-sided, greater and less p-values."""
    n0, n1, n = len(x), len(y), len(x) + len(y)
    u = float((np.sign(np.subtract.outer(x.to_numpy(), y.to_numpy())) + 1).sum() / 2)
    tie_term = sum(t**3 - t for t in Counter([*x, *y]).values())
    sigma = math.sqrt(n0 * n1 / 12 * (n + 1 - tie_term / (n * (n - 1))))
    p_greater = normal_tail((u - n0 * n1 / 2 - 0.5) / sigma)
    p_less = normal_tail((n0 * n1 / 2 - u - 0.5) / sigma)
    return n0, n1, u, min(1.0, 2 * min(p_greater, p_less)), p_greater, p_less


def spearman(x: pd.Series, y: pd.Series) -> tuple[int, float, float]:
    """Return ``n``, Spearman's rho (using average ranks for ties) and its p-value."""
    ranks = pd.DataFrame({"x": x, "y": y}).dropna().rank()
    rho = float(ranks.x.corr(ranks.y))
    return len(ranks), rho, correlation_tail(rho, len(ranks) - 2)


def standardize(df: pd.DataFrame, train_df: pd.DataFrame | None = None) -> np.ndarray:
    train_df = df if train_df is None else train_df
    return ((df - train_df.mean()) / train_df.std(ddof=0).replace(0, 1)).to_numpy(float)


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - np.asarray(centers, float)[None, :, :]) ** 2).sum(
        axis=2
    )


def lloyd_kmeans(
    points: np.ndarray, init, tolerance: float, counts: np.ndarray | None = None
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm from the centers in ``init`` and return the final centers and the iteration count."""
    centers, weights = np.array(init, float), (
        np.ones(len(points)) if counts is None else counts
    )
    for iteration in range(1, 301):
        labels = squared_distances(points, centers).argmin(axis=1)
        cluster_weights = (
            weights * (labels == cluster) for cluster in range(len(centers))
        )
        updated = np.array(
            [
                w @ points / w.sum() if w.any() else center
                for w, center in zip(cluster_weights, centers)
            ]
        )
        center_shift, centers = ((updated - centers) ** 2).sum(), updated
        if center_shift <= tolerance:
            break
    return centers, iteration


def best_inertia(points: np.ndarray, k: int, starts: int = 25) -> float:
    """Return the lowest inertia over ``starts`` randomly initialized k-means runs."""
    rng, (unique_points, counts) = np.random.default_rng(0), np.unique(
        points, axis=0, return_counts=True
    )
    runs = (
        lloyd_kmeans(
            unique_points, rng.choice(unique_points, k, replace=False), 0, counts
        )[0]
        for _ in range(starts)
    )
    return min(
        float(squared_distances(points, centers).min(axis=1).sum()) for centers in runs
    )


def expected_split_sizes(n: int, by_train_share: bool) -> dict[str, int]:
    """Return the expected row count of each non-empty split."""
    test = math.ceil(0.2 * n)
    train = (
        math.floor(0.7 * (n - test))
        if by_train_share
        else n - test - math.ceil(0.3 * (n - test))
    )
    return {
        name: size
        for name, size in {
            "train": train,
            "validate": n - test - train,
            "test": test,
        }.items()
        if size
    }
