"""Euclidean k-means over all rows of a table.

In each iteration of Lloyd's algorithm, every task computes partial sums per nearest center, Spark aggregates
them, and the centers are updated. Multiple models share one pass, so a sweep over k takes no more passes than
its slowest fit. Iterations read cells of nearby points and only unpack cells that cross a cluster boundary.

Initialization uses k-means|| (Bahmani et al., 2012): a few passes sample candidates from all rows, and one
more weights each candidate by the rows nearest to it. Every restart reduces the candidates to k centers. The
restarts are then ranked by their cost on all rows, and the best one is run to convergence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import cols, double_sql, number, quoted
from tablewright.functions.predicates import all_not_missing
from tablewright.functions.scalars import to_unit_interval
from tablewright.operators.joins import join_on
from tablewright.operators.kmeans_cells import CELL_SCHEMA, cell_pulls, into_cells
from tablewright.operators.kmeans_tasks import (
    CANDIDATE_SCHEMA,
    CENTER_UPDATE_SCHEMA,
    SILHOUETTE_SCHEMA,
    center_pulls,
    cluster_candidates,
    draw_candidates,
    silhouette_sums,
)
from tablewright.sources.scratch import create_literal_df

CLUSTER = "cluster"

DEFAULT_SEED = 123
RESTARTS = 16
MAX_ITERATIONS = 300
# Convergence threshold on the sum of squared center shifts, for features with unit variance.
TOLERANCE = 1e-4
# Each k-means|| round samples OVERSAMPLING_FACTOR candidates per cluster. The first round samples by weight only.
INIT_ROUNDS = 3
OVERSAMPLING_FACTOR = 16
POINTS_PER_TASK = 100_000


@dataclass(frozen=True)
class KMeansModel:
    """Cluster centers, indexed from 0. A model fitted on empty input has no centers."""

    features: list[str]
    centers: list[list[float]]
    iterations: int = 0

    def __post_init__(self) -> None:
        if any(len(center) != len(self.features) for center in self.centers):
            raise ValueError("Every center needs one coordinate per feature")

    def transform(
        self, df: DataFrame, output_col: str = CLUSTER, distance: str | None = None
    ) -> DataFrame:
        """Add the index of the nearest center and, if ``distance`` names a column, the squared distance to it.

        Ties go to the lowest index. Both columns are null for rows with a missing feature. Supports streaming input.
        """
        distances_df = df.withColumn("_distances", self.squared_distances())
        new_columns = {
            output_col: F.expr(
                "CAST(array_position(_distances, array_min(_distances)) - 1 AS INT)"
            )
        }
        if distance:
            new_columns[distance] = F.array_min("_distances")
        return distances_df.withColumns(new_columns).drop("_distances")

    def squared_distances(self) -> Column:
        """Return an array of a row's squared distances to each center, all null if a feature is missing."""
        # Represent null as NaN during the arithmetic to keep null checks out of the generated code.
        feature_exprs = [
            f"coalesce(double({quoted(name)}), double('NaN'))" for name in self.features
        ]

        def squared_distance_sql(center: Sequence[float]) -> str:
            diffs = (
                f"({expr} - {double_sql(coord)})"
                for expr, coord in zip(feature_exprs, center)
            )
            return f"nanvl({' + '.join(f'{diff} * {diff}' for diff in diffs)}, NULL)"

        return F.expr(
            f"CAST(array({', '.join(map(squared_distance_sql, self.centers))}) AS ARRAY<DOUBLE>)"
        )

    def centers_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster``, with its center's coordinates in columns named after the features."""
        schema = ", ".join(
            [f"{CLUSTER} int", *(f"{quoted(name)} double" for name in self.features)]
        )
        return create_literal_df(
            spark,
            ([cluster, *center] for cluster, center in enumerate(self.centers)),
            schema,
        )

    def profile(self, df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Return each cluster's center, ``members``, ``inertia`` and ``mean_<column>``, including empty clusters."""
        grouped = self.transform(df, distance="_distance").groupBy(CLUSTER)
        mean_cols = [F.avg(number(name)).alias(f"mean_{name}") for name in columns]
        stats_df = grouped.agg(
            F.count("*").alias("members"),
            F.sum("_distance").alias("inertia"),
            *mean_cols,
        )
        # Use a null-safe join: plain equality would make Spark recompute every row's cluster to filter out null keys.
        centers_df = self.centers_table(df.sparkSession)
        profile_df = join_on(
            centers_df, F.broadcast(stats_df), [CLUSTER], "left", match_nulls=True
        )
        return profile_df.fillna(0, ["members", "inertia"])


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = DEFAULT_SEED,
    merge_equal: bool = True,
) -> KMeansModel:
    """Fit ``k`` centers to the rows with no missing features."""
    return sweep_kmeans(df, features, [k], seed, merge_equal=merge_equal)[k]


def sweep_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k_values: Iterable[int],
    seed: int = DEFAULT_SEED,
    restarts: int = RESTARTS,
    draw_by: Sequence[str] | None = None,
    merge_equal: bool = True,
) -> dict[int, KMeansModel]:
    """Fit one model per value of k, sharing the passes over the data.

    Candidates are sampled by a hash of the features. The last digits of recomputed scaled features can differ
    between runs, so pass the unscaled columns as ``draw_by`` to keep the fit reproducible.

    ``merge_equal`` collapses duplicate points into one weighted point, at the cost of one shuffle. This speeds up
    every pass over low-cardinality features, such as ages and scores. Disable it for high-cardinality features,
    such as coordinates.
    """
    k_values = sorted(set(k_values))
    if not k_values or k_values[0] < 1 or restarts < 1:
        raise ValueError("Ask for at least one cluster and one start")
    sampling_hash = F.xxhash64(F.lit(seed).cast("bigint"), *cols(draw_by or features))
    with _cache_weighted_points(df, features, sampling_hash, merge_equal) as points_df:
        sampled_points = _sample_candidates(
            points_df, len(features), OVERSAMPLING_FACTOR * k_values[-1]
        )
        if not len(sampled_points):
            return {k: KMeansModel(list(features), []) for k in k_values}
        [candidates] = _compute_iteration_stats(points_df, [sampled_points])
        trials = _compute_iteration_stats(
            points_df,
            [
                centers
                for k in k_values
                for centers in _generate_initial_centers(candidates, k, seed, restarts)
            ],
        )
        best_trials = {
            k: min(
                (trial for trial in trials if len(trial.centers) == k),
                key=_IterationStats.cost,
            )
            for k in k_values
        }
        initial_states = {
            k: _InitialState(trial.centers, _scale_tolerance(candidates, trial.cost()))
            for k, trial in best_trials.items()
        }
        return _run_lloyd(points_df, features, initial_states, MAX_ITERATIONS)


def fit_kmeans_from_centers(
    df: DataFrame,
    initial_model: KMeansModel,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    merge_equal: bool = True,
) -> KMeansModel:
    """Run Lloyd's algorithm from the given centers, so that other tools can reproduce the result.

    Converges at the first iteration whose squared center shifts sum to at most ``tolerance``. Cluster indices
    are preserved, and an empty cluster keeps its center.
    """
    with _cache_weighted_points(
        df, initial_model.features, F.lit(0), merge_equal
    ) as points_df:
        return _run_lloyd(
            points_df,
            initial_model.features,
            {0: _InitialState(initial_model.centers, tolerance)},
            max_iterations,
        )[0]


def inertia_curve(df: DataFrame, models: Mapping[int, KMeansModel]) -> DataFrame:
    """Return, per ``k``, the count ``n`` of complete rows and their ``inertia`` (within-cluster sum of squares)."""
    costs = {k: F.array_min(model.squared_distances()) for k, model in models.items()}
    curve_points = [
        F.struct(F.lit(k), F.count(cost), F.coalesce(F.sum(cost), F.lit(0.0)))
        for k, cost in costs.items()
    ]
    return df.agg(F.array(*curve_points).alias("curve")).select(
        F.inline("curve").alias("k", "n", "inertia")
    )


def compute_silhouette_scores(
    df: DataFrame, models: Mapping[int, KMeansModel], merge_equal: bool = True
) -> DataFrame:
    """Compute exact silhouette scores, from -1 to 1, for each model without computing pairwise distances.

    A row's silhouette is ``(b - a) / max(a, b)``, where ``a`` is its mean squared distance to the other members of its
    cluster, and ``b`` is the smallest such mean for any other cluster (Rousseeuw, 1987). It is 0 if either is undefined.
    All models must use the same features. They share two passes over the ``n`` rows with no missing features.

    Returns one row per ``k`` and ``cluster`` with its center, its ``members`` count, their mean ``cluster_silhouette``,
    and the mean ``silhouette`` over all rows. Empty input produces an empty result.
    """
    features = next(iter(models.values())).features
    centers = {
        k: np.array(model.centers, float)
        for k, model in models.items()
        if model.centers
    }
    rows = []
    if centers:
        with _cache_weighted_points(df, features, F.lit(0), merge_equal) as points_df:
            cluster_stats = dict(
                zip(
                    centers, _compute_iteration_stats(points_df, list(centers.values()))
                )
            )
            score_partition = partial(
                silhouette_sums, {k: (centers[k], *cluster_stats[k]) for k in centers}
            )
            sums_df = (
                points_df.drop("draw")
                .mapInArrow(score_partition, SILHOUETTE_SCHEMA)
                .groupBy("model", CLUSTER)
                .sum("total")
            )
            totals = {(k, cluster): total for k, cluster, total in sums_df.collect()}
        rows = [
            row
            for k in centers
            for row in _silhouette_rows(k, centers[k], cluster_stats[k].weights, totals)
        ]
    center_ddl = ", ".join(f"{quoted(name)} double" for name in features)
    schema = f"k int, {CLUSTER} int, n bigint, {center_ddl}, members bigint, cluster_silhouette double, silhouette double"
    return create_literal_df(df.sparkSession, rows, schema)


def find_elbow(inertias: Mapping[int, float]) -> int:
    """Return the k whose inertia is farthest below the line between the curve's endpoints, or the smallest on a tie."""
    min_k, max_k = min(inertias), max(inertias)
    slope = (inertias[max_k] - inertias[min_k]) / max(max_k - min_k, 1)
    return max(
        sorted(inertias),
        key=lambda k: inertias[min_k] + slope * (k - min_k) - inertias[k],
    )


class _InitialState(NamedTuple):
    centers: Sequence[Sequence[float]]
    tolerance: float


class _IterationStats(NamedTuple):
    """Per-cluster results of one iteration: the mean, total weight, and sum of squared distances to that mean."""

    centers: np.ndarray
    weights: np.ndarray
    scatter: np.ndarray

    def cost(self) -> float:
        return float(self.scatter.sum())


@contextmanager
def _cache_weighted_points(
    df: DataFrame, features: Sequence[str], draw: Column, merge_equal: bool
) -> Iterator[DataFrame]:
    """Yield the complete rows as ``x0``, ``x1``, ..., ``weight`` and ``draw``, cached until the context exits."""
    feature_cols = [
        number(name).alias(f"x{index}") for index, name in enumerate(features)
    ]
    complete_df = df.filter(all_not_missing(df, features))
    if merge_equal:
        points_df = complete_df.groupBy(feature_cols).agg(
            F.count("*").cast("double").alias("weight"), F.min(draw).alias("draw")
        )
    else:
        points_df = complete_df.select(
            *feature_cols, F.lit(1.0).alias("weight"), draw.alias("draw")
        )
    with _cached(points_df):
        # Spark does not coalesce small partitions of a cached DataFrame, and each would cost a task per iteration.
        yield points_df.coalesce(1 + points_df.count() // POINTS_PER_TASK)


@contextmanager
def _cached(df: DataFrame) -> Iterator[DataFrame]:
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _silhouette_rows(
    k: int, centers: np.ndarray, sizes: np.ndarray, totals: Mapping[tuple, float]
) -> Iterator[tuple]:
    n = int(sizes.sum())
    sums = [totals[k, cluster] for cluster in range(len(centers))]
    for cluster, (center, size, total) in enumerate(
        zip(centers.tolist(), map(int, sizes), sums) if n else ()
    ):
        yield k, cluster, n, *center, size, total / size if size else None, sum(
            sums
        ) / n


def _sample_candidates(
    points_df: DataFrame, num_features: int, samples_per_round: int
) -> np.ndarray:
    """Sample distinct k-means|| candidates. Each round favors points that are far from all earlier candidates."""
    candidates = np.empty((0, num_features))
    for round_index in range(INIT_ROUNDS):
        randomized_df = points_df.withColumn(
            "draw", to_unit_interval(F.xxhash64("draw", F.lit(round_index)))
        )
        samples_df = randomized_df.mapInArrow(
            partial(draw_candidates, candidates, samples_per_round), CANDIDATE_SCHEMA
        )
        new_candidates = dict.fromkeys(
            tuple(row.point)
            for row in samples_df.orderBy("wait").limit(samples_per_round).collect()
        )
        candidates = np.vstack([candidates, *new_candidates])
    return candidates


def _generate_initial_centers(
    candidates: _IterationStats, k: int, seed: int, restarts: int
) -> list[np.ndarray]:
    """Reduce the candidates to ``k`` centers once per restart, and return the distinct results."""
    points = np.ascontiguousarray(candidates.centers.T)
    rngs = (
        np.random.default_rng([seed % 2**64, k, trial]) for trial in range(restarts)
    )
    center_sets = [
        cluster_candidates(points, candidates.weights, k, rng) for rng in rngs
    ]
    return list({centers.tobytes(): centers for centers in center_sets}.values())


def _scale_tolerance(candidates: _IterationStats, cost: float) -> float:
    """Scale ``TOLERANCE`` by the data's variance, with a cap based on the cost because outliers inflate the variance."""
    offsets = candidates.centers - np.average(
        candidates.centers, axis=0, weights=candidates.weights
    )
    total_scatter = candidates.cost() + candidates.weights @ np.square(offsets).sum(
        axis=1
    )
    return (
        TOLERANCE
        * min(total_scatter / offsets.shape[1], 10 * cost)
        / candidates.weights.sum()
    )


def _run_lloyd(
    points_df: DataFrame,
    features: Sequence[str],
    initial_states: Mapping[int, _InitialState],
    max_iterations: int,
) -> dict[int, KMeansModel]:
    active_centers = {
        model_id: np.array(state.centers, dtype=float)
        for model_id, state in initial_states.items()
    }
    fitted_models, iterations = {}, 0
    with _cached(
        points_df.drop("draw").mapInArrow(into_cells, CELL_SCHEMA)
    ) as cells_df:
        while active_centers:
            iterations += 1
            for model_id, stats in zip(
                list(active_centers),
                _compute_iteration_stats(
                    cells_df, list(active_centers.values()), cell_pulls
                ),
            ):
                previous_centers, active_centers[model_id] = (
                    active_centers[model_id],
                    stats.centers,
                )
                if (
                    np.square(stats.centers - previous_centers).sum()
                    <= initial_states[model_id].tolerance
                    or iterations >= max_iterations
                ):
                    fitted_models[model_id] = KMeansModel(
                        list(features),
                        active_centers.pop(model_id).tolist(),
                        iterations,
                    )
    return {model_id: fitted_models[model_id] for model_id in initial_states}


def _compute_iteration_stats(
    df: DataFrame,
    center_sets: Sequence[np.ndarray],
    compute_updates: Callable = center_pulls,
) -> list[_IterationStats]:
    """Run one iteration of every model in a single pass over the points, or over their cells with ``cell_pulls``."""
    updates_df = df.drop("draw").mapInArrow(
        partial(compute_updates, dict(enumerate(center_sets))), CENTER_UPDATE_SCHEMA
    )
    totals_df = (
        updates_df.filter("weight > 0")
        .groupBy("model", "cluster", "feature")
        .sum("weight", "pull", "cost")
    )
    stats = [
        _IterationStats(centers.copy(), np.zeros(len(centers)), np.zeros(len(centers)))
        for centers in center_sets
    ]
    for model_id, cluster, feature, weight, offset_sum, cost in totals_df.collect():
        stats[model_id].centers[cluster, feature] += offset_sum / weight
        stats[model_id].weights[cluster] = weight
        stats[model_id].scatter[cluster] += max(
            cost - offset_sum * offset_sum / weight, 0
        )
    return stats
