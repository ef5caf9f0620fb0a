"""Segment rows with k-means on standardized features, and profile the segments."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, double
from tablewright.functions.predicates import all_not_missing
from tablewright.functions.scalars import prefix_label
from tablewright.operators.describe import describe
from tablewright.operators.grids import AXES, scatter_grid
from tablewright.operators.joins import attach, join_on
from tablewright.operators.kmeans import (
    CLUSTER,
    DEFAULT_SEED,
    KMeansModel,
    find_elbow,
    fit_kmeans,
    fit_kmeans_from_centers,
    inertia_curve,
    compute_silhouette_scores,
    sweep_kmeans,
)
from tablewright.operators.scaling import SCALED_SUFFIX, StandardScaler
from tablewright.plans.sales import LOG_ERROR, join_sales_to_parcels
from tablewright.sources.models import load_models, models_to_df, save_models
from tablewright.sources.scratch import ScratchSpace, materialize_summary

LABEL_PREFIX = "cluster_"
ELBOW_RANGE = range(2, 12)


@dataclass(frozen=True)
class SegmentationModel:
    """A fitted scaler and k-means centers in scaled units, used to assign new rows to clusters."""

    scaler: StandardScaler
    kmeans: KMeansModel

    @classmethod
    def from_centers(
        cls, scaler: StandardScaler, centers: Iterable[Sequence[float]]
    ) -> SegmentationModel:
        """Create a model from the given centers, each with one scaled coordinate per scaler column."""
        return cls(
            scaler,
            KMeansModel(
                [name + SCALED_SUFFIX for name in scaler.means],
                [list(c) for c in centers],
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentationModel:
        """Load a model written by ``save``."""
        return cls(**load_models(spark, path))

    @property
    def features(self) -> list[str]:
        """The names of the unscaled features."""
        return list(self.scaler.means)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler and the centers."""
        save_models(spark, path, vars(self))

    def assign(self, df: DataFrame, distance: str | None = None) -> DataFrame:
        """Add the scaled features and ``cluster``, the index of the nearest center. Supports streaming."""
        return self.kmeans.transform(
            self.scaler.transform(df, SCALED_SUFFIX), distance=distance
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Like ``assign``, but with labels such as ``cluster_2`` instead of cluster indices."""
        return self.assign(df).withColumn(
            CLUSTER, prefix_label(LABEL_PREFIX, col(CLUSTER))
        )

    def centers(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with its center in scaled and original units."""
        return self.scaler.inverse_transform(
            self.kmeans.centers_table(spark), SCALED_SUFFIX
        )


@dataclass(frozen=True)
class SegmentationResult:
    """A fitted ``segmenter`` and the ``rows`` it segments, none of which have missing features."""

    rows: DataFrame
    segmenter: SegmentationModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        k: int,
        seed: int = DEFAULT_SEED,
        merge_equal: bool = True,
    ) -> SegmentationResult:
        """Standardize the rows with no missing features and fit ``k`` clusters using ``sweep_kmeans``."""
        return ElbowSweep.fit(df, features, [k], seed, merge_equal).segments(k)

    @classmethod
    def fit_from(
        cls,
        df: DataFrame,
        features: Sequence[str],
        initial_centers: Iterable[Sequence[float]],
        merge_equal: bool = True,
    ) -> SegmentationResult:
        """Like ``fit``, but start from the given scaled centers instead of a random initialization."""
        complete_df, scaler = standardize_complete_rows(df, features)
        initial_model = SegmentationModel.from_centers(scaler, initial_centers).kmeans
        kmeans = fit_kmeans_from_centers(
            scaler.transform(complete_df, SCALED_SUFFIX),
            initial_model,
            merge_equal=merge_equal,
        )
        return cls(complete_df, SegmentationModel(scaler, kmeans))

    def labelled(self) -> DataFrame:
        """Return the rows with their scaled features and cluster label."""
        return self.segmenter.label(self.rows)

    def profile(self) -> DataFrame:
        """Return each cluster's scaled and unscaled center, ``members``, ``inertia`` and raw ``mean_<feature>``."""
        scaler = self.segmenter.scaler
        profile = self.segmenter.kmeans.profile(
            scaler.transform(self.rows, SCALED_SUFFIX), self.segmenter.features
        )
        return scaler.inverse_transform(profile, SCALED_SUFFIX)

    def profile_by_feature(self) -> DataFrame:
        """Unpivot the profile to one row per cluster and ``feature``, with its overall mean and standard deviation."""
        feature_structs = [
            F.struct(
                F.lit(name).alias("feature"),
                double(mean).alias("feature_mean"),
                double(std).alias("feature_std"),
                col("members"),
                col(name + SCALED_SUFFIX).alias("center_scaled"),
                col(name).alias("center_raw"),
                col(f"mean_{name}").alias("member_mean"),
            )
            for name, (mean, std) in self.segmenter.scaler.offsets_and_units().items()
        ]
        return self.profile().select(CLUSTER, F.inline(F.array(*feature_structs)))

    def overlay(
        self, axes: Sequence[str], bins: int = 20, scaled: bool = False
    ) -> DataFrame:
        """Return the data for a cluster plot over two or three features, binned on their raw values.

        Each non-empty cell has one row per cluster with ``cell_total`` and ``row_count``. Cell midpoints (``x_mid``
        etc.) and cluster centers (``center_x`` etc.) are in original units, or in scaled units if ``scaled`` is set.
        """
        axis_features = dict(zip(AXES, axes))
        counts = scatter_grid(
            self.segmenter.assign(self.rows), axes, bins, by=[CLUSTER], edges=True
        )
        midpoints = counts.withColumns(
            {
                axis_features[axis]: F.expr(f"({axis}_start + {axis}_end) / 2")
                for axis in axis_features
            }
        )
        bin_cols = [f"{axis}_bin" for axis in axis_features]
        cells = midpoints.groupBy(*bin_cols, *cols(axes)).agg(
            F.sum("row_count").alias("cell_total"),
            F.map_from_entries(F.collect_list(F.struct(CLUSTER, "row_count"))).alias(
                "_by_cluster"
            ),
        )

        scaling_params = (
            self.segmenter.scaler.offsets_and_units()
            if scaled
            else dict.fromkeys(axes, (0, 1))
        )
        cluster_ids = F.lit(list(range(len(self.segmenter.kmeans.centers)))).cast(
            "array<int>"
        )
        dense_grid = cells.withColumn(CLUSTER, F.explode(cluster_ids)).select(
            *bin_cols,
            CLUSTER,
            "cell_total",
            F.coalesce(col("_by_cluster")[col(CLUSTER)], F.lit(0)).alias("row_count"),
            *(
                _scale_column(name, *scaling_params[name]).alias(f"{axis}_mid")
                for axis, name in axis_features.items()
            ),
        )
        suffix = SCALED_SUFFIX if scaled else ""
        center_cols = [
            col(name + suffix).alias(f"center_{axis}")
            for axis, name in axis_features.items()
        ]
        return attach(
            dense_grid,
            self.segmenter.centers(self.rows.sparkSession).select(
                CLUSTER, *center_cols
            ),
            [CLUSTER],
        )

    def tables(self, model_name: str) -> dict[str, DataFrame]:
        """Return the centers, the profile and, under ``models/<model_name>``, the input for ``SegmentationModel.load``."""
        spark = self.rows.sparkSession
        models = models_to_df(spark, vars(self.segmenter))
        return {
            "centers": self.segmenter.centers(spark),
            "profile": self.profile(),
            f"models/{model_name}": models,
        }


@dataclass(frozen=True)
class ElbowSweep:
    """One k-means model per value of k, all fitted on the same standardized rows."""

    rows: DataFrame
    scaler: StandardScaler
    models: dict[int, KMeansModel]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        k_values: Iterable[int] = ELBOW_RANGE,
        seed: int = DEFAULT_SEED,
        merge_equal: bool = True,
    ) -> ElbowSweep:
        """Standardize the rows with no missing features and fit a model for each k."""
        complete_df, scaler = standardize_complete_rows(df, features)
        scaled_df = scaler.transform(complete_df, SCALED_SUFFIX)
        scaled_features = [name + SCALED_SUFFIX for name in features]
        models = sweep_kmeans(
            scaled_df,
            scaled_features,
            k_values,
            seed,
            draw_by=features,
            merge_equal=merge_equal,
        )
        return cls(complete_df, scaler, models)

    def curve(self) -> DataFrame:
        """Return the ``inertia`` for each ``k`` over all ``n`` rows."""
        return inertia_curve(
            self.scaler.transform(self.rows, SCALED_SUFFIX), self.models
        )

    def separation(self) -> DataFrame:
        """Return the silhouette scores for each k. Unlike inertia, they peak where the clusters are best separated."""
        return compute_silhouette_scores(
            self.scaler.transform(self.rows, SCALED_SUFFIX), self.models
        )

    def best_k(self) -> int:
        """Return the k at the elbow of the inertia curve, beyond which more clusters give diminishing returns."""
        return find_elbow(dict(self.curve().select("k", "inertia").collect()))

    def segments(self, k: int) -> SegmentationResult:
        """Return the segmentation for the fitted model with ``k`` clusters."""
        return SegmentationResult(
            self.rows, SegmentationModel(self.scaler, self.models[k])
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the inertia curve and the cluster centers for each k."""
        spark = self.rows.sparkSession
        centers = (
            self.segments(k).segmenter.centers(spark).select(F.lit(k).alias("k"), "*")
            for k in self.models
        )
        return {
            "curve": self.curve(),
            "centers": reduce(DataFrame.unionByName, centers),
        }


@dataclass(frozen=True)
class ScalingComparison:
    """The same rows clustered with and without standardization, to show how feature scaling affects the segments."""

    scaled: SegmentationResult
    raw: KMeansModel

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], k: int, seed: int = DEFAULT_SEED
    ) -> ScalingComparison:
        """Fit k-means once on z-scores and once on the raw values."""
        return cls(
            SegmentationResult.fit(df, features, k, seed),
            fit_kmeans(df, features, k, seed),
        )

    def assignments(self) -> DataFrame:
        """Return the rows with their ``raw_cluster`` and ``scaled_cluster``."""
        assigned = self.scaled.segmenter.assign(
            self.raw.transform(self.scaled.rows, "raw_cluster")
        )
        return assigned.select(
            *cols(self.scaled.rows.columns),
            "raw_cluster",
            col(CLUSTER).alias("scaled_cluster"),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the profile of each clustering and the row count for each pair of raw and scaled clusters."""
        return {
            "raw_profile": self.raw.profile(self.scaled.rows, self.raw.features),
            "scaled_profile": self.scaled.profile(),
            "overlap": self.assignments()
            .groupBy("raw_cluster", "scaled_cluster")
            .agg(F.count("*").alias("row_count")),
        }


def standardize_complete_rows(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, StandardScaler]:
    """Return the rows with no missing features and a scaler fitted on only those rows."""
    complete_df = df.filter(all_not_missing(df, features))
    return complete_df, StandardScaler.fit(complete_df, features)


def summarize_errors_by_segment(
    segmentation: SegmentationResult, sales: DataFrame
) -> DataFrame:
    """Return each parcel cluster's profile with the count, mean, standard deviation and median of its sale errors."""
    errors = join_sales_to_parcels(
        sales, segmentation.segmenter.assign(segmentation.rows), [CLUSTER]
    )
    with ScratchSpace(sales.sparkSession) as scratch:
        statistics = materialize_summary(
            describe(
                scratch.pin(errors.select(CLUSTER, LOG_ERROR)), [LOG_ERROR], [CLUSTER]
            )
        )
    cluster_stats = statistics.select(
        CLUSTER,
        col("n").alias("sale_rows"),
        col("mean").alias("error_mean"),
        col("std").alias("error_std"),
        col("p50").alias("error_median"),
    )
    return join_on(
        segmentation.profile(), F.broadcast(cluster_stats), [CLUSTER], "left"
    ).fillna(0, ["sale_rows"])


def _scale_column(name: str, offset: float | None, scale: float | None) -> Column:
    return (col(name) - double(offset)) / double(scale)
