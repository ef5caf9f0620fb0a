"""Approximate maximum inner product search over balanced posting lists (Chen et al., 2021).

Centroids are fitted to produce lists of similar size, and vectors near a cluster boundary are replicated to neighboring
lists. Each query looks up its nearest centroids in a broadcast graph and scans only the lists whose centroid distance
is within a pruning ratio of the nearest one. The ratio is calibrated so that a sample of the queries reaches the target
recall against a brute-force search.

At search time, the lists are concatenated and split into equal-sized shards, so even a very large list is spread across
many tasks. A shard probed by many queries is scanned by several tasks, each handling one block of those queries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import col
from tablewright.functions.scalars import to_unit_interval
from tablewright.llm import posting_lists
from tablewright.llm.arrays import counts_to_offsets
from tablewright.llm.centroid_graph import CentroidGraph, fit_balanced_centroids
from tablewright.llm.posting_lists import PruningSettings
from tablewright.llm.vectors import all_squared_distances, as_matrix
from tablewright.operators.joins import attach
from tablewright.sources.saved import SavedTable, save_tables
from tablewright.sources.scratch import ScratchSpace, create_literal_df, pin

_HITS_SCHEMA = (
    "query_id bigint, query_digest bigint, id bigint, digest bigint, score double"
)
_NEIGHBORS_SCHEMA = "query_id bigint, rank int, neighbor_id bigint, score double"
_LISTS_SCHEMA = "list int, centroid array<float>, size bigint, replicas int"
_SAVED_TABLES = ("vectors", "copies", "lists")
_QUERY_KEY = ["query_id", "query_digest"]

# The sample is first partitioned into regions of about this many lists, which are then clustered in parallel.
_LISTS_PER_REGION = 256
_SAMPLE_PER_REGION = 128
# Allows for rounding error, since tasks compare ratios in single precision.
_RATIO_TOLERANCE = 1e-5


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building an index.

    The index has one list per ``list_size`` distinct vectors, up to about ``max_lists``. This cap bounds the size of
    the broadcast graph; beyond it, the lists grow longer instead. Centroids are fitted on ``sample_per_list`` vectors
    per list. Each vector is then assigned to at most ``replicas`` lists whose centroid distance is within
    ``boundary_ratio`` of the nearest one.
    """

    list_size: int = 64
    max_lists: int = 32_768
    sample_per_list: int = 64
    replicas: int = 3
    boundary_ratio: float = 1.1

    def __post_init__(self) -> None:
        if (
            min(
                self.list_size,
                self.max_lists,
                self.sample_per_list,
                self.replicas,
                self.boundary_ratio,
            )
            < 1
        ):
            raise ValueError("Every setting of an index must be at least 1")


@dataclass(frozen=True)
class SearchSettings:
    """Settings for searching an index.

    The pruning ratio is calibrated so that a sample of ``trial_queries`` queries reaches the target ``recall``. Every
    query scans at least ``min_lists`` lists. ``shard_postings`` and ``block_queries`` are approximate limits on the
    postings and queries per task; they affect partitioning but not the results.
    """

    recall: float = 0.95
    trial_queries: int = 256
    min_lists: int = 8
    shard_postings: int = 65_536
    block_queries: int = 16_384

    def __post_init__(self) -> None:
        if (
            not 0
            < self.recall
            <= 1
            <= min(
                self.trial_queries,
                self.min_lists,
                self.shard_postings,
                self.block_queries,
            )
        ):
            raise ValueError(
                "The recall must be above 0 and up to 1, and the other settings at least 1"
            )


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbors`` found, the pruning ``ratio`` used, and the ``recall`` measured on the trial queries.

    ``neighbors`` has the columns ``query_id``, ``rank`` (1-based), ``neighbor_id`` and ``score``. ``scanned`` is the
    average fraction of all postings scanned per trial query.
    """

    neighbors: DataFrame
    ratio: float = 1.0
    recall: float = 1.0
    scanned: float = 0.0


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index over a table's vectors. Unless saved, it lasts only until the application exits.

    ``vectors`` has one row per distinct vector, with its smallest ``id`` and its assigned ``lists``. ``copies`` holds
    the ids of rows with duplicate vectors, so a duplicate group is indexed only once regardless of its size.
    """

    vectors: DataFrame
    copies: DataFrame
    graph: CentroidGraph | None
    list_sizes: np.ndarray
    replicas: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        settings: IndexSettings = IndexSettings(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> VectorIndex:
        """Index every row that has an integer id and a valid vector.

        A vector is invalid if it is null, empty or zero, has a null or non-finite component, or does not have the most
        common number of dimensions. Rows are deduplicated by id and vector. Empty input produces an index that returns
        no results. Other columns are not read.
        """
        valid_df = _select_valid_vectors(df, id_column, vector_column)
        dimension_stats = valid_df.groupBy(F.size("vector").alias("dimensions")).agg(
            F.count("*").alias("n"), F.max("length")
        )
        dimensions, _, radius = dimension_stats.orderBy(
            F.desc("n"), "dimensions"
        ).first() or (0, 0, 1.0)
        valid_df = valid_df.filter(F.size("vector") == dimensions).drop("length")
        if not dimensions:
            return cls(
                valid_df, valid_df, None, np.empty(0, np.int64), settings.replicas
            )

        with ScratchSpace(df.sparkSession) as scratch:
            id_aggs = F.min("id").alias("id"), F.max("id").alias("last_id")
            distinct_df = scratch.pin(
                valid_df.groupBy("digest", "vector").agg(*id_aggs)
            )
            duplicate_groups = scratch.pin(
                distinct_df.filter("id < last_id").select("digest", "vector", "id")
            )
            duplicates_df = attach(
                valid_df.withColumnRenamed("id", "copy"),
                duplicate_groups,
                ["digest", "vector"],
                "inner",
            )
            copies = pin(duplicates_df.drop("vector").distinct())

            graph = CentroidGraph.over(_fit_centroids(distinct_df, radius, settings))
            centroids = df.sparkSession.sparkContext.broadcast(graph.centroids)
            assign_lists = partial(
                posting_lists.with_lists,
                centroids,
                radius,
                settings.boundary_ratio,
                settings.replicas,
            )
            vectors = pin(
                _append_arrow_columns(
                    distinct_df.select("id", "digest", "vector"),
                    assign_lists,
                    "lists array<int>",
                )
            )

        counts = (
            vectors.select(F.explode("lists").alias("list"))
            .groupBy("list")
            .count()
            .toArrow()
        )
        sizes = np.zeros(len(graph.centroids), np.int64)
        sizes[counts["list"].to_numpy()] = counts["count"].to_numpy()
        return cls(vectors, copies, graph, sizes, settings.replicas)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex:
        """Load an index written by ``save``."""
        vectors, copies, lists = (
            SavedTable(spark, f"{folder}/{name}").read() for name in _SAVED_TABLES
        )
        lists = lists.toArrow().sort_by("list")
        if not len(lists):
            return cls(vectors, copies, None, np.empty(0, np.int64), 1)
        graph = CentroidGraph.over(
            as_matrix(lists["centroid"], len(lists["centroid"][0]))
        )
        return cls(
            vectors,
            copies,
            graph,
            lists["size"].to_numpy(),
            lists["replicas"][0].as_py(),
        )

    def save(self, folder: str) -> None:
        """Write the index to ``folder``, overwriting any index already saved there."""
        centroids = self.graph.centroids if self.graph else np.empty((0, 0), np.float32)
        rows = (
            (list_id, *row, self.replicas)
            for list_id, row in enumerate(zip(centroids, self.list_sizes))
        )
        lists = create_literal_df(self.vectors.sparkSession, rows, _LISTS_SCHEMA)
        save_tables(
            folder, dict(zip(_SAVED_TABLES, (self.vectors, self.copies, lists)))
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        settings: SearchSettings = SearchSettings(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> SearchResult:
        """Find the top ``k`` rows by inner product for each query, or all rows if there are fewer.

        Scores are exact, in double precision, and ties are broken by the smaller id. Rows with the query's own id are
        excluded. Queries without an id or a valid vector produce no rows. Queries are deduplicated by id and vector, so
        those that share only an id each get their own results.
        """
        if k < 1:
            raise ValueError("Ask for at least one neighbor")
        spark = queries.sparkSession
        dimensions = self.graph.centroids.shape[1] - 1 if self.graph else 0
        valid_queries = (
            _select_valid_vectors(queries, id_column, vector_column)
            .filter(F.size("vector") == dimensions)
            .drop("length")
        )
        with ScratchSpace(spark) as scratch:
            valid_queries = scratch.pin(valid_queries)
            trial_queries = (
                valid_queries.orderBy(F.xxhash64("id", "digest"))
                .limit(settings.trial_queries)
                .distinct()
                .toArrow()
            )
            if not len(trial_queries):
                return SearchResult(create_literal_df(spark, [], _NEIGHBORS_SCHEMA))
            pruning, recall, scanned_fraction = self._calibrate(
                trial_queries, k, settings
            )
            hits = scratch.pin(self._scan(valid_queries, k, pruning, settings, scratch))
            return SearchResult(
                pin(self._with_copies(hits, k, scratch)),
                pruning.ratio,
                recall,
                scanned_fraction,
            )

    def _calibrate(
        self, trial_queries: pa.Table, k: int, settings: SearchSettings
    ) -> tuple[PruningSettings, float, float]:
        """Return the tightest pruning that meets the target recall, its measured recall, and the fraction scanned."""
        pruning = PruningSettings(1.0, settings.min_lists, (k + 1) * self.replicas)
        exact_hits = self.vectors.drop("lists").mapInArrow(
            partial(posting_lists.scan_everything, k, trial_queries), _HITS_SCHEMA
        )
        ground_truth = F.broadcast(_top_k_hits(exact_hits.filter("id <> query_id"), k))
        true_neighbors = (
            self.vectors.join(ground_truth, ["id", "digest"])
            .select(*_QUERY_KEY, "lists")
            .toArrow()
        )
        if not len(true_neighbors):
            return pruning, 1.0, 1.0
        index_by_key = {
            key: i
            for i, key in enumerate(zip(trial_queries["id"], trial_queries["digest"]))
        }
        query_indices = np.array(
            [index_by_key[key] for key in zip(*true_neighbors.select(_QUERY_KEY))]
        )
        neighbor_indices, list_ids = (
            func(true_neighbors["lists"]).to_numpy()
            for func in (pc.list_parent_indices, pc.list_flatten)
        )

        points = posting_lists.project_to_sphere(trial_queries["vector"])
        distances = (
            np.sqrt(all_squared_distances(points, self.graph.centroids))
            + np.finfo(np.float32).eps
        )
        ratios = distances / distances.min(axis=1, keepdims=True)
        ratios[ratios <= np.sort(ratios, axis=1)[:, : settings.min_lists][:, -1:]] = 1
        required_ratios = np.full(len(true_neighbors), np.inf)
        np.minimum.at(
            required_ratios,
            neighbor_indices,
            ratios[query_indices[neighbor_indices], list_ids],
        )

        # Graph search can miss lists within the ratio, so raise the ratio until the actual probes meet the target recall.
        for quantile in np.linspace(settings.recall, 1, 6):
            pruning = pruning._replace(
                ratio=float(np.quantile(required_ratios, quantile, method="higher"))
                + _RATIO_TOLERANCE
            )
            probe_queries, probe_lists = posting_lists.select_probes(
                self.graph, self.list_sizes, points, pruning
            )
            is_probed = np.zeros(ratios.shape, bool)
            is_probed[probe_queries, probe_lists] = True
            recall = len(
                np.unique(
                    neighbor_indices[
                        is_probed[query_indices[neighbor_indices], list_ids]
                    ]
                )
            ) / len(true_neighbors)
            if recall >= settings.recall:
                break
        return (
            pruning,
            recall,
            float(
                self.list_sizes[probe_lists].sum()
                / self.list_sizes.sum()
                / len(trial_queries)
            ),
        )

    def _scan(
        self,
        valid_queries: DataFrame,
        k: int,
        pruning: PruningSettings,
        settings: SearchSettings,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Return each query's top distinct vectors from every shard it probes."""
        spark = valid_queries.sparkSession
        offsets = counts_to_offsets(self.list_sizes)
        shard_size = min(
            settings.shard_postings,
            math.ceil(offsets[-1] / (2 * spark.sparkContext.defaultParallelism)),
        )
        graph_arrays = spark.sparkContext.broadcast(tuple(self.graph))
        route = partial(
            posting_lists.route_to_shards, graph_arrays, offsets, shard_size, pruning
        )
        routed_df = scratch.pin(
            _append_arrow_columns(
                valid_queries, route, "shard bigint, lists array<int>"
            )
        )
        block_counts = scratch.pin(
            routed_df.groupBy("shard").agg(
                F.ceil(F.count("*") / settings.block_queries).alias("blocks")
            )
        )
        queries = attach(routed_df, block_counts, ["shard"]).withColumn(
            "block", F.pmod(F.xxhash64("id", "digest"), "blocks")
        )

        layout = pa.table(
            {
                "list": np.arange(len(offsets) - 1),
                "offset": offsets[:-1],
                "size": self.list_sizes,
            }
        )
        exploded_df = self.vectors.select(
            "id", "digest", "vector", F.explode("lists").alias("list")
        )
        with_offsets_df = exploded_df.join(
            F.broadcast(spark.createDataFrame(layout)), "list"
        )
        sharded_df = with_offsets_df.selectExpr(
            *exploded_df.columns,
            f"(offset + pmod(digest, size)) DIV {shard_size} AS shard",
        )
        shard_blocks = scratch.pin(
            block_counts.selectExpr(
                "shard", "explode(sequence(0, blocks - 1)) AS block"
            )
        )
        postings = attach(sharded_df, shard_blocks, ["shard"], "inner")
        cogrouped = queries.groupBy("shard", "block").cogroup(
            postings.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda query_block, shard: posting_lists.scan_lists(k, query_block, shard),
            _HITS_SCHEMA,
        )

    def _with_copies(self, hits: DataFrame, k: int, scratch: ScratchSpace) -> DataFrame:
        """Expand hits to their duplicate rows and return the top ``k``. Only a vector's first ``k + 1`` ids can qualify."""
        copy_rank = F.row_number().over(
            Window.partitionBy("id", "digest").orderBy("copy")
        )
        first_copies = self.copies.withColumn("place", copy_rank).filter(
            F.col("place") <= k + 1
        )
        copy_ids = scratch.pin(
            first_copies.groupBy("id", "digest").agg(
                F.collect_list("copy").alias("ids")
            )
        )
        expanded_df = attach(hits, copy_ids, ["id", "digest"]).withColumn(
            "id", F.expr("explode(nvl(ids, array(id)))")
        )
        return _top_k_hits(expanded_df.filter("id <> query_id"), k).selectExpr(
            "query_id", "rank", "id AS neighbor_id", "score"
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id``, ``digest``, ``vector`` and ``length`` (L2 norm) for rows with an id and a finite, nonzero norm."""
    vector = col(vector_column)
    squared_norm = F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    selected_df = df.select(
        col(id_column).cast("bigint"), F.xxhash64(vector), vector, F.sqrt(squared_norm)
    )
    return selected_df.toDF("id", "digest", "vector", "length").filter(
        "id IS NOT NULL AND length > 0 AND length < 'inf'"
    )


def _fit_centroids(
    distinct_df: DataFrame, radius: float, settings: IndexSettings
) -> np.ndarray:
    n_vectors = distinct_df.count()
    n_lists = min(math.ceil(n_vectors / settings.list_size), settings.max_lists)
    sample_size = min(n_vectors, n_lists * settings.sample_per_list)
    sample_df = distinct_df.filter(
        to_unit_interval(F.xxhash64("digest")) < sample_size / n_vectors
    ).select("digest", "vector")

    n_regions = math.ceil(n_lists / _LISTS_PER_REGION)
    coarse_sample = (
        distinct_df.select("digest", "vector")
        .orderBy("digest")
        .limit(n_regions * _SAMPLE_PER_REGION)
        .toArrow()
    )
    regions = fit_balanced_centroids(
        posting_lists.project_to_sphere(coarse_sample["vector"], radius), n_regions
    )
    by_region = _append_arrow_columns(
        sample_df, partial(posting_lists.with_regions, radius, regions), "region int"
    ).groupBy("region")
    centroids_df = by_region.applyInArrow(
        lambda group: posting_lists.fit_region_centroids(
            radius, sample_size / n_lists, group
        ),
        "region int, place int, centroid array<float>",
    )
    centroids = centroids_df.toArrow().sort_by(
        [("region", "ascending"), ("place", "ascending")]
    )["centroid"]
    return as_matrix(centroids, regions.shape[1]) if len(centroids) else regions


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct hits with their ``rank``. Tasks drop the rest before the shuffle."""
    rank_window = Window.partitionBy(_QUERY_KEY).orderBy(
        F.desc("score"), "id", "digest"
    )
    return (
        hits.withColumn("rank", F.dense_rank().over(rank_window))
        .filter(F.col("rank") <= k)
        .distinct()
    )


def _append_arrow_columns(df: DataFrame, func: partial, columns_ddl: str) -> DataFrame:
    return df.mapInArrow(
        func, StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
    )
