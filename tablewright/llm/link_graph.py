"""Propagate trust and distrust scores over the host link graph, using only DataFrame operations.

Reputable sites seldom link to spam, so trust propagates along links as a PageRank personalized on trusted seeds
(Gyongyi, Garcia-Molina and Pedersen, 2004), and distrust propagates backwards from blocked seeds (Krishnan and
Raj, 2006). Both are computed in the same jobs, and each iteration is materialized to shared storage. The edges are
partitioned once, so an iteration shuffles only scores.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.llm.urls import lower_ascii, url_host
from tablewright.operators.joins import attach
from tablewright.sources.scratch import ScratchSpace, pin

DAMPING = 0.85
# Iteration limit. At the default damping and tolerance, one seed takes at most 57 iterations and a billion take 185.
MAX_STEPS = 1000
# Convergence threshold on the total score added per iteration, since many small contributions can add up at a hub.
TOLERANCE = 1e-4
# To limit skew, a hub's edges are salted into groups of about this size, which go to different partitions.
LINKS_PER_PART = 50_000

_SENDER_KEY = ["host", "distrusts"]
# Captures the host of an absolute link that is not marked nofollow.
_LINK_HOST_PATTERN = r"""(?i)<a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""


def extract_host_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return the distinct host-level links from ``origin`` to ``target``, excluding self-links."""
    linked_hosts = F.array_distinct(
        F.regexp_extract_all(col(html_column), F.lit(_LINK_HOST_PATTERN), 1)
    )
    links = pages.select(
        url_host(col(url_column)).alias("origin"),
        F.explode(linked_hosts).alias("target"),
    )
    return (
        links.withColumn("target", lower_ascii(F.col("target")))
        .filter("origin NOT IN ('', target)")
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame,
    trusted: DataFrame,
    blocked: DataFrame,
    damping: float = DAMPING,
    max_steps: int = MAX_STEPS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``trust``, ``distrust`` and ``is_blocked_seed`` for every ``host`` reached from the seeds.

    ``trusted`` and ``blocked`` list seeds in a ``host`` column; a host in both is treated as blocked. Each seed starts
    with a score of 1, so thresholds are independent of graph size. In each iteration a host distributes ``damping``
    times the score it just received evenly among its neighbors. A host without neighbors propagates nothing.

    Iteration stops once the total propagated score falls below ``tolerance``. If ``max_steps`` is reached first, the
    current scores are returned with a ``RuntimeWarning``.
    """
    labeled_seeds = trusted.selectExpr("host", "false AS distrusts").union(
        blocked.selectExpr("host", "true AS distrusts")
    )
    seeds_by_host = labeled_seeds.filter("host <> ''").groupBy(
        lower_ascii(F.col("host")).alias("host")
    )
    initial_scores = seeds_by_host.agg(
        F.max("distrusts").alias("distrusts")
    ).withColumn("mass", F.lit(1.0))
    with ScratchSpace(links.sparkSession) as scratch, _cached_graph(
        _build_transitions(scratch.pin(links), scratch), scratch
    ) as graph:
        deltas = [scratch.pin(initial_scores)]
        while (
            total_delta := deltas[-1].agg(F.sum("mass")).first()[0]
        ) and total_delta >= tolerance:
            if len(deltas) > max_steps:
                message = f"Host scores did not converge in {max_steps} steps: the last moved {total_delta:.3g}"
                warnings.warn(
                    f"{message}, and the tolerance is {tolerance:g}",
                    RuntimeWarning,
                    stacklevel=2,
                )
                break
            deltas.append(scratch.pin(graph.pass_on(deltas[-1], damping)))

        deltas_with_step = [
            delta.withColumn("step", F.lit(step)) for step, delta in enumerate(deltas)
        ]
        return pin(
            reduce(DataFrame.unionByName, deltas_with_step)
            .groupBy("host")
            .agg(
                F.sum(F.when(F.col("distrusts"), 0.0).otherwise(F.col("mass"))).alias(
                    "trust"
                ),
                F.sum(F.when(F.col("distrusts"), F.col("mass")).otherwise(0.0)).alias(
                    "distrust"
                ),
                F.bool_or(F.col("distrusts") & (F.col("step") == 0)).alias(
                    "is_blocked_seed"
                ),
            )
        )


class _TransitionGraph(NamedTuple):
    moves: DataFrame
    hubs: DataFrame

    def pass_on(self, delta: DataFrame, damping: float) -> DataFrame:
        """Return the ``mass`` that each ``host`` receives in the next iteration."""
        salt = F.expr("explode(sequence(0, nvl(parts, 1) - 1))")
        contributions = self.moves.join(
            attach(delta, self.hubs, _SENDER_KEY).withColumn("part", salt),
            [*_SENDER_KEY, "part"],
        )
        received_mass = F.sum(damping * F.col("mass") / F.col("neighbors")).alias(
            "mass"
        )
        return contributions.groupBy(F.col("neighbor").alias("host"), "distrusts").agg(
            received_mass
        )


@contextmanager
def _cached_graph(
    moves: DataFrame, scratch: ScratchSpace
) -> Iterator[_TransitionGraph]:
    """Cache the transitions, partitioned by sender and ``part``. Lost partitions are recomputed from their files."""
    num_salts = F.ceil(F.col("neighbors") / LINKS_PER_PART)
    partition_key = [*_SENDER_KEY, "part"]
    hubs = scratch.pin(
        moves.filter(num_salts > 1)
        .select(*_SENDER_KEY, num_salts.alias("parts"))
        .distinct()
    )
    num_partitions = int(moves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = moves.withColumn(
        "part", F.pmod(F.xxhash64("neighbor"), num_salts)
    ).repartition(num_partitions, *partition_key)
    cached = partitioned.sortWithinPartitions(partition_key).persist()
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        cached.count()
        yield _TransitionGraph(cached, hubs)
    finally:
        cached.unpersist()


def _build_transitions(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return a forward (trust) and a reverse (distrust) edge per link, each with its host's out-degree for that type."""
    forward_edge = F.struct("origin", "target", F.lit(False))
    reverse_edge = F.struct("target", "origin", F.lit(True))
    edge_schema = "struct<host: string, neighbor: string, distrusts: boolean>"
    edges = links.select(
        F.inline(
            F.array(forward_edge.cast(edge_schema), reverse_edge.cast(edge_schema))
        )
    )
    degrees = scratch.pin(
        edges.groupBy("host", "distrusts").agg(F.count("*").alias("neighbors"))
    )
    return scratch.pin(attach(edges, degrees, ["host", "distrusts"], "inner"))
