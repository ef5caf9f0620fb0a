"""Distributed row numbering and ranking.

A window over a whole table or a skewed group runs in a single task. Instead, rows are range-partitioned
into sorted blocks of similar size. Each block counts its own rows and adds the total of the preceding
blocks. Blocks that are read twice are materialized, because Spark picks range boundaries by sampling.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, quoted
from tablewright.operators.joins import attach
from tablewright.operators.projection import nan_to_null
from tablewright.sources.scratch import ScratchSpace, create_literal_df, pin

# Pickle ``RankSums`` by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RANK_SUMS_SCHEMA = "n bigint, squared_ranks double, scores double, squared_scores double, products double"


class RankSums(NamedTuple):
    """Mergeable sums over a sorted run of ``n`` rows, each with a score and a rank centered on the run's mean rank.

    Tied rows get their average rank. ``products`` is the sum of rank times score.
    """

    n: int = 0
    squared_ranks: float = 0.0
    scores: float = 0.0
    squared_scores: float = 0.0
    products: float = 0.0

    @classmethod
    def of(
        cls, tie_counts: np.ndarray, scores: np.ndarray, squared_scores: np.ndarray
    ) -> RankSums:
        """Build from the row count and score sums of each distinct value, in ascending value order."""
        n = int(tie_counts.sum())
        ranks = np.cumsum(tie_counts) - (tie_counts + n) / 2
        return cls(
            n,
            *(
                float(terms.sum())
                for terms in (
                    ranks * ranks * tie_counts,
                    scores,
                    squared_scores,
                    ranks * scores,
                )
            ),
        )

    def followed_by(self, other: RankSums) -> RankSums:
        """Merge with the next run in sort order. Each run's ranks shift outward by half the other run's length."""
        n = self.n + other.n
        return RankSums(
            n,
            self.squared_ranks + other.squared_ranks + self.n * other.n * n / 4,
            self.scores + other.scores,
            self.squared_scores + other.squared_scores,
            self.products
            + other.products
            + (self.n * other.scores - other.n * self.scores) / 2,
        )


def sort_rows(df: DataFrame, order_by: Sequence[str], key: str) -> DataFrame:
    """Sort ascending with missing values last. The row key breaks ties and spreads skewed values across partitions."""
    return nan_to_null(df, order_by).orderBy(
        [col(name).asc_nulls_last() for name in (*order_by, key)]
    )


def head_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the smallest keys."""
    return nan_to_null(df.orderBy(col(key)).limit(n))


def number_rows(
    df: DataFrame, order_by: Sequence[str], key: str, name: str = "sort_index"
) -> DataFrame:
    """Add a zero-based row number in ``sort_rows`` order."""
    # The low 33 bits of monotonically_increasing_id are the row number within the partition.
    helper_cols = {
        "_block": F.spark_partition_id(),
        "_within": F.monotonically_increasing_id() % 2**33,
        "_rows": F.lit(1),
    }
    blocks_df = pin(sort_rows(df, order_by, key).withColumns(helper_cols))
    offset_df = attach(
        blocks_df, _compute_block_offsets(blocks_df, [], ["_rows"]), ["_block"]
    )
    return offset_df.select(
        *cols(df.columns), (col("_rows_before") + col("_within")).alias(name)
    )


def with_running_totals(
    counts_df: DataFrame,
    value_col: str,
    weight_cols: Sequence[str],
    scratch: ScratchSpace,
    by: Sequence[str] = (),
) -> DataFrame:
    """For each weight column, add ``<weight>_before`` (its sum over all smaller values) and ``<weight>_total``.

    ``counts_df`` must have one row per group and distinct value, with few groups (e.g. the columns of an
    unpivoted table). The result is backed by data materialized in ``scratch``.
    """
    sort_cols = cols([*by, value_col])
    sorted_df = counts_df.orderBy(sort_cols).withColumn(
        "_block", F.spark_partition_id()
    )
    cumsum_cols = [f"_within_{i}" for i in range(len(weight_cols))]
    schema = ", ".join(
        [sorted_df.schema.toDDL(), *(f"{name} bigint" for name in cumsum_cols)]
    )

    def cumsum_within_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add exclusive cumulative sums per block and group. A window function would require another shuffle."""
        totals = {}
        for batch in batches:
            for group, pdf in batch.groupby(["_block", *by], dropna=False):
                cumsum = pdf[list(weight_cols)].cumsum() + totals.get(group, 0)
                totals[group] = cumsum.iloc[-1]
                yield pdf.join(
                    (cumsum - pdf[list(weight_cols)]).set_axis(cumsum_cols, axis=1)
                )

    blocks_df = scratch.pin(sorted_df.mapInPandas(cumsum_within_block, schema))
    offset_df = attach(
        blocks_df, _compute_block_offsets(blocks_df, by, weight_cols), [*by, "_block"]
    )
    running_totals = {
        f"{name}_before": col(f"{name}_before") + col(cumsum_col)
        for name, cumsum_col in zip(weight_cols, cumsum_cols)
    }
    return offset_df.withColumns(running_totals).drop("_block", *cumsum_cols)


def centered_rank(weight: str) -> Column:
    """Return a value's average rank minus the overall mean rank, for use on ``with_running_totals`` output."""
    return col(f"{weight}_before") + (col(weight) - col(f"{weight}_total")) / 2


def compute_rank_sums(
    counts_df: DataFrame,
    value_col: str,
    series: Sequence[tuple[str, str, str]],
    by: Sequence[str] = (),
) -> dict[tuple, RankSums]:
    """Compute ``RankSums`` for a small number of groups, keyed by the ``by`` values and the index in ``series``.

    ``counts_df`` has one row per group and distinct value, and each series names the columns for ``RankSums.of``.
    Each block is aggregated by the task that sorts it, so ranks are never materialized.
    """
    sorted_df = counts_df.orderBy(cols([*by, value_col])).withColumn(
        "_block", F.spark_partition_id()
    )
    keys = ["_block", *by]

    def aggregate_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = defaultdict(RankSums)
        for batch in batches:
            for group, pdf in batch.groupby(keys):
                for i, columns in enumerate(series):
                    run_sums = RankSums.of(*(pdf[name].to_numpy() for name in columns))
                    sums[*group, i] = sums[*group, i].followed_by(run_sums)
        if sums:
            yield pd.DataFrame(
                [key + run_sums for key, run_sums in sums.items()],
                columns=[*keys, "_series", *RankSums._fields],
            )

    block_sums_df = sorted_df.mapInPandas(
        aggregate_block,
        f"{sorted_df[cols(keys)].schema.toDDL()}, _series int, {_RANK_SUMS_SCHEMA}",
    )
    totals = defaultdict(RankSums)
    for _, *fields in sorted(block_sums_df.collect()):
        key, run_sums = tuple(fields[: len(keys)]), RankSums(*fields[len(keys) :])
        totals[key] = totals[key].followed_by(run_sums)
    return totals


def _compute_block_offsets(
    blocks_df: DataFrame, by: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Compute each weight's sum over the preceding blocks and over all blocks, per group and block."""
    block_sums_df = blocks_df.groupBy("_block", *cols(by)).agg(
        F.array(*(F.sum(col(name)) for name in weight_cols))
    )
    totals = defaultdict(lambda: [0] * len(weight_cols))
    block_offsets = []
    for block, *group, block_sums in sorted(block_sums_df.collect()):
        offsets = totals[tuple(group)]
        block_offsets.append((block, group, offsets))
        totals[tuple(group)] = [
            offset + block_sum for offset, block_sum in zip(offsets, block_sums)
        ]
    rows = [
        (block, *group, *offsets, *totals[tuple(group)])
        for block, group, offsets in block_offsets
    ]
    sum_fields = [
        f"{quoted(name + suffix)} bigint"
        for suffix in ("_before", "_total")
        for name in weight_cols
    ]
    return create_literal_df(
        blocks_df.sparkSession,
        rows,
        ", ".join([block_sums_df.schema[:-1].toDDL(), *sum_fields]),
    )
