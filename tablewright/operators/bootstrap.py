"""Single-pass Poisson bootstrap for confidence intervals and bands, without materializing any resample.

In a resample of a large table, each row appears a Poisson(1) number of times (Chamandy et al., 2012). These weights
are derived from a hash of the row's key, so they are deterministic across runs and partitionings. Each task multiplies
the weights of all replicates by its rows' terms, and a single aggregation combines the partial sums.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tablewright.functions.columns import (
    col,
    cols,
    double_sql,
    number_sql,
    require_columns,
)
from tablewright.functions.predicates import all_not_missing
from tablewright.functions.scalars import seeded_hash
from tablewright.operators.bootstrap_tasks import REPLICATE, replicate_sums
from tablewright.operators.classes import any_class_names
from tablewright.operators.reshape import NAME
from tablewright.sources.scratch import create_literal_df

# For regressions on up to this many rows, keep only replicates that draw exactly n rows, which are true resamples.
SMALL_SAMPLE_THRESHOLD = 50

# A replicate's x is treated as constant if its variance is below this fraction of its mean square.
_CONSTANT_TOLERANCE = 1e-13
_LINE_SCHEMA = """
    line int, x_column string, x0 double, y_column string, y0 double,
    n bigint, low double, high double, terms array<int>
"""
_BAND_SCHEMA = """
    x_column string, y_column string, point int, n bigint, x double, fitted double, band_low double, band_high double
"""


@dataclass(frozen=True)
class BootstrapConfig:
    """Resampling settings. Rows are identified by ``key``, and rows that share a key are sampled together."""

    key: str
    seed: int = 0
    replicates: int = 1000
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if self.replicates < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "Ask for at least one replicate, and a confidence between 0 and 1"
            )

    @property
    def tails(self) -> tuple[float, float]:
        """The quantile probabilities of the lower and upper confidence bounds."""
        return (1 - self.confidence) / 2, (1 + self.confidence) / 2

    def sums(
        self,
        df: DataFrame,
        terms: Sequence[str | tuple[str, ...]],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the weighted sums of the terms per class and ``replicate``, in the array column ``sums``.

        Replicate 0 is the original sample, where every row has weight 1. A term is a SQL expression or a tuple of SQL
        factors to multiply. Each factor is sent to a task only once, however many terms use it. A term that is null or
        has a null factor contributes zero.
        """
        products = [(term,) if isinstance(term, str) else term for term in terms]
        factor_indices = {
            factor: i
            for i, factor in enumerate(dict.fromkeys(itertools.chain(*products)))
        }
        factor_columns = [
            F.expr(f"nvl(double({factor}), 0D) AS _factor_{i}")
            for factor, i in factor_indices.items()
        ]
        row_seed = seeded_hash(self.key, self.seed).alias(REPLICATE)
        factors_df = df.filter(all_not_missing(df, by)).select(
            *cols(by), row_seed, *factor_columns
        )

        term_names = [f"_term_{i}" for i in range(len(terms))]
        term_factors = {
            name: [factor_indices[factor] for factor in product]
            for name, product in zip(term_names, products)
        }
        schema = StructType(
            [
                *factors_df.schema[: len(by) + 1],
                *(StructField(name, DoubleType()) for name in term_names),
            ]
        )
        partial_sums_df = factors_df.mapInArrow(
            partial(replicate_sums, len(by), self.replicates, term_factors), schema
        )
        totals = F.expr(
            f"array({', '.join(f'sum({name})' for name in term_names)}) AS sums"
        )
        return partial_sums_df.groupBy(*cols(by), REPLICATE).agg(totals)


@any_class_names
def mean_intervals(
    df: DataFrame,
    columns: Sequence[str],
    bootstrap: BootstrapConfig,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, the ``mean`` and its percentile interval (``ci_low``, ``ci_high``) per class and column.

    The mean of a 0/1 column is its rate. Unlike a normal approximation, the interval stays within the observed range.
    """
    require_columns(df, columns)
    terms = [
        term
        for value in map(number_sql, columns)
        for term in (f"isnotnull({value})", value)
    ]
    sums_df = bootstrap.sums(df, terms, by).select(
        "*", F.posexplode(F.lit(list(columns))).alias("_place", NAME)
    )
    count, total = (col("sums")[2 * col("_place") + offset] for offset in (0, 1))
    mean = F.try_divide(total, count)
    is_original = col(REPLICATE) == 0
    ci_bounds = F.percentile(F.when(~is_original, mean), list(bootstrap.tails))
    return sums_df.groupBy(*cols(by), NAME).agg(
        F.max(F.when(is_original, count)).cast("bigint").alias("n"),
        F.max(F.when(is_original, mean)).alias("mean"),
        ci_bounds[0].alias("ci_low"),
        ci_bounds[1].alias("ci_high"),
    )


def regression_bands(
    df: DataFrame, columns: Sequence[str], bootstrap: BootstrapConfig, points: int = 100
) -> DataFrame:
    """Fit a least-squares line with a confidence band (``band_low``, ``band_high``) to every ordered pair of columns.

    Each line uses the ``n`` rows where both values are present, and ``fitted`` is its value at each ``point`` of an
    evenly spaced grid over their ``x`` range. Pairs with constant x produce no rows, and replicates with constant x are
    dropped. The table is scanned twice regardless of the number of pairs and replicates, and a third time if any pair
    has a small sample.
    """
    require_columns(df, columns)
    if points < 2:
        raise ValueError("A band needs at least two points")
    lines = _fit_lines(df, columns)
    large_n_lines, small_n_lines = (
        [line for line in lines if (line.n <= SMALL_SAMPLE_THRESHOLD) == is_small]
        for is_small in (False, True)
    )
    band_dfs = [create_literal_df(df.sparkSession, [], _BAND_SCHEMA)]
    if large_n_lines:
        band_dfs.append(
            _compute_confidence_bands(
                _fit_replicates(df, large_n_lines, bootstrap),
                len(large_n_lines),
                bootstrap,
                points,
            )
        )
    if small_n_lines:
        # Oversample, since only about 1 in sqrt(2 * pi * n) replicates draws exactly n rows.
        oversampled_config = replace(
            bootstrap,
            replicates=math.ceil(
                bootstrap.replicates * math.sqrt(2 * math.pi * SMALL_SAMPLE_THRESHOLD)
            ),
        )
        small_n_df = df.filter(
            " OR ".join(
                f"isnotnull({line.x.sql} + {line.y.sql})" for line in small_n_lines
            )
        )
        band_dfs.append(
            _compute_confidence_bands(
                _fit_replicates(small_n_df, small_n_lines, oversampled_config).filter(
                    "drawn = n"
                ),
                len(small_n_lines),
                bootstrap,
                points,
            )
        )
    return reduce(DataFrame.union, band_dfs)


class _CenteredColumn(NamedTuple):
    """A column centered on a typical value to avoid precision loss in sums of squares."""

    name: str
    origin: float

    @property
    def sql(self) -> str:
        return f"({number_sql(self.name)} - {double_sql(self.origin)})"


class _RegressionLine(NamedTuple):
    x: _CenteredColumn
    y: _CenteredColumn
    n: int
    low: float
    high: float

    def terms(self) -> list[tuple[str, ...]]:
        """Return the factors of the terms 1, x, y, x * x and x * y, for rows where both values are present.

        The regression with x and y swapped shares all but one of these terms.
        """
        x, y = self.x.sql, self.y.sql
        has_x = f"isnotnull({x})"
        has_y = f"isnotnull({y})"
        return [
            tuple(sorted(term))
            for term in ((has_x, has_y), (x, has_y), (y, has_x), (x, x, has_y), (x, y))
        ]


def _fit_lines(df: DataFrame, columns: Sequence[str]) -> list[_RegressionLine]:
    """Compute the centering values, row count and x range for each ordered pair of columns.

    Rows are first aggregated by null pattern, so the per-row cost scales with the number of columns rather than pairs.
    """
    values_df = df.selectExpr(
        *(f"{number_sql(name)} AS x{i}" for i, name in enumerate(columns))
    )
    stats_template = "struct(count({0}) AS n, min({0}) AS low, max({0}) AS high, percentile_approx({0}, 0.5, 10) AS median)"
    column_stats = F.expr(
        f"array({', '.join(map(stats_template.format, values_df.columns))}) AS extents"
    )
    null_patterns_df = values_df.groupBy(*map(F.isnull, values_df.columns)).agg(
        column_stats
    )
    x_stats_df = null_patterns_df.selectExpr(
        "extents.n AS counts", "posexplode(extents) AS (x, extent)"
    )
    pairs_df = x_stats_df.selectExpr(
        "x", "extent.*", "posexplode(counts) AS (y, n_y)"
    ).filter("n > 0 AND n_y > 0")
    pair_stats_df = pairs_df.groupBy("x", "y").agg(
        F.max_by("median", "n"), F.sum("n"), F.min("low"), F.max("high")
    )
    rows = sorted(pair_stats_df.collect())
    centered = {
        x: _CenteredColumn(columns[x], origin) for x, y, origin, *_ in rows if x == y
    }
    return [
        _RegressionLine(centered[x], centered[y], n, low, high)
        for x, y, _, n, low, high in rows
        if x != y and low != high
    ]


def _fit_replicates(
    df: DataFrame, lines: Sequence[_RegressionLine], bootstrap: BootstrapConfig
) -> DataFrame:
    """Refit each line per replicate, returning the sample size ``drawn`` and predictions ``at_low`` and ``at_high``."""
    terms = list(dict.fromkeys(term for line in lines for term in line.terms()))
    rows = [
        (i, *line.x, *line.y, *line[2:], list(map(terms.index, line.terms())))
        for i, line in enumerate(lines)
    ]
    lines_df = create_literal_df(df.sparkSession, rows, _LINE_SCHEMA)
    sums_df = bootstrap.sums(df, terms).withColumn(
        "line", F.explode(F.lit(list(range(len(lines)))))
    )
    sample_size, sx, sy, sxx, sxy = (col("sums")[col("terms")[i]] for i in range(5))
    scaled_variance = sxx * sample_size - sx * sx
    slope = F.try_divide(sxy * sample_size - sx * sy, scaled_variance)
    predictions = {
        f"at_{bound}": col("y0")
        + sy / sample_size
        + slope * (col(bound) - col("x0") - sx / sample_size)
        for bound in ("low", "high")
    }
    non_constant_df = sums_df.join(F.broadcast(lines_df), "line").filter(
        scaled_variance > _CONSTANT_TOLERANCE * sxx * sample_size
    )
    return non_constant_df.withColumns({"drawn": sample_size, **predictions})


def _compute_confidence_bands(
    fits_df: DataFrame, num_lines: int, bootstrap: BootstrapConfig, points: int
) -> DataFrame:
    endpoints = F.struct("at_low", "at_high")
    is_original = col(REPLICATE) == 0
    # Repartition explicitly: the rows are few but expensive, and Spark would otherwise coalesce them into one task.
    num_partitions = min(
        num_lines, fits_df.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned_df = fits_df.repartition(num_partitions, "x_column", "y_column")
    per_line_df = repartitioned_df.groupBy(
        "x_column", "y_column", "n", "low", "high"
    ).agg(
        F.max(F.when(is_original, endpoints)).alias("own"),
        F.collect_list(F.when(~is_original, endpoints)).alias("others"),
    )
    fraction = col("point") / (points - 1)

    def evaluate_line(line: Column) -> Column:
        return _interpolate(line["at_low"], line["at_high"], fraction)

    grid_df = per_line_df.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    return grid_df.withColumn(
        "values", F.sort_array(F.transform("others", evaluate_line))
    ).select(
        *("x_column", "y_column", "point", "n"),
        _interpolate(col("low"), col("high"), fraction),
        evaluate_line(col("own")),
        *(_quantile(col("values"), probability) for probability in bootstrap.tails),
    )


def _quantile(sorted_values: Column, probability: float) -> Column:
    position = (F.size(sorted_values) - 1) * probability
    return _interpolate(
        F.get(sorted_values, F.floor(position)),
        F.get(sorted_values, F.ceil(position)),
        position % 1,
    )


def _interpolate(start: Column, end: Column, fraction: Column) -> Column:
    return F.when(fraction == 1, end).otherwise(start + (end - start) * fraction)
