"""Exploratory analysis reports. Each is a set of small tables holding the data for its charts and statistical tests.

Tables are built lazily on first access and reuse the counts, ranges, moments and quantiles computed for other tables.
Reports given the same ``ProfiledTable`` also share these statistics with each other. They still scan their input
several times, so persist an input that is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, numeric_columns
from tablewright.operators import (
    describe,
    distributions,
    grids,
    levels,
    missing,
    outliers,
    rank_tests,
)
from tablewright.operators.binning import EqualWidthBins
from tablewright.operators.contingency import COLUMN_LEVEL, ROW_LEVEL, ContingencyTables
from tablewright.operators.joins import join_on
from tablewright.operators.measured import ProfiledTable
from tablewright.operators.reshape import NAME
from tablewright.sources.scratch import materialize_summary

HISTOGRAM_BINS = 10
SCATTER_BINS = 50


@dataclass(frozen=True)
class Report:
    """Base class for reports on a ``source``. Each public cached property is a report table."""

    source: DataFrame | ProfiledTable

    @property
    def df(self) -> DataFrame:
        """The input DataFrame."""
        return self._measured.rows

    @cached_property
    def _measured(self) -> ProfiledTable:
        return ProfiledTable.of(self.source)

    def tables(self) -> dict[str, DataFrame]:
        """Return all report tables, keyed by name."""
        members = vars(type(self)).items()
        names = [
            name
            for name, member in members
            if isinstance(member, cached_property) and name[0] != "_"
        ]
        return {name: getattr(self, name) for name in names}


@dataclass(frozen=True)
class TableOverview(Report):
    """Overview of a table's shape, column types and missing values, with histograms of selected numeric columns."""

    key: str | None
    measures: Sequence[str]

    @cached_property
    def columns(self) -> DataFrame:
        """The profile of each column, with its ``kind`` (number or text) and a ``histogram`` if in ``measures``."""
        kind = F.when(col(NAME).isin(numeric_columns(self.df)), "number").otherwise(
            "text"
        )
        profile = missing.table_profile(self.df, self.key).withColumn("kind", kind)
        return _join_column_summaries(
            profile,
            grids.histogram_arrays(self.df, self.measures).select(NAME, "histogram"),
        )


@dataclass(frozen=True)
class NumericReport(Report):
    """Summary statistics, box plot and histogram for each numeric column."""

    measures: Sequence[str]

    @cached_property
    def statistics(self) -> DataFrame:
        """Count, mean, standard deviation, min, max and quartiles."""
        return materialize_summary(describe.describe(self.df, self.measures))

    @cached_property
    def boxes(self) -> DataFrame:
        """Box plot fences, whiskers and outlier counts."""
        return materialize_summary(
            outliers.box_summary(
                self.df, self.measures, known_quartiles=self.statistics
            )
        )

    @cached_property
    def histograms(self) -> DataFrame:
        """The range of each numeric column and the counts of its ten equal-width bins."""
        ranges = {
            row[NAME]: (row.min_value, row.max_value)
            for row in self.statistics.collect()
        }
        bins = EqualWidthBins.between(ranges, HISTOGRAM_BINS)
        return materialize_summary(grids.histogram_arrays(self.df, self.measures, bins))

    @cached_property
    def summary(self) -> DataFrame:
        """Statistics, box plot values and histogram, combined into one row per numeric column."""
        boxes = self.boxes.select(
            NAME, "whisker_low", "whisker_high", "outliers_low", "outliers_high"
        )
        return _join_column_summaries(
            self.statistics, boxes, self.histograms.select(NAME, "histogram")
        )

    @cached_property
    def fences(self) -> DataFrame:
        """Data quality summary for each numeric column: missing value count, and inner and outer outlier fences."""
        fence_exprs = (
            *outliers.fence_columns(outliers.INNER_FENCE_MULTIPLIER),
            *outliers.fence_columns(outliers.OUTER_FENCE_MULTIPLIER),
        )
        fence_names = (
            "lower_fence",
            "upper_fence",
            "far_lower_fence",
            "far_upper_fence",
        )
        return _join_column_summaries(
            self._measured.figures_table(self.measures).select(NAME, "n", "missing"),
            self.statistics.drop("n").withColumns(dict(zip(fence_names, fence_exprs))),
            self.histograms.select(NAME, "histogram"),
        )


@dataclass(frozen=True)
class UnivariateReport(Report):
    """Frequencies of the categorical columns and a ``NumericReport`` of the numeric ones. Either list may be empty."""

    categories: Sequence[str] = ()
    measures: Sequence[str] = ()

    @cached_property
    def of_measures(self) -> NumericReport:
        """The sub-report for the numeric columns."""
        return NumericReport(self._measured, self.measures)

    def tables(self) -> dict[str, DataFrame]:
        """Return all report tables, keyed by name."""
        frequencies = (
            {"frequencies": levels.frequency_table(self.df, self.categories)}
            if self.categories
            else {}
        )
        return frequencies | (self.of_measures.tables() if self.measures else {})


@dataclass(frozen=True)
class FlagTargetReport(Report):
    """Association between 0/1 flags and a target, given as both a class column and a numeric column."""

    target_class: str
    target: str
    flags: Sequence[str]

    @cached_property
    def _counts(self) -> ContingencyTables:
        return ContingencyTables(self.df, self.flags, self.target_class)

    @cached_property
    def crosstabs(self) -> DataFrame:
        """Counts by flag value and class, with marginal totals."""
        return self._counts.crosstab()

    @cached_property
    def cells(self) -> DataFrame:
        """Observed and expected counts by flag value and class."""
        return self._counts.cells()

    @cached_property
    def chi_square(self) -> DataFrame:
        """Chi-square test of independence between each flag and the target class."""
        return self._counts.chi_square()

    @cached_property
    def mann_whitney(self) -> DataFrame:
        """Mann-Whitney U test comparing the target between each flag's 0 and 1 groups."""
        return rank_tests.mann_whitney(self.df, self.target, self.flags)

    @cached_property
    def rates(self) -> DataFrame:
        """Each flag's rate per class, with its 95% confidence interval."""
        counts = self.cells.select(
            NAME, ROW_LEVEL, "observed", col(COLUMN_LEVEL).alias(self.target_class)
        )
        return describe.rate_by_class_from_counts(
            counts, ROW_LEVEL, "observed", [self.target_class]
        )

    @cached_property
    def summary(self) -> DataFrame:
        """Observed counts, expected counts and rate per flag and class, joined with both test results for the flag."""
        class_counts = self.cells.groupBy(
            NAME, col(COLUMN_LEVEL).alias(self.target_class)
        ).agg(
            _sum_for_flag_value(0, "observed").alias("n0"),
            _sum_for_flag_value(1, "observed").alias("n1"),
            _sum_for_flag_value(0, "expected").alias("expected0"),
            _sum_for_flag_value(1, "expected").alias("expected1"),
        )
        return _join_column_summaries(
            class_counts.withColumn(
                "rate", F.try_divide(col("n1"), col("n0") + col("n1"))
            ),
            self.chi_square.select(NAME, "chi2", "dof", col("p_value").alias("chi2_p")),
            self.mann_whitney.select(NAME, "u", col("p_two_sided").alias("u_p")),
        )

    @property
    def tests(self) -> DataFrame:
        """Chi-square and Mann-Whitney results for each flag, in the schema of ``BivariateReport.tests``."""
        chi_square_df = _format_test_results(
            self.chi_square, "chi_square", col("n"), "chi2", "p_value", col("dof")
        )
        mann_whitney_df = _format_test_results(
            self.mann_whitney, "mann_whitney", col("n0") + col("n1"), "u", "p_two_sided"
        )
        return chi_square_df.unionByName(mann_whitney_df)


@dataclass(frozen=True)
class NumericTargetReport(Report):
    """Association between numeric columns and a target, given as both a class column and a numeric column."""

    target_class: str
    target: str
    measures: Sequence[str]

    @cached_property
    def class_statistics(self) -> DataFrame:
        """Per-class statistics for each numeric column, with its overall mean."""
        class_stats = distributions.select_statistics(
            self._measured.distributions(self.measures, [self.target_class])
        )
        overall_stats = self._measured.figures_table([*self.measures, self.target])
        return _join_column_summaries(
            class_stats, overall_stats.select(NAME, col("mean").alias("overall_mean"))
        )

    @cached_property
    def spearman(self) -> DataFrame:
        """Spearman rank correlation between each numeric column and the target."""
        return rank_tests.spearman(self.df, self.measures, self.target)

    @cached_property
    def letter_values(self) -> DataFrame:
        """Letter values (nested tail quantiles) of each numeric column per class."""
        return distributions.select_letter_values(
            self._measured.distributions(self.measures, [self.target_class])
        )

    @cached_property
    def scatter(self) -> DataFrame:
        """2D bin counts of each numeric column against the target, per class, with bin edges."""
        bins = self._measured.bins([*self.measures, self.target], SCATTER_BINS)
        return grids.pair_grid(
            self.df, self.measures, bins, [self.target_class], self.target, edges=True
        )

    @cached_property
    def summary(self) -> DataFrame:
        """Per-class statistics joined with each column's rank correlation."""
        return _join_column_summaries(self.class_statistics, self.spearman.drop("n"))

    @property
    def tests(self) -> DataFrame:
        """Rank correlation results in the schema of ``BivariateReport.tests``."""
        return _format_test_results(
            self.spearman, "spearman", col("n"), "rho", "p_value"
        )


class BivariateReport:
    """Bivariate analysis of each flag and numeric column against a target. At most one of the lists may be empty."""

    def __init__(
        self,
        source: DataFrame | ProfiledTable,
        target_class: str,
        target: str,
        flags: Sequence[str] = (),
        measures: Sequence[str] = (),
    ) -> None:
        self._parts: dict[str, FlagTargetReport | NumericTargetReport] = {}
        if flags:
            self._parts["flag"] = FlagTargetReport(source, target_class, target, flags)
        if measures:
            self._parts["measure"] = NumericTargetReport(
                source, target_class, target, measures
            )
        if not self._parts:
            raise ValueError("Give at least one flag or measure")

    @property
    def tests(self) -> DataFrame:
        """One row per ``variable`` and ``test`` with ``n``, ``statistic``, ``dof`` and the unadjusted ``p_value``."""
        return reduce(
            DataFrame.unionByName, (report.tests for report in self._parts.values())
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all report tables, keyed by name."""
        tables = {
            f"{kind}_{name}": df
            for kind, report in self._parts.items()
            for name, df in report.tables().items()
        }
        return {"tests": self.tests, **tables}


@dataclass(frozen=True)
class MultivariateReport(Report):
    """Multivariate analysis of the numeric columns, grouped by target class."""

    target_class: str
    measures: Sequence[str]

    @cached_property
    def letter_values(self) -> DataFrame:
        """Letter values (nested tail quantiles) of each numeric column per class."""
        return distributions.select_letter_values(
            self._measured.distributions(self.measures, [self.target_class])
        )

    @cached_property
    def pair_grid(self) -> DataFrame:
        """2D bin counts for every pair of numeric columns per class, with histograms on the diagonal."""
        bins = self._measured.bins(self.measures, HISTOGRAM_BINS)
        return grids.pair_grid(
            self.df, self.measures, bins, [self.target_class], edges=True
        )

    @cached_property
    def densities(self) -> DataFrame:
        """Smoothed density curve of each numeric column per class."""
        class_stats = distributions.select_statistics(
            self._measured.distributions(self.measures, [self.target_class])
        )
        return distributions.density_curves(
            self.df, self.measures, [self.target_class], known_statistics=class_stats
        )


def _join_column_summaries(df: DataFrame, *column_summaries: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: join_on(left, F.broadcast(right), [NAME], "left"),
        column_summaries,
        df,
    )


def _sum_for_flag_value(flag_value: int, count: str) -> Column:
    return F.sum(
        F.when(col(ROW_LEVEL).cast("double") == flag_value, col(count)).otherwise(0)
    )


def _format_test_results(
    results: DataFrame,
    test_name: str,
    n: Column,
    statistic_col: str,
    p_value_col: str,
    dof: Column | None = None,
) -> DataFrame:
    return results.filter(n > 0).select(
        col(NAME).alias("variable"),
        F.lit(test_name).alias("test"),
        n.alias("n"),
        col(statistic_col).alias("statistic"),
        F.lit(dof).cast("bigint").alias("dof"),
        col(p_value_col).alias("p_value"),
    )
