"""Contingency tables of categorical columns, with expected counts and Pearson's chi-square test of independence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.functions.p_values import chi_square_tail, p_value
from tablewright.operators.joins import attach, join_on
from tablewright.operators.reshape import NAME, melt_levels, pad_with_null_rows
from tablewright.sources.scratch import create_literal_df, materialize_summary

ROW_LEVEL = "row_level"
COLUMN_LEVEL = "column_level"
MARGIN = "All"

_TEST_SCHEMA = f"{NAME} string, n bigint, chi2 double, dof bigint, p_value double"


class ContingencyTables:
    """Contingency tables of each of the ``variables`` (rows) by the ``against`` column (columns).

    The input is scanned once, on construction. Rows missing either level are excluded from that table. Results
    identify the variable in ``column_name`` and the levels in ``row_level`` and ``column_level``.
    """

    def __init__(self, df: DataFrame, variables: Sequence[str], against: str) -> None:
        self._variables = list(variables)
        level_pairs = (
            melt_levels(df, variables, [against])
            .toDF(COLUMN_LEVEL, NAME, ROW_LEVEL)
            .dropna()
        )
        cell_counts = level_pairs.groupBy(NAME, ROW_LEVEL, COLUMN_LEVEL).count()
        # In the grouping sets output, a null level marks a subtotal over all levels.
        grouping_sets = [
            [NAME, ROW_LEVEL, COLUMN_LEVEL],
            [NAME, ROW_LEVEL],
            [NAME, COLUMN_LEVEL],
            [NAME],
        ]
        grouped = cell_counts.groupingSets(grouping_sets, NAME, ROW_LEVEL, COLUMN_LEVEL)
        self._counts = materialize_summary(
            grouped.agg(F.sum("count").alias("observed"))
        )

    def cells(self) -> DataFrame:
        """Return ``observed``, ``expected``, ``row_total``, ``column_total`` and ``n`` for all cells, even empty ones.

        The result has one row per pair of levels, so at least one of the two columns should have low cardinality.
        """
        all_cells = attach(self._row_totals(), self._column_totals(), [NAME], "inner")
        counts = join_on(
            all_cells, self._occupied(), [NAME, ROW_LEVEL, COLUMN_LEVEL], "left"
        ).fillna(0, ["observed"])
        return self._with_expected(counts)

    def crosstab(self, margins: bool = True) -> DataFrame:
        """Return the ``row_count`` of every cell, with levels cast to strings and margins labeled ``All``."""
        counts = self.cells().select(self._counts.columns)
        if margins:
            grouped_totals = pad_with_null_rows(
                self._grand_totals(), self._variables
            ).groupBy(NAME)
            grand_totals = grouped_totals.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("observed")
            )
            counts = counts.unionByName(self._margins()).unionByName(
                grand_totals, allowMissingColumns=True
            )
        levels = [
            F.coalesce(col(name).cast("string"), F.lit(MARGIN)).alias(name)
            for name in (ROW_LEVEL, COLUMN_LEVEL)
        ]
        return counts.select(NAME, *levels, col("observed").alias("row_count"))

    def chi_square(self) -> DataFrame:
        """Return ``n``, ``chi2``, ``dof`` and ``p_value`` per variable, with Yates' correction on 2x2 tables.

        Only non-empty cells are processed. Each empty cell contributes its expected count to the statistic, and
        these sum to ``n`` minus the expected counts of the non-empty cells.
        """
        with_row_totals = attach(
            self._occupied(), self._row_totals(), [NAME, ROW_LEVEL]
        )
        nonempty_cells = self._with_expected(
            attach(with_row_totals, self._column_totals(), [NAME, COLUMN_LEVEL])
        )
        deviation = F.abs(col("observed") - col("expected"))
        terms = nonempty_cells.select(
            NAME,
            "n",
            (deviation * deviation / col("expected")).alias("_pearson"),
            _exact_product("row_total", "column_total").alias("_covered"),
            _yates_chi_square(deviation).alias("_yates"),
        )
        padded_df = pad_with_null_rows(
            terms.unionByName(self._margins(), allowMissingColumns=True),
            self._variables,
        )
        sums = padded_df.groupBy(NAME).agg(
            F.max("n").alias("n"),
            ((F.count(ROW_LEVEL) - 1) * (F.count(COLUMN_LEVEL) - 1)).alias("dof"),
            F.sum("_pearson").alias("_pearson"),
            F.sum("_covered").alias("_covered"),
            F.max("_yates").alias("_yates"),
        )

        empty_cell_term = (_exact_product("n", "n") - col("_covered")).cast(
            "double"
        ) / col("n")
        dof = F.when(F.isnotnull("n"), col("dof"))
        chi2 = (
            F.when(dof == 0, 0.0)
            .when(dof == 1, col("_yates"))
            .otherwise(col("_pearson") + empty_cell_term)
        )
        per_variable_stats = sums.select(
            NAME, F.coalesce("n", F.lit(0)), chi2, dof
        ).collect()
        results = [
            (name, n, *stats, p_value(chi_square_tail, *stats))
            for name, n, *stats in per_variable_stats
        ]
        return create_literal_df(sums.sparkSession, results, _TEST_SCHEMA)

    def tested_cells(self) -> DataFrame:
        """Return every cell joined with the ``chi2``, ``dof`` and ``p_value`` of its variable."""
        per_variable_results = F.broadcast(self.chi_square().drop("n"))
        return join_on(self.cells(), per_variable_results, [NAME], "left")

    def _occupied(self) -> DataFrame:
        return self._counts.dropna()

    def _margins(self) -> DataFrame:
        return self._counts.filter(F.isnull(ROW_LEVEL) != F.isnull(COLUMN_LEVEL))

    def _row_totals(self) -> DataFrame:
        totals = self._margins().filter(F.isnull(COLUMN_LEVEL))
        return totals.select(NAME, ROW_LEVEL, col("observed").alias("row_total"))

    def _column_totals(self) -> DataFrame:
        totals = self._margins().filter(F.isnull(ROW_LEVEL))
        return totals.select(NAME, COLUMN_LEVEL, col("observed").alias("column_total"))

    def _grand_totals(self) -> DataFrame:
        totals = self._counts.filter(F.isnull(ROW_LEVEL) & F.isnull(COLUMN_LEVEL))
        return totals.select(NAME, col("observed").alias("n"))

    def _with_expected(self, cells: DataFrame) -> DataFrame:
        per_variable_totals = F.broadcast(self._grand_totals())
        expected = col("row_total").cast("double") * col("column_total") / col("n")
        return join_on(cells, per_variable_totals, [NAME], "inner").withColumn(
            "expected", expected
        )


def wide_crosstab(
    df: DataFrame, variables: Sequence[str], against: str, classes: Sequence[str]
) -> DataFrame:
    """Return one row per variable and ``level``, with a count for each of the given ``classes`` and their ``total``.

    Each variable also gets a margin row labeled ``All``. ``is_margin`` distinguishes it from a real level of that name.
    """
    level_pairs = melt_levels(
        df.filter(col(against).isin(list(classes))), variables, [against]
    )
    padded_df = pad_with_null_rows(
        level_pairs.toDF(COLUMN_LEVEL, NAME, ROW_LEVEL).dropna(), variables
    )
    class_counts = [
        F.count_if(col(COLUMN_LEVEL) == name).alias(name) for name in classes
    ]
    table = padded_df.groupingSets([[NAME, ROW_LEVEL], [NAME]], NAME, ROW_LEVEL).agg(
        (F.grouping(ROW_LEVEL) == 1).alias("is_margin"),
        *class_counts,
        F.count(COLUMN_LEVEL).alias("total"),
    )
    level = F.coalesce(col(ROW_LEVEL).cast("string"), F.lit(MARGIN))
    return (
        table.filter("is_margin OR total > 0")
        .withColumn(ROW_LEVEL, level)
        .withColumnRenamed(ROW_LEVEL, "level")
    )


def _exact_product(left: str, right: str) -> Column:
    return col(left).cast("decimal(18, 0)") * col(right).cast("decimal(18, 0)")


def _yates_chi_square(deviation: Column) -> Column:
    """Compute the Yates-corrected statistic from one cell; all cells of a 2x2 table share one absolute deviation."""
    n, row_total, col_total = (
        col(name).cast("double") for name in ("n", "row_total", "column_total")
    )
    corrected = F.greatest(deviation - 0.5, F.lit(0.0))
    return F.try_divide(
        corrected * corrected * n * n * n,
        row_total * (n - row_total) * col_total * (n - col_total),
    )
