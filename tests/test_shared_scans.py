"""Tests that reports scan their input a bounded number of times and match the output of the standalone operators."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators import describe, distributions, grids, outliers
from tablewright.operators.measured import ColumnStats, ProfiledTable
from tablewright.plans.reports import BivariateReport, NumericReport, MultivariateReport
from tablewright.sources.saved import save_tables
from tablewright.sources.scratch import pin
from tests.helpers import NAN, assert_rows

MEASURES = ["size", "age"]


@pytest.fixture(scope="module")
def rows(spark):
    measures = ["sin(id) AS y", "exp(cos(id)) AS size", "nullif(id % 40, 7) AS age"]
    return spark.range(0, 600, numPartitions=1).selectExpr(
        "id % 3 AS kind", "int(id % 5 = 0) AS flag", *measures
    )


@pytest.fixture
def scans(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def measured(rows, scans):
    """Return ``rows`` as a materialized ``ProfiledTable`` that increments ``scans`` each time it is read."""

    def count_scans(batches):
        scans.add(1)
        yield from batches

    return ProfiledTable.written(
        rows, [*MEASURES, "y"], lambda df: pin(df).mapInArrow(count_scans, df.schema)
    )


def test_column_stats_are_collected_during_write(column):
    profiled = ProfiledTable.written(
        column([1.0, NAN, None, 4.0]).repartition(3), ["x"], pin
    )
    assert profiled.figures(["x", "id"]) == {
        "x": ColumnStats(2, 2, 2.5, 1.0, 4.0),
        "id": ColumnStats(4, 0, 1.5, 0.0, 3.0),
    }
    assert profiled.with_columns({"x": F.lit(7)}).figures(["x"]) == {
        "x": ColumnStats(4, 0, 7.0, 7.0, 7.0)
    }
    assert ProfiledTable.written(column([]), ["x"], pin).figures(["x"]) == {
        "x": ColumnStats()
    }


def test_bivariate_and_multivariate_reports_share_scans(rows, measured, scans):
    bivariate = save_tables(
        None, BivariateReport(measured, "kind", "y", ["flag"], MEASURES).tables()
    )
    assert scans.value <= 6
    multivariate = save_tables(
        None, MultivariateReport(measured, "kind", MEASURES).tables()
    )
    assert scans.value <= 6 + 2

    stats_df = distributions.with_overall_mean(
        describe.describe(rows, MEASURES, ["kind"]), rows, MEASURES
    )
    for report_df, standalone_df in [
        (bivariate["flag_rates"], describe.rate_by_class(rows, ["flag"], ["kind"])),
        (bivariate["measure_class_statistics"], stats_df),
        (
            bivariate["measure_letter_values"],
            distributions.letter_values(rows, MEASURES, ["kind"]),
        ),
        (
            bivariate["measure_scatter"],
            grids.pair_grid(rows, MEASURES, 50, ["kind"], "y", edges=True),
        ),
        (
            multivariate["pair_grid"],
            grids.pair_grid(rows, MEASURES, by=["kind"], edges=True),
        ),
        (
            multivariate["densities"],
            distributions.density_curves(rows, MEASURES, ["kind"]),
        ),
    ]:
        assert report_df.dtypes == standalone_df.dtypes
        assert_rows(report_df, standalone_df.collect())


def test_iqr_filter_fits_all_bounds_in_one_scan(rows, measured, scans):
    filtered_df = outliers.iqr_filter(measured.rows, [*MEASURES, "y"], multiplier=0.1)
    expected = rows.toPandas()
    assert scans.value == 1
    for name in [*MEASURES, "y"]:
        p25, p75 = expected[name].quantile([0.25, 0.75])
        expected = expected[
            expected[name].between(
                p25 - 0.1 * (p75 - p25), p75 + 0.1 * (p75 - p25), "neither"
            )
        ]
    assert 0 < len(expected) < 300
    assert_rows(filtered_df, expected.itertuples(index=False))


def test_numeric_report_takes_at_most_four_scans(measured, scans):
    save_tables(None, NumericReport(measured, MEASURES).tables())
    assert 0 < scans.value <= 4
