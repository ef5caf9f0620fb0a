"""Tests that sketch-based jobs stay within their error bounds on tables larger than the sketch size."""

import os

import pytest

from tablewright.queries import features, summaries
from tablewright.queries.vocabulary import RANK_ERROR
from tablewright.sources.tables import PROPERTIES, SALES
from tests.helpers import load


@pytest.fixture(scope="module", params=["odd", "large"])
def data_dir(request, odd_dir):
    return (
        odd_dir
        if request.param == "odd"
        else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )


def assert_rank_within_error(values, estimate, p):
    assert (values < estimate).sum() <= (p + RANK_ERROR) * values.count() + 1
    assert (values <= estimate).sum() >= (p - RANK_ERROR) * values.count() - 1


def test_approx_quartiles_within_rank_error(spark, data_dir):
    properties = load(data_dir, PROPERTIES)
    rows = summaries.approx_quartiles(spark, data_dir).collect()
    assert len(rows) == 40
    for name, n, min_value, *quartiles, max_value in rows:
        assert n == properties[name].count()
        if n == 0:
            assert [min_value, *quartiles, max_value] == [None] * 5
            continue
        assert (min_value, max_value) == (
            properties[name].min(),
            properties[name].max(),
        )
        for estimate, p in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_rank_within_error(properties[name], estimate, p)


def test_approx_distinct_counts_within_relative_error(spark, data_dir):
    properties = load(data_dir, PROPERTIES)
    rows = summaries.approx_level_counts(spark, data_dir).collect()
    assert len(rows) == 43
    for name, n, distinct_count in rows:
        assert n == properties[name].count()
        assert (
            distinct_count == pytest.approx(properties[name].nunique(), rel=0.05)
            and distinct_count <= n
        )


def test_approx_iqr_filter_within_rank_error(spark, data_dir):
    result = features.approx_iqr_filter(spark, data_dir).toPandas()
    [(p25, p75)] = set(zip(result.p25, result.p75))
    lot_sizes = result.lotsizesquarefeet
    assert len(result) == len(load(data_dir, PROPERTIES))
    assert_rank_within_error(lot_sizes, p25, 0.25)
    assert_rank_within_error(lot_sizes, p75, 0.75)
    assert (
        result.kept
        == lot_sizes.between(
            p25 - 1.5 * (p75 - p25), p75 + 1.5 * (p75 - p25), "neither"
        )
    ).all()


def test_approx_quantile_bins_within_rank_error(spark, data_dir):
    errors = load(data_dir, SALES).logerror.dropna()
    bins = (
        features.approx_quantile_bins(spark, data_dir)
        .toPandas()
        .sort_values("error_quartile")
    )
    assert list(bins.error_quartile) == ["q1", "q2", "q3", "q4"] and set(bins.n) == {
        len(errors)
    }
    assert [*bins.lower_edge, errors.max()] == [errors.min(), *bins.upper_edge]
    assert list(bins.row_count.cumsum()) == [
        (errors <= edge).sum() for edge in bins.upper_edge
    ]
    for edge, p in zip(bins.upper_edge, (0.25, 0.5, 0.75)):
        assert_rank_within_error(errors, edge, p)
