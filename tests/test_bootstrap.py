"""Tests that bootstrap confidence intervals and bands match NumPy resampling and are independent of partitioning."""

import itertools

import numpy as np
import pytest

from tablewright.operators import bootstrap_tasks
from tablewright.operators.bootstrap import (
    BootstrapConfig,
    mean_intervals,
    regression_bands,
)
from tablewright.queries import exploration, significance, study_sql
from tablewright.queries.vocabulary import PARCEL_MEASURES
from tests.helpers import NAN, assert_rows, load, run_sql

# With 1,000 replicates, the endpoints of a 95% interval fall between these quantiles with very high probability.
TOLERANCE_QUANTILES = [0.005, 0.06, 0.94, 0.995]


def assert_interval_within_bounds(low, high, resampled, tolerance):
    bounds = np.quantile(resampled, TOLERANCE_QUANTILES, axis=0)
    assert np.all((bounds[0] - tolerance <= low) & (low <= bounds[1] + tolerance))
    assert np.all((bounds[2] - tolerance <= high) & (high <= bounds[3] + tolerance))


def assert_band_within_bounds(band, x, y, num_resamples):
    band, grid = band.sort_values("point"), np.linspace(x.min(), x.max(), len(band))
    assert list(band.point) == list(range(len(band))) and set(band.n) == {len(x)}
    assert np.allclose(band.x, grid) and np.allclose(
        band.fitted, np.polynomial.Polynomial.fit(x, y, 1)(grid)
    )

    sample_indices = np.random.default_rng(0).integers(
        len(x), size=(num_resamples, len(x))
    )
    xs, ys = (
        values[sample_indices[np.ptp(x[sample_indices], axis=1) > 0]]
        for values in (x, y)
    )
    mean_x = xs.mean(axis=1, keepdims=True)
    mean_y = ys.mean(axis=1, keepdims=True)
    slopes = ((xs - mean_x) * (ys - mean_y)).sum(axis=1) / np.square(xs - mean_x).sum(
        axis=1
    )
    assert_interval_within_bounds(
        band.band_low,
        band.band_high,
        mean_y + slopes[:, None] * (grid - mean_x),
        1e-9 * np.abs(y).max(),
    )


def test_counts_are_independent_poisson_draws(column):
    sums = (
        BootstrapConfig("id", replicates=20_000)
        .sums(column([0.0, 1.0]), ["x", "1 - x"])
        .orderBy("replicate")
        .collect()
    )
    observed, *counts = (row.sums for row in sums)
    assert observed == [1, 1] and np.cov(np.transpose(counts)) == pytest.approx(
        np.eye(2), abs=0.04
    )
    assert np.bincount(np.int64(counts).ravel())[:4] / 40_000 == pytest.approx(
        np.exp(-1) / [1, 1, 2, 6], abs=0.01
    )


def test_factored_term_sum_matches_product_expression(table):
    df = table(
        "id bigint, x double, y double",
        [(0, 2.0, 3.0), (1, None, 5.0), (2, -1.0, None), (3, 4.0, 0.5)],
    )
    sums = (
        BootstrapConfig("id", replicates=50)
        .sums(df, [("x", "x", "y"), "x * x * y"])
        .orderBy("replicate")
        .collect()
    )
    assert sums[0].sums == [20, 20] and all(row.sums[0] == row.sums[1] for row in sums)


def test_rate_bar_intervals_match_binomial_resampling(spark, odd_dir):
    homes = run_sql(study_sql.CLEAN_HOMES, odd_dir).to_pandas()
    flags = {
        "county_1": homes.county == 1,
        "county_2": homes.county == 2,
        "before_1960": homes.yearbuilt < 1960,
    }
    bars = exploration.bootstrap_rate_bars(spark, odd_dir).collect()
    assert sorted(bar[:2] for bar in bars) == sorted(
        itertools.product(flags, set(homes.error_quartile))
    )
    for flag, quartile, n, rate, low, high in bars:
        values = flags[flag][homes.error_quartile == quartile]
        assert (n, rate) == (len(values), pytest.approx(values.mean()))
        assert_interval_within_bounds(
            low, high, np.random.default_rng(0).binomial(n, rate, 50_000) / n, 1 / n
        )


def test_intervals_are_deterministic_and_zero_width_for_constant_groups(
    table, monkeypatch
):
    rows = [(key, "mixed", float(key % 3 == 0)) for key in range(300)]
    rows += [
        (300, "single", 1.0),
        (301, "zeros", 0.0),
        (302, "zeros", 0.0),
        (303, "zeros", NAN),
    ]
    df = table(
        "id bigint, n string, x double", [*rows, (304, "blank", None), (305, None, 1.0)]
    )
    baseline = (
        mean_intervals(df, ["x"], BootstrapConfig("id"), ["n"])
        .drop("column_name")
        .collect()
    )
    assert {
        ("single", 1, 1, 1, 1),
        ("zeros", 2, 0, 0, 0),
        ("blank", 0, None, None, None),
    } < set(baseline)

    monkeypatch.setattr(bootstrap_tasks, "SUMS_HELD", 1)
    same_seed_df, reseeded_df = (
        mean_intervals(df.repartition(5), ["x"], BootstrapConfig("id", seed), ["n"])
        for seed in (0, 1)
    )
    assert (
        set(same_seed_df.drop("column_name").collect())
        == set(baseline)
        != set(reseeded_df.drop("column_name").collect())
    )


def test_property_regression_bands_match_numpy_resampling(spark, odd_dir):
    properties = load(odd_dir, "properties_2017")
    bands = significance.regression_bands(spark, odd_dir).toPandas()
    assert len(bands) == 4_200
    for pair in itertools.permutations(PARCEL_MEASURES, 2):
        x, y = properties[list(pair)].dropna().to_numpy().T
        assert_band_within_bounds(
            bands[(bands.x_column == pair[0]) & (bands.y_column == pair[1])],
            x,
            y,
            3_000,
        )


def test_regression_line_spans_only_pairwise_complete_rows(table):
    rows = [
        (key, float(key), *((key % 7.0, None) if key < 60 else (NAN, key % 5.0)))
        for key in range(130)
    ]
    df = table("id bigint, x double, early double, late double", rows)
    bands = regression_bands(
        df, ["x", "early", "late"], BootstrapConfig("id", replicates=20), points=2
    )
    endpoints = {("x", "early", 60): (0, 59), ("x", "late", 70): (60, 129)}
    endpoints |= {("early", "x", 60): (0, 6), ("late", "x", 70): (0, 4)}
    assert_rows(
        bands.select("x_column", "y_column", "n", "x"),
        [(*line, x) for line in endpoints for x in endpoints[line]],
    )


def test_bands_for_small_sample_with_outlier_and_constant_column(table):
    x = np.array([1.0, 1.0, 2.0, 3.0, 5.0, 6.0, 1e6])
    y = np.array([3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0])
    rows = [
        (key, *point, 0.1, None) for key, point in enumerate([*zip(x, y), (NAN, 1.0)])
    ]
    df = table("id bigint, x double, y double, flat double, blank double", rows)
    bands = regression_bands(
        df, ["x", "y", "flat", "blank"], BootstrapConfig("id"), points=9
    ).toPandas()
    by_pair = dict(list(bands.groupby(["x_column", "y_column"])))
    assert set(by_pair) == {("x", "y"), ("y", "x"), ("x", "flat"), ("y", "flat")}
    assert_band_within_bounds(by_pair["x", "y"], x, y, 50_000)
    assert_band_within_bounds(by_pair["y", "x"], y, x, 50_000)
    assert (by_pair["x", "flat"][["fitted", "band_low", "band_high"]] == 0.1).all(
        axis=None
    )
