"""Tests that split jobs produce the expected sizes, keep each row exactly once, and fit scalers on train only."""

import math

import numpy as np
import pandas as pd

from tablewright.plans.preparation import STANDARDIZED_COLUMNS
from tablewright.queries import splits, study
from tablewright.queries.study_sql import CLEAN_HOMES
from tablewright.sources.models import load_models
from tablewright.sources.saved import SavedTable
from tablewright.sources.tables import FLOWERS, PROPERTIES, CUSTOMERS
from tests.brute_force import expected_split_sizes, standardize
from tests.helpers import load, run_sql


def index_by_key(df):
    return df.set_index(df.columns[0]).sort_index()


def assert_scaled_to_train_range(result, source):
    train = source[result.split == "train"]
    np.testing.assert_allclose(
        result[source.columns], (source - train.min()) / (train.max() - train.min())
    )


def test_exact_split_keeps_all_rows_and_has_expected_sizes(spark, odd_dir):
    result = index_by_key(splits.split_exact(spark, odd_dir).toPandas())
    properties = index_by_key(load(odd_dir, PROPERTIES))
    assert result.index.equals(properties.index)
    assert result.split.value_counts().to_dict() == expected_split_sizes(
        len(properties), by_train_share=True
    )


def test_stable_split_keeps_proportions_across_id_ranges(spark, odd_dir):
    split = index_by_key(splits.split_stable_shares(spark, odd_dir).toPandas()).split
    for subset in (split, split.iloc[:300], split.iloc[-300:]):
        proportions = subset.value_counts(normalize=True)[["train", "validate", "test"]]
        np.testing.assert_allclose(
            proportions, [0.56, 0.24, 0.2], atol=2.5 / math.sqrt(len(subset))
        )


def test_stratified_split_is_exact_in_every_stratum_including_null(spark, odd_dir):
    result = index_by_key(splits.split_stratified(spark, odd_dir).toPandas())
    assert result.propertylandusetypeid.equals(
        index_by_key(load(odd_dir, PROPERTIES)).propertylandusetypeid
    )
    for _, stratum in result.groupby("propertylandusetypeid", dropna=False):
        assert stratum.split.value_counts().to_dict() == expected_split_sizes(
            len(stratum), by_train_share=False
        )


def test_features_and_target_are_saved_separately_with_matching_splits(
    spark, odd_dir, tmp_path
):
    result = index_by_key(
        splits.split_features_target(spark, odd_dir, str(tmp_path)).toPandas()
    )
    customers = index_by_key(load(odd_dir, CUSTOMERS)).rename(
        columns={"spending_score": "target"}
    )
    pd.testing.assert_frame_equal(result.drop(columns="split"), customers)
    for name, size in expected_split_sizes(len(customers), by_train_share=True).items():
        features = index_by_key(
            SavedTable(spark, f"{tmp_path}/{name}_features").read().toPandas()
        )
        target = index_by_key(
            SavedTable(spark, f"{tmp_path}/{name}_target").read().toPandas()
        )
        assert (list(features), list(target), len(target)) == (
            ["gender", "age", "annual_income"],
            ["target"],
            size,
        )
        assert (
            list(features.index)
            == list(target.index)
            == list(result.index[result.split == name])
        )


def test_prepare_mall_customers_filters_encodes_splits_and_scales(
    spark, odd_dir, tmp_path
):
    result = index_by_key(
        splits.prepare_mall_customers(spark, odd_dir, str(tmp_path)).toPandas()
    )
    customers = index_by_key(load(odd_dir, CUSTOMERS))
    p25, p75 = customers.annual_income.quantile([0.25, 0.75])
    inliers = customers[customers.annual_income < p75 + 1.5 * (p75 - p25)]

    assert result.index.equals(inliers.index)
    assert result.split.value_counts().to_dict() == expected_split_sizes(
        len(inliers), by_train_share=True
    )
    assert (result.male == (inliers.gender == "Male")).all()
    assert_scaled_to_train_range(result, inliers.drop(columns="gender"))
    scaler = load_models(spark, f"{tmp_path}/models/prepare_mall_customers")["scaler"]
    assert (
        scaler.maxima
        == inliers[result.split == "train"].max(numeric_only=True).to_dict()
    )


def test_prepare_flowers_scales_to_train_range(spark, odd_dir):
    result = index_by_key(splits.prepare_flowers(spark, odd_dir).toPandas())
    assert_scaled_to_train_range(result, index_by_key(load(odd_dir, FLOWERS)))


def test_homes_are_standardized_with_train_statistics(spark, odd_dir):
    result = index_by_key(study.split_standardize_properties(spark, odd_dir).toPandas())
    homes = index_by_key(run_sql(CLEAN_HOMES, odd_dir).to_pandas())
    pd.testing.assert_frame_equal(result[homes.columns], homes)
    assert result.split.value_counts().to_dict() == expected_split_sizes(
        len(homes), by_train_share=False
    )

    raw = homes[list(STANDARDIZED_COLUMNS)]
    z_scores = result[[f"{name}_scaled" for name in STANDARDIZED_COLUMNS]]
    np.testing.assert_allclose(
        z_scores, standardize(raw, raw[result.split == "train"]), atol=1e-9
    )
    assert (result.assessmentyear_scaled == 0).all()


def test_samples_at_most_200_rows_per_group(spark, odd_dir):
    properties = load(odd_dir, PROPERTIES).dropna(subset=["fips", "taxvaluedollarcnt"])
    groups = properties.groupby(
        ["fips", (properties.taxdelinquencyflag == "Y").astype(int)]
    )
    samples = (
        splits.sample_by_class(spark, odd_dir)
        .toPandas()
        .groupby(["fips", "delinquent"])
    )
    assert samples.groups.keys() == groups.groups.keys()
    for key, group in groups:
        sample = samples.get_group(key)
        assert sorted(sample.draw) == list(range(1, min(200, len(group)) + 1))
        assert set(sample.group_size) == {len(group)}
        assert sample.parcelid.is_unique and sample.parcelid.isin(group.parcelid).all()
