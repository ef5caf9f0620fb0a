"""Prepare datasets for modelling. Scalers are fitted on the train split only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import col, numeric_columns
from tablewright.operators.binning import QuantileBins
from tablewright.operators.encoding import OneHotEncoder
from tablewright.operators.missing import MedianFill
from tablewright.operators.outliers import Fences, iqr_filter_upper
from tablewright.operators.projection import drop_columns, rename_columns
from tablewright.operators.quantiles import QUARTILES, fit_quantiles
from tablewright.operators.scaling import SCALED_SUFFIX, MinMaxScaler, StandardScaler
from tablewright.operators.splitting import (
    TRAIN_BASED_FRACTIONS,
    VALIDATE_BASED_FRACTIONS,
    separate_splits,
    split_exact,
    filter_train_rows,
)
from tablewright.sources.models import load_models, models_to_df, save_models
from tablewright.sources.tables import PARCEL_KEY, CUSTOMER_KEY

HOME_SEED = 123
SHOPPER_SEED = 3210

# Columns of the cleaned homes to standardize, in the order their z-score columns are added.
STANDARDIZED_COLUMNS = (
    "bathrooms",
    "calculatedfinishedsquarefeet",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "rawcensustractandblock",
    "regionidcity",
    "roomcnt",
    "bedrooms",
    "home_age",
    "yearbuilt",
    "structuretaxvaluedollarcnt",
    "home_value",
    "assessmentyear",
    "landtaxvaluedollarcnt",
    "taxamount",
)

_LOT = "lotsizesquarefeet"
_VALUE = "taxvaluedollarcnt"
_AREA = "calculatedfinishedsquarefeet"


@dataclass(frozen=True)
class ScaledSplits:
    """The ``unsplit`` input, the scaled ``rows`` with a ``split`` column, and the ``scaler`` fitted on train."""

    unsplit: DataFrame
    rows: DataFrame
    scaler: StandardScaler | MinMaxScaler

    def tables(self, model_name: str) -> dict[str, DataFrame]:
        """Return the unsplit table, the three splits, and the scaler parameters under ``models/<model_name>``."""
        scaler_df = models_to_df(self.rows.sparkSession, {"scaler": self.scaler})
        return {
            "unsplit": self.unsplit,
            **separate_splits(self.rows),
            f"models/{model_name}": scaler_df,
        }


def split_homes(homes_df: DataFrame, seed: int = HOME_SEED) -> DataFrame:
    """Add the study's train/validate/test ``split`` column to the cleaned homes."""
    return split_exact(homes_df, PARCEL_KEY, seed, VALIDATE_BASED_FRACTIONS)


def split_and_standardize(homes_df: DataFrame, seed: int = HOME_SEED) -> ScaledSplits:
    """Split the cleaned homes and add a ``<column>_scaled`` z-score for each of ``STANDARDIZED_COLUMNS``."""
    split_df = split_homes(homes_df, seed)
    scaler = StandardScaler.fit(filter_train_rows(split_df), STANDARDIZED_COLUMNS)
    return ScaledSplits(homes_df, scaler.transform(split_df, SCALED_SUFFIX), scaler)


def split_and_minmax(df: DataFrame, key: str, seed: int) -> ScaledSplits:
    """Split a DataFrame and min-max scale its non-key numeric columns in place, using the train split's range."""
    split_df = split_exact(df, key, seed, TRAIN_BASED_FRACTIONS)
    scaler = MinMaxScaler.fit(filter_train_rows(split_df), numeric_columns(df, key))
    return ScaledSplits(df, scaler.transform(split_df), scaler)


def prepare_shoppers(shoppers_df: DataFrame, seed: int = SHOPPER_SEED) -> ScaledSplits:
    """Drop high-income outliers, split, scale the numeric columns, and replace ``gender`` with a ``male`` indicator."""
    scaled = split_and_minmax(
        iqr_filter_upper(shoppers_df, "annual_income"), CUSTOMER_KEY, seed
    )
    encoded_df = OneHotEncoder("gender", levels=["Male"], prefix="gender").transform(
        scaled.rows
    )
    prepared_df = drop_columns(
        rename_columns(encoded_df, {"gender_Male": "male"}), ["gender"]
    )
    return ScaledSplits(scaled.unsplit, prepared_df, scaled.scaler)


@dataclass(frozen=True)
class ParcelPreprocessor:
    """A lot size imputer and outlier fences, value quartile bins and an area scaler, fitted together."""

    lot_fill: MedianFill
    lot_fences: Fences
    value_bins: QuantileBins
    area_scaler: StandardScaler

    @classmethod
    def fit(cls, parcels: DataFrame) -> ParcelPreprocessor:
        """Fit all parameters on the parcels' original values, before imputation."""
        quartiles = fit_quantiles(parcels, [_LOT, _VALUE], QUARTILES)
        p25, median, p75 = quartiles[_LOT]
        return cls(
            MedianFill({_LOT: median}),
            Fences(p25, p75),
            QuantileBins(_VALUE, quartiles[_VALUE]),
            StandardScaler.fit(parcels, [_AREA]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ParcelPreprocessor:
        """Load a preprocessor written by ``save``."""
        return cls(**load_models(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted parameters."""
        save_models(spark, path, vars(self))

    def transform(self, parcels: DataFrame) -> DataFrame:
        """Return each parcel's key, ``lot_size``, ``lot_outlier``, ``value_quartile`` and ``area_scaled``."""
        scaled_df = self.area_scaler.transform(self.lot_fill.transform(parcels))
        return self.value_bins.transform(scaled_df, "value_quartile").select(
            PARCEL_KEY,
            col(_LOT).alias("lot_size"),
            (~self.lot_fences.contain(_LOT)).alias("lot_outlier"),
            "value_quartile",
            col(_AREA).alias("area_scaled"),
        )
