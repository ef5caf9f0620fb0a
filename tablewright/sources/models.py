"""Persist fitted models so that later batch and streaming jobs can apply them without refitting.

Jobs may share an output folder, so each job stores its models under ``models/<job>``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.binning import EqualWidthBins, QuantileBins
from tablewright.operators.encoding import OneHotEncoder
from tablewright.operators.feature_ranking import FeatureRanking
from tablewright.operators.kmeans import KMeansModel
from tablewright.operators.least_squares import PolynomialModel
from tablewright.operators.missing import MedianFill, TypicalFill
from tablewright.operators.outliers import Fences
from tablewright.operators.regression import LinearModel
from tablewright.operators.scaling import MinMaxScaler, StandardScaler
from tablewright.sources.saved import SavedTable
from tablewright.sources.scratch import create_literal_df

Model = (
    EqualWidthBins
    | FeatureRanking
    | Fences
    | KMeansModel
    | LinearModel
    | MedianFill
    | MinMaxScaler
    | OneHotEncoder
    | PolynomialModel
    | QuantileBins
    | StandardScaler
    | TypicalFill
)

_MODEL_CLASSES = {model_class.__name__: model_class for model_class in get_args(Model)}


def models_to_df(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    """Return one row per model with its ``name``, ``kind`` and ``parameters`` (JSON, to preserve full precision)."""
    rows = [
        (name, type(model).__name__, json.dumps(asdict(model)))
        for name, model in models.items()
    ]
    return create_literal_df(spark, rows, "name string, kind string, parameters string")


def save_models(spark: SparkSession, path: str, models: Mapping[str, Model]) -> None:
    """Save a set of related models, overwriting any previously saved at ``path``."""
    SavedTable(spark, path).replace(models_to_df(spark, models))


def load_models(spark: SparkSession, path: str) -> dict[str, Model]:
    """Load the saved models, keyed by name."""
    rows = SavedTable(spark, path).read().collect()
    return {
        name: _MODEL_CLASSES[class_name](**json.loads(parameters))
        for name, class_name, parameters in rows
    }
