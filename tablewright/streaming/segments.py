"""Assign streaming rows to segments using a fitted segmentation model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.kmeans import CLUSTER
from tablewright.operators.projection import select_columns
from tablewright.plans.segments import SegmentationModel
from tablewright.sources.saved import SavedTable
from tablewright.streaming.sinks import start_appends


def append_segments(
    stream_df: DataFrame,
    key: str,
    model: SegmentationModel,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each row's key, scaled features and cluster label to the Parquet folder at ``path``.

    The first run saves ``model`` alongside the checkpoint. Restarts load that copy and ignore the argument,
    so all output rows are labeled by the same model.
    """
    spark = stream_df.sparkSession
    model_path = f"{path}/_model"
    if not SavedTable(spark, model_path).exists():
        model.save(spark, model_path)
    model = SegmentationModel.load(spark, model_path)
    labeled_df = select_columns(
        model.label(stream_df), [*model.kmeans.features, CLUSTER], key
    )
    return start_appends(labeled_df, path, interval)
