"""Streaming jobs. Each processes the files available in its source table and returns the persisted result.

Rerunning a job with the same ``output_dir`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.scaling import StandardScaler
from tablewright.plans.segments import SegmentationModel
from tablewright.plans.snapshot import ReferenceTables
from tablewright.sources.saved import SavedTable
from tablewright.sources.scratch import new_scratch_path
from tablewright.sources.tables import (
    PARCEL_KEY,
    PROPERTIES,
    SALES,
    CUSTOMER_KEY,
    CUSTOMERS,
    read_table,
    stream_table,
)
from tablewright.streaming.profiles import maintain_missing_profile
from tablewright.streaming.sales import (
    maintain_error_statistics,
    maintain_sale_maxima,
    maintain_snapshot,
)
from tablewright.streaming.segments import append_segments

# Default customer segments: young high spenders, low spenders, and older average spenders.
FIXED_SEGMENTER = SegmentationModel.from_centers(
    StandardScaler(
        means={"age": 42.0, "spending_score": 52.0},
        deviations={"age": 16.0, "spending_score": 32.0},
    ),
    centers=[(-0.75, 0.875), (-0.25, -1.0), (1.0, 0.0)],
)


def stream_transaction_maxima(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each parcel's sale count, maximum log error and latest sale date."""
    path = _output_path(spark, output_dir, "sale_maxima")
    maintain_sale_maxima(stream_table(spark, data_dir, SALES), path).awaitTermination()
    return SavedTable(spark, path).read()


def stream_property_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the snapshot table, upserting and deleting parcels as their sales arrive."""
    path = _output_path(spark, output_dir, "live_snapshot")
    maintain_snapshot(
        stream_table(spark, data_dir, SALES),
        ReferenceTables.read(spark, data_dir),
        path,
    ).awaitTermination()
    return SavedTable(spark, path).read()


def stream_missing_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update missing-value counts per county and column as property files arrive."""
    path = _output_path(spark, output_dir, "missing_profile")
    maintain_missing_profile(
        stream_table(spark, data_dir, PROPERTIES), PARCEL_KEY, ["fips"], path
    ).awaitTermination()
    return SavedTable(spark, path).read()


def stream_error_by_county(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update log error statistics per county and month of 2017, including late-arriving sales."""
    path = _output_path(spark, output_dir, "error_statistics")
    properties_df = read_table(spark, data_dir, PROPERTIES)
    maintain_error_statistics(
        stream_table(spark, data_dir, SALES), properties_df, path
    ).awaitTermination()
    return SavedTable(spark, path).read()


def stream_assign_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign incoming customers to segments, using the same model across all runs.

    The first run picks the model saved by ``segment_mall_customers`` if it exists in ``output_dir``,
    and falls back to ``FIXED_SEGMENTER`` otherwise.
    """
    base_dir = output_dir or new_scratch_path(spark, "stream")
    model_path = f"{base_dir}/models/segment_mall_customers"
    path = f"{base_dir}/labelled_shoppers"
    model = (
        SegmentationModel.load(spark, model_path)
        if SavedTable(spark, model_path).exists()
        else FIXED_SEGMENTER
    )
    append_segments(
        stream_table(spark, data_dir, CUSTOMERS), CUSTOMER_KEY, model, path
    ).awaitTermination()
    return spark.read.parquet(path)


def _output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir or new_scratch_path(spark, 'stream')}/{name}"
