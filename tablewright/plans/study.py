"""End-to-end pipeline for the property study: acquire, clean, split and scale."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.reshape import NAME, pad_with_null_rows
from tablewright.operators.splitting import SPLIT, separate_splits
from tablewright.plans.cleaning import (
    DEFAULT_CLEANING_CONFIG,
    CleaningConfig,
    clean_homes,
)
from tablewright.plans.preparation import HOME_SEED, split_and_standardize
from tablewright.plans.snapshot import SNAPSHOT_SCHEMA, acquire_snapshot
from tablewright.sources.csv import read_validated_csv
from tablewright.sources.files import HadoopFolder
from tablewright.sources.models import save_models
from tablewright.sources.saved import SavedTable, save_tables
from tablewright.sources.scratch import ScratchSpace, compiling_wide_rows, pin
from tablewright.sources.tables import PARCEL_KEY

_log = logging.getLogger(__name__)


def rebuild_snapshot(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Build the study's snapshot, save it as CSV, overwriting any existing one, and read it back."""
    snapshot = acquire_snapshot(spark, data_dir)
    return (
        _snapshot_table(spark, output_dir)
        .replace(snapshot, "csv", origin=HadoopFolder(spark, data_dir).uri)
        .read()
    )


def get_or_create_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Read the study's CSV snapshot, building it from the source tables only if no completed snapshot exists.

    Raises ``ValueError`` if the existing snapshot was built from a different data directory.
    """
    snapshot = _snapshot_table(spark, output_dir)
    if not snapshot.exists():
        return rebuild_snapshot(spark, data_dir, output_dir)
    if snapshot.origin() not in (None, HadoopFolder(spark, data_dir).uri):
        raise ValueError(
            f"{snapshot.path} was made from {snapshot.origin()}. Renew it, or use another output folder"
        )
    _log.info("Reusing the finished snapshot in %s", snapshot.path)
    return snapshot.read()


def load_study_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Get or create the saved snapshot if ``output_dir`` is set; otherwise build one directly from the sources."""
    return (
        get_or_create_snapshot(spark, data_dir, output_dir)
        if output_dir
        else acquire_snapshot(spark, data_dir)
    )


def run_study(
    spark: SparkSession, data_dir: str, output_dir: str, seed: int = HOME_SEED
) -> dict[str, DataFrame]:
    """Run each stage on the saved output of the previous stage, and return the saved tables.

    Safe to rerun after an interruption. A completed snapshot is reused; the later stages are idempotent and are
    recomputed from it, so a new seed takes effect. The splits are written as one table partitioned by ``split``,
    so readers never see a mix of splits from different runs.
    """
    snapshot = pin(get_or_create_snapshot(spark, data_dir, output_dir))
    homes = (
        SavedTable(spark, f"{output_dir}/clean").replace(clean_homes(snapshot)).read()
    )
    prepared = split_and_standardize(homes, seed)
    splits = (
        SavedTable(spark, f"{output_dir}/splits")
        .replace(prepared.rows, partition_by=[SPLIT])
        .read()
    )
    save_models(
        spark, f"{output_dir}/models/property_study_run", {"scaler": prepared.scaler}
    )
    return {"snapshot": snapshot, "clean": homes, **separate_splits(splits)}


def clean_csv(
    spark: SparkSession,
    path: str,
    output_dir: str,
    recipe: CleaningConfig = DEFAULT_CLEANING_CONFIG,
) -> DataFrame:
    """Clean a snapshot supplied as a plain CSV file or directory, and return the cleaned homes.

    The result is saved as ``clean``. Malformed records are quarantined in ``set_aside`` and excluded from cleaning.
    """
    with ScratchSpace(spark) as scratch, compiling_wide_rows(spark):
        validated = read_validated_csv(spark, path, SNAPSHOT_SCHEMA, scratch)
        homes = clean_homes(validated.rows, recipe, is_pinned=True)
        return save_tables(
            output_dir, {"clean": homes, "set_aside": validated.set_aside}
        )["clean"]


def count_parcels(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` and ``distinct_parcels`` per ``output_name``. They match unless a parcel is duplicated."""
    keys = reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias(NAME), PARCEL_KEY)
            for name, df in outputs.items()
        ),
    )
    grouped = pad_with_null_rows(keys, list(outputs)).groupBy(
        F.col(NAME).alias("output_name")
    )
    return grouped.agg(
        F.count(PARCEL_KEY).alias("row_count"),
        F.count_distinct(PARCEL_KEY).alias("distinct_parcels"),
    )


def _snapshot_table(spark: SparkSession, output_dir: str) -> SavedTable:
    return SavedTable(spark, f"{output_dir}/snapshot", kept_versions=1)
