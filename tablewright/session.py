"""Spark session setup for jobs run from the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A single session does not need an isolated class loader, which would slow down codegen for every stage.
    "spark.sql.artifact.isolation.enabled": "false",
    # A report runs more distinct stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for each column expression is slow on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep one state row per parcel, which is too much state for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. The operators also work in any other session."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
