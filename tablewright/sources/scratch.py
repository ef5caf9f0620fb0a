"""Materialize intermediate results so that they are computed once and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.files import HadoopFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Summaries with at most this many rows are inlined in the query plan instead of written to files.
INLINE_SUMMARY_ROWS = 10_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_COMPILED_METHOD_BYTES = 8_000

_app_scratch_folders: dict[str, str] = {}
_local_folder: str | None = None


def set_local_scratch_folder(folder: str) -> None:
    """Set the fallback scratch folder for local sessions that have none configured."""
    global _local_folder
    _local_folder = folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Local sessions with none configured use the warehouse directory."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_folder or spark.conf.get("spark.sql.warehouse.dir")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the cluster's shared folder. Its contents are deleted when the application exits."""
    return f"{_get_app_scratch_folder(spark)}/{purpose}-{uuid.uuid4().hex[:16]}"


def pin(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in scratch space and read it back. The files are kept until the application exits.

    Subsequent reads benefit from column pruning and accurate size statistics.
    Use a ``ScratchSpace`` instead for intermediate data that the caller's result does not read.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "table"))


class ScratchSpace:
    """Context manager that materializes DataFrames and deletes their files on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = HadoopFolder(spark, _get_app_scratch_folder(spark))
        self._tables: dict[str, DataFrame | None] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for name in self._tables:
            self._folder.discard(name)

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back."""
        name = self._folder.new_name("table")
        self._tables[name] = None
        self._tables[name] = _write_and_reload(df, self._folder.child(name))
        return self._tables[name]

    def pin_apart(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Like ``pin``, but partitioned by a non-null boolean column so that filters on it prune partitions."""
        spark = df.sparkSession
        name = self._folder.new_name("table")
        self._tables[name] = None
        with _enable_shuffle_cleanup(spark), _allow_two_concurrent_writers(spark):
            df.write.partitionBy(flag_column).parquet(self._folder.child(name))
        self._tables[name] = spark.read.schema(df.schema).parquet(
            self._folder.child(name)
        )
        return self._tables[name]

    def release(self, pinned_df: DataFrame) -> None:
        """Delete the files of a DataFrame returned by ``pin`` without waiting for the context to exit."""
        for name, df in self._tables.items():
            if df is pinned_df:
                self._folder.discard(name)


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate with a few rows per group: inline it in the query plan if small, else ``pin`` it."""
    summary.persist()
    try:
        head = summary.limit(INLINE_SUMMARY_ROWS + 1).toArrow()
        if head.num_rows > INLINE_SUMMARY_ROWS:
            return pin(summary)
        return summary.sparkSession.createDataFrame(head, summary.schema)
    finally:
        summary.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. fitted parameters) that is inlined in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def compiling_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage codegen for stages whose generated methods are too large to JIT-compile.

    Stages with expressions over dozens of columns hit this limit and run several times slower when interpreted.
    """
    previous_value = spark.conf.get(_METHOD_LIMIT_SETTING)
    spark.conf.set(
        _METHOD_LIMIT_SETTING, min(int(previous_value), _COMPILED_METHOD_BYTES)
    )
    try:
        yield
    finally:
        spark.conf.set(_METHOD_LIMIT_SETTING, previous_value)


def _get_app_scratch_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _app_scratch_folders:
        _app_scratch_folders[shared_folder] = HadoopFolder(
            spark, shared_folder
        ).make_temporary_folder("tablewright")
    return _app_scratch_folders[shared_folder]


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with _enable_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _allow_two_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Allow two open writers per task. The limit is 3 because a task falls back to sorting once it reaches it."""
    previous_value = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, 3)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_value)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as a write completes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
