"""Streaming sinks that store their checkpoints alongside their output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.sources.saved import SavedTable


def start_foreach_batch(
    stream_df: DataFrame,
    path: str,
    write_fn: Callable[[SavedTable, DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Call ``write_fn(table, batch_df, batch_id)`` with the new or updated rows of each micro-batch.

    The last batch may be replayed after a restart, so ``write_fn`` must be idempotent.
    """
    table = SavedTable(stream_df.sparkSession, path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(table, batch_df, batch_id)

    return _start(
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
        path,
        interval,
    )


def start_upserts(
    agg_df: DataFrame, path: str, key: Sequence[str], interval: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregate into a ``SavedTable``, writing only the groups updated by each micro-batch."""
    return start_foreach_batch(
        agg_df,
        path,
        lambda table, batch_df, batch_id: table.upsert(batch_df, key),
        interval,
    )


def start_appends(
    stream_df: DataFrame, path: str, interval: str | None
) -> StreamingQuery:
    """Append each row exactly once to a Parquet folder that can be read with ``spark.read.parquet``."""
    return _start(
        stream_df.writeStream.format("parquet").option("path", path), path, interval
    )


def _start(writer: DataStreamWriter, path: str, interval: str | None) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{path}/_progress").start()
