"""Size estimates for choosing a join strategy without triggering a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Lookup tables and summaries up to this size are broadcast even when automatic broadcast joins are disabled.
ALWAYS_BROADCAST_BYTES = 256 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a scan and is very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is within the session's broadcast threshold or ``ALWAYS_BROADCAST_BYTES``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= max(threshold, ALWAYS_BROADCAST_BYTES)
