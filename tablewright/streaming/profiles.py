"""Monitor the data quality of a streaming table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.missing import missing_by_column
from tablewright.operators.reshape import NAME
from tablewright.streaming.sinks import start_upserts


def maintain_missing_profile(
    stream_df: DataFrame,
    key: str | None,
    group_by: Sequence[str],
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain missing-value statistics per group and column in the ``SavedTable`` at ``path``."""
    return start_upserts(
        missing_by_column(stream_df, key, group_by), path, [*group_by, NAME], interval
    )
