"""Tables updated incrementally from the sales stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.predicates import is_in_year
from tablewright.operators.describe import merge_moments, moments
from tablewright.operators.reshape import NAME
from tablewright.plans.sales import (
    LOG_ERROR,
    SALE_DATE,
    sale_maxima,
    join_sales_to_parcels,
)
from tablewright.plans.snapshot import STUDY_YEAR, ReferenceTables
from tablewright.sources.saved import SavedTable
from tablewright.sources.scratch import ScratchSpace
from tablewright.sources.tables import PARCEL_KEY
from tablewright.streaming.sinks import start_foreach_batch, start_upserts

COUNTY_AND_MONTH = ["fips", "sale_month"]


def maintain_sale_maxima(
    sales: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each parcel's sale count, maximum log error and latest sale date in the ``SavedTable`` at ``path``."""
    return start_upserts(
        sale_maxima(sales, count="sale_rows"), path, [PARCEL_KEY], interval
    )


def maintain_snapshot(
    sales: DataFrame,
    reference_tables: ReferenceTables,
    path: str,
    year: int = STUDY_YEAR,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the snapshot in the ``SavedTable`` at ``path``.

    The streaming state holds only each parcel's maximum log error and latest sale date. Only the parcels updated by a
    micro-batch are enriched and upserted. Parcels whose latest sale date falls outside ``year`` are deleted.
    """

    def upsert_batch(table: SavedTable, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize to read the state only once, and to broadcast a small batch instead of shuffling the properties.
        with ScratchSpace(batch_df.sparkSession) as scratch:
            maxima_df = scratch.pin(batch_df)
            updates_df = reference_tables.narrowed_to(maxima_df).describe(maxima_df)
            table.upsert(
                updates_df,
                [PARCEL_KEY],
                remove=~is_in_year(updates_df, SALE_DATE, year).eqNullSafe(True),
            )

    return start_foreach_batch(sale_maxima(sales), path, upsert_batch, interval)


def maintain_error_statistics(
    sales: DataFrame,
    properties: DataFrame,
    path: str,
    year: int = STUDY_YEAR,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain log error count, mean, stddev, min and max per county and month in the ``SavedTable`` at ``path``.

    Each micro-batch is joined to the parcels with a batch join, which can handle skewed keys, and its moments are
    merged into the saved ones. The table records the batch ID, so a replayed batch is not double-counted.
    """

    def merge_batch(table: SavedTable, batch: DataFrame, batch_id: int) -> None:
        if table.includes_batch(batch_id):
            return
        stats = moments(
            join_sales_to_parcels(batch, properties, ["fips"]),
            [LOG_ERROR],
            COUNTY_AND_MONTH,
        ).drop(NAME)
        if table.exists():
            stats = merge_moments(table.read(), stats, COUNTY_AND_MONTH)
        table.replace(stats, batch_id=batch_id)

    month = F.substring(SALE_DATE, 1, len("YYYY-MM")).alias("sale_month")
    sales_in_year = sales.filter(is_in_year(sales, SALE_DATE, year)).select(
        PARCEL_KEY, LOG_ERROR, month
    )
    return start_foreach_batch(sales_in_year, path, merge_batch, interval)
