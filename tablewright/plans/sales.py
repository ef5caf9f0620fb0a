"""Aggregations over the sales log, which can contain any number of records per parcel.

Dates are stored and compared as strings, which orders ISO dates correctly and never fails on other formats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.functions.predicates import all_not_missing
from tablewright.operators.joins import attach, join_on, prefilter_by_keys
from tablewright.operators.per_key import latest_per_key, max_per_key
from tablewright.operators.projection import nan_to_null, select_columns
from tablewright.sources.saved import SavedTable
from tablewright.sources.scratch import ScratchSpace
from tablewright.sources.tables import PARCEL_KEY

LOG_ERROR = "logerror"
ESTIMATE_ERROR = "estimate_error"
SALE_DATE = "transactiondate"

HISTORY_KEY = [PARCEL_KEY, LOG_ERROR]


def sale_maxima(sales: DataFrame, count: str | None = None) -> DataFrame:
    """Return each parcel's maximum error and latest date, which may come from different sales. Supports streaming."""
    return max_per_key(
        sales, [PARCEL_KEY], [LOG_ERROR, SALE_DATE], count
    ).withColumnRenamed(LOG_ERROR, ESTIMATE_ERROR)


def get_latest_sales(sales: DataFrame) -> DataFrame:
    """Return the latest sale for each parcel, breaking ties by maximum error."""
    return latest_per_key(sales, [PARCEL_KEY], [SALE_DATE, LOG_ERROR])


def build_sale_history(sales: DataFrame) -> DataFrame:
    """Deduplicate sales by parcel and error, keeping the latest date for each pair."""
    return max_per_key(sales, HISTORY_KEY, [SALE_DATE])


def upsert_sale_history(history: SavedTable, sales_batch: DataFrame) -> None:
    """Upsert a batch of sales into a saved ``build_sale_history`` table.

    Only new keys and later dates are written. The upsert is idempotent, and batches may be applied in any order.
    """
    if not history.exists():
        history.replace(build_sale_history(sales_batch))
        return
    with ScratchSpace(sales_batch.sparkSession) as scratch:
        history.upsert(
            get_history_changes(
                history.read(), scratch.pin(build_sale_history(sales_batch))
            ),
            HISTORY_KEY,
        )


def get_history_changes(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows that have a new key or a later date. A small batch does not shuffle the history."""
    existing = prefilter_by_keys(history, incoming, HISTORY_KEY).select(
        *HISTORY_KEY, F.struct(SALE_DATE).alias("_known")
    )
    joined = join_on(incoming, existing, HISTORY_KEY, "left", match_nulls=True)
    # Compare structs so that a null date sorts lowest instead of making the comparison null.
    return joined.filter(
        F.isnull("_known") | (F.struct(SALE_DATE) > col("_known"))
    ).drop("_known")


def audit_repeat_sales(sales: DataFrame) -> DataFrame:
    """Return parcels with multiple sale records, and whether the maximum error ``differs`` from the latest sale's."""
    sale_counts = nan_to_null(sales).groupBy(PARCEL_KEY, SALE_DATE, LOG_ERROR).count()
    parcel_stats = sale_counts.groupBy(PARCEL_KEY).agg(
        F.sum("count").alias("sale_rows"),
        F.count("*").alias("distinct_sales"),
        F.max(LOG_ERROR).alias("max_error"),
        F.max(F.struct(SALE_DATE, LOG_ERROR))[LOG_ERROR].alias("latest_error"),
    )
    return parcel_stats.filter("sale_rows > 1").withColumn(
        "differs", ~col("max_error").eqNullSafe(col("latest_error"))
    )


def join_sales_to_parcels(
    sales: DataFrame, properties: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner join the sales that have a non-missing error to the given property columns on the parcel key."""
    parcels = nan_to_null(select_columns(properties, columns, PARCEL_KEY))
    return attach(
        sales.filter(all_not_missing(sales, [LOG_ERROR])),
        parcels,
        [PARCEL_KEY],
        "inner",
    )
