"""Jobs that build tables from the properties, sales and lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.predicates import is_in_year
from tablewright.operators import joins
from tablewright.operators.projection import (
    empty_strings_to_null,
    nan_to_null,
    select_columns,
)
from tablewright.plans.sales import (
    ESTIMATE_ERROR,
    SALE_DATE,
    audit_repeat_sales,
    get_latest_sales,
    build_sale_history,
    sale_maxima,
)
from tablewright.plans.snapshot import STUDY_YEAR, acquire_snapshot, build_history
from tablewright.plans.study import rebuild_snapshot
from tablewright.queries.vocabulary import ASSESSED_VALUE, CITY
from tablewright.sources.csv import export_csv, read_csv
from tablewright.sources.saved import SavedTable
from tablewright.sources.scratch import ScratchSpace, pin, new_scratch_path
from tablewright.sources.tables import (
    UNIQUE_PROPERTIES,
    PARCEL_KEY,
    PROPERTIES,
    SALES,
    bucket_property_tables,
    read_lookups,
    read_table,
)


def property_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the snapshot of geolocated, eligible parcels last sold in 2017, and save it as CSV."""
    return rebuild_snapshot(
        spark, data_dir, output_dir or new_scratch_path(spark, "study")
    )


def property_snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot using the error of each parcel's latest sale instead of its maximum error."""
    return acquire_snapshot(spark, data_dir, latest=True)


def property_snapshot_bucketed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a data directory bucketed by parcel, and build the snapshot from it without shuffling the properties."""
    bucketed_dir = f"{output_dir or new_scratch_path(spark, 'output')}/bucketed"
    bucket_property_tables(spark, data_dir, bucketed_dir)
    return acquire_snapshot(spark, bucketed_dir)


def property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct error of each geolocated parcel, with its latest date and all property columns."""
    properties = read_table(spark, data_dir, PROPERTIES)
    sales = read_table(spark, data_dir, SALES)
    return build_history(properties, sales, read_lookups(spark, data_dir))


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the properties table as CSV and read it back, converting empty fields to null."""
    export = SavedTable(
        spark,
        f"{output_dir or new_scratch_path(spark, 'export')}/{PROPERTIES}",
        kept_versions=1,
    )
    export.replace(read_table(spark, data_dir, PROPERTIES), "csv")
    return empty_strings_to_null(export.read())


def single_file_csv_exchange(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the snapshot as a single file, ``snapshot.csv``, and read it back in parallel with record numbers."""
    path = f"{output_dir or new_scratch_path(spark, 'export')}/snapshot.csv"
    snapshot = acquire_snapshot(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        export_csv(scratch.pin(snapshot), path, order_by=[PARCEL_KEY])
    return read_csv(spark, path, snapshot.schema, number_column="record_number")


def parcel_sale_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's maximum error and latest sale date."""
    return sale_maxima(read_table(spark, data_dir, SALES))


def parcel_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date for each distinct (parcel, error) pair."""
    return build_sale_history(read_table(spark, data_dir, SALES))


def latest_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of each parcel's latest sale."""
    return get_latest_sales(read_table(spark, data_dir, SALES))


def repeat_sale_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels with multiple sale records, flagging those whose maximum error differs from their latest."""
    return audit_repeat_sales(read_table(spark, data_dir, SALES))


def sold_parcel_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assessed value of each sold parcel, with its maximum error and latest sale date."""
    return joins.join_aggregate(
        _read_assessed_values(spark, data_dir),
        parcel_sale_maxima(spark, data_dir),
        PARCEL_KEY,
    )


def admitted_parcel_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assessed value of each parcel that is eligible for analysis."""
    eligible = read_table(spark, data_dir, UNIQUE_PROPERTIES)
    return joins.join_membership(
        _read_assessed_values(spark, data_dir), eligible, PARCEL_KEY
    )


def parcels_sold_after_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full property record of each parcel with a sale in 2018, which excludes it from the snapshot."""
    sales = read_table(spark, data_dir, SALES)
    parcel_keys = (
        sales.filter(is_in_year(sales, SALE_DATE, STUDY_YEAR + 1))
        .select(PARCEL_KEY)
        .distinct()
    )
    return nan_to_null(
        joins.join_membership(
            read_table(spark, data_dir, PROPERTIES), pin(parcel_keys), PARCEL_KEY
        )
    )


def parcel_code_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's seven lookup codes with their descriptions."""
    lookups = read_lookups(spark, data_dir)
    codes = select_columns(
        read_table(spark, data_dir, PROPERTIES), list(lookups), PARCEL_KEY
    )
    return joins.join_lookups(codes, lookups)


def align_parcel_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join assessed values and sale errors, flagging which tables contain each parcel."""
    tables = {
        "properties": _read_assessed_values(spark, data_dir),
        "predictions": parcel_sale_maxima(spark, data_dir),
    }
    aligned = joins.join_aligned(tables, PARCEL_KEY)
    return aligned.select(
        PARCEL_KEY, "in_properties", "in_predictions", ASSESSED_VALUE, ESTIMATE_ERROR
    )


def attach_city_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel with the number of parcels in its city."""
    parcels = read_table(spark, data_dir, PROPERTIES).select(PARCEL_KEY, CITY)
    return joins.attach_group_size(parcels, [CITY], "city_parcels")


def _read_assessed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_to_null(
        read_table(spark, data_dir, PROPERTIES).select(PARCEL_KEY, ASSESSED_VALUE)
    )
