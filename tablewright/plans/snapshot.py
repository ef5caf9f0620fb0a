"""Build the analysis table, or snapshot, from the properties, sales and lookup tables.

Sales are aggregated per parcel before they are joined to the properties. This avoids hot keys in the joins on the
parcel key, and the wide properties table is shuffled only once, or not at all if its data directory is bucketed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.predicates import all_not_missing, is_in_year
from tablewright.operators.joins import (
    attach,
    hint_hash_join_if_small,
    join_aggregate,
    join_lookups,
    join_membership,
    prefilter_by_keys,
)
from tablewright.operators.projection import nan_to_null
from tablewright.plans.sales import (
    ESTIMATE_ERROR,
    LOG_ERROR,
    SALE_DATE,
    get_latest_sales,
    build_sale_history,
    sale_maxima,
)
from tablewright.sources.bucketed import get_bucket_count
from tablewright.sources.scratch import pin
from tablewright.sources.tables import (
    UNIQUE_PROPERTIES,
    LOOKUPS,
    PARCEL_KEY,
    PROPERTIES,
    SALES,
    SCHEMAS,
    read_lookups,
    read_table,
)

STUDY_YEAR = 2017
COORDINATES = ["latitude", "longitude"]

_DESCRIPTIONS = ", ".join(
    f"{description} string" for _, description in LOOKUPS.values()
)
SNAPSHOT_SCHEMA = f"{SCHEMAS[PROPERTIES]}, {ESTIMATE_ERROR} double, {SALE_DATE} string, {_DESCRIPTIONS}"


@dataclass(frozen=True)
class ReferenceTables:
    """Static reference data: the properties, the parcels eligible for analysis, and the lookup tables."""

    properties: DataFrame
    admitted: DataFrame
    lookups: Mapping[str, DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> ReferenceTables:
        """Read the tables from a data directory."""
        return cls(
            read_table(spark, data_dir, PROPERTIES),
            read_table(spark, data_dir, UNIQUE_PROPERTIES),
            read_lookups(spark, data_dir),
        )

    def narrowed_to(self, parcels: DataFrame) -> ReferenceTables:
        """Prefilter the tables to the given parcels, so that ``describe`` avoids a full-table shuffle."""
        properties, eligible = (
            prefilter_by_keys(df, parcels, [PARCEL_KEY])
            for df in (self.properties, self.admitted)
        )
        return ReferenceTables(properties, eligible, self.lookups)

    def describe(self, per_parcel: DataFrame) -> DataFrame:
        """Enrich a table that has one row per parcel with all property columns and code descriptions.

        Parcels that are unmatched, ineligible or missing coordinates are dropped.
        """
        geolocated = filter_geolocated(self.properties)
        if get_bucket_count(self.properties, [PARCEL_KEY]):
            geolocated = join_membership(
                geolocated,
                hint_hash_join_if_small(self.admitted, self.properties, PARCEL_KEY),
                PARCEL_KEY,
            )
        else:
            per_parcel = join_membership(
                per_parcel, self.admitted, PARCEL_KEY, prefilter=False
            )
        per_parcel = hint_hash_join_if_small(per_parcel, self.properties, PARCEL_KEY)
        return join_lookups(
            join_aggregate(geolocated, per_parcel, PARCEL_KEY), self.lookups
        )


def filter_geolocated(properties: DataFrame) -> DataFrame:
    """Return the parcels that have both coordinates, replacing NaN with null."""
    return nan_to_null(properties.filter(all_not_missing(properties, COORDINATES)))


def build_snapshot(
    reference_tables: ReferenceTables,
    sales: DataFrame,
    year: int = STUDY_YEAR,
    latest: bool = False,
) -> DataFrame:
    """Return one row per geolocated, eligible parcel whose latest sale was in ``year``.

    ``estimate_error`` is the parcel's maximum error across all years, or that of its latest sale if ``latest`` is set.
    The year filter is applied after aggregation, so a sale in a later year excludes the parcel.
    """
    per_parcel = (
        get_latest_sales(sales).withColumnRenamed(LOG_ERROR, ESTIMATE_ERROR)
        if latest
        else sale_maxima(sales)
    )
    return reference_tables.describe(
        per_parcel.filter(is_in_year(per_parcel, SALE_DATE, year))
    )


def acquire_snapshot(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR, latest: bool = False
) -> DataFrame:
    """Run ``build_snapshot`` on the source tables in a data directory."""
    return build_snapshot(
        ReferenceTables.read(spark, data_dir),
        read_table(spark, data_dir, SALES),
        year,
        latest,
    )


def build_history(
    properties: DataFrame, sales: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per geolocated parcel and distinct error across all years, with the code descriptions."""
    joined = attach(
        pin(build_sale_history(sales)),
        filter_geolocated(properties),
        [PARCEL_KEY],
        "inner",
    )
    return join_lookups(
        joined.select(*properties.columns, LOG_ERROR, SALE_DATE), lookups
    )
