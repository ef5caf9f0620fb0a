"""Clean the snapshot into a table of single-unit homes with no missing values.

The pipeline is defined as a list of steps. ``clean_homes`` applies them, and ``compute_cleaning_funnel``
reports the row, column and null counts after each of the same steps.
"""

from __future__ import annotations

import operator
from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, data_columns, require_columns
from tablewright.functions.predicates import (
    is_above,
    all_not_missing,
    is_at_most_or_missing,
    is_below,
    is_in,
)
from tablewright.functions.scalars import recode, years_since
from tablewright.operators.binning import QuantileBins
from tablewright.operators.measured import ProfiledTable
from tablewright.operators.missing import (
    fill_constant,
    is_dense_row,
    missing_by_column,
    find_sparse_columns,
)
from tablewright.operators.projection import (
    empty_strings_to_null,
    rename_columns,
    select_columns,
    truncate_to_integers,
)
from tablewright.operators.reshape import NAME
from tablewright.plans.sales import ESTIMATE_ERROR
from tablewright.sources.scratch import ScratchSpace, pin, materialize_summary
from tablewright.sources.tables import PARCEL_KEY

ERROR_QUARTILE = "error_quartile"

# Land-use codes for single-unit homes.
SINGLE_UNIT_LAND_USES = (261, 262, 263, 264, 266, 268, 273, 276, 279)
# County index by FIPS code.
COUNTY_INDEX_BY_FIPS = {6037: 0, 6059: 1}
OTHER_COUNTY_INDEX = 2
# County names by index. The last entry is also the fallback for any other county.
COUNTY_NAMES = ["Los_Angeles", "Orange", "Ventura"]
# Defaults for missing values: one unit, no heating, and the conventional median lot size and quality grade.
DEFAULT_VALUES = {
    "unitcnt": 1,
    "heatingorsystemdesc": "None",
    "lotsizesquarefeet": 7314,
    "buildingqualitytypeid": 6,
}
# Columns that duplicate another column or carry no information about the home.
REDUNDANT_COLUMNS = (
    "id",
    "calculatedbathnbr",
    "finishedsquarefeet12",
    "fullbathcnt",
    "heatingorsystemtypeid",
    "propertycountylandusecode",
    "propertyzoningdesc",
    "censustractandblock",
    "propertylandusedesc",
)
# Snapshot columns included in the output. They are never dropped as sparse, so the output schema is stable.
HOME_COLUMNS = (
    "propertylandusetypeid",
    "latitude",
    "longitude",
    "fips",
    "regionidcounty",
    "regionidcity",
    "regionidzip",
    "rawcensustractandblock",
    "bedroomcnt",
    "bathroomcnt",
    "roomcnt",
    "unitcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "buildingqualitytypeid",
    "yearbuilt",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "taxamount",
    "assessmentyear",
    "estimate_error",
    "transactiondate",
    "heatingorsystemdesc",
)
# Codes, counts and years that the assessment roll stores as doubles, in schema order.
INTEGER_COLUMNS = (
    "fips",
    "regionidcounty",
    "regionidzip",
    "bedroomcnt",
    "roomcnt",
    "unitcnt",
    "buildingqualitytypeid",
    "yearbuilt",
    "assessmentyear",
)
# More readable names for the three most used columns.
COLUMN_RENAMES = {
    "bathroomcnt": "bathrooms",
    "bedroomcnt": "bedrooms",
    "taxvaluedollarcnt": "home_value",
}


@dataclass(frozen=True)
class CleaningConfig:
    """Thresholds and defaults for cleaning. Areas are in square feet and values in dollars.

    All bounds are exclusive and apply to a parcel's original values, before imputation.
    """

    land_uses: Sequence[int] = SINGLE_UNIT_LAND_USES
    min_area: float = 350
    max_area: float | None = None
    max_value: float = 5_000_000
    max_missing_in_column: float = 0.5
    max_missing_in_row: float = 0.7
    fills: Mapping[str, object] = field(default_factory=DEFAULT_VALUES.copy)
    current_year: int = 2021

    def has_home_land_use(self) -> Column:
        """Return a predicate matching parcels with a single-unit land-use code."""
        return is_in("propertylandusetypeid", self.land_uses)

    def is_single_unit(self) -> Column:
        """Return a predicate matching habitable buildings whose unit count is at most one or missing."""
        habitable = is_above("bedroomcnt", 0) & is_above("bathroomcnt", 0)
        return (
            habitable
            & is_above("calculatedfinishedsquarefeet", self.min_area)
            & is_at_most_or_missing("unitcnt", 1)
        )

    def is_within_caps(self) -> Column:
        """Return a predicate matching homes below ``max_value`` and, if set, below ``max_area``."""
        below_max_value = is_below("taxvaluedollarcnt", self.max_value)
        return (
            below_max_value
            if self.max_area is None
            else below_max_value
            & is_below("calculatedfinishedsquarefeet", self.max_area)
        )


DEFAULT_CLEANING_CONFIG = CleaningConfig()


@dataclass(frozen=True)
class _CleaningStep:
    """A step's row filter (``keep``), its output ``columns``, and the columns that may still be null (``gappy``).

    An ``implied`` filter is redundant: it only removes rows that a later step would remove anyway.
    """

    name: str
    keep: Column
    columns: Sequence[str]
    gappy: Sequence[str]
    implied: bool = False


def county_index() -> Column:
    """Map a parcel's FIPS code to county index 0, 1 or 2."""
    return recode("fips", COUNTY_INDEX_BY_FIPS, OTHER_COUNTY_INDEX).cast("bigint")


def validate_required_columns(snapshot_df: DataFrame) -> None:
    """Raise an error if the snapshot is missing a column required for cleaning."""
    require_columns(snapshot_df, [PARCEL_KEY, *HOME_COLUMNS, *REDUNDANT_COLUMNS])


def clean_homes(
    snapshot_df: DataFrame,
    config: CleaningConfig = DEFAULT_CLEANING_CONFIG,
    is_pinned: bool = False,
) -> DataFrame:
    """Return single-unit homes with no missing values, adding ``county``, ``home_age`` and ``error_quartile``.

    The snapshot is computed or parsed only once, and the result is materialized. Set ``is_pinned`` if the snapshot
    is already materialized, to read it directly instead of copying it first.
    """
    return clean_and_profile_homes(snapshot_df, [], config, is_pinned).rows


def clean_and_profile_homes(
    snapshot_df: DataFrame,
    columns: Sequence[str],
    config: CleaningConfig = DEFAULT_CLEANING_CONFIG,
    is_pinned: bool = False,
) -> ProfiledTable:
    """Clean the snapshot as in ``clean_homes``, collecting statistics for ``columns`` during the write."""
    validate_required_columns(snapshot_df)
    with ScratchSpace(snapshot_df.sparkSession) as scratch:
        single_unit_df = empty_strings_to_null(snapshot_df).filter(
            config.has_home_land_use() & config.is_single_unit()
        )
        parcels_df = single_unit_df if is_pinned else scratch.pin(single_unit_df)
        conditions = [
            step.keep for step in _plan_steps(parcels_df, config) if not step.implied
        ]
        valid_df = select_columns(
            parcels_df.filter(reduce(operator.and_, conditions)),
            HOME_COLUMNS,
            PARCEL_KEY,
        )
        derived_cols = {
            "county": county_index(),
            "home_age": years_since("yearbuilt", config.current_year),
        }
        homes_df = fill_constant(valid_df, config.fills).withColumns(derived_cols)
        homes_df = rename_columns(
            truncate_to_integers(homes_df, [*INTEGER_COLUMNS, "home_age"]),
            COLUMN_RENAMES,
        )
        profiled = ProfiledTable.written(homes_df, columns, pin)
    return profiled.with_columns(
        {ERROR_QUARTILE: QuantileBins.fit(profiled.rows, ESTIMATE_ERROR).label()}
    )


def compute_cleaning_funnel(
    snapshot_df: DataFrame, config: CleaningConfig = DEFAULT_CLEANING_CONFIG
) -> DataFrame:
    """Return the row, column and null counts after each cleaning step.

    All steps are measured in one pass, by grouping rows by the number of steps passed and counting nulls per group.
    """
    validate_required_columns(snapshot_df)
    with ScratchSpace(snapshot_df.sparkSession) as scratch:
        parcels_df = scratch.pin(empty_strings_to_null(snapshot_df))
        steps = _plan_steps(parcels_df, config)
        failed_step_indexes = [
            F.when(~step.keep.eqNullSafe(True), index)
            for index, step in enumerate(steps)
        ]
        tagged_df = parcels_df.withColumn(
            "_passed", F.coalesce(*failed_step_indexes, F.lit(len(steps)))
        )
        null_counts_df = missing_by_column(tagged_df, PARCEL_KEY, by=["_passed"])
        metrics = F.array(
            *(
                _step_metrics_struct(step_number, step)
                for step_number, step in enumerate(steps, start=1)
            )
        )
        output_cols = ("step", "step_name", "row_count", "column_count", "null_cells")
        return materialize_summary(
            null_counts_df.agg(metrics.alias("steps")).select(
                F.inline("steps").alias(*output_cols)
            )
        )


def _plan_steps(parcels_df: DataFrame, config: CleaningConfig) -> list[_CleaningStep]:
    """Build the cleaning steps for a snapshot. Column sparsity is measured on its single-unit homes only."""
    land_use = config.has_home_land_use()
    single_unit = config.is_single_unit()
    always_true = F.lit(True)

    input_cols = data_columns(parcels_df, PARCEL_KEY)
    sparse_cols = find_sparse_columns(
        parcels_df.filter(land_use & single_unit),
        _exclude_names(input_cols, HOME_COLUMNS),
        config.max_missing_in_column,
    )
    dense_cols = _exclude_names(input_cols, sparse_cols)
    retained_cols = _exclude_names(dense_cols, REDUNDANT_COLUMNS)
    unfilled_cols = _exclude_names(retained_cols, config.fills)
    output_cols = [*retained_cols, "county"]

    # Skipping the row density check avoids reading the redundant columns, including the long zoning description.
    density_implied = len(unfilled_cols) >= (1 - config.max_missing_in_row) * len(
        dense_cols
    )
    return [
        _CleaningStep("snapshot", always_true, input_cols, input_cols),
        _CleaningStep("land_use", land_use, input_cols, input_cols),
        _CleaningStep("single_unit", single_unit, input_cols, input_cols),
        _CleaningStep(
            "sparse",
            is_dense_row(parcels_df, dense_cols, config.max_missing_in_row),
            dense_cols,
            dense_cols,
            density_implied,
        ),
        _CleaningStep("columns", always_true, output_cols, retained_cols),
        _CleaningStep("filled", always_true, output_cols, unfilled_cols),
        _CleaningStep("value_cap", config.is_within_caps(), output_cols, unfilled_cols),
        _CleaningStep(
            "complete",
            all_not_missing(parcels_df, unfilled_cols),
            output_cols,
            unfilled_cols,
        ),
    ]


def _exclude_names(names: Sequence[str], excluded: Container[str]) -> list[str]:
    return [name for name in names if name not in excluded]


def _step_metrics_struct(step_number: int, step: _CleaningStep) -> Column:
    def sum_counts(count_col: str, columns: Sequence[str]) -> Column:
        counts = F.when(
            (col("_passed") >= step_number) & col(NAME).isin(list(columns)),
            col(count_col),
        )
        return F.coalesce(F.sum(counts), F.lit(0))

    row_count = sum_counts("row_count", ["_passed"])
    null_count = sum_counts("missing", step.gappy)
    return F.struct(
        F.lit(step_number),
        F.lit(step.name),
        row_count,
        F.lit(len(step.columns)),
        null_count,
    )
