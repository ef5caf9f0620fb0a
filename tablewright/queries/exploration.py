"""Exploratory report jobs. Each returns a summary and saves any report tables to ``output_dir``, if given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.functions.columns import col, numeric_columns, text_columns
from tablewright.functions.scalars import indicator
from tablewright.operators.binning import QUARTILE_LABELS
from tablewright.operators.bootstrap import BootstrapConfig, mean_intervals
from tablewright.operators.contingency import wide_crosstab
from tablewright.operators.correlation import correlation_matrix
from tablewright.operators.grids import pair_grid
from tablewright.operators.levels import frequency_table
from tablewright.operators.measured import ProfiledTable
from tablewright.operators.missing import table_profile
from tablewright.operators.projection import select_columns
from tablewright.operators.reshape import NAME, to_matrix
from tablewright.plans.cleaning import (
    ERROR_QUARTILE,
    clean_homes,
    clean_and_profile_homes,
)
from tablewright.plans.exploration import ExplorationVariables, explore_train
from tablewright.plans.preparation import HOME_SEED
from tablewright.plans.reports import (
    BivariateReport,
    FlagTargetReport,
    NumericReport,
    NumericTargetReport,
    MultivariateReport,
    UnivariateReport,
)
from tablewright.plans.sales import ESTIMATE_ERROR
from tablewright.plans.study import load_study_snapshot
from tablewright.queries.vocabulary import HOME_MEASURES, LAND_USE, OLD_HOME_CUTOFF_YEAR
from tablewright.sources.saved import save_tables
from tablewright.sources.tables import PARCEL_KEY, CUSTOMER_KEY, CUSTOMERS, read_table

HOME_CATEGORIES = [
    "county",
    LAND_USE,
    "buildingqualitytypeid",
    "heatingorsystemdesc",
    ERROR_QUARTILE,
]


def mall_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the missing count, summary statistics, IQR fences and histogram of each customer measure.

    Save the table profile, gender frequencies and box plot statistics.
    """
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    report = UnivariateReport(
        customers_df,
        text_columns(customers_df),
        numeric_columns(customers_df, CUSTOMER_KEY),
    )
    return save_tables(
        output_dir,
        {"profile": table_profile(customers_df, CUSTOMER_KEY), **report.tables()},
    )["fences"]


def univariate_categorical_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a frequency table for each categorical variable of the cleaned homes."""
    return frequency_table(
        _load_clean_homes(spark, data_dir, output_dir), HOME_CATEGORIES
    ).withColumnRenamed(NAME, "variable")


def univariate_numeric_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics, box plot statistics and a histogram for each main measure of the cleaned homes."""
    report = NumericReport(
        _load_clean_homes(spark, data_dir, output_dir), HOME_MEASURES
    )
    return (
        save_tables(output_dir, report.tables())["summary"]
        .filter("n > 0")
        .withColumnRenamed(NAME, "variable")
    )


def bivariate_categorical_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each binary flag of the cleaned homes with estimate error using counts, rates and two hypothesis tests."""
    flag_columns = _build_flag_columns()
    homes_df = _load_clean_homes(spark, data_dir, output_dir).withColumns(flag_columns)
    report = FlagTargetReport(
        homes_df, ERROR_QUARTILE, ESTIMATE_ERROR, list(flag_columns)
    )
    return save_tables(output_dir, report.tables())["summary"].withColumnRenamed(
        NAME, "flag"
    )


def bootstrap_rate_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Compute each binary flag's rate in the cleaned homes by error quartile, with a 95% bootstrap interval."""
    flag_columns = _build_flag_columns()
    homes_df = _load_clean_homes(spark, data_dir, output_dir).withColumns(flag_columns)
    intervals_df = mean_intervals(
        homes_df,
        list(flag_columns),
        BootstrapConfig(PARCEL_KEY, seed),
        [ERROR_QUARTILE],
    )
    return select_columns(
        intervals_df, intervals_df.columns, key=NAME
    ).withColumnsRenamed({NAME: "flag", "mean": "rate"})


def bivariate_numeric_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each main measure of the cleaned homes by error quartile, with its rank correlation to the error."""
    profiled_homes = _load_profiled_homes(spark, data_dir, output_dir)
    report = NumericTargetReport(
        profiled_homes, ERROR_QUARTILE, ESTIMATE_ERROR, HOME_MEASURES
    )
    summary_df = save_tables(output_dir, report.tables())["summary"]
    return select_columns(summary_df, summary_df.columns, key=NAME).withColumnRenamed(
        NAME, "variable"
    )


def bivariate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test each binary flag and main measure of the cleaned homes for association with estimate error."""
    flag_columns = _build_flag_columns()
    profiled_homes = _load_profiled_homes(spark, data_dir, output_dir).with_columns(
        flag_columns
    )
    report = BivariateReport(
        profiled_homes,
        ERROR_QUARTILE,
        ESTIMATE_ERROR,
        list(flag_columns),
        HOME_MEASURES,
    )
    return save_tables(output_dir, report.tables())["tests"]


def multivariate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute letter values of the main measures by error quartile. Save their pair grid and density curves."""
    report = MultivariateReport(
        _load_profiled_homes(spark, data_dir, output_dir), ERROR_QUARTILE, HOME_MEASURES
    )
    return save_tables(output_dir, report.tables())["letter_values"].withColumnRenamed(
        NAME, "measurement"
    )


def explore_train_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = HOME_SEED,
) -> DataFrame:
    """Test for associations with estimate error on the study's train split only. Save the split and its reports."""
    flag_columns = _build_flag_columns()
    variables = ExplorationVariables(
        ERROR_QUARTILE,
        ESTIMATE_ERROR,
        HOME_CATEGORIES,
        list(flag_columns),
        HOME_MEASURES,
    )
    homes_df = _load_clean_homes(spark, data_dir, output_dir).withColumns(flag_columns)
    return explore_train(homes_df, PARCEL_KEY, variables, seed, output_dir)


def pair_plot_in_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute pairwise 2-D histograms of the cleaned homes' main measures and estimate error, by error quartile.

    Bin edges are reported in original units.
    """
    homes_df = _load_clean_homes(spark, data_dir, output_dir)
    return pair_grid(
        homes_df,
        [*HOME_MEASURES, ESTIMATE_ERROR],
        bins=20,
        by=[ERROR_QUARTILE],
        edges=True,
    )


def correlation_heat_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the correlation matrix of all numeric columns of the cleaned homes, in wide format."""
    homes_df = _load_clean_homes(spark, data_dir, output_dir)
    column_names = numeric_columns(homes_df, PARCEL_KEY)
    matrix_df = to_matrix(
        correlation_matrix(homes_df, column_names),
        "x_column",
        "y_column",
        "correlation",
        levels=column_names,
    )
    return matrix_df.withColumnRenamed("x_column", NAME)


def error_quartile_crosstabs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate each categorical variable of the cleaned homes against error quartile, with totals."""
    categorical_columns = [name for name in HOME_CATEGORIES if name != ERROR_QUARTILE]
    crosstab_df = wide_crosstab(
        _load_clean_homes(spark, data_dir, output_dir),
        categorical_columns,
        ERROR_QUARTILE,
        QUARTILE_LABELS,
    )
    return crosstab_df.withColumnRenamed(NAME, "variable")


def _load_clean_homes(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return clean_homes(load_study_snapshot(spark, data_dir, output_dir))


def _load_profiled_homes(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> ProfiledTable:
    return clean_and_profile_homes(
        load_study_snapshot(spark, data_dir, output_dir),
        [*HOME_MEASURES, ESTIMATE_ERROR],
    )


def _build_flag_columns() -> dict[str, Column]:
    return {
        "county_1": indicator(col("county") == 1),
        "county_2": indicator(col("county") == 2),
        f"before_{OLD_HOME_CUTOFF_YEAR}": indicator(
            col("yearbuilt") < OLD_HOME_CUTOFF_YEAR
        ),
    }
