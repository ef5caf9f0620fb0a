"""DuckDB SQL fragments shared by the jobs' reference queries."""

from __future__ import annotations

from collections.abc import Sequence

from tablewright.sources import tables


def get_column_types(table: str) -> dict[str, str]:
    """Return the declared type of each column of a source table."""
    return dict(field.split() for field in tables.SCHEMAS[table].split(","))


def nan_to_null_sql(table: str) -> str:
    """Return a subquery that reads a source table and replaces NaN with null."""
    fields = [
        (
            f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
            if dtype == "double"
            else name
        )
        for name, dtype in get_column_types(table).items()
    ]
    return f"(SELECT {', '.join(fields)} FROM {table})"


def unpivot_sql(
    source: str,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    kind: str = "DOUBLE",
) -> str:
    """Return a subquery that unpivots ``columns`` to ``id_columns``, ``column_name`` and ``value``, keeping nulls."""
    prefix = "".join(f"{name}, " for name in id_columns)
    selects = (
        f"SELECT {prefix}'{name}' AS column_name, {name}::{kind} AS value FROM wide"
        for name in columns
    )
    return f"(WITH wide AS (SELECT * FROM {source}) {' UNION ALL '.join(selects)})"


def bin_index_sql(value: str, num_bins: int, window: str = "") -> str:
    """Return SQL for a value's equal-width bin between the window's min and max. Constants go in the middle bin."""
    low = f"min({value}) OVER ({window})"
    high = f"max({value}) OVER ({window})"
    bin_index = f"least({num_bins - 1}, floor({num_bins} * ({value} - {low}) / ({high} - {low})))"
    return f"(CASE WHEN {value} IS NULL THEN NULL WHEN {low} = {high} THEN {num_bins // 2} ELSE {bin_index} END)::INT"


def histogram_counts_sql(long_table: str, num_bins: int = 10) -> str:
    """Return a subquery with the list of bin counts per column of a long-format table, skipping all-null columns."""
    counts = ", ".join(
        f"count(*) FILTER (bin = {bin_index})" for bin_index in range(num_bins)
    )
    return f"""(
        SELECT column_name, [{counts}] AS histogram
        FROM (SELECT column_name, {bin_index_sql("value", num_bins, "PARTITION BY column_name")} AS bin FROM {long_table})
        WHERE bin IS NOT NULL GROUP BY column_name
    )"""


def quartile_label_sql(value: str, fit_table: str) -> str:
    """Return SQL for a label from ``q1`` to ``q4``: one plus the number of ``fit_table`` quartiles below the value."""
    indicators = (
        f"({value} > (SELECT quantile_cont({value}, {p}) FROM {fit_table}))::INT"
        for p in (0.25, 0.5, 0.75)
    )
    return f"'q' || (1 + {' + '.join(indicators)})::VARCHAR"


def z_score_sql(value: str) -> str:
    """Return SQL for the z-score of a value over all rows."""
    return f"({value} - avg({value}) OVER ()) / coalesce(nullif(stddev_pop({value}) OVER (), 0), 1)"


def letter_values_sql(long_table: str, group_column: str) -> str:
    """Return a subquery with the letter values (nested tail quantiles) per column and group of a long-format table."""

    def quantile_sql(p: str) -> str:
        index = f"((n - 1) * ({p}))"
        lower = f"sorted[floor({index})::BIGINT + 1]"
        upper = f"sorted[ceil({index})::BIGINT + 1]"
        return f"{lower} + ({upper} - {lower}) * ({index} - floor({index}))"

    return f"""(
        SELECT column_name, {group_column}, level::INT AS level, n, {quantile_sql("0.5::DOUBLE")} AS median,
            {quantile_sql("pow(0.5, level + 1)")} AS lower_value, {quantile_sql("1 - pow(0.5, level + 1)")} AS upper_value
        FROM (
            SELECT *, unnest(generate_series(1, greatest(1, floor(log2(n))::INT - 3))) AS level
            FROM (
                SELECT column_name, {group_column}, count(*) AS n, list(value ORDER BY value) AS sorted
                FROM {long_table} WHERE value IS NOT NULL AND {group_column} IS NOT NULL GROUP BY ALL
            )
        )
    )"""


PROPERTIES_SQL = nan_to_null_sql(tables.PROPERTIES)
SALES_SQL = nan_to_null_sql(tables.SALES)
FLOWERS_SQL = nan_to_null_sql(tables.FLOWERS)

PROPERTY_COLUMN_TYPES = {
    name: dtype
    for name, dtype in get_column_types(tables.PROPERTIES).items()
    if name != tables.PARCEL_KEY
}
PROPERTY_NUMERIC_COLUMNS = [
    name for name, dtype in PROPERTY_COLUMN_TYPES.items() if dtype != "string"
]

DELINQUENCY_FLAG = "coalesce(taxdelinquencyflag = 'Y', false)::INT"

QUARTILE_COLUMNS = """
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
"""
STATISTIC_COLUMNS = f"""
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, {QUARTILE_COLUMNS}, max(value) AS max_value
"""


def box_plot_stats_sql(long_table: str, multiplier: float = 1.5) -> str:
    """Return a subquery with the quartiles, fences, whiskers and outlier counts per column of a long-format table."""
    return f"""(
        SELECT column_name, p25, p50, p75, lower_fence, upper_fence,
            min(value) FILTER (value BETWEEN lower_fence AND upper_fence) AS whisker_low,
            max(value) FILTER (value BETWEEN lower_fence AND upper_fence) AS whisker_high,
            count(*) FILTER (value < lower_fence) AS outliers_low,
            count(*) FILTER (value > upper_fence) AS outliers_high
        FROM {long_table} JOIN (
            SELECT *, p25 - {multiplier} * (p75 - p25) AS lower_fence, p75 + {multiplier} * (p75 - p25) AS upper_fence
            FROM (SELECT column_name, {QUARTILE_COLUMNS} FROM {long_table} GROUP BY column_name)
        ) USING (column_name)
        GROUP BY column_name, p25, p50, p75, lower_fence, upper_fence
    )"""
