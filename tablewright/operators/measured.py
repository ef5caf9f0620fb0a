"""A DataFrame wrapper that caches column statistics, so that summaries do not rescan the data for the same values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablewright.functions.columns import number_sql, require_columns
from tablewright.operators.binning import EqualWidthBins
from tablewright.operators.distributions import letter_values_and_statistics
from tablewright.operators.reshape import NAME
from tablewright.sources.scratch import create_literal_df, materialize_summary


class ColumnStats(NamedTuple):
    """Summary statistics of a numeric column, computed in a single pass."""

    n: int = 0
    missing: int = 0
    mean: float | None = None
    min_value: float | None = None
    max_value: float | None = None


class ProfiledTable:
    """A DataFrame (``rows``) with lazily computed and cached ``ColumnStats`` and quantiles for its columns."""

    def __init__(
        self, df: DataFrame, stats: Mapping[str, ColumnStats] | None = None
    ) -> None:
        self.rows = df
        self._figures = dict(stats or {})
        self._distributions: dict[tuple, DataFrame] = {}

    @classmethod
    def of(cls, table: DataFrame | ProfiledTable) -> ProfiledTable:
        """Wrap a DataFrame, or return an existing ``ProfiledTable`` unchanged."""
        return table if isinstance(table, cls) else cls(table)

    @classmethod
    def written(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        write: Callable[[DataFrame], DataFrame],
    ) -> ProfiledTable:
        """Write ``df`` with ``write``, collecting statistics for ``columns`` as observed metrics of the write."""
        if not columns:
            return cls(write(df))
        observation = Observation()
        written_df = write(df.observe(observation, _build_stats_array(df, columns)))
        # Spark reports no metrics if it can determine in advance that the input is empty.
        observed_stats = observation.get.get("figures") or [()] * len(columns)
        return cls(
            written_df,
            {name: ColumnStats(*stats) for name, stats in zip(columns, observed_stats)},
        )

    def with_columns(self, columns: Mapping[str, Column]) -> ProfiledTable:
        """Add or replace columns, keeping the cached statistics of unchanged columns."""
        changed_columns = {name.lower() for name in columns}
        unchanged_stats = {
            name: stats
            for name, stats in self._figures.items()
            if name.lower() not in changed_columns
        }
        return ProfiledTable(self.rows.withColumns(dict(columns)), unchanged_stats)

    def figures(self, columns: Sequence[str]) -> dict[str, ColumnStats]:
        """Return the statistics of each column, computing all uncached ones in a single scan."""
        if uncached_columns := [name for name in columns if name not in self._figures]:
            [computed_stats] = self.rows.agg(
                _build_stats_array(self.rows, uncached_columns)
            ).first()
            self._figures |= {
                name: ColumnStats(*stats)
                for name, stats in zip(uncached_columns, computed_stats)
            }
        return {name: self._figures[name] for name in columns}

    def figures_table(self, columns: Sequence[str]) -> DataFrame:
        """Return the column statistics as a DataFrame with one row per ``column_name``."""
        rows = ((name, *stats) for name, stats in self.figures(columns).items())
        schema = f"{NAME} string, n bigint, missing bigint, mean double, min_value double, max_value double"
        return create_literal_df(self.rows.sparkSession, rows, schema)

    def bins(self, columns: Sequence[str], num_bins: int) -> EqualWidthBins:
        """Return equal-width bins spanning the full range of each column."""
        ranges = {
            name: (stats.min_value, stats.max_value)
            for name, stats in self.figures(columns).items()
        }
        return EqualWidthBins.between(ranges, num_bins)

    def distributions(
        self, columns: Sequence[str], group_by: Sequence[str]
    ) -> DataFrame:
        """Return the cached ``letter_values_and_statistics`` per class, used by all class quantile and moment tables."""
        cache_key = tuple(columns), tuple(group_by)
        if cache_key not in self._distributions:
            self._distributions[cache_key] = materialize_summary(
                letter_values_and_statistics(self.rows, columns, group_by)
            )
        return self._distributions[cache_key]


def _build_stats_array(df: DataFrame, columns: Sequence[str]) -> Column:
    require_columns(df, columns)
    template = "struct(count({0}), count_if(isnull({0})), avg({0}), min({0}), max({0}))"
    return F.expr(
        f"array({', '.join(template.format(number_sql(name)) for name in columns)}) AS figures"
    )
