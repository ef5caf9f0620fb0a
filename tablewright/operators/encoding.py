"""One-hot encoding of categorical columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewright.functions.columns import col
from tablewright.functions.predicates import all_not_missing
from tablewright.functions.scalars import indicator


@dataclass(frozen=True)
class OneHotEncoder:
    """Encode each level as a 0/1 indicator named ``<prefix>_<level>``. Other or missing values encode as all zeros."""

    column: str
    levels: list
    prefix: str

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        prefix: str | None = None,
        drop_first: bool = True,
        max_levels: int | None = None,
    ) -> OneHotEncoder:
        """Fit an encoder on the column's distinct values in ascending order, dropping the first by default.

        Every level becomes a column, so set ``max_levels`` to reject high-cardinality input.
        """
        levels_df = (
            df.filter(all_not_missing(df, [column]))
            .select(col(column))
            .distinct()
            .orderBy(col(column))
        )
        levels = [
            level
            for (level,) in (
                levels_df if max_levels is None else levels_df.limit(max_levels + 1)
            ).collect()
        ]
        if max_levels is not None and len(levels) > max_levels:
            raise ValueError(f"{column} has more than {max_levels} levels")
        return cls(column, levels[1:] if drop_first else levels, prefix or column)

    @property
    def names(self) -> list[str]:
        """The names of the indicator columns."""
        return [f"{self.prefix}_{level}" for level in self.levels]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one indicator column per level."""
        indicators = (indicator(col(self.column) == level) for level in self.levels)
        return df.withColumns(dict(zip(self.names, indicators)))

    def transform_to_array(self, df: DataFrame) -> DataFrame:
        """Add an ``indicators`` array and ``hot_column``, the name of the active indicator (null if there is none).

        Unlike ``transform``, the output schema does not depend on the fitted levels.
        """
        levels = F.lit(self.levels).cast(ArrayType(df.schema[self.column].dataType))
        encoded_df = df.withColumn(
            "indicators",
            F.transform(levels, lambda level: indicator(col(self.column) == level)),
        )
        hot_index = F.array_position("indicators", 1).cast("int") - 1
        return encoded_df.withColumn(
            "hot_column", F.get(F.lit(self.names).cast("array<string>"), hot_index)
        )
