"""Avoid name collisions between a summary's class (group-by) columns and its own columns, such as ``n``."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame

from tablewright.functions.columns import col, require_columns


def with_temp_class_columns(
    df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Copy each class column under a temporary name, and return the new DataFrame and those names."""
    require_columns(df, by)
    temp_columns = {f"_class_{i}": col(name) for i, name in enumerate(by)}
    return df.withColumns(temp_columns), list(temp_columns)


def any_class_names(summarize: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function that summarizes ``df`` per class ``by`` so that it runs on temporary class column names.

    The original names are restored in the result. A name that collides with a statistic gets the suffix ``_class``.
    """
    signature = inspect.signature(summarize)

    @wraps(summarize)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        bound_args = signature.bind(*args, **kwargs).arguments
        if not (by := bound_args.get("by")):
            return summarize(**bound_args)
        bound_args["df"], bound_args["by"] = with_temp_class_columns(
            bound_args["df"], by
        )
        summary_df = summarize(**bound_args)
        statistic_columns = set(summary_df.columns) - set(bound_args["by"])
        output_names = [
            f"{name}_class" if name.lower() in statistic_columns else name
            for name in by
        ]
        return summary_df.withColumnsRenamed(dict(zip(bound_args["by"], output_names)))

    return wrapper
