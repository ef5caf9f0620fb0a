"""Row-level expressions for recoding, ages, labels, percentages and deterministic pseudo-random values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import col, number


def recode(name: str, mapping: Mapping[object, object], default: object) -> Column:
    """Map codes to values, using ``default`` for unmapped or missing codes."""
    cases = [F.when(col(name) == code, value) for code, value in mapping.items()]
    return F.coalesce(*cases, F.lit(default))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def years_since(name: str, current_year: int) -> Column:
    """Return the number of years between a year column and ``current_year``."""
    return current_year - number(name)


def prefix_label(prefix: str, identifier: Column) -> Column:
    """Prefix an id to form a label such as ``cluster_2``. Return null for a null id."""
    return F.concat(F.lit(prefix), identifier.cast("string"))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` without rounding, or null if the total is zero."""
    return F.try_divide(part * 100.0, total)


def seeded_hash(key: str, seed: int) -> Column:
    """Return a pseudo-random 64-bit integer that depends only on the row key and the seed.

    Unlike ``rand``, it is stable across repartitioning and task retries. Distinct integer keys never
    collide, and two keys of any other type collide with probability 2^-64.
    """
    return F.xxhash64(F.lit(seed).cast("long"), col(key))


def to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash uniformly onto [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)
