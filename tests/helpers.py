"""Helpers for comparing Spark results with reference results and inspecting query plans."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.sources.tables import SCHEMAS

NAN = float("nan")


def load(data_dir: str, table: str) -> pd.DataFrame:
    """Read a source table into a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{table}.parquet")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the source tables registered as views."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(conn.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_rows(
    result: DataFrame, expected: Iterable[Sequence[object]], tolerance: float = 1e-9
) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    assert_same_rows(_to_tuples(result.toArrow()), expected, tolerance)


def assert_same_rows(
    actual: Iterable[Sequence[object]],
    expected: Iterable[Sequence[object]],
    tolerance: float = 1e-9,
) -> None:
    """Assert that two row collections match in any order, within a float tolerance. NaN never compares equal."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert matches, f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows read by its file scans."""
    conf = df.sparkSession.conf
    aqe_key = "spark.sql.adaptive.enabled"
    original_aqe = conf.get(aqe_key)
    # Disable AQE, because an adaptive plan does not expose its scans as leaf nodes.
    conf.set(aqe_key, "false")
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    finally:
        conf.set(aqe_key, original_aqe)
    leaves = plan.collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_exchanges_above(df: DataFrame, source: str) -> int:
    """Count the shuffle and broadcast exchanges above the file scans that match ``source``."""
    ancestors, count = [], 0
    for line in get_physical_plan(df).splitlines():
        depth = re.search("[A-Z]|$", line).start()
        ancestors = [
            *((level, node) for level, node in ancestors if level < depth),
            (depth, line[depth:]),
        ]
        if "FileScan" in line and source in line:
            count += sum(bool(re.match(r"\w*Exchange", node)) for _, node in ancestors)
    return count


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"list<{_normalize_type(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(row: Sequence[object]) -> list[tuple]:
    rounded = (
        float(f"{value:.11g}") if isinstance(value, float) else value for value in row
    )
    return [(0,) if value is None else (1, value) for value in rounded]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-11)
    return a == b
