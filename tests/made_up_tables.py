"""Copies of the sample tables with synthetic data quality issues injected for testing."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.sources.tables import FLOWERS, PROPERTIES, SALES, SCHEMAS, CUSTOMERS

EDGE_CASE_VALUES = {
    pa.float64(): [None, float("nan")],
    pa.int64(): [None],
    pa.string(): [None, "", " ", '"', "a,\r\nb\\", "2017", "y", "\U0001f3e0"],
}


def make_empty_tables(sample_dir: str) -> dict[str, pa.Table]:
    """Return an empty copy of each source table, preserving its schema."""
    return {name: table.slice(0, 0) for name, table in _read_tables(sample_dir).items()}


def make_edge_case_tables(sample_dir: str) -> dict[str, pa.Table]:
    """Return the sample tables with edge-case values, hot keys, duplicate rows, and constant and all-missing columns."""
    rng = np.random.default_rng(7)
    tables = _read_tables(sample_dir)
    properties = tables[PROPERTIES]
    injections = [
        (PROPERTIES, "regionidcity", 1 / 3, [700066.0]),
        (PROPERTIES, "lotsizesquarefeet", 1 / 3, [7000.0]),
        (PROPERTIES, "bedroomcnt", 0.02, [0.5, -1.0]),
        (PROPERTIES, "roomcnt", 0.1, [-2.5]),
        (PROPERTIES, "assessmentyear", 1, [2016.1]),
        (PROPERTIES, "basementsqft", 1, [None, float("nan")]),
        (SALES, "parcelid", 1 / 3, [properties["parcelid"][5].as_py()]),
        (SALES, "logerror", 0.2, [0.0]),
        (CUSTOMERS, "age", 1 / 3, [30]),
    ]
    for name, column, fraction, values in injections:
        tables[name] = _inject_values(tables[name], column, fraction, values, rng)
    for name in (PROPERTIES, SALES, CUSTOMERS, FLOWERS):
        for field in list(tables[name].schema)[1:]:
            tables[name] = _inject_values(
                tables[name], field.name, 0.015, EDGE_CASE_VALUES[field.type], rng
            )
    tables[SALES] = pa.concat_tables([tables[SALES], tables[SALES].slice(0, 100)])
    return {
        name: table.take(rng.permutation(len(table))) for name, table in tables.items()
    }


def write(tables: dict[str, pa.Table], data_dir: Path, files: int) -> str:
    """Write each table as a directory of Parquet files and return the data directory."""
    for name, table in tables.items():
        for part_number, row_indices in enumerate(
            np.array_split(np.arange(len(table)), files)
        ):
            append_file(table.take(row_indices), data_dir, name, part_number)
    return str(data_dir)


def append_file(
    rows: pa.Table, data_dir: Path, table_name: str, part_number: int
) -> None:
    """Append a Parquet file to a table via a hidden temp file, so a running stream never reads a partial write."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"part-{part_number}.parquet")


def _read_tables(data_dir: str) -> dict[str, pa.Table]:
    return {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in SCHEMAS}


def _inject_values(
    table: pa.Table,
    column: str,
    fraction: float,
    replacements: list,
    rng: np.random.Generator,
) -> pa.Table:
    original_values = table[column].to_pylist()
    new_values = [
        (
            replacements[rng.integers(len(replacements))]
            if rng.random() < fraction
            else value
        )
        for value in original_values
    ]
    return table.set_column(
        table.column_names.index(column),
        column,
        pa.array(new_values, table[column].type),
    )
