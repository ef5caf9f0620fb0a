"""DataFrame helpers shared by the corpus operators: building text UDFs and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.columns import col, cols, unique_column_name
from tablewright.llm.arrays import run_start_mask, counts_to_offsets

# Names of the columns returned by ``row_key``.
ROW_KEY = ["id_hash", "text_hash"]

# Tasks process each batch in slices of about this many bytes, so that their arrays stay in the CPU cache.
SLICE_BYTES = 256 * 1024
# Added to each row's size to limit the number of rows per slice when texts are very short.
_ROW_OVERHEAD_BYTES = 512


def make_text_udf(
    func: Callable[..., Mapping[str, object]], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the fields of ``schema``.

    ``func`` is called on one slice of whole rows at a time. It receives the first column as a list of UTF-8 ``bytes``,
    with nulls as empty bytes, and any other columns as Arrow arrays. It returns an array or list per field.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *other_columns = columns
        results = []
        for row_slice in _iter_slices(texts):
            values = func(
                as_bytes(texts[row_slice]),
                *(column[row_slice] for column in other_columns),
            )
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.chunked_array(results, pa.struct(fields)).combine_chunks()

    return F.arrow_udf(apply, struct_type)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of bytes. Nulls become empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def build_struct_lists(
    row_indices: np.ndarray, n_rows: int, fields: Mapping[str, np.ndarray]
) -> pa.ListArray:
    """Group structs into one list per row. ``row_indices`` gives each struct's row and must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    field_names = {name.lower() for name in df.select(struct).schema[0].dataType.names}
    other_columns = [name for name in df.columns if name.lower() not in field_names]
    # Using a generator ensures the struct is evaluated once, even if a later filter reads one of its fields.
    return df.select(*cols(other_columns), F.inline(F.array(struct)))


def transform_columns(
    df: DataFrame, names: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that reads or updates only the named columns, and return just the columns of ``df``.

    The other columns pass through under temporary aliases, so columns added by the transform cannot overwrite them.
    """
    aliases = [
        name if name in names else f"_passenger_{index}"
        for index, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*aliases)).select(cols(aliases)).toDF(*df.columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row rather than once per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Return a composite key of two non-null hashes. Rows share a key only if they have the same id and text."""
    return [
        F.xxhash64(col(name)).alias(key)
        for key, name in zip(ROW_KEY, (id_column, text_column))
    ]


def join_results(
    docs: DataFrame,
    results: DataFrame,
    id_column: str,
    text_column: str,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    once_per_key: bool = False,
) -> DataFrame:
    """Left join ``results``, which has one row per ``ROW_KEY``, to the documents and set the derived columns.

    ``derive_columns`` receives a document's ``results`` row as a struct, or null if there is no match. With
    ``once_per_key``, documents are deduplicated on id and text.
    """
    result_column, *join_keys = (
        unique_column_name(docs, f"_{name}") for name in ("found", *ROW_KEY)
    )
    keyed = docs.withColumns(dict(zip(join_keys, row_key(id_column, text_column))))
    if once_per_key:
        keyed = keyed.dropDuplicates(join_keys)
    packed = results.select(*ROW_KEY, F.struct("*")).toDF(*join_keys, result_column)
    return (
        keyed.join(packed, join_keys, "left")
        .withColumns(dict(derive_columns(col(result_column))))
        .drop(result_column, *join_keys)
    )


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // SLICE_BYTES)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])
