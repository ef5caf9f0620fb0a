"""Executor-side fast path that parses the regular records of an input CSV in Arrow batches.

A record is regular if it has as many fields as the header, follows RFC 4180 quoting, and uses plain numeric notation.
Such records are unambiguous and always valid. All others are passed through unparsed, to be validated field by field.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.csv import ConvertOptions, ParseOptions, ReadOptions, read_csv
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Digit counts are capped so that matching values cannot overflow.
_NUMBER_PATTERNS = {
    "bigint": r"-?[0-9]{1,18}(?:\.0{1,9})?",
    "double": r"-?[0-9]{1,20}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]{1,2})?",
}
_FIELD_PATTERNS = {"string": r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'} | {
    dtype: f'(?:{pattern}|"(?:{pattern})?")?'
    for dtype, pattern in _NUMBER_PATTERNS.items()
}

ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
# Read integers as decimals to accept values like 261.0 without losing precision.
_ARROW_READ_TYPES = ARROW_TYPES | {"bigint": pa.decimal128(38, 0)}


def convert_regular(
    kinds: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each regular ``record`` into the fields in ``kinds``, typed according to ``ARROW_TYPES``.

    Irregular records keep their raw ``record`` and get null fields.
    """
    pattern = f"^{','.join(_FIELD_PATTERNS[dtype] for dtype in kinds.values())}$"
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in kinds.items()})
    for batch in batches:
        records = batch["record"].cast(pa.binary())
        is_regular = pc.match_substring_regex(records, pattern)
        if len(regular_records := records.filter(is_regular)):
            parsed_table = _fields(regular_records, kinds).cast(schema)
            yield from parsed_table.append_column(
                "record", pa.nulls(len(regular_records), pa.binary())
            ).to_batches()
        if len(irregular_records := records.filter(pc.invert(is_regular))):
            null_columns = {
                field.name: pa.nulls(len(irregular_records), field.type)
                for field in schema
            }
            yield pa.record_batch({**null_columns, "record": irregular_records})


def _fields(records: pa.Array, kinds: Mapping[str, str]) -> pa.Table:
    csv_bytes = b"\n".join(
        [",".join(kinds).encode(), *records.to_numpy(zero_copy_only=False), b""]
    )
    column_types = {name: _ARROW_READ_TYPES[dtype] for name, dtype in kinds.items()}
    return read_csv(
        pa.BufferReader(csv_bytes),
        ReadOptions(use_threads=False, block_size=len(csv_bytes)),
        ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
        ConvertOptions(
            column_types=column_types, null_values=[""], strings_can_be_null=True
        ),
    )
