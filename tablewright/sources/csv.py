"""Lossless reading and writing of text and numbers in CSV files with a header (RFC 4180 quoting).

Null and NaN are written as an empty field, and the empty string as a quoted empty field. ``write_csv`` produces
task-sized files for ``read_written_csv``. All other readers here split a file of any size across many tasks.
"""

from __future__ import annotations

import csv
import io
import sys
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import col, cols
from tablewright.operators.projection import nan_to_null
from tablewright.operators.reshape import NAME, VALUE, melt
from tablewright.sources.csv_records import read_records
from tablewright.sources.csv_tasks import ARROW_TYPES, convert_regular
from tablewright.sources.files import HadoopFolder, concatenate
from tablewright.sources.scratch import (
    ScratchSpace,
    compiling_wide_rows,
    create_literal_df,
    pin,
)

# Spark's built-in reader cannot split multiline CSV files, so keep each file small enough for one task.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_WHOLE_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.0*)? *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_TYPE_WIDENING_ORDER = ("bigint", "double", "string")
_FIELD_WITH_COMMA_PATTERN = r'\G(?:"(?:[^"]++|"")*+"?)?+[^,]*+,'


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV to a new directory. Use ``SavedTable`` to overwrite existing output safely."""
    writer = nan_to_null(df).write.partitionBy(*partition_by)
    writer.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def export_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Export ``df`` for other tools as a single uncompressed CSV file with one header, at exactly ``path``.

    Tasks sort and encode the rows in parallel, and their part files are concatenated only once all are complete. An
    existing file is overwritten at that point, so do not read it during the export.
    """
    spark, header = df.sparkSession, io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    output_df = nan_to_null(df).orderBy(cols(order_by)) if order_by else nan_to_null(df)
    if len(df.columns) == 1:
        # In a single-column file an empty field must be quoted, or it would be skipped as a blank line.
        output_df = output_df.select(F.coalesce(output_df[0].cast("string"), F.lit("")))
    parent_dir = HadoopFolder.around(spark, path)
    staging_name = parent_dir.new_name(".export")
    try:
        output_df.write.options(
            **{**_CSV_OPTIONS, "header": False}, lineSep="\n", compression="none"
        ).csv(parent_dir.child(staging_name))
        staging_dir = HadoopFolder(spark, parent_dir.child(staging_name))
        staging_dir.write_text("header", header.getvalue())
        part_files = sorted(
            (part for part in staging_dir.names() if part.startswith("part-")), key=len
        )
        concatenate(
            spark, [staging_dir.child(part) for part in ["header", *part_files]], path
        )
    finally:
        parent_dir.discard(staging_name)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    number_column: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory of any size and from any tool in parallel, as strings if no schema is given.

    ``number_column`` adds each record's zero-based index within its file. A mismatched header or malformed record
    raises an error, and every empty field is null. The files are parsed once and materialized in scratch space that
    lasts until the application exits.
    """
    with ScratchSpace(spark) as scratch:
        header, records = _read_header_and_records(spark, path, scratch)
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        names = declared_schema.names if declared_schema else _deduplicate_names(header)
        if [name.lower() for name in names] != [
            name.lower() for name in _deduplicate_names(header)
        ]:
            raise ValueError(f"The header of {path} is {header}, and not {names}")
        types = (
            [field.dataType.simpleString() for field in declared_schema]
            if declared_schema
            else ["string"] * len(header)
        )
        index_cols = [F.col("number").alias(number_column)] if number_column else []
        field_cols = [
            col(pos_name).alias(name)
            for pos_name, name in zip(_positional_names(header), names)
        ]
        with compiling_wide_rows(spark):
            return pin(
                _assert_no_parse_errors(_with_fields(records, types)).select(
                    *index_cols, *field_cols
                )
            )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read ``write_csv`` output, one task per file. Keep empty strings distinct from null and fail on malformed rows."""
    # Spark reads fields equal to this sentinel as null, and also substitutes it for unquoted empty fields.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=null_sentinel,
    )
    return reader.csv(path, schema=schema)


@dataclass(frozen=True)
class InferredCsv:
    """A CSV table with inferred column types.

    ``columns`` has one row per column: ``column_name``, ``ordinal``, ``kind`` (number or text) and
    ``present``, its count of non-empty fields.
    """

    table: DataFrame
    columns: DataFrame


def infer_csv(spark: SparkSession, path: str) -> InferredCsv:
    """Read CSV files of unknown schema, inferring the narrowest type that fits all values of each column.

    Only decimal notation counts as a number. Spark's built-in inference also accepts Java literals and
    would turn a code such as ``12D`` into 12.0.
    """
    raw_df = read_csv(spark, path)
    long_df = melt(raw_df, raw_df.columns).filter(F.isnotnull(VALUE))
    column_stats = (
        long_df.groupBy(NAME)
        .agg(F.max(_narrowest_type_index(col(VALUE))), F.count("*"))
        .collect()
    )
    types = dict.fromkeys(raw_df.columns, "double") | {
        name: _TYPE_WIDENING_ORDER[type_index] for name, type_index, _ in column_stats
    }
    non_null_counts = {name: count for name, _, count in column_stats}

    numeric_casts = {
        name: F.trim(col(name)).cast(dtype)
        for name, dtype in types.items()
        if dtype != "string"
    }
    report_rows = [
        (
            name,
            ordinal,
            "number" if name in numeric_casts else "text",
            non_null_counts.get(name, 0),
        )
        for ordinal, name in enumerate(raw_df.columns, start=1)
    ]
    columns_df = create_literal_df(
        spark, report_rows, f"{NAME} string, ordinal int, kind string, present bigint"
    )
    return InferredCsv(raw_df.withColumns(numeric_casts), columns_df)


@dataclass(frozen=True)
class ValidatedCsv:
    """The valid ``rows`` of an input CSV, and its rejected records (``set_aside``) as strings with ``column_at_fault``."""

    rows: DataFrame
    set_aside: DataFrame


def read_validated_csv(
    spark: SparkSession, path: str, known_schema: str, scratch: ScratchSpace
) -> ValidatedCsv:
    """Read and validate a CSV file, or a directory of files with the same header, matching columns by name.

    The input is parsed once, into ``scratch``. If a name is duplicated, the first column is used. Columns that
    ``known_schema`` declares as ``bigint`` or ``double`` are cast, and all others remain untrimmed strings. Only empty
    fields are null. A record is rejected if a numeric field cannot be parsed, an integer field has a fractional part,
    or the field count is wrong. With too few fields, the first missing column is reported. With too many, the first
    extra field is reported by its zero-based position, such as ``_c4``.
    """
    header, raw_df = _read_header_and_records(spark, path, scratch)
    names = [
        name or pos_name
        for name, pos_name in zip([*header, None], _positional_names([*header, None]))
    ]
    pos_names = {
        name: _positional_names(header)[names.index(name)] for name in names[:-1]
    }
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(known_schema)
    }
    field_types = dict.fromkeys(_positional_names(header), "string") | {
        pos_names[name]: types[name] for name in pos_names if name in types
    }

    # Materialize parsed values and validation results, or Spark would repeat the casts in every filter and both outputs.
    with compiling_wide_rows(spark):
        parsed_df = _parse_regular_records(raw_df, field_types).select(
            *pos_names.values(), "record", F.isnull("record").alias("regular")
        )
        materialized_df = scratch.pin_apart(parsed_df, "regular")
        validated_df = scratch.pin(
            _validate_records(materialized_df.filter("NOT regular"), names, field_types)
        )
    is_valid = F.isnull("column_at_fault")
    regular_df = materialized_df.filter("regular").drop("record", "regular")
    valid_irregular_df = validated_df.filter(is_valid).select(
        [f"{pos_name}_value" for pos_name in pos_names.values()]
    )
    raw_cols = [F.col("texts")[names.index(name)].alias(name) for name in pos_names]
    rejected_df = validated_df.filter(~is_valid).select(*raw_cols, "column_at_fault")
    return ValidatedCsv(
        regular_df.union(valid_irregular_df).toDF(*pos_names), rejected_df
    )


def _parse_regular_records(
    records: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Parse regular records into positional columns. Irregular records keep only the raw ``record``, as bytes."""
    binary_df = records.select(
        F.make_valid_utf8("record").cast("binary").alias("record")
    )
    if not set(field_types.values()) <= set(ARROW_TYPES):
        return binary_df.withColumns(
            {
                pos_name: F.lit(None).cast(dtype)
                for pos_name, dtype in field_types.items()
            }
        )
    schema = ", ".join([*map(" ".join, field_types.items()), "record binary"])
    return binary_df.mapInArrow(partial(convert_regular, field_types), schema)


def _validate_records(
    records: DataFrame, names: Sequence[str], field_types: Mapping[str, str]
) -> DataFrame:
    """Return a ``_c<i>_value`` column per field, plus ``column_at_fault`` and the raw ``texts`` for invalid records."""
    fields_df = _with_fields(
        records.select(F.col("record").cast("string")), ["string"] * len(field_types)
    )
    value_cols = {
        f"{pos_name}_value": _parse_field(col(pos_name), dtype)
        for pos_name, dtype in field_types.items()
    }
    num_matched_fields = F.least(
        F.regexp_count("misfit", F.lit(_FIELD_WITH_COMMA_PATTERN)) + 1,
        F.lit(len(field_types)),
    )
    field_count_error = F.when(F.isnotnull("misfit"), F.lit(names)[num_matched_fields])
    cast_errors = [
        F.when(F.isnotnull(pos_name) & F.isnull(value_col), name)
        for name, pos_name, value_col in zip(names, field_types, value_cols)
    ]
    validated_df = fields_df.withColumns(value_cols).withColumn(
        "column_at_fault", F.coalesce(field_count_error, *cast_errors)
    )
    raw_values = F.when(
        F.isnotnull("column_at_fault"), F.array(*field_types).cast("array<string>")
    )
    return validated_df.select(
        *value_cols, "column_at_fault", raw_values.alias("texts")
    )


def _read_header_and_records(
    spark: SparkSession, path: str, scratch: ScratchSpace
) -> tuple[list[str | None], DataFrame]:
    """Return the header, which must match across files, and the data records, numbered from 0 within each file."""
    header = list(
        spark.read.options(**{**_CSV_OPTIONS, "header": False}, multiLine=True)
        .csv(path)
        .first()
        or ()
    )
    header[:1] = [name and name.removeprefix("\ufeff") or None for name in header[:1]]
    records = read_records(spark, path, scratch)
    headers_df = _with_fields(records.filter("is_header"), ["string"] * len(header))
    header_matches = (
        F.array(*_positional_names(header))
        .cast("array<string>")
        .eqNullSafe(F.lit(header).cast("array<string>"))
    )
    if (
        mismatched_file := headers_df.filter(F.isnotnull("misfit") | ~header_matches)
        .agg(F.min("file"))
        .first()[0]
    ):
        raise ValueError(f"{mismatched_file} has another header than the other files")
    return header, records.filter("NOT is_header").drop("is_header").withColumn(
        "number", F.col("number") - 1
    )


def _positional_names(header: Sequence[object]) -> list[str]:
    return [f"_c{i}" for i in range(len(header))]


def _deduplicate_names(header: Sequence[str | None]) -> list[str]:
    """Replace blank names with ``_c<i>`` and append the index to duplicate names, as Spark's built-in reader does."""
    counts = Counter(name.lower() for name in header if name)
    return [
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(header)
    ]


def _with_fields(records: DataFrame, types: Sequence[str]) -> DataFrame:
    """Parse ``record`` into columns named by ``_positional_names``, keeping a malformed record's text in ``misfit``."""
    field_types = dict(zip(_positional_names(types), types), misfit="string")
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()} | {
        "columnNameOfCorruptRecord": "misfit"
    }
    # The parser treats U+FFFF as the end of a record, so replace it with a placeholder while parsing.
    noncharacter = F.lit("\uffff")
    placeholder = F.lit(uuid.uuid4().hex)
    schema = ", ".join(map(" ".join, field_types.items()))
    parsed = F.from_csv(
        F.replace(F.make_valid_utf8("record"), noncharacter, placeholder),
        schema,
        options,
    )
    restored_cols = {
        name: F.replace(name, placeholder, noncharacter)
        for name, dtype in field_types.items()
        if dtype == "string"
    }
    # Wrapping the parse in a generator evaluates it once per record, however many fields are used.
    return (
        records.select("*", F.inline(F.array(parsed)))
        .drop("record")
        .withColumns(restored_cols)
    )


def _assert_no_parse_errors(parsed_df: DataFrame) -> DataFrame:
    error_message = F.format_string(
        "Record %d of %s does not fit its columns: %s", "number", "file", "misfit"
    )
    return parsed_df.filter(F.assert_true(F.isnull("misfit"), error_message).isNull())


def _parse_field(field: Column, kind: str) -> Column:
    """Cast the field to type ``kind``, returning null if it is invalid. Integers may be written like ``261.0``."""
    if kind == "string":
        return field
    numeric_text = F.when(field.rlike(_DECIMAL_PATTERN), F.trim(field))
    if kind == "double":
        return F.when(
            F.abs(numeric_text.try_cast("double")) <= sys.float_info.max,
            numeric_text.try_cast("double"),
        )
    # Decimal arithmetic is slow, so use it only for fields with a fraction or an exponent.
    integer_part = F.substring_index(F.trim(field), ".", 1)
    decimal_value = numeric_text.try_cast("decimal(38, 18)")
    return F.when(field.rlike(_WHOLE_NUMBER_PATTERN), integer_part.try_cast(kind)).when(
        decimal_value % 1 == 0, decimal_value.try_cast(kind)
    )


def _narrowest_type_index(field: Column) -> Column:
    fits_integer = (
        field.rlike(_INTEGER_PATTERN) & F.trim(field).try_cast("bigint").isNotNull()
    )
    return F.when(fits_integer, 0).when(field.rlike(_DECIMAL_PATTERN), 1).otherwise(2)
