"""Split CSV files into numbered records in parallel, even when fields contain line breaks.

Spark's CSV reader assigns a multiline file to a single task, because a task cannot tell whether its byte range starts
inside quotes. This module splits the file with Spark's text reader instead, and each task parses its lines for both
possible initial states. A prefix sum over one row per range then resolves the actual state and numbers the records.
Only the lines of headers and multiline records are shuffled.

Most lines are flagged ``ordinary`` and are needed only for parsing. They are stored separately so other steps skip them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import attach
from tablewright.sources.csv_quoting import (
    PARSE_STATE_COLUMNS,
    PARSE_STATE_SCHEMA,
    with_readings,
)
from tablewright.sources.files import read_first_bytes
from tablewright.sources.scratch import ScratchSpace

# A record is reassembled in one task, so limit how many bytes it may extend past the range where it starts.
MAX_OVERHANG_BYTES = 64 * 1024 * 1024

_RANGE_KEY = ["file", "range"]
_LINES_SCHEMA = "file string, range bigint, place bigint, line binary"

# Matches a file whose first line ends in a bare carriage return, as written by some spreadsheet tools.
_CARRIAGE_RETURN_HEADER = re.compile(rb'(?:"[^"]*+"|[^"\x00-\x08\n\r])*+\r(?!\n)')
_HEADER_BYTES = 64 * 1024


def read_records(spark: SparkSession, path: str, scratch: ScratchSpace) -> DataFrame:
    """Return one row per unparsed ``record``, with its ``file`` and its zero-based ``number`` within that file.

    ``is_header`` flags the first record of each file. Filter on it to find the headers without scanning all lines.
    Blank lines between records are skipped. An unclosed quote turns the rest of its file into one record, and
    if that exceeds ``MAX_OVERHANG_BYTES``, the file is rejected before any of it is shuffled.
    The files are read once, into ``scratch``, in ranges of at most ``spark.sql.files.maxPartitionBytes``.
    """
    line_sep = (
        "\r"
        if _CARRIAGE_RETURN_HEADER.match(
            read_first_bytes(spark.read.text(path), _HEADER_BYTES)
        )
        else "\n"
    )
    text_df = spark.read.text(path, lineSep=line_sep).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS range",
        "monotonically_increasing_id() AS place",
        "binary(value) AS line",
    )
    schema = ", ".join(
        [
            _LINES_SCHEMA,
            *(f"{name} {PARSE_STATE_SCHEMA}" for name in PARSE_STATE_COLUMNS),
            "overhang bigint",
        ]
    )
    metadata_cols = {"task": F.spark_partition_id(), "ordinary": _is_regular_line()}
    lines_df = scratch.pin_apart(
        text_df.mapInArrow(with_readings, schema).withColumns(metadata_cols), "ordinary"
    )
    starts = scratch.pin(_resolve_range_starts(lines_df.filter("NOT ordinary")))
    quoted_starts = starts.filter("starts_quoted").collect()
    _check_record_sizes(quoted_starts)

    is_header = F.col("number") == 0
    needs_reassembly = F.col("is_part") | is_header
    fragments_df = _assign_record_numbers(
        _get_candidate_fragments(lines_df, quoted_starts), starts
    ).filter(needs_reassembly)
    sorted_lines = F.sort_array(F.collect_list(F.struct("range", "place", "line")))[
        "line"
    ]
    reassembled_df = fragments_df.groupBy("file", "number").agg(
        is_header, F.array_join(sorted_lines, line_sep)
    )
    single_line_df = _assign_record_numbers(lines_df, starts).filter(~needs_reassembly)
    records_df = single_line_df.select(
        "file", "number", F.lit(False).alias("is_header"), "line"
    ).union(reassembled_df)
    record_expr = r"IF(endswith(line, '\r'), left(line, len(line) - 1), line) AS record"
    return records_df.selectExpr("file", "number", "is_header", record_expr)


def _is_regular_line() -> Column:
    """Match lines that do not end a batch and, if their range starts unquoted, are not headers or record fragments."""
    return (
        F.isnull("overhang")
        & (F.col("if_plain.records") > 1)
        & ~_is_record_fragment(F.col("if_plain"))
    )


def _is_record_fragment(parse_state: Column) -> Column:
    return parse_state["continued"] | parse_state["unfinished"]


def _get_candidate_fragments(
    lines_df: DataFrame, quoted_starts: Sequence[Row]
) -> DataFrame:
    """Return the lines not flagged ``ordinary``, plus all lines from tasks with a range that starts inside quotes."""
    # Each task wrote its own files, so Parquet statistics let the scan skip those of other tasks.
    task_ids = [start.task for start in quoted_starts]
    return lines_df.filter("NOT ordinary").union(
        lines_df.filter(F.col("ordinary") & F.col("task").isin(task_ids))
    )


def _assign_record_numbers(lines_df: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each ``line`` of a record as a string, with the record's ``number`` and ``is_part`` if it is multiline."""
    parse_state = _resolve_parse_state(F.col("starts_quoted"))
    record_number = F.col("records_before") + parse_state["records"] - 1
    joined_df = attach(lines_df, starts.drop("task", "overhang"), _RANGE_KEY, "inner")
    numbered_df = joined_df.withColumns(
        {
            "number": record_number,
            "is_part": _is_record_fragment(parse_state),
            "line": F.col("line").cast("string"),
        }
    )
    return numbered_df.filter(F.col("is_part") | ~F.col("line").isin("", "\r"))


def _resolve_parse_state(starts_quoted: Column) -> Column:
    return F.when(starts_quoted, F.col("if_quoted")).otherwise(F.col("if_plain"))


def _resolve_range_starts(lines_df: DataFrame) -> DataFrame:
    """Return one row per range with ``starts_quoted``, the ``records_before`` it in its file, and its ``task``.

    If a range starts inside quotes, its first ``overhang`` bytes belong to the preceding record.
    """
    overhang = F.sum("overhang").alias("overhang")
    range_ends_df = lines_df.groupBy(*_RANGE_KEY, "task").agg(
        overhang, *(_last_parse_state(name).alias(name) for name in PARSE_STATE_COLUMNS)
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    # Like a single line, a range preserves, toggles or resets the quote state.
    resets_state = F.col("if_plain.unfinished") == F.col("if_quoted.unfinished")
    toggles_df = range_ends_df.withColumn(
        "flips", sum_preceding(F.col("if_plain.unfinished").cast("int"))
    )
    toggles_at_reset = F.coalesce(
        F.max(F.when(resets_state, F.col("flips"))).over(preceding_window), F.lit(0)
    )
    resolved_df = toggles_df.withColumn(
        "starts_quoted", (F.col("flips") - toggles_at_reset) % 2 == 1
    )
    records_before = sum_preceding(
        _resolve_parse_state(F.col("starts_quoted"))["records"]
    )
    return resolved_df.select(
        *_RANGE_KEY,
        "task",
        "starts_quoted",
        records_before.alias("records_before"),
        "overhang",
    )


def _check_record_sizes(quoted_starts: Sequence[Row]) -> None:
    sorted_starts = sorted(quoted_starts, key=lambda start: (start.file, start.range))
    for _, (first, *rest) in groupby(
        sorted_starts, key=lambda start: (start.file, start.records_before)
    ):
        if (
            num_bytes := sum(start.overhang for start in [first, *rest])
        ) > MAX_OVERHANG_BYTES:
            error_message = f"The record at byte {first.range} of {first.file} runs on for {num_bytes} more bytes"
            raise ValueError(f"{error_message}; look for a quote that is never closed")


def _last_parse_state(name: str) -> Column:
    return F.struct(
        *(
            F.max_by(F.col(name)[field], "place").alias(field)
            for field in ("unfinished", "records")
        )
    )
