"""Tests for parallel reads and writes of a single CSV file. Results must not depend on split boundaries."""

import csv
import gzip
import itertools
import random
import re

import pyarrow as pa
import pytest

from tablewright import cli
from tablewright.operators.projection import empty_strings_to_null
from tablewright.sources import csv as csv_source
from tablewright.sources import csv_records, files
from tablewright.sources.csv import (
    export_csv,
    infer_csv,
    read_csv,
    read_validated_csv,
    read_written_csv,
)
from tablewright.sources.csv_records import read_records
from tablewright.sources.csv_tasks import convert_regular
from tablewright.sources.file_tasks import copy_to_offsets
from tablewright.sources.saved import SavedTable
from tablewright.sources.scratch import ScratchSpace, compiling_wide_rows
from tests.helpers import NAN, assert_rows, get_physical_plan, count_scanned_rows
from tests.test_sources import EDGE_CASE_STRINGS

SCHEMA = "id bigint, text string"
# Values that resemble CSV records, plus every short combination of the characters significant to a CSV parser.
TEXTS = [
    *EDGE_CASE_STRINGS[:-1],
    '1,"x"\n2,y\n' * 300,
    "a quiet line\n" * 500,
    "\n\n\n",
    "\uffff",
    *map(
        "".join,
        itertools.chain(
            *(itertools.product(' ,"\\\r\na', repeat=length) for length in (1, 2, 3, 4))
        ),
    ),
]


@pytest.fixture
def ranges_of(spark):
    """Yield a setter for the input split size in bytes. Small Arrow batches give each split several batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def pinned_from(monkeypatch):
    """Record the DataFrames materialized through ``ScratchSpace.pin``."""
    pinned_dfs, original_pin = [], ScratchSpace.pin
    monkeypatch.setattr(
        ScratchSpace,
        "pin",
        lambda scratch, df: pinned_dfs.append(df) or original_pin(scratch, df),
    )
    return pinned_dfs


def write_external_csv(path, rows, **dialect):
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, **dialect).writerows([("id", "text"), *rows])
    return str(path)


@pytest.mark.parametrize(
    ("size", "ending", "quoting"),
    [
        (1_009, "\r\n", csv.QUOTE_MINIMAL),
        (2_003, "\n", csv.QUOTE_ALL),
        (4_001, "\r", csv.QUOTE_MINIMAL),
    ],
    ids=["windows", "unix", "classic"],
)
def test_parallel_read_returns_each_record_once_in_order(
    spark, tmp_path, ranges_of, size, ending, quoting
):
    path = write_external_csv(
        tmp_path / "one.csv", enumerate(TEXTS), lineterminator=ending, quoting=quoting
    )
    ranges_of(size)
    assert_rows(
        read_csv(spark, path, SCHEMA, "place"),
        [(index, index, text) for index, text in enumerate(TEXTS)],
    )


def test_single_file_is_read_by_one_task_per_split(spark, tmp_path, ranges_of):
    path = write_external_csv(tmp_path / "one.csv", enumerate(["two\nlines"] * 3_000))
    ranges_of(5_000)
    with ScratchSpace(spark) as scratch:
        assert len(read_records(spark, path, scratch).inputFiles()) > 10
    assert read_written_csv(spark, path).rdd.getNumPartitions() == 1


def test_regular_lines_are_rescanned_only_in_splits_starting_inside_quotes(
    spark, tmp_path, ranges_of, pinned_from
):
    # Duplicate and empty records, plus a quoted field whose lines resemble records and cross the split at byte 4,000.
    records = (
        ["1,same", ","] * 440
        + ['2,"a\n' + "3,b\n" * 20 + '"']
        + ["1,same", ","] * 3_000
    )
    (tmp_path / "one.csv").write_text("\n".join(["id,text", *records]))
    ranges_of(4_000)
    with ScratchSpace(spark) as scratch:
        records_df = read_records(spark, str(tmp_path), scratch)
        assert_rows(
            records_df.select("number", "record"), enumerate(["id,text", *records])
        )
        assert len(records) < count_scanned_rows(records_df) < 1.25 * len(records)
        assert 0 < count_scanned_rows(pinned_from[-1]) < 0.25 * len(records)


@pytest.mark.parametrize(
    "keys", [[3, 2, None, 2, 1, 0], [1, 1], []], ids=["both", "one side", "no rows"]
)
def test_partitioned_materialization_preserves_rows_and_order(spark, table, keys):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    rows = [(key, key == 2) for key in keys]
    with ScratchSpace(spark) as scratch:
        pinned_df = scratch.pin_apart(
            table("key bigint, flag boolean", rows).coalesce(1), "flag"
        )
        assert pinned_df.filter("NOT flag").collect() == [
            row for row in rows if not row[1]
        ]
        assert (
            pinned_df.filter("flag").count()
            == count_scanned_rows(pinned_df.filter("flag"))
            == keys.count(2)
        )
    assert spark.conf.get(conf_key) == original_value


def test_unescaped_quotes_and_blank_lines_match_single_task_read(
    spark, tmp_path, ranges_of
):
    rng, fields = random.Random(0), [
        '5" pipe',
        'a"b"c',
        '"x\n,y"',
        '"""\n"',
        "plain",
        "",
        '""',
        "#1",
    ]
    lines = [
        ",".join(rng.choices(fields, k=3)) + "\n" * rng.randrange(1, 3)
        for _ in range(600)
    ]
    (tmp_path / "one.csv").write_text("a,b,c\n" + "".join(lines).rstrip())
    ranges_of(997)
    assert_rows(
        read_csv(spark, str(tmp_path)),
        empty_strings_to_null(read_written_csv(spark, str(tmp_path))).collect(),
    )


def test_directory_read_numbers_rows_per_file_and_supports_compression(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,text\n1,"x\ny"\n2,\n')
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'"id","text"\n3,z'))
    (tmp_path / "c.csv").write_text("id,text")
    assert_rows(
        read_csv(spark, str(tmp_path), SCHEMA, "place"),
        [(0, 1, "x\ny"), (1, 2, None), (0, 3, "z")],
    )


def test_header_comparison_scans_few_data_rows(spark, tmp_path, monkeypatch):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("id,text\n" + "1,same\n,\n" * 500)
    scanned_row_counts = []
    original_with_fields = csv_source._with_fields

    def spy_with_fields(records, types):
        scanned_row_counts.append(count_scanned_rows(records))
        return original_with_fields(records, types)

    monkeypatch.setattr(csv_source, "_with_fields", spy_with_fields)
    assert_rows(
        infer_csv(spark, str(tmp_path)).columns,
        [("id", 1, "number", 1_000), ("text", 2, "text", 1_000)],
    )
    header_scan_rows, record_scan_rows = scanned_row_counts
    assert 0 < header_scan_rows < 20 and 2_000 < record_scan_rows < 2_020


def test_header_can_be_surrounded_by_blank_lines_and_span_splits(
    spark, tmp_path, ranges_of
):
    column_name = "a long\n" * 30 + "name"
    (tmp_path / "a.csv").write_text(f'id,"{column_name}"\n\n\n1,x\n1,x\n\n,\n')
    (tmp_path / "b.csv").write_text("\n" * 120 + f'id,"{column_name}"\n2,\n')
    ranges_of(100)
    result_df = read_csv(spark, str(tmp_path), number_column="place")
    assert result_df.columns == ["place", "id", column_name]
    assert_rows(
        result_df, [(0, "1", "x"), (1, "1", "x"), (2, None, None), (0, "2", None)]
    )

    (tmp_path / "c.csv").write_text("\n" * 120 + "id,other\n3,y\n4,z\n")
    with pytest.raises(ValueError, match="c.csv has another header"):
        read_csv(spark, str(tmp_path))


def test_blank_and_duplicate_column_names_are_renamed_like_spark(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,,A,b\n1,2,3,4\n")
    assert (
        read_csv(spark, str(tmp_path)).columns
        == spark.read.csv(str(tmp_path), header=True).columns
    )


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ("text,id\n", "header"),
        ("id,text\n1,a\nx,b\n", "Record 1 of"),
        ("id,text\n1,a,b\n", "Record 0 of"),
    ],
    ids=["header", "type", "surplus"],
)
def test_schema_mismatch_raises(spark, tmp_path, content, problem):
    (tmp_path / "one.csv").write_text(content)
    with pytest.raises(Exception, match=problem):
        read_csv(spark, str(tmp_path), SCHEMA)


def test_ragged_records_report_first_missing_or_extra_field(spark, tmp_path):
    # All records but the first are intentionally malformed.
    (tmp_path / "one.csv").write_text(
        'a,b,c\n1,,\n2\n3,"x,\n,y"\n4,,,\n5,"never closed,\n6,,\n'
    )
    with ScratchSpace(spark) as scratch:
        validated = read_validated_csv(spark, str(tmp_path), "a bigint", scratch)
        assert_rows(validated.rows, [(1, None, None)])
        expected_errors = [("2", "b"), ("3", "c"), ("4", "_c3"), ("5", "c")]
        assert_rows(validated.set_aside.select("a", "column_at_fault"), expected_errors)


def test_validated_fields_are_parsed_once_regardless_of_format(
    spark, tmp_path, ranges_of
):
    integers = {
        "261.0": 261,
        "-007": -7,
        "-0": 0,
        "9007199254740993.00": 2**53 + 1,
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    integers |= {" +5. ": 5, "2.5e1": 25, ".0": 0, '"12"': 12, '""': None}
    doubles = [
        "0.30000000000000004",
        "-1.18067771E8",
        "9007199254740993",
        "1e99",
        "4.9e-324",
        " .5 ",
        "+1.",
        '"2.5"',
    ]
    # These numbers are intentionally invalid.
    bad_doubles = [
        "1e999",
        "NaN",
        "Infinity",
        "0x10",
        "12D",
        "\t1",
        " ",
        "-",
        '"1,5"',
        '"1\n"',
    ]
    bad_integers = [*bad_doubles, "4.5", str(2**63)]
    records = [f"{field},," for field in [*integers, *bad_integers]] + [
        f",{field}," for field in doubles + bad_doubles
    ]
    quoted = ['"' + text.replace('"', '""') + '"' for text in TEXTS]
    records += [
        f"{key},,{field}"
        for key in ("1", " 1")
        for field in [*quoted, " bare\\ ", '5" pipe']
    ]
    (tmp_path / "one.csv").write_text(
        "\n".join(["key,size,note", *records]), newline=""
    )

    rows = [(key, None, None) for key in integers.values()] + [
        (None, float(size.strip('"')), None) for size in doubles
    ]
    rows += [(1, None, text) for text in [*TEXTS, " bare\\ ", '5" pipe']] * 2
    rejected_rows = [(field.strip('"'), None, None, "key") for field in bad_integers]
    rejected_rows += [(None, field.strip('"'), None, "size") for field in bad_doubles]
    ranges_of(20_011)
    with ScratchSpace(spark) as scratch:
        validated = read_validated_csv(
            spark, str(tmp_path), "key bigint, size double", scratch
        )
        for output_df, expected in (
            (validated.rows, rows),
            (validated.set_aside, rejected_rows),
        ):
            assert_rows(output_df, expected, tolerance=0)
            assert not re.search(
                "RLIKE|cast|from_csv|MapInArrow", get_physical_plan(output_df)
            )


def test_validation_scans_only_irregular_records(spark, tmp_path, pinned_from):
    # Duplicate keys and nulls, with one padded number and one intentionally invalid number per twenty records.
    records = (["1,a", ",", "2,"] * 6 + [" 3,b", "#####,c"]) * 10
    (tmp_path / "one.csv").write_text("\n".join(["key,regular", *records]))
    with ScratchSpace(spark) as scratch:
        validated = read_validated_csv(spark, str(tmp_path), "key bigint", scratch)
        assert_rows(
            validated.rows, ([(1, "a"), (None, None), (2, None)] * 6 + [(3, "b")]) * 10
        )
        assert_rows(validated.set_aside, [("#####", "c", "key")] * 10)
        assert count_scanned_rows(pinned_from[-1]) == 20
        assert 0 < count_scanned_rows(validated.rows) <= len(records)


@pytest.mark.parametrize(
    ("records", "rows", "set_aside"),
    [("", [], []), ("1,a\n", [(1, "a")], []), ("x,a\n", [], [("x", "a", "key")])],
    ids=["none", "all regular", "all damaged on purpose"],
)
def test_validated_csv_handles_empty_valid_or_rejected_output(
    spark, tmp_path, records, rows, set_aside
):
    (tmp_path / "one.csv").write_text(f"key,note\n{records}")
    with ScratchSpace(spark) as scratch:
        validated = read_validated_csv(spark, str(tmp_path), "key bigint", scratch)
        assert_rows(validated.rows, rows)
        assert_rows(validated.set_aside, set_aside)


def test_only_irregular_records_fall_back_to_per_field_validation():
    # The last three records are intentionally malformed.
    records = [b'1.0,"a,\n""b"""', b'"2",', b" 3,c", b"4", b"5,d,e", b"#####,f"]
    batches = convert_regular(
        {"id": "bigint", "text": "string"}, [pa.record_batch({"record": records})]
    )
    rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert rows == [
        (1, 'a,\n"b"', None),
        (2, None, None),
        *((None, None, record) for record in records[2:]),
    ]


def test_codegen_method_limit_is_restored_on_context_exit(spark):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(ValueError, match="^8000$"), compiling_wide_rows(spark):
        raise ValueError(spark.conf.get(conf_key))
    assert spark.conf.get(conf_key) == original_value


def test_only_records_exceeding_max_overhang_raise(
    spark, tmp_path, ranges_of, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_OVERHANG_BYTES", 3_000)
    ranges_of(1_000)
    rows = [(key, "a long note\n" * 240) for key in range(4)]
    assert_rows(
        read_csv(spark, write_external_csv(tmp_path / "long.csv", rows), SCHEMA), rows
    )
    # This file is intentionally malformed: the quote at byte 1,210 is never closed.
    (tmp_path / "open.csv").write_text(
        "id,text\n" + "1,a\n" * 300 + '2,"b\n' + "3,c\n" * 1_500
    )
    with pytest.raises(
        ValueError, match="at byte 2000 of .*open.csv runs on for 5212 more bytes"
    ):
        read_csv(spark, str(tmp_path / "open.csv"), SCHEMA)


@pytest.mark.parametrize(
    "is_mounted", [True, False], ids=["many writers", "one writer"]
)
def test_export_writes_single_sorted_file_and_overwrites_on_rerun(
    spark, table, tmp_path, monkeypatch, is_mounted
):
    if is_mounted:
        monkeypatch.delattr(files, "_stream")
        monkeypatch.delattr(files, "_join_blocks")
    else:
        monkeypatch.setattr(files, "_is_mounted", lambda *_: False)
    path = tmp_path / "for others.csv"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for texts in (TEXTS, TEXTS[:30], []):
            export_csv(
                table(SCHEMA, enumerate(texts)).repartition(5),
                str(path),
                order_by=["id"],
            )
            with open(path, newline="") as file:
                assert list(csv.reader(file)) == [
                    ["id", "text"],
                    *([str(key), text] for key, text in enumerate(texts)),
                ]
            assert list(tmp_path.iterdir()) == [path]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_copy_to_offsets_is_order_independent_and_idempotent(tmp_path):
    offsets = {"ab": 0, "cde": 2, "f": 5}
    for content in offsets:
        (tmp_path / content).write_text(content)
    (tmp_path / "joined").write_text("??????")
    tasks = [
        {"part": [str(tmp_path / part)], "offset": [offsets[part]]}
        for part in ("f", "cde", "ab", "cde")
    ]
    result_batches = copy_to_offsets(
        str(tmp_path / "joined"), map(pa.record_batch, tasks)
    )
    assert [batch["copied"][0].as_py() for batch in result_batches] == [1, 3, 2, 3]
    assert (tmp_path / "joined").read_text() == "abcdef"


def test_export_over_checksummed_file_stays_readable(spark, table, tmp_path):
    files.HadoopFolder(spark, tmp_path).write_text("one.csv", "id,text\n1,earlier\n")
    assert (tmp_path / ".one.csv.crc").exists()
    export_csv(table(SCHEMA, [(2, "later")]), f"{tmp_path}/one.csv")
    assert_rows(read_csv(spark, f"{tmp_path}/one.csv", SCHEMA), [(2, "later")])


def test_failed_export_preserves_existing_file(spark, tmp_path):
    (tmp_path / "one.csv").write_text("earlier")
    with pytest.raises(Exception, match="stop"):
        export_csv(
            spark.range(5).selectExpr("id", "string(raise_error('stop'))"),
            f"{tmp_path}/one.csv",
        )
    assert (tmp_path / "one.csv").read_text() == "earlier"


def test_cli_round_trips_single_column_with_missing_values(spark, table, tmp_path):
    SavedTable(spark, f"{tmp_path}/sizes").replace(
        table("`a,b` double", [(0.1 + 0.2,), (None,), (NAN,)])
    )
    cli.main(
        ["export", f"{tmp_path}/sizes", f"{tmp_path}/sizes.csv", "--order-by", "a,b"]
    )
    cli.main(
        [
            "load",
            f"{tmp_path}/sizes.csv",
            f"{tmp_path}/again",
            "--schema",
            "`a,b` double",
        ]
    )
    assert_rows(
        SavedTable(spark, f"{tmp_path}/again").read(),
        [(0, None), (1, None), (2, 0.1 + 0.2)],
        tolerance=0,
    )
