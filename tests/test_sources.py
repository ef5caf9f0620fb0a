"""Tests for CSV I/O, source tables, saved tables, model persistence and scratch space."""

import itertools
import sys
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablewright.operators.binning import QuantileBins
from tablewright.operators.encoding import OneHotEncoder
from tablewright.operators.kmeans import KMeansModel
from tablewright.operators.outliers import Fences
from tablewright.operators.scaling import StandardScaler
from tablewright.queries import acquisition
from tablewright.sources import files, saved, scratch
from tablewright.sources.csv import infer_csv, read_csv, read_validated_csv
from tablewright.sources.files import HadoopFolder
from tablewright.sources.models import load_models, save_models
from tablewright.sources.saved import SavedTable
from tablewright.sources.tables import CUSTOMERS, read_table, stream_table
from tests.helpers import NAN, assert_rows

# Strings that exercise CSV parser edge cases.
EDGE_CASE_STRINGS = [
    "0270",
    "  padded ",
    " ",
    "a,b",
    '"',
    '""',
    '"quoted" at both "ends"',
    "back\\",
    '\\"',
    "line\nbreak",
    "\n",
    "\r",
    "windows\r\nbreak",
    "#comment",
    "\tcafé 区域 \U0001f3e0",
    "nul\x00inside",
    "\x00",
    "\ufeffmark",
    "NaN",
    "null",
    "text",
    "long, " * 50_000,
]


@pytest.fixture
def keyed(table):
    return lambda rows: table("key int, text string", rows)


@pytest.fixture
def saved_table(spark, tmp_path):
    return SavedTable(spark, str(tmp_path))


def test_csv_round_trip_preserves_edge_case_strings(table, saved_table):
    rows = [(text, index, text) for index, text in enumerate(EDGE_CASE_STRINGS)]
    result = saved_table.replace(
        table("text string, id int, again string", rows).repartition(3), "csv"
    ).read()
    assert_rows(result, rows)
    assert_rows(result.select("id"), zip(range(len(rows))))


def test_csv_round_trip_preserves_special_character_combinations(keyed, saved_table):
    combinations = (
        itertools.product(' ,"\\\r\n\t\x00#a', repeat=length) for length in range(5)
    )
    texts = [None, *map("".join, itertools.chain(*combinations))]
    assert_rows(
        saved_table.replace(keyed(enumerate(texts)), "csv").read(), enumerate(texts)
    )


def test_csv_preserves_precision_and_distinguishes_null_from_empty_string(
    table, saved_table
):
    exact_rows = [
        (2**63 - 1, 0.1 + 0.2, "a"),
        (-(2**63), 5e-324, "b"),
        (0, sys.float_info.max, "c"),
    ]
    df = table(
        "whole bigint, fraction double, text string",
        [*exact_rows, (None, NAN, ""), (None, None, None)],
    )
    result = saved_table.replace(df, "csv").read().collect()
    assert len(result) == 5 and set(result) == {
        *exact_rows,
        (None, None, ""),
        (None, None, None),
    }


def test_external_csv_reads_quoted_empty_fields_as_null(spark, tmp_path):
    (tmp_path / "export.csv").write_text('"key","size","text"\n"1","",""\n')
    assert_rows(
        read_csv(spark, str(tmp_path), "key int, size double, text string"),
        [(1, None, None)],
    )


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_single_non_numeric_value_infers_string_column(spark, tmp_path):
    header = "whole,huge,decimal,java,broken,none"
    lines = [
        header,
        " 7 ,1,-.5,1,1,",
        '+8,99999999999999999999,2.E3,12D,"2\n",',
        ",,,,,",
    ]
    (tmp_path / "export.csv").write_text("\r\n".join(lines) + "\r\n")
    inferred = infer_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in inferred.table.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
        "double",
    ]
    assert_rows(
        inferred.table.select("whole", "decimal"),
        [(7, -0.5), (8, 2000.0), (None, None)],
    )
    assert inferred.columns.collect()[-2:] == [
        ("broken", 5, "text", 2),
        ("none", 6, "number", 0),
    ]


def test_replace_overwrites_previous_version(spark, keyed, saved_table):
    with pytest.raises(FileNotFoundError):
        saved_table.read()
    saved_table.replace(keyed([(1, "old"), (2, "old")]), "csv")
    SavedTable(spark, saved_table.path).replace(keyed([(3, "new")]), "csv")
    assert_rows(saved_table.read(), [(3, "new")])


def test_failed_write_preserves_previous_version(keyed, saved_table):
    saved_table.replace(keyed([(1, "old")]))
    failing_expr = F.expr("IF(key = 4, raise_error('stop'), text)")
    failing_df = (
        keyed(enumerate("abcdef")).repartition(3).withColumn("text", failing_expr)
    )
    for write in (saved_table.replace, lambda df: saved_table.upsert(df, ["key"])):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert_rows(saved_table.read(), [(1, "old")])


def test_partitioned_table_preserves_column_order_even_when_empty(keyed, saved_table):
    for rows in ([(1, "a"), (2, "b")], []):
        result = saved_table.replace(keyed(rows), partition_by=["key"]).read()
        assert result.columns == ["key", "text"]
        assert_rows(result, rows)


@pytest.mark.parametrize("max_pending", [saved.MAX_PENDING_UPSERTS, 1])
def test_upsert_inserts_updates_and_deletes(
    keyed, saved_table, monkeypatch, max_pending
):
    monkeypatch.setattr(saved, "MAX_PENDING_UPSERTS", max_pending)
    monkeypatch.setattr(saved, "KEPT_VERSIONS", 1)
    expected = {}
    for batch in (
        {1: "a", None: "b", 2: "gone"},
        {None: "c", 3: None},
        {1: "gone", 4: "d"},
        {1: "back", 4: "gone"},
    ):
        saved_table.upsert(
            keyed(batch.items()), ["key"], remove=F.col("text") == "gone"
        )
        expected = {
            key: text for key, text in (expected | batch).items() if text != "gone"
        }
        assert_rows(saved_table.read(), expected.items())


def test_upsert_rejects_mismatched_columns(keyed, column, saved_table):
    with pytest.raises(ValueError, match="columns"):
        saved_table.replace(keyed([])).upsert(column([1.0]), ["id"])


def test_small_upserts_do_not_rewrite_base_files_until_compaction(keyed, saved_table):
    base_files = set(
        saved_table.replace(keyed((key, "base") for key in range(20)))
        .read()
        .inputFiles()
    )
    for key in range(saved.MAX_PENDING_UPSERTS + 1):
        saved_table.upsert(keyed([(key, "new")]), ["key"], remove=F.col("key") == 0)
    active_files = set(saved_table.read().inputFiles())
    assert (
        base_files < active_files
        and len({path.rpartition("/")[0] for path in active_files}) == 2
    )
    expected = [
        (key, "new" if key <= saved.MAX_PENDING_UPSERTS else "base")
        for key in range(1, 20)
    ]
    assert_rows(saved_table.read(), expected)
    assert base_files.isdisjoint(saved_table.compact().read().inputFiles())
    assert_rows(saved_table.read(), expected)


def test_cleanup_deletes_only_old_versions_from_current_run(
    spark, keyed, tmp_path, monkeypatch
):
    monkeypatch.setattr(saved, "KEPT_VERSIONS", 2)
    (tmp_path / "notes.txt").write_text("not the table's")
    with monkeypatch.context() as earlier_run:
        earlier_run.setattr(files, "_made_in_this_run", set())
        SavedTable(spark, str(tmp_path)).replace(keyed([(1, "by an earlier run")]))
    for key in range(4):
        writer = SavedTable(spark, str(tmp_path)).replace(keyed([(key, "by this run")]))
    remaining = sorted(path.name.split("-")[0] for path in tmp_path.iterdir())
    assert remaining == ["_versions", "notes.txt", "v1", "v4", "v5"]
    assert writer.superseded() == sorted(map(str, tmp_path.glob("v[14]-*")))


def test_repeated_export_overwrites_files(spark, sample_dir, tmp_path):
    row_counts = [
        acquisition.csv_round_trip(spark, sample_dir, str(tmp_path)).count()
        for _ in range(3)
    ]
    assert row_counts == [read_csv(spark, f"{tmp_path}/*/v*").count()] * 3


def test_source_with_missing_column_is_rejected(spark, sample_dir, tmp_path):
    read_table(spark, sample_dir, CUSTOMERS).drop("annual_income").write.parquet(
        f"{tmp_path}/a b/{CUSTOMERS}.parquet"
    )
    for read in (read_table, stream_table):
        with pytest.raises(ValueError, match="lacks these columns: annual_income"):
            read(spark, f"{tmp_path}/a b", CUSTOMERS)


def test_validated_csv_matches_columns_by_name_and_quarantines_bad_records(
    spark, tmp_path
):
    records = ['" a,""b""\n\\",9007199254740993.0,0.1,x', '"",2,,x']
    # These records are intentionally malformed.
    records += ["c,3,#####,x", "d,4.5,1,x", "e,5,12D,x", "f,6", "g,7,1,x,y"]
    (tmp_path / "part.csv").write_text(
        "\r\n".join(["\ufeffnote,key,size,key", *records]), newline=""
    )
    with scratch.ScratchSpace(spark) as space:
        validated = read_validated_csv(
            spark, str(tmp_path), "key bigint, size double, absent double", space
        )
        assert_rows(
            validated.rows, [(' a,"b"\n\\', 9007199254740993, 0.1), (None, 2, None)]
        )
        expected_errors = [
            ("c", "size"),
            ("d", "key"),
            ("e", "size"),
            ("f", "size"),
            ("g", "_c4"),
        ]
        assert_rows(
            validated.set_aside.select("note", "column_at_fault"), expected_errors
        )

        (tmp_path / "other.csv").write_text("key,note,size,key\n1,2,3,4\n")
        with pytest.raises(ValueError, match="another header"):
            read_validated_csv(spark, str(tmp_path), "key bigint", space)


def test_models_round_trip_through_save_and_load(spark, tmp_path):
    models = {
        "scaler": StandardScaler({"y": 0.1 + 0.2, "x": None}, {"y": 1 / 3, "x": None}),
        "fences": Fences(1.0, 2.0, 3.0),
        "bins": QuantileBins("x", [1.0, 2.0, 3.0]),
        "encoder": OneHotEncoder("kind", [2, 3], "is"),
        "kmeans": KMeansModel(["x"], [[1e-300]], 4),
    }
    save_models(spark, str(tmp_path), models)
    loaded = load_models(spark, str(tmp_path))
    assert loaded == models and list(loaded["scaler"].means) == ["y", "x"]


def test_pinned_tables_are_written_to_shared_folder(spark):
    assert all(
        scratch.get_shared_folder(spark) in path
        for path in scratch.pin(spark.range(3)).inputFiles()
    )


def test_scratch_space_deletes_pinned_tables_on_release_and_exit(spark):
    with scratch.ScratchSpace(spark) as space:
        tables = [space.pin(spark.range(3)) for _ in range(2)]
        released_dir, retained_dir = (
            HadoopFolder(spark, df.inputFiles()[0].rpartition("/")[0]) for df in tables
        )
        space.release(tables[0])
        assert (
            not released_dir.names() and retained_dir.names() and tables[1].count() == 3
        )
    assert not retained_dir.names()


def test_large_summary_is_written_instead_of_collected(spark):
    assert scratch.materialize_summary(
        spark.range(scratch.INLINE_SUMMARY_ROWS)
    ).isLocal()
    large_df = scratch.materialize_summary(spark.range(scratch.INLINE_SUMMARY_ROWS + 5))
    assert large_df.inputFiles() and large_df.count() == scratch.INLINE_SUMMARY_ROWS + 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster)
