"""Tests for the snapshot, cleaning, study, sale history and report workflows on hand-built data."""

import dataclasses

import pytest

from tablewright import cli
from tablewright.plans import study
from tablewright.plans.cleaning import (
    HOME_COLUMNS,
    REDUNDANT_COLUMNS,
    DEFAULT_CLEANING_CONFIG,
    clean_homes,
    compute_cleaning_funnel,
)
from tablewright.plans.reports import (
    BivariateReport,
    MultivariateReport,
    UnivariateReport,
)
from tablewright.plans.sales import upsert_sale_history, build_sale_history
from tablewright.plans.snapshot import ReferenceTables, build_snapshot
from tablewright.sources import saved
from tablewright.sources.csv import export_csv, read_written_csv
from tablewright.sources.saved import SavedTable
from tablewright.sources.scratch import ScratchSpace
from tablewright.sources.tables import SALES, SCHEMAS
from tests.helpers import NAN, assert_rows

STRING_COLUMNS = ("transactiondate", "heatingorsystemdesc")
DEFAULT_HOME = {
    **dict.fromkeys([*HOME_COLUMNS, *REDUNDANT_COLUMNS, "poolcnt"], 1),
    **dict.fromkeys(STRING_COLUMNS, "text"),
    "propertylandusetypeid": 261,
    "calculatedfinishedsquarefeet": 1000,
    "yearbuilt": 1990.5,
}


@pytest.fixture
def snapshot(table):
    """Return a factory that builds a snapshot with one DEFAULT_HOME row per dict of column overrides."""
    fields = (
        f"{name} {'string' if name in STRING_COLUMNS else 'double'}"
        for name in DEFAULT_HOME
    )
    schema = ", ".join(["parcelid bigint", *fields])

    def build(*overrides):
        return table(
            schema,
            [
                (key, *(DEFAULT_HOME | override).values())
                for key, override in enumerate(overrides)
            ],
        )

    return build


@pytest.fixture
def observations(spark):
    columns = [
        "id % 2 AS flag",
        "id % 7 AS size",
        "sin(id) AS y",
        "IF(id < 30, 'a', 'b') AS kind",
    ]
    return spark.range(60).selectExpr(*columns)


def collect_parcel_ids(df):
    return sorted(row.parcelid for row in df.collect())


def test_year_filter_is_applied_after_aggregation(table):
    locations = [(1, 0, 0), (2, 0, 0), (3, NAN, 0), (4, 0, 0)]
    locations_df = table(
        "parcelid bigint, latitude double, longitude double", locations
    )
    ref_tables = ReferenceTables(
        locations_df, table("parcelid bigint", zip([1, 2, 3, 5])), {}
    )
    later_sales = [(1, -0.1, "2017-06-01"), (2, 0.3, "2018-05-01")]
    sales_df = table(
        SCHEMAS[SALES],
        [*((key, 0.5, "2017-01-10") for key in range(1, 6)), *later_sales],
    )
    assert_rows(build_snapshot(ref_tables, sales_df), [(1, 0, 0, 0.5, "2017-06-01")])
    assert_rows(
        build_snapshot(ref_tables, sales_df, latest=True),
        [(1, 0, 0, -0.1, "2017-06-01")],
    )


def test_cleaning_imputes_four_columns_and_drops_other_incomplete_rows(snapshot):
    imputable = {
        "unitcnt": NAN,
        "heatingorsystemdesc": "",
        "lotsizesquarefeet": None,
        "buildingqualitytypeid": None,
    }
    edge_cases = [
        {"calculatedfinishedsquarefeet": 350},
        {"taxvaluedollarcnt": 5_000_000},
        {"unitcnt": 1.5},
    ]
    homes = clean_homes(
        snapshot(
            imputable | {"id": None},
            {"taxamount": NAN},
            {"transactiondate": ""},
            *edge_cases,
        )
    )
    assert_rows(
        homes.select("parcelid", *imputable, "yearbuilt", "home_age"),
        [(0, 1, "None", 7314, 6, 1990, 30)],
    )


def test_missing_rate_determines_whether_extra_column_is_required(snapshot):
    no_pool = {"poolcnt": None}
    commercial = {"propertylandusetypeid": 31, "poolcnt": None}
    assert collect_parcel_ids(clean_homes(snapshot({}, no_pool, commercial))) == [0]
    assert collect_parcel_ids(clean_homes(snapshot({}, no_pool, no_pool))) == [0, 1, 2]


def test_stricter_config_applies_to_both_cleaning_and_funnel(snapshot):
    config = dataclasses.replace(
        DEFAULT_CLEANING_CONFIG, max_area=8000, max_missing_in_row=0
    )
    df = snapshot({}, {"calculatedfinishedsquarefeet": 8000}, {"id": None})
    assert collect_parcel_ids(clean_homes(df, config)) == [0]
    assert [
        step.row_count for step in compute_cleaning_funnel(df, config).collect()
    ] == [3, 3, 3, 2, 2, 2, 1, 1]


def test_snapshot_missing_required_column_is_rejected(snapshot):
    with pytest.raises(ValueError, match="fullbathcnt"):
        clean_homes(snapshot({}).drop("fullbathcnt"))


def test_interrupted_study_resumes_without_rereading_sources(
    spark, sample_dir, tmp_path, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    partial_version_dir = tmp_path / "resumed" / "snapshot" / "v1-stopped"
    partial_version_dir.mkdir(parents=True)
    (partial_version_dir / "part-0.csv").write_text("parcelid\n1\n")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "split_and_standardize", interrupt)
        study.run_study(spark, sample_dir, str(tmp_path / "resumed"))

    with monkeypatch.context() as patch:
        patch.setattr(study, "acquire_snapshot", interrupt)
        resumed = study.run_study(
            spark, f"file:{sample_dir}/", str(tmp_path / "resumed")
        )
    for name, expected_df in study.run_study(
        spark, sample_dir, str(tmp_path / "unbroken")
    ).items():
        assert_rows(resumed[name], expected_df.collect())


def test_snapshot_built_from_different_sources_is_rejected(
    spark, sample_dir, odd_dir, tmp_path
):
    study.get_or_create_snapshot(spark, sample_dir, str(tmp_path))
    with pytest.raises(ValueError, match="was made from"):
        study.get_or_create_snapshot(spark, odd_dir, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    ["clean_properties", "snapshot_summary", "cleaning_funnel", "property_study_run"],
)
def test_job_parses_snapshot_once(spark, sample_dir, tmp_path, monkeypatch, job):
    parsed_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            parsed_count.add(len(batch))
            yield batch

    def read_and_count(*args, **kwargs):
        df = read_written_csv(*args, **kwargs)
        return df.mapInArrow(count_rows, df.schema)

    expected_count = study.get_or_create_snapshot(
        spark, sample_dir, str(tmp_path)
    ).count()
    monkeypatch.setattr(saved, "read_written_csv", read_and_count)
    cli.get_available_jobs()[job](spark, sample_dir, str(tmp_path)).collect()
    assert parsed_count.value == expected_count


def test_clean_csv_rejects_input_missing_required_column(spark, tmp_path):
    (tmp_path / "homes.csv").write_text("parcelid,latitude\n1,2\n")
    with pytest.raises(ValueError, match="lacks these columns: .*longitude"):
        study.clean_csv(spark, str(tmp_path / "homes.csv"), str(tmp_path / "output"))


def test_clean_csv_does_not_materialize_second_copy_of_input(
    spark, snapshot, tmp_path, monkeypatch
):
    commercial = {"propertylandusetypeid": 31, "poolcnt": None}
    missing = [
        {"heatingorsystemdesc": ""},
        {"transactiondate": None},
        {"poolcnt": None},
        dict.fromkeys(DEFAULT_HOME),
    ]
    input_df = snapshot({}, {"estimate_error": 2}, *missing, *[commercial] * 5)
    input_df = input_df.union(snapshot({})).union(
        snapshot({}).selectExpr("bigint(NULL)", *DEFAULT_HOME)
    )
    expected = clean_homes(input_df).collect()
    assert sorted(str(home.parcelid) for home in expected) == [
        "0",
        "0",
        "1",
        "2",
        "None",
    ]

    export_csv(input_df, f"{tmp_path}/homes.csv")
    pinned_cols, original_pin = [], ScratchSpace.pin
    monkeypatch.setattr(
        ScratchSpace,
        "pin",
        lambda self, df: pinned_cols.extend(df.columns) or original_pin(self, df),
    )
    assert_rows(
        study.clean_csv(spark, f"{tmp_path}/homes.csv", f"{tmp_path}/output"), expected
    )
    assert "parcelid" not in pinned_cols


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_sale_history_upsert_is_order_independent_and_idempotent(
    spark, table, tmp_path, order
):
    batches = [
        [
            (1, None, "2017-01"),
            (1, 0.0, None),
            (2, 0.5, "2017-09"),
            (3, 0.1, "2017-02"),
        ],
        [
            (1, NAN, "2017-08"),
            (1, -0.0, ""),
            (2, 0.5, "2017-03"),
            (3, 0.1, None),
            (4, None, None),
        ],
    ]
    history = SavedTable(spark, str(tmp_path))
    for batch_id in order:
        upsert_sale_history(history, table(SCHEMAS[SALES], batches[batch_id]))
    assert_rows(
        history.read(),
        build_sale_history(table(SCHEMAS[SALES], [*batches[0], *batches[1]])).collect(),
    )


def test_univariate_tables(observations):
    report = UnivariateReport(observations, ["kind", "flag"], ["size"])
    row_counts = {name: df.count() for name, df in report.tables().items()}
    assert row_counts == {
        "frequencies": 4,
        "statistics": 1,
        "boxes": 1,
        "histograms": 1,
        "summary": 1,
        "fences": 1,
    }


def test_bivariate_tables_account_for_every_row(observations):
    report = BivariateReport(observations, "kind", "y", ["flag"], ["size"])
    tables = {name: df.toPandas() for name, df in report.tables().items()}
    assert sorted(tables["tests"].test) == ["chi_square", "mann_whitney", "spearman"]
    assert tables["flag_crosstabs"].row_count.sum() == 4 * 60
    assert (
        tables["measure_scatter"].row_count.sum()
        == tables["measure_letter_values"].n.sum()
        == 60
    )
    assert (
        list(tables["flag_rates"].rate)
        == list(tables["flag_summary"].rate)
        == [0.5, 0.5]
    )


def test_multivariate_tables_cover_every_pair(observations):
    report = MultivariateReport(observations, "kind", ["size", "y"])
    tables = {name: df.toPandas() for name, df in report.tables().items()}
    assert (
        list(tables["pair_grid"].groupby(["x_column", "y_column"]).row_count.sum())
        == [60] * 3
    )
    assert (len(tables["densities"]), len(tables["letter_values"])) == (400, 4)


def test_cli_lists_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.get_available_jobs())
    assert all(len(line.split()) > 3 for line in lines)


def test_run_job_does_not_copy_already_saved_result(spark, sample_dir, tmp_path):
    cli.run_job(spark, "stream_transaction_maxima", sample_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["sale_maxima"]


def test_run_job_saves_result_and_side_outputs(spark, sample_dir, tmp_path):
    cli.run_job(spark, "drop_sparse", sample_dir, str(tmp_path))
    result, pruned = (
        SavedTable(spark, f"{tmp_path}/{name}").read()
        for name in ("drop_sparse", "pruned")
    )
    assert (
        collect_parcel_ids(result) == collect_parcel_ids(pruned)
        and result.first().kept_columns == len(pruned.columns) - 1
    )
    with pytest.raises(ValueError, match="takes no seed"):
        cli.run_job(spark, "drop_sparse", sample_dir, seed=1)
