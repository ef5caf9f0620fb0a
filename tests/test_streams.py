"""Tests that streaming output is correct after each micro-batch, including across restarts and replays."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright.plans.snapshot import ReferenceTables
from tablewright.queries import acquisition_sql, clustering, streams, streams_sql
from tablewright.sources.saved import SavedTable
from tablewright.sources.tables import (
    PROPERTIES,
    SALES,
    SCHEMAS,
    CUSTOMERS,
    stream_table,
)
from tablewright.streaming.sales import maintain_snapshot
from tests import made_up_tables
from tests.helpers import assert_matches_sql, assert_rows


def delete_last_commit(output_dir):
    """Simulate a crash between writing a micro-batch and committing it, so the batch is replayed on restart."""
    last_commit = max(
        output_dir.glob("*/_progress/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [
        (streams.stream_transaction_maxima, SALES, streams_sql.SALE_COUNTS_AND_MAXIMA),
        (streams.stream_property_snapshot, SALES, acquisition_sql.SNAPSHOT_SQL),
        (streams.stream_missing_profile, PROPERTIES, streams_sql.MISSING_BY_COUNTY),
        (streams.stream_error_by_county, SALES, streams_sql.ERROR_BY_COUNTY_AND_MONTH),
        (
            streams.stream_assign_segments,
            CUSTOMERS,
            streams_sql.CUSTOMER_FIXED_SEGMENTS,
        ),
    ],
    ids=["maxima", "snapshot", "missing", "errors", "segments"],
)
def test_restarts_do_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, job, source, sql
):
    tables = {name: pq.read_table(f"{odd_dir}/{name}.parquet") for name in SCHEMAS}
    source_table = tables.pop(source)
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    made_up_tables.write(tables, data_dir, files=1)
    for batch_id, batch in enumerate(
        [source_table.slice(0, 200), source_table.slice(200)]
    ):
        made_up_tables.append_file(batch, data_dir, source, batch_id)
        assert_matches_sql(
            job(spark, str(data_dir), str(output_dir)), sql, str(data_dir)
        )
    delete_last_commit(output_dir)
    assert_matches_sql(job(spark, str(data_dir), str(output_dir)), sql, str(data_dir))


def test_running_stream_inserts_updates_and_deletes_parcels(spark, table, tmp_path):
    parcels = table(
        "parcelid bigint, latitude double, longitude double", [(1, 0, 0), (2, 0, 0)]
    )
    ref_tables = ReferenceTables(parcels, parcels.select("parcelid"), {})
    path = str(tmp_path / "snapshot")
    steps = [
        ((1, 0.1, "2017-05-01"), [(1, 0.1)]),
        ((2, 0.2, "2018-01-01"), [(1, 0.1)]),
        ((2, 0.3, "2017-01-01"), [(1, 0.1)]),
        ((1, 0.9, "2016-12-01"), [(1, 0.9)]),
        ((1, 0.0, "2018-02-01"), []),
    ]
    (tmp_path / f"{SALES}.parquet").mkdir()
    query = maintain_snapshot(
        stream_table(spark, str(tmp_path), SALES),
        ref_tables,
        path,
        interval="100 milliseconds",
    )
    try:
        for batch_id, (sale, expected) in enumerate(steps):
            batch = pa.table(
                [[field] for field in sale], ["parcelid", "logerror", "transactiondate"]
            )
            made_up_tables.append_file(batch, tmp_path, SALES, batch_id)
            while not (
                tmp_path / "snapshot" / "_progress" / "commits" / str(batch_id)
            ).exists():
                query.processAllAvailable()
            assert_rows(
                SavedTable(spark, path).read().select("parcelid", "estimate_error"),
                expected,
            )
    finally:
        query.stop()


def test_snapshot_stream_commits_with_empty_reference_tables(spark, empty_dir):
    assert streams.stream_property_snapshot(spark, empty_dir).count() == 0


def test_stream_applies_model_saved_by_batch_job(spark, sample_dir, tmp_path):
    batch_df = clustering.segment_mall_customers(spark, sample_dir, str(tmp_path))
    streamed_df = streams.stream_assign_segments(
        spark, sample_dir, str(tmp_path)
    ).dropna()
    assert_rows(streamed_df, batch_df.select(streamed_df.columns).collect())


def test_resumed_stream_keeps_original_model_after_batch_job_saves_new_one(
    spark, sample_dir, tmp_path
):
    customers = pq.read_table(f"{sample_dir}/{CUSTOMERS}.parquet")
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    made_up_tables.append_file(customers.slice(0, 300), data_dir, CUSTOMERS, 0)
    streams.stream_assign_segments(spark, str(data_dir), output_dir)
    clustering.segment_mall_customers(spark, str(data_dir), output_dir)
    made_up_tables.append_file(customers.slice(300), data_dir, CUSTOMERS, 1)
    resumed_df = streams.stream_assign_segments(spark, str(data_dir), output_dir)
    assert_matches_sql(resumed_df, streams_sql.CUSTOMER_FIXED_SEGMENTS, str(data_dir))
