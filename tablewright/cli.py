"""Command-line interface for extracting source tables and running the built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.study import clean_csv
from tablewright.queries import (
    acquisition,
    charts,
    clustering,
    exploration,
    features,
    gaps,
    shaping,
    significance,
    splits,
    streams,
    study,
    summaries,
)
from tablewright.session import build_session
from tablewright.sources.csv import export_csv, infer_csv, read_csv
from tablewright.sources.database import Database
from tablewright.sources.saved import SavedTable, save_tables
from tablewright.sources.tables import SCHEMAS, bucket_property_tables, extract_table

_JOB_MODULES = (
    acquisition,
    study,
    shaping,
    gaps,
    features,
    splits,
    summaries,
    charts,
    significance,
    exploration,
    clustering,
    streams,
)


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str | None = None,
    seed: int | None = None,
) -> None:
    """Run a job and save its result and any side outputs to ``output_dir``, or show the first rows if it is unset."""
    job = get_available_jobs()[name]
    job_params = inspect.signature(job).parameters
    if seed is not None and "seed" not in job_params:
        raise ValueError(f"{name} involves no randomness and takes no seed")
    optional_args = {"output_dir": output_dir, "seed": seed}
    job_kwargs = {
        key: value
        for key, value in optional_args.items()
        if key in job_params and value is not None
    }
    result_df = job(spark, data_dir, **job_kwargs)
    if not output_dir:
        result_df.show()
    elif not _returns_its_saved_table(job):
        save_tables(output_dir, {name: result_df})


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for ``python -m tablewright``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in get_available_jobs().items()
            )
        )
    elif args.command == "run":
        run_job(build_session(), args.job, args.data, args.output, args.seed)
    elif args.command == "clean":
        clean_csv(build_session(), args.csv, args.output)
    elif args.command == "load":
        _load_table(build_session(), args.csv, args.schema, args.table)
    elif args.command == "export":
        export_csv(
            SavedTable(build_session(), args.table).read(), args.csv, args.order_by
        )
    elif args.command == "bucket":
        bucket_property_tables(build_session(), args.data, args.output, args.buckets)
    elif args.command == "compact":
        print(*SavedTable(build_session(), args.table).compact().superseded(), sep="\n")
    else:
        database = Database(**json.loads(args.connection.read_text()))
        extract_table(build_session(), database, args.data, args.table, args.source)


def _load_table(
    spark: SparkSession, csv_path: str, schema: str | None, table_path: str
) -> None:
    df = (
        read_csv(spark, csv_path, schema, number_column="record_number")
        if schema
        else infer_csv(spark, csv_path).table
    )
    SavedTable(spark, table_path).replace(df)


def _returns_its_saved_table(job: Callable[..., DataFrame]) -> bool:
    return (
        job in (acquisition.property_snapshot, acquisition.csv_round_trip)
        or job.__module__ == streams.__name__
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Prepare, explore and segment large tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", choices=get_available_jobs(), metavar="job")
    run.add_argument(
        "--data", required=True, help="folder that holds the source tables"
    )
    run.add_argument(
        "--output",
        help="folder to save the results in; without it the first rows are printed",
    )
    run.add_argument(
        "--seed", type=int, help="seed of a job that splits, samples or clusters"
    )

    clean = subparsers.add_parser(
        "clean", help="clean an analysis table that comes as plain CSV"
    )
    clean.add_argument("csv", help="a CSV file with a header, or a folder of them")
    clean.add_argument(
        "--output",
        required=True,
        help="folder for the cleaned homes and the records set aside",
    )

    load = subparsers.add_parser(
        "load", help="parse a CSV file of any size in parallel, and save it as a table"
    )
    load.add_argument("csv", help="a CSV file with a header, or a folder of them")
    load.add_argument("table", help="the table's folder")
    load.add_argument(
        "--schema",
        help="columns like 'id bigint, note string', which also numbers the records",
    )

    export = subparsers.add_parser(
        "export", help="write a saved table as one plain CSV file, for other tools"
    )
    export.add_argument("table", help="the table's folder")
    export.add_argument("csv", help="the file to write; an earlier one is overwritten")
    export.add_argument(
        "--order-by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="columns to sort the records by",
    )

    bucket = subparsers.add_parser(
        "bucket",
        help="copy the property tables to a data folder that is bucketed by parcel",
    )
    bucket.add_argument(
        "--data", required=True, help="folder that holds the source tables"
    )
    bucket.add_argument(
        "--output",
        required=True,
        help="new data folder, whose roll is joined without a shuffle",
    )
    bucket.add_argument(
        "--buckets",
        type=int,
        help="number of buckets; by default one per 256 MB of the roll",
    )

    compact = subparsers.add_parser(
        "compact",
        help="rewrite a saved table in one piece and list its unused subfolders",
    )
    compact.add_argument(
        "table", help="the table's folder; no job may be writing to it"
    )

    extract = subparsers.add_parser(
        "extract", help="copy a source table from a SQL database into a data folder"
    )
    extract.add_argument("table", choices=SCHEMAS, metavar="table")
    extract.add_argument("--data", required=True, help="folder to copy the table into")
    extract.add_argument(
        "--connection",
        required=True,
        type=Path,
        help="JSON file with the JDBC url and its options",
    )
    extract.add_argument(
        "--source", help="the table's name in the database, if it differs"
    )
    return parser
