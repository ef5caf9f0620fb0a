"""Run one corpus job: ``python -m tablewright.llm JOB --data DATA --output OUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tablewright.llm.queries import JOBS
from tablewright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tablewright.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="folder that holds the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
