"""Command-line entry point: ``python -m annalake.llm <job> --source <folder> --output <folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from annalake.cli import setting
from annalake.llm.jobs import JOBS
from annalake.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="annalake.llm", description="Run one job over a text corpus."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=job.__doc__)
        job_parser.add_argument(
            "--source", required=True, help="folder that holds the tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        job_parser.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            help="a Spark setting, name=value",
        )
    args = parser.parse_args(argv)
    JOBS[args.job](start_session(settings=dict(args.conf)), args.source).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
