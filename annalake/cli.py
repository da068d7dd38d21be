"""The command line: ``python -m annalake <command>``, or the same arguments to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from annalake.audits.comparison import compare_tables
from annalake.audits.warehouse import audit_stored_histories
from annalake.catalog import JOBS
from annalake.functions.calendar import BUSINESS_YEARS, Years
from annalake.plans import tasks, warehouse
from annalake.plans.runs import LoadOrderError
from annalake.plans.summaries import (
    WAREHOUSE_JOBS,
    get_loaded_years_by_table,
    register_views,
)
from annalake.session import materialize, start_session
from annalake.sources.feeds import FeedSchemaError
from annalake.sources.tables import MissingTableError, Warehouse
from annalake.streaming.micro_batches import Pace
from annalake.vault.loads import UnreadablePeriodError

# Enough rows to show a report with one row per table in full.
MAX_TABLES = 1000

# The options that several commands share.
OPTIONS = {
    "--source": {"required": True, "help": "folder that holds the five feeds"},
    "--warehouse": {"required": True, "help": "folder that holds the stored tables"},
    "--first-year": {"type": int, "default": BUSINESS_YEARS.first},
    "--last-year": {"type": int, "default": BUSINESS_YEARS.last},
    "--year": {"type": int, "required": True},
    "--legacy": {
        "action": "store_true",
        "help": "keep the defects of a hand-written SQL warehouse",
    },
}


def backfill(args: argparse.Namespace) -> None:
    """Load all years that have not finished yet, resuming a stopped run."""
    warehouse.backfill(
        _create_session(args),
        args.source,
        args.warehouse,
        args.first_year,
        args.last_year,
        args.years_per_run,
        args.legacy,
    )


def load_year(args: argparse.Namespace) -> None:
    """Load the next year, or the latest one again."""
    warehouse.load_year(
        _create_session(args),
        args.source,
        args.warehouse,
        args.year,
        args.stop_after,
        args.legacy,
    )


def reload_from(args: argparse.Namespace) -> None:
    """Load a year and all later ones again, to take in late rows."""
    warehouse.reload_from(_create_session(args), args.source, args.warehouse, args.year)


def reload_late(args: argparse.Namespace) -> None:
    """Reload from the earliest year with rows delivered since a cutoff, and count the fact's changes."""
    changes = warehouse.reload_late_rows(
        _create_session(args), args.source, args.warehouse, args.cutoff
    )
    changes.groupBy("from_year", "tech_dt", "outcome").count().orderBy(
        "tech_dt", "outcome"
    ).show(MAX_TABLES)


def load_table(args: argparse.Namespace) -> None:
    """Run or repeat the load of one table for one year, from the stored tables before it."""
    if args.source is None and args.table.startswith("ods_"):
        raise SystemExit(
            f"annalake: {args.table} is loaded from its feed, and so needs --source"
        )
    tasks.load_table(
        _create_session(args), args.warehouse, args.table, args.year, args.source
    )


def load_mart(args: argparse.Namespace) -> None:
    """Build the dimensions and some years of the fact again, from the stored vault."""
    tasks.load_mart(
        _create_session(args), args.warehouse, args.first_year, args.last_year
    )


def load_vault(args: argparse.Namespace) -> None:
    """Load only the vault, from the stored operational store."""
    warehouse.load_vault(
        _create_session(args),
        args.warehouse,
        args.first_year,
        args.last_year,
        args.legacy,
    )


def run(args: argparse.Namespace) -> None:
    """Run one job, and show its result or write it as Parquet."""
    job = JOBS[args.job]
    offered = {
        "years": Years(args.first_year, args.last_year),
        "folder": args.warehouse,
        "pace": Pace(args.files_per_batch, args.interval),
    }
    taken = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(job).parameters
    }
    result = job(_create_session(args), args.source, **taken)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def jobs(args: argparse.Namespace) -> None:
    """List the jobs that ``run`` takes."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def status(args: argparse.Namespace) -> None:
    """Show the years that each table holds."""
    for table, years in get_loaded_years_by_table(
        Warehouse(_create_session(args), args.warehouse)
    ).items():
        print(table, *years)


def unused(args: argparse.Namespace) -> None:
    """List the folders that have been out of use for a retention period, and can safely be removed."""
    stored = Warehouse(_create_session(args), args.warehouse)
    for table in stored.table_names():
        for folder in stored.table(table).unused_folders(
            timedelta(days=args.retention_days)
        ):
            print(folder)


def audit(args: argparse.Namespace) -> None:
    """Count the overlaps, holes and open versions in every stored hub, satellite and link."""
    faults = audit_stored_histories(Warehouse(_create_session(args), args.warehouse))
    faults.orderBy("job").show(MAX_TABLES, truncate=False)


def compare(args: argparse.Namespace) -> None:
    """Compare the tables row by row with another warehouse or an export, and fail if any differ."""
    spark = _create_session(args)
    report = materialize(
        compare_tables(Warehouse(spark, args.warehouse), Warehouse(spark, args.other))
    )
    report.orderBy("table").show(MAX_TABLES, truncate=False)
    differing = sorted(
        row.table for row in report.filter("only_ours + only_theirs > 0").collect()
    )
    if differing:
        raise SystemExit(f"annalake: rows differ in {', '.join(differing)}")


def sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the stored tables."""
    spark = _create_session(args)
    register_views(Warehouse(spark, args.warehouse))
    spark.sql(args.query).show(args.rows, truncate=False)


def setting(text: str) -> tuple[str, str]:
    """Read a Spark setting given as ``name=value``."""
    name, value = text.split("=", 1)
    return name, value


def _create_session(args: argparse.Namespace) -> SparkSession:
    return start_session(settings=dict(args.conf))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="annalake", description="A historised subscriber warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[argparse.Namespace], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.replace("_", "-"), help=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            help="a Spark setting, name=value",
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    span = ("--first-year", "--last-year")
    backfilling = command(backfill, "--source", "--warehouse", *span, "--legacy")
    backfilling.add_argument(
        "--years-per-run", type=int, help="years per pass over the data (default: all)"
    )
    yearly = command(load_year, "--source", "--warehouse", "--year", "--legacy")
    yearly.add_argument("--stop-after", choices=["ods", "hubs", "satellites_and_links"])
    command(reload_from, "--source", "--warehouse", "--year")
    reloading = command(reload_late, "--source", "--warehouse")
    reloading.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        required=True,
        help="when the last load began",
    )
    command(load_vault, "--warehouse", *span, "--legacy")
    command(load_mart, "--warehouse", *span)
    single = command(load_table, "--warehouse", "--year")
    single.add_argument("table", choices=WAREHOUSE_JOBS, metavar="table")
    single.add_argument(
        "--source",
        help="folder that holds the feeds; only the operational store needs it",
    )

    running = command(run, "--source", *span)
    running.add_argument("job", choices=JOBS, metavar="job")
    running.add_argument(
        "--warehouse", help="folder for the job's tables (default: a temporary one)"
    )
    running.add_argument("--output", help="new folder for the result")
    running.add_argument(
        "--files-per-batch", type=int, help="streams: the most files in a micro-batch"
    )
    running.add_argument(
        "--interval", help="streams: keep running, and look for new files this often"
    )
    command(jobs)
    command(status, "--warehouse")
    listing = command(unused, "--warehouse")
    listing.add_argument(
        "--retention-days",
        type=float,
        default=7,
        help="longer than any reader runs (default: 7)",
    )
    command(audit, "--warehouse")
    comparing = command(compare, "--warehouse")
    comparing.add_argument(
        "--other",
        required=True,
        help="another warehouse, or a folder of <table>.parquet exports",
    )
    querying = command(sql, "--warehouse")
    querying.add_argument("query")
    querying.add_argument("--rows", type=int, default=50, help="how many rows to show")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("annalake").setLevel(logging.INFO)
    try:
        args.action(args)
    except (
        AnalysisException,
        FeedSchemaError,
        LoadOrderError,
        MissingTableError,
        UnreadablePeriodError,
    ) as refusal:
        raise SystemExit(f"annalake: {refusal}") from refusal
