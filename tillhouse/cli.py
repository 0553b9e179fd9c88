"""Command-line interface: `python -m tillhouse <command>`."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import running_profile
from tillhouse.plans.audit import audit_warehouse, check_warehouse, get_latest_steps
from tillhouse.plans.checks import CheckQueryError, register_checks
from tillhouse.plans.fact import ROLLING_MONTHS
from tillhouse.plans.load import (
    STORED_LAYERS,
    StaleUpstreamError,
    load_warehouse,
    refresh_layer,
    stage_feeds,
)
from tillhouse.plans.maintenance import TABLES, compact_warehouse
from tillhouse.plans.profiling import profile
from tillhouse.plans.run import LoadRun, StepFailed
from tillhouse.plans.staging import StagedLines
from tillhouse.session import build_session
from tillhouse.sources.compaction import FILE_BYTES
from tillhouse.sources.feeds import FEEDS, read_csv, stream_files
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import AVAILABLE_NOW
from tillhouse.streaming.load import start_warehouse_load


def _show_summary(summary: DataFrame) -> int:
    """Print a summary without truncation. It has only one row per step, screen or check, so it is safe to collect."""
    rows = [
        summary.columns,
        *([str(value) for value in row] for row in summary.collect()),
    ]
    widths = [max(map(len, column)) for column in zip(*rows)]
    for row in rows:
        print(*map(str.ljust, row[:-1], widths), row[-1], sep="  ")
    return 0


def _report_run(run: LoadRun) -> int:
    for table, changes in run.changes.items():
        print(f"{table}: {changes.inserted} inserted, {changes.updated} updated")
    for failure in run.failures:
        print(failure, file=sys.stderr)
    return 1 if run.failures else 0


def _profile(spark: SparkSession, options: argparse.Namespace) -> int:
    """Profile both CSV feeds before a load."""
    # Materialize the parsed CSV once so that each quality screen reads only the columns it needs.
    feeds = {
        feed: materialize(
            read_csv(spark, vars(options)[feed.name], feed.cells, options.piece_bytes)
        )
        for feed in FEEDS
    }
    return _show_summary(profile(feeds, options.findings))


def _profile_staged(spark: SparkSession, options: argparse.Namespace) -> int:
    """Profile all staged lines incrementally, reading only those staged since the last profile."""
    warehouse = Warehouse(spark, options.warehouse)
    LoadRun(warehouse, date.today(), StagedLines(warehouse)).load(*running_profile.ALL)
    return _show_summary(
        running_profile.write_cumulative_profile(warehouse, options.findings)
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load new data from both CSV feeds into the warehouse."""
    run = load_warehouse(
        Warehouse(spark, options.warehouse),
        options.offline,
        options.online,
        options.run_date,
        months_back=options.months_back,
        keep_going=options.keep_going,
        hold_future=options.hold_future,
        piece_bytes=options.piece_bytes,
    )
    return _report_run(run)


def _stage(spark: SparkSession, options: argparse.Namespace) -> int:
    """Stage both CSV feeds without updating the other layers."""
    warehouse = Warehouse(spark, options.warehouse)
    paths = (options.offline, options.online)
    read_options = {
        "hold_future": options.hold_future,
        "piece_bytes": options.piece_bytes,
    }
    return _report_run(stage_feeds(warehouse, *paths, options.run_date, **read_options))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Refresh one layer from the stored tables without reading the feeds."""
    warehouse = Warehouse(spark, options.warehouse)
    return _report_run(
        refresh_layer(warehouse, options.layer, options.run_date, options.months_back)
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the files that arrive in <feed folder>/delivered_on=<date>/."""
    feeds = {feed: stream_files(spark, vars(options)[feed.name]) for feed in FEEDS}
    trigger = {"processingTime": options.every} if options.every else AVAILABLE_NOW
    start_warehouse_load(
        feeds, Warehouse(spark, options.warehouse), trigger=trigger
    ).awaitTermination()
    return 0


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compact small files and merge in changed rows. Do not run during a load."""
    rewritten = compact_warehouse(
        Warehouse(spark, options.warehouse), options.only, options.file_bytes
    )
    for table, partitions in rewritten.items():
        print(f"{table}: rewritten", *sorted(partitions))
    return 0


def _audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """Audit the warehouse's row counts, referential integrity and consistency across layers."""
    results = audit_warehouse(Warehouse(spark, options.warehouse), options.findings)
    return _show_summary(results.orderBy("check_kind", "subject"))


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the warehouse's stored SQL checks."""
    warehouse = Warehouse(spark, options.warehouse)
    register_checks(warehouse, dict(options.store), replace=True)
    return _show_summary(check_warehouse(warehouse))


def _job(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a built-in job on a directory of Parquet tables and write its result."""
    date_kwargs = {
        name: day for name in ("first_run", "run_date") if (day := vars(options)[name])
    }
    resolve_name(f"tillhouse.queries.{options.name}")(
        spark, options.tables, **date_kwargs
    ).write.parquet(options.output)
    return 0


def _status(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show the result of each load step's latest run."""
    steps = get_latest_steps(Warehouse(spark, options.warehouse).log()).orderBy(
        "start_time"
    )
    return _show_summary(
        steps.select(
            "run_no",
            "procedure_name",
            "run_time_sec",
            "rows_inserted",
            "rows_updated",
            "error_msg",
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Build and check a retail warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    path_help = {
        "warehouse": "the warehouse's folder",
        "offline": "CSV files of the shop feed",
        "online": "CSV files of the web feed",
        "findings": "a new folder for the detailed findings",
        "tables": "the folder that holds <table>.parquet",
        "output": "a new folder for the result",
    }

    def add_command(name: str, action, *required_paths: str) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        for path_option in required_paths:
            command_parser.add_argument(
                f"--{path_option}",
                required=True,
                metavar="PATH",
                help=path_help[path_option],
            )
        return command_parser

    profile_parser = add_command("profile", _profile, "offline", "online", "findings")
    add_command("profile-staged", _profile_staged, "warehouse", "findings")
    load_parser = add_command("load", _load, "warehouse", "offline", "online")
    load_parser.add_argument(
        "--keep-going",
        action="store_true",
        help="log a failed step and go on with the others",
    )
    stage_parser = add_command("stage", _stage, "warehouse", "offline", "online")
    refresh_parser = add_command("refresh", _refresh, "warehouse")
    refresh_parser.add_argument("layer", choices=STORED_LAYERS)
    stream_parser = add_command("stream", _stream, "warehouse", "offline", "online")
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for files this often: '10 minutes'",
    )
    compact_parser = add_command("compact", _compact, "warehouse")
    compact_parser.add_argument(
        "--only",
        nargs="+",
        choices=TABLES,
        default=TABLES,
        metavar="TABLE",
        help="default: all",
    )
    compact_parser.add_argument(
        "--file-bytes", type=int, default=FILE_BYTES, help="the size to pack files to"
    )
    add_command("audit", _audit, "warehouse", "findings")
    check_parser = add_command("check", _check, "warehouse")
    check_parser.add_argument(
        "--store",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "SQL"),
        help="add or replace",
    )
    add_command("status", _status, "warehouse")
    job_parser = add_command("job", _job, "tables", "output")
    job_parser.add_argument("name", help="module and job, such as quality.screen_nulls")
    job_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="for a job whose result depends on the day it runs",
    )
    job_parser.add_argument(
        "--first-run",
        type=date.fromisoformat,
        help="for a job of several runs, the day of the first",
    )

    for subparser in (profile_parser, load_parser, stage_parser):
        subparser.add_argument(
            "--piece-bytes", type=int, help="the most that one task reads of a file"
        )
    for dated_parser in (load_parser, stage_parser, refresh_parser):
        dated_parser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    for ingest_parser in (load_parser, stage_parser):
        ingest_parser.add_argument(
            "--hold-future",
            action="store_true",
            help="do not stage lines dated after the run",
        )
    for lookback_parser in (load_parser, refresh_parser):
        lookback_parser.add_argument(
            "--months-back",
            type=int,
            default=ROLLING_MONTHS,
            help="months searched for late sales",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        with scratch_scope():
            return options.action(build_session(), options)
    except (StepFailed, StaleUpstreamError, CheckQueryError) as error:
        print(error, file=sys.stderr)
        return 1
