"""Helpers for replaying archived feeds into a new warehouse."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.run import DirectLineSource, LoadRun, Target
from tillhouse.sources.feeds import FEEDS, Feed, read_lines
from tillhouse.sources.parquet import table_path
from tillhouse.sources.warehouse import Warehouse

# The default run dates of a replay: one in the middle of the archived year, and one after its last delivery.
MID_YEAR_RUN_DATE = date(2024, 7, 1)
FINAL_RUN_DATE = date(2025, 2, 1)


def filter_delivered_before(lines: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the lines delivered before `cutoff_date`, i.e. those available to a run on that date."""
    return lines.filter(f"delivered_on < DATE '{cutoff_date}'")


def replay_once(
    spark: SparkSession, data_dir: str, *targets: Target, feeds: Iterable[Feed] = FEEDS
) -> LoadRun:
    """Load the targets and their dependencies from all archived lines in a single run."""
    source = DirectLineSource(read_lines(spark, data_dir, feeds))
    return LoadRun(Warehouse.in_scratch(spark), FINAL_RUN_DATE, source).load(*targets)


def repeat(run: LoadRun, *targets: Target) -> LoadRun:
    """Reload the targets using the same warehouse, run date and source."""
    return LoadRun(run.warehouse, run.run_date, run.source).load(*targets)


def replay_in_two_runs(
    lines: DataFrame, first_run: date, run_date: date, *targets: Target
) -> LoadRun:
    """Load the targets from lines delivered before `first_run`, then merge the remaining lines on `run_date`."""
    warehouse = Warehouse.in_scratch(lines.sparkSession)
    LoadRun(
        warehouse,
        first_run,
        DirectLineSource(filter_delivered_before(lines, first_run)),
    ).load(*targets)
    return LoadRun(
        warehouse,
        run_date,
        DirectLineSource(lines.filter(f"delivered_on >= DATE '{first_run}'")),
    ).load(*targets)


def replay_and_read(spark: SparkSession, data_dir: str, target: Target) -> DataFrame:
    """Replay all archived lines in a single run and return the target table."""
    return target.read(replay_once(spark, data_dir, target).warehouse)


def run_on_existing_tables(
    spark: SparkSession,
    data_dir: str,
    *targets: Target,
    run_date: date = FINAL_RUN_DATE,
) -> LoadRun:
    """Create a run on a scratch warehouse seeded with the targets' existing tables from `data_dir`."""
    warehouse = Warehouse.in_scratch(spark)
    for target in targets:
        target.table(warehouse).adopt(table_path(data_dir, target.name))
    return LoadRun(warehouse, run_date)
