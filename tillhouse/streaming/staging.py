"""Streaming ingestion into staging. Progress is tracked by file, not event time, so late lines are included.

The stream carries only file paths. Each batch reads its files the same way as the scheduled load, so
files of any size are split across tasks, even if they contain multiline fields.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.staging import (
    read_lines_for_staging,
    stage_lines,
    staged_table,
    undated_table,
)
from tillhouse.sources.feeds import Feed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import AVAILABLE_NOW, MicroBatch, Trigger, start_stream


def stage_batch(
    warehouse: Warehouse,
    feed: Feed,
    batch: MicroBatch,
    piece_bytes: int | None = None,
    run_no: int | None = None,
) -> int:
    """Stage a batch of one feed's files unless already committed, and return the number of lines staged."""
    staging_table = warehouse.table(staged_table(feed))
    quarantine_table = warehouse.table(undated_table(feed))
    if batch.is_in(staging_table) or not (
        paths := [path for (path,) in batch.rows.select("path").collect()]
    ):
        return 0

    def quarantine_undated(undated_df: DataFrame) -> None:
        if not batch.is_in(quarantine_table):
            quarantine_table.append(
                undated_df.selectExpr("*", "1L AS copies"), batch.marks
            )

    lines_df = read_lines_for_staging(warehouse, feed, paths, piece_bytes)
    return stage_lines(
        staging_table,
        lines_df,
        run_no or batch.number + 1,
        quarantine_undated,
        batch.marks,
    )


def start_staging(
    files_df: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    piece_bytes: int | None = None,
) -> StreamingQuery:
    """Stage every dated line from a feed's `stream_files` exactly once, and quarantine undated lines.

    Files are read in splits of up to `piece_bytes`. Each batch's row count and maximum event time
    are available from `Warehouse.marks`.
    """

    def process_batch(target: Warehouse, batch: MicroBatch) -> None:
        stage_batch(target, feed, batch, piece_bytes)

    output_specs = [staged_table(feed), undated_table(feed)]
    return start_stream(
        files_df,
        warehouse,
        f"staging_{feed.name}",
        process_batch,
        output_specs,
        trigger,
    )
