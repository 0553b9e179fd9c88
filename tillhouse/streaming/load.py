"""End-to-end streaming load, from incoming feed files through every warehouse layer to the fact table."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.calendars import MonthWindow
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.versions import backdate_first_version
from tillhouse.plans import dimensions, entities
from tillhouse.plans.fact import FactLookups, SalesFact, initial_load_window
from tillhouse.plans.load import load_layers
from tillhouse.plans.maintenance import TABLES
from tillhouse.plans.run import Changes, LoadRun, Target
from tillhouse.plans.sales import CoreSales
from tillhouse.plans.staging import StagedLines, staged_table
from tillhouse.sources.feeds import Feed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import AVAILABLE_NOW, MicroBatch, Trigger, start_stream
from tillhouse.streaming.staging import stage_batch


class MicroBatchStager(Target):
    """Stages the files in a micro-batch that belong to one feed."""

    layer = "staging"

    def __init__(self, feed: Feed, batch: MicroBatch, piece_bytes: int | None = None):
        super().__init__(staged_table(feed))
        self.feed = feed
        self.batch = replace(batch, rows=batch.rows.filter(f"feed = '{feed.name}'"))
        self.piece_bytes = piece_bytes

    def load(self, run: LoadRun) -> Changes:
        return Changes(
            stage_batch(
                run.warehouse, self.feed, self.batch, self.piece_bytes, run.run_no
            )
        )


class IncrementalSalesFact(SalesFact):
    """Loads all unprocessed sales into the fact table, rather than only those in a rolling window.

    There is no lower date bound: sales that predate the calendar get the default date but stay in their own
    month, and sales that predate a product's first stored version map to that version. Sales dated beyond
    the month after the run date are deferred until a later run's window includes them.
    """

    def _window(self, run: LoadRun) -> MonthWindow:
        return MonthWindow(last_day=initial_load_window(run.run_date).last_day)

    def _lookups(self, warehouse: Warehouse) -> FactLookups:
        product_versions_df = backdate_first_version(
            dimensions.PRODUCTS.read(warehouse), ["product_id"]
        )
        return FactLookups(
            product_versions_df, entities.PROMOTIONS.read(warehouse), by_day=True
        )


def load_staged(
    warehouse: Warehouse, run_date: date, staging_steps: Sequence[Target] = ()
) -> LoadRun:
    """Run any `staging_steps`, then load all staged lines, including late arrivals, through every layer.

    If only staging runs as a stream (`start_staging`), call this on a schedule with a new
    `Warehouse` instance, so that all steps read the same snapshot of the staged lines.
    """
    run = LoadRun(warehouse, run_date, StagedLines(warehouse)).load(*staging_steps)
    return load_layers(run, CoreSales(accept_late=True), IncrementalSalesFact())


def start_warehouse_load(
    feed_streams: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    run_date: date | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    piece_bytes: int | None = None,
) -> StreamingQuery:
    """Run the warehouse load for each micro-batch of the feeds' `stream_files`. `run_date` defaults to today.

    Unlike the scheduled load, this accepts late-arriving lines and deduplicates re-sent ones against
    the stored sales. A partially failed batch resumes from its incomplete steps.
    Files are read in splits of up to `piece_bytes`, even if they contain multiline fields.
    """

    def load_batch(target: Warehouse, batch: MicroBatch) -> None:
        load_staged(
            target,
            run_date or date.today(),
            [MicroBatchStager(feed, batch, piece_bytes) for feed in feed_streams],
        )

    files_df = union_by_name(
        df.selectExpr("*", f"'{feed.name}' AS feed")
        for feed, df in feed_streams.items()
    )
    return start_stream(
        files_df, warehouse, "warehouse_load", load_batch, TABLES.values(), trigger
    )
