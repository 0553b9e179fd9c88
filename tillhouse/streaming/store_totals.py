"""Streaming aggregation of daily sales totals per store from the shop feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.conventions import DATE, ID, INT, MONEY, TEXT, TOTAL
from tillhouse.functions.cells import as_date, as_number, as_quantity
from tillhouse.functions.measures import sum_money_columns
from tillhouse.functions.text import coalesce_unknown
from tillhouse.sources.feeds import OFFLINE
from tillhouse.sources.scratch import materialize_with_metrics
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import AVAILABLE_NOW, MicroBatch, Trigger, start_stream
from tillhouse.streaming.repeats import append_deduplicated, dedup_table_spec

SOLD_LINES = dedup_table_spec(
    "store_sale_lines", {"store_key": TEXT, "quantity": INT, "sales_amount": MONEY}
)
STORE_TOTALS = TableSpec(
    name="daily_store_sales",
    columns={
        "sale_date": DATE,
        "store_key": TEXT,
        "line_count": ID,
        "quantity": ID,
        "sales_amount": TOTAL,
        "year_month": TEXT,
    },
    partition_by="year_month",
)


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("line_count", "quantity")]
    return df.groupBy("year_month", "sale_date", "store_key").agg(
        *sum_exprs, *sum_money_columns("sales_amount")
    )


def update_totals(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Append the batch's new lines, then merge all unprocessed lines into the affected months' daily totals."""
    lines_table = warehouse.table(SOLD_LINES)
    totals_table = warehouse.table(STORE_TOTALS)
    append_deduplicated(lines_table, batch)
    last_processed_load = totals_table.marks.get("lines_load", 0)
    if last_processed_load < lines_table.version:
        unprocessed_df = lines_table.read_after(last_processed_load).selectExpr(
            "*", "line_dt AS sale_date", "1L AS line_count"
        )
        increments_df, metrics = materialize_with_metrics(
            _aggregate_daily_totals(unprocessed_df), months=F.collect_set("year_month")
        )
        updated_df = _aggregate_daily_totals(
            totals_table.read(metrics["months"]).unionByName(increments_df)
        )
        totals_table.replace(
            updated_df.hint("rebalance", "year_month"),
            {"lines_load": lines_table.version},
        )


def start_store_totals(
    shop_lines: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Aggregate deduplicated shop lines by day and store. Late arrivals update their day's totals with no cutoff."""
    sales_df = OFFLINE.align(shop_lines).select(
        "line_hash",
        as_date("sale_date").alias("line_dt"),
        coalesce_unknown("store_key").alias("store_key"),
        as_quantity("quantity").alias("quantity"),
        as_number("amount").alias("sales_amount"),
    )
    dated_df = sales_df.filter("line_dt IS NOT NULL")
    return start_stream(
        dated_df,
        warehouse,
        STORE_TOTALS.name,
        update_totals,
        [SOLD_LINES, STORE_TOTALS],
        trigger,
    )
