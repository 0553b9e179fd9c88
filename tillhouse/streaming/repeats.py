"""Streaming deduplication of repeated and re-sent lines.

Duplicates can arrive arbitrarily late, so no watermark could safely expire streaming state. Instead,
each batch is deduplicated against the stored lines. A duplicate has the same sale date as its original,
so only the hashes for the dates in the batch need to be compared.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.conventions import DATE, TEXT, UNKNOWN_DATE
from tillhouse.functions.cells import as_date
from tillhouse.functions.dates import year_month
from tillhouse.functions.text import fingerprint
from tillhouse.operators.joins import join_on
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.day_ranges import DAY_RANGE, repartition_by_day_range
from tillhouse.sources.feeds import Feed
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table, TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import AVAILABLE_NOW, MicroBatch, Trigger, start_stream

# A line with more copies than this in one batch is a hot key that would skew the shuffle.
FLOOD_COPIES = 10_000

_DEDUP_KEY = ("line_dt", "line_hash")


def dedup_table_spec(name: str, columns: Mapping[str, str]) -> TableSpec:
    """Build a table spec for distinct lines, identified by `line_hash` and partitioned by the month of `line_dt`."""
    metadata_columns = {"line_hash": "binary", "line_dt": DATE, "year_month": TEXT}
    return TableSpec(
        name=name,
        columns={**columns, **metadata_columns},
        partition_by="year_month",
        order_by="line_dt",
    )


def distinct_lines_table_spec(feed: Feed) -> TableSpec:
    """Build the table spec for a feed's distinct lines. Undated lines are stored under the default date."""
    return dedup_table_spec(f"distinct_{feed.name}", dict.fromkeys(feed.cells, TEXT))


def append_deduplicated(table: Table, batch: MicroBatch) -> None:
    """Append the batch's distinct new lines to a `dedup_table_spec` table. Hot keys are reduced map-side first.

    Only hashes are counted and joined with stored data. Full rows are shuffled once, to the task that writes
    their date, where any matching stored hash sorts first and causes the incoming duplicates to be dropped.
    """
    if batch.is_in(table):
        return
    hash_counts_df = materialize(
        batch.rows.groupBy(*_DEDUP_KEY).agg(F.expr("count(*) AS copies"))
    )
    exceeds_threshold = f"copies > {FLOOD_COPIES}"
    row_count_expr = f"sum(if({exceeds_threshold}, 1, copies))"
    hot_keys_expr = f"collect_list(if({exceeds_threshold}, line_hash, NULL))"
    daily_stats = (
        hash_counts_df.groupBy("line_dt")
        .agg(F.expr(row_count_expr), F.expr(hot_keys_expr))
        .collect()
    )
    if not daily_stats:
        return
    rows_per_day = {day: count for day, count, _ in daily_stats}
    hot_keys = [key for *_, keys in daily_stats for key in keys]

    incoming_df = batch.rows
    if hot_keys:
        is_hot_key = F.col("line_hash").isin(hot_keys)
        incoming_df = incoming_df.filter(~is_hot_key).union(
            incoming_df.filter(is_hot_key).distinct()
        )
    existing_keys_df = join_on(
        table.read_days("line_dt", rows_per_day).select(*_DEDUP_KEY),
        hash_counts_df,
        ["line_hash"],
        "semi",
    )
    combined_df = union_by_name(
        [
            incoming_df.selectExpr("*", "true AS is_new"),
            existing_keys_df.selectExpr("*", "false AS is_new"),
        ]
    )
    partitioned_df = repartition_by_day_range(
        combined_df, "line_dt", rows_per_day, ["line_hash"]
    ).withColumn("year_month", year_month("line_dt"))
    row_number = F.row_number().over(
        Window.partitionBy("year_month", *_DEDUP_KEY, DAY_RANGE).orderBy("is_new")
    )
    new_df = partitioned_df.withColumn("place", row_number).filter(
        "place = 1 AND is_new"
    )
    table.append(new_df.sortWithinPartitions("year_month", "line_dt"), batch.marks)


def start_deduplication(
    lines_df: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the first occurrence of each line in a feed to `distinct_<feed>`."""

    def append_batch(target: Warehouse, batch: MicroBatch) -> None:
        append_deduplicated(target.table(distinct_lines_table_spec(feed)), batch)

    line_date = F.coalesce(as_date(*feed.cells_for(["sale_date"])), F.lit(UNKNOWN_DATE))
    hashed_df = lines_df.select(
        *feed.cells,
        fingerprint(feed.cells).alias("line_hash"),
        line_date.alias("line_dt"),
    )
    return start_stream(
        hashed_df,
        warehouse,
        f"distinct_{feed.name}",
        append_batch,
        [distinct_lines_table_spec(feed)],
        trigger,
    )
