"""SCD Type 2 name history per feed and product ID, updated by streaming from both feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.conventions import DATE, TEXT
from tillhouse.operators.joins import join_on, filter_by_keys
from tillhouse.operators.versions import build_history
from tillhouse.plans.members.products import get_listing_names
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import AVAILABLE_NOW, MicroBatch, Trigger, start_stream

_PRODUCT_KEY = ["feed", "src_id"]
_PRODUCT_NAME_KEY = [*_PRODUCT_KEY, "product_name"]

# A row is appended for each new name or earlier start date. The history alone is not enough: when two
# names share a start date only one becomes a version, and late-arriving data can make the other one too.
NAME_START_DATES = TableSpec(
    name="listing_name_starts",
    columns={**dict.fromkeys(_PRODUCT_NAME_KEY, TEXT), "start_dt": DATE},
)

# Has a row for every name, so deletes are never needed. Names without a version have no validity period.
LISTING_HISTORY = TableSpec(
    name="listing_history",
    columns={**NAME_START_DATES.columns, "end_dt": DATE, "is_active": TEXT},
    key=_PRODUCT_NAME_KEY,
)


def read_listing_versions(warehouse: Warehouse) -> DataFrame:
    """Return the versions for each feed and product ID."""
    return warehouse.table(LISTING_HISTORY).read().filter("end_dt IS NOT NULL")


def update_history(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Record the batch's new or earlier name start dates, then rebuild the history of the affected products."""
    starts_table = warehouse.table(NAME_START_DATES)
    history_table = warehouse.table(LISTING_HISTORY)
    if not batch.is_in(starts_table):
        known_starts_df = starts_table.read().withColumnRenamed(
            "start_dt", "known_start"
        )
        new_starts_df = join_on(
            get_listing_names(batch.rows),
            known_starts_df,
            _PRODUCT_NAME_KEY,
            "anti",
            condition="known_start <= start_dt",
        )
        starts_table.append(new_starts_df, batch.marks)

    last_processed_load = history_table.marks.get("starts_load", 0)
    if last_processed_load < starts_table.version:
        affected_keys_df = starts_table.read_after(last_processed_load).select(
            *_PRODUCT_KEY
        )
        affected_starts_df = filter_by_keys(
            starts_table.read(), _PRODUCT_KEY, affected_keys_df
        )
        names_df = materialize(
            affected_starts_df.groupBy(*_PRODUCT_NAME_KEY).agg(
                F.expr("min(start_dt) AS start_dt")
            )
        )
        rebuilt_df = join_on(
            names_df,
            build_history(names_df, _PRODUCT_KEY, "product_name").drop("start_dt"),
            _PRODUCT_NAME_KEY,
            "left",
        )
        period_expr = "struct(start_dt, end_dt, is_active)"
        existing_df = filter_by_keys(
            history_table.read(), _PRODUCT_KEY, affected_keys_df
        ).selectExpr(*_PRODUCT_NAME_KEY, f"{period_expr} AS stored")
        changes_df = join_on(rebuilt_df, existing_df, _PRODUCT_NAME_KEY, "left").filter(
            f"stored IS DISTINCT FROM {period_expr}"
        )
        history_table.upsert(
            changes_df.selectExpr("*", "nvl2(stored, 'U', 'I') AS action"),
            {"starts_load": starts_table.version},
        )


def start_product_versions(
    lines_df: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain `listing_history` from a stream of unified lines, correcting validity periods for late arrivals."""
    names_df = lines_df.select("feed", "product_src_id", "product_name", "event_time")
    return start_stream(
        names_df,
        warehouse,
        LISTING_HISTORY.name,
        update_history,
        [NAME_START_DATES, LISTING_HISTORY],
        trigger,
    )
