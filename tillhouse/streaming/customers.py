"""Streaming upsert of each customer's latest contact details from the web feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.conventions import ID, TEXT, TIMESTAMP
from tillhouse.functions.text import format_column_list
from tillhouse.operators.joins import join_on
from tillhouse.operators.keys import get_max_id, with_surrogate_ids
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.members.people import CONTACT_COLUMNS, get_latest_contacts
from tillhouse.sources.feeds import ONLINE
from tillhouse.sources.scratch import materialize_with_metrics
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import AVAILABLE_NOW, MicroBatch, Trigger, start_stream

CURRENT_CUSTOMERS = TableSpec(
    name="current_customers",
    columns={
        "customer_key": TEXT,
        "customer_id": ID,
        **dict.fromkeys(CONTACT_COLUMNS, TEXT),
        "last_event_time": TIMESTAMP,
    },
    key=["customer_key"],
)
_KEY_COLUMNS = ["customer_key"]


def upsert_contacts(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Upsert the batch's new or more recent customer records. Late-arriving data never overwrites newer data."""
    table = warehouse.table(CURRENT_CUSTOMERS)
    if batch.is_in(table):
        return
    existing_df = table.read()
    incoming_df = get_latest_contacts(batch.rows).withColumnRenamed(
        "last_seen", "last_event_time"
    )
    recency_key = f"struct(last_event_time, {format_column_list(CONTACT_COLUMNS)})"
    joined_df = join_on(
        incoming_df,
        existing_df.selectExpr(
            *_KEY_COLUMNS, "customer_id", f"{recency_key} AS stored"
        ),
        _KEY_COLUMNS,
        "left",
    )
    changes_df = joined_df.filter(f"stored IS NULL OR {recency_key} > stored").drop(
        "stored"
    )
    changes_df, metrics = materialize_with_metrics(
        changes_df.selectExpr("*", "if(customer_id IS NULL, 'I', 'U') AS action")
    )
    if metrics["rows"]:
        updates_df = changes_df.filter("customer_id IS NOT NULL")
        new_df = changes_df.filter("customer_id IS NULL")
        inserts_df = with_surrogate_ids(
            new_df, _KEY_COLUMNS, "customer_id", get_max_id(existing_df, "customer_id")
        )
        table.upsert(union_by_name([updates_df, inserts_df]), batch.marks)


def start_customer_upsert(
    web_lines: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the latest record per customer key in `current_customers`, regardless of arrival order."""
    keyed_df = ONLINE.align(web_lines).filter("customer_key IS NOT NULL")
    contacts_df = keyed_df.select(
        *_KEY_COLUMNS, "customer_name", "customer_phone", "address_src_id", "event_time"
    )
    return start_stream(
        contacts_df,
        warehouse,
        CURRENT_CUSTOMERS.name,
        upsert_contacts,
        [CURRENT_CUSTOMERS],
        trigger,
    )
