"""Normalised sales: typed, deduplicated lines with foreign keys to eight entities."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.conventions import (
    DATE,
    INITIAL_WATERMARK,
    ID,
    INT,
    MONEY,
    TEXT,
    UNKNOWN_ID,
    UNKNOWN_TEXT,
)
from tillhouse.functions.cells import as_number, as_quantity
from tillhouse.functions.dates import format_time_of_day, year_month
from tillhouse.functions.text import row_hash
from tillhouse.operators.joins import Lookup, join_on, lookup_all
from tillhouse.operators.rows import deduplicate_by_max, union_by_name
from tillhouse.plans import entities
from tillhouse.plans.entities import Entity
from tillhouse.plans.members.products import PRODUCT_SOURCE_COLUMNS
from tillhouse.plans.members.resolution import (
    IS_KNOWN,
    IS_MAPPED,
    with_conformed_member_id,
)
from tillhouse.plans.members.trade import (
    PROMOTION_SOURCE_COLUMNS,
    SUPPLIER_SOURCE_COLUMNS,
)
from tillhouse.plans.run import Changes, LineSource, LoadRun, Target
from tillhouse.sources.day_ranges import DAY_RANGE, aggregate_by_day
from tillhouse.sources.feeds import FEEDS, ONLINE, ONLINE_PAYMENT
from tillhouse.sources.scratch import materialize, materialize_with_metrics
from tillhouse.sources.settings import SMALL_SPLITS_PER_CORE
from tillhouse.sources.tables import Table, TableSpec, cluster_by_day
from tillhouse.sources.warehouse import Warehouse

# Entities resolved through a key map, with the source columns that identify the member (id column first).
_MAPPED_REFERENCES = {
    entities.PRODUCTS: PRODUCT_SOURCE_COLUMNS,
    entities.SUPPLIERS: SUPPLIER_SOURCE_COLUMNS,
    entities.PROMOTIONS: PROMOTION_SOURCE_COLUMNS,
}
# Entities joined directly, with the join key on the line and the matching expression on the entity.
_DIRECT_REFERENCES = {
    entities.EMPLOYEES: ("employee_key", "src_id"),
    entities.CUSTOMERS: ("customer_key", "src_id"),
    entities.STORES: ("store_key", "src_id"),
    entities.PAYMENT_METHODS: ("payment_key", "src_id"),
    entities.SALES_CHANNELS: ("feed", "lower(sales_channel_name)"),
}
REFERENCED_ENTITIES = (*_MAPPED_REFERENCES, *_DIRECT_REFERENCES)

# The deduplication key for sales. The receipt number is deliberately excluded.
SALE_COLUMNS = {
    "event_dt": DATE,
    "sales_time": TEXT,
    "product_id": ID,
    "supplier_id": ID,
    "employee_id": ID,
    "customer_id": ID,
    "store_id": ID,
    "payment_method_id": ID,
    "promo_id": ID,
    "sales_channel_id": ID,
    "unit_cost_dollar_amount": MONEY,
    "sales_quantity": INT,
    "sales_dollar_amount": MONEY,
}


def _build_id_lookup(warehouse: Warehouse, entity: Entity) -> Lookup:
    """Build a lookup from a line's feed, `has_id` flag and source key to the member id.

    Pre-joining the key map and entity at dimension size means the lines need one join instead of three.
    The result is materialized because avoiding a shuffle of the lines requires accurate size statistics.
    """
    members = entity.members(warehouse)
    mapped = entity.key_map.read(warehouse).selectExpr(
        "feed", "true AS has_id", "src_id", "conformed_id", "1 AS priority"
    )
    unmapped = members.filter(f"{IS_KNOWN} AND NOT {IS_MAPPED}").selectExpr(
        "origin AS feed",
        "explode(array(true, false)) AS has_id",
        "src_id",
        entity.id_column,
        "0 AS priority",
    )
    candidates = union_by_name(
        [
            with_conformed_member_id(mapped, "conformed_id", members, entity.id_column),
            unmapped,
        ]
    )
    best_matches = deduplicate_by_max(
        candidates, ["feed", "has_id", "src_id"], ["priority"]
    )
    join_keys = ["feed", f"{entity.entity}_by_id", f"{entity.entity}_key"]
    return Lookup(
        materialize(best_matches.drop("priority").toDF(*join_keys, entity.id_column)),
        join_keys,
    )


def build_normalised_sales(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build deduplicated sales from dated, unified lines, resolving source keys to member ids (-1 if unmatched).

    `keys_hash` is a hash of the original source keys. It identifies a redelivered line even if a
    late-arriving member means that the line now resolves to different ids.
    """
    key_exprs = [
        f"if(feed = '{ONLINE.name}', '{ONLINE_PAYMENT}', payment_type) AS payment_key"
    ]
    lookups = map_concurrently(
        warehouse.spark, partial(_build_id_lookup, warehouse), _MAPPED_REFERENCES
    )
    for id_lookup, source_columns in zip(lookups, _MAPPED_REFERENCES.values()):
        _, has_id, key = id_lookup.on
        key_exprs += [
            f"{source_columns[0]} IS NOT NULL AS {has_id}",
            f"coalesce({', '.join(source_columns)}) AS {key}",
        ]
    for entity, (key, entity_key) in _DIRECT_REFERENCES.items():
        # Treat an 'n.a.' key as missing, so it also resolves to the default member.
        members = entity.read(warehouse).filter(f"{entity_key} != '{UNKNOWN_TEXT}'")
        ids_by_key = members.selectExpr(f"{entity_key} AS {key}", entity.id_column)
        lookups.append(
            Lookup(ids_by_key, [key], bucketed=entity.table(warehouse).is_bucketed)
        )

    id_columns = [entity.id_column for entity in REFERENCED_ENTITIES]
    measures = {
        "unit_cost_dollar_amount": as_number("unit_cost"),
        "sales_quantity": as_quantity("quantity"),
        "sales_dollar_amount": as_number("amount"),
    }
    key_columns = list(
        dict.fromkeys(key for id_lookup in lookups for key in id_lookup.on)
    )
    keyed = (
        lines.selectExpr("*", *key_exprs)
        .withColumns(measures)
        .select(
            "event_time",
            *key_columns,
            *measures,
            row_hash(key_columns).alias("keys_hash"),
        )
    )
    resolved = (
        lookup_all(keyed, lookups)
        .fillna(UNKNOWN_ID, id_columns)
        .selectExpr("*", "date(event_time) AS event_dt")
    )
    hours = lines.selectExpr("date(event_time)", "hour(event_time)")
    deduped = aggregate_by_day(
        resolved,
        "event_dt",
        hours,
        ["feed", "event_time", *id_columns, *measures],
        ["keys_hash"],
    )
    return deduped.withColumns(
        {
            "sales_time": format_time_of_day("event_time"),
            "year_month": year_month("event_dt"),
        }
    )


class CoreSales(Target):
    """The `core_sales` table, partitioned by month and loaded incrementally with one watermark per feed.

    A shared watermark would drop the slower feed's lines; see `deliveries.shared_watermark_losses`.
    With `accept_late`, late-arriving lines are loaded too, and duplicates are instead detected by
    comparing against the existing sales for the same days.
    """

    layer = "sales"

    def __init__(self, accept_late: bool = False):
        columns = {
            **SALE_COLUMNS,
            "keys_hash": ID,
            "ta_insert_dt": DATE,
            "year_month": TEXT,
        }
        spec = TableSpec(
            name="core_sales",
            columns=columns,
            partition_by="year_month",
            order_by="event_dt",
            pieces_per_core=SMALL_SPLITS_PER_CORE,
        )
        super().__init__(spec, REFERENCED_ENTITIES)
        self.accept_late = accept_late

    def is_behind(self, warehouse: Warehouse, source: LineSource) -> bool:
        return source.unread(self.table(warehouse).marks)[0] is not None

    def load(self, run: LoadRun) -> Changes:
        table = self.table(run.warehouse)
        lines, progress = run.source.unread(table.marks)
        if lines is None:
            return Changes()
        watermarks = {
            feed.name: table.marks.get(feed.name, INITIAL_WATERMARK) for feed in FEEDS
        }
        feed_filters = [
            f"feed = '{feed}' AND event_time > TIMESTAMP_NTZ '{ts}'"
            for feed, ts in watermarks.items()
        ]
        is_new = (
            "event_time IS NOT NULL" if self.accept_late else " OR ".join(feed_filters)
        )
        sales = build_normalised_sales(lines.filter(is_new), run.warehouse)
        if self.accept_late and table.exists:
            sales = _exclude_existing_sales(sales, table)

        clustered_sales = cluster_by_day(
            sales.withColumn("ta_insert_dt", F.lit(run.run_date)), "event_dt"
        )
        max_event_times = {
            feed: F.expr(f"string(max(if(feed = '{feed}', event_time, NULL)))")
            for feed in watermarks
        }
        with table.draft(clustered_sales, **max_event_times) as draft:
            if draft.row_count:
                draft.append(
                    progress
                    | {
                        feed: max(ts, draft.measures[feed] or ts)
                        for feed, ts in watermarks.items()
                    }
                )
            else:
                table.move_marks(progress)
        return Changes(draft.row_count)


def _exclude_existing_sales(sales: DataFrame, table: Table) -> DataFrame:
    """Drop sales that match an existing row on date, time and measures, and on either member ids or source keys."""
    sales, metrics = materialize_with_metrics(
        sales.drop(DAY_RANGE), days=F.collect_set("event_dt")
    )
    join_keys = [name for name, data_type in SALE_COLUMNS.items() if data_type != ID]
    member_ids = (
        f"array({', '.join(entity.id_column for entity in REFERENCED_ENTITIES)})"
    )
    existing = table.read_days("event_dt", metrics["days"])
    existing_keys = existing.selectExpr(
        *join_keys, "keys_hash AS known_keys", f"{member_ids} AS known_members"
    )
    is_duplicate = f"keys_hash = known_keys OR {member_ids} = known_members"
    return join_on(
        sales,
        existing_keys,
        join_keys,
        "anti",
        nulls_match=True,
        condition=is_duplicate,
    )


SALES = CoreSales()
