"""Propagate web deliveries through the adopted address and customer tables to the customer dimension."""

from pyspark.sql import DataFrame

from tillhouse.functions.text import format_column_list
from tillhouse.operators.joins import lookup
from tillhouse.plans import adopted, dimensions, entities
from tillhouse.plans.run import LoadRun

# Customer ids are assigned by another system, so the dimension has its own surrogate key.
DIMENSION = dimensions.customer_dimension("customer_surr_id")


def refresh_dimension(run: LoadRun) -> None:
    """Refresh the dimension from the stored customers, addresses, cities and states."""
    run.load(DIMENSION, only_layer=DIMENSION.layer)


def merge_delivery(run: LoadRun, lines: DataFrame) -> DataFrame:
    """Merge unified web lines into all three tables and return the inserted or updated dimension rows.

    Streets of existing addresses are updated from the lines; no addresses are inserted. Each returned row has
    a `cause`: 'new', 'customer' if its name, phone or address id changed, or otherwise 'address'. Address
    changes also affect customers absent from the delivery. The merge is idempotent.
    """
    warehouse = run.warehouse
    previous_snapshot = DIMENSION.read(warehouse)
    previous_version = DIMENSION.table(warehouse).version
    addresses = entities.ADDRESSES.read(warehouse)
    entities.ADDRESSES.tracking("address_descr").merge(
        run, adopted.build_street_updates(lines, addresses)
    )
    entities.CUSTOMERS.merge(run, adopted.build_customer_updates(lines, addresses))
    refresh_dimension(run)

    tracked_struct = f"struct({format_column_list(entities.CUSTOMERS.tracked)})"
    cause_expr = f"CASE WHEN before IS NULL THEN 'new' WHEN before != {tracked_struct} THEN 'customer' ELSE 'address' END AS cause"
    previous_values = previous_snapshot.selectExpr(
        DIMENSION.key_column, f"{tracked_struct} AS before"
    )
    changed_rows = lookup(
        DIMENSION.read(warehouse, since=previous_version),
        previous_values,
        [DIMENSION.key_column],
    )
    return changed_rows.selectExpr("* EXCEPT (before)", cause_expr)
