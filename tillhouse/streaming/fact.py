"""Streaming load of the month-partitioned fact table from normalised sales."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.calendars import MonthWindow
from tillhouse.plans.fact import FACT, FactLookups, fact_rows
from tillhouse.plans.run import LoadRun
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import AVAILABLE_NOW, MicroBatch, Trigger, start_stream


def start_sales_fact(
    sales_df: DataFrame,
    warehouse: Warehouse,
    lookups: FactLookups,
    window: MonthWindow,
    run_date: date | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Load each sale within `window` into its monthly fact partition exactly once, even if late or duplicated.

    Each batch is logged as a run dated `run_date`, which defaults to the processing date.
    """

    def load_batch(target: Warehouse, batch: MicroBatch) -> None:
        if not batch.is_in(FACT.table(target)):
            FACT.add(
                LoadRun(target, run_date or date.today()),
                fact_rows(batch.rows, lookups, window),
                batch.marks,
            )

    return start_stream(
        sales_df, warehouse, FACT.name, load_batch, [FACT.spec], trigger
    )
