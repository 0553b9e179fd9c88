"""Helpers for starting streams and processing micro-batches with exactly-once semantics."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import map_concurrently
from tillhouse.sources.compaction import compact
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.tables import Table, TableSpec
from tillhouse.sources.warehouse import Warehouse

Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

BATCHES_PER_COMPACTION = 32


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, Spark may replay the last one with the same batch ID."""

    stream: str
    number: int
    rows: DataFrame

    @property
    def marks(self) -> dict[str, int]:
        """Progress markers to commit with the batch's rows so that replays can be detected."""
        return {f"{self.stream}_batch": self.number}

    def is_in(self, table: Table) -> bool:
        return all(
            table.marks.get(marker, -1) >= batch_id
            for marker, batch_id in self.marks.items()
        )


def start_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[Warehouse, MicroBatch], None],
    output_specs: Collection[TableSpec],
    trigger: Trigger,
) -> StreamingQuery:
    """Run `batch_handler` on each micro-batch of `rows`, cleaning up the batch's scratch tables afterwards.

    While running, the stream is the only writer to the tables in `output_specs`, so it also compacts them.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(warehouse, MicroBatch(name, batch_id, batch_df))
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            map_concurrently(
                warehouse.spark, compact, map(warehouse.table, output_specs)
            )

    writer = rows.writeStream.option(
        "checkpointLocation", warehouse.stream_checkpoint(name)
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
