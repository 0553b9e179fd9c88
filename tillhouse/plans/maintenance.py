"""Warehouse maintenance tasks that run between loads."""

from collections.abc import Collection

from tillhouse.concurrency import map_concurrently
from tillhouse.plans.fact import FACT
from tillhouse.plans.run import resolve_dependencies
from tillhouse.plans.staging import finished_files_table, staged_table, undated_table
from tillhouse.sources.compaction import FILE_BYTES, compact
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.warehouse import Warehouse

_STAGING = [
    build_spec(feed)
    for build_spec in (staged_table, undated_table, finished_files_table)
    for feed in FEEDS
]

# Specs of all tables that a load writes, keyed by name.
TABLES = {
    spec.name: spec
    for spec in (*_STAGING, *(target.spec for target in resolve_dependencies([FACT])))
}


def compact_warehouse(
    warehouse: Warehouse,
    table_names: Collection[str] = tuple(TABLES),
    file_bytes: int = FILE_BYTES,
) -> dict[str, set[str]]:
    """Compact the tables concurrently and return the rewritten partitions per table. Must not run during a load."""
    tables = [warehouse.table(TABLES[name]) for name in table_names]
    rewritten = map_concurrently(
        warehouse.spark, lambda table: compact(table, file_bytes), tables
    )
    return {
        name: partitions
        for name, partitions in zip(table_names, rewritten)
        if partitions
    }
