"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized table truncates the lineage, survives executor loss and has an accurate size, which
a downstream join can check before broadcasting it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.sources.files import Folder, UniqueDirectory
from tillhouse.sources.parquet import write_with_metrics, write_table

_scoped_scratch_dirs: ContextVar[list[UniqueDirectory] | None] = ContextVar(
    "scratch folders", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. A local session without one uses its SQL warehouse folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the scratch root."""
    scratch_dir = UniqueDirectory(
        Folder(spark, get_scratch_root(spark))
        / f"tillhouse-{spark.sparkContext.applicationId}",
        label,
    )
    tracked_dirs = _scoped_scratch_dirs.get()
    if tracked_dirs is not None:
        tracked_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch directories created inside the block and delete them on exit."""
    tracked_dirs: list[UniqueDirectory] = []
    token = _scoped_scratch_dirs.set(tracked_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in tracked_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch storage and read them back, so that plans can reuse them without recomputation."""
    return write_table(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the row count ('rows') and other metrics observed during the write."""
    return write_with_metrics(
        rows, new_scratch_path(rows.sparkSession, "rows"), **metrics
    )
