"""Read and write plain Parquet tables."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently

# Logical plan nodes that scan a source or apply a narrow transformation.
_SCAN_NODES = {
    "LogicalRelation",
    "LogicalRDD",
    "Range",
    "Project",
    "Filter",
    "Generate",
    "Union",
    "SubqueryAlias",
    "ResolvedHint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table from `data_dir`. Passing `schema` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from `data_dir`, listing their files and inferring their schemas concurrently."""
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain scan, it is based on the file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_scan(rows: DataFrame) -> bool:
    """Return whether the plan has only scans, narrow operations and broadcast joins, so it reruns without a shuffle."""

    def is_broadcast(node) -> bool:
        if node.nodeName() == "Project":
            return is_broadcast(node.child())
        return (
            node.nodeName() == "ResolvedHint" and "broadcast" in node.hints().toString()
        )

    def is_shuffle_free(node) -> bool:
        children = node.children()
        is_narrow = (
            node.nodeName() in _SCAN_NODES
            or node.nodeName() == "Join"
            and is_broadcast(node.right())
        )
        return is_narrow and all(
            is_shuffle_free(children.apply(i)) for i in range(children.size())
        )

    return is_shuffle_free(rows._jdf.queryExecution().analyzed())


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write rows to a path that must not exist yet and return a DataFrame that reads them back."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `write_table`, but also return the row count ('rows') and other metrics observed during the write."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return write_table(observed_df, path), observation.get


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Collect the row count ('rows') and the given metrics during the next action, without a second pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.expr("count(*) AS rows"), *metric_exprs),
        observation,
    )
