"""Spark config overrides for a single read or write, isolated from the caller's session and its other threads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import quoted
from tillhouse.sources.literals import create_literal_df

# Unless a split size is given, files are split so that every core gets work, down to this minimum size.
_MIN_SPLIT_BYTES = 1 << 18

# Files rarely pack into exactly one split per core, and the leftover tasks run while most cores are idle.
# Scans with a high per-row cost use this many splits per core to keep the last wave of tasks short.
SMALL_SPLITS_PER_CORE = 4


def _with_settings(spark: SparkSession, settings: Mapping[str, int]) -> SparkSession:
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def with_fixed_splits(
    spark: SparkSession, split_bytes: int | None = None, per_core: int = 1
) -> SparkSession:
    """Return a cloned session with deterministic file splits, even as executors are added or removed."""
    settings = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism
        * per_core,
        "spark.sql.files.openCostInBytes": _MIN_SPLIT_BYTES,
        # Make a LIMIT query scan all partitions at once instead of in progressively larger batches.
        "spark.sql.limit.initialNumPartitions": 1 << 30,
    }
    return _with_settings(
        spark,
        settings
        | ({"spark.sql.files.maxPartitionBytes": split_bytes} if split_bytes else {}),
    )


def with_concurrent_writers(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a cloned session whose tasks can write to `num_partitions` partition directories concurrently.

    Otherwise, Spark first sorts each task's rows by partition and spills entire rows once they exceed its memory.
    """
    # Spark falls back to sorting as soon as the number of open files reaches this limit.
    return _with_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": num_partitions + 1}
    )


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session to `spark`. Only its scan keeps the original session's settings."""
    return (
        create_literal_df(spark, [], {quoted(name): dtype for name, dtype in df.dtypes})
        .filter("false")
        .union(df)
    )
