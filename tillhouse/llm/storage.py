"""Helpers that use materialized tables to avoid shuffles and clean up shuffle files early in corpus jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each write in this block as soon as the write completes.

    Otherwise they stay on executor disks until a later garbage collection, and a job needs
    disk space for all of its shuffles at once rather than just the largest.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _row_position_hash(df: DataFrame) -> Column:
    file_metadata = df.metadataColumn("_metadata")
    # Identify a file by its size, since file names are regenerated on every write.
    return F.xxhash64(file_metadata["file_size"], file_metadata["row_index"])


def with_position_hash(df: DataFrame) -> tuple[DataFrame, Column]:
    """Return a Parquet-backed DataFrame and a hash of each row's file position, materializing `df` first if needed.

    The hash distinguishes duplicate rows without a shuffle, unless they have the same row index in files of
    the same size. Unlike a generated id, it is stable across task retries and changes in file splits.
    """
    try:
        df.select(_row_position_hash(df))
    except AnalysisException:
        df = materialize(df)
    return df, _row_position_hash(df)
