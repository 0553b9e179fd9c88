"""Read and write Parquet with Spark's native hash bucketing, so joins on the bucket key can avoid a shuffle.

Spark only reads bucketing metadata from its catalog. The tables created here are external and dropped
immediately, so no metastore is needed, no catalog entry remains and the data files are left intact.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillhouse_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    df: DataFrame, folder: Folder, bucket_key: str, num_buckets: int
) -> None:
    """Write `df` to a new folder as bucketed Parquet.

    Each bucket is a single file if `df` is already partitioned by `bucket_key` into `num_buckets` partitions.
    """
    with _temp_table_name(df.sparkSession) as table_name:
        df.write.bucketBy(num_buckets, bucket_key).sortBy(bucket_key).saveAsTable(
            table_name, "parquet", path=folder.uri
        )


def read_buckets(
    folder: Folder, schema: str, bucket_key: str, num_buckets: int
) -> DataFrame:
    """Read the output of `write_buckets` as a bucketed table, so Spark knows it is partitioned by `bucket_key`."""
    bucket_spec = f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {num_buckets} BUCKETS"
    spark = folder.spark
    location = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)
