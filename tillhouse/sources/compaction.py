"""Compact the small files left by incremental loads and merge pending patches.

Only the physical layout changes. Each row keeps its load, and the table keeps its version and marks, so
incremental consumers are unaffected. New files replace the old ones in a single atomic commit, so an
interrupted compaction leaves the table unchanged.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import ID, TEXT
from tillhouse.functions.text import row_hash
from tillhouse.operators.joins import lookup
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.tables import Table

FILE_BYTES = 128 << 20

# Placeholder partition name for an unpartitioned table, which is treated as a single partition.
UNPARTITIONED = ""


@dataclass(frozen=True)
class PartitionFileStats:
    """The count and total size of a partition's data files."""

    files: int
    bytes: int

    def is_compact(self, file_bytes: int) -> bool:
        """Return whether all files but one average at least half the target size."""
        return self.files <= 1 + 2 * self.bytes // file_bytes


def get_partition_file_stats(table: Table) -> dict[str, PartitionFileStats]:
    """Return the file count and total size of each partition, using only a file listing."""
    if not table.receipt.folders:
        return {}
    reader = table.folder.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    partition_expr = (
        "regexp_extract(path, '=([^/=]*)/[^/]+$')"
        if table.spec.partition_by
        else f"'{UNPARTITIONED}'"
    )
    grouped = reader.load(table.paths(table.receipt.folders)).groupBy(
        F.expr(partition_expr)
    )
    return {
        name: PartitionFileStats(*stats)
        for name, *stats in grouped.agg(F.count("*"), F.sum("length")).collect()
    }


def compact(table: Table, file_bytes: int = FILE_BYTES) -> set[str]:
    """Rewrite partitions that have too many files or unmerged patches, and return their names.

    Output files hold up to about `file_bytes` and follow the table's sort order. Larger files compress
    better, so a partition that shrinks enough to still have too many files is compacted again.
    A table with a `bucket_by` column is rewritten into buckets instead.
    """
    if table.spec.bucket_by:
        return _compact_into_buckets(table, file_bytes)
    rewritten = set()
    while True:
        target_file_counts = {
            partition: ceil(stats.bytes / file_bytes)
            for partition, stats in get_partition_file_stats(table).items()
            if table.receipt.patches or not stats.is_compact(file_bytes)
        }
        if not target_file_counts:
            return rewritten
        with scratch_scope(), table.draft(
            _repartition_by_file_counts(table, target_file_counts)
        ) as draft:
            draft.repack()
        rewritten |= target_file_counts.keys()


def _compact_into_buckets(table: Table, file_bytes: int) -> set[str]:
    """Write one file per bucket, with at least as many buckets as shuffle partitions, since joins reuse them."""
    if (
        not table.receipt.folders
        or table.is_bucketed
        and len(table.receipt.folders) == 1
    ):
        return set()
    min_buckets = int(table.folder.spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        ceil(
            sum(stats.bytes for stats in get_partition_file_stats(table).values())
            / file_bytes
        ),
        min_buckets,
    )
    with table.draft(
        table.read_with_loads().repartition(num_buckets, table.spec.bucket_by),
        num_buckets,
    ) as draft:
        draft.repack()
    return {UNPARTITIONED}


def _repartition_by_file_counts(
    table: Table, file_counts: Mapping[str, int]
) -> DataFrame:
    """Read the given table partitions and repartition them to one task per output file.

    A row's position in its partition is the row count of all earlier days plus a hash offset within its own day.
    This balances file sizes, spreads a skewed day over several files, and avoids a global sort.
    """
    spec, spark = table.spec, table.folder.spark
    partition_cols = [spec.partition_by] if spec.partition_by else []
    df = table.read_with_loads(partitions=file_counts if partition_cols else None)
    df = df.withColumn(
        "_partition", F.col(*partition_cols) if partition_cols else F.lit(UNPARTITIONED)
    )
    file_offsets = accumulate(file_counts.values(), initial=0)
    plan_schema = {"_partition": TEXT, "_files": ID, "_first_file": ID}
    file_plan = [
        dict(zip(plan_schema, (*entry, offset)))
        for entry, offset in zip(file_counts.items(), file_offsets)
    ]
    day_keys = ["_partition", spec.order_by]
    day_stats_df = (
        df.groupBy(*day_keys)
        .agg(F.expr("count(*) AS _rows"))
        .selectExpr(
            "*",
            f"sum(_rows) OVER (PARTITION BY _partition ORDER BY {spec.order_by}) - _rows AS _earlier",
            "sum(_rows) OVER (PARTITION BY _partition) AS _all",
        )
    )
    day_stats_df = materialize(
        lookup(
            day_stats_df,
            create_literal_df(spark, file_plan, plan_schema),
            ["_partition"],
        )
    )
    return (
        lookup(df, day_stats_df, day_keys, nulls_match=True)
        .withColumn(
            "_place", F.col("_earlier") + F.pmod(row_hash(spec.columns), F.col("_rows"))
        )
        .repartitionById(
            sum(file_counts.values()),
            F.expr("int(_first_file + _place * _files div _all)"),
        )
        .sortWithinPartitions(*partition_cols, spec.order_by)
    )
