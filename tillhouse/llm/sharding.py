"""Range-partition records by key into shards of near-equal size.

Keys are sampled in proportion to record size, and the sample quantiles become splitters for many
fine-grained ranges. The ranges are measured exactly, oversized ones are resampled and split again, and
adjacent ranges are combined into shards. Each splitter gets its own range, as in sample sort with
equality buckets, which isolates heavy keys: they are assigned to shards first, and their files are
split by record id. Planning uses only keys and sizes, and the driver collects just a few numbers per
file and shard. The records themselves, however large, are shuffled once and never split.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heappop, heappush, heapreplace
from itertools import count, groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.llm.sampling import uniform_from_seeds
from tillhouse.sources.scratch import materialize_with_metrics

# Shards end on range boundaries, so their relative sizes differ by about 1 / RANGES_PER_SHARD.
RANGES_PER_SHARD = 100

# Maximum number of subranges per range in one pass, which bounds the sample that one task sorts.
FAN_OUT = 4096
SAMPLES_PER_RANGE = 12

# Keys above this fraction of a shard are assigned first. A shard may exceed its target by as much to avoid splitting one.
HEAVY_KEY_FRACTION = 0.05


@dataclass(frozen=True)
class _Ranges:
    """Key ranges: range 0 holds the null key, range 2i + 2 holds splitter i, and odd ranges hold the keys in between.

    Range r is divided into `parts[r]` cells, which are numbered consecutively across all ranges.
    """

    splitters: np.ndarray
    parts: np.ndarray

    @classmethod
    def between(cls, splitters: Sequence) -> "_Ranges":
        keys = pa.array(sorted(splitters)).to_numpy(zero_copy_only=False)
        return cls(keys, np.ones(2 * len(keys) + 2, np.int64))

    def cells(self, keys: pa.Array, tiebreakers: pa.Array) -> np.ndarray:
        non_null_keys = keys.drop_null().to_numpy(zero_copy_only=False)
        range_ids = np.zeros(len(keys), np.int64)
        left_index, right_index = (
            np.searchsorted(self.splitters, non_null_keys, side)
            for side in ("left", "right")
        )
        range_ids[keys.is_valid().to_numpy(zero_copy_only=False)] = (
            1 + left_index + right_index
        )
        return (
            np.cumsum(self.parts)[range_ids]
            - 1
            - tiebreakers.to_numpy() % self.parts[range_ids]
        )

    def cell(self) -> Column:
        @F.arrow_udf("bigint")
        def assign_cell(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
            return pa.array(self.cells(keys, tiebreakers))

        return assign_cell("key", "tie").alias("cell")

    def measure(self, entries: DataFrame) -> list[Row]:
        """Collect the `bytes` and `records` totals of each non-empty `cell`, sorted by cell."""
        cell_totals = entries.groupBy(self.cell()).agg(
            F.expr("sum(size) AS bytes"), F.expr("count(*) AS records")
        )
        return sorted(cell_totals.collect())


def _estimate_weighted_quantiles(
    entries: DataFrame, step_bytes: float, seed: int
) -> set:
    """Return keys about `step_bytes` apart within each `cell`, estimated from a sample weighted by record size."""
    bytes_per_sample = step_bytes / SAMPLES_PER_RANGE
    sample = entries.filter(
        uniform_from_seeds(F.lit(seed), "key", "tie") * bytes_per_sample < F.col("size")
    )
    key_weights = sample.groupBy("cell", "key").agg(
        F.sum(F.greatest("size", F.lit(bytes_per_sample))).alias("bytes")
    )
    cumulative = key_weights.withColumn(
        "passed", F.sum("bytes").over(Window.partitionBy("cell").orderBy("key"))
    )
    boundaries = cumulative.filter(
        f"floor(passed / {step_bytes}D) > floor((passed - bytes) / {step_bytes}D)"
    )
    return set(boundaries.select("key").toArrow()["key"].to_pylist())


def _split_key_ranges(entries: DataFrame, total: int, target_bytes: float) -> _Ranges:
    """Split the key space until no cell is far above `target_bytes`, unless a single record id is that large."""
    ranges, splitters, splittable = _Ranges.between([]), set(), {1: total}
    for iteration in count():
        entries_to_split = entries.select("*", ranges.cell()).filter(
            f"cell IN ({', '.join(map(str, splittable))})"
        )
        splitters |= _estimate_weighted_quantiles(
            entries_to_split,
            max(target_bytes, max(splittable.values()) / FAN_OUT),
            iteration,
        )
        ranges = _Ranges.between(splitters)
        oversized = {
            cell: size
            for cell, size, _ in ranges.measure(entries)
            if size > 2 * target_bytes
        }
        splittable = {
            range_id: size for range_id, size in oversized.items() if range_id % 2
        }
        if not splittable:
            break
    for range_id, size in oversized.items():
        ranges.parts[range_id] = ceil(size / target_bytes)
    return ranges


def _total_bytes(cells: Sequence[Row]) -> int:
    return sum(cell.bytes for cell in cells)


def _assign_heavy_keys(
    keys: Sequence[Sequence[Row]], shards: int, target_bytes: float
) -> list[list[Row]]:
    """Assign each key, largest first, to the least-loaded shard. Only cells that do not fit overflow to the next."""
    assignments = [[] for _ in range(shards)]
    load_heap = [(0, shard) for shard in range(shards)]
    for cells in sorted(keys, key=_total_bytes, reverse=True):
        (load, shard), remaining = heappop(load_heap), _total_bytes(cells)
        for cell in cells:
            if (
                load_heap
                and load_heap[0][0] < load
                and load + cell.bytes / 2 > target_bytes
                and load + remaining > target_bytes * (1 + HEAVY_KEY_FRACTION)
            ):
                load, shard = heapreplace(load_heap, (load, shard))
            assignments[shard].append(cell)
            load = load + cell.bytes
            remaining = remaining - cell.bytes
        heappush(load_heap, (load, shard))
    return assignments


def _assign_cells_to_shards(
    ranges: _Ranges, cells: Sequence[Row], shards: int
) -> list[list[Row]]:
    """Assign heavy keys first, then fill each shard with consecutive remaining ranges. Return the cells per shard."""
    remaining = _total_bytes(cells)
    cell_to_range = np.repeat(np.arange(len(ranges.parts)), ranges.parts)
    heavy_keys, other_ranges = [], []
    for range_id, group in groupby(cells, lambda cell: cell_to_range[cell.cell]):
        range_cells = list(group)
        is_shared_key = (
            range_id % 2 == 0 and sum(cell.records for cell in range_cells) > 1
        )
        (
            heavy_keys
            if is_shared_key
            and _total_bytes(range_cells) > HEAVY_KEY_FRACTION * remaining / shards
            else other_ranges
        ).append(range_cells)
    assignments = _assign_heavy_keys(heavy_keys, shards, remaining / shards)
    shard, load = 0, _total_bytes(assignments[0])
    for range_cells in other_ranges:
        while load and load + _total_bytes(range_cells) / 2 > remaining / (
            shards - shard
        ):
            shard, remaining, load = (
                shard + 1,
                remaining - load,
                _total_bytes(assignments[shard + 1]),
            )
        assignments[shard] += range_cells
        load += _total_bytes(range_cells)
    return assignments


def _plan_file_layout(
    ranges: _Ranges, cells: Sequence[Row], shards: int, file_bytes: int
) -> np.ndarray:
    """Map each cell to its shard, its file, and the first slot of that file."""
    layout = np.zeros((3, ranges.parts.sum()), np.int64)
    file_id = -1
    for shard, shard_cells in enumerate(_assign_cells_to_shards(ranges, cells, shards)):
        slot = first_slot = bytes_in_file = 0
        for cell in sorted(shard_cells):
            if not slot or bytes_in_file + cell.bytes > file_bytes:
                file_id = file_id + 1
                bytes_in_file = 0
                first_slot = slot
            layout[:, cell.cell] = shard, file_id, first_slot
            bytes_in_file = bytes_in_file + cell.bytes
            slot = slot + cell.records
    return layout


def shard_records(
    records: DataFrame,
    shards: int,
    *,
    key: Column,
    size: Column,
    record_id: Column,
    file_bytes: int | None = None,
) -> DataFrame:
    """Assign each record a zero-based `shard` and a zero-based, gapless `slot` within it, in key order.

    `key` is an integer or a string; nulls sort first. Ties are broken by a hash of `record_id`, and
    duplicate rows get adjacent slots. A size that is null or below 1 counts as 1. Existing `shard` or
    `slot` columns are replaced. Shards are empty only if the records are too few or too large, and empty
    input returns no rows. Records with the same key share a shard, unless no shard has room for them.

    No task holds a whole shard: each output partition is a contiguous range of one shard's slots totalling
    about `file_bytes`, which defaults to the session's `spark.sql.files.maxPartitionBytes`.
    """
    spark = records.sparkSession
    file_bytes = (
        file_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    keyed_records = records.select(
        key.alias("key"),
        F.xxhash64(record_id).alias("tie"),
        F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
        F.struct("*").alias("record"),
    )
    entries, metrics = materialize_with_metrics(
        keyed_records.drop("record"), bytes=F.expr("coalesce(sum(size), 1)")
    )
    total_bytes = metrics["bytes"]
    ranges = _split_key_ranges(
        entries,
        total_bytes,
        min(total_bytes / (shards * RANGES_PER_SHARD), file_bytes / 2),
    )
    layout = _plan_file_layout(ranges, ranges.measure(entries), shards, file_bytes)

    @F.arrow_udf("shard bigint, file bigint, first_slot bigint")
    def lookup_placement(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(layout[:, ranges.cells(keys, tiebreakers)]),
            ["shard", "file", "first_slot"],
        )

    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("shard", "file").orderBy("key", "tie"))
        - 1
    )
    record_columns = [
        f"record.{quoted(name)}" for name in records.drop("shard", "slot").columns
    ]
    return (
        keyed_records.withColumn("place", lookup_placement("key", "tie"))
        .selectExpr(
            "key",
            "tie",
            "record",
            "int(place.shard) AS shard",
            "int(place.file) AS file",
            "place.first_slot",
        )
        .repartitionById(int(layout[1].max()) + 1, "file")
        .select(*record_columns, "shard", slot.alias("slot"))
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `shard_records` to a new path as Parquet, partitioned by shard, and read it back."""
    sharded_df.write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
