"""Partition rows by day range so that a single shuffle serves both deduplication and file layout."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import DATE, ID
from tillhouse.functions.text import format_column_list
from tillhouse.operators.joins import join_on
from tillhouse.sources.literals import create_literal_df

DAY_RANGE = "day_range"

# Aim for one range per core, but keep each large enough for its own file and small enough to sort in memory.
LEAST_ROWS, MOST_ROWS = 20_000, 200_000


def repartition_by_day_range(
    rows: DataFrame, day: str, row_counts: Mapping[date, int], hash_cols: Sequence[str]
) -> DataFrame:
    """Repartition rows into balanced ranges of the `day` column, adding the partition ID as DAY_RANGE.

    `row_counts` must cover every day in the input; unlike `repartitionByRange`, this avoids evaluating it twice.
    A skewed day spans several ranges, but its rows with equal `hash_cols` values stay in the same one.
    """
    days = sorted(row_counts)
    total_rows = sum(row_counts.values())
    range_size = min(
        max(
            ceil(total_rows / rows.sparkSession.sparkContext.defaultParallelism),
            LEAST_ROWS,
        ),
        MOST_ROWS,
    )
    offsets = accumulate(map(row_counts.get, days), initial=0)
    day_offsets = [
        {day: d, "_start": offset, "_weight": row_counts[d]}
        for d, offset in zip(days, offsets)
    ]
    offsets_df = F.broadcast(
        create_literal_df(
            rows.sparkSession, day_offsets, {day: DATE, "_start": ID, "_weight": ID}
        )
    )
    day_range = F.expr(
        f"int((_start + pmod(xxhash64({format_column_list(hash_cols)}), _weight)) div {range_size})"
    )
    assigned_df = (
        join_on(rows, offsets_df, [day], "left")
        .withColumn(DAY_RANGE, day_range)
        .drop("_start", "_weight")
    )
    return assigned_df.repartitionById(max(ceil(total_rows / range_size), 1), DAY_RANGE)


def aggregate_by_day(
    rows: DataFrame,
    day: str,
    hours_df: DataFrame,
    keys: Sequence[str],
    least: Sequence[str],
) -> DataFrame:
    """Return the minimum of each `least` column per `day` and `keys`, partitioned by `repartition_by_day_range`.

    `hours_df` holds the day and hour of each row and should be cheap to read. Duplicates share an hour, so
    an extra pre-aggregation shuffle is needed only if some hour exceeds the per-task row limit.
    """
    hourly_counts_df = hours_df.toDF("day", "hour").groupBy("day", "hour").count()
    day_stats = (
        hourly_counts_df.groupBy("day").agg(F.sum("count"), F.max("count")).collect()
    )
    min_exprs = [F.min(name).alias(name) for name in least]
    if any(max_hourly_count > MOST_ROWS for *_, max_hourly_count in day_stats):
        rows = rows.groupBy(day, *keys).agg(*min_exprs)
    row_counts = {d: row_count for d, row_count, _ in day_stats}
    return (
        repartition_by_day_range(rows, day, row_counts, keys)
        .groupBy(DAY_RANGE, day, *keys)
        .agg(*min_exprs)
    )
