"""Random sampling operators for realistic test data. Results are deterministic for a given seed on any cluster."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.draws import random_integer, random_subset
from tillhouse.functions.text import quoted, row_hash
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import with_sequential_ids
from tillhouse.sources.scratch import materialize

# Maximum number of copies of a row to explode in one chunk.
COPIES_PER_CHUNK = 100_000


def with_row_seeds(
    df: DataFrame, seed: int, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Give every row its own random `row_seed`, including exact duplicates.

    Duplicates are counted and then exploded again with a sequence number. Heavily duplicated rows
    are split into chunks, and only the chunks after the first are repartitioned to other tasks.
    """
    row_counts = df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))
    overflow_chunks = (
        row_counts.filter(f"_copies > {copies_per_chunk}")
        .selectExpr(
            "*",
            f"explode(sequence({copies_per_chunk}L, _copies - 1, {copies_per_chunk}L)) AS _skipped",
        )
        .repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *df.columns,
            "_skipped",
        )
    )
    sequence_sql = (
        f"sequence(_skipped + 1, least(_skipped + {copies_per_chunk}, _copies))"
    )
    return (
        row_counts.selectExpr("*", "0L AS _skipped")
        .unionByName(overflow_chunks)
        .selectExpr(*map(quoted, df.columns), f"explode({sequence_sql}) AS row_seed")
        .withColumn("row_seed", row_hash([*df.columns, "row_seed"], seed))
    )


def repeat_rows(df: DataFrame, min_count: int, max_count: int, seed: int) -> DataFrame:
    """Repeat each row between `min_count` and `max_count` times, numbering its copies in `copy_no`."""
    return (
        with_row_seeds(df, seed)
        .withColumn("_times", random_integer("row_seed", "times", min_count, max_count))
        .filter("_times > 0")
        .selectExpr(*map(quoted, df.columns), "explode(sequence(1, _times)) AS copy_no")
    )


def fan_out(
    df: DataFrame,
    keys: Sequence[str],
    candidates: DataFrame,
    min_count: int,
    max_count: int,
    seed: int,
) -> DataFrame:
    """Pair each row with `min_count` to `max_count` candidates sampled without replacement, numbered in `unit_num`.

    `keys` identify a row. Rows with an empty sample are dropped. Each row samples candidate positions
    and joins on them, so the cost scales with the output size rather than that of a cross join.
    """
    indexed_candidates = with_sequential_ids(
        candidates, candidates.columns, "_position"
    )
    population_size = indexed_candidates.count()
    positions = random_subset("_seed", F.col("_size"), population_size)
    sampled = (
        df.withColumn("_seed", row_hash(keys, seed))
        .withColumn(
            "_size",
            F.least(
                random_integer("_seed", "partners", min_count, max_count),
                F.lit(population_size),
            ),
        )
        .filter("_size > 0")
        .select(*df.columns, F.posexplode(positions).alias("_place", "_position"))
    )
    return lookup(sampled, indexed_candidates, ["_position"], "inner").selectExpr(
        *map(quoted, df.columns),
        "_place + 1 AS unit_num",
        *map(quoted, candidates.columns),
    )


def drop_count(group_column: str, min_count: int, max_count: int, seed: int) -> Column:
    """Return the number of rows that `drop_random_rows` attempts to drop for each value of `group_column`."""
    return random_integer(
        row_hash([group_column], seed), "rows to drop", min_count, max_count
    )


def drop_random_rows(
    df: DataFrame, group_column: str, min_count: int, max_count: int, seed: int
) -> DataFrame:
    """Drop `min_count` to `max_count` random rows per group. Groups smaller than their drop count are left intact.

    The rows with the smallest seeds are dropped. The rank is limited to the constant `max_count`, which
    Spark pushes down before the shuffle, so each task emits at most that many rows per group.
    """
    seeded = materialize(with_row_seeds(df, seed))
    rank_sql = (
        f"row_number() OVER (PARTITION BY {quoted(group_column)} ORDER BY row_seed)"
    )
    seed_cutoffs = (
        seeded.selectExpr(
            quoted(group_column), "row_seed AS _last_dropped", f"{rank_sql} AS _rank"
        )
        .filter(
            (F.col("_rank") <= max_count)
            & (F.col("_rank") == drop_count(group_column, min_count, max_count, seed))
        )
        .drop("_rank")
    )
    return (
        lookup(seeded, seed_cutoffs, [group_column], nulls_match=True)
        .filter("_last_dropped IS NULL OR row_seed > _last_dropped")
        .select(*df.columns)
    )
