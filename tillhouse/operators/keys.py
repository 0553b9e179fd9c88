"""Distributed id generation without a shared counter or a single-partition shuffle."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import format_column_list, quoted
from tillhouse.operators.joins import Lookup, fits_broadcast, lookup, lookup_all
from tillhouse.sources.scratch import materialize, materialize_with_metrics

# Number of interleaved surrogate id sequences, which is also the maximum parallelism of id assignment.
ID_BUCKETS = 8192

# Number of low bits in which monotonically_increasing_id stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the high-water mark for new ids: the maximum id in use, or 0 if there is no positive id."""
    return max(df.agg(F.max(id_column)).first()[0] or 0, 0)


def with_surrogate_ids(
    df: DataFrame, keys: Sequence[str], id_column: str, after: int = 0
) -> DataFrame:
    """Assign each distinct key a surrogate id greater than `after`, in a single shuffle.

    Keys are hashed into ID_BUCKETS buckets, and bucket k uses the offsets k, k + ID_BUCKETS, and so on.
    The ids are deterministic for a given set of keys. They have gaps, which fill in as the table grows.
    """
    bucket_sql = f"pmod(xxhash64({format_column_list(keys)}), {ID_BUCKETS})"
    rank_sql = f"dense_rank() OVER (PARTITION BY {bucket_sql} ORDER BY {format_column_list(keys)})"
    return df.withColumn(
        id_column,
        F.expr(f"{after + 1}L + {bucket_sql} + ({rank_sql} - 1) * {ID_BUCKETS}L"),
    )


def with_sequential_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str, after: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at `after` + 1, sorted ascending by `order_by` with nulls last.

    Rows are range-partitioned, numbered within each partition and materialized to fix the boundaries.
    Each partition's ids are then offset by the sizes of earlier partitions; only these sizes are collected.
    """
    sorted_df = df.orderBy(*map(F.asc_nulls_last, order_by)).withColumn(
        id_column, F.monotonically_increasing_id()
    )
    indexed, metrics = materialize_with_metrics(sorted_df, last=F.max(id_column))
    raw_id = quoted(id_column)
    if metrics["last"] in (None, metrics["rows"] - 1):
        return indexed.withColumn(id_column, F.expr(f"{raw_id} + {after + 1}L"))
    partition_sql = f"int(shiftright({raw_id}, {_ROW_OFFSET_BITS}))"
    partition_sizes = dict(indexed.groupBy(F.expr(partition_sql)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(max(partition_sizes))),
        initial=after + 1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_sql}]"
    )
    return indexed.withColumn(
        id_column, F.expr(f"{offset_sql} + {raw_id} % {1 << _ROW_OFFSET_BITS}L")
    )


def assign_conformed_ids(
    source: DataFrame,
    identity_columns: Sequence[str],
    existing: DataFrame | None = None,
    keys: Sequence[str] = (),
    *,
    follow_renames: bool = False,
    released: str = "false",
) -> DataFrame:
    """Add a `conformed_id` shared by all rows that match on `identity_columns`, using null-safe comparison.

    Identities get consecutive ids in ascending order. Ids already assigned in `existing` are preserved.
    In order of precedence, a row takes the existing id for its `keys` (even if its identity has changed),
    the minimum existing id for its identity or, with `follow_renames`, the minimum id of the rows
    renamed to that identity. Only the remaining identities get new ids. A row that satisfies the SQL
    predicate `released` is treated as new if its identity has changed.
    """
    if existing is None:
        new_ids = with_sequential_ids(
            source.select(*identity_columns).distinct(),
            identity_columns,
            "conformed_id",
        )
        return lookup(source, new_ids, identity_columns, nulls_match=True)

    if not fits_broadcast(existing):
        # Materialize the source so its size is known; a small source can then prune the large id mapping.
        source = materialize(source)
    identity_struct = f"struct({format_column_list(identity_columns)})"
    ids_by_key = existing.selectExpr(
        *map(quoted, keys), "conformed_id AS _by_key", f"{identity_struct} AS _identity"
    )
    ids_by_identity = existing.groupBy(*identity_columns).agg(
        F.expr("min(conformed_id) AS _by_identity")
    )
    lookups = [
        Lookup(
            ids_by_key,
            keys,
            nulls_match=True,
            condition=f"NOT ({released}) OR _identity <=> {identity_struct}",
        ),
        Lookup(ids_by_identity, identity_columns, nulls_match=True),
    ]
    joined, metrics = materialize_with_metrics(
        lookup_all(source, lookups).selectExpr(
            *map(quoted, source.columns),
            "coalesce(_by_key, _by_identity) AS conformed_id",
        ),
        known=F.count("conformed_id"),
    )
    if metrics["known"] == metrics["rows"]:
        return joined
    candidates = joined if follow_renames else joined.filter("conformed_id IS NULL")
    min_ids = candidates.groupBy(*identity_columns).agg(
        F.expr("min(conformed_id) AS _new_id")
    )
    new_ids = with_sequential_ids(
        min_ids.filter("_new_id IS NULL"),
        identity_columns,
        "_new_id",
        get_max_id(existing, "conformed_id"),
    )
    resolved = lookup(
        joined,
        new_ids.unionByName(min_ids.filter("_new_id IS NOT NULL")),
        identity_columns,
        nulls_match=True,
    )
    return resolved.withColumn(
        "conformed_id", F.coalesce("conformed_id", "_new_id")
    ).drop("_new_id")


def merge_synonyms(
    conformed: DataFrame, name: str, synonyms: Sequence[str | None]
) -> DataFrame:
    """Remap rows named by a synonym to the canonical `name` and its conformed id, if a row with that name exists."""
    canonical = (
        conformed.filter(F.col("name") == name)
        .groupBy("name")
        .agg(F.expr("min(conformed_id) AS _id"))
    )
    synonym_mapping = canonical.select(
        F.col("name").alias("_name"),
        "_id",
        F.explode(F.lit(list(synonyms)).cast("array<string>")).alias("name"),
    )
    return (
        lookup(conformed, synonym_mapping, ["name"], nulls_match=True)
        .withColumns(
            {
                "name": F.coalesce("_name", "name"),
                "conformed_id": F.coalesce("_id", "conformed_id"),
            }
        )
        .drop("_name", "_id")
    )
