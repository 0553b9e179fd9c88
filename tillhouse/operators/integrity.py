"""Data integrity checks for constraints that Parquet cannot enforce.

Each check aggregates by key first and joins only the counts, which avoids skew from hot keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import UNKNOWN_ID
from tillhouse.operators.joins import join_on, lookup
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.scratch import materialize_with_metrics

# Each pass splits a hash range into 2^10 subranges, until mismatched ranges average at most _ROWS_PER_HASH_RANGE rows.
_RANGE_BITS = 10
_ROWS_PER_HASH_RANGE = 64


def _union_with_key_name(
    ids_by_key: Mapping[str, DataFrame], value_column: str
) -> DataFrame:
    return union_by_name(
        df.toDF(value_column).withColumn("key_name", F.lit(name))
        for name, df in ids_by_key.items()
    )


def find_orphan_keys(
    df: DataFrame, dimension_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign key values with no matching dimension member, along with their row counts.

    `dimension_ids` maps each foreign key column to a single-column DataFrame of its valid ids.
    """
    key_counts = (
        df.unpivot([], list(dimension_ids), "key_name", "bad_value")
        .groupBy("key_name", "bad_value")
        .agg(F.expr("count(*) AS row_count"))
    )
    return join_on(
        key_counts,
        _union_with_key_name(dimension_ids, "bad_value"),
        ["key_name", "bad_value"],
        "anti",
    )


def find_keys_without_version(
    df: DataFrame, key: str, date_column: str, versions: DataFrame
) -> DataFrame:
    """Return `key` values referenced on a date with no valid version, in the same schema as `find_orphan_keys`."""
    key_counts = df.groupBy(key, F.col(date_column).alias("_day")).agg(
        F.expr("count(*) AS row_count")
    )
    periods = versions.select(key, "start_dt", "end_dt")
    return (
        join_on(
            key_counts,
            periods,
            [key],
            "anti",
            condition="_day BETWEEN start_dt AND end_dt",
        )
        .groupBy(F.lit(key).alias("key_name"), F.col(key).alias("bad_value"))
        .agg(F.expr("sum(row_count) AS row_count"))
    )


def filter_to_mismatched_ranges(ids: DataFrame) -> DataFrame:
    """Filter the ids of two layers (`key_name`, `key_value`, `in_core`) to hash ranges where the layers differ.

    Each range has an order-independent checksum: one layer adds its hashes and the other subtracts them.
    Partial aggregation means only checksums are shuffled. Ranges with a non-zero checksum are subdivided
    until they are small enough that a row-level comparison is cheaper.
    """
    hashed = ids.selectExpr(
        "*", "xxhash64(key_value) AS hash", "if(in_core, 1, -1) AS sign"
    )
    # Sum the high and low halves of the hash separately to avoid overflow.
    mismatch_sql = "sum(sign * shiftright(hash, 32)) != 0 OR sum(sign * (hash % 2147483648L)) != 0 AS differs"
    separable_sql = "if(min(hash) = max(hash), 0, count(*)) AS separable"
    candidates = hashed
    for bits in range(_RANGE_BITS, 64, _RANGE_BITS):
        id_range = F.shiftright("hash", 64 - bits).alias("id_range")
        checksums = candidates.groupBy("key_name", id_range).agg(
            F.expr(mismatch_sql), F.expr(separable_sql)
        )
        mismatched, metrics = materialize_with_metrics(
            checksums.filter("differs"), separable=F.sum("separable")
        )
        if not metrics["rows"]:
            return ids.filter("false")
        candidates = lookup(
            hashed.select("*", id_range), mismatched, ["key_name", "id_range"], "semi"
        )
        if metrics["separable"] <= _ROWS_PER_HASH_RANGE * metrics["rows"]:
            break
    return candidates.select(*ids.columns)


def find_unmatched_keys(
    core_ids: Mapping[str, DataFrame], star_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ids present in only one of the core and star layers, excluding UNKNOWN_ID.

    Each layer maps key names to single-column DataFrames of ids, and the layers are paired by key name.
    Ids are compared individually only in hash ranges whose checksums differ.
    """
    core = _union_with_key_name(core_ids, "key_value").selectExpr(
        "*", "true AS in_core"
    )
    star = _union_with_key_name(star_ids, "key_value").selectExpr(
        "*", "false AS in_core"
    )
    return (
        filter_to_mismatched_ranges(
            union_by_name([core, star]).filter(f"key_value != {UNKNOWN_ID}")
        )
        .groupBy("key_name", "key_value")
        .agg(F.expr("count_if(in_core) AS core_rows"), F.expr("count(*) AS row_count"))
        .filter("core_rows IN (0, row_count)")
        .selectExpr(
            "key_name",
            "key_value",
            "if(core_rows > 0, 'core_only', 'star_only') AS side",
            "row_count",
        )
    )


def find_duplicate_groups(
    df: DataFrame, columns: Sequence[str], load_date_column: str
) -> DataFrame:
    """Return groups of rows duplicated on `columns`, with their row count (`copies`) and load date statistics."""
    return (
        df.groupBy(*columns)
        .agg(
            F.expr("count(*) AS copies"),
            F.count_distinct(load_date_column).alias("load_days"),
            F.min(load_date_column).alias("first_loaded"),
            F.max(load_date_column).alias("last_loaded"),
        )
        .filter("copies > 1")
    )


def find_distinct_missing_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct source rows missing from the target, using null-safe comparison.

    Avoids EXCEPT, which joins before deduplicating and would send all duplicates of a row to one task.
    """
    combined = union_by_name(
        [
            source.selectExpr("*", "false AS _stored"),
            target.selectExpr("*", "true AS _stored"),
        ]
    )
    return (
        combined.groupBy(*source.columns)
        .agg(F.expr("max(_stored) AS _stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )
