"""Resolve source records to entity members and their surrogate ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import MANUAL, MAPPED, UNKNOWN_ID, UNKNOWN_TEXT
from tillhouse.operators.joins import lookup

MEMBER_KEY = ("origin", "src_id")
IS_MAPPED = f"origin = '{MAPPED}'"
IS_KNOWN = f"origin != '{MANUAL}'"


def member_key_exprs(
    conformed_id_column: str, key_columns: Sequence[str], prefix: str = ""
) -> list[str]:
    """Return SQL expressions for a record's member key.

    Use the conformed id if present, then the feed's first non-null key column, then the default member.
    """
    key_sql = f"coalesce({', '.join(key_columns)})" if key_columns else "NULL"
    origin_sql = f"CASE WHEN {conformed_id_column} IS NOT NULL THEN '{MAPPED}' WHEN {key_sql} IS NULL THEN '{MANUAL}' ELSE feed END"
    return [
        f"{origin_sql} AS {prefix}origin",
        f"coalesce(string({conformed_id_column}), {key_sql}, '{UNKNOWN_TEXT}') AS {prefix}src_id",
    ]


def resolve_members(
    seen: DataFrame, key_map: DataFrame, key_columns: Sequence[str], *mapped_exprs: str
) -> DataFrame:
    """Add the member key and `mapped_exprs` by joining to `key_map` on the feed and first key column."""
    key_lookup = key_map.selectExpr(
        "feed", f"src_id AS {key_columns[0]}", "conformed_id", *mapped_exprs
    )
    joined = lookup(seen, key_lookup, ["feed", key_columns[0]])
    return joined.selectExpr(
        "* EXCEPT (conformed_id)", *member_key_exprs("conformed_id", key_columns)
    )


def surviving_value(mapped_expr: str, source_expr: str) -> Column:
    """Return the survivorship aggregate: the max of `mapped_expr` for conformed members, else of `source_expr`."""
    return F.expr(
        f"coalesce(max(if({IS_MAPPED}, {mapped_expr}, {source_expr})), '{UNKNOWN_TEXT}')"
    )


def with_member_id(
    df: DataFrame, entity: DataFrame, id_column: str, prefix: str
) -> DataFrame:
    """Replace `<prefix>origin` and `<prefix>src_id` with the surrogate id from `entity`, or -1 if unmatched."""
    join_keys = [f"{prefix}{name}" for name in MEMBER_KEY]
    members = entity.select(*MEMBER_KEY, id_column).toDF(*join_keys, id_column)
    return (
        lookup(df, members, join_keys).fillna(UNKNOWN_ID, [id_column]).drop(*join_keys)
    )


def with_conformed_member_id(
    df: DataFrame, conformed_id_column: str, entity: DataFrame, id_column: str
) -> DataFrame:
    """Replace `conformed_id_column` with the surrogate id from `entity`, or -1 if unmatched."""
    members = entity.filter(IS_MAPPED).selectExpr(
        f"try_cast(src_id AS bigint) AS {conformed_id_column}", id_column
    )
    return (
        lookup(df, members, [conformed_id_column])
        .fillna(UNKNOWN_ID, [id_column])
        .drop(conformed_id_column)
    )


def named_members(seen: DataFrame, key_map: DataFrame, subject: str) -> DataFrame:
    """Build members for an entity whose only attribute is `<subject>_name`."""
    name_column = f"{subject}_name"
    resolved = resolve_members(
        seen, key_map, [f"{subject}_src_id", name_column], "name"
    )
    return (
        resolved.filter(IS_KNOWN)
        .groupBy(*MEMBER_KEY)
        .agg(surviving_value("name", name_column).alias(name_column))
    )
