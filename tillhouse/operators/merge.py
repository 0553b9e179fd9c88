"""Insert-only merges and upserts (slowly changing dimension types 0 and 1).

A merge returns the full new state of the target table, with an `action` on each row: 'I' inserted,
'U' updated or 'N' unchanged. Key matching is null-safe, and the source must have one row per key.
Unless `nulls_differ` is set, a comparison with null in a tracked column does not count as a change,
so a missing value alone never overwrites an existing one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import format_column_list, quoted
from tillhouse.operators.joins import join_on, lookup
from tillhouse.operators.keys import with_surrogate_ids


def _change_condition(
    tracked_columns: Sequence[str], nulls_differ: bool, *struct_columns: str
) -> str:
    """Build a SQL predicate that is true if any tracked column differs from the same field in any of `struct_columns`."""
    inequality_op = "IS DISTINCT FROM" if nulls_differ else "!="
    predicates = [
        f"{quoted(name)} {inequality_op} {struct}.{quoted(name)}"
        for struct in struct_columns
        for name in tracked_columns
    ]
    return " OR ".join(predicates) or "false"


def _pack_tracked_columns(
    df: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str], alias: str
) -> DataFrame:
    return df.selectExpr(
        *map(quoted, keys), f"struct({format_column_list(tracked_columns)}) AS {alias}"
    )


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an assertion that fails at execution time on duplicate keys, which would make a merge nondeterministic."""
    with_counts = source.selectExpr(
        "*", f"count(*) OVER (PARTITION BY {format_column_list(keys)}) AS _rows"
    )
    error_message = f"concat('the source has ', _rows, ' rows for the key ', string(struct({format_column_list(keys)})))"
    return with_counts.filter(f"assert_true(_rows = 1, {error_message}) IS NULL").drop(
        "_rows"
    )


def find_new_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return join_on(source, target.select(*keys), keys, "anti", nulls_match=True)


def detect_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str] = (),
    unique_keys: bool = True,
    nulls_differ: bool = False,
) -> DataFrame:
    """Return the source rows that would cause an insert or update, tagged with that `action`.

    If the target may have duplicate keys, it is first aggregated to the min and max of each tracked
    column per key: some target row differs from the source if and only if one of these bounds does.
    """
    if unique_keys:
        target_values = _pack_tracked_columns(target, keys, tracked_columns, "_min")
        bounds = ["_min"]
    else:
        bounds = ["_min", "_max"]
        fields = {
            bound: ", ".join(
                f"{bound}({quoted(name)}) AS {quoted(name)}" for name in tracked_columns
            )
            for bound in ("min", "max")
        }
        target_values = target.groupBy(*keys).agg(
            *[F.expr(f"struct({sql}) AS _{bound}") for bound, sql in fields.items()]
        )
    action_sql = f"CASE WHEN _min IS NULL THEN 'I' WHEN {_change_condition(tracked_columns, nulls_differ, *bounds)} THEN 'U' END AS action"
    joined = join_on(source, target_values, keys, "left", nulls_match=True)
    return joined.selectExpr(*map(quoted, source.columns), action_sql).filter(
        "action IS NOT NULL"
    )


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str] = (),
    id_column: str | None = None,
    last_id: int = 0,
    nulls_differ: bool = False,
) -> DataFrame:
    """Apply the output of `detect_changes` to the target. Inserts get surrogate ids above `last_id` in `id_column`.

    A small change set is broadcast, which avoids shuffling the target table.
    """
    inserts = changes.filter("action = 'I'")
    if id_column:
        inserts = with_surrogate_ids(inserts, keys, id_column, last_id)
    if tracked_columns:
        updates = _pack_tracked_columns(
            changes.filter("action = 'U'"), keys, tracked_columns, "_new"
        )
        update_template = "if(action = 'U', _new.{0}, {0}) AS {0}"
        select_exprs = [
            (
                update_template.format(quoted(name))
                if name in tracked_columns
                else quoted(name)
            )
            for name in target.columns
        ]
        is_changed = f"_new IS NOT NULL AND ({_change_condition(tracked_columns, nulls_differ, '_new')})"
        existing_rows = (
            lookup(target, updates, keys, nulls_match=True)
            .selectExpr("*", f"if({is_changed}, 'U', 'N') AS action")
            .selectExpr(*select_exprs, "action")
        )
    else:
        existing_rows = target.selectExpr("*", "'N' AS action")
    return existing_rows.unionByName(inserts, allowMissingColumns=True)
