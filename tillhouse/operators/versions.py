"""Slowly changing dimension (SCD) type 2 histories and point-in-time joins.

A version is valid from `start_dt` to `end_dt`, inclusive. A key has at most one version per start date,
so window partitions here are bounded by the number of days, however many rows the key has elsewhere.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import OPEN_END_DATE
from tillhouse.functions.text import format_column_list, quoted
from tillhouse.operators.joins import Lookup, join_on, lookup
from tillhouse.operators.keys import get_max_id, with_surrogate_ids
from tillhouse.operators.rows import deduplicate_by_max, union_by_name
from tillhouse.sources.scratch import materialize, materialize_with_metrics

# Bin width in days, which is also the maximum number of non-overlapping versions a row is compared against.
BIN_DAYS = 16

_OPEN_END_SQL = f"DATE '{OPEN_END_DATE}'"
_END_DATE_SQL = f"coalesce(date_sub(next_start_dt, 1), {_OPEN_END_SQL})"
_IS_ACTIVE_SQL = "if(next_start_dt IS NULL, 'Y', 'N')"


def _with_next_start(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = f"PARTITION BY {format_column_list(keys)} ORDER BY start_dt"
    return versions.selectExpr("*", f"lead(start_dt) OVER ({window}) AS next_start_dt")


def _with_validity_periods(versions: DataFrame) -> DataFrame:
    return versions.withColumns(
        {"end_dt": F.expr(_END_DATE_SQL), "is_active": F.expr(_IS_ACTIVE_SQL)}
    ).drop("next_start_dt")


def build_history(candidates: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Build a contiguous version history from candidates (one per key and name, each with a `start_dt`).

    If several names share a start date, the maximum is kept. Only the latest version is active.
    """
    return _with_validity_periods(
        _with_next_start(
            deduplicate_by_max(candidates, [*keys, "start_dt"], [name]), keys
        )
    )


def find_new_versions(
    history: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    id_column: str,
    name: str,
) -> DataFrame:
    """Return candidates whose name and start date are both new for their dimension member, with its id if it has one.

    Reverting to an earlier name therefore creates no new version. A key with several ids resolves to the maximum.
    """
    ids_by_key = history.groupBy(*keys).agg(F.max(id_column).alias(id_column))
    new_versions = lookup(candidates, ids_by_key, keys)
    for column in (name, "start_dt"):
        new_versions = lookup(
            new_versions, history.select(id_column, column), [id_column, column], "anti"
        )
    return new_versions


def merge_versions(
    history: DataFrame,
    new_versions: DataFrame,
    keys: Sequence[str],
    id_column: str,
    name: str,
    last_id: int | None = None,
) -> DataFrame:
    """Merge the output of `find_new_versions` into the history, tagging each row with its `action`.

    A late-arriving version may fall before or between existing ones, so validity periods are recomputed
    for every member with a new version. Other members are unchanged. New members get ids above
    `last_id`, which is required if `history` is only a subset of the full table.
    """
    last_id = get_max_id(history, id_column) if last_id is None else last_id
    existing_member_versions = deduplicate_by_max(
        new_versions.filter(F.isnotnull(id_column)), [id_column, "start_dt"], [name]
    )
    new_member_versions = deduplicate_by_max(
        new_versions.filter(F.isnull(id_column)), [*keys, "start_dt"], [name]
    )
    inserts = union_by_name(
        [
            existing_member_versions,
            with_surrogate_ids(new_member_versions, keys, id_column, last_id),
        ]
    )
    affected_ids = new_versions.select(id_column).distinct()
    rebuilt = union_by_name(
        [
            join_on(history, affected_ids, [id_column], "semi"),
            inserts.selectExpr("*", "'I' AS action"),
        ]
    )
    action_sql = f"coalesce(action, if(end_dt <=> {_END_DATE_SQL} AND is_active <=> {_IS_ACTIVE_SQL}, 'N', 'U'))"
    rebuilt = _with_validity_periods(
        _with_next_start(rebuilt, [id_column]).withColumn("action", F.expr(action_sql))
    )
    return union_by_name(
        [
            join_on(history, affected_ids, [id_column], "anti").selectExpr(
                "*", "'N' AS action"
            ),
            rebuilt,
        ]
    )


def backdate_first_version(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Backdate each key's first version so that it covers all earlier dates."""
    is_first = (
        f"start_dt = min(start_dt) OVER (PARTITION BY {format_column_list(keys)})"
    )
    return versions.withColumn(
        "start_dt", F.expr(f"if({is_first}, DATE '{date.min}', start_dt)")
    )


def find_period_violations(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Validate each key's validity periods and active flags, returning one row per version and failed check."""
    checks = {
        "inverted": "end_dt < start_dt",
        "overlap": "end_dt >= next_start_dt",
        "gap": "datediff(next_start_dt, end_dt) > 1",
        "not_open": f"next_start_dt IS NULL AND end_dt != {_OPEN_END_SQL}",
        "wrong_flag": f"NOT (is_active <=> {_IS_ACTIVE_SQL})",
    }
    violations_sql = ", ".join(
        f"if({condition}, '{check_name}', NULL)"
        for check_name, condition in checks.items()
    )
    return (
        _with_next_start(versions, keys)
        .selectExpr(
            *map(quoted, keys),
            "start_dt",
            f"explode(array({violations_sql})) AS problem",
            "end_dt",
            "next_start_dt",
        )
        .filter("problem IS NOT NULL")
    )


def resolve_overlapping_periods(
    versions: DataFrame, key: str, version_id: str, start_date: date, end_date: date
) -> DataFrame:
    """Split overlapping or duplicate versions into disjoint periods, each with a single `version_id`.

    Overlaps are resolved by latest start date, then highest id. Resolving them in the dimension
    prevents joins from duplicating fact rows. Periods are clipped to the given date range, so the
    number of boundaries and periods per key is bounded by the length of that range.
    """
    clipped = versions.selectExpr(
        quoted(key),
        f"struct(start_dt, {quoted(version_id)} AS id) AS claim",
        f"greatest(start_dt, DATE '{start_date}') AS opens",
        f"date_add(least(end_dt, DATE '{end_date}'), 1) AS closes",
    ).filter("opens < closes")
    boundaries = clipped.groupBy(key).agg(
        F.expr(
            "sort_array(array_union(collect_set(opens), collect_set(closes))) AS borders"
        )
    )
    covered_positions = "sequence(int(array_position(borders, opens)), int(array_position(borders, closes)) - 1)"
    return (
        lookup(clipped, boundaries, [key])
        .selectExpr(
            quoted(key), "claim", "borders", f"explode({covered_positions}) AS place"
        )
        .groupBy(
            key,
            F.expr("borders[place - 1] AS start_dt"),
            F.expr("date_sub(borders[place], 1) AS end_dt"),
        )
        .agg(F.expr(f"max(claim).id AS {quoted(version_id)}"))
    )


def point_in_time_lookup(
    versions: DataFrame, keys: Sequence[str], date_column: str, how: str = "left"
) -> Lookup:
    """Build a lookup for the version valid on `date_column`, as an equi-join on the keys with a range predicate."""
    return Lookup(
        versions,
        keys,
        how,
        condition=f"{quoted(date_column)} BETWEEN start_dt AND end_dt",
    )


class BinnedVersions:
    """Versions binned by date, so that a point-in-time join compares each row only with the versions in its bin.

    Joining on the keys alone compares each row with every version of its key. For keys with more than BIN_DAYS
    versions, each version is replicated to every bin it overlaps and the bin is added to the join key, which also
    spreads the key's rows across tasks. Bins span a key's earliest end date to its latest start date. Dates outside
    that range are clamped to the outer bins, so open-ended periods add no cost. Other keys have a single bin.
    """

    def __init__(self, versions: DataFrame, keys: Sequence[str]):
        self.keys = keys
        bounds = F.expr(f"min({_date_bin('end_dt')}) AS first_bin"), F.expr(
            f"max({_date_bin('start_dt')}) AS last_bin"
        )
        key_stats = versions.groupBy(*keys).agg(*bounds, F.expr("count(*) AS versions"))
        self._spans, metrics = materialize_with_metrics(
            key_stats.filter(f"versions > {BIN_DAYS}").drop("versions")
        )
        self._any_binned = metrics["rows"] > 0
        self.versions = versions
        if self._any_binned:
            bin_sql = f"explode(sequence({_clamped_date_bin('start_dt')}, {_clamped_date_bin('end_dt')}))"
            self.versions = materialize(self._with_bins(versions, bin_sql))

    def lookup_for(
        self, df: DataFrame, date_column: str, how: str = "left"
    ) -> tuple[DataFrame, Lookup]:
        """Return `df`, with `day_bin` added if any key is binned, and a lookup for the version valid on `date_column`."""
        if not self._any_binned:
            return df, point_in_time_lookup(self.versions, self.keys, date_column, how)
        return self._with_bins(
            df, _clamped_date_bin(date_column)
        ), point_in_time_lookup(
            self.versions, [*self.keys, "day_bin"], date_column, how
        )

    def _with_bins(self, df: DataFrame, bin_sql: str) -> DataFrame:
        return lookup(df, self._spans, self.keys).selectExpr(
            *map(quoted, df.columns), f"{bin_sql} AS day_bin"
        )


def _date_bin(date_column: str) -> str:
    return f"unix_date({quoted(date_column)}) div {BIN_DAYS}"


def _clamped_date_bin(date_column: str) -> str:
    return f"if(first_bin IS NULL, 0, least(greatest({_date_bin(date_column)}, first_bin), last_bin))"
