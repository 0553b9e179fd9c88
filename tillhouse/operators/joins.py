"""Skew-aware lookup joins.

A lookup table is broadcast only if it is within the session's `autoBroadcastJoinThreshold`; otherwise
a shuffle join is used. If the input is a plain table scan, one pass over its join keys detects hot
keys, and each is salted across partitions in proportion to its frequency. The output of a join or an
aggregation is never computed just to detect skew: adaptive query execution (AQE) measures its shuffle
and splits skewed partitions. No lookup copies a whole table. Workloads whose tables are all of
a similar size can set a stricter broadcast threshold with `among_peers`.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.sources.parquet import estimate_size_bytes, is_scan
from tillhouse.sources.scratch import materialize

# Keys above this fraction of the rows are salted. Milder skew is left to AQE.
HOT_KEY_SHARE = 0.005

# Tracking this many keys bounds the sketch's overcount at a third of HOT_KEY_SHARE.
_MAX_TRACKED_KEYS = 1500

# Salt buckets can hash to the same partition, so size them to fit several per partition.
_PARTS_PER_PARTITION = 4

# Inside `among_peers`, a table is broadcast only if it is tiny or BROADCAST_GAIN times smaller than the largest.
TINY_BYTES, BROADCAST_GAIN = 1 << 19, 32

_shared_broadcast_limit: ContextVar[int | None] = ContextVar(
    "broadcast limit among peers", default=None
)


@dataclass(frozen=True)
class Lookup:
    """Join specification for a lookup table with few rows per key. The join keys `on` must exist on both sides.

    `how` is 'left', 'inner', 'semi' or 'anti'. `condition` is an additional SQL join predicate.
    `bucketed` indicates that the table is bucketed by the join key, so it does not need to be shuffled.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    nulls_match: bool = False
    condition: str | None = None
    bucketed: bool = False

    def join(self, rows: DataFrame) -> DataFrame:
        return join_on(
            rows, self.table, self.on, self.how, self.nulls_match, self.condition
        )


@contextmanager
def among_peers(largest_bytes: int) -> Iterator[None]:
    """Limit broadcasts in joins built in this context to tables that are small relative to the largest input.

    A broadcast collects its table on the driver, uncompressed, once per job. That is only worthwhile
    if it avoids shuffling a much larger table.
    """
    token = _shared_broadcast_limit.set(
        max(largest_bytes // BROADCAST_GAIN, TINY_BYTES)
        if largest_bytes > TINY_BYTES
        else None
    )
    try:
        yield
    finally:
        _shared_broadcast_limit.reset(token)


def fits_broadcast(table: DataFrame) -> bool:
    """Check that the table's estimated size is within the session's broadcast threshold and any `among_peers` limit."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= min(
        threshold, _shared_broadcast_limit.get() or threshold
    )


def join_on(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool = False,
    condition: str | None = None,
) -> DataFrame:
    """Equi-join two DataFrames without skew handling, keeping the join key columns from `rows`."""
    right_aliases = {name: f"_their_{name}" for name in on}
    equality_op = "<=>" if nulls_match else "="
    predicates = [
        f"{quoted(name)} {equality_op} {quoted(alias)}"
        for name, alias in right_aliases.items()
    ]
    join_condition = " AND ".join(
        [*predicates, f"({condition})"] if condition else predicates
    )
    if _shared_broadcast_limit.get() and not fits_broadcast(table):
        # Force a sort-merge join, or Spark would still broadcast the table under the session threshold.
        table = table.hint("merge")
    joined = rows.join(
        table.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    )
    return joined if how in ("semi", "anti") else joined.drop(*right_aliases.values())


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    condition: str | None = None,
) -> DataFrame:
    """Join one lookup table to rows whose keys may be skewed."""
    return lookup_all(rows, [Lookup(table, on, how, nulls_match, condition)])


def lookup_all(rows: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Star-join `rows` to several lookup tables, detecting the hot keys for all of them in one pass."""
    broadcast_lookups, shuffle_lookups = [], []
    for spec in sorted(lookups, key=lambda one: not one.bucketed):
        (broadcast_lookups if fits_broadcast(spec.table) else shuffle_lookups).append(
            spec
        )
    salts = [{}] * len(shuffle_lookups)
    if shuffle_lookups and is_scan(rows):
        if fits_broadcast(rows):
            shuffle_lookups = [_prune_lookup(spec, rows) for spec in shuffle_lookups]
        else:
            salts = _salts_by_key(rows, shuffle_lookups)
    # Run the shuffle joins first, while the rows are still narrow.
    for spec, hot_keys in zip(shuffle_lookups, salts):
        skew_join = _split_join if spec.bucketed else _salted_join
        rows = skew_join(rows, spec, hot_keys) if hot_keys else spec.join(rows)
    for spec in broadcast_lookups:
        rows = replace(spec, table=F.broadcast(spec.table)).join(rows)
    return rows


def _prune_lookup(one: Lookup, small_df: DataFrame) -> Lookup:
    """Prune the lookup table to the keys of a small input, such as a micro-batch, to reduce the shuffle."""
    keys = F.broadcast(small_df.select(*one.on))
    return replace(one, table=join_on(one.table, keys, one.on, "semi", one.nulls_match))


def _key_hash(on: Sequence[str]) -> str:
    # Cast to string so that both sides hash identically even if their key types differ in width.
    return f"xxhash64({', '.join(f'string({quoted(name)})' for name in on)})"


def _salts_by_key(rows: DataFrame, lookups: Sequence[Lookup]) -> list[dict[int, int]]:
    """Return a mapping from hot key hash to number of salt buckets for each lookup."""
    sketches = [
        f"approx_top_k({_key_hash(spec.on)}, {round(1 / HOT_KEY_SHARE)}, {_MAX_TRACKED_KEYS})"
        for spec in lookups
    ]
    total_rows, *top_key_counts = rows.selectExpr("count(*)", *sketches).first()
    rows_per_salt = ceil(
        total_rows
        / (
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            * _PARTS_PER_PARTITION
        )
    )
    hot_threshold = max(total_rows * HOT_KEY_SHARE, rows_per_salt)
    return [
        {
            key: ceil(count / rows_per_salt)
            for key, count in counts
            if count > hot_threshold
        }
        for counts in top_key_counts
    ]


def _salted_join(rows: DataFrame, one: Lookup, salts: Mapping[int, int]) -> DataFrame:
    map_entries = ", ".join(
        f"{key}L, {salt_count}" for key, salt_count in salts.items()
    )
    salt_count_sql = (
        f"coalesce(try_element_at(map({map_entries}), {_key_hash(one.on)}), 1)"
    )
    # Unlike a random salt, the partition id is stable across task retries.
    salted = rows.withColumn(
        "_salt", F.expr(f"spark_partition_id() % {salt_count_sql}")
    )
    replicated = one.table.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {salt_count_sql} - 1))")
    )
    return (
        replace(one, table=replicated, on=[*one.on, "_salt"]).join(salted).drop("_salt")
    )


def _split_join(rows: DataFrame, one: Lookup, hot: Collection[int]) -> DataFrame:
    """Broadcast-join the hot keys and join the rest normally, since salting would shuffle a bucketed table."""
    is_hot = f"{_key_hash(one.on)} IN ({', '.join(f'{key}L' for key in hot)})"
    hot_joined = replace(one, table=F.broadcast(one.table.filter(is_hot))).join(
        rows.filter(is_hot)
    )
    return one.join(rows.filter(f"NOT {is_hot}")).union(hot_joined)


def filter_by_keys(
    rows: DataFrame, on: Sequence[str], filter_keys: DataFrame
) -> DataFrame:
    """Return the rows whose SQL expressions `on` match a row of `filter_keys`, using a null-safe semi join.

    Unless the keys are known to be broadcastable, they are deduplicated and materialized first to get their size.
    """
    key_aliases = [f"_wanted_{index}" for index in range(len(on))]
    keys = filter_keys.toDF(*key_aliases)
    keys = keys if fits_broadcast(keys) else materialize(keys.distinct())
    keyed = rows.selectExpr(
        "*", *[f"{expr} AS {alias}" for expr, alias in zip(on, key_aliases)]
    )
    return lookup(keyed, keys, key_aliases, "semi", nulls_match=True).drop(*key_aliases)


def prune_for_join(
    table: DataFrame, on: Sequence[str], filter_keys: DataFrame
) -> DataFrame:
    """Return the whole table if it can be broadcast; otherwise materialize only the rows matching `filter_keys`."""
    return (
        table
        if fits_broadcast(table)
        else materialize(filter_by_keys(table, on, filter_keys))
    )


def filter_to_max_per_key(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the rows with the maximum value of `column` for each key, including ties."""
    max_per_key = rows.groupBy(*keys).agg(F.max(column).alias(column))
    return lookup(rows, max_per_key, [*keys, column], "semi", nulls_match=True)
