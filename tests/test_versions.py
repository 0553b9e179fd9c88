"""Tests for SCD Type 2 histories and point-in-time lookups."""

import random
from datetime import date, timedelta

from tests.support import to_multiset, table
from tillhouse.conventions import OPEN_END_DATE
from tillhouse.operators.joins import lookup_all
from tillhouse.operators.versions import (
    BIN_DAYS,
    BinnedVersions,
    merge_versions,
    build_history,
    resolve_overlapping_periods,
    find_period_violations,
    find_new_versions,
    point_in_time_lookup,
)

CANDIDATES_SCHEMA = "key string; name string; start_dt date"
HISTORY_SCHEMA = f"id bigint; {CANDIDATES_SCHEMA}; end_dt date; is_active string"


def day(number):
    return date(2024, 1, 1) + timedelta(days=number)


def test_history_is_gapless_and_breaks_ties_by_greatest_name(spark):
    candidates = table(
        spark,
        CANDIDATES_SCHEMA,
        [
            ("p", "c", day(9)),
            ("p", "a", day(0)),
            ("p", "b", day(0)),
            ("q", "a", day(3)),
        ],
    )
    assert to_multiset(
        build_history(candidates, ["key"], "name"),
        "key",
        "name",
        "start_dt",
        "end_dt",
        "is_active",
    ) == to_multiset(
        [
            ("p", "b", day(0), day(8), "N"),
            ("p", "c", day(9), OPEN_END_DATE, "Y"),
            ("q", "a", day(3), OPEN_END_DATE, "Y"),
        ]
    )


def test_late_version_is_inserted_between_existing_versions(spark):
    unchanged_row = (2, "q", "only", day(0), day(5), None)
    existing = table(
        spark,
        HISTORY_SCHEMA,
        [
            (1, "p", "first", day(0), day(19), "N"),
            (1, "p", "third", day(20), OPEN_END_DATE, "Y"),
            unchanged_row,
        ],
    )
    candidates = table(
        spark,
        CANDIDATES_SCHEMA,
        [
            ("p", "second", day(10)),
            ("p", "first", day(30)),
            ("q", "same start", day(0)),
            ("r", "old", day(1)),
            ("r", "new", day(2)),
        ],
    )
    merge_args = (["key"], "id", "name")
    merged = (
        merge_versions(
            existing, find_new_versions(existing, candidates, *merge_args), *merge_args
        )
        .select(*existing.columns, "action")
        .collect()
    )
    (new_id,) = {row.id for row in merged if row.key == "r"}
    assert new_id > 2
    assert to_multiset(merged) == to_multiset(
        [
            (1, "p", "first", day(0), day(9), "N", "U"),
            (1, "p", "second", day(10), day(19), "N", "I"),
            (1, "p", "third", day(20), OPEN_END_DATE, "Y", "N"),
            (*unchanged_row, "N"),
            (new_id, "r", "old", day(1), day(1), "N", "I"),
            (new_id, "r", "new", day(2), OPEN_END_DATE, "Y", "I"),
        ]
    )
    assert (
        find_new_versions(
            table(spark, HISTORY_SCHEMA, [row[:-1] for row in merged]),
            candidates,
            *merge_args,
        ).collect()
        == []
    )


def test_detects_validity_period_violations(spark):
    versions = [
        (1, day(0), day(10), "N"),
        (1, day(10), day(5), "y"),
        (1, day(20), day(30), None),
        (2, day(0), OPEN_END_DATE, "Y"),
    ]
    violations = find_period_violations(
        table(
            spark, "id bigint; start_dt date; end_dt date; is_active string", versions
        ),
        ["id"],
    )
    assert to_multiset(violations, "start_dt", "problem") == to_multiset(
        [
            (day(0), "overlap"),
            (day(10), "inverted"),
            (day(10), "gap"),
            (day(10), "wrong_flag"),
            (day(20), "not_open"),
            (day(20), "wrong_flag"),
        ]
    )


def test_point_in_time_lookup_matches_brute_force_search(spark, as_on_large_data):
    rng = random.Random(3)
    versions = []
    for version_id in range(300):
        start = rng.randrange(-10, 70)
        end = rng.choice([day(start + rng.randrange(-2, 12))] * 9 + [OPEN_END_DATE])
        versions.append(
            (rng.choice([0, rng.randrange(40)]), version_id, day(start), end)
        )
    lookup_keys = [(key, day(number)) for key in range(41) for number in range(60)]

    def brute_force_lookup(key, as_of):
        matches = [
            (start, version)
            for version_key, version, start, end in versions
            if version_key == key and start <= as_of <= end
        ]
        return max(matches, default=(None, None))[1]

    history = table(
        spark, "key int; version bigint; start_dt date; end_dt date", versions
    )
    lookup = point_in_time_lookup(
        resolve_overlapping_periods(history, "key", "version", day(0), day(59)),
        ["key"],
        "day",
    )
    actual = lookup_all(table(spark, "key int; day date", lookup_keys), [lookup])
    assert to_multiset(actual, "key", "day", "version") == to_multiset(
        [(key, as_of, brute_force_lookup(key, as_of)) for key, as_of in lookup_keys]
    )


def test_binned_lookup_matches_unbinned_and_limits_versions_per_bin(spark):
    starts = {
        1: [date.min, *map(day, range(999))],
        2: [day(0), day(500)],
        3: [day(40 * step) for step in range(20)],
    }
    ends = {
        key: [*(next_start - timedelta(key) for next_start in days[1:]), OPEN_END_DATE]
        for key, days in starts.items()
    }
    periods = [
        (key, *period) for key in starts for period in zip(starts[key], ends[key])
    ]
    versions = table(spark, "key bigint; start_dt date; end_dt date", periods)
    day_expr = f"if(id = 9, NULL, date_add(DATE '{day(-100)}', int(id div 4))) AS day"
    sales = spark.range(4800).selectExpr("id % 4 AS key", day_expr)

    binned = BinnedVersions(versions, ["key"])
    binned_sales, lookup = binned.lookup_for(sales, "day")
    expected = lookup_all(sales, [point_in_time_lookup(versions, ["key"], "day")])
    assert to_multiset(
        lookup_all(binned_sales, [lookup]), *expected.columns
    ) == to_multiset(expected)
    bin_counts = to_multiset(binned.versions, *lookup.on)
    assert (
        max(bin_counts.values()) == BIN_DAYS
        and bin_counts.total() < 1.1 * len(periods)
        and bin_counts[2, 0] == 2
    )
