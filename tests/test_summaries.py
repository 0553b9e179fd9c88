"""Tests that summary-based checks and profiles match their full-scan equivalents."""

from datetime import date

import pytest

from tests.feed_lines import write_feed_csv
from tests.support import assert_matches_sql, to_multiset, final_plan
from tillhouse import Warehouse
from tillhouse.cli import main
from tillhouse.operators.integrity import (
    filter_to_mismatched_ranges,
    find_unmatched_keys,
)
from tillhouse.plans import profiling, running_profile
from tillhouse.plans.load import stage_feeds
from tillhouse.plans.run import LoadRun
from tillhouse.plans.staging import StagedLines
from tillhouse.queries import quality, quality_sql
from tillhouse.sources.feeds import FEEDS, split_by_feed


def test_matching_layers_reconcile_using_only_checksums(spark):
    ids = spark.range(-1, 200_000)
    unmatched = find_unmatched_keys(
        {"id": ids}, {"id": ids.filter("id >= 0").selectExpr("199999 - id")}
    )
    assert unmatched.collect() == [] and "Exchange" not in final_plan(unmatched)


def test_only_mismatched_ranges_are_compared_by_key(spark):
    ids = spark.range(200_000)
    core = ids.filter("id != 77").union(ids.filter("id < 50000").selectExpr("5L"))
    star = ids.filter("id NOT IN (3, 150000)").union(
        spark.range(2).selectExpr("bigint(-9e18)")
    )
    all_keys = core.selectExpr("id AS key_value", "true AS in_core").union(
        star.selectExpr("id", "false")
    )
    candidate_keys = (
        filter_to_mismatched_ranges(all_keys.selectExpr("'id' AS key_name", "*"))
        .select("key_value")
        .distinct()
    )
    assert 5 <= candidate_keys.count() < 12
    expected = [
        (3, "core_only", 1),
        (150_000, "core_only", 1),
        (77, "star_only", 1),
        (-9 * 10**18, "star_only", 2),
    ]
    assert to_multiset(
        find_unmatched_keys({"id": core}, {"id": star}).drop("key_name")
    ) == to_multiset(expected)


def test_incremental_profile_findings_match_full_profile(spark, warehouse, tmp_path):
    # Most findings only appear when the two deliveries are combined.
    later_line = {
        "sale_date": "2024-05-05",
        "quantity": "a few",
        "customer_phone": "12",
        "job_title": "Cook",
        "city": "nyc",
    }
    deliveries = {
        date(2024, 4, 1): [
            {},
            {
                "quantity": "two",
                "product_name": "b",
                "customer_phone": "12",
                "receipt": None,
            },
        ],
        date(2024, 6, 1): [
            later_line,
            later_line | {"product_name": "c", "receipt": None},
            {"sale_date": "2024-05-06"},
        ],
    }
    for day, lines in deliveries.items():
        LoadRun(warehouse, day, StagedLines(warehouse)).load(*running_profile.ALL)
        stage_feeds(
            warehouse,
            *[write_feed_csv(tmp_path, feed, day, lines) for feed in FEEDS],
            day,
        )
    assert (
        main(
            [
                "profile-staged",
                "--warehouse",
                warehouse.folder.path,
                "--findings",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )

    summaries = running_profile.COLUMNS.read(Warehouse(spark, warehouse.folder.path))
    assert to_multiset(summaries, "line_count") == {(2,): 88, (3,): 88}
    for name, (screen, _) in profiling.PROFILE_SCREENS.items():
        expected = to_multiset(screen(split_by_feed(StagedLines(warehouse).all())))
        assert (
            expected
            and to_multiset(spark.read.parquet(str(tmp_path / "out" / name)))
            == expected
        ), name


def test_merged_column_summaries_match_full_profile(spark, data_dir, duck):
    rows = quality.profile_columns_incremental(spark, data_dir).collect()
    assert_matches_sql(
        rows,
        duck,
        f"SELECT * EXCLUDE (distinct_values) FROM ({quality_sql.COLUMN_PROFILE})",
    )
    exact_distinct = {
        row[:2]: row[-1] for row in duck.sql(quality_sql.COLUMN_PROFILE).fetchall()
    }
    assert {row[:2]: row.approx_distinct for row in rows} == pytest.approx(
        exact_distinct, rel=0.04, abs=1
    )
