"""Tests for deduplicating rows and clustering monthly files in a single shuffle."""

import pytest

from tests.support import to_multiset, final_plan
from tillhouse.functions.dates import year_month
from tillhouse.sources import day_ranges
from tillhouse.sources.tables import cluster_by_day


@pytest.mark.parametrize(
    ("most_rows", "shuffles"),
    [(300, 1), (50, 2)],
    ids=["quiet hours", "a crowded hour"],
)
def test_only_skewed_hour_requires_second_shuffle(
    spark, monkeypatch, most_rows, shuffles
):
    monkeypatch.setattr(day_ranges, "MOST_ROWS", most_rows)
    df = spark.range(1000).selectExpr(
        "id", "nullif(id % 500, 7) AS key", "DATE '2024-01-30' + int(id % 5) AS day"
    )
    grouped_df = day_ranges.aggregate_by_day(
        df, "day", df.selectExpr("day", "id % 2"), ["key"], ["id"]
    )
    clustered_df = cluster_by_day(
        grouped_df.withColumn("year_month", year_month("day")), "day"
    )
    assert final_plan(clustered_df).count("- Exchange") == shuffles
    assert to_multiset(clustered_df, "id") == {
        (first_id,): 1 for first_id in range(500)
    }
