"""Tests for shuffles and partitioning during line deduplication."""

from datetime import date

import pytest

from tests.support import to_multiset, capture_write_plans
from tillhouse.sources import day_ranges
from tillhouse.streaming import repeats
from tillhouse.streaming.batches import MicroBatch


@pytest.mark.parametrize(
    ("flood_copies", "shuffles"), [(1000, 1), (10, 2)], ids=["few copies", "a flood"]
)
def test_dedup_shuffles_twice_only_for_heavily_duplicated_lines(
    spark, warehouse, monkeypatch, flood_copies, shuffles
):
    monkeypatch.setattr(repeats, "FLOOD_COPIES", flood_copies)
    monkeypatch.setattr(day_ranges, "MOST_ROWS", 20)
    target = warehouse.table(repeats.dedup_table_spec("lines", {"cell": "string"}))
    plans = capture_write_plans(monkeypatch)
    for batch_id, max_value in enumerate((60, 100)):
        lines_df = spark.range(200).selectExpr(
            f"string(least(id, {max_value})) AS cell"
        )
        batch_df = lines_df.selectExpr(
            "*",
            "unhex(md5(cell)) AS line_hash",
            "DATE '2024-01-30' + int(cell) % 3 AS line_dt",
        )
        repeats.append_deduplicated(target, MicroBatch("lines", batch_id, batch_df))
    assert to_multiset(target.read(), "cell") == {
        (str(value),): 1 for value in range(101)
    }
    exchanges = [
        line for _, plan in plans for line in plan.splitlines() if "- Exchange" in line
    ]
    assert (
        sum("line_hash" not in line or "cell" in line for line in exchanges)
        == 2 * shuffles
    )


def test_repartition_splits_skewed_day_and_colocates_duplicates(spark, monkeypatch):
    monkeypatch.setattr(day_ranges, "MOST_ROWS", 500)
    df = spark.range(4000).selectExpr(
        "id div 2 AS key", "DATE '2024-01-01' + int(id >= 100) AS day"
    )
    repartitioned_df = day_ranges.repartition_by_day_range(
        df, "day", {date(2024, 1, 1): 100, date(2024, 1, 2): 3900}, ["key"]
    )
    partition_ids_df = repartitioned_df.selectExpr(
        "key", "spark_partition_id() AS task"
    )
    assert set(to_multiset(partition_ids_df).values()) == {2}
    assert (
        len(to_multiset(partition_ids_df, "task")) == 8
        and max(to_multiset(partition_ids_df, "task").values()) < 650
    )
