"""Tests for the write plans and Parquet layout of staging tables."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from tests.feed_lines import write_feed_csv
from tests.support import (
    to_multiset,
    capture_max_concurrent_writers,
    capture_write_plans,
)
from tillhouse.plans.run import LoadRun
from tillhouse.plans.staging import FeedStager, staged_table
from tillhouse.sources.feeds import OFFLINE, stream_files
from tillhouse.streaming.staging import start_staging


def test_dated_and_undated_lines_are_partitioned_without_sort(
    spark, tmp_path, warehouse, monkeypatch
):
    writer_limits = capture_max_concurrent_writers(monkeypatch)
    input_path = write_feed_csv(
        tmp_path, OFFLINE, date(2024, 4, 1), [{}, {"sale_date": None}, {}]
    )
    start_staging(
        stream_files(spark, input_path), OFFLINE, warehouse
    ).awaitTermination()
    assert warehouse.table(
        staged_table(OFFLINE)
    ).read().count() == 2 and writer_limits == [3]


def test_raw_columns_are_written_without_dictionary_encoding_or_statistics(
    tmp_path, warehouse
):
    run_date = date(2024, 4, 1)
    step = FeedStager(
        OFFLINE,
        write_feed_csv(tmp_path, OFFLINE, run_date, [{}] * 50 + [{"brand_name": None}]),
    )
    LoadRun(warehouse, run_date).load(step)
    (file,) = Path(step.table(warehouse).folder.path).rglob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    columns_with_stats = {
        column["path_in_schema"] for column in columns if column["is_stats_set"]
    }
    assert columns_with_stats == {"run_no", "event_time", "delivered_on", "load_no"}
    assert not any(column["has_dictionary_page"] for column in columns)
    filters = "brand_name IS NULL", "brand_name IS NOT NULL", "brand_name = 'norva'"
    assert [
        step.read(warehouse).filter(condition).count() for condition in filters
    ] == [1, 50, 50]


def test_lines_are_filtered_only_when_watermark_exists(
    tmp_path, warehouse, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    for run_date, lines in {
        date(2024, 4, 1): [{}],
        date(2024, 5, 1): [{}, {"sale_date": "2024-04-20"}],
    }.items():
        step = FeedStager(OFFLINE, write_feed_csv(tmp_path, OFFLINE, run_date, lines))
        LoadRun(warehouse, run_date).load(step)
    assert [
        plan.count("CollectMetrics") for path, plan in plans if f"/{step.name}/" in path
    ] == [1, 2]
    assert to_multiset(step.read(warehouse), "sale_day", "run_no") == to_multiset(
        [("2024-03-05", 1), ("2024-04-20", 2)]
    )
