"""Tests for row counts per warehouse layer."""

from datetime import date

from tests.feed_lines import write_feed_csv
from tests.support import to_multiset, final_plan
from tillhouse import Warehouse
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.audit import count_rows_by_layer
from tillhouse.plans.load import STORED_LAYERS
from tillhouse.plans.run import LoadRun
from tillhouse.plans.staging import FeedStager
from tillhouse.sources.feeds import FEEDS


def test_unchanged_staged_lines_are_scanned_once_across_snapshots(
    spark, tmp_path, warehouse
):
    run_date, snapshots = date(2024, 4, 1), []
    for feed in FEEDS:
        LoadRun(warehouse, run_date).load(
            FeedStager(feed, write_feed_csv(tmp_path, feed, run_date, [{}] * 3))
        )
        snapshots.append(count_rows_by_layer(Warehouse(spark, warehouse.folder.path)))
    counts_df = union_by_name(snapshots)
    assert final_plan(counts_df).count("FileScan") == len(FEEDS)
    assert to_multiset(counts_df) == to_multiset(
        [("staging", 3), ("staging", 6), *[(layer, 0) for layer in STORED_LAYERS] * 2]
    )
