"""Query plan tests for scans and shuffles, which determine job cost on large tables."""

import re

import pytest

from tests.support import final_plan, session_settings
from tillhouse.operators import joins
from tillhouse.plans import dimensions
from tillhouse.plans.fact import initial_load_window
from tillhouse.queries import operations, quality, reports
from tillhouse.queries.star import FACT_RUN_DATE, StoredSales
from tillhouse.sources.parquet import is_scan


@pytest.fixture
def plan_of(spark, as_on_large_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield final_plan


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_unified_feed_scans_prune_unused_columns(spark, data_dir, plan_of):
    assert get_scanned_columns(
        plan_of(quality.screen_product_hierarchy(spark, data_dir))
    ) == [
        {"prod_id", "prod_name", "class_name", "subclass"},
        {"medicine_id", "medicine", "category", "subcategory"},
    ]


def test_watermark_history_avoids_shuffle_join(spark, data_dir, plan_of):
    plan = plan_of(operations.feed_mark_history(spark, data_dir))
    assert "SortMergeJoin" not in plan and "SinglePartition" not in plan
    assert max(map(len, get_scanned_columns(plan))) == 3


def test_fact_load_pushes_down_date_filter_and_salts_large_dimensions(
    spark, data_dir, plan_of
):
    plan = plan_of(
        StoredSales(spark, data_dir).facts(initial_load_window(FACT_RUN_DATE))
    )
    assert "GreaterThanOrEqual(event_dt,2021-11-01)" in plan
    assert "Broadcast" not in plan and "Cartesian" not in plan
    assert {"product_id", "customer_id"} <= set(
        re.findall(r"SortMergeJoin \[(\w+)#\w+, _salt", plan)
    )


@pytest.mark.parametrize(
    "dimension",
    [dimensions.CUSTOMERS, dimensions.PRODUCTS],
    ids=lambda table: table.name,
)
def test_flattening_does_not_materialize_inputs_or_recompute_joins(
    dimension, warehouse, plan_of, monkeypatch
):
    for entity in dimension.inputs:
        entity.table(warehouse).create()
    inputs = dimension.read_inputs(warehouse)
    profiled_dfs, get_salts = [], joins._salts_by_key
    monkeypatch.setattr(
        joins,
        "_salts_by_key",
        lambda df, lookups: profiled_dfs.append(df) or get_salts(df, lookups),
    )
    flattened_df = dimension.build(*inputs)
    assert set(flattened_df.inputFiles()) == {
        path for df in inputs for path in df.inputFiles()
    }
    assert profiled_dfs and all(map(is_scan, profiled_dfs))
    assert plan_of(flattened_df).count("SortMergeJoin") == 3


def test_top_products_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(reports.top_products_across_channels(spark, data_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
    assert "Broadcast" not in plan and "SinglePartition" not in plan
