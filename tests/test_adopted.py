"""Tests for merging into existing tables loaded by another system."""

import pytest

from tests.support import to_multiset, table
from tillhouse.plans import adopted, dimensions, entities
from tillhouse.plans.merged import merge_action_sql
from tillhouse.plans.run import Changes, LoadRun
from tillhouse.queries.replay import FINAL_RUN_DATE, run_on_existing_tables
from tillhouse.sources.feeds import OFFLINE, ONLINE, read_lines
from tillhouse.sources.parquet import read_table


def customer_rows(spark, data_dir, stored):
    return adopted.build_customer_updates(
        read_lines(spark, data_dir, [ONLINE]),
        read_table(spark, data_dir, "core_addresses"),
    )


def product_rows(spark, data_dir, stored):
    return adopted.build_version_candidates(
        read_lines(spark, data_dir, [OFFLINE]), stored
    )


def dimension_rows(spark, data_dir, stored):
    return adopted.build_dimension_versions(
        read_table(spark, data_dir, "core_products"), stored
    )


MERGE_ROW_BUILDERS = {
    entities.CUSTOMERS: customer_rows,
    entities.PRODUCTS: product_rows,
    dimensions.PRODUCTS: dimension_rows,
}


@pytest.mark.parametrize("target", MERGE_ROW_BUILDERS, ids=lambda target: target.name)
def test_merge_is_logged_preserves_insert_dates_and_is_idempotent(
    spark, data_dir, target
):
    def merge(run):
        return target.merge(
            run,
            MERGE_ROW_BUILDERS[target](
                spark, data_dir, target.table(run.warehouse).read()
            ),
        )

    first_run = run_on_existing_tables(spark, data_dir, target)
    merge(first_run)
    merged_df = target.read(first_run.warehouse).selectExpr(
        "ta_insert_dt", "ta_update_dt", f"{merge_action_sql(first_run)} AS action"
    )
    rows_by_action = {action: [] for action in "IUN"}
    for row in merged_df.collect():
        rows_by_action[row.action].append(row)
    inserted, updated, unchanged = rows_by_action.values()
    assert (
        {row.ta_insert_dt for row in inserted}
        == {row.ta_update_dt for row in inserted + updated}
        == {FINAL_RUN_DATE}
    )
    assert to_multiset([row[:1] for row in updated + unchanged]) == to_multiset(
        read_table(spark, data_dir, target.name), "ta_insert_dt"
    )

    assert merge(LoadRun(first_run.warehouse, FINAL_RUN_DATE)) == Changes()
    log_entries = to_multiset(
        first_run.warehouse.log(), "run_no", "rows_inserted", "rows_updated"
    )
    assert log_entries == to_multiset([(1, len(inserted), len(updated)), (2, 0, 0)])


def test_existing_sales_channels_are_matched_case_insensitively(
    spark, warehouse, tmp_path
):
    external_path = str(tmp_path / "channels")
    table(
        spark, "sales_channel_id bigint; sales_channel_name string", [(1, "OFFLINE")]
    ).write.parquet(external_path)
    entities.SALES_CHANNELS.table(warehouse).adopt(external_path)
    LoadRun(warehouse, FINAL_RUN_DATE).load(entities.SALES_CHANNELS)
    assert to_multiset(
        entities.SALES_CHANNELS.read(warehouse), "sales_channel_name"
    ) == to_multiset([("OFFLINE",), ("online",)])
