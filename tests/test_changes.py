"""Tests that incremental loads build and write only changed rows and match a full load."""

from collections import Counter
from datetime import date

import pytest

from tests.feed_lines import make_unified_lines
from tests.support import to_multiset, final_plan, session_settings, table
from tillhouse import Warehouse
from tillhouse.operators import deltas
from tillhouse.operators.deltas import ChangeScope, Reference
from tillhouse.plans import customer_changes, dimensions, entities, maps, sightings
from tillhouse.plans.merged import MergedTable
from tillhouse.plans.run import Changes, DirectLineSource, LoadRun, resolve_dependencies
from tillhouse.queries.replay import run_on_existing_tables
from tillhouse.sources import parquet, scratch
from tillhouse.sources.feeds import ONLINE, read_lines
from tillhouse.sources.scratch import materialize

APRIL, MAY = date(2024, 4, 1), date(2024, 5, 1)
HIERARCHY = ChangeScope(
    references=[
        Reference("homes", "towns", {"town": "id"}),
        Reference("towns", "lands", {"land": "id"}),
    ]
)


@pytest.fixture
def built(monkeypatch):
    """Record the source row count of the latest merge into each table."""
    row_counts = {}
    original_merge = MergedTable._merge

    def merge_spy(target, run, source, marks):
        if target.reach and run.run_no > 1:
            row_counts[target.name] = source.count()
        return original_merge(target, run, source, marks)

    monkeypatch.setattr(MergedTable, "_merge", merge_spy)
    return row_counts


def test_changes_propagate_to_descendants_without_shuffling_tables(spark, monkeypatch):
    tables = {
        "homes": materialize(spark.range(100_000).selectExpr("id", "id div 2 AS town")),
        "towns": materialize(spark.range(50_000).selectExpr("id", "id div 2 AS land")),
        "lands": materialize(spark.range(25_000)),
    }
    change_filters = {"homes": "id IN (0, 99)", "towns": "id = 10", "lands": "id = 0"}
    changes = {
        name: materialize(tables[name].filter(change_filters[name]).coalesce(1))
        for name in tables
    }
    plans, original_write = [], parquet.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda df, path: plans.append(final_plan(df)) or original_write(df, path),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        affected_dfs = HIERARCHY.narrow(tables, changes)
    affected_ids = {
        name: sorted(row.id for row in df.collect())
        for name, df in affected_dfs.items()
    }
    assert affected_ids == {
        "homes": [0, 1, 2, 3, 20, 21, 99],
        "towns": [0, 1, 10, 49],
        "lands": [0, 5, 24],
    }
    assert plans and not any("SortMergeJoin" in plan for plan in plans)
    assert ChangeScope().narrow(tables, {"towns": changes["towns"]}) is None


def test_change_scope_includes_all_rows_of_affected_groups(spark, as_on_large_data):
    source_df = table(
        spark,
        "id int; name string",
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "f")],
    )
    tables = {
        "seen": source_df,
        "map": table(spark, "src int; member int", [(1, 10), (2, 10), (3, 30)]),
    }
    scope = ChangeScope(
        ["id"], [Reference("seen", "map", {"id": "src"}, together_by="member")]
    )
    affected_df = scope.narrow(
        tables, {"seen": source_df.filter("name IN ('a', 'e')")}
    )["seen"]
    assert to_multiset(affected_df, "name") == to_multiset(
        [(name,) for name in "abcef"]
    )


def test_address_change_rebuilds_only_affected_customers_and_stores(
    spark, warehouse, built
):
    targets = dimensions.CUSTOMERS, dimensions.STORES, maps.PRODUCTS
    addresses = [
        {"address_src_id": str(i % 20), "street": f"street {i % 20}"} for i in range(60)
    ]
    online = [
        address | {"customer_src_id": str(i)} for i, address in enumerate(addresses)
    ]
    offline = [
        address | {"store_src_id": str(i)} for i, address in enumerate(addresses[:20])
    ]
    LoadRun(
        warehouse, APRIL, DirectLineSource(make_unified_lines(spark, offline, online))
    ).load(*targets)
    changed_line = online[7] | {"street": "yew road", "sale_date": "2024-04-20"}
    run = LoadRun(
        warehouse,
        MAY,
        DirectLineSource(make_unified_lines(spark, online=[changed_line])),
    ).load(*targets)

    expected_updates = {
        "address_map": 1,
        "core_addresses": 1,
        "star_customers": 3,
        "star_stores": 1,
    }
    assert {
        name: changes.updated
        for name, changes in run.changes.items()
        if changes != Changes()
    } == expected_updates
    assert max(built.values()) == 3 and maps.PRODUCTS.name not in built
    tables = {
        target.name: target.table(warehouse) for target in resolve_dependencies(targets)
    }
    rows_written = {
        name: stored_table.receipt.row_count
        for name, stored_table in tables.items()
        if stored_table.version > 1
    }
    assert rows_written == expected_updates | {"seen_addresses": 1, "seen_customers": 1}
    for dimension in targets[:2]:
        rebuilt_df = dimension.build(*dimension.read_inputs(warehouse))
        columns = dimension.key_column, *dimension.tracked
        assert to_multiset(dimension.read(warehouse), *columns) == to_multiset(
            rebuilt_df, *columns
        )


def test_backfill_uses_full_rebuild_and_matches_incremental_load(
    spark, tmp_path, monkeypatch, built
):
    def make_customer_source(customer_ids, sale_date):
        customers = [
            {
                "customer_src_id": str(n),
                "address_src_id": str(n),
                "street": f"{sale_date} road {n}",
            }
            for n in customer_ids
        ]
        return DirectLineSource(
            make_unified_lines(
                spark,
                online=[
                    customer | {"sale_date": str(sale_date)} for customer in customers
                ],
            )
        )

    results, rows_built = [], []
    for rebuild_threshold in (deltas.SWEEPING_SHARE, 2):
        monkeypatch.setattr(deltas, "SWEEPING_SHARE", rebuild_threshold)
        warehouse = Warehouse(spark, str(tmp_path / str(rebuild_threshold)))
        LoadRun(warehouse, APRIL, make_customer_source(range(10), APRIL)).load(
            dimensions.CUSTOMERS
        )
        LoadRun(warehouse, MAY, make_customer_source(range(8, 18), MAY)).load(
            dimensions.CUSTOMERS
        )
        results.append(to_multiset(dimensions.CUSTOMERS.read(warehouse)))
        rows_built.append(built[dimensions.CUSTOMERS.name])
        assert dimensions.CUSTOMERS.table(warehouse).receipt.row_count == 10
    assert results[0] == results[1] and rows_built == [18, 10]
    written_fractions = map(
        sightings.CUSTOMERS.table(warehouse).share_written_after, range(3)
    )
    assert list(written_fractions) == [1, 0.5, 0]


def test_incremental_load_of_real_delivery_matches_full_rebuild(
    spark, data_dir, warehouse, built
):
    targets = dimensions.CUSTOMERS, entities.PRODUCTS
    lines_df = read_lines(spark, data_dir)
    is_online = lines_df.feed == ONLINE.name
    is_latest_delivery = is_online & (
        lines_df.delivered_on
        == lines_df.filter(is_online).selectExpr("max(delivered_on)").first()[0]
    )
    LoadRun(
        warehouse, APRIL, DirectLineSource(lines_df.filter(~is_latest_delivery))
    ).load(*targets)
    # Set the broadcast threshold between the delivery size and the table sizes to simulate a large warehouse.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "12000"}):
        run = LoadRun(
            warehouse, MAY, DirectLineSource(lines_df.filter(is_latest_delivery))
        ).load(*targets)
    for target in (
        maps.ADDRESSES,
        entities.ADDRESSES,
        entities.CUSTOMERS,
        dimensions.CUSTOMERS,
        maps.PRODUCTS,
    ):
        changes = run.changes[target.name]
        commit = target.table(warehouse).receipt
        assert (
            commit.row_count == changes.inserted + changes.updated <= built[target.name]
        )
        assert 0 < built[target.name] < target.read(warehouse).count() / 3
    assert (
        sightings.CUSTOMERS.table(warehouse).receipt.row_count
        <= lines_df.filter(is_latest_delivery).count()
    )

    rebuild_run = LoadRun(warehouse, MAY)
    for target in resolve_dependencies(targets):
        if isinstance(target, MergedTable) and target.reach:
            assert (
                target.merge(
                    rebuild_run,
                    target._build(rebuild_run, target.read_inputs(warehouse)),
                )
                == Changes()
            ), target.name


def test_merge_delivery_is_logged_preserves_ids_and_is_idempotent(spark, data_dir):
    dimension = customer_changes.DIMENSION
    initial_run = run_on_existing_tables(
        spark, data_dir, *dimension.inputs, run_date=APRIL
    )
    customer_changes.refresh_dimension(initial_run)
    warehouse = initial_run.warehouse
    initial_ids = to_multiset(
        dimension.read(warehouse), "customer_id", "customer_surr_id"
    )
    lines_df = ONLINE.align(parquet.read_table(spark, data_dir, "followup_feed"))
    changed_rows = customer_changes.merge_delivery(
        LoadRun(warehouse, MAY), lines_df
    ).collect()

    cause_counts = Counter(row.cause for row in changed_rows)
    assert (
        len(cause_counts) == 3
        and dimension.table(warehouse).receipt.row_count
        == len(changed_rows)
        < initial_ids.total() / 2
    )
    assert {
        (row.cause == "new", row.ta_insert_dt, row.ta_update_dt) for row in changed_rows
    } == {
        (True, MAY, MAY),
        (False, APRIL, MAY),
    }
    assert initial_ids < to_multiset(
        dimension.read(warehouse), "customer_id", "customer_surr_id"
    )
    assert (
        customer_changes.merge_delivery(LoadRun(warehouse, MAY), lines_df).collect()
        == []
    )
    log_df = warehouse.log().filter("run_no > 1")
    logged_counts = to_multiset(
        log_df.filter("layer_name = 'dimensions'"), "rows_inserted", "rows_updated"
    )
    assert log_df.count() == 6 and logged_counts == to_multiset(
        [(cause_counts["new"], len(changed_rows) - cause_counts["new"]), (0, 0)]
    )
