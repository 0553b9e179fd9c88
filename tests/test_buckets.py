"""Tests for bucketed joins against the compacted customers table."""

import re
from datetime import date

import pytest

from tests.feed_lines import make_unified_lines
from tests.support import to_multiset, final_plan, session_settings
from tillhouse import Warehouse
from tillhouse.operators.joins import Lookup, lookup_all
from tillhouse.plans.entities import CUSTOMERS
from tillhouse.plans.run import LoadRun
from tillhouse.plans.sales import build_normalised_sales
from tillhouse.sources.compaction import UNPARTITIONED, compact


def merge(warehouse, start_id, end_id, phone):
    customers_df = warehouse.spark.range(start_id, end_id).selectExpr(
        "'online' AS origin", "string(id) AS src_id"
    )
    CUSTOMERS.merge(
        LoadRun(warehouse, date(2024, 4, 1)),
        customers_df.selectExpr("*", f"'{phone}' AS customer_phone_num"),
    )


def operators_between_scan_and_join(plan):
    """Return the plan operators between the bucketed scan and the left join above it."""
    nodes = [
        re.match(r"([ :+-]*)(?:\*\(\d+\) )?(.*)", line).groups()
        for line in plan.splitlines()
    ]
    scan_index = next(
        index for index, (_, node) in enumerate(nodes) if "Bucketed: true" in node
    )
    depth, operators = len(nodes[scan_index][0]), []
    for indent, node in reversed(nodes[:scan_index]):
        if len(indent) < depth:
            if "LeftOuter" in node:
                return operators
            depth = len(indent)
            operators = [*operators, node.split()[0]]


@pytest.fixture
def compacted(spark, warehouse, as_on_large_data):
    merge(warehouse, 0, 300, "old")
    assert [compact(CUSTOMERS.table(warehouse)) for _ in range(2)] == [
        {UNPARTITIONED},
        set(),
    ]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield Warehouse(spark, warehouse.folder.path)


@pytest.mark.parametrize("changed_since", [False, True])
def test_bucketed_lookup_avoids_customer_shuffle_and_hot_key_skew(
    spark, compacted, changed_since
):
    phones_by_id = dict.fromkeys(range(300), "old")
    if changed_since:
        merge(compacted, 290, 310, "new")
        phones_by_id |= dict.fromkeys(range(290, 310), "new")
    sales_df = spark.range(0, 9000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, string(id div 3 % 400), NULL) AS src_id"
    )
    customers_df = CUSTOMERS.read(compacted).select("src_id", "customer_phone_num")
    joined_df = lookup_all(sales_df, [Lookup(customers_df, ["src_id"], bucketed=True)])

    expected = [
        (sale_id, None if sale_id % 3 else phones_by_id.get(sale_id // 3 % 400))
        for sale_id in range(9000)
    ]
    assert to_multiset(joined_df, "id", "customer_phone_num") == to_multiset(expected)
    assert "Exchange" not in operators_between_scan_and_join(final_plan(joined_df))
    assert (
        max(to_multiset(joined_df.selectExpr("spark_partition_id()")).values()) < 1000
    )
    assert spark.sql("SHOW TABLES LIKE 'tillhouse_*'").collect() == []


def test_sales_load_uses_bucketed_customer_join(spark, compacted):
    sales_df = build_normalised_sales(
        make_unified_lines(spark, [{}] * 20, [{}, {"customer_src_id": "stranger"}]),
        compacted,
    )
    assert "Exchange" not in operators_between_scan_and_join(final_plan(sales_df))
    (known_customer_id,) = (
        CUSTOMERS.read(compacted).filter("src_id = '40'").select("customer_id").first()
    )
    assert sorted(row.customer_id for row in sales_df.collect()) == [
        -1,
        -1,
        known_customer_id,
    ]
