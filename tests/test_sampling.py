"""Tests for random operators: output structure, uniform sampling and reproducibility for a given seed."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import to_multiset, final_plan, table
from tillhouse import load_warehouse
from tillhouse.operators.sampling import (
    fan_out,
    repeat_rows,
    drop_count,
    drop_random_rows,
    with_row_seeds,
)
from tillhouse.plans.fact import FACT
from tillhouse.plans.sales import SALES
from tillhouse.queries import synthetic
from tillhouse.sources.feeds import OFFLINE, ONLINE, write_csv
from tillhouse.sources.parquet import read_table


def assert_uniform(samples, outcomes):
    counts = Counter(samples)
    probability = 1 / len(outcomes)
    expected = counts.total() * probability
    assert set(counts) <= set(outcomes)
    assert all(
        abs(counts[outcome] - expected)
        <= 5 * math.sqrt(expected * (1 - probability)) + 1
        for outcome in outcomes
    )


@pytest.fixture
def with_copies(spark):
    """Return a DataFrame in which a third of the rows are all-null duplicates."""
    return spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id % 200) AS kind", "if(id % 3 = 0, NULL, id) AS value"
    )


def test_duplicates_get_unique_seeds_independent_of_chunk_size(with_copies):
    seeded_rows = with_row_seeds(with_copies, 1).collect()
    assert len({row.row_seed for row in seeded_rows}) == 3000
    assert (
        to_multiset(with_row_seeds(with_copies, 1, copies_per_chunk=250))
        == to_multiset(with_row_seeds(with_copies, 1, 7))
        == to_multiset(seeded_rows)
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, seed: repeat_rows(df, 0, 3, seed),
        lambda df, seed: drop_random_rows(df, "kind", 5, 20, seed),
        lambda df, seed: fan_out(
            df.dropna(),
            ["value"],
            df.selectExpr("kind AS partner").distinct(),
            0,
            3,
            seed,
        ),
    ],
    ids=["repeat", "thin", "fan out"],
)
def test_output_depends_on_seed_not_row_order_or_partitioning(with_copies, operator):
    baseline = to_multiset(operator(with_copies, 1))
    assert (
        to_multiset(operator(with_copies.orderBy("kind").repartition(5), 1)) == baseline
    )
    assert to_multiset(operator(with_copies, 2)) != baseline


def test_drop_random_rows_drops_exact_count_unless_group_is_too_small(with_copies):
    sampled_df = drop_random_rows(with_copies, "kind", 5, 20, 1)
    assert "Partial" in final_plan(sampled_df).split("WindowGroupLimit")[-1]
    sampled_rows = sampled_df.collect()
    assert not to_multiset(sampled_rows) - to_multiset(with_copies)
    after = Counter(row.kind for row in sampled_rows)
    counts = (
        with_copies.groupBy("kind")
        .count()
        .withColumn("k", drop_count("kind", 5, 20, 1))
        .collect()
    )
    assert {(before > k) - (before < k) for _, before, k in counts} == {-1, 0, 1}
    assert all(
        after[kind] == (before - k if before >= k else before)
        for kind, before, k in counts
    )


def test_fan_out_samples_ordered_pairs_uniformly(spark):
    candidates_df = table(spark, "partner string", [(name,) for name in "abcd"])
    pairs_by_id = defaultdict(str)
    for row in (
        fan_out(spark.range(6000), ["id"], candidates_df, 2, 2, 1)
        .orderBy("unit_num")
        .collect()
    ):
        pairs_by_id[row.id] += row.partner
    assert_uniform(
        pairs_by_id.values(),
        [first + second for first in "abcd" for second in "abcd" if first != second],
    )


def test_fan_out_is_capped_at_candidate_count(spark):
    candidates_df = table(spark, "partner string", [("a",), ("b",)])
    assert to_multiset(
        fan_out(spark.range(5), ["id"], candidates_df, 3, 4, 1), "partner"
    ) == {("a",): 5, ("b",): 5}
    assert (
        fan_out(
            spark.range(5), ["id"], candidates_df.filter("partner = 'c'"), 1, 3, 1
        ).collect()
        == []
    )


def test_random_baskets(spark, data_dir, duck):
    rows = synthetic.random_fanout_join(spark, data_dir).collect()
    baskets = defaultdict(dict)
    for row in rows:
        baskets[row.customer_id][row.product_id] = row.unit_num
    assert to_multiset([(key,) for key in baskets]) == to_multiset(
        duck.sql(
            "SELECT customer_id FROM core_customers WHERE customer_id != -1"
        ).fetchall()
    )
    assert sum(map(len, baskets.values())) == len(rows)
    assert all(
        sorted(basket.values()) == list(range(1, len(basket) + 1))
        for basket in baskets.values()
    )
    assert_uniform(map(len, baskets.values()), [1, 2, 3])
    assert_uniform([row.quantity for row in rows], [1, 2, 3])
    assert_uniform(
        [(row.sale_date.year, (row.sale_date.month - 1) // 3) for row in rows],
        [(2023, quarter) for quarter in range(4)],
    )
    products = duck.sql(
        "SELECT DISTINCT product_id FROM core_products WHERE product_id != -1"
    ).fetchall()
    assert_uniform([(row.product_id,) for row in rows], products)


@pytest.fixture(scope="module")
def generated_feed(spark, data_dir):
    return synthetic.generate_sales_feed(spark, data_dir)


def test_generated_receipts(generated_feed, duck):
    receipts = defaultdict(list)
    for line in ONLINE.rename(generated_feed).collect():
        receipts[line.receipt].append(line)
    for lines in receipts.values():
        assert (
            len(
                {
                    (line.customer_src_id, line.sale_date, line.sale_time)
                    for line in lines
                }
            )
            == 1
        )
        assert len({line.product_src_id for line in lines}) == len(lines)
    receipts_per_customer = Counter(
        lines[0].customer_src_id for lines in receipts.values()
    )
    assert [(len(receipts_per_customer),)] == duck.sql(
        "SELECT count(*) FROM core_customers WHERE customer_id != -1"
    ).fetchall()
    assert_uniform(receipts_per_customer.values(), range(1, 11))
    assert_uniform(map(len, receipts.values()), [1, 2, 3])
    assert_uniform(
        [int(lines[0].sale_time[:2]) for lines in receipts.values()], range(8, 22)
    )


def test_generated_products_have_consistent_price_and_supplier(generated_feed):
    lines = ONLINE.rename(generated_feed).collect()
    products = {
        (line.product_src_id, line.unit_cost, line.unit_price, line.supplier_src_id)
        for line in lines
    }
    assert len(products) == len({line.product_src_id for line in lines})
    assert all(1 <= Decimal(cost) < Decimal(price) for _, cost, price, _ in products)
    for line in lines:
        discount = int(line.discount or 0)
        expected_amount = (
            Decimal(line.unit_price)
            * int(line.quantity)
            * (100 - discount if 0 <= discount <= 100 else 100)
            / 100
        )
        assert Decimal(line.amount) == expected_amount.quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_generated_feed_loads_into_warehouse_without_data_loss(
    generated_feed, warehouse, tmp_path
):
    offline_path = tmp_path / "shop.csv"
    online_path = tmp_path / "web"
    offline_path.write_text(",".join(OFFLINE.cells) + "\n")
    write_csv(generated_feed, str(online_path))
    load_warehouse(warehouse, str(offline_path), str(online_path), date(2024, 1, 1))
    totals = (
        "count(*)",
        "sum(int(quantity))",
        "sum(CAST(sales_amount AS decimal(18, 2)))",
    )
    assert to_multiset(FACT.read(warehouse).selectExpr(*totals)) == to_multiset(
        generated_feed.selectExpr(*totals)
    )
    assert (
        SALES.read(warehouse)
        .filter("-1 IN (customer_id, product_id, supplier_id, promo_id)")
        .isEmpty()
    )


def test_sales_are_repeated_one_to_three_times_uniformly(spark, data_dir):
    rows = synthetic.repeat_rows_randomly(spark, data_dir).collect()
    first, second, third = (
        to_multiset([row[:-1] for row in rows if row.copy_no == copy_no])
        for copy_no in (1, 2, 3)
    )
    assert (
        third
        <= second
        <= first
        == to_multiset(read_table(spark, data_dir, "core_sales"))
    )
    repeat_histogram = {
        1: first.total() - second.total(),
        2: second.total() - third.total(),
        3: len(rows) - first.total() - second.total(),
    }
    assert_uniform(repeat_histogram, [1, 2, 3])


def test_sales_are_downsampled_per_product(spark, data_dir, duck):
    rows = synthetic.thin_rows_per_value(spark, data_dir).collect()
    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        duck.sql("SELECT product_id, count(*) FROM core_sales GROUP BY 1").fetchall()
    )
    assert all(
        after == (before - k if before >= k else before) for _, before, k, after in rows
    )
    assert_uniform([row.k for row in rows], range(5, 21))
