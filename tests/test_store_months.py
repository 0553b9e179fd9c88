"""Test the monthly store report against hand-calculated results on a small star schema."""

from decimal import Decimal

from tests.support import to_multiset
from tillhouse.plans import dimensions
from tillhouse.plans.fact import FACT
from tillhouse.plans.reports import store_months
from tillhouse.sources.literals import create_literal_df


def test_ties_share_rank_and_stores_without_floor_space_are_unranked(spark, warehouse):
    def write_table(target, columns, *rows):
        records = [
            {"year_month": "2024_03", **dict(zip(columns.split(), row))} for row in rows
        ]
        target.table(warehouse).replace(
            create_literal_df(spark, records, target.spec.columns)
        )

    write_table(
        dimensions.SALES_CHANNELS,
        "sales_channel_id sales_channel_name",
        (1, "offline"),
        (2, "online"),
    )
    write_table(
        dimensions.PAYMENT_METHODS,
        "payment_method_id payment_method_name",
        (1, "card"),
        (2, "cash"),
    )
    write_table(dimensions.EMPLOYEES, "employee_id", (-1,), (1,), (2,))
    stores = (
        (1, "a", "Ohio", 10),
        (2, "b", "Ohio", 20),
        (3, "c", "Ohio", 8),
        (4, "d", "Ohio", 0),
        (5, "e", "Utah", 3),
    )
    write_table(
        dimensions.STORES,
        "store_id src_id state_name floor_space",
        (-1, "n.a.", "n.a.", -1),
        *stores
    )
    store_sales = [
        (1, 1, 1, 1, 20),
        (1, 1, 2, 2, 10),
        (1, 2, -1, 1, 60),
        (1, 3, 1, 2, 1),
        (1, 4, 1, 1, 9),
        (1, 5, 1, 1, 1),
    ]
    unknown_store_sale = (1, -1, 1, 2, 7)
    online_sale = (2, -1, -1, 1, 500)
    write_table(
        FACT,
        "sales_channel_id store_id employee_id payment_method_id sales_amount",
        *store_sales,
        unknown_store_sale,
        online_sale
    )

    report_columns = (
        "store_key",
        "state_name",
        "employees",
        "sales_amount",
        "card_amount",
        "sales_per_floor_space",
        "state_rank",
    )
    assert to_multiset(store_months(warehouse), *report_columns) == to_multiset(
        [
            ("a", "Ohio", 2, 30, 20, 3, 1),
            ("b", "Ohio", 0, 60, 60, 3, 1),
            ("c", "Ohio", 1, 1, None, Decimal("0.13"), 3),
            ("d", "Ohio", 1, 9, 9, None, None),
            ("e", "Utah", 1, 1, 1, Decimal("0.33"), 1),
            (None, "n.a.", 1, 7, None, None, None),
        ]
    )
