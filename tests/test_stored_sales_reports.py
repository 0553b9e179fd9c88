"""Test reports over stored sales against hand-calculated results. All sales data is synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import to_multiset
from tillhouse.cli import main
from tillhouse.conventions import OPEN_END_DATE
from tillhouse.queries import reports

SUNDAY = date(2023, 3, 5)
MONDAY = date(2023, 3, 6)
LONG_AGO = date(2021, 1, 1)

# Columns: date, time, product, customer, promotion, channel, unit cost, quantity and amount.
SALES = [
    (SUNDAY, "10:00:00", 1, 1, 1, 2, Decimal("3.00"), 2, Decimal("10.00")),
    (SUNDAY, "10:00:00", 1, 1, 1, 2, Decimal("3.00"), 2, Decimal("10.00")),
    (date(2023, 3, 12), "10:59:59", 1, 2, 1, 2, Decimal("4.00"), 1, Decimal("30.00")),
    (MONDAY, "time", 2, -1, 2, 1, Decimal("5.00"), 1, Decimal("0.00")),
    (MONDAY, "00:30:00", 2, -1, -1, 1, Decimal("1.00"), -1, Decimal("-4.00")),
    (date(2021, 12, 5), "23:00:00", 9, 3, 7, 2, None, 1, None),
    (date(2024, 3, 1), "10:00:00", 1, -1, -1, 1, Decimal("1.00"), 1, Decimal("2.00")),
]
TABLES = {
    "core_sales": (
        "event_dt sales_time product_id customer_id promo_id sales_channel_id unit_cost_dollar_amount sales_quantity "
        "sales_dollar_amount supplier_id employee_id store_id payment_method_id",
        [(*sale, 1, 1, 1, 1) for sale in SALES],
    ),
    "star_products": (
        "product_surr_id product_id start_dt end_dt prod_category_name prod_subcategory_name",
        [
            (10, 1, LONG_AGO, SUNDAY, "Pain", "Gel"),
            (11, 1, MONDAY, OPEN_END_DATE, "Skin", "Gel"),
            (20, 2, LONG_AGO, OPEN_END_DATE, "Pain", ""),
        ],
    ),
    "core_promotions": (
        "promo_id promo_name promo_discount",
        [(-1, "n.a.", -1), (1, "Half", 50), (2, "Free", 100)],
    ),
    "core_customers": ("customer_id customer_address_id", [(1, 1), (2, 2), (3, 99)]),
    "core_addresses": (
        "address_id address_descr zip_code city_id",
        [(1, "ELM", "1", 1), (2, "OAK", "2", 2)],
    ),
    "core_cities": ("city_id city_name state_id", [(1, "Salem", 1), (2, "Bend", 1)]),
    "core_states": ("state_id state_name", [(1, "Oregon")]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("stored")
    for name, (columns, rows) in TABLES.items():
        pq.write_table(
            pa.table(list(zip(*rows)), columns.split()), path / f"{name}.parquet"
        )
    return str(path)


def test_profit_by_product_hierarchy(spark, folder):
    assert to_multiset(
        reports.profit_by_product_hierarchy(spark, folder)
    ) == to_multiset(
        [
            ("subcategory", "Pain", "Gel", 1, 2, 10, 6, 4),
            ("subcategory", "Pain", "", 2, 0, -4, 4, -8),
            ("subcategory", "Skin", "Gel", 1, 1, 30, 4, 26),
            ("subcategory", "n.a.", "n.a.", 1, 1, None, None, None),
            ("category", "Pain", None, 3, 2, 6, 10, -4),
            ("category", "Skin", None, 1, 1, 30, 4, 26),
            ("category", "n.a.", None, 1, 1, None, None, None),
            ("total", None, None, 5, 4, 36, 14, 22),
        ]
    )


def test_later_run_date_includes_later_sales(spark, folder, tmp_path):
    cli_args = [
        "job",
        "reports.profit_by_product_hierarchy",
        "--tables",
        folder,
        "--output",
        f"{tmp_path}/out",
    ]
    assert main([*cli_args, "--run-date", "2024-02-01"]) == 0
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out").filter("grain = 'total'"),
        "fact_rows",
        "profit",
    ) == {(6, 23): 1}


def test_promotion_discount_report(spark, folder):
    assert to_multiset(reports.promotion_discount_report(spark, folder)) == to_multiset(
        [
            (1, 2, "Half", 50, 2, 3, 40, 40, 30, 0),
            (2, 1, "Free", 100, 1, 1, 0, None, -5, 1),
            (-1, 1, "n.a.", -1, 1, -1, -4, 0, -3, 0),
            (-1, 2, "n.a.", -1, 1, 1, None, None, None, 0),
        ]
    )


def test_sales_by_customer_geography(spark, folder):
    assert to_multiset(
        reports.sales_by_customer_geography(spark, folder)
    ) == to_multiset(
        [
            ("2023_03", "Oregon", "Salem", 1, 1, 10, 0.25),
            ("2023_03", "Oregon", "Bend", 1, 1, 30, 0.75),
            ("2021_12", "n.a.", "n.a.", 1, 1, None, None),
        ]
    )


def test_sales_by_weekday_and_hour(spark, folder):
    assert to_multiset(reports.sales_by_weekday_and_hour(spark, folder)) == to_multiset(
        [
            (2, 0, 10, "Sunday", 2, 2, 3, 40),
            (1, 1, 0, "Monday", 2, 1, 0, -4),
            (2, -1, 23, "n.a", 1, 1, 1, None),
        ]
    )


def test_sales_by_time_of_day(spark, folder):
    columns = (
        "time_of_day",
        "hour_12",
        "fact_rows",
        "quantity",
        "sales_amount",
        "profit",
    )
    rows = reports.sales_by_time_of_day(spark, folder).select(*columns).collect()
    assert len(rows) == 86_400 and ("12:00:01", "12 PM", 0, 0, None, None) in rows
    assert to_multiset([row for row in rows if row.fact_rows]) == to_multiset(
        [
            ("00:00:00", "12 AM", 1, 1, 0, -5),
            ("00:30:00", "12 AM", 1, -1, -4, -3),
            ("10:00:00", "10 AM", 2, 3, 12, 5),
            ("10:59:59", "10 AM", 1, 1, 30, 26),
            ("23:00:00", "11 PM", 1, 1, None, None),
        ]
    )


def test_daily_sales_calendar(spark, folder):
    columns = ("time_day_id", "day_name", "fact_rows", "quantity", "sales_amount")
    rows = sorted(
        reports.daily_sales_calendar(spark, folder).select(*columns).collect()
    )
    assert len(rows) == 852
    assert (rows[0], rows[-1]) == (
        (20211201, "Wednesday", 0, 0, None),
        (20240331, "Sunday", 0, 0, None),
    )
    assert [row for row in rows if row.fact_rows] == [
        (20211205, "Sunday", 1, 1, None),
        (20230305, "Sunday", 1, 2, 10),
        (20230306, "Monday", 2, 0, -4),
        (20230312, "Sunday", 1, 1, 30),
        (20240301, "Friday", 1, 1, 2),
    ]
