"""Helpers for building test feed records. All people, addresses and products are fictional."""

import csv
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.feeds import OFFLINE, ONLINE, union_feeds
from tillhouse.sources.literals import create_literal_df

DEFAULT_FIELD_VALUES = {
    "receipt": "R1",
    "sale_date": "2024-03-05",
    "sale_time": "10:00:00",
    "employee_src_id": "7",
    "employee_name": "ada lind",
    "employee_birth_date": "05/02/1993",
    "employee_phone": "1-555-000-0001",
    "employee_gender": "FEMALE",
    "employee_email": "Ada@staff.example",
    "job_title": "Cashier",
    "store_src_id": "3",
    "store_name": "corner chemist",
    "store_phone": "555 000 0002",
    "store_email": "shop@chain.example",
    "store_opening_date": "2010-01-01",
    "floor_space": "80.5",
    "payment_type": "card",
    "customer_src_id": "40",
    "customer_name": "bo ek",
    "customer_phone": "+1-555-000-0003",
    "customer_email": "bo@inbox.example",
    "customer_gender": "male",
    "customer_birth_date": "1980-01-01",
    "customer_signup_date": "2020-01-01",
    "address_src_id": "5",
    "city": "s diego",
    "state": "ca",
    "postal_code": "92101",
    "street": "elm str.",
    "promo_channel_src_id": "1",
    "promo_channel_name": "radio",
    "promo_category_src_id": "1",
    "promo_category_name": "seasonal",
    "promo_src_id": "1",
    "promo_name": "spring days",
    "discount": "20",
    "product_src_id": "1",
    "product_name": "kelmir 40mg tablet 10 pcs",
    "category_src_id": "1",
    "category_name": "pain relief",
    "subcategory": "analgesics",
    "brand_src_id": "1",
    "brand_name": "norva",
    "supplier_src_id": "1",
    "supplier_name": "delta supply",
    "unit_cost": "3.00",
    "unit_price": "5.00",
    "quantity": "2",
    "amount": "8.00",
}


def cells(feed, overrides):
    """Build a feed record from the default values and `overrides`, which is keyed by canonical field name."""
    return {
        column: (DEFAULT_FIELD_VALUES | overrides).get(canonical_name)
        for column, canonical_name in feed.meanings.items()
    }


def make_raw_lines(spark, feed, lines):
    rows = [
        cells(feed, overrides)
        | {"delivered_on": overrides.get("delivered_on", "2024-04-01")}
        for overrides in lines
    ]
    return create_literal_df(
        spark, rows, dict.fromkeys(feed.cells, "string") | {"delivered_on": "date"}
    )


def make_unified_lines(spark, offline=(), online=()):
    return union_feeds(
        {
            OFFLINE: make_raw_lines(spark, OFFLINE, offline),
            ONLINE: make_raw_lines(spark, ONLINE, online),
        }
    )


def write_feed_csv(root, feed, delivery_date, lines):
    """Put a CSV file into `<root>/<feed>/delivered_on=<day>/` and return the feed's folder."""
    partition_dir = Path(root) / feed.name / f"delivered_on={delivery_date}"
    partition_dir.mkdir(parents=True)
    with open(partition_dir / "lines [1].csv", "w", newline="") as file:
        writer = csv.DictWriter(file, feed.cells, quoting=csv.QUOTE_NOTNULL)
        writer.writeheader()
        writer.writerows(cells(feed, overrides) for overrides in lines)
    return str(partition_dir.parent)


def write_parquet_tables(output_dir, offline=(), online=(), followup=()):
    """Write the lines as Parquet input tables for the built-in jobs and return the output directory."""
    tables = {
        "offline": (OFFLINE, offline),
        "online": (ONLINE, online),
        "followup": (ONLINE, followup),
    }
    for name, (feed, lines) in tables.items():
        delivery_dates = [
            date.fromisoformat(overrides.get("delivered_on", "2024-04-01"))
            for overrides in lines
        ]
        rows = [
            cells(feed, overrides) | {"delivered_on": delivery_date}
            for overrides, delivery_date in zip(lines, delivery_dates)
        ]
        schema = pa.schema(
            dict.fromkeys(feed.cells, pa.string()) | {"delivered_on": pa.date32()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            Path(output_dir) / f"{name}_feed.parquet",
        )
    return str(output_dir)
