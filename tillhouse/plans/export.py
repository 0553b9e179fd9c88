"""Export both feeds as one CSV dataset, for tools that need a single flat schema."""

from pyspark.sql import DataFrame

from tillhouse.sources.feeds import ONLINE, ONLINE_PAYMENT, read_csv, write_csv

# Maps each output column to its SQL expression over the unified lines.
EXPORT_COLUMNS = {
    "feed": "feed",
    "receipt": "receipt",
    "sale_date": "sale_date",
    "sale_time": "sale_time",
    "customer_key": "customer_key",
    "employee_key": "employee_key",
    "store_key": "store_key",
    "payment_type": f"if(feed = '{ONLINE.name}', '{ONLINE_PAYMENT}', payment_type)",
    "address_id": "address_src_id",
    "city": "city",
    "state": "state",
    "postal_code": "postal_code",
    "street": "street",
    "promotion_id": "promo_src_id",
    "promotion_name": "promo_name",
    "discount": "discount",
    "product_id": "product_src_id",
    "product_name": "product_name",
    "category_id": "category_src_id",
    "category_name": "category_name",
    "subcategory": "subcategory",
    "brand_id": "brand_src_id",
    "brand_name": "brand_name",
    "supplier_id": "supplier_src_id",
    "supplier_name": "supplier_name",
    "unit_cost": "unit_cost",
    "unit_price": "unit_price",
    "quantity": "quantity",
    "amount": "amount",
}


def export_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write unified lines to a new CSV directory with values unchanged, then read the export back and return it."""
    write_csv(
        lines.selectExpr(
            *[f"{expr} AS {name}" for name, expr in EXPORT_COLUMNS.items()]
        ),
        path,
    )
    return read_csv(lines.sparkSession, path, EXPORT_COLUMNS)
