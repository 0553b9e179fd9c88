"""Synthetic sales generated from real dimension members, for load tests and demos."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import MONEY
from tillhouse.functions.draws import random_date, random_integer
from tillhouse.functions.text import row_hash
from tillhouse.operators.calendars import build_time_dimension
from tillhouse.operators.sampling import fan_out, repeat_rows
from tillhouse.sources.feeds import ONLINE

BASKET_SIZE_RANGE = (1, 3)
QUANTITY_RANGE = (1, 3)
VISIT_COUNT_RANGE = (1, 10)
OPENING_HOURS = (8, 22)
COST_CENTS_RANGE = (100, 6000)
MARKUP_PERCENT_RANGE = (15, 80)
HOUSE_NUMBER_RANGE = (1, 200)


def generate_baskets(
    customers: DataFrame,
    products: DataFrame,
    start_date: date,
    end_date: date,
    seed: int,
) -> DataFrame:
    """Assign each customer a few distinct products, each with a random quantity and sale date."""
    line_hash = row_hash(["customer_id", "unit_num"], seed)
    return fan_out(
        customers, ["customer_id"], products, *BASKET_SIZE_RANGE, seed
    ).withColumns(
        {
            "quantity": random_integer(line_hash, "quantity", *QUANTITY_RANGE),
            "sale_date": random_date(line_hash, "sale date", start_date, end_date),
        }
    )


def generate_receipts(
    customers: DataFrame,
    products: DataFrame,
    promotions: DataFrame,
    start_date: date,
    end_date: date,
    seed: int,
) -> DataFrame:
    """Generate sales lines for a random number of receipts per customer, each with a few distinct products.

    A receipt has one sale date and one time within opening hours; each of its lines has its own
    quantity and promotion. All columns of the three input DataFrames are preserved.
    """
    receipts = (
        repeat_rows(customers, *VISIT_COUNT_RANGE, seed)
        .withColumn("receipt", F.expr("concat_ws('-', 'S', customer_id, copy_no)"))
        .withColumn(
            "sale_date",
            random_date(row_hash(["receipt"], seed), "sale date", start_date, end_date),
        )
        .drop("copy_no")
    )
    sale_times = build_time_dimension(
        customers.sparkSession, *OPENING_HOURS
    ).selectExpr("time_of_day AS sale_time")
    receipts_with_time = fan_out(receipts, ["receipt"], sale_times, 1, 1, seed).drop(
        "unit_num"
    )
    lines = fan_out(
        receipts_with_time, ["receipt"], products, *BASKET_SIZE_RANGE, seed + 1
    ).withColumnRenamed("unit_num", "line_no")
    line_key = ["receipt", "line_no"]
    lines_with_promo = fan_out(lines, line_key, promotions, 1, 1, seed).drop("unit_num")
    return lines_with_promo.withColumn(
        "quantity",
        random_integer(row_hash(line_key, seed), "quantity", *QUANTITY_RANGE),
    )


def generate_web_customers(customers: DataFrame, seed: int) -> DataFrame:
    """Map customer dimension rows to the web feed's fields, with random street and building numbers per address."""
    address_hash = row_hash(["address_src_id"], seed)
    return customers.selectExpr(
        "customer_id",
        "customer_id AS customer_src_id",
        "concat_ws(' ', customer_first_name, customer_last_name) AS customer_name",
        "customer_phone_num AS customer_phone",
        "customer_email",
        "customer_gender",
        "customer_birth_dt AS customer_birth_date",
        "account_reg_dt AS customer_signup_date",
        "customer_address_id AS address_src_id",
        "city_name AS city",
        "state_name AS state",
        "zip_code AS postal_code",
        "address_descr AS street",
    ).withColumns(
        {
            name: random_integer(address_hash, name, *HOUSE_NUMBER_RANGE)
            for name in ("street_num", "build_num")
        }
    )


def generate_product_assortment(
    products: DataFrame, suppliers: DataFrame, seed: int
) -> DataFrame:
    """Assign a random cost, a marked-up price and one supplier to each product dimension row (one per product)."""
    product_hash = row_hash(["product_id"], seed)
    cost = (
        random_integer(product_hash, "cost", *COST_CENTS_RANGE).cast(MONEY) / 100
    ).cast(MONEY)
    price = (
        cost
        * (100 + random_integer(product_hash, "markup", *MARKUP_PERCENT_RANGE))
        / 100
    ).cast(MONEY)
    priced_products = products.withColumns(
        {"unit_cost": cost, "unit_price": price}
    ).selectExpr(
        "product_id AS product_src_id",
        "product_name",
        "prod_category_id AS category_src_id",
        "prod_category_name AS category_name",
        "prod_subcategory_name AS subcategory",
        "brand_id AS brand_src_id",
        "brand_name",
        "unit_cost",
        "unit_price",
    )
    return fan_out(priced_products, ["product_src_id"], suppliers, 1, 1, seed).drop(
        "unit_num"
    )


def to_web_feed(lines: DataFrame) -> DataFrame:
    """Convert `generate_receipts` output to the web feed schema, adding the amount paid.

    Discounts outside the range 0 to 100 are ignored when computing the amount.
    """
    amount_sql = f"CAST(unit_price * quantity * if(discount BETWEEN 0 AND 100, 100 - discount, 100) / 100 AS {MONEY})"
    return (
        lines.withColumn("amount", F.expr(amount_sql))
        .select(*ONLINE.meanings.values())
        .toDF(*ONLINE.cells)
    )
