"""Jobs that build a product catalogue and generate synthetic test data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.conventions import UNKNOWN_ID
from tillhouse.functions.cells import as_integer
from tillhouse.operators.rows import deduplicate_by_max, union_by_name
from tillhouse.operators.sampling import repeat_rows, drop_count, drop_random_rows
from tillhouse.plans.catalog import parse_list_entries, build_product_catalog
from tillhouse.plans.dimensions import flatten_customers
from tillhouse.plans.synthetic import (
    to_web_feed,
    generate_product_assortment,
    generate_baskets,
    generate_receipts,
    generate_web_customers,
)
from tillhouse.sources.feeds import ONLINE, read_csv, read_lines, write_csv
from tillhouse.sources.parquet import read_table, read_tables, write_table
from tillhouse.sources.scratch import new_scratch_path

SEED = 42
SALE_DATE_RANGE = (date(2023, 1, 1), date(2023, 12, 31))
COPY_COUNT_RANGE = (1, 3)
DROPPED_PER_PRODUCT_RANGE = (5, 20)

_SUPPLIER_COLUMNS = (
    "supplier_src_id",
    "supplier_name",
    "supplier_phone",
    "supplier_email",
)
_PROMOTION_COLUMNS = (
    "promo_src_id",
    "promo_name",
    "discount",
    "promo_category_src_id",
    "promo_category_name",
    "promo_channel_src_id",
    "promo_channel_name",
)


def parse_catalog_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numbered free-text lists into cleaned entries."""
    return parse_list_entries(read_table(spark, data_dir, "catalog_lists")).select(
        "list_id", "line_no", "list_kind", "entry"
    )


def expand_catalog_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested lists into a product catalogue with categories, prices and sequential IDs."""
    return build_product_catalog(read_table(spark, data_dir, "catalog_lists"))


def random_fanout_join(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Join each customer to one to three distinct random products, each with a quantity and a date."""
    customers, products = read_tables(
        spark, data_dir, "core_customers", "core_products"
    )
    return generate_baskets(
        customers.select("customer_id").filter(f"customer_id != {UNKNOWN_ID}"),
        products.select("product_id").filter(f"product_id != {UNKNOWN_ID}").distinct(),
        *SALE_DATE_RANGE,
        seed,
    )


def _get_latest_attributes(lines: DataFrame, key: str, *columns: str) -> DataFrame:
    attributes = lines.select(key, "event_time", *columns).filter(f"{key} IS NOT NULL")
    return deduplicate_by_max(attributes, [key], ["event_time"]).drop("event_time")


def generate_sales_feed(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate a full web feed with a year of random receipts for load tests, write it as CSV and read it as strings.

    Customers (with addresses) and products (with their hierarchy) come from the existing warehouse. Suppliers
    and promotions come from the archived web feed. If any of these four inputs is empty, the feed is empty.
    """
    *customer_tables, product_versions = read_tables(
        spark,
        data_dir,
        "core_customers",
        "core_addresses",
        "core_cities",
        "core_states",
        "star_products",
    )
    archived_lines = read_lines(spark, data_dir, [ONLINE])
    products = deduplicate_by_max(
        product_versions.filter(f"product_id != {UNKNOWN_ID}"),
        ["product_id"],
        ["start_dt"],
    )
    lines = generate_receipts(
        generate_web_customers(
            flatten_customers(*customer_tables).filter(f"customer_id != {UNKNOWN_ID}"),
            seed,
        ),
        generate_product_assortment(
            products, _get_latest_attributes(archived_lines, *_SUPPLIER_COLUMNS), seed
        ),
        _get_latest_attributes(archived_lines, *_PROMOTION_COLUMNS).withColumn(
            "discount", as_integer("discount")
        ),
        *SALE_DATE_RANGE,
        seed,
    )
    path = new_scratch_path(spark, "feed")
    write_csv(to_web_feed(lines), path)
    return read_csv(spark, path, ONLINE.cells)


def repeat_rows_randomly(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return one to three copies of each stored sale, with the count chosen at random."""
    return repeat_rows(
        read_table(spark, data_dir, "core_sales"), *COPY_COUNT_RANGE, seed
    )


def thin_rows_per_value(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Drop `k` random sales per product, write the remaining rows, and return the row counts before and after."""
    sales = read_table(spark, data_dir, "core_sales")
    sampled_sales = write_table(
        drop_random_rows(sales, "product_id", *DROPPED_PER_PRODUCT_RANGE, seed),
        new_scratch_path(spark, "thinned"),
    )
    return (
        union_by_name(
            [
                sales.selectExpr("product_id", "true AS before"),
                sampled_sales.selectExpr("product_id", "false AS before"),
            ]
        )
        .groupBy("product_id")
        .agg(
            F.expr("count_if(before) AS rows_before"),
            F.expr("count_if(NOT before) AS rows_after"),
        )
        .withColumn("k", drop_count("product_id", *DROPPED_PER_PRODUCT_RANGE, seed))
        .select("product_id", "rows_before", "k", "rows_after")
    )
