"""Data quality checks for stored tables, and a registry of named SQL checks that analysts can extend."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.conventions import ID, TEXT
from tillhouse.functions.cleansing import clean_city, clean_street, clean_subcategory
from tillhouse.operators.integrity import (
    find_distinct_missing_rows,
    find_unmatched_keys,
    find_orphan_keys,
    find_keys_without_version,
)
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.dimensions import with_parent_attributes
from tillhouse.plans.states import filter_known_states
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse

CHECK_TABLE = TableSpec(
    name="stored_checks", columns={"check_name": TEXT, "query": TEXT}
)

_DUPLICATE_GROUPS_SQL = "SELECT count(*) FROM (SELECT *, count(*) AS copies FROM {} GROUP BY ALL) WHERE copies > 1"
STANDARD_CHECKS = {
    "feed_rows": "SELECT (SELECT count(*) FROM offline_feed) + (SELECT count(*) FROM online_feed)",
    "core_rows": "SELECT count(*) FROM core_sales",
    "fact_rows": "SELECT count(*) FROM fact_sales",
    "core_duplicates": _DUPLICATE_GROUPS_SQL.format("core_sales"),
    "fact_duplicates": _DUPLICATE_GROUPS_SQL.format("fact_sales"),
    "address_mismatches": "SELECT count(*) FROM address_mismatches",
    "product_mismatches": "SELECT count(*) FROM product_mismatches",
    "layer_mismatches": "SELECT count(*) FROM layer_mismatches",
}

# Matches a semicolon, or captures quoted text or a comment so that semicolons inside it are preserved.
_SEMICOLON = re.compile(
    r""";|('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/)""", re.DOTALL
)


class CheckQueryError(RuntimeError):
    """Raised when a stored check's query fails. Register a corrected query with `replace=True`."""


def register_checks(
    warehouse: Warehouse, checks: Mapping[str, str], replace: bool = False
) -> int:
    """Store checks, each a query returning a single number, and return how many were added or changed.

    Existing checks with the same name are overwritten only if `replace` is set.
    """
    table = warehouse.table(CHECK_TABLE)
    existing_checks = dict(table.read().collect())
    merged_checks = (
        {**existing_checks, **checks} if replace else {**checks, **existing_checks}
    )
    if merged_checks != existing_checks:
        rows = [
            {"check_name": name, "query": query}
            for name, query in merged_checks.items()
        ]
        table.replace(create_literal_df(warehouse.spark, rows, CHECK_TABLE.columns))
    return len(merged_checks.items() - existing_checks.items())


def run_checks(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run every stored check and return its `result`. Queries can reference `tables` by name.

    Checks run concurrently as separate SQL statements. A query that fails raises `CheckQueryError`.
    """
    spark = warehouse.spark

    def run_check(check: Row) -> dict[str, Any]:
        query = (
            _SEMICOLON.sub(lambda match: match[1] or " ", check.query)
            .replace("{", "{{")
            .replace("}", "}}")
        )
        referenced_tables = {
            name: df for name, df in tables.items() if name in query.lower()
        }
        ctes = "".join(
            f", {name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
        )
        statement = f"WITH _once AS (SELECT {{_name}} AS check_name){ctes} SELECT *, bigint(({query}\n)) AS result"
        try:
            return (
                spark.sql(
                    f"{statement} FROM _once",
                    _name=check.check_name,
                    **referenced_tables,
                )
                .first()
                .asDict()
            )
        except Exception as error:
            raise CheckQueryError(
                f"check {check.check_name!r} failed: {error}"
            ) from error

    results = map_concurrently(
        spark, run_check, warehouse.table(CHECK_TABLE).read().collect()
    )
    return create_literal_df(spark, results, {"check_name": TEXT, "result": ID})


def find_foreign_key_violations(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    promotions: DataFrame,
    addresses: DataFrame,
    cities: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Find foreign keys in the normalised layer with no parent row or no product version valid on the event date."""
    return union_by_name(
        [
            find_keys_without_version(sales, "product_id", "event_dt", products),
            find_orphan_keys(
                sales,
                {
                    "customer_id": customers.select("customer_id"),
                    "promo_id": promotions.select("promo_id"),
                },
            ),
            find_orphan_keys(
                customers, {"customer_address_id": addresses.select("address_id")}
            ),
            find_orphan_keys(addresses, {"city_id": cities.select("city_id")}),
            find_orphan_keys(cities, {"state_id": states.select("state_id")}),
        ]
    )


def find_layer_mismatches(products: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find product, subcategory and brand ids present in the entity or the dimension, but not both."""
    keys = ("product_id", "prod_subcategory_id", "brand_id")
    return find_unmatched_keys(
        {key: products.select(key) for key in keys},
        {key: dimension.select(key) for key in keys},
    )


def find_address_mismatches(
    lines: DataFrame, addresses: DataFrame, cities: DataFrame, states: DataFrame
) -> DataFrame:
    """Find complete feed addresses missing from the normalised layer or stored with a different city or state.

    `addresses` must include each row's source feed as `origin` and its source address id as `src_id`.
    """
    feed_addresses = (
        lines.select("feed", "address_src_id", "street", "city", "state")
        .dropna()
        .distinct()
    )
    cleaned_addresses = filter_known_states(feed_addresses, "state").select(
        "feed",
        F.expr("address_src_id AS src_id"),
        clean_street("street").alias("street"),
        F.upper(clean_city("city")).alias("city_name"),
        F.expr("upper(state_name) AS state_name"),
    )
    cities_with_state = with_parent_attributes(
        cities, "state_id", states, "state_id", "state_name"
    )
    stored_addresses = with_parent_attributes(
        addresses, "city_id", cities_with_state, "city_id", "city_name", "state_name"
    ).selectExpr(
        "origin AS feed",
        "src_id",
        "upper(address_descr) AS street",
        "upper(city_name) AS city_name",
        "upper(state_name) AS state_name",
    )
    return find_distinct_missing_rows(cleaned_addresses, stored_addresses)


def find_product_mismatches(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find sold combinations of product, subcategory, category and brand that are missing from the dimension."""
    sold_products = (
        lines.select("product_name", "subcategory", "category_name", "brand_name")
        .filter("subcategory IS NOT NULL")
        .distinct()
        .withColumn("subcategory", clean_subcategory("subcategory"))
    )
    stored_products = dimension.select(
        "product_name", "prod_subcategory_name", "prod_category_name", "brand_name"
    )

    def normalise_columns(df: DataFrame) -> DataFrame:
        column_names = (
            "product_name",
            "subcategory_name",
            "category_name",
            "brand_name",
        )
        return df.select(*map(F.upper, df.columns)).toDF(*column_names)

    return find_distinct_missing_rows(
        normalise_columns(sold_products), normalise_columns(stored_products)
    )
