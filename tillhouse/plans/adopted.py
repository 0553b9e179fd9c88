"""Build merge inputs for tables previously loaded by another system.

These tables are adopted in place (`Table.adopt`) and merged like any other, but without assuming
data integrity: source ids may be duplicated and foreign keys may be orphaned. Their records come
directly from a feed, so no mapping table is involved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import SOURCE_SYSTEMS, UNKNOWN_ID
from tillhouse.functions.cleansing import clean_street
from tillhouse.functions.packages import parse_package_attributes
from tillhouse.operators.joins import lookup, prune_for_join
from tillhouse.operators.rows import deduplicate_by_max
from tillhouse.plans import sightings
from tillhouse.plans.dimensions import (
    CATEGORY_COLUMNS,
    SUBCATEGORY_COLUMNS,
    with_defaults,
)
from tillhouse.plans.maps import get_latest_addresses
from tillhouse.plans.members.people import get_latest_customers
from tillhouse.plans.members.products import get_listing_names
from tillhouse.plans.members.resolution import MEMBER_KEY
from tillhouse.plans.merged import with_origin
from tillhouse.sources.feeds import ONLINE


def _get_web_addresses(addresses: DataFrame, lines: DataFrame) -> DataFrame:
    """Return stored web feed addresses, including at least those referenced by `lines`."""
    web_addresses = addresses.filter(
        f"source_system = '{SOURCE_SYSTEMS[ONLINE.name]}'"
    ).select("address_src_id", "address_id")
    return prune_for_join(
        web_addresses, ["address_src_id"], lines.select("address_src_id")
    )


def build_street_updates(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the cleaned street for each stored web address whose latest line has a non-null street."""
    latest_addresses = get_latest_addresses(sightings.ADDRESSES.of(lines)).filter(
        "street IS NOT NULL"
    )
    streets = latest_addresses.select(
        F.expr("feed AS origin"),
        "src_id",
        clean_street("street").alias("address_descr"),
    )
    existing_ids = _get_web_addresses(addresses, lines).selectExpr(
        "address_src_id AS src_id"
    )
    return lookup(streets, existing_ids.distinct(), ["src_id"], "semi")


def build_customer_updates(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the latest record for each web customer, with the lowest stored id matching its address."""
    min_address_id = F.expr("min(address_id) AS address_id")
    address_ids = (
        _get_web_addresses(addresses, lines)
        .groupBy("address_src_id")
        .agg(min_address_id)
    )
    customers_with_address = lookup(
        sightings.CUSTOMERS.of(lines), address_ids, ["address_src_id"]
    )
    return get_latest_customers(
        customers_with_address.fillna(UNKNOWN_ID, ["address_id"])
    )


def build_version_candidates(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build one candidate version per product id and name, with the latest stored subcategory and brand."""
    stored_versions = with_origin(products, "product_src_id").selectExpr(
        *MEMBER_KEY,
        "struct(product_id, start_dt) AS version",
        "prod_subcategory_id",
        "brand_id",
    )
    latest_hierarchy = deduplicate_by_max(
        stored_versions, MEMBER_KEY, ["version"]
    ).drop("version")
    candidates = get_listing_names(lines).withColumnRenamed("feed", "origin")
    return (
        lookup(candidates, latest_hierarchy, MEMBER_KEY)
        .fillna(UNKNOWN_ID)
        .withColumns(parse_package_attributes("product_name"))
    )


def build_dimension_versions(products: DataFrame, dimension: DataFrame) -> DataFrame:
    """Convert product versions to dimension rows, using the dimension's latest hierarchy attributes."""
    versions = with_origin(products, "product_src_id").fillna("Y", ["is_active"])
    hierarchy = {
        "prod_subcategory_id": [*SUBCATEGORY_COLUMNS, *CATEGORY_COLUMNS],
        "brand_id": ["brand_name"],
    }
    for key, columns in hierarchy.items():
        latest_attributes = deduplicate_by_max(
            dimension.select(key, "ta_insert_dt", *columns), [key], ["ta_insert_dt"]
        )
        versions = lookup(versions, latest_attributes.drop("ta_insert_dt"), [key])
    return with_defaults(versions).withColumns(
        parse_package_attributes(F.upper("product_name"))
    )
