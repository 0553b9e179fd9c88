"""Product, category and subcategory member builders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import UNKNOWN_TEXT
from tillhouse.functions.packages import (
    PACKAGE_COLUMNS,
    DEFAULT_PACKAGE_ATTRIBUTES,
    parse_package_attributes,
)
from tillhouse.operators.joins import Lookup, lookup, lookup_all
from tillhouse.plans.members.resolution import (
    IS_KNOWN,
    IS_MAPPED,
    MEMBER_KEY,
    member_key_exprs,
    surviving_value,
    with_conformed_member_id,
    with_member_id,
    resolve_members,
)

PRODUCT_SOURCE_COLUMNS = ("product_src_id", "product_name")
BRAND_SOURCE_COLUMNS = ("brand_src_id", "brand_name")
_SUBCATEGORY_SOURCE_COLUMNS = ("feed", "subcategory", "category_src_id")


def _concat_descriptions(column: str) -> Column:
    """Concatenate a member's distinct descriptions in sorted order."""
    return F.expr(
        f"coalesce(nullif(array_join(sort_array(collect_set({column})), ''), ''), '{UNKNOWN_TEXT}')"
    )


def category_members(categories: DataFrame, category_map: DataFrame) -> DataFrame:
    """Build product category members. Only the offline feed provides descriptions."""
    return (
        resolve_members(
            categories,
            category_map,
            ["category_src_id", "category_name", "category_descr"],
            "name",
        )
        .filter(IS_KNOWN)
        .groupBy(*MEMBER_KEY)
        .agg(
            surviving_value("name", "category_name").alias("prod_category_name"),
            _concat_descriptions("category_descr").alias("prod_category_descr"),
        )
    )


def subcategory_members(
    seen: DataFrame, subcategory_map: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build subcategory members with their category ids. The map covers every subcategory."""
    subcategory_lookup = subcategory_map.selectExpr(
        "feed",
        "src_name AS subcategory",
        "category_src_id",
        *member_key_exprs("conformed_id", []),
        "name",
        "category_id",
    )
    members = (
        lookup(
            seen,
            subcategory_lookup,
            _SUBCATEGORY_SOURCE_COLUMNS,
            "inner",
            nulls_match=True,
        )
        .groupBy(*MEMBER_KEY)
        .agg(
            F.expr("max(name) AS prod_subcategory_name"),
            _concat_descriptions("subcategory_descr").alias("prod_subcategory_descr"),
            F.expr("max(category_id) AS mapped_category"),
        )
    )
    return with_conformed_member_id(
        members, "mapped_category", categories, "prod_category_id"
    )


def product_versions(
    products: DataFrame,
    product_map: DataFrame,
    subcategory_map: DataFrame,
    brand_map: DataFrame,
    subcategories: DataFrame,
    brands: DataFrame,
) -> DataFrame:
    """Build one candidate version per product and name, with the date, subcategory and brand of its first sale."""
    product_lookup = product_map.selectExpr(
        "feed", "src_id AS product_src_id", "conformed_id AS mapped_product"
    ).distinct()
    subcategory_lookup = subcategory_map.selectExpr(
        "feed",
        "src_name AS subcategory",
        "category_src_id",
        "conformed_id AS mapped_subcategory",
    )
    brand_lookup = brand_map.selectExpr(
        "feed", "src_id AS brand_src_id", "conformed_id AS mapped_brand"
    )
    joined = lookup_all(
        products.filter("product_name IS NOT NULL AND first_seen IS NOT NULL"),
        [
            Lookup(product_lookup, ["feed", "product_src_id"]),
            Lookup(subcategory_lookup, _SUBCATEGORY_SOURCE_COLUMNS, nulls_match=True),
            Lookup(brand_lookup, ["feed", "brand_src_id"]),
        ],
    )
    # max() over this struct selects the earliest row, breaking ties by the greatest subcategory and brand keys.
    classification_fields_sql = ", ".join(
        [
            "TIMESTAMP_NTZ '1970-01-01' - first_seen AS earliness",
            *member_key_exprs("mapped_subcategory", [], prefix="sub_"),
            *member_key_exprs("mapped_brand", BRAND_SOURCE_COLUMNS, prefix="brand_"),
        ]
    )
    versions = (
        joined.selectExpr(
            *member_key_exprs("mapped_product", PRODUCT_SOURCE_COLUMNS),
            "if(mapped_product IS NULL, product_name, upper(product_name)) AS product_name",
            "first_seen",
            f"struct({classification_fields_sql}) AS filing",
        )
        .groupBy(*MEMBER_KEY, "product_name")
        .agg(
            F.expr("date(min(first_seen)) AS start_dt"), F.expr("max(filing) AS filing")
        )
        .selectExpr("* EXCEPT (filing)", "filing.*")
    )
    versions = with_member_id(
        versions, subcategories, "prod_subcategory_id", prefix="sub_"
    )
    versions = with_member_id(versions, brands, "brand_id", prefix="brand_")
    package_columns = {
        name: F.when(F.expr(IS_MAPPED), parsed)
        .otherwise(DEFAULT_PACKAGE_ATTRIBUTES[name])
        .cast(PACKAGE_COLUMNS[name])
        for name, parsed in parse_package_attributes("product_name").items()
    }
    return versions.withColumns(package_columns)


def get_listing_names(lines: DataFrame) -> DataFrame:
    """Return the distinct upper-cased names per feed and product id, each with its first sale date."""
    return (
        lines.filter("product_src_id IS NOT NULL AND product_name IS NOT NULL")
        .groupBy(
            "feed",
            F.expr("product_src_id AS src_id"),
            F.expr("upper(product_name) AS product_name"),
        )
        .agg(F.expr("date(min(event_time)) AS start_dt"))
        .filter("start_dt IS NOT NULL")
    )
