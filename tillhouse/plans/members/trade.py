"""Supplier, promotion, payment method and sales channel member builders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.conventions import MANUAL, TEXT, UNKNOWN_ID, UNKNOWN_TEXT
from tillhouse.functions.cells import as_integer
from tillhouse.functions.cleansing import strip_quotes
from tillhouse.functions.text import extract_digits
from tillhouse.operators.joins import Lookup, lookup_all
from tillhouse.plans.members.resolution import (
    IS_KNOWN,
    MEMBER_KEY,
    surviving_value,
    with_conformed_member_id,
    resolve_members,
)
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.literals import create_literal_df

SUPPLIER_SOURCE_COLUMNS = (
    "supplier_src_id",
    "supplier_name",
    "supplier_phone",
    "supplier_email",
)
PROMOTION_SOURCE_COLUMNS = ("promo_src_id", "promo_name")


def supplier_members(suppliers: DataFrame, supplier_map: DataFrame) -> DataFrame:
    """Build supplier members, taking the maximum phone number and maximum email across both feeds."""
    return (
        resolve_members(suppliers, supplier_map, SUPPLIER_SOURCE_COLUMNS, "name")
        .filter(IS_KNOWN)
        .groupBy(*MEMBER_KEY)
        .agg(
            surviving_value("name", "supplier_name").alias("supplier_name"),
            F.max(extract_digits("supplier_phone")).alias("supplier_phone_num"),
            F.expr("max(supplier_email) AS supplier_email"),
        )
        .fillna("")
    )


def promotion_members(
    promotions: DataFrame,
    promotion_map: DataFrame,
    category_map: DataFrame,
    channel_map: DataFrame,
    categories: DataFrame,
    channels: DataFrame,
) -> DataFrame:
    """Build promotion members, taking the latest non-null discount, category and channel independently."""
    parent_lookups = [
        Lookup(
            key_map.selectExpr(
                "feed", f"src_id AS {join_key}", f"conformed_id AS {mapped_column}"
            ),
            ["feed", join_key],
        )
        for key_map, join_key, mapped_column in (
            (category_map, "promo_category_src_id", "mapped_category"),
            (channel_map, "promo_channel_src_id", "mapped_channel"),
        )
    ]
    latest_value_aggs = [
        F.expr(
            f"max(if({column} IS NULL, NULL, struct(last_seen, {column}))).{column} AS {column}"
        )
        for column in ("promo_discount", "mapped_category", "mapped_channel")
    ]
    members = (
        resolve_members(
            lookup_all(promotions, parent_lookups),
            promotion_map,
            PROMOTION_SOURCE_COLUMNS,
            "name",
        )
        .filter(IS_KNOWN)
        .withColumns(
            {
                "promo_name": strip_quotes("promo_name"),
                "promo_discount": as_integer("discount"),
            }
        )
        .groupBy(*MEMBER_KEY)
        .agg(
            surviving_value("name", "promo_name").alias("promo_name"),
            *latest_value_aggs,
        )
        .fillna(UNKNOWN_ID, ["promo_discount"])
    )
    members = with_conformed_member_id(
        members, "mapped_category", categories, "promo_category_id"
    )
    return with_conformed_member_id(
        members, "mapped_channel", channels, "promo_channel_id"
    )


def payment_method_members(payments: DataFrame) -> DataFrame:
    """Build one payment method member per raw `payment_type` value in the offline feed."""
    return payments.filter("payment_type IS NOT NULL").selectExpr(
        "feed AS origin",
        "payment_type AS src_id",
        "lower(payment_type) AS payment_method_name",
    )


def sales_channel_members(spark: SparkSession) -> DataFrame:
    """Build one sales channel member per feed, regardless of the feed's data."""
    rows = [
        {"origin": MANUAL, "src_id": UNKNOWN_TEXT, "sales_channel_name": feed.name}
        for feed in FEEDS
    ]
    return create_literal_df(spark, rows, dict.fromkeys(rows[0], TEXT))
