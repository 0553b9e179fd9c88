"""Mapping layer: assigns one conformed id to each real-world entity across both feeds.

Source ids are only unique within a feed, so records are matched on their cleaned names. Once
assigned, a conformed id is stable even if the name changes later.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import DATE, ID, TEXT, UNKNOWN_ID, UNKNOWN_TEXT
from tillhouse.functions.cleansing import (
    clean_city,
    clean_street,
    clean_subcategory,
    clean_zip,
    strip_quotes,
)
from tillhouse.functions.packages import PACKAGE_COLUMNS, parse_package_attributes
from tillhouse.functions.text import coalesce_unknown, title_case
from tillhouse.operators.deltas import ChangeScope, Reference
from tillhouse.operators.identity import compute_link_changes
from tillhouse.operators.joins import Lookup, lookup, lookup_all, prune_for_join
from tillhouse.operators.keys import (
    assign_conformed_ids,
    get_max_id,
    with_sequential_ids,
    merge_synonyms,
)
from tillhouse.operators.rows import deduplicate_by_max
from tillhouse.plans import sightings
from tillhouse.plans.merged import MergedTable, build_lineage_columns
from tillhouse.plans.run import Changes, LoadRun, Target
from tillhouse.plans.states import filter_known_states
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import TableSpec

# Canonical name of the "no discount" promotion category, and its synonyms.
ZERO_DISCOUNT = "Zero Discount"
ZERO_DISCOUNT_SYNONYMS = ("None Discount", None)

# Default for a null promotion channel name.
NO_DISCOUNT_CHANNEL = "NO DISCOUNT"

SOURCE_KEY = ("feed", "src_id")
CITY_KEY = ("feed", "src_city", "src_state")
SUBCATEGORY_KEY = ("feed", "src_name", "category_src_id")
PRODUCT_KEY = ("feed", "src_id", "product_name")

# A listing is a product id within a feed. Listings that ever match on all description columns are the same product.
_LISTING_KEY_SQL = "feed || ':' || product_src_id"
_DESCRIPTION_COLUMNS = ("product_name", "subcategory", "category")


def city_spelling_map(addresses: DataFrame) -> DataFrame:
    """Map each raw city value to its cleaned name and the alphabetically first feed that uses it."""
    return (
        addresses.filter("city IS NOT NULL")
        .groupBy(F.expr("city AS src_city"))
        .agg(F.expr("min(feed) AS feed"))
        .withColumn("city_name", clean_city("src_city"))
    )


def state_map(addresses: DataFrame) -> DataFrame:
    """Return each feed's distinct raw state values that match one of the fifty states."""
    return filter_known_states(
        addresses.selectExpr("feed", "state AS src_state").distinct(), "src_state"
    )


def city_map(
    addresses: DataFrame,
    spellings: DataFrame,
    states: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Map each raw (city, state) pair to a conformed id, matching on cleaned city name and state."""
    pairs = (
        addresses.selectExpr("feed", "city AS src_city", "state AS src_state")
        .dropna()
        .distinct()
    )
    cleaned = lookup_all(
        pairs,
        [
            Lookup(spellings.select("src_city", "city_name"), ["src_city"]),
            Lookup(
                states.select("feed", "src_state", "state_id", "state_name"),
                ["feed", "src_state"],
            ),
        ],
    ).withColumns(
        {
            "state_id": F.expr(f"coalesce(state_id, {UNKNOWN_ID})"),
            "state_name": F.coalesce("state_name", title_case("src_state")),
        }
    )
    return assign_conformed_ids(cleaned, ["city_name", "state_name"], stored, CITY_KEY)


def get_latest_addresses(addresses: DataFrame) -> DataFrame:
    """Return the latest record for each feed and address id."""
    addresses_with_id = addresses.filter("address_src_id IS NOT NULL").selectExpr(
        "feed",
        "address_src_id AS src_id",
        "last_seen",
        "street",
        "city AS src_city",
        "state",
        "postal_code",
    )
    return deduplicate_by_max(addresses_with_id, SOURCE_KEY, ["last_seen"])


def address_map(
    addresses: DataFrame, spellings: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Map address ids to conformed ids, matching on their latest cleaned street, city and postal code."""
    cleaned = lookup(
        get_latest_addresses(addresses),
        spellings.select("src_city", "city_name"),
        ["src_city"],
    ).select(
        *SOURCE_KEY,
        clean_street("street").alias("street"),
        F.expr("if(state IS NULL, src_city, city_name) AS city_name"),
        coalesce_unknown(clean_zip("postal_code")).alias("zip"),
    )
    return assign_conformed_ids(
        cleaned, ["street", "city_name", "zip"], stored, SOURCE_KEY
    )


def get_latest_names(df: DataFrame, subject: str) -> DataFrame:
    """Return the latest non-null `<subject>_name` for each feed and `<subject>_src_id`, or null if there is none."""
    name_column = f"{subject}_name"
    return (
        df.filter(f"{subject}_src_id IS NOT NULL")
        .groupBy("feed", F.expr(f"{subject}_src_id AS src_id"))
        .agg(
            F.expr(
                f"max(if({name_column} IS NULL, NULL, struct(last_seen, {name_column}))).{name_column} AS src_name"
            )
        )
    )


def _conform_names(
    df: DataFrame, name: Column, stored: DataFrame | None, released: str = "false"
) -> DataFrame:
    return assign_conformed_ids(
        df.withColumn("name", name),
        ["name"],
        stored,
        SOURCE_KEY,
        follow_renames=True,
        released=released,
    )


def brand_map(brands: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Map brand ids to conformed ids, matching on the title-cased name."""
    return _conform_names(
        get_latest_names(brands, "brand"), title_case("src_name"), stored
    )


def supplier_map(suppliers: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Map supplier ids to conformed ids, matching on the upper-cased name."""
    return _conform_names(
        get_latest_names(suppliers, "supplier"), F.upper("src_name"), stored
    )


def category_map(categories: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Map product category ids with a non-null name to conformed ids, matching on the title-cased name."""
    latest_names = get_latest_names(
        categories.filter("category_name IS NOT NULL"), "category"
    )
    return _conform_names(latest_names, title_case("src_name"), stored)


def promotion_map(promotions: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Map promotion ids to conformed ids, matching on the upper-cased name without surrounding quotes."""
    return _conform_names(
        get_latest_names(promotions, "promo"), F.upper(strip_quotes("src_name")), stored
    )


def promo_category_map(
    promotions: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Map promotion category ids to conformed ids by title-cased name, merging the "no discount" synonyms.

    A stored id changes only when the synonym rule newly applies to it.
    """
    latest_names = get_latest_names(promotions, "promo_category")
    name = title_case("src_name")
    if stored is None:
        return merge_synonyms(
            materialize(_conform_names(latest_names, name, None)),
            ZERO_DISCOUNT,
            ZERO_DISCOUNT_SYNONYMS,
        )
    has_zero_discount = not latest_names.filter(name == ZERO_DISCOUNT).isEmpty()
    is_synonym = F.exists(
        F.lit(list(ZERO_DISCOUNT_SYNONYMS)), lambda synonym: synonym.eqNullSafe(name)
    )
    flagged = latest_names.withColumn("caught", is_synonym & F.lit(has_zero_discount))
    return _conform_names(
        flagged,
        F.when(F.col("caught"), ZERO_DISCOUNT).otherwise(name),
        stored,
        released="caught",
    )


def promo_channel_map(
    promotions: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Map promotion channel ids to conformed ids by upper-cased name, treating a null name as no discount."""
    name = F.coalesce(F.upper("src_name"), F.lit(NO_DISCOUNT_CHANNEL))
    return _conform_names(
        get_latest_names(promotions, "promo_channel"), name, stored
    ).fillna(UNKNOWN_TEXT, ["src_name"])


def subcategory_map(
    categories: DataFrame, category_ids: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Map each raw (subcategory, category id) pair to a conformed id, matching on cleaned name and category."""
    pairs = categories.selectExpr(
        "feed", "subcategory AS src_name", "category_src_id"
    ).filter("src_name IS NOT NULL")
    parents = category_ids.selectExpr(
        "feed", "src_id AS category_src_id", "conformed_id AS parent"
    )
    cleaned = lookup(pairs.distinct(), parents, ["feed", "category_src_id"]).select(
        *SUBCATEGORY_KEY,
        clean_subcategory("src_name").alias("name"),
        F.expr(f"coalesce(parent, {UNKNOWN_ID}) AS category_id"),
    )

    # Subcategories with the same name are assigned ids in lexicographic order of category id.
    def with_parent_as_string(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "string(category_id) AS parent")

    stored = None if stored is None else with_parent_as_string(stored)
    return assign_conformed_ids(
        with_parent_as_string(cleaned), ["name", "parent"], stored, SUBCATEGORY_KEY
    ).drop("parent")


def _extract_listings(products: DataFrame) -> DataFrame:
    return products.filter(
        "product_src_id IS NOT NULL AND product_name IS NOT NULL"
    ).select(
        "feed",
        F.expr("product_src_id AS src_id"),
        F.expr(f"{_LISTING_KEY_SQL} AS listing"),
        F.expr("upper(product_name) AS product_name"),
        clean_subcategory("subcategory").alias("subcategory"),
        F.expr("upper(category_name) AS category"),
        "first_seen",
    )


def compute_product_link_changes(
    products: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return the listing-to-description links that `products` inserts or updates relative to `stored`.

    A rename connects the descriptions of one listing, so matching is transitive.
    """
    return compute_link_changes(
        stored, _extract_listings(products), "listing", _DESCRIPTION_COLUMNS
    )


def _names_by_product(products: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per listing and name, with its first sale date and its connected component as `product`."""
    listing_names = (
        _extract_listings(products)
        .groupBy(*PRODUCT_KEY, "listing")
        .agg(F.expr("date(min(first_seen)) AS start_dt"))
    )
    with_component = lookup(
        listing_names, links.select("listing", "component").distinct(), ["listing"]
    )
    return with_component.selectExpr(
        *PRODUCT_KEY, "start_dt", "coalesce(component, listing) AS product"
    )


def product_map(
    products: DataFrame, links: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Map each source product id and name to a conformed id, first sale date and package attributes.

    A stored listing keeps its id, even if a new name links it to another listing. A new listing gets the
    minimum stored id of its product. New products get ids in order of their minimum (name, feed, source id).
    `products` must contain all source records for each product it includes.
    """
    listing_names = _names_by_product(products, links)
    if stored is None:
        listing_names = listing_names.selectExpr("*", "bigint(NULL) AS stored_id")
        max_id = 0
    else:
        pruned = prune_for_join(
            stored, SOURCE_KEY, products.select("feed", "product_src_id")
        )
        stored_ids = pruned.groupBy(*SOURCE_KEY).agg(
            F.expr("min(conformed_id) AS stored_id")
        )
        listing_names = lookup(listing_names, stored_ids, SOURCE_KEY)
        max_id = get_max_id(stored, "conformed_id")
    listing_names = materialize(listing_names)
    existing_ids = (
        listing_names.filter("stored_id IS NOT NULL")
        .groupBy("product")
        .agg(F.expr("min(stored_id) AS product_id"))
    )
    new_products = (
        listing_names.groupBy("product")
        .agg(
            F.expr("min(struct(product_name, feed, src_id)) AS least"),
            F.expr("count(stored_id) AS stored_rows"),
        )
        .filter("stored_rows = 0")
    )
    new_ids = with_sequential_ids(new_products, ["least"], "product_id", max_id).select(
        "product", "product_id"
    )
    return (
        lookup(
            listing_names,
            new_ids if stored is None else new_ids.unionByName(existing_ids),
            ["product"],
        )
        .selectExpr(
            *PRODUCT_KEY, "start_dt", "coalesce(stored_id, product_id) AS conformed_id"
        )
        .withColumns(parse_package_attributes("product_name"))
    )


class SpellingMap(MergedTable):
    """Mapping table whose rows depend only on the raw text, so loads are insert-only."""

    layer = "maps"

    def __init__(
        self,
        name: str,
        columns: Mapping[str, str],
        build: Callable[..., DataFrame],
        inputs: Sequence[Target],
        keys: Sequence[str],
        **merge_options: Any,
    ):
        super().__init__(
            name,
            {"feed": TEXT, **columns},
            build=build,
            inputs=inputs,
            keys=keys,
            **merge_options,
        )

    def _derived_columns(self) -> dict[str, Column]:
        return build_lineage_columns("feed")


class KeyMap(SpellingMap):
    """Mapping table that assigns conformed ids, so its builder also receives the previously assigned ids."""

    def _build(self, run: LoadRun, inputs: Sequence[DataFrame]) -> DataFrame:
        table = self.table(run.warehouse)
        return self.build(*inputs, stored=table.read() if table.exists else None)


class ProductLinks(Target):
    """Listing-to-description links, labelled with their product's connected component and resolved incrementally."""

    joins_peers = True

    def __init__(self):
        link_key = ["listing", *_DESCRIPTION_COLUMNS]
        columns = dict.fromkeys([*link_key, "component"], TEXT)
        super().__init__(
            TableSpec(name="product_links", columns=columns, key=link_key),
            [sightings.PRODUCTS],
        )

    def load(self, run: LoadRun) -> Changes:
        table = self.table(run.warehouse)
        input_versions = self.input_versions(run.warehouse)
        if not self.is_behind(run.warehouse, run.source):
            return Changes()
        if table.exists:
            link_changes = compute_product_link_changes(
                self.input_changes(run.warehouse)[sightings.PRODUCTS], table.read()
            )
        else:
            link_changes = compute_product_link_changes(
                sightings.PRODUCTS.read(run.warehouse)
            )
        return Changes(*table.upsert(link_changes, input_versions))


def _name_map(
    name: str, build: Callable[..., DataFrame], source: Target, *extra_tracked: str
) -> KeyMap:
    columns = {"src_id": TEXT, "src_name": TEXT, "name": TEXT, "conformed_id": ID}
    tracked = ["src_name", "name", *extra_tracked]
    return KeyMap(
        name, columns, build, [source], SOURCE_KEY, tracked=tracked, nulls_differ=True
    )


CITY_SPELLINGS = SpellingMap(
    "city_spelling_map",
    {"src_city": TEXT, "city_name": TEXT},
    city_spelling_map,
    [sightings.ADDRESSES],
    ["src_city"],
    reach=ChangeScope(),
)
STATES = SpellingMap(
    "state_map",
    {"src_state": TEXT, "state_id": ID, "state_name": TEXT},
    state_map,
    [sightings.ADDRESSES],
    ["feed", "src_state"],
    reach=ChangeScope(),
)
CITIES = KeyMap(
    "city_map",
    {
        "src_city": TEXT,
        "src_state": TEXT,
        "conformed_id": ID,
        "city_name": TEXT,
        "state_id": ID,
        "state_name": TEXT,
    },
    city_map,
    [sightings.ADDRESSES, CITY_SPELLINGS, STATES],
    CITY_KEY,
    reach=ChangeScope(),
)
ADDRESSES = KeyMap(
    "address_map",
    {
        "src_id": TEXT,
        "conformed_id": ID,
        "street": TEXT,
        "city_name": TEXT,
        "zip": TEXT,
    },
    address_map,
    [sightings.ADDRESSES, CITY_SPELLINGS],
    SOURCE_KEY,
    tracked=["street", "zip"],
    reach=ChangeScope(["feed", "address_src_id"]),
)
BRANDS = _name_map("brand_map", brand_map, sightings.BRANDS)
CATEGORIES = _name_map("category_map", category_map, sightings.CATEGORIES)
SUBCATEGORIES = KeyMap(
    "subcategory_map",
    {
        "src_name": TEXT,
        "category_src_id": TEXT,
        "name": TEXT,
        "category_id": ID,
        "conformed_id": ID,
    },
    subcategory_map,
    [sightings.CATEGORIES, CATEGORIES],
    SUBCATEGORY_KEY,
)
PRODUCT_LINKS = ProductLinks()
PRODUCTS = KeyMap(
    "product_map",
    {
        "src_id": TEXT,
        "product_name": TEXT,
        "start_dt": DATE,
        "conformed_id": ID,
        **PACKAGE_COLUMNS,
    },
    product_map,
    [sightings.PRODUCTS, PRODUCT_LINKS],
    PRODUCT_KEY,
    reach=ChangeScope(
        [_LISTING_KEY_SQL],
        [
            Reference(
                sightings.PRODUCTS,
                PRODUCT_LINKS,
                {_LISTING_KEY_SQL: "listing"},
                "component",
            )
        ],
    ),
)
PROMO_CATEGORIES = _name_map(
    "promo_category_map", promo_category_map, sightings.PROMOTIONS, "conformed_id"
)
PROMO_CHANNELS = _name_map("promo_channel_map", promo_channel_map, sightings.PROMOTIONS)
PROMOTIONS = _name_map("promotion_map", promotion_map, sightings.PROMOTIONS)
SUPPLIERS = _name_map("supplier_map", supplier_map, sightings.SUPPLIERS)

ALL = (
    CITY_SPELLINGS,
    STATES,
    CITIES,
    ADDRESSES,
    BRANDS,
    CATEGORIES,
    SUBCATEGORIES,
    PRODUCTS,
    PROMO_CATEGORIES,
    PROMO_CHANNELS,
    PROMOTIONS,
    SUPPLIERS,
)
