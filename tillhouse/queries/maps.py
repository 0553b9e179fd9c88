"""Jobs that conform the keys and spellings of the two feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.conventions import TEXT
from tillhouse.functions.packages import parse_package_attributes
from tillhouse.operators.rows import union_by_name
from tillhouse.plans import maps
from tillhouse.plans.merged import merge_action_sql
from tillhouse.queries.replay import (
    FINAL_RUN_DATE,
    MID_YEAR_RUN_DATE,
    replay_and_read,
    repeat,
    replay_in_two_runs,
    replay_once,
)
from tillhouse.sources.feeds import read_lines
from tillhouse.sources.literals import create_literal_df

_NAME_MAP_COLUMNS = ("feed", "src_id", "src_name", "name", "conformed_id")
_ADDRESS_MAP_COLUMNS = ("feed", "src_id", "conformed_id", "street", "city_name", "zip")
_PRODUCT_MAP_COLUMNS = ("feed", "src_id", "product_name", "start_dt", "conformed_id")


def map_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw city spelling to its normalised name."""
    return replay_and_read(spark, data_dir, maps.CITY_SPELLINGS).select(
        "src_city", "city_name"
    )


def map_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feed's state spellings to the fifty US states, excluding unmatched values."""
    return replay_and_read(spark, data_dir, maps.STATES).select(
        "feed", "src_state", "state_id", "state_name"
    )


def map_cities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform city ids across feeds and spellings, keeping same-named cities in different states distinct."""
    cities = replay_and_read(spark, data_dir, maps.CITIES)
    return cities.selectExpr(
        *maps.CITY_KEY, "conformed_id AS city_id", "city_name", "state_id", "state_name"
    )


def map_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the address ids of both feeds to one conformed id per normalised street, city and postal code."""
    return replay_and_read(spark, data_dir, maps.ADDRESSES).select(
        *_ADDRESS_MAP_COLUMNS
    )


def map_addresses_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run: date = MID_YEAR_RUN_DATE,
    run_date: date = FINAL_RUN_DATE,
) -> DataFrame:
    """Load the address map in two runs and return each row with its merge action from the second run."""
    run = replay_in_two_runs(
        read_lines(spark, data_dir), first_run, run_date, maps.ADDRESSES
    )
    return maps.ADDRESSES.read(run.warehouse).selectExpr(
        *_ADDRESS_MAP_COLUMNS, f"{merge_action_sql(run)} AS action"
    )


def map_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one conformed id per brand, regardless of source id and case."""
    return replay_and_read(spark, data_dir, maps.BRANDS).select(*_NAME_MAP_COLUMNS)


def map_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one conformed id per supplier, matching on the upper-cased name."""
    return replay_and_read(spark, data_dir, maps.SUPPLIERS).select(*_NAME_MAP_COLUMNS)


def map_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one conformed id per promotion name, ignoring case and surrounding quotes."""
    return replay_and_read(spark, data_dir, maps.PROMOTIONS).select(*_NAME_MAP_COLUMNS)


def map_promo_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one conformed id per promotion category, merging all variants of "no discount"."""
    return replay_and_read(spark, data_dir, maps.PROMO_CATEGORIES).select(
        *_NAME_MAP_COLUMNS
    )


def map_promo_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one conformed id per promotion channel, defaulting to "no discount" if its name is always null."""
    return replay_and_read(spark, data_dir, maps.PROMO_CHANNELS).select(
        *_NAME_MAP_COLUMNS
    )


def map_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one conformed id per product category with a non-null name."""
    return replay_and_read(spark, data_dir, maps.CATEGORIES).select(*_NAME_MAP_COLUMNS)


def map_product_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one conformed id per subcategory within its category, ignoring plural and "class" suffixes."""
    subcategories = replay_and_read(spark, data_dir, maps.SUBCATEGORIES)
    return subcategories.select(
        *maps.SUBCATEGORY_KEY, "name", "category_id", "conformed_id"
    )


def parse_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the form, unit, mass and package size from each distinct product name in the feeds."""
    names = read_lines(spark, data_dir).selectExpr(
        "upper(product_name) AS product_name"
    )
    return (
        names.filter("product_name IS NOT NULL")
        .distinct()
        .withColumns(parse_package_attributes("product_name"))
    )


def map_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each product to one conformed id across feeds, renames and source id changes."""
    return replay_and_read(spark, data_dir, maps.PRODUCTS).select(*_PRODUCT_MAP_COLUMNS)


def map_products_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run: date = MID_YEAR_RUN_DATE,
    run_date: date = FINAL_RUN_DATE,
) -> DataFrame:
    """Load the product map in two runs and return each row with the number of the run that inserted it."""
    run = replay_in_two_runs(
        read_lines(spark, data_dir), first_run, run_date, maps.PRODUCTS
    )
    return maps.PRODUCTS.read(run.warehouse).selectExpr(
        *_PRODUCT_MAP_COLUMNS, "insert_run_no AS run_no"
    )


# Job name -> (mapping table, column that identifies its members).
_MAP_MEMBERS = {
    "map_city_spellings": (maps.CITY_SPELLINGS, "city_name"),
    "map_states": (maps.STATES, "state_id"),
    "map_cities_by_state": (maps.CITIES, "conformed_id"),
    "map_addresses": (maps.ADDRESSES, "conformed_id"),
    "map_brands": (maps.BRANDS, "conformed_id"),
    "map_product_categories": (maps.CATEGORIES, "conformed_id"),
    "map_product_subcategories": (maps.SUBCATEGORIES, "conformed_id"),
    "map_products": (maps.PRODUCTS, "conformed_id"),
    "map_promo_categories": (maps.PROMO_CATEGORIES, "conformed_id"),
    "map_promo_channels": (maps.PROMO_CHANNELS, "conformed_id"),
    "map_promotions": (maps.PROMOTIONS, "conformed_id"),
    "map_suppliers": (maps.SUPPLIERS, "conformed_id"),
}


def load_mapping_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all twelve mapping tables twice and report their sizes and the number of rows changed by the rerun."""
    rerun = repeat(replay_once(spark, data_dir, *maps.ALL), *maps.ALL)
    map_dfs = [
        key_map.read(rerun.warehouse).selectExpr(
            f"'{name}' AS map_name",
            f"string({member_column}) AS member",
            f"{merge_action_sql(rerun)} AS action",
        )
        for name, (key_map, member_column) in _MAP_MEMBERS.items()
    ]
    placeholder_df = create_literal_df(
        spark, [{"map_name": name} for name in _MAP_MEMBERS], {"map_name": TEXT}
    )
    return (
        union_by_name([*map_dfs, placeholder_df])
        .groupBy("map_name")
        .agg(
            F.expr("count(action) AS row_count"),
            F.expr("count(DISTINCT member) AS member_count"),
            F.expr("count_if(action != 'N') AS changed_on_rerun"),
        )
    )
