"""Jobs that profile the raw feeds and run data quality checks on the warehouse tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.operators.integrity import find_duplicate_groups
from tillhouse.operators.versions import find_period_violations
from tillhouse.plans import checks, profiling, running_profile
from tillhouse.plans.merged import with_origin
from tillhouse.plans.sales import SALE_COLUMNS
from tillhouse.queries.replay import (
    FINAL_RUN_DATE,
    MID_YEAR_RUN_DATE,
    replay_in_two_runs,
)
from tillhouse.queries.star import load_sales_fact
from tillhouse.sources.feeds import ONLINE, read_feeds, read_lines
from tillhouse.sources.parquet import read_table, read_tables
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.warehouse import Warehouse


def screen_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of both feeds."""
    return profiling.null_screen(read_feeds(spark, data_dir))


def screen_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, invalid and null values in each typed feed column."""
    return profiling.type_screen(read_feeds(spark, data_dir))


def screen_phone_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers that do not have exactly ten digits."""
    return profiling.phone_screen(read_feeds(spark, data_dir))


def screen_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that exceed the maximum length of their warehouse column."""
    return profiling.text_length_screen(read_feeds(spark, data_dir))


def screen_key_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, employee and address ids with conflicting values for an attribute."""
    return profiling.key_consistency_screen(read_feeds(spark, data_dir))


def screen_address_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets, cities and address ids with more than one parent in the online feed."""
    return profiling.address_hierarchy_screen(read_feeds(spark, data_dir, [ONLINE]))


def screen_product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subcategories, product names and product ids that exceed the hierarchy's cardinality limits."""
    return profiling.product_hierarchy_screen(read_feeds(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each feed column."""
    return profiling.cardinality_screen(read_feeds(spark, data_dir))


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six standard data quality screens, write their findings and return a pass/fail summary."""
    return profiling.profile(
        read_feeds(spark, data_dir), new_scratch_path(spark, "profile")
    )


def profile_feeds_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run: date = MID_YEAR_RUN_DATE,
    run_date: date = FINAL_RUN_DATE,
) -> DataFrame:
    """Compute the `profile_feeds` result from the stored summaries of two runs, each reading only its own batch."""
    run = replay_in_two_runs(
        read_lines(spark, data_dir), first_run, run_date, *running_profile.ALL
    )
    return running_profile.write_cumulative_profile(
        run.warehouse, new_scratch_path(spark, "profile")
    )


def profile_columns_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run: date = MID_YEAR_RUN_DATE,
    run_date: date = FINAL_RUN_DATE,
) -> DataFrame:
    """Merge two runs' summaries into a null count, min, max and approximate distinct count per feed column."""
    run = replay_in_two_runs(
        read_lines(spark, data_dir), first_run, run_date, running_profile.COLUMNS
    )
    return running_profile.column_profile(run.warehouse)


def list_address_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct address spellings across both feeds, sorted and numbered for review."""
    return profiling.write_address_listings(
        read_lines(spark, data_dir), new_scratch_path(spark, "listings")
    )


def validate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with invalid values and return the validation result and typed values for every line."""
    return profiling.validate(
        read_feeds(spark, data_dir), new_scratch_path(spark, "validation")
    ).selectExpr(
        "feed",
        "receipt",
        "bad_columns = '' AS accepted",
        "bad_columns",
        "event_time",
        "quantity",
        "discount",
        "unit_cost",
        "unit_price",
        "amount",
    )


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, including sales with no product version valid on the sale date."""
    names = (
        "sales",
        "products",
        "customers",
        "promotions",
        "addresses",
        "cities",
        "states",
    )
    return checks.find_foreign_key_violations(
        *read_tables(spark, data_dir, *[f"core_{name}" for name in names])
    )


def check_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales in the core layer and report when they were loaded."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "core_sales"), list(SALE_COLUMNS), "ta_insert_dt"
    )


def check_address_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed addresses that are missing from the core layer or stored with a different street, city or state."""
    addresses, *parents = read_tables(
        spark, data_dir, "core_addresses", "core_cities", "core_states"
    )
    return checks.find_address_mismatches(
        read_lines(spark, data_dir), with_origin(addresses, "address_src_id"), *parents
    )


def check_product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, subcategory, category and brand combinations that are in the feeds but not in the dimension."""
    return checks.find_product_mismatches(
        read_lines(spark, data_dir), read_table(spark, data_dir, "star_products")
    )


def check_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions with overlapping validity periods, gaps or an incorrect active flag."""
    return find_period_violations(
        read_table(spark, data_dir, "core_products"), ["product_id"]
    )


def reconcile_core_and_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, subcategory and brand ids that are in the core table or the dimension, but not both."""
    return checks.find_layer_mismatches(
        *read_tables(spark, data_dir, "core_products", "star_products")
    )


def run_stored_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the standard checks, load the sales fact table and return the numeric result of each check."""
    warehouse = Warehouse.in_scratch(spark)
    checks.register_checks(warehouse, checks.STANDARD_CHECKS)
    view_loaders = {
        "offline_feed": partial(read_table, name="offline_feed"),
        "online_feed": partial(read_table, name="online_feed"),
        "core_sales": partial(read_table, name="core_sales"),
        "fact_sales": load_sales_fact,
        "address_mismatches": check_address_hierarchy,
        "product_mismatches": check_product_hierarchy,
        "layer_mismatches": reconcile_core_and_star,
    }
    tables = map_concurrently(
        spark, lambda loader: loader(spark, data_dir), view_loaders.values()
    )
    return checks.run_checks(warehouse, dict(zip(view_loaders, tables)))
