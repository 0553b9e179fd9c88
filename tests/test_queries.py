"""Compare the output of every built-in job with its DuckDB reference SQL."""

import pytest

from tests.support import assert_matches_sql
from tillhouse.queries import (
    entities,
    entities_sql,
    maps,
    maps_sql,
    operations,
    operations_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    star,
    star_sql,
    synthetic,
    synthetic_sql,
)

EXPECTED_SQL = {
    maps.map_city_spellings: maps_sql.CITY_SPELLINGS,
    maps.map_states: maps_sql.STATE_MAP,
    maps.map_cities_by_state: maps_sql.CITY_MAP,
    maps.map_addresses: maps_sql.ADDRESS_MAP,
    maps.map_addresses_incremental: maps_sql.MERGED_ADDRESS_MAP,
    maps.map_brands: maps_sql.BRAND_MAP,
    maps.map_suppliers: maps_sql.SUPPLIER_MAP,
    maps.map_promotions: maps_sql.PROMOTION_MAP,
    maps.map_promo_categories: maps_sql.PROMO_CATEGORY_MAP,
    maps.map_promo_channels: maps_sql.PROMO_CHANNEL_MAP,
    maps.map_product_categories: maps_sql.CATEGORY_MAP,
    maps.map_product_subcategories: maps_sql.SUBCATEGORY_MAP,
    maps.parse_product_names: maps_sql.PACKAGE_ATTRIBUTES,
    maps.map_products: maps_sql.PRODUCT_MAP,
    maps.map_products_incremental: maps_sql.MERGED_PRODUCT_MAP,
    maps.load_mapping_layer: maps_sql.MAP_SIZES,
    entities.load_brands: entities_sql.BRANDS,
    entities.load_suppliers: entities_sql.SUPPLIERS,
    entities.load_product_categories: entities_sql.CATEGORIES,
    entities.load_product_subcategories: entities_sql.SUBCATEGORIES,
    entities.load_product_history: entities_sql.PRODUCT_HISTORY,
    entities.load_states_and_cities: entities_sql.STATES_AND_CITIES,
    entities.load_addresses: entities_sql.ADDRESSES,
    entities.load_promotions: entities_sql.PROMOTIONS,
    entities.load_payment_methods_and_channels: entities_sql.PAYMENT_METHODS_AND_CHANNELS,
    entities.load_entity_layer: entities_sql.ENTITY_SIZES,
    entities.load_core_sales: entities_sql.NORMALISED_SALES,
    entities.upsert_employees: entities_sql.UPSERTED_EMPLOYEES,
    entities.upsert_stores: entities_sql.UPSERTED_STORES,
    entities.upsert_customers: entities_sql.UPSERTED_CUSTOMERS,
    entities.merge_product_versions: entities_sql.MERGED_PRODUCT_VERSIONS,
    entities.link_customer_keys: entities_sql.LINKED_CUSTOMERS,
    star.product_dimension: star_sql.PRODUCT_DIMENSION,
    star.store_dimension: star_sql.STORE_DIMENSION,
    star.load_star_dimensions: star_sql.DIMENSION_ROWS,
    star.customer_dimension: star_sql.CUSTOMER_DIMENSION,
    star.sync_product_dimension: star_sql.SYNCED_PRODUCT_DIMENSION,
    star.load_sales_fact: star_sql.SALES_FACT,
    star.reload_fact_window: star_sql.RELOADED_MONTHS,
    star.propagate_customer_changes: star_sql.CUSTOMER_CHANGES,
    quality.screen_nulls: quality_sql.NULL_COUNTS,
    quality.screen_types: quality_sql.TYPE_COUNTS,
    quality.screen_phone_lengths: quality_sql.INVALID_PHONES,
    quality.screen_text_lengths: quality_sql.OVERLONG_TEXTS,
    quality.screen_key_consistency: quality_sql.INCONSISTENT_KEYS,
    quality.screen_address_hierarchy: quality_sql.ADDRESS_HIERARCHY_VIOLATIONS,
    quality.screen_product_hierarchy: quality_sql.PRODUCT_HIERARCHY_VIOLATIONS,
    quality.profile_feeds: quality_sql.PROFILE_SUMMARY,
    quality.profile_feeds_incremental: quality_sql.PROFILE_SUMMARY,
    quality.list_address_spellings: quality_sql.ADDRESS_SPELLINGS,
    quality.validate_feed_lines: quality_sql.LINE_VALIDATION_RESULTS,
    quality.check_referential_integrity: quality_sql.FOREIGN_KEY_VIOLATIONS,
    quality.check_duplicate_sales: quality_sql.DUPLICATE_SALES,
    quality.check_address_hierarchy: quality_sql.ADDRESS_MISMATCHES,
    quality.check_product_hierarchy: quality_sql.PRODUCT_MISMATCHES,
    quality.check_version_intervals: quality_sql.VALIDITY_PERIOD_VIOLATIONS,
    quality.reconcile_core_and_star: quality_sql.LAYER_MISMATCHES,
    quality.run_stored_checks: quality_sql.CHECK_RESULTS,
    operations.latest_run_per_step: operations_sql.LATEST_STEPS,
    operations.load_step_totals: operations_sql.STEP_TOTALS,
    operations.feed_mark_history: operations_sql.WATERMARK_HISTORY,
    operations.shared_mark_losses: operations_sql.SHARED_WATERMARK_LOSSES,
    operations.audit_customer_merges: operations_sql.CUSTOMER_MERGE_COUNTS,
    operations.count_repeated_lines: operations_sql.DUPLICATE_LINE_COUNTS,
    operations.export_unified_feed: operations_sql.UNIFIED_FEED,
    reports.monthly_sales_by_brand: reports_sql.MONTHLY_BRAND_SALES,
    reports.top_products_across_channels: reports_sql.TOP_PRODUCTS,
    reports.profit_by_product_hierarchy: reports_sql.HIERARCHY_PROFIT,
    reports.promotion_discount_report: reports_sql.PROMOTION_RESULTS,
    reports.sales_by_customer_geography: reports_sql.CUSTOMER_GEOGRAPHY,
    reports.sales_by_customer_age: reports_sql.AGE_GROUP_SALES,
    reports.cost_drift_by_month: reports_sql.MONTHLY_COST_DRIFT,
    reports.sales_by_weekday_and_hour: reports_sql.WEEKDAY_HOUR_SALES,
    reports.daily_sales_calendar: reports_sql.DAILY_SALES_CALENDAR,
    reports.sales_by_time_of_day: reports_sql.TIME_OF_DAY_SALES,
    synthetic.parse_catalog_lists: synthetic_sql.LIST_ENTRIES,
    synthetic.expand_catalog_hierarchy: synthetic_sql.PRODUCT_CATALOG,
}

# The reference SQL cannot predict surrogate ID values, so they are validated separately.
# Each spec is (ID column, natural key columns, columns that scope its uniqueness).
MEMBER_ID_SPEC = ("member_id", ["origin", "src_id"], [])
SURROGATE_ID_SPECS = {
    entities.load_brands: MEMBER_ID_SPEC,
    entities.load_suppliers: MEMBER_ID_SPEC,
    entities.load_product_categories: MEMBER_ID_SPEC,
    entities.load_product_subcategories: MEMBER_ID_SPEC,
    entities.load_product_history: MEMBER_ID_SPEC,
    entities.load_addresses: MEMBER_ID_SPEC,
    entities.load_promotions: MEMBER_ID_SPEC,
    entities.load_states_and_cities: ("member_id", ["origin", "src_id"], ["entity"]),
    entities.load_payment_methods_and_channels: (
        "member_id",
        ["origin", "src_id", "name"],
        ["entity"],
    ),
    entities.upsert_employees: ("employee_id", ["employee_key"], []),
    entities.upsert_stores: ("store_id", ["store_key"], []),
    entities.upsert_customers: ("customer_id", ["stored_id", "customer_src_id"], []),
    entities.merge_product_versions: (
        "product_id",
        ["stored_product_id", "product_src_id"],
        [],
    ),
    star.product_dimension: ("product_surr_id", ["origin", "src_id", "start_dt"], []),
    star.store_dimension: ("store_surr_id", ["store_key"], []),
    star.load_star_dimensions: (
        "surr_id",
        ["origin", "src_id", "label"],
        ["dimension"],
    ),
    star.customer_dimension: ("customer_surr_id", ["customer_id"], []),
    star.sync_product_dimension: (
        "product_surr_id",
        ["stored_surr_id", "product_id", "start_dt"],
        [],
    ),
}
DEFAULT_MEMBERS = {("manual", "n.a."), ("manual", "n.a.", "n.a."), (-1,)}


def assert_valid_surrogate_ids(rows, id_column, key_columns, scope_columns):
    """Assert that existing IDs are kept, new IDs exceed them, default members get -1, and IDs map 1:1 to keys."""
    max_existing_id = 0
    if key_columns[0].startswith("stored_"):
        existing_rows = [row for row in rows if row[key_columns[0]] is not None]
        assert all(row[id_column] == row[key_columns[0]] for row in existing_rows)
        max_existing_id = max(
            [max_existing_id, *(row[id_column] for row in existing_rows)]
        )
        rows = [row for row in rows if row[key_columns[0]] is None]
    assignments = {
        (
            tuple(row[name] for name in scope_columns),
            tuple(row[name] for name in key_columns),
            row[id_column],
        )
        for row in rows
    }
    assert all(
        surr_id == -1 if key in DEFAULT_MEMBERS else surr_id > max_existing_id
        for _, key, surr_id in assignments
    )
    assert len(assignments) == len({(scope, key) for scope, key, _ in assignments})
    assert len(assignments) == len(
        {(scope, surr_id) for scope, _, surr_id in assignments}
    )


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(job, results, duck):
    rows = results[job].result()
    assert_matches_sql(rows, duck, EXPECTED_SQL[job])
    unchecked_columns = set(rows[0].asDict()) - set(duck.sql(EXPECTED_SQL[job]).columns)
    if job in SURROGATE_ID_SPECS:
        assert_valid_surrogate_ids(rows, *SURROGATE_ID_SPECS[job])
        unchecked_columns.remove(SURROGATE_ID_SPECS[job][0])
    assert not unchecked_columns
