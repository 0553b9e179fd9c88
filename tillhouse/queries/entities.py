"""Jobs that load the normalised layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.conventions import UNKNOWN_ID
from tillhouse.operators.joins import Lookup, lookup, lookup_all
from tillhouse.operators.keys import get_max_id
from tillhouse.operators.rows import union_by_name
from tillhouse.plans import adopted, entities, sightings
from tillhouse.plans.entities import Entity
from tillhouse.plans.members.people import resolve_customer_identities
from tillhouse.plans.members.places import get_latest_stores
from tillhouse.plans.members.resolution import MEMBER_KEY, member_key_exprs
from tillhouse.plans.merged import merge_action_sql
from tillhouse.plans.run import LoadRun
from tillhouse.plans.sales import SALES
from tillhouse.queries.replay import (
    FINAL_RUN_DATE,
    MID_YEAR_RUN_DATE,
    run_on_existing_tables,
    filter_delivered_before,
    replay_and_read,
    repeat,
    replay_in_two_runs,
    replay_once,
)
from tillhouse.sources.feeds import OFFLINE, ONLINE, read_lines
from tillhouse.sources.parquet import read_table
from tillhouse.sources.warehouse import Warehouse


def _select_members(df: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    return df.selectExpr(
        "origin", "src_id", f"{entity.id_column} AS member_id", *columns
    )


def _join_parent(
    df: DataFrame, warehouse: Warehouse, parent: Entity, *columns: str
) -> DataFrame:
    return lookup(
        df,
        parent.read(warehouse).selectExpr(parent.id_column, *columns),
        [parent.id_column],
    )


def load_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load brands from the key map, or directly from a feed when their lines have no source id."""
    return _select_members(
        replay_and_read(spark, data_dir, entities.BRANDS),
        entities.BRANDS,
        "brand_name AS name",
    )


def load_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load suppliers, applying survivorship rules to phone and email across both feeds."""
    suppliers = replay_and_read(spark, data_dir, entities.SUPPLIERS)
    return _select_members(
        suppliers,
        entities.SUPPLIERS,
        "supplier_name AS name",
        "supplier_phone_num AS phone",
        "supplier_email AS email",
    )


def load_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load product categories with their descriptions."""
    categories = replay_and_read(spark, data_dir, entities.CATEGORIES)
    return _select_members(
        categories,
        entities.CATEGORIES,
        "prod_category_name AS name",
        "prod_category_descr AS description",
    )


def load_product_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subcategories with their descriptions and category names."""
    warehouse = replay_once(spark, data_dir, entities.SUBCATEGORIES).warehouse
    return _select_members(
        _join_parent(
            entities.SUBCATEGORIES.read(warehouse),
            warehouse,
            entities.CATEGORIES,
            "prod_category_name",
        ),
        entities.SUBCATEGORIES,
        "prod_subcategory_name AS name",
        "prod_subcategory_descr AS description",
        "prod_category_name AS category_name",
    )


def load_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load SCD2 product history: one version per name a product was sold under, with no gaps or overlaps."""
    versions = replay_and_read(spark, data_dir, entities.PRODUCTS)
    return versions.selectExpr(
        "origin",
        "src_id",
        "start_dt",
        "product_id AS member_id",
        "product_name",
        "end_dt",
        "is_active",
    )


def load_states_and_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load states and cities, including each city's state name."""
    warehouse = replay_once(spark, data_dir, entities.CITIES).warehouse
    states = _select_members(
        entities.STATES.read(warehouse), entities.STATES, "state_name AS name"
    )
    cities = _join_parent(
        entities.CITIES.read(warehouse), warehouse, entities.STATES, "state_name"
    )
    cities = _select_members(
        cities, entities.CITIES, "city_name AS name", "state_name AS parent_name"
    )
    return union_by_name(
        [
            states.selectExpr("'states' AS entity", "*"),
            cities.selectExpr("'cities' AS entity", "*"),
        ]
    )


def load_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load addresses with their city and state names."""
    warehouse = replay_once(spark, data_dir, entities.ADDRESSES).warehouse
    addresses = _join_parent(
        entities.ADDRESSES.read(warehouse),
        warehouse,
        entities.CITIES,
        "city_name",
        "state_id",
    )
    addresses = _join_parent(addresses, warehouse, entities.STATES, "state_name")
    return _select_members(
        addresses,
        entities.ADDRESSES,
        "address_descr AS street",
        "zip_code AS zip",
        "city_name",
        "state_name",
    )


def load_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load promotions with their discount, category and channel."""
    warehouse = replay_once(spark, data_dir, entities.PROMOTIONS).warehouse
    promotions = entities.PROMOTIONS.read(warehouse)
    promotions = _join_parent(
        promotions,
        warehouse,
        entities.PROMO_CATEGORIES,
        "promo_category_name AS category_name",
    )
    promotions = _join_parent(
        promotions,
        warehouse,
        entities.PROMO_CHANNELS,
        "promo_channel_name AS channel_name",
    )
    return _select_members(
        promotions,
        entities.PROMOTIONS,
        "promo_name AS name",
        "promo_discount AS discount",
        "category_name",
        "channel_name",
    )


def load_payment_methods_and_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop feed's payment methods and the two sales channels after loading both twice."""
    name_columns = {
        entities.PAYMENT_METHODS: "payment_method_name",
        entities.SALES_CHANNELS: "sales_channel_name",
    }
    warehouse = repeat(
        replay_once(spark, data_dir, *name_columns, feeds=[OFFLINE]), *name_columns
    ).warehouse
    return union_by_name(
        entity.read(warehouse).selectExpr(
            f"'{entity.entity}' AS entity",
            "origin",
            "src_id",
            f"{name_column} AS name",
            f"{entity.id_column} AS member_id",
        )
        for entity, name_column in name_columns.items()
    )


def load_entity_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sixteen entities, and count their stored rows by origin."""
    warehouse = replay_once(spark, data_dir, *entities.ALL).warehouse
    origins = union_by_name(
        entity.read(warehouse).selectExpr(f"'{entity.entity}' AS entity", "origin")
        for entity in entities.ALL
    )
    return origins.groupBy("entity", "origin").agg(F.expr("count(*) AS row_count"))


# Entities conformed by name, mapped to the attributes that later loads overwrite (SCD1).
_SCD1_ATTRIBUTES = {
    entities.SUPPLIERS: [
        "supplier_name AS name",
        "supplier_phone_num AS phone",
        "supplier_email AS email",
    ],
    entities.PROMOTIONS: ["promo_name AS name", "promo_discount AS discount"],
    entities.BRANDS: ["brand_name AS name"],
    entities.CATEGORIES: ["prod_category_name AS name"],
    entities.PROMO_CATEGORIES: ["promo_category_name AS name"],
    entities.PROMO_CHANNELS: ["promo_channel_name AS name"],
}


def load_entities_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run: date = MID_YEAR_RUN_DATE,
    run_date: date = FINAL_RUN_DATE,
) -> DataFrame:
    """Load all key maps and entities in two runs; the second includes later web feed deliveries (`followup_feed`).

    Returns the members of the entities conformed by name, with their source id count and the second
    run's merge action. Members are never split or deleted, regardless of how their source ids are renamed.
    """
    followup_lines = ONLINE.align(
        read_table(spark, data_dir, "followup_feed", ONLINE.delivered_schema)
    )
    run = replay_in_two_runs(
        union_by_name([read_lines(spark, data_dir), followup_lines]),
        first_run,
        run_date,
        *entities.ALL,
    )

    def build_summary(entity: Entity) -> DataFrame:
        key_map = entity.key_map.read(run.warehouse).selectExpr(
            *member_key_exprs("conformed_id", [])
        )
        members = entity.read(run.warehouse).join(
            key_map.groupBy(*MEMBER_KEY).count(), list(MEMBER_KEY), "left"
        )
        audit_exprs = [
            "coalesce(count, 0) AS mapped_ids",
            f"{merge_action_sql(run)} AS action",
        ]
        return _select_members(
            members,
            entity,
            f"'{entity.entity}' AS entity",
            *_SCD1_ATTRIBUTES[entity],
            *audit_exprs,
        )

    attributes = ["name", "phone", "email", "discount"]
    return union_by_name(map(build_summary, _SCD1_ATTRIBUTES)).select(
        "entity", *MEMBER_KEY, "member_id", *attributes, "mapped_ids", "action"
    )


def load_core_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load normalised sales and resolve each of the eight foreign keys to its natural key."""
    warehouse = replay_once(spark, data_dir, SALES).warehouse
    qualified_key_sql = "origin || ':' || src_id"
    natural_keys = {
        "channel": (entities.SALES_CHANNELS, "sales_channel_name"),
        "product_ref": (entities.PRODUCTS, qualified_key_sql),
        "supplier_ref": (entities.SUPPLIERS, qualified_key_sql),
        "promo_ref": (entities.PROMOTIONS, qualified_key_sql),
        "employee_key": (entities.EMPLOYEES, "src_id"),
        "customer_key": (entities.CUSTOMERS, "src_id"),
        "store_key": (entities.STORES, "src_id"),
        "payment_key": (entities.PAYMENT_METHODS, "src_id"),
    }
    lookups = [
        Lookup(
            entity.members(warehouse).selectExpr(
                entity.id_column, f"{key_expr} AS {alias}"
            ),
            [entity.id_column],
        )
        for alias, (entity, key_expr) in natural_keys.items()
    ]
    measures = [
        "unit_cost_dollar_amount AS unit_cost",
        "sales_quantity AS quantity",
        "sales_dollar_amount AS amount",
    ]
    return lookup_all(SALES.read(warehouse), lookups).selectExpr(
        "event_dt", "sales_time", *natural_keys, *measures
    )


def upsert_employees(
    spark: SparkSession,
    data_dir: str,
    first_run: date = MID_YEAR_RUN_DATE,
    run_date: date = FINAL_RUN_DATE,
) -> DataFrame:
    """Upsert employees in a mid-year run and a final run; the second overwrites only phone, email and job title."""
    run = replay_in_two_runs(
        read_lines(spark, data_dir, [OFFLINE]), first_run, run_date, entities.EMPLOYEES
    )
    return (
        entities.EMPLOYEES.read(run.warehouse)
        .filter(f"employee_id != {UNKNOWN_ID}")
        .selectExpr(
            "src_id AS employee_key",
            "employee_id",
            "employee_first_name AS first_name",
            "employee_last_name AS last_name",
            "employee_birth_dt AS birth_dt",
            "employee_phone_num AS phone",
            "employee_gender AS gender",
            "employee_email AS email",
            "job_title",
            "ta_insert_dt AS insert_dt",
            "ta_update_dt AS update_dt",
        )
    )


def upsert_stores(
    spark: SparkSession,
    data_dir: str,
    first_run: date = MID_YEAR_RUN_DATE,
    run_date: date = FINAL_RUN_DATE,
) -> DataFrame:
    """Upsert stores in a mid-year run and a final run, without resolving addresses or overwriting opening dates."""
    lines = read_lines(spark, data_dir, [OFFLINE])
    warehouse = Warehouse.in_scratch(spark)
    for load_date, batch_df in (
        (first_run, filter_delivered_before(lines, first_run)),
        (run_date, lines),
    ):
        entities.STORES.merge(
            LoadRun(warehouse, load_date),
            get_latest_stores(sightings.STORES.of(batch_df)),
        )
    return (
        entities.STORES.read(warehouse)
        .filter(f"store_id != {UNKNOWN_ID}")
        .selectExpr(
            "src_id AS store_key",
            "store_id",
            "store_name",
            "address_src_id",
            "build_num",
            "store_email AS email",
            "store_phone_num AS phone",
            "opening_dt",
            "floor_space",
            "ta_insert_dt AS insert_dt",
            "ta_update_dt AS update_dt",
        )
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the web feed into the existing `core_customers` and return each row with its merge action."""
    run = run_on_existing_tables(spark, data_dir, entities.CUSTOMERS)
    lines = read_lines(spark, data_dir, [ONLINE])
    addresses = read_table(spark, data_dir, "core_addresses")
    entities.CUSTOMERS.merge(run, adopted.build_customer_updates(lines, addresses))
    return entities.CUSTOMERS.read(run.warehouse).selectExpr(
        "customer_id",
        f"if({merge_action_sql(run)} = 'I', NULL, customer_id) AS stored_id",
        "customer_src_id",
        "customer_first_name AS first_name",
        "customer_last_name AS last_name",
        "customer_phone_num AS phone",
        "customer_email AS email",
        "customer_gender AS gender",
        "customer_birth_dt AS birth_dt",
        "account_reg_dt AS reg_dt",
        "customer_address_id AS address_id",
        f"{merge_action_sql(run)} AS action",
    )


def merge_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the shop feed's new and late-arriving product versions into the existing `core_products`."""
    run = run_on_existing_tables(spark, data_dir, entities.PRODUCTS)
    existing_df = entities.PRODUCTS.table(run.warehouse).read()
    entities.PRODUCTS.merge(
        run,
        adopted.build_version_candidates(
            read_lines(spark, data_dir, [OFFLINE]), existing_df
        ),
    )
    return entities.PRODUCTS.read(run.warehouse).selectExpr(
        "product_id",
        f"if(product_id > {get_max_id(existing_df, 'product_id')}, NULL, product_id) AS stored_product_id",
        "source_system",
        "product_src_id",
        "product_name",
        "start_dt",
        "end_dt",
        "is_active",
        f"{merge_action_sql(run)} AS action",
    )


def link_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each web feed customer key to a person by linking keys that share an email address."""
    return resolve_customer_identities(read_lines(spark, data_dir, [ONLINE]))
