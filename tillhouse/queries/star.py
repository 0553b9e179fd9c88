"""Jobs that load the dimension tables and the sales fact table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.conventions import ID, TEXT, UNKNOWN_ID
from tillhouse.functions.dates import year_month
from tillhouse.functions.measures import sum_money_columns
from tillhouse.functions.packages import PACKAGE_COLUMNS
from tillhouse.operators.calendars import MonthWindow
from tillhouse.operators.joins import join_on, lookup
from tillhouse.operators.keys import get_max_id
from tillhouse.operators.rows import union_by_name
from tillhouse.plans import adopted, customer_changes, dimensions, entities
from tillhouse.plans.dimensions import Dimension
from tillhouse.plans.fact import (
    FACT,
    FACT_COLUMNS,
    ROLLING_MONTHS,
    FactLookups,
    SalesFact,
    fact_rows,
    initial_load_window,
)
from tillhouse.plans.merged import merge_action_sql, with_origin
from tillhouse.plans.run import LoadRun
from tillhouse.queries.replay import FINAL_RUN_DATE, run_on_existing_tables, replay_once
from tillhouse.sources.compaction import FILE_BYTES, compact, get_partition_file_stats
from tillhouse.sources.feeds import ONLINE
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.parquet import read_table, read_tables
from tillhouse.sources.warehouse import Warehouse

# Default run dates for the existing warehouse's sales: midway through the final year of data, and after the data ends.
INTERIM_FACT_RUN_DATE = date(2023, 7, 1)
FACT_RUN_DATE = date(2024, 1, 15)


class StoredSales:
    """The sales table of an existing warehouse and the lookup tables used to resolve its keys."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.sales, self.products, self.customers, self.promotions = read_tables(
            spark,
            data_dir,
            "core_sales",
            "star_products",
            "core_customers",
            "core_promotions",
        )

    def lookups(self, window: MonthWindow) -> FactLookups:
        return FactLookups.of_tables(
            self.products, self.customers, self.promotions, window
        )

    def facts(self, window: MonthWindow, loaded_by: date | None = None) -> DataFrame:
        """Build the fact rows for `window`, optionally limited to sales inserted on or before `loaded_by`."""
        sales = (
            self.sales.filter(f"ta_insert_dt <= DATE '{loaded_by}'")
            if loaded_by
            else self.sales
        )
        return fact_rows(sales, self.lookups(window), window)


def _read_non_default_members(dimension: Dimension, warehouse: Warehouse) -> DataFrame:
    return dimension.read(warehouse).filter(f"{dimension.key_column} != {UNKNOWN_ID}")


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product version in the feeds, with its package attributes and hierarchy."""
    warehouse = replay_once(spark, data_dir, dimensions.PRODUCTS).warehouse
    return _read_non_default_members(dimensions.PRODUCTS, warehouse).selectExpr(
        "origin",
        "src_id",
        "start_dt",
        "product_surr_id",
        "product_name",
        "end_dt",
        "is_active",
        *PACKAGE_COLUMNS,
        "prod_subcategory_name AS subcategory_name",
        "prod_category_name AS category_name",
        "brand_name",
    )


def store_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every store in the offline feed, with its street, city and state."""
    warehouse = replay_once(spark, data_dir, dimensions.STORES).warehouse
    return _read_non_default_members(dimensions.STORES, warehouse).selectExpr(
        "src_id AS store_key",
        "store_id AS store_surr_id",
        "store_name",
        "build_num",
        "store_phone_num AS phone",
        "store_email AS email",
        "opening_dt",
        "floor_space",
        "address_descr AS street",
        "zip_code AS zip",
        "city_name",
        "state_name",
    )


def load_star_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight dimensions and return each non-default member with its label and parent label."""
    warehouse = replay_once(spark, data_dir, *dimensions.ALL).warehouse
    label_columns = {
        dimensions.PRODUCTS: ("product_name", "prod_category_name"),
        dimensions.STORES: ("store_name", "state_name"),
        dimensions.PROMOTIONS: ("promo_name", "promo_category_name"),
        dimensions.CUSTOMERS: ("customer_last_name", "NULL"),
        dimensions.EMPLOYEES: ("employee_last_name", "NULL"),
        dimensions.SUPPLIERS: ("supplier_name", "NULL"),
        dimensions.PAYMENT_METHODS: ("payment_method_name", "NULL"),
        dimensions.SALES_CHANNELS: ("sales_channel_name", "NULL"),
    }
    return union_by_name(
        _read_non_default_members(dimension, warehouse).selectExpr(
            f"'{dimension.entity.entity}' AS dimension",
            "origin",
            "src_id",
            f"{label} AS label",
            f"string({parent_label}) AS parent_label",
            f"{dimension.key_column} AS surr_id",
        )
        for dimension, (label, parent_label) in label_columns.items()
    )


def read_stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers of an existing warehouse, denormalised with their address, city and state."""
    tables = read_tables(
        spark,
        data_dir,
        "core_customers",
        "core_addresses",
        "core_cities",
        "core_states",
    )
    return dimensions.flatten_customers(*tables)


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, including its default member, from an existing normalised layer."""
    run = LoadRun(Warehouse.in_scratch(spark), FINAL_RUN_DATE)
    dimension = dimensions.customer_dimension("customer_surr_id")
    dimension.merge(
        run, with_origin(read_stored_customers(spark, data_dir), "customer_src_id")
    )
    return dimension.read(run.warehouse).selectExpr(
        "customer_id",
        "customer_surr_id",
        "customer_first_name AS first_name",
        "customer_last_name AS last_name",
        "customer_phone_num AS phone",
        "customer_email AS email",
        "customer_gender AS gender",
        "customer_birth_dt AS birth_dt",
        "account_reg_dt AS reg_dt",
        "customer_address_id AS address_id",
        *dimensions.ADDRESS_COLUMNS,
    )


def propagate_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each `followup_feed` delivery into the dimension of existing customers and return its changes."""
    lines = ONLINE.align(
        read_table(spark, data_dir, "followup_feed", ONLINE.delivered_schema)
    )
    delivery_dates = sorted(
        day for (day,) in lines.select("delivered_on").distinct().collect()
    ) or [FINAL_RUN_DATE]
    initial_run = run_on_existing_tables(
        spark, data_dir, *customer_changes.DIMENSION.inputs, run_date=delivery_dates[0]
    )
    customer_changes.refresh_dimension(initial_run)
    max_existing_id = get_max_id(
        entities.CUSTOMERS.read(initial_run.warehouse), "customer_id"
    )
    changes = []
    for day in delivery_dates:
        run = LoadRun(initial_run.warehouse, day)
        delivery = lines.filter(f"delivered_on = DATE '{day}'")
        changes.append(
            customer_changes.merge_delivery(run, delivery).withColumn(
                "delivered_on", F.lit(day)
            )
        )
    return union_by_name(changes).selectExpr(
        "delivered_on",
        "src_id AS customer_src_id",
        f"if(customer_id > {max_existing_id}, NULL, customer_id) AS stored_id",
        "cause",
        "customer_first_name AS first_name",
        "customer_last_name AS last_name",
        "customer_phone_num AS phone",
        "customer_address_id AS address_id",
        "address_descr",
        "zip_code",
        "city_name",
        "state_name",
    )


def sync_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge `core_products` into the existing `star_products` and return each row with its merge action."""
    run = run_on_existing_tables(spark, data_dir, dimensions.PRODUCTS)
    products = read_table(spark, data_dir, "core_products")
    dimensions.PRODUCTS.merge(
        run,
        adopted.build_dimension_versions(
            products, dimensions.PRODUCTS.read(run.warehouse)
        ),
    )
    return dimensions.PRODUCTS.read(run.warehouse).selectExpr(
        "product_surr_id",
        f"if({merge_action_sql(run)} = 'I', NULL, product_surr_id) AS stored_surr_id",
        "product_id",
        "start_dt",
        "product_name",
        "prod_subcategory_id",
        "brand_id",
        "end_dt",
        "is_active",
        f"{merge_action_sql(run)} AS action",
    )


def load_sales_fact(
    spark: SparkSession, data_dir: str, run_date: date = FACT_RUN_DATE
) -> DataFrame:
    """Load the month-partitioned fact table from an existing warehouse's sales in a single run."""
    run = LoadRun(Warehouse.in_scratch(spark), run_date)
    FACT.refresh(run, StoredSales(spark, data_dir).facts)
    return FACT.read(run.warehouse).selectExpr(*FACT_COLUMNS)


def reload_fact_window(
    spark: SparkSession,
    data_dir: str,
    months_back: int = ROLLING_MONTHS,
    first_run: date = INTERIM_FACT_RUN_DATE,
    run_date: date = FACT_RUN_DATE,
) -> DataFrame:
    """Load the fact table on `first_run` and twice on `run_date`; return monthly row counts for each run's window."""
    stored_sales = StoredSales(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    fact = SalesFact(months_back)
    windows = []
    for day in (first_run, run_date, run_date):
        run = LoadRun(warehouse, day)
        window = fact.refresh(run, partial(stored_sales.facts, loaded_by=day))
        windows.append(window.months(spark).selectExpr(f"{run.run_no} AS run_no", "*"))
    insert_counts = (
        fact.read(warehouse)
        .groupBy("year_month", "insert_run_no")
        .agg(F.expr("count(*) AS added"))
    )
    return (
        join_on(union_by_name(windows), insert_counts, ["year_month"], "left")
        .groupBy("run_no", "year_month", "from_day_id", "to_day_id")
        .agg(
            F.expr("sum(if(insert_run_no = run_no, added, 0)) AS rows_added"),
            F.expr("sum(if(insert_run_no <= run_no, added, 0)) AS rows_stored"),
        )
    )


def compact_sales_fact(
    spark: SparkSession,
    data_dir: str,
    file_bytes: int = FILE_BYTES,
    first_run: date = INTERIM_FACT_RUN_DATE,
    run_date: date = FACT_RUN_DATE,
) -> DataFrame:
    """Load the fact table in one batch per insert month, compacting it on `first_run` and after the last batch.

    Return totals by sales month and load month, with each partition's file stats before and after the final compaction.
    """
    stored_sales = StoredSales(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    window = initial_load_window(run_date)
    table = FACT.table(warehouse)
    lookups = stored_sales.lookups(window)
    batches = sorted(
        stored_sales.sales.groupBy(F.trunc("ta_insert_dt", "month"))
        .agg(F.max("ta_insert_dt"))
        .collect()
    )
    for is_before_first_run in (True, False):
        for first_day, last_day in (
            batch for batch in batches if (batch[0] < first_run) == is_before_first_run
        ):
            sales = stored_sales.sales.filter(
                f"ta_insert_dt BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
            )
            FACT.add(LoadRun(warehouse, last_day), fact_rows(sales, lookups, window))
        stats_before = get_partition_file_stats(table)
        compact(table, file_bytes)

    schema = {
        "year_month": TEXT,
        "files_before": ID,
        "files_after": ID,
        "bytes_after": ID,
    }
    file_stats = [
        (month, stats_before[month].files, stats.files, stats.bytes)
        for month, stats in get_partition_file_stats(table).items()
    ]
    count_exprs = F.expr("count(*) AS fact_rows"), F.expr("sum(quantity) AS quantity")
    grouped_facts = table.read().groupBy(
        "year_month", year_month("ta_insert_dt").alias("load_month")
    )
    totals = grouped_facts.agg(
        *count_exprs, *sum_money_columns("sales_amount", "profit")
    )
    return lookup(
        totals,
        create_literal_df(
            spark, [dict(zip(schema, row)) for row in file_stats], schema
        ),
        ["year_month"],
    )
