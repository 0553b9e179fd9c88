"""Sales reports.

Where possible, reports pre-aggregate by dimension key before joining dimension attributes, which avoids join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import INT, TOTAL, UNKNOWN_DATE, UNKNOWN_ID, UNKNOWN_TEXT
from tillhouse.functions.cells import as_date, as_number, as_quantity
from tillhouse.functions.dates import day_id, year_month
from tillhouse.functions.measures import MEASURE_COLUMNS, sum_money_columns
from tillhouse.functions.text import coalesce_unknown, title_case
from tillhouse.operators.joins import Lookup, join_on, lookup, lookup_all
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.versions import BinnedVersions, build_history
from tillhouse.plans import dimensions, maps, sightings
from tillhouse.plans.fact import FACT
from tillhouse.plans.sales import SALES
from tillhouse.plans.staging import staged_table
from tillhouse.sources.feeds import FEEDS, OFFLINE
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def _total_aggregates(*money_columns: str) -> list[Column]:
    """Return additive aggregates for fact rows (with `fact_rows` = 1) or for re-aggregating partial totals."""
    return [
        F.expr("sum(fact_rows) AS fact_rows"),
        F.expr("sum(quantity) AS quantity"),
        *sum_money_columns(*money_columns),
    ]


def _aggregate_facts(
    facts: DataFrame, keys: list[Column | str], *money_columns: str
) -> DataFrame:
    return (
        facts.selectExpr("*", "1 AS fact_rows")
        .groupBy(*keys)
        .agg(*_total_aggregates(*money_columns))
    )


def denormalised_facts(warehouse: Warehouse) -> DataFrame:
    """Return every stored fact row joined to its dimension attributes."""
    dimension_columns = {
        dimensions.TIMES: ["time_of_day_id", "time_of_day AS sales_time"],
        dimensions.SALES_CHANNELS: [
            "sales_channel_id",
            "sales_channel_name AS channel",
        ],
        dimensions.EMPLOYEES: ["employee_id", "src_id AS employee_key"],
        dimensions.CUSTOMERS: ["customer_id", "src_id AS customer_key"],
        dimensions.STORES: ["store_id", "src_id AS store_key"],
        dimensions.PRODUCTS: [
            "product_surr_id",
            "product_name",
            "prod_category_name AS category_name",
            "brand_name",
        ],
        dimensions.SUPPLIERS: ["supplier_id", "supplier_name"],
        dimensions.PROMOTIONS: ["promo_id", "promo_name"],
        dimensions.PAYMENT_METHODS: [
            "payment_method_id",
            "payment_method_name AS payment_method",
        ],
    }
    lookups = [
        Lookup(table.read(warehouse).selectExpr(*columns), columns[:1])
        for table, columns in dimension_columns.items()
    ]
    attribute_columns = [
        name for dim_lookup in lookups for name in dim_lookup.table.columns[1:]
    ]
    enriched = lookup_all(FACT.read(warehouse), lookups)
    return enriched.select("time_day_id", *attribute_columns, *MEASURE_COLUMNS).fillna(
        UNKNOWN_TEXT
    )


def _with_channel(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace `sales_channel_id` with a `channel` column holding the channel name."""
    channels = dimensions.SALES_CHANNELS.read(warehouse).selectExpr(
        "sales_channel_id", "sales_channel_name AS channel"
    )
    return join_on(df, channels, ["sales_channel_id"], "left").selectExpr(
        "channel", "* EXCEPT (channel, sales_channel_id)"
    )


def monthly_channel_totals(warehouse: Warehouse) -> DataFrame:
    """Return the fact table's row count, quantity, sales and profit per channel and month."""
    totals = _aggregate_facts(
        FACT.read(warehouse),
        ["sales_channel_id", "year_month"],
        "sales_amount",
        "profit",
    )
    return _with_channel(totals, warehouse)


def monthly_layer_counts(warehouse: Warehouse) -> DataFrame:
    """Return staging and core row counts with `monthly_channel_totals` for every channel and month in any layer."""
    join_keys = ["channel", "year_month"]
    staged = union_by_name(
        warehouse.table(staged_table(feed))
        .read()
        .selectExpr(f"'{feed.name}' AS channel", "date(event_time) AS day")
        for feed in FEEDS
    )
    staged = staged.groupBy("channel", year_month("day").alias("year_month")).agg(
        F.expr("count(*) AS staged_lines")
    )
    sales = (
        SALES.read(warehouse)
        .groupBy("sales_channel_id", "year_month")
        .agg(F.expr("count(*) AS core_rows"))
    )
    totals = monthly_channel_totals(warehouse)
    layer_counts = staged.join(_with_channel(sales, warehouse), join_keys, "full").join(
        totals, join_keys, "full"
    )
    return layer_counts.fillna(0, ["staged_lines", "core_rows", "fact_rows"])


def store_months(warehouse: Warehouse) -> DataFrame:
    """Return monthly sales, employee count and card sales per store, ranked within state by sales per floor space."""
    offline_channel = dimensions.SALES_CHANNELS.read(warehouse).filter(
        f"sales_channel_name = '{OFFLINE.name}'"
    )
    facts = lookup(
        FACT.read(warehouse),
        offline_channel.select("sales_channel_id"),
        ["sales_channel_id"],
        "semi",
    )
    subtotals = _aggregate_facts(
        facts,
        ["store_id", "year_month", "employee_id", "payment_method_id"],
        "sales_amount",
        "profit",
    )
    employees = dimensions.EMPLOYEES.read(warehouse).filter(
        f"employee_id != {UNKNOWN_ID}"
    )
    payments = dimensions.PAYMENT_METHODS.read(warehouse).select(
        "payment_method_id", "payment_method_name"
    )
    monthly = (
        subtotals.join(
            employees.selectExpr("employee_id", "employee_id AS employee"),
            "employee_id",
            "left",
        )
        .join(payments, "payment_method_id", "left")
        .withColumn(
            "card_amount",
            F.expr("if(payment_method_name = 'card', sales_amount, NULL)"),
        )
        .groupBy("store_id", "year_month")
        .agg(
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr("count(DISTINCT employee) AS employees"),
            *sum_money_columns("sales_amount", "profit", "card_amount"),
        )
    )
    store_columns = ["store_name", "city_name", "state_name", "floor_space"]
    stores = dimensions.STORES.read(warehouse).filter(f"store_id != {UNKNOWN_ID}")
    # Narrow the decimal before dividing: at full precision the quotient loses scale and would be rounded twice.
    sales_per_area = (
        f"CAST(CAST(sales_amount AS decimal(24,2)) / floor_space AS {TOTAL})"
    )
    rank = "rank() OVER (PARTITION BY year_month, state_name ORDER BY sales_per_floor_space DESC NULLS LAST)"
    return (
        monthly.join(
            stores.selectExpr("store_id", "src_id AS store_key", *store_columns),
            "store_id",
            "left",
        )
        .fillna(dict.fromkeys(store_columns, UNKNOWN_TEXT) | {"floor_space": 0})
        .select("store_key", "year_month", *store_columns, *monthly.columns[2:])
        .withColumn(
            "sales_per_floor_space",
            F.expr(f"if(floor_space > 0, {sales_per_area}, NULL)"),
        )
        .withColumn(
            "state_rank", F.expr(f"if(sales_per_floor_space IS NULL, NULL, {rank})")
        )
    )


def _deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from each distinct line, deduplicating on `line_hash` to avoid shuffling the other columns."""
    return lines.select("feed", "line_hash", *columns).distinct()


def brand_months(lines: DataFrame) -> DataFrame:
    """Compute monthly sales per channel and conformed brand name directly from deduplicated raw lines."""
    sales = _deduplicate_lines(
        lines,
        "brand_src_id",
        "brand_name",
        "sale_date",
        "quantity",
        "amount",
        "unit_cost",
    ).select(
        "feed",
        F.expr("brand_src_id IS NOT NULL AS has_id"),
        F.expr("coalesce(brand_src_id, brand_name) AS src_id"),
        F.trunc(as_date("sale_date"), "month").alias("month"),
        as_quantity("quantity").alias("quantity"),
        as_number("amount").alias("sales_amount"),
        as_number("unit_cost").alias("unit_cost"),
    )
    aggregates = [
        F.expr("sum(line_count) AS line_count"),
        F.expr("sum(quantity) AS quantity"),
        *sum_money_columns("sales_amount", "profit"),
    ]
    source_totals = (
        sales.filter("month IS NOT NULL")
        .selectExpr(
            "*", "1 AS line_count", "sales_amount - unit_cost * quantity AS profit"
        )
        .groupBy("month", "has_id", *maps.SOURCE_KEY)
        .agg(*aggregates)
    )
    names = maps.get_latest_names(sightings.BRANDS.of(lines), "brand").withColumn(
        "name", title_case("src_name")
    )
    brand_name = coalesce_unknown(F.expr("if(has_id, name, src_id)"))
    return (
        join_on(source_totals, names, maps.SOURCE_KEY, "left")
        .groupBy(
            year_month("month").alias("year_month"),
            F.expr("feed AS channel"),
            brand_name.alias("brand_name"),
        )
        .agg(*aggregates)
    )


def _monthly_product_amounts(lines: DataFrame, product_map: DataFrame) -> DataFrame:
    source_totals = (
        _deduplicate_lines(lines, "product_src_id", "sale_date", "amount")
        .groupBy(
            "feed",
            F.expr("product_src_id AS src_id"),
            F.last_day(as_date("sale_date")).alias("month_end"),
        )
        .agg(F.sum(as_number("amount")).alias("amount"))
        .dropna()
    )
    id_mapping = product_map.select(*maps.SOURCE_KEY, "conformed_id").distinct()
    amount_exprs = {
        f"{feed.name}_amount": f"if(feed = '{feed.name}', amount, 0)" for feed in FEEDS
    }
    amount_exprs["sales_amount"] = "amount"
    return (
        join_on(source_totals, id_mapping, maps.SOURCE_KEY, "inner")
        .groupBy("month_end", "conformed_id")
        .agg(
            *[
                F.expr(f"CAST(sum({expr}) AS {TOTAL}) AS {name}")
                for name, expr in amount_exprs.items()
            ]
        )
    )


def top_products(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` products by sales across both feeds, grouped by conformed product id."""
    products = materialize(sightings.PRODUCTS.of(lines))
    product_map = maps.product_map(
        products, maps.compute_product_link_changes(products)
    )
    product_map = materialize(
        product_map.select(*maps.PRODUCT_KEY, "start_dt", "conformed_id")
    )
    amounts = _monthly_product_amounts(lines, product_map)
    # Spark applies the rank limit within each task before the shuffle, so no task sorts a whole month.
    rank = "row_number() OVER (PARTITION BY month_end ORDER BY sales_amount DESC, conformed_id)"
    top_ranked = amounts.selectExpr("*", f"{rank} AS rank_no").filter(
        F.col("rank_no") <= top_n
    )

    first_sales = product_map.groupBy("conformed_id", "product_name").agg(
        F.expr("min(start_dt) AS start_dt")
    )
    name_history = build_history(first_sales.dropna(), ["conformed_id"], "product_name")
    return (
        join_on(top_ranked, name_history, ["conformed_id"], "left")
        .groupBy(
            year_month("month_end").alias("year_month"), "rank_no", *amounts.columns[1:]
        )
        .agg(
            F.expr(
                "max(if(month_end BETWEEN start_dt AND end_dt, product_name, NULL)) AS name_then"
            ),
            F.expr("max(if(is_active = 'Y', product_name, NULL)) AS name_now"),
        )
        .select(
            "year_month",
            "rank_no",
            "conformed_id",
            "name_then",
            "name_now",
            *amounts.columns[2:],
        )
        .fillna(UNKNOWN_TEXT)
    )


def product_hierarchy_profit(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales and profit by subcategory, category and grand total; `grain` identifies the level."""
    money_columns = ("sales_amount", "extended_cost", "profit")
    hierarchy = products.filter(f"product_surr_id != {UNKNOWN_ID}").selectExpr(
        "product_surr_id",
        "prod_category_name AS category_name",
        "prod_subcategory_name AS subcategory_name",
    )
    levels = ["category_name", "subcategory_name"]
    version_totals = _aggregate_facts(facts, ["product_surr_id"], *money_columns)
    categorised = join_on(
        version_totals, hierarchy, ["product_surr_id"], "left"
    ).fillna(UNKNOWN_TEXT)
    subcategories = materialize(
        categorised.groupBy(*levels).agg(*_total_aggregates(*money_columns))
    )
    # Unlike ROLLUP, a global aggregate returns the grand total row even for empty input.
    totals_by_grain = {
        "subcategory": subcategories,
        "category": subcategories.groupBy("category_name").agg(
            *_total_aggregates(*money_columns)
        ),
        "total": subcategories.agg(*_total_aggregates(*money_columns)).fillna(
            0, ["fact_rows"]
        ),
    }
    return union_by_name(
        df.selectExpr(f"'{grain}' AS grain", "*")
        for grain, df in totals_by_grain.items()
    )


def promotion_results(facts: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return sales, discounts, profit and the number of loss-making sales per promotion and channel."""
    totals = (
        facts.selectExpr("*", "1 AS fact_rows")
        .groupBy("promo_id", "sales_channel_id")
        .agg(
            *_total_aggregates("sales_amount", "discount_amount", "profit"),
            F.expr("count_if(quantity > 0 AND profit < 0) AS loss_rows"),
        )
    )
    promo_attributes = promotions.filter(f"promo_id != {UNKNOWN_ID}").select(
        "promo_id", "promo_name", "promo_discount"
    )
    enriched = join_on(totals, promo_attributes, ["promo_id"], "left").fillna(
        {"promo_name": UNKNOWN_TEXT, "promo_discount": UNKNOWN_ID}
    )
    return enriched.select(
        "promo_id",
        "sales_channel_id",
        "promo_name",
        "promo_discount",
        *totals.columns[2:],
    )


def customer_geography(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return monthly buyers, sales and share of state sales per city, using the denormalised `customers`."""
    by_customer = _aggregate_facts(
        facts.filter(f"customer_id != {UNKNOWN_ID}"),
        ["year_month", "customer_id"],
        "sales_amount",
    )
    state_total = "sum(sales_amount) OVER (PARTITION BY year_month, state_name)"
    return (
        join_on(
            by_customer,
            customers.select("customer_id", "state_name", "city_name"),
            ["customer_id"],
            "left",
        )
        .groupBy("year_month", "state_name", "city_name")
        .agg(
            F.expr("count(*) AS buyers"),
            F.expr("sum(fact_rows) AS fact_rows"),
            *sum_money_columns("sales_amount"),
        )
        .selectExpr(
            "*",
            f"try_divide(double(sales_amount), double({state_total})) AS state_share",
        )
    )


def weekday_hours(
    facts: DataFrame, date_dim: DataFrame, time_dim: DataFrame
) -> DataFrame:
    """Aggregate sales by channel, weekday and hour."""
    facts_with_hour = lookup(
        facts, time_dim.select("time_of_day_id", "hour_24"), ["time_of_day_id"]
    )
    hourly_totals = _aggregate_facts(
        facts_with_hour, ["sales_channel_id", "time_day_id", "hour_24"], "sales_amount"
    )
    row_total, *measure_sums = _total_aggregates("sales_amount")
    return (
        lookup(
            hourly_totals,
            date_dim.select("time_day_id", "day_number_in_week", "day_name"),
            ["time_day_id"],
        )
        .groupBy("sales_channel_id", "day_number_in_week", "hour_24", "day_name")
        .agg(row_total, F.expr("count(*) AS trading_days"), *measure_sums)
    )


def sales_calendar(facts: DataFrame, calendar: DataFrame, join_key: str) -> DataFrame:
    """Join sales totals to a calendar dimension on `join_key`, keeping periods with no sales."""
    totals = _aggregate_facts(facts, [join_key], "sales_amount", "profit")
    return join_on(calendar, totals, [join_key], "left").fillna(
        0, ["fact_rows", "quantity"]
    )


def age_group_sales(sales: DataFrame, customers: Table) -> DataFrame:
    """Aggregate sales by year, gender and the customer's ten-year age band on the sale date (null if unknown)."""
    demographics = customers.read().select(
        "customer_id", "customer_gender", "customer_birth_dt"
    )
    enriched = lookup_all(
        sales, [Lookup(demographics, ["customer_id"], bucketed=customers.is_bucketed)]
    )
    decades = F.floor(
        (
            day_id("event_dt")
            - day_id(F.nullif("customer_birth_dt", F.lit(UNKNOWN_DATE)))
        )
        / 100_000
    )
    return (
        enriched.withColumnRenamed("sales_dollar_amount", "sales_amount")
        .groupBy(
            F.year("event_dt").alias("sale_year"),
            coalesce_unknown("customer_gender").alias("gender"),
            (decades * 10).cast(INT).alias("age_from"),
        )
        .agg(
            F.expr("count(*) AS sale_rows"),
            F.expr("sum(sales_quantity) AS quantity"),
            *sum_money_columns("sales_amount"),
        )
    )


def cost_drift(sales: DataFrame) -> DataFrame:
    """Summarise unit cost changes by month, against the product's maximum cost on the latest prior day with a cost.

    Each day with a cost starts a new version in the product's cost history, so a best seller has one version per day.
    """
    with_cost = sales.filter("unit_cost_dollar_amount IS NOT NULL")
    daily_costs = with_cost.selectExpr(
        "product_id", "event_dt + 1 AS start_dt", "unit_cost_dollar_amount AS last_cost"
    )
    cost_history = BinnedVersions(
        materialize(build_history(daily_costs, ["product_id"], "last_cost")),
        ["product_id"],
    )
    binned_sales, cost_lookup = cost_history.lookup_for(sales, "event_dt")
    return (
        lookup_all(binned_sales, [cost_lookup])
        .withColumn("rise", F.expr("unit_cost_dollar_amount - last_cost"))
        .withColumn("added_cost", F.expr("rise * sales_quantity"))
        .groupBy(year_month("event_dt").alias("year_month"))
        .agg(
            F.expr("count(*) AS sale_rows"),
            F.expr("count(rise) AS compared"),
            F.expr("count_if(rise > 0) AS dearer"),
            F.expr("count_if(rise < 0) AS cheaper"),
            *sum_money_columns("added_cost"),
        )
    )
