"""Sales reports, product category prediction and demand forecasting.

Reports that take a `run_date` cover the fact table's initial load window for that date: from two months
before the calendar starts through the month after the run.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import day_id
from tillhouse.operators.calendars import (
    FIRST_CALENDAR_DAY,
    MonthWindow,
    build_calendar_days,
    build_date_dimension,
    month_start,
    build_time_dimension,
)
from tillhouse.plans import customer_changes, reports
from tillhouse.plans.category_model import build_name_examples, propose_categories
from tillhouse.plans.demand_forecast import daily_demand, forecast_demand
from tillhouse.plans.fact import initial_load_window
from tillhouse.queries.replay import MID_YEAR_RUN_DATE, run_on_existing_tables
from tillhouse.queries.star import FACT_RUN_DATE, StoredSales, read_stored_customers
from tillhouse.sources.compaction import compact
from tillhouse.sources.feeds import read_lines
from tillhouse.sources.parquet import read_table


def monthly_sales_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales and profit by channel and conformed brand, directly from the raw feeds."""
    return reports.brand_months(read_lines(spark, data_dir))


def top_products_across_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products by sales across both feeds, with their point-in-time and current names."""
    return reports.top_products(read_lines(spark, data_dir))


def profit_by_product_hierarchy(
    spark: SparkSession, data_dir: str, run_date: date = FACT_RUN_DATE
) -> DataFrame:
    """Roll up sales and profit by subcategory and category, with a grand total."""
    stored_sales = StoredSales(spark, data_dir)
    return reports.product_hierarchy_profit(
        stored_sales.facts(initial_load_window(run_date)), stored_sales.products
    )


def promotion_discount_report(
    spark: SparkSession, data_dir: str, run_date: date = FACT_RUN_DATE
) -> DataFrame:
    """Aggregate sales, discounts and profit by promotion and channel."""
    stored_sales = StoredSales(spark, data_dir)
    return reports.promotion_results(
        stored_sales.facts(initial_load_window(run_date)), stored_sales.promotions
    )


def sales_by_customer_geography(
    spark: SparkSession, data_dir: str, run_date: date = FACT_RUN_DATE
) -> DataFrame:
    """Aggregate monthly web sales and distinct buyers by customer state and city."""
    facts = StoredSales(spark, data_dir).facts(initial_load_window(run_date))
    return reports.customer_geography(facts, read_stored_customers(spark, data_dir))


def sales_by_customer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly sales by gender and age group, joining to a bucketed customer dimension."""
    run = run_on_existing_tables(spark, data_dir, *customer_changes.DIMENSION.inputs)
    customer_changes.refresh_dimension(run)
    customers = customer_changes.DIMENSION.table(run.warehouse)
    compact(customers)
    return reports.age_group_sales(read_table(spark, data_dir, "core_sales"), customers)


def cost_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's sales with a unit cost above or below the product's previous cost, and sum the cost impact."""
    return reports.cost_drift(read_table(spark, data_dir, "core_sales"))


def sales_by_weekday_and_hour(
    spark: SparkSession, data_dir: str, run_date: date = FACT_RUN_DATE
) -> DataFrame:
    """Aggregate sales by channel, weekday and hour."""
    window = initial_load_window(run_date)
    calendar_dimensions = build_date_dimension(
        spark, last=window.last_day
    ), build_time_dimension(spark)
    return reports.weekday_hours(
        StoredSales(spark, data_dir).facts(window), *calendar_dimensions
    )


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar attributes and sales totals for every day from the first to the last month with stored sales."""
    stored_sales = StoredSales(spark, data_dir)
    first_day, last_day = stored_sales.sales.selectExpr(
        "trunc(min(event_dt), 'month')", "last_day(max(event_dt))"
    ).first()
    days = build_calendar_days(spark, first_day or date.max, last_day or date.min)
    facts_by_sale_date = stored_sales.facts(MonthWindow()).withColumn(
        "time_day_id", day_id("sale_dt")
    )
    return reports.sales_calendar(facts_by_sale_date, days, "time_day_id")


def sales_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time attributes and all-time sales totals for each second of the day, including those with no sales."""
    facts = StoredSales(spark, data_dir).facts(MonthWindow())
    return reports.sales_calendar(facts, build_time_dimension(spark), "time_of_day_id")


def predict_product_category(
    spark: SparkSession, data_dir: str, run_date: date = MID_YEAR_RUN_DATE
) -> DataFrame:
    """Predict a category for each product name that is uncategorised or was not delivered before `run_date`."""
    return propose_categories(
        build_name_examples(read_lines(spark, data_dir)), run_date
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, run_date: date = FACT_RUN_DATE
) -> DataFrame:
    """Forecast daily demand per category for the holdout period, the last full month before the run.

    The result includes the actual demand and a baseline for comparison.
    """
    stored_sales = StoredSales(spark, data_dir)
    demand = daily_demand(
        stored_sales.facts(initial_load_window(run_date)), stored_sales.products
    )
    last_training_day, last_forecast_day = (
        month_start(run_date, offset) - timedelta(days=1) for offset in (-1, 0)
    )
    return forecast_demand(
        demand, FIRST_CALENDAR_DAY, last_training_day, last_forecast_day
    )
