"""Forecast daily demand for each product category.

Demand is modelled as a category level multiplied by a daily sales rate. The rate (weekday, seasonality
and trend) is shared by all categories, because most have too few sales to estimate it separately.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.conventions import UNKNOWN_ID
from tillhouse.functions.dates import day_from_id
from tillhouse.operators.calendars import day_range
from tillhouse.operators.joins import join_on
from tillhouse.sources.scratch import materialize

# Keeps the regression solvable when the history is too short or sparse to identify all coefficients.
_RIDGE_PENALTY = 1e-3


def daily_demand(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return total `units` and the number of `sales` per product category and `day`."""
    categories = products.filter(f"product_surr_id != {UNKNOWN_ID}").select(
        "product_surr_id", "prod_category_id"
    )
    agg_exprs = [F.expr("sum(units) AS units"), F.expr("sum(sales) AS sales")]
    sales = facts.selectExpr(
        "product_surr_id", "time_day_id", "quantity AS units", "1 AS sales"
    )
    sales_by_version = sales.groupBy("product_surr_id", "time_day_id").agg(*agg_exprs)
    return (
        join_on(sales_by_version, categories, ["product_surr_id"], "left")
        .fillna(UNKNOWN_ID, ["prod_category_id"])
        .groupBy("prod_category_id", "time_day_id")
        .agg(*agg_exprs)
        .select(
            "prod_category_id",
            day_from_id(F.col("time_day_id")).alias("day"),
            "units",
            "sales",
        )
    )


def _calendar_features(train_start: date) -> list[str]:
    elapsed_years = f"datediff(day, DATE '{train_start}') / 365.25D"
    weekday_indicators = [f"double(weekday(day) = {weekday})" for weekday in range(7)]
    return [
        *weekday_indicators,
        elapsed_years,
        f"sin(2 * pi() * {elapsed_years})",
        f"cos(2 * pi() * {elapsed_years})",
    ]


def _fit_sales_rate(history: DataFrame, train_start: date, train_end: date) -> Column:
    """Fit a log-linear model of daily sales. Using sales counts instead of units avoids bias from bulk orders.

    Only one row per training day is collected to the driver.
    """
    features = _calendar_features(train_start)
    zero_sales = day_range(history.sparkSession, train_start, train_end).selectExpr(
        "day", "0L AS sales"
    )
    daily_totals = (
        history.select("day", "sales")
        .unionByName(zero_sales)
        .groupBy("day")
        .agg(F.expr("sum(sales) AS sales"))
    )
    training_data = np.array(
        sorted(daily_totals.selectExpr(*features, "ln(sales + 0.5)").collect())
    )
    design_matrix = training_data[:, :-1]
    log_sales = training_data[:, -1]
    normal_matrix = design_matrix.T @ design_matrix + _RIDGE_PENALTY * np.eye(
        len(features)
    )
    weights = np.linalg.solve(
        normal_matrix, design_matrix.T @ (log_sales - log_sales.mean())
    )
    return F.expr(
        f"exp({' + '.join(f'({weight:.9f}D) * {feature}' for weight, feature in zip(weights, features))})"
    )


def forecast_demand(
    demand: DataFrame, train_start: date, train_end: date, horizon_end: date
) -> DataFrame:
    """Train on `train_start` through `train_end` and forecast each later day through `horizon_end`.

    A category's level is the median ratio of its units to the sales rate, which keeps the absolute error
    low. Each row contains the `forecast`, the `actual` demand and the training mean as `baseline`.
    """
    demand = materialize(demand)
    history = demand.filter(f"day BETWEEN DATE '{train_start}' AND DATE '{train_end}'")
    sales_rate = _fit_sales_rate(history, train_start, train_end)

    def build_daily_series(
        categories: DataFrame, start_date: date, end_date: date
    ) -> DataFrame:
        date_spine = categories.selectExpr(
            "*", f"explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS day"
        )
        return join_on(date_spine, demand, ["prod_category_id", "day"], "left").fillna(
            0, ["units"]
        )

    category_levels = (
        build_daily_series(
            history.select("prod_category_id").distinct(), train_start, train_end
        )
        .groupBy("prod_category_id")
        .agg(
            F.expr("sum(units) / count(*) AS baseline"),
            F.median(F.col("units") / sales_rate).alias("level"),
        )
    )
    return build_daily_series(
        category_levels, train_end + timedelta(days=1), horizon_end
    ).select(
        "prod_category_id",
        F.expr("day AS sale_date"),
        F.expr("units AS actual"),
        "baseline",
        (F.expr("greatest(level, 0D)") * sales_rate).alias("forecast"),
    )
