"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest

from tests.support import assert_matches_sql, to_multiset, table
from tillhouse.plans.category_model import propose_categories
from tillhouse.plans.demand_forecast import forecast_demand
from tillhouse.queries import (
    operations,
    operations_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)

EXAMPLES_SCHEMA = "product_name string; known_category string; first_delivered date"
DEMAND_SCHEMA = "prod_category_id bigint; day date; units bigint; sales bigint"
EARLY = date(2024, 1, 1)
CUT = date(2024, 7, 1)
LATE = date(2024, 9, 1)


def test_approx_cardinalities_are_within_five_percent(spark, data_dir, duck):
    exact_counts = {
        (feed, column): counts
        for feed, column, *counts in duck.sql(quality_sql.DISTINCT_COUNTS).fetchall()
    }
    rows = quality.approx_column_cardinality(spark, data_dir).collect()
    assert len(rows) == len(exact_counts) == 88
    for feed, column, populated_count, estimate in rows:
        assert populated_count == exact_counts[feed, column][0]
        assert estimate == pytest.approx(exact_counts[feed, column][1], rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir, duck):
    sorted_amounts = {
        (feed, day): amounts
        for feed, day, amounts in duck.sql(operations_sql.SORTED_AMOUNTS).fetchall()
    }
    rows = operations.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == len(sorted_amounts)
    for row in rows:
        amounts = sorted_amounts[row.feed, row.delivered_on]
        assert (row.value_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        rank_tolerance = 0.005 * len(amounts) + 1
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert estimate in amounts
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * len(amounts)
                <= max_rank + rank_tolerance
            )


def test_category_accuracy_is_at_least_twice_majority_class_baseline(
    spark, data_dir, duck
):
    rows = reports.predict_product_category(spark, data_dir).collect()
    assert_matches_sql(rows, duck, reports_sql.HELD_OUT_NAMES)
    training_label_counts = Counter(
        category for _, category in duck.sql(reports_sql.TRAINING_NAMES).fetchall()
    )
    assert all(
        row.predicted_category in training_label_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    baseline_correct = sum(
        row.known_category == training_label_counts.most_common(1)[0][0] for row in rows
    )
    assert (
        sum(row.known_category == row.predicted_category for row in rows)
        >= 2 * baseline_correct
        > 0
    )
    assert sorted(
        reports.predict_product_category(spark, data_dir).collect()
    ) == sorted(rows)


def test_category_prediction_handles_empty_or_single_row_training_set(spark):
    non_training_rows = [("KELMIR", "Skin", LATE), ("", None, EARLY)]
    assert to_multiset(
        propose_categories(table(spark, EXAMPLES_SCHEMA, non_training_rows), CUT),
        "predicted_category",
        "confidence",
    ) == {(None, None): 2}
    predictions_df = propose_categories(
        table(spark, EXAMPLES_SCHEMA, [("42", "Pain", EARLY), *non_training_rows]), CUT
    )
    assert to_multiset(predictions_df, "predicted_category", "confidence") == {
        ("Pain", 1.0): 2
    }


def test_forecast_outperforms_mean_baseline(spark, data_dir, duck):
    rows = reports.forecast_category_demand(spark, data_dir).collect()
    assert_matches_sql(rows, duck, reports_sql.HELD_OUT_DEMAND)
    assert all(0 <= row.forecast < 1e6 for row in rows)
    assert sum(abs(row.actual - row.forecast) for row in rows) < sum(
        abs(row.actual - row.baseline) for row in rows
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    days = [EARLY + timedelta(days=offset) for offset in range(371)]
    training_rows = [
        (1, day, *[300 if day.weekday() == 5 else 100] * 2) for day in days[:364]
    ]
    holdout_rows = [
        (category, day, 10**6, 10**6) for day in days[364:] for category in (1, 2)
    ]
    rows = forecast_demand(
        table(spark, DEMAND_SCHEMA, training_rows + holdout_rows),
        days[0],
        days[363],
        days[-1],
    ).collect()
    assert {(row.prod_category_id, row.actual) for row in rows} == {(1, 10**6)}
    expected = {day: 300 if day.weekday() == 5 else 100 for day in days[364:]}
    assert {row.sale_date: row.forecast for row in rows} == pytest.approx(
        expected, rel=0.01
    )
