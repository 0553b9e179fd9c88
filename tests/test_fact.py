"""Tests for rolling-window loads of the sales fact table."""

from datetime import date
from functools import partial

import pytest

from tests.support import to_multiset, final_plan, session_settings, table
from tillhouse.conventions import OPEN_END_DATE
from tillhouse.operators.calendars import MonthWindow
from tillhouse.plans import dimensions, fact
from tillhouse.plans.fact import (
    FACT,
    FactLookups,
    SalesFact,
    append_new_facts,
    fact_rows,
    unstored_rows,
    unstored_sales,
)
from tillhouse.plans.run import LoadRun
from tillhouse.plans.sales import SALE_COLUMNS, SALES
from tillhouse.sources.literals import create_literal_df

JULY, AUGUST = date(2024, 7, 1), date(2024, 8, 1)
VERSIONS_SCHEMA = (
    "product_id bigint; product_surr_id bigint; start_dt date; end_dt date"
)


def facts_of(spark, sales, window=MonthWindow(), versions=(), discount=0):
    """Build fact rows from sales given as (event date, product ID) pairs."""
    defaults = dict.fromkeys(SALE_COLUMNS, 1) | {"sales_time": "10:00:00"}
    sales_df = create_literal_df(
        spark,
        [
            defaults | {"event_dt": day, "product_id": product_id}
            for day, product_id in sales
        ],
        SALE_COLUMNS,
    )
    promotions_df = table(spark, "promo_id bigint; promo_discount int", [(1, discount)])
    return fact_rows(
        sales_df,
        FactLookups(table(spark, VERSIONS_SCHEMA, versions), promotions_df),
        window,
    )


def refresh(warehouse, run_date, sales, fact=FACT):
    """Refresh the rolling window and return the number of rows inserted."""
    run = LoadRun(warehouse, run_date)
    fact.refresh(run, partial(facts_of, warehouse.spark, sales))
    return run.changes[fact.name].inserted


def add(warehouse, filter_new_rows, sales, **lookups):
    """Append a batch and return the number of rows inserted."""
    return append_new_facts(
        LoadRun(warehouse, JULY),
        facts_of(warehouse.spark, sales, **lookups),
        filter_new_rows,
        {},
    ).inserted


def test_late_arriving_sales_load_only_within_window(warehouse):
    on_time_sales = [("2024-01-15", 1), ("2024-06-30", 1)]
    late_sales = [("2024-04-01", 1), ("2024-03-31", 1)]
    assert refresh(warehouse, JULY, on_time_sales) == 2
    initial_files = set(FACT.read(warehouse).inputFiles())
    assert refresh(warehouse, AUGUST, on_time_sales + late_sales) == 1
    assert refresh(warehouse, AUGUST, on_time_sales + late_sales) == 0
    assert initial_files < set(FACT.read(warehouse).inputFiles())
    stored_rows = to_multiset(FACT.read(warehouse), "time_day_id", "ta_insert_dt")
    assert stored_rows == to_multiset(
        [(20240115, JULY), (20240630, JULY), (20240401, AUGUST)]
    )
    assert to_multiset(warehouse.marks(), "row_count", "value") == to_multiset(
        [(2, "2024-06-30"), (1, "2024-06-30")]
    )
    assert (
        refresh(
            warehouse, AUGUST, on_time_sales + late_sales, fact=SalesFact(months_back=3)
        )
        == 1
    )


def test_default_date_sales_do_not_move_window_start_back(warehouse):
    assert refresh(warehouse, JULY, [("2021-12-05", 1)]) == 1
    assert fact.rolling_window(FACT.table(warehouse), AUGUST).first_day == date(
        2021, 11, 1
    )


def test_incremental_load_reads_only_new_sales_and_months_entering_window(
    spark, warehouse, monkeypatch
):
    dates_read = []

    def fact_rows_spy(sales, lookups, window):
        dates_read.append(
            sorted(str(day) for (day,) in sales.select("event_dt").collect())
        )
        return fact_rows(sales, lookups, window)

    def load(run_date, *days, months_back=2):
        defaults = dict.fromkeys(SALE_COLUMNS, 1) | {"sales_time": "10:00:00"}
        rows = [
            defaults | {"event_dt": day, "year_month": day[:7].replace("-", "_")}
            for day in days
        ]
        SALES.table(warehouse).append(
            create_literal_df(spark, rows, SALES.spec.columns)
        )
        return SalesFact(months_back).load(LoadRun(warehouse, run_date)).inserted

    monkeypatch.setattr(fact, "fact_rows", fact_rows_spy)
    assert [load(JULY, "2024-01-15", "2024-06-30", "2024-09-01"), load(JULY)] == [2, 0]
    assert [
        load(JULY, "2024-06-01", "2024-02-01"),
        load(AUGUST),
        load(AUGUST, months_back=7),
    ] == [1, 1, 1]
    assert dates_read[:3] == [
        ["2024-01-15", "2024-06-30"],
        ["2024-06-01"],
        ["2024-09-01"],
    ] and dates_read[3:] == [["2024-02-01"]]


def test_sales_are_not_duplicated_when_discount_or_product_version_changes(warehouse):
    sales = [("2024-06-01", 1), ("2024-06-02", 2), ("2024-06-02", 3)]
    assert add(warehouse, unstored_sales, sales) == 2
    assert (
        add(
            warehouse,
            unstored_sales,
            sales,
            versions=[(1, 10, "2024-01-01", OPEN_END_DATE)],
            discount=50,
        )
        == 0
    )


@pytest.mark.parametrize("unstored", [unstored_rows, unstored_sales])
def test_default_date_sales_are_deduplicated_per_product_version(warehouse, unstored):
    versions = [
        (1, 10, "2021-01-01", "2021-12-09"),
        (1, 11, "2021-12-10", OPEN_END_DATE),
    ]
    days = ["2021-12-05", "2021-12-20", "2021-12-21"]
    assert [
        add(warehouse, unstored, [(day, 1)], versions=versions) for day in days
    ] == [1, 1, 0]


def test_deduplication_uses_single_anti_join_pruned_to_batch_dates(spark, warehouse):
    plans = []

    def filter_and_capture_plan(facts_df, existing_df):
        plans.append(final_plan(unstored_sales(facts_df, existing_df)))
        return unstored_sales(facts_df, existing_df)

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        assert (
            add(
                warehouse,
                filter_and_capture_plan,
                [("2024-06-01", 1), ("2024-06-02", 1), ("2024-05-01", 1)],
            )
            == 3
        )
        assert (
            add(
                warehouse,
                filter_and_capture_plan,
                [("2024-06-02", 2)],
                versions=[(2, 20, "2024-01-01", OPEN_END_DATE)],
            )
            == 1
        )
    assert plans[1].count("LeftAnti") == 1 and "2024_05" not in plans[1]
    assert "EqualTo(time_day_id,20240602)" in plans[1]


def test_date_dimension_extends_with_run_date(warehouse):
    for run_date, last_day_id in ((JULY, 20301231), (date(2031, 5, 1), 20321231)):
        LoadRun(warehouse, run_date).load(dimensions.DAYS)
        assert max(to_multiset(dimensions.DAYS.read(warehouse), "time_day_id")) == (
            last_day_id,
        )
