"""Tests for a load's per-row processing cost and its parallelism across cores."""

import gzip
import itertools
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.feed_lines import make_raw_lines
from tests.support import to_multiset, final_plan, session_settings, table
from tillhouse.conventions import OPEN_END_DATE
from tillhouse.functions import dates
from tillhouse.functions.measures import compute_sale_measures
from tillhouse.plans.fact import FactLookups, fact_rows, initial_load_window
from tillhouse.plans.run import LoadRun
from tillhouse.plans.sales import SALE_COLUMNS, SALES
from tillhouse.plans.staging import FeedStager, read_lines_for_staging
from tillhouse.sources.csv_records import MAY_END_IN_QUOTES
from tillhouse.sources.feeds import OFFLINE, read_csv, write_csv
from tillhouse.sources.literals import create_literal_df

RUN_DATE = date(2024, 7, 1)


def count_nonempty_partitions(df):
    return len(to_multiset(df.selectExpr("spark_partition_id()")))


def test_csv_read_uses_multiple_partitions_per_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for number in range(4 * cores):
        (tmp_path / f"{number}.csv.gz").write_bytes(gzip.compress(b"a,b\n1,2\n"))
    df = read_csv(spark, str(tmp_path), ["a", "b"])
    assert count_nonempty_partitions(df) == 4 * cores and to_multiset(df) == {
        ("1", "2"): 4 * cores
    }


def test_sales_read_uses_multiple_partitions_per_core(spark, warehouse):
    cores = spark.sparkContext.defaultParallelism
    null_columns = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in SALES.spec.columns.items()
    ]
    sales = spark.range(4 * cores, numPartitions=4 * cores).selectExpr(*null_columns)
    SALES.table(warehouse).append(sales.withColumn("year_month", F.lit("2024_03")))
    assert count_nonempty_partitions(SALES.read(warehouse)) == 4 * cores


@pytest.mark.parametrize(
    "day", [None, date(2024, 4, 1)], ids=["plain folder", "folder of a day"]
)
def test_file_path_is_read_only_for_date_partitioned_input(
    spark, tmp_path, warehouse, day
):
    stager = FeedStager(OFFLINE, str(tmp_path / "inbox"))
    input_dir = f"{stager.path}/delivered_on={day}" if day else stager.path
    write_csv(make_raw_lines(spark, OFFLINE, [{}]).drop("delivered_on"), input_dir)
    lines = read_lines_for_staging(
        warehouse, OFFLINE, list(map(str, tmp_path.rglob("*.csv"))), None
    )
    assert ("file_path" in final_plan(lines.select("delivered_on"))) == bool(day)
    LoadRun(warehouse, RUN_DATE).load(stager)
    assert to_multiset(stager.read(warehouse), "delivered_on") == to_multiset(
        [(day or RUN_DATE,)]
    )


def test_field_ending_in_escaped_quote_is_not_flagged_as_unterminated(spark):
    complete = ['1,"""Half price""",5', '"a",b', '1,"😀""",5']
    unterminated = ['1,"""Half', '1,"""Half""', '1,"a"""",5']
    lines = table(spark, "line string", [(line,) for line in complete + unterminated])
    assert to_multiset(lines.filter(MAY_END_IN_QUOTES)) == to_multiset(
        [(line,) for line in unterminated]
    )


def test_facts_are_deduplicated_before_measures_are_computed(spark):
    values_by_column = {
        "event_dt": [
            "2021-11-30",
            "2021-12-01",
            "2021-12-31",
            "2022-01-01",
            "2022-01-02",
        ],
        "product_id": [1, 2, 3],
        "promo_id": [1, -1, 9, None],
        "sales_quantity": [0, 1, 3],
        "sales_dollar_amount": [None, 0, 10],
    }
    defaults = dict.fromkeys(SALE_COLUMNS, 1) | {"sales_time": "10:00:00"}
    rows = [
        defaults | dict(zip(values_by_column, values))
        for values in itertools.product(*values_by_column.values())
    ]
    sales = create_literal_df(spark, rows, SALE_COLUMNS)
    window = initial_load_window(RUN_DATE)
    versions_schema = (
        "product_id bigint; product_surr_id bigint; start_dt date; end_dt date"
    )
    versions = table(spark, versions_schema, [(1, 7, "2021-12-15", OPEN_END_DATE)])
    promotions = table(
        spark, "promo_id bigint; promo_discount int", [(1, 15), (-1, -1)]
    )
    baseline, by_day = (
        fact_rows(sales, FactLookups(versions, promotions, by_day=flag), window)
        for flag in (False, True)
    )
    assert (
        to_multiset(by_day, *baseline.columns) == to_multiset(baseline)
        and baseline.count() == 7 * 2 * 3 * 3
    )
    grouping_keys = re.findall(r"HashAggregate\(keys=\[[^\]]*", final_plan(by_day))
    assert grouping_keys and not any(
        "profit" in keys or "year_month" in keys for keys in grouping_keys
    )


def test_unit_price_fast_paths_match_decimal_division(spark):
    def divide_and_round(amount, divisor):
        return (
            None
            if amount is None or not divisor
            else (amount / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    def expected_prices(quantity, amount, discount):
        fraction_paid = Decimal(100 - (discount if discount in range(101) else 0)) / 100
        return divide_and_round(
            amount, quantity and quantity * fraction_paid
        ), divide_and_round(amount, quantity)

    amounts = [None, *map(Decimal, ["0.00", "0.05", "-0.05", "10.00", "999999.99"])]
    cases = list(
        itertools.product(
            [None, -2, 0, 1, 2, 3, 999_999_999], amounts, [None, -1, 0, 15, 100, 101]
        )
    )
    sales = spark.createDataFrame(
        cases, "quantity int, amount decimal(8,2), discount int"
    )
    measures = compute_sale_measures(
        sales.amount, sales.quantity, sales.amount, sales.discount
    )
    actual = sales.select(
        "*", measures["regular_unit_price"], measures["discounted_unit_price"]
    )
    assert to_multiset(actual) == to_multiset(
        [(*case, *expected_prices(*case)) for case in cases]
    )


def test_format_time_of_day_matches_string_cast_across_dst_transition(spark):
    start = "TIMESTAMP_NTZ '2024-03-31 00:00:00'"
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        timestamps = spark.range(86_401).selectExpr(
            f"{start} + nullif(id, 86400) * INTERVAL 1 SECOND AS moment"
        )
        is_match = dates.format_time_of_day("moment").eqNullSafe(
            F.expr("right(string(moment), 8)")
        )
        assert to_multiset(timestamps.groupBy(is_match).count()) == to_multiset(
            [(True, 86_401)]
        )
