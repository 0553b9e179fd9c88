"""Tests for data quality screens, integrity checks and stored checks on small tables with invalid values."""

from datetime import date

import pytest

from tests.feed_lines import make_raw_lines
from tests.support import to_multiset, capture_max_concurrent_writers, table
from tillhouse.functions.cells import DATE_CELL, INTEGER_CELL
from tillhouse.operators import integrity, screens
from tillhouse.operators.screens import DependencyRule
from tillhouse.plans.checks import CheckQueryError, register_checks, run_checks
from tillhouse.plans.profiling import validate
from tillhouse.sources.feeds import ONLINE


def make_id_df(spark, *values):
    return table(spark, "id bigint", [(value,) for value in values])


def test_screens_report_every_column_for_empty_table(spark):
    empty_df = table(spark, "a string; b string", [])
    assert to_multiset(screens.count_nulls(empty_df, ["a", "b"])) == to_multiset(
        [("a", 0, 0), ("b", 0, 0)]
    )
    assert to_multiset(
        screens.estimate_distinct_counts(empty_df, ["a"])
    ) == to_multiset([("a", 0, 0)])
    assert to_multiset(
        screens.count_type_validity(empty_df, {"a": DATE_CELL})
    ) == to_multiset([("a", "date", 0, 0, 0, None)])


def test_empty_string_is_not_treated_as_null(spark):
    df = table(spark, "a string", [("",), ("",), ("7",), ("x",), (None,)])
    assert to_multiset(screens.estimate_distinct_counts(df, ["a"])) == to_multiset(
        [("a", 4, 3)]
    )
    assert to_multiset(
        screens.count_type_validity(df, {"a": INTEGER_CELL})
    ) == to_multiset([("a", "integer", 1, 3, 1, "")])
    assert to_multiset(
        screens.find_digit_count_mismatches(df, ["a"], 1)
    ) == to_multiset([("a", "", 0, 2), ("a", "x", 0, 1)])


def test_length_counts_code_points(spark):
    df = table(spark, "a string", [("é😀",), ("abc",), ("abc",), (None,)])
    assert to_multiset(screens.find_overlong_values(df, {"a": 2})) == to_multiset(
        [("a", "abc", 2, 3, 2)]
    )


def test_dependency_check_counts_nulls_only_in_composite_values(spark):
    df = table(
        spark,
        "id string; x string; y string",
        [("1", "a", None), ("1", None, None), (None, "a", "p"), (None, "b", "p")],
    )
    rules = [
        DependencyRule("one", ["id"], ["x"]),
        DependencyRule("both", ["id"], ["x", "y"]),
        DependencyRule("lenient", ["id"], ["x"], 2),
    ]
    assert to_multiset(screens.find_dependency_violations(df, rules)) == to_multiset(
        [("one", None, 2), ("both", None, 2), ("both", "1", 2)]
    )


def test_finds_orphan_and_unmatched_keys(spark):
    assert to_multiset(
        integrity.find_orphan_keys(
            make_id_df(spark, 1, 2, 2, -1), {"id": make_id_df(spark, 1, 1)}
        )
    ) == to_multiset([("id", 2, 2), ("id", -1, 1)])
    unmatched_df = integrity.find_unmatched_keys(
        {"id": make_id_df(spark, -1, 1, 2, 2)}, {"id": make_id_df(spark, 1, 1, 3)}
    )
    assert to_multiset(unmatched_df) == to_multiset(
        [("id", 2, "core_only", 2), ("id", 3, "star_only", 1)]
    )


def test_overlapping_versions_do_not_inflate_violation_counts(spark):
    days = [date(2024, 1, day) for day in (1, 5, 9)]
    versions_df = table(
        spark, "id bigint; start_dt date; end_dt date", [(1, days[0], days[1])] * 2
    )
    sales_df = table(
        spark,
        "id bigint; sold date",
        [(1, days[1]), (1, days[2]), (1, days[2]), (2, days[0])],
    )
    assert to_multiset(
        integrity.find_keys_without_version(sales_df, "id", "sold", versions_df)
    ) == to_multiset([("id", 1, 2), ("id", 2, 1)])


def test_missing_rows_check_deduplicates_and_is_null_safe(spark):
    assert to_multiset(
        integrity.find_distinct_missing_rows(
            make_id_df(spark, 1, 1, 2, None), make_id_df(spark, 2, None, 3)
        )
    ) == to_multiset([(1,)])


def test_register_checks_adds_only_new_checks(spark, warehouse):
    tables = {"things": make_id_df(spark, 1, 22, 333)}
    assert run_checks(warehouse, tables).collect() == []
    assert register_checks(warehouse, {"rows": "SELECT count(*) FROM things"}) == 1
    additional_checks = {
        "rows": "SELECT 0",
        "it's {long}": "SELECT count(*) FROM things WHERE string(id) RLIKE '.{2}' -- two digits",
    }
    assert register_checks(warehouse, additional_checks) == 1
    assert to_multiset(run_checks(warehouse, tables)) == to_multiset(
        [("rows", 3), ("it's {long}", 2)]
    )


def test_invalid_check_is_named_in_error_and_can_be_replaced(spark, warehouse):
    tables = {"things": make_id_df(spark, 1, 22)}
    terminated_sql = "WITH t AS (SELECT * FROM THINGS) SELECT count(*) + length(';') FROM t; -- it's ended;"
    register_checks(
        warehouse, {"ended": terminated_sql, "typo": "SELECT count(*) FROM thngs"}
    )
    with pytest.raises(CheckQueryError, match="'typo'"):
        run_checks(warehouse, tables)
    assert (
        register_checks(
            warehouse,
            {"ended": terminated_sql, "typo": "SELECT max(id) FROM things"},
            replace=True,
        )
        == 1
    )
    assert to_multiset(run_checks(warehouse, tables)) == to_multiset(
        [("ended", 3), ("typo", 22)]
    )


def test_invalid_lines_are_quarantined_unchanged(spark, tmp_path):
    lines = [
        {"receipt": "good", "sale_time": "time", "quantity": None},
        {"receipt": "bad", "sale_date": None, "amount": " 8"},
    ]
    results_df = validate({ONLINE: make_raw_lines(spark, ONLINE, lines)}, str(tmp_path))
    assert to_multiset(results_df, "receipt", "bad_columns") == to_multiset(
        [("good", ""), ("bad", "sale_date,sales_amount")]
    )
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/online/verdict={status}")
        for status in ("accepted", "quarantine")
    )
    assert to_multiset(quarantined_df, "sales_amount") == to_multiset([(" 8",)])
    assert to_multiset(accepted_df, "typed_sale_date") == to_multiset(
        [(date(2024, 3, 5),)]
    )


def test_accepted_and_quarantine_partitions_are_written_without_sort(
    spark, tmp_path, monkeypatch
):
    writer_limits = capture_max_concurrent_writers(monkeypatch)
    results_df = validate(
        {ONLINE: make_raw_lines(spark, ONLINE, [{}, {"amount": "free"}, {}])},
        str(tmp_path),
    )
    assert to_multiset(results_df, "verdict") == {
        ("accepted",): 2,
        ("quarantine",): 1,
    } and writer_limits == [3]
    assert (
        results_df.sparkSession is spark
        and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    )
