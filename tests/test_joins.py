"""Test that broadcast and salted lookup joins return the same rows."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, final_plan, session_settings, table
from tillhouse.operators.joins import (
    Lookup,
    join_on,
    lookup,
    lookup_all,
    filter_to_max_per_key,
)
from tillhouse.operators.rows import deduplicate_by_max
from tillhouse.sources.scratch import materialize


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(0, 3000, 1, 8).selectExpr(
        "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END) AS key"
    )


@pytest.fixture
def names(spark):
    return table(
        spark,
        "key bigint; name string",
        [(7, "hot"), (1, "one"), (None, "none"), (-5, "unused")],
    )


def test_lookup_broadcasts_small_table(skewed, names):
    plan = final_plan(lookup(skewed, names, ["key"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_lookup_broadcasts_overestimated_table_once_size_is_known(spark, skewed):
    overestimated_df = spark.range(5_000_000).selectExpr("id % 10 AS key").distinct()
    assert "BroadcastHashJoin" in final_plan(
        lookup(skewed, overestimated_df, ["key"], "semi")
    )


def test_small_input_prefilters_large_lookup_with_semi_join(spark, skewed):
    large_df = materialize(
        spark.range(0, 200_000, 1, 4).selectExpr("id AS key", "-id AS value")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joined_df = lookup(skewed, large_df, ["key"])
        assert re.search("BroadcastHashJoin.*LeftSemi", final_plan(joined_df))
    assert to_multiset(joined_df) == to_multiset(skewed.selectExpr("key", "-key"))


@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [
        ("left", False),
        ("left", True),
        ("inner", False),
        ("semi", True),
        ("anti", False),
    ],
)
def test_salted_lookup_matches_unsalted_join(
    skewed, names, as_on_large_data, how, nulls_match
):
    salted_df = lookup(skewed, names, ["key"], how, nulls_match=nulls_match)
    assert "Broadcast" not in final_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(
        join_on(skewed, names, ["key"], how, nulls_match)
    )


def test_salting_spreads_hot_keys_over_partitions(skewed, names, as_on_large_data):
    key_partitions = (
        lookup(skewed, names, ["key"]).select("key", F.spark_partition_id()).collect()
    )
    for hot_key in (7, None):
        assert (
            len({partition for key, partition in key_partitions if key == hot_key}) >= 3
        )


def test_unique_keys_are_not_salted(spark, names, as_on_large_data):
    unique_keys_df = spark.range(300_000).selectExpr("id AS key")
    assert "_salt" not in final_plan(lookup(unique_keys_df, names, ["key"], "inner"))


def test_lookup_planning_does_not_evaluate_derived_input(
    spark, skewed, names, as_on_large_data
):
    failing_df = skewed.distinct().selectExpr(
        "int(raise_error('ran too early')) AS key"
    )
    assert lookup(failing_df, names, ["key"]).columns == ["key", "name"]


def test_star_join_supports_mixed_lookup_types(spark, skewed, names, as_on_large_data):
    fact_df = skewed.selectExpr("key", "key % 2 AS parity")
    parities_df = table(spark, "parity int; word string", [(0, "even"), (1, "odd")])
    joined_df = lookup_all(
        fact_df,
        [
            Lookup(names, ["key"], "inner"),
            Lookup(parities_df, ["parity"], condition="key > 1"),
        ],
    )
    assert to_multiset(joined_df, "name", "word") == {
        ("hot", "odd"): 1001,
        ("one", None): 1,
    }


def test_lookup_handles_empty_input(skewed, names, as_on_large_data):
    assert lookup(skewed.filter("key < 0"), names, ["key"]).collect() == []


def test_filter_to_max_per_key_keeps_ties(spark):
    df = table(
        spark,
        "step string; at int",
        [("a", 1), ("a", 2), ("a", 2), (None, 1), (None, 3)],
    )
    assert to_multiset(filter_to_max_per_key(df, ["step"], "at")) == to_multiset(
        [("a", 2), ("a", 2), (None, 3)]
    )


def test_deduplicate_by_max_breaks_ties_on_remaining_columns(spark):
    df = table(
        spark,
        "key int; name string; at int",
        [(1, "z", None), (1, "a", 5), (1, "b", 5), (1, None, 5), (2, None, None)],
    )
    assert to_multiset(
        deduplicate_by_max(df, ["key"], ["at"]), "key", "name"
    ) == to_multiset([(1, "b"), (2, None)])
