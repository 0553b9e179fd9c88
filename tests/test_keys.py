"""Tests for surrogate ids, gapless sequential ids and conformed ids."""

import random

from tests.support import to_multiset, final_plan, table
from tillhouse.operators.keys import (
    ID_BUCKETS,
    assign_conformed_ids,
    get_max_id,
    with_sequential_ids,
    merge_synonyms,
    with_surrogate_ids,
)

KEY_MAP_SCHEMA = "src_id string; name string; conformed_id bigint"


def test_sequential_ids_follow_sort_order_across_partitions(spark, as_on_large_data):
    rng = random.Random(2)
    names = list({"".join(rng.choices("aZé 0😀", k=5)) for _ in range(3000)})
    df = table(spark, "name string", [(name,) for name in [*names, None]]).repartition(
        4
    )
    numbered_df = with_sequential_ids(df, ["name"], "n", after=10)
    assert len(numbered_df.inputFiles()) > 1
    assert dict(numbered_df.collect()) == {
        name: expected_id for expected_id, name in enumerate([*sorted(names), None], 11)
    }


def test_sequential_ids_on_empty_input(spark):
    assert (
        with_sequential_ids(table(spark, "name string", []), ["name"], "n").collect()
        == []
    )


def test_surrogate_ids_are_unique_compact_and_deterministic(spark):
    keys_df = spark.range(100_000).selectExpr("string(nullif(id, 0)) AS key")
    numbered_df = with_surrogate_ids(keys_df, ["key"], "n", after=500)
    ids = dict(numbered_df.collect())
    assert len(set(ids.values())) == 100_000
    assert 500 < min(ids.values()) and max(ids.values()) < 100_000 + 25 * ID_BUCKETS
    assert (
        dict(
            with_surrogate_ids(
                keys_df.repartition(3), ["key"], "n", after=500
            ).collect()
        )
        == ids
    )
    assert "SinglePartition" not in final_plan(numbered_df)


def test_max_id_is_zero_for_empty_or_default_only_table(spark):
    assert get_max_id(table(spark, "id bigint", [(-1,)]), "id") == 0
    assert get_max_id(table(spark, "id bigint", []), "id") == 0


def test_assign_conformed_ids_orders_nulls_last(spark):
    source_df = table(
        spark,
        "src_id string; name string",
        [("1", "b"), ("2", None), ("3", "a"), ("4", "b"), ("5", None)],
    )
    assert dict(
        assign_conformed_ids(source_df, ["name"])
        .select("src_id", "conformed_id")
        .collect()
    ) == {"1": 2, "2": 3, "3": 1, "4": 2, "5": 3}


def test_assign_conformed_ids_preserves_existing_ids(spark):
    stored_df = table(
        spark,
        KEY_MAP_SCHEMA,
        [("renamed", "m", 1), ("kept", "x", 2), ("nameless", None, 5)],
    )
    source_df = table(
        spark,
        "src_id string; name string",
        [
            ("renamed", "x"),
            ("kept", "x"),
            ("nameless", "b"),
            ("joins", "m"),
            ("new", "a"),
            ("also nameless", None),
        ],
    )
    conformed_df = assign_conformed_ids(source_df, ["name"], stored_df, ["src_id"])
    expected = {
        "renamed": 1,
        "kept": 2,
        "joins": 1,
        "also nameless": 5,
        "new": 6,
        "nameless": 5,
    }
    assert dict(conformed_df.select("src_id", "conformed_id").collect()) == expected


def test_synonyms_are_merged_only_if_canonical_name_exists(spark):
    other_rows = [("2", "None", 1), ("3", None, 4), ("4", "Sale", 2)]
    merged_df = merge_synonyms(
        table(spark, KEY_MAP_SCHEMA, [("1", "Zero", 3), *other_rows]),
        "Zero",
        ["None", None],
    )
    assert to_multiset(merged_df) == to_multiset(
        [("1", "Zero", 3), ("2", "Zero", 3), ("3", "Zero", 3), ("4", "Sale", 2)]
    )
    assert to_multiset(
        merge_synonyms(table(spark, KEY_MAP_SCHEMA, other_rows), "Zero", ["None", None])
    ) == to_multiset(other_rows)
