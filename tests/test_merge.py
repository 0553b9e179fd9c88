"""Tests for insert-only merges and upserts."""

from datetime import date

import pytest

from tests.support import to_multiset, table
from tillhouse import StepFailed
from tillhouse.operators.merge import apply_changes, detect_changes
from tillhouse.plans import entities
from tillhouse.plans.run import LoadRun

SOURCE_SCHEMA = "key string; phone string; email string; born int"
TARGET_SCHEMA = f"id bigint; {SOURCE_SCHEMA}"
TRACKED_COLUMNS = ["phone", "email"]


@pytest.fixture
def stored(spark):
    return table(
        spark,
        TARGET_SCHEMA,
        [
            (1, "changed", "1", "a", 1980),
            (2, "same", "2", "b", 1981),
            (3, "blanked", "3", "c", 1982),
            (4, "absent", "4", "d", 1983),
            (5, None, "5", "e", 1984),
            (6, "twice", "6", "f", 1985),
            (70, "twice", "0", "f", 1986),
        ],
    )


@pytest.fixture
def source(spark):
    return table(
        spark,
        SOURCE_SCHEMA,
        [
            ("changed", "9", None, 2000),
            ("same", "2", "b", 2000),
            ("blanked", None, "c", 2000),
            (None, "5", "z", 2000),
            ("twice", "6", "f", 2000),
            ("new", "8", "h", 2000),
        ],
    )


def upsert(target_df, source_df, keys, tracked_columns=(), id_column=None):
    changes_df = detect_changes(
        target_df, source_df, keys, tracked_columns, unique_keys=False
    )
    return apply_changes(
        target_df, changes_df, keys, tracked_columns, id_column, last_id=70
    )


def test_upsert(stored, source):
    merged_rows = upsert(stored, source, ["key"], TRACKED_COLUMNS, "id").collect()
    (inserted_row,) = [row for row in merged_rows if row.action == "I"]
    assert inserted_row.id > 70 and inserted_row[1:] == ("new", "8", "h", 2000, "I")
    assert to_multiset(
        [row for row in merged_rows if row != inserted_row]
    ) == to_multiset(
        [
            (1, "changed", "9", None, 1980, "U"),
            (2, "same", "2", "b", 1981, "N"),
            (3, "blanked", "3", "c", 1982, "N"),
            (4, "absent", "4", "d", 1983, "N"),
            (5, None, "5", "z", 1984, "U"),
            (6, "twice", "6", "f", 1985, "N"),
            (70, "twice", "6", "f", 1986, "U"),
        ]
    )


def test_upsert_is_idempotent(spark, stored, source, as_on_large_data):
    merged_rows = (
        upsert(stored, source, ["key"], TRACKED_COLUMNS, "id").drop("action").collect()
    )
    for unique_keys in (True, False):
        assert (
            detect_changes(
                table(spark, TARGET_SCHEMA, merged_rows),
                source,
                ["key"],
                TRACKED_COLUMNS,
                unique_keys,
            ).collect()
            == []
        )


def test_merge_without_tracked_columns_is_insert_only(stored, source):
    assert to_multiset(upsert(stored, source, ["key"]), "action") == {
        ("N",): 7,
        ("I",): 1,
    }


def test_rejects_duplicate_source_keys_in_initial_and_incremental_loads(
    spark, warehouse
):
    def merge_brands(*names):
        source_df = table(
            spark,
            "origin string; src_id string; brand_name string",
            [("map", "1", name) for name in names],
        )
        entities.BRANDS.merge(LoadRun(warehouse, date(2024, 4, 1)), source_df)

    for _ in range(2):
        with pytest.raises(StepFailed, match="2 rows for the key"):
            merge_brands("Norva", "Tell")
        merge_brands("Norva")
    assert to_multiset(entities.BRANDS.read(warehouse), "brand_name") == to_multiset(
        [("n.a.",), ("Norva",)]
    )
