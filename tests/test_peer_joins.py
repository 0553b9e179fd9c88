"""Test that loads joining similarly sized tables avoid broadcasts, which route data through the driver."""

from datetime import date

from tests.support import to_multiset, final_plan, capture_write_plans
from tillhouse.operators.joins import (
    BROADCAST_GAIN,
    TINY_BYTES,
    among_peers,
    fits_broadcast,
    join_on,
    lookup,
)
from tillhouse.plans import sightings
from tillhouse.plans.run import DirectLineSource, LoadRun
from tillhouse.sources.parquet import estimate_size_bytes
from tillhouse.sources.scratch import materialize


def make_brand_lines(spark, start_id, end_id, event_date):
    column_exprs = (
        "'online' AS feed",
        "string(id) AS brand_src_id",
        "sha2(string(id), 256) AS brand_name",
    )
    return spark.range(start_id, end_id, 1, 2).selectExpr(
        *column_exprs, f"TIMESTAMP_NTZ '{event_date}' AS event_time"
    )


def test_merge_does_not_broadcast_target_table(spark, warehouse, monkeypatch):
    april, may = date(2024, 4, 1), date(2024, 5, 1)
    LoadRun(
        warehouse, april, DirectLineSource(make_brand_lines(spark, 0, 20_000, april))
    ).load(sightings.BRANDS)
    target_df = sightings.BRANDS.read(warehouse)
    assert estimate_size_bytes(target_df) > TINY_BYTES and fits_broadcast(target_df)

    plans = capture_write_plans(monkeypatch)
    LoadRun(
        warehouse, may, DirectLineSource(make_brand_lines(spark, 5_000, 25_000, may))
    ).load(sightings.BRANDS)
    assert plans and not any("Broadcast" in plan for _, plan in plans)
    seen_dates_df = sightings.BRANDS.read(warehouse).selectExpr(
        "date(first_seen)", "date(last_seen)"
    )
    assert to_multiset(seen_dates_df) == {
        (april, april): 5_000,
        (april, may): 15_000,
        (may, may): 5_000,
    }


def test_among_peers_broadcasts_only_when_other_table_is_much_larger(spark):
    names_df = materialize(
        spark.range(20_000).selectExpr("id AS key", "sha2(string(id), 256) AS name")
    )
    keys_df = spark.range(0, 30_000, 3).selectExpr("id AS key")
    size_bytes = estimate_size_bytes(names_df)
    with among_peers(size_bytes):
        shuffle_join_df = join_on(keys_df, names_df, ["key"], "left")
    with among_peers(size_bytes * BROADCAST_GAIN):
        broadcast_join_df = lookup(keys_df, names_df, ["key"])
    assert "Broadcast" not in final_plan(
        shuffle_join_df
    ) and "BroadcastHashJoin" in final_plan(broadcast_join_df)
    assert to_multiset(shuffle_join_df) == to_multiset(
        broadcast_join_df
    ) and fits_broadcast(names_df)
