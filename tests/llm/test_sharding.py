"""Tests that shards are balanced, sorted and have contiguous slots for any key distribution."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import documents
from tests.support import to_multiset, final_plan
from tillhouse.llm import sharding
from tillhouse.llm.sharding import shard_records, write_shards


def shard_by_key(df, n_shards, **options):
    return shard_records(
        df,
        n_shards,
        key=F.col("key"),
        size=F.col("size"),
        record_id=F.col("id"),
        **options,
    )


def shard_by_text(df, n_shards):
    return shard_records(
        df,
        n_shards,
        key=F.col("text"),
        size=F.length("text"),
        record_id=F.col("doc_id"),
    )


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard, count in sorted(counts.items())
        for slot in range(count)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shards_are_balanced_with_skewed_keys_and_sizes(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 5000 WHEN id % 10 = 1 THEN NULL ELSE id div 50 * 50 END AS key"
    df = spark.range(0, 30_000, 1, 4).selectExpr(
        "id", key_expr, "if(id > 25000, 400, 1 + id % 40) AS size"
    )
    sharded_df = shard_by_key(df, 8, file_bytes=50_000)
    assert final_plan(sharded_df).count("Exchange") == 1
    rows = sorted(
        sharded_df.withColumn("task", F.spark_partition_id()).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert sorted(row.id for row in rows) == list(range(30_000))
    assert_contiguous_slots(rows)
    keys = [(row.shard, -1 if row.key is None else row.key) for row in rows]
    unskewed_keys = [key for _, key in keys if key not in (-1, 5000)]
    assert keys == sorted(keys) and unskewed_keys == sorted(unskewed_keys)

    shard_bytes, task_bytes = Counter(), Counter()
    for row in rows:
        shard_bytes[row.shard] += row.size
        task_bytes[row.task] += row.size
    assert len(shard_bytes) == 8 and max(shard_bytes.values()) < 1.06 * min(
        shard_bytes.values()
    )
    assert max(task_bytes.values()) <= 50_000
    shards_per_key = Counter(key for key, _ in {(row.key, row.shard) for row in rows})
    assert {key for key, n_shards in shards_per_key.items() if n_shards > 1} == {5000}
    assert to_multiset(
        shard_by_key(df.repartition(3), 8, file_bytes=50_000)
    ) == to_multiset([row[:-1] for row in rows])


def test_key_groups_of_half_shard_size_are_not_split(spark):
    df = spark.range(24_000).selectExpr(
        "id", "if(id % 4 = 0, id div 2000 * 1999 * 4, id) AS key", "10 AS size"
    )
    rows = shard_by_key(df, 24).collect()
    assert_contiguous_slots(rows)
    assert (
        len({(row.key, row.shard) for row in rows})
        == len({row.key for row in rows})
        == 18_012
    )
    assert all(
        970 < size < 1030 for size in Counter(row.shard for row in rows).values()
    )


def test_shard_boundaries_match_weighted_quantiles_after_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "FAN_OUT", 16)
    df = spark.range(20_000).selectExpr(
        "id", "id * id AS key", "1 + id % 7 * (id div 5000) AS size"
    )
    rows = sorted(
        shard_by_key(df, 5, file_bytes=4000)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    sizes = np.array([row.size for row in rows])
    expected_shards = (np.cumsum(sizes) - 1) * 5 // sizes.sum()
    assert (
        sizes[expected_shards != [row.shard for row in rows]].sum() < 0.01 * sizes.sum()
    )
    assert np.bincount([row.task for row in rows], sizes).max() <= 4000


def test_edge_case_rows_round_trip_unchanged(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("aZé😀", k=30)), None) for doc_id in range(200)
    ]
    rows += [
        (None, None, None),
        (1, "", None),
        rows[0],
        rows[0],
        (500, "long" * 100_000, None),
    ]
    df = documents(spark, rows, clashing=["key", "file", "a.b", "shard"])
    stored_df = write_shards(shard_by_text(df, 4), str(tmp_path / "shards"))
    assert_contiguous_slots(stored_df.collect())
    assert to_multiset(stored_df.drop("shard", "slot")) == to_multiset(
        [(*row, "mine", "mine", "mine") for row in rows]
    )


def test_fewer_records_than_shards(spark):
    assert shard_by_text(documents(spark, []), 4).collect() == []
    assert to_multiset(
        shard_by_text(documents(spark, [(1, "a"), (2, "b")]), 4), "shard", "slot"
    ) == to_multiset([(0, 0), (1, 0)])
