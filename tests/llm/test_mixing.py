"""Tests for source mixing: target sizes, exact quotas and the hypergeometric split across shards."""

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_jvm_only, documents
from tests.support import to_multiset, final_plan, table
from tillhouse.llm.hypergeometric import hypergeometric, split_quotas
from tillhouse.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    compute_source_targets,
)

WEIGHTS_SCHEMA = "source string; weight double"


def draw_hypergeometric_samples(spark, n_good, n_bad, n_draws, n_samples):
    counts = (F.lit(count).cast("bigint") for count in (n_good, n_bad, n_draws))
    return np.array(
        spark.range(n_samples).select(hypergeometric(*counts, F.col("id"))).collect()
    ).ravel()


def test_samples_follow_hypergeometric_distribution(spark):
    frequencies = (
        np.bincount(draw_hypergeometric_samples(spark, 7, 5, 8, 20_000), minlength=8)
        / 20_000
    )
    assert frequencies == pytest.approx(
        [comb(7, k) * comb(5, 8 - k) / comb(12, 8) for k in range(8)], abs=0.012
    )
    samples = draw_hypergeometric_samples(spark, 10**6, 3 * 10**6, 2 * 10**6, 300)
    assert samples.mean() == pytest.approx(
        500_000, abs=100
    ) and samples.std() == pytest.approx(433, rel=0.15)


def test_split_quotas_assigns_each_ticket_once_and_balances_shards(spark):
    quotas = [9000, 0, 3, 2997]
    allocations = split_quotas(
        table(spark, "source_no int; quota bigint", enumerate(quotas)), 37, seed=1
    ).collect()
    tickets = sorted(
        (row.source_no, row.first_ticket + n)
        for row in allocations
        for n in range(row.blocks)
    )
    assert tickets == [
        (source, ticket)
        for source, quota in enumerate(quotas)
        for ticket in range(quota)
    ]
    shard_sizes = Counter(row.shard for row in allocations for _ in range(row.blocks))
    assert sorted(shard_sizes) == list(range(37)) and set(shard_sizes.values()) == {
        324,
        325,
    }
    assert np.std(
        [row.blocks for row in allocations if row.source_no == 0]
    ) == pytest.approx(7.7, rel=0.35)


def test_split_quotas_is_exact_and_random_with_nested_source_groups(spark):
    quotas = np.array(
        [4000 if source == 17_000 else source % 4 for source in range(20_000)]
    )
    quotas_df = spark.range(len(quotas)).selectExpr(
        "id AS source_no", "if(id = 17000, 4000, id % 4) AS quota"
    )
    allocations = split_quotas(quotas_df, 8, seed=2).collect()
    tickets = sorted(
        (row.source_no, row.first_ticket + n)
        for row in allocations
        for n in range(row.blocks)
    )
    assert tickets == [
        (source, ticket)
        for source, quota in enumerate(quotas)
        for ticket in range(quota)
    ]
    assert set(
        Counter(row.shard for row in allocations for _ in range(row.blocks)).values()
    ) == {quotas.sum() // 8}
    colocated_pairs = sum(
        row.blocks == quotas[row.source_no] == 2 for row in allocations
    )
    assert colocated_pairs == pytest.approx(5000 / 8, rel=0.15)


def test_redistributes_excess_from_capped_sources(spark):
    sizes = table(
        spark,
        "source string; size bigint",
        [("a", 10), ("b", 100), ("c", 800), (None, 90), ("d", 0)],
    )
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 2), ("b", 1), ("c", 1), (None, None), ("d", 1), ("absent", 5)],
    )
    targets = compute_source_targets(sizes, weights, share=1.0, max_epochs=3)
    assert to_multiset(targets, "source", "target") == to_multiset(
        [("a", 30), ("b", 300), ("c", 670), (None, 0), ("d", 0)]
    )


def test_weights_are_normalized_and_ignored_unless_positive_and_finite(spark):
    raw_weights = {
        "a": 2.0**1000,
        "b": 3 * 2.0**1000,
        "c": float("inf"),
        "d": float("nan"),
        "e": -1.0,
    }
    sizes = table(
        spark, "source string; size bigint", [(source, 8) for source in raw_weights]
    )
    weights = spark.createDataFrame(
        list(raw_weights.items()), "source string, weight double"
    )
    targets = compute_source_targets(sizes, weights, share=0.5, max_epochs=3)
    assert to_multiset(targets, "source", "target") == to_multiset(
        [("a", 5), ("b", 15), ("c", 0), ("d", 0), ("e", 0)]
    )


def test_targets_for_many_sources_avoid_single_partition_shuffle(
    spark, as_on_large_data
):
    sizes = spark.range(100_000).selectExpr(
        "lpad(id, 6, '0') AS source", "bigint(pow(1.2, id % 61)) AS size"
    )
    targets = compute_source_targets(
        sizes, assign_cyclic_weights(sizes, (1, 2, 3)), share=1.0, max_epochs=3
    )
    actual = targets.toPandas().sort_values("source")
    caps = 3 * actual.source_size.to_numpy()
    weights = 1 + np.arange(100_000) % 3
    capped = np.zeros(100_000, bool)
    expected = caps.sum() / 3 / weights.sum() * weights
    while (expected > caps).any():
        capped |= expected > caps
        expected = np.where(
            capped,
            caps,
            (caps.sum() / 3 - caps[capped].sum()) / weights[~capped].sum() * weights,
        )
    assert np.allclose(actual.target, expected, rtol=1e-12) and 0.5 < capped.mean() < 1
    assert actual.source_no.tolist() == list(range(100_000))
    assert len(targets.inputFiles()) > 1 and "SinglePartition" not in final_plan(
        targets
    )


def test_targets_and_sampling_match_reference_implementation(spark):
    rows = [(n, "w " * (n % 17), f"s{int(n**0.25)}") for n in range(600)]
    corpus = documents(spark, rows)
    weights = assign_cyclic_weights(corpus, (1, 2, 3))
    sort_keys = dict(corpus.selectExpr("doc_id", "xxhash64(0, doc_id)").collect())
    sizes = Counter(source for n, _, source in rows for _ in range(n % 17))
    active_weights, targets = dict(weights.collect()), {}
    while active_weights:
        scale = (sizes.total() - sum(targets.values())) / sum(active_weights.values())
        capped = {
            name: 3 * sizes[name]
            for name, weight in active_weights.items()
            if scale * weight > 3 * sizes[name]
        }
        targets |= capped or {
            source: scale * weight for source, weight in active_weights.items()
        }
        active_weights = {
            source: weight
            for source, weight in active_weights.items()
            if source not in targets
        }
    taken, offsets = Counter(), Counter()
    for n, _, source in sorted(rows, key=lambda row: sort_keys[row[0]]) * 3:
        taken[n] += n % 17 * (offsets[source] + n % 17 // 2 < targets[source])
        offsets[source] += n % 17
    usage = mix_sources(corpus, weights, min_shards=2, block_words=32).usage()
    assert to_multiset(usage, "doc_id", "target", "taken") == to_multiset(
        [(n, targets[source], taken[n]) for n, _, source in rows]
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    corpus = documents(
        spark, [(1, "", source) for source in ("é", None, "a", "Z", "a", "")]
    )
    assert dict(assign_cyclic_weights(corpus, (1, 2, 3)).collect()) == {
        "": 1,
        "Z": 2,
        "a": 3,
        "é": 1,
        None: 2,
    }


def test_sources_meet_targets_regardless_of_partitioning(
    spark, as_on_large_data, only_native
):
    sources = ["big"] * 6 + ["mid", "mid", "mid", None]
    corpus = documents(
        spark, [(n, "w " * (1 + n % 23), sources[n % 10]) for n in range(3000)]
    )
    weights = table(spark, WEIGHTS_SCHEMA, [("big", 1), ("mid", 2), (None, 3)])
    input_dfs = (corpus, corpus.coalesce(1))
    usage, coalesced_usage = (
        mix_sources(df, weights, min_shards=5, block_words=64).usage()
        for df in input_dfs
    )
    assert_jvm_only(usage)
    rows = usage.collect()
    assert to_multiset(rows) == to_multiset(coalesced_usage) and len(rows) == 3000
    for source, expected_epochs in (("big", {0, 1}), ("mid", {1, 2}), (None, {3})):
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 12.5
        )
        assert {row.taken / row.size for row in source_rows} == expected_epochs
    words_per_shard = Counter(
        shard for row in rows for shard in row.shards.split(",") * row.size if shard
    )
    assert len(words_per_shard) == 5 and max(words_per_shard.values()) < 1.1 * min(
        words_per_shard.values()
    )


def test_mixing_keeps_edge_case_rows_intact(spark):
    long_row = (1, "w " * 100_000, "a")
    duplicate_row = (None, "x\ty", None)
    rows = [
        long_row,
        duplicate_row,
        duplicate_row,
        (2, None, "a"),
        (3, " ", "wordless"),
    ]
    corpus = documents(spark, rows, clashing=["size", "shard", "document"])
    mixed_df = mix_sources(
        corpus, assign_cyclic_weights(corpus, [1]), min_shards=2
    ).apply(corpus)
    assert to_multiset(mixed_df) == to_multiset(
        [(*row, "mine", "mine", "mine") for row in [long_row, *[duplicate_row] * 6]]
    )


def test_empty_corpus(spark):
    corpus = documents(spark, [])
    assert (
        mix_sources(corpus, assign_cyclic_weights(corpus, [1]), min_shards=2)
        .apply(corpus)
        .collect()
        == []
    )
