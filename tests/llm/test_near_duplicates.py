"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, words
from tests.support import to_multiset
from tillhouse.llm import near_duplicates
from tillhouse.llm.minhash import Banding, minhash_signature, ngram_hashes
from tillhouse.llm.near_duplicates import (
    JaccardJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def ngrams(text):
    tokens = (text or "").lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def brute_force_clusters(texts):
    ngram_sets = list(map(ngrams, texts))
    adjacency = [
        {j for j, b in enumerate(ngram_sets) if 5 * len(a & b) >= 4 * len(a | b)}
        for a in ngram_sets
    ]
    labels = list(range(len(texts)))
    while labels != (
        new_labels := [
            min(labels[other] for other in neighbours) for neighbours in adjacency
        ]
    ):
        labels = new_labels
    return [
        (doc_id, labels[doc_id], len(neighbours) - 1)
        for doc_id, neighbours in enumerate(adjacency)
    ]


def apply_random_edits(passage, n_edits, rng):
    positions = rng.sample(range(len(passage)), n_edits)
    return [
        f"edit{rng.random()}" if position in positions else word
        for position, word in enumerate(passage)
    ]


def make_varied_texts():
    rng = random.Random(6)
    tokens = words(600, "chain")
    cluster = [
        apply_random_edits(words(150, "crowd"), rng.randint(0, 4), rng)
        for _ in range(90)
    ]
    sliding_windows = [tokens[start : start + 150] for start in range(0, 450, 12)]
    borderline = [words(54, "edge"), words(54, "edge")[:44], words(54, "edge")[11:]]
    with_boilerplate = [words(60, "footer") + words(20, seed) for seed in range(40)]
    long_texts = [words(6000, "long"), apply_random_edits(words(6000, "long"), 50, rng)]
    texts = [
        " ".join(text)
        for text in [
            *cluster,
            *sliding_windows,
            *borderline,
            *with_boilerplate,
            *long_texts,
        ]
    ]
    texts += [None, "", " \n", "two words", "TWO\nwords", "two", texts[95].title()]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(block_texts=16, block_ngrams=4000)],
    ids=["whole", "cut"],
)
def test_clusters_and_link_counts_match_brute_force(spark, join):
    texts = make_varied_texts()
    assert to_multiset(
        cluster_near_duplicates(documents(spark, enumerate(texts)), join)
    ) == to_multiset(brute_force_clusters(texts))


def test_deduplication_matches_brute_force(spark):
    texts = make_varied_texts()
    deduped_df = drop_near_duplicates(
        documents(spark, enumerate(texts)),
        JaccardJoin(block_texts=16, block_ngrams=4000),
    )
    assert to_multiset(deduped_df, "doc_id") == to_multiset(
        list({(cluster_id,) for _, cluster_id, _ in brute_force_clusters(texts)})
    )


@pytest.fixture
def texts_in_tiles(monkeypatch):
    """Record the number of texts compared pairwise in each run of the join."""
    counts = []
    original_tile_forests = near_duplicates._tile_forests

    def tile_forests_spy(candidates, tile_assignments, join):
        counts.append(tile_assignments.count())
        return original_tile_forests(candidates, tile_assignments, join)

    monkeypatch.setattr(near_duplicates, "_tile_forests", tile_forests_spy)
    return counts


def test_counts_dense_cluster_links_without_pairwise_comparison(
    spark, texts_in_tiles, as_on_large_data
):
    rng = random.Random(2)
    texts = [
        " ".join(apply_random_edits(words(300, "crowd"), rng.randint(1, 2), rng))
        for _ in range(300)
    ]
    texts += texts[:20]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), JaccardJoin(block_texts=16)
    )
    assert to_multiset(clusters_df) == to_multiset(brute_force_clusters(texts))
    assert texts_in_tiles == [0]


def test_deduplicates_loose_cluster_without_pairwise_comparison(spark, texts_in_tiles):
    rng = random.Random(3)
    texts = [
        " ".join(apply_random_edits(words(300, "crowd"), rng.choice([1, 5]), rng))
        for _ in range(300)
    ]
    assert (
        min(n_links for _, _, n_links in brute_force_clusters(texts)) < len(texts) - 1
    )
    deduped_df = drop_near_duplicates(
        documents(spark, enumerate(texts)), JaccardJoin(block_texts=16)
    )
    assert to_multiset(deduped_df, "doc_id") == to_multiset([(0,)])
    assert texts_in_tiles == [0]


def test_deduplicates_two_version_cluster_without_pairwise_comparison(
    spark, texts_in_tiles
):
    rng = random.Random(4)
    original = words(300, "crowd")
    revised = apply_random_edits(original, 4, rng)
    # The third group is too dissimilar to match the first, so they are only linked transitively through the second.
    variants = [(original, 1)] * 180 + [(revised, 1)] * 60 + [(revised, 3)] * 60
    texts = [
        " ".join(apply_random_edits(version, n_edits, rng))
        for version, n_edits in variants
    ]
    assert {cluster_id for _, cluster_id, _ in brute_force_clusters(texts)} == {0}
    deduped_df = drop_near_duplicates(
        documents(spark, enumerate(texts)), JaccardJoin(block_texts=32)
    )
    assert to_multiset(deduped_df, "doc_id") == to_multiset([(0,)])
    assert texts_in_tiles == [0]


def test_keeps_one_row_per_cluster(spark, as_on_large_data):
    text = " ".join(words(100, 1))
    expected = [
        (1, text + " more", "a"),
        (4, None, None),
        (None, text, "c"),
        (None, text, "c"),
    ]
    corpus = documents(
        spark,
        [*expected, expected[0], (2, text, "b"), (3, text, "b"), (5, "")],
        ["fingerprint", "document"],
    )
    assert to_multiset(drop_near_duplicates(corpus)) == to_multiset(
        [(*row, "mine", "mine") for row in expected]
    )


def test_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_lsh_banding_reaches_target_recall():
    assert JaccardJoin().banding == Banding(bands=31, rows=6)
    banding = Banding.for_recall(0.8, 0.9, 64)
    passages = [words(104, seed) for seed in range(1500)]
    signatures = [
        np.array(
            [
                minhash_signature(
                    ngram_hashes(" ".join(text[:end]), 5), banding.multipliers()
                )
                for text in passages
            ]
        )
        for end in (104, 84)
    ]
    observed_recall = np.equal(*map(banding.band_hashes, signatures)).any(axis=1).mean()
    assert observed_recall == pytest.approx(banding.recall(0.8), abs=0.025)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_pages_sharing_only_boilerplate_skip_pairwise_comparison(spark, texts_in_tiles):
    pages = [" ".join(words(70, "template") + words(30, seed)) for seed in range(3000)]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate([*pages, pages[7] + " more"]))
    )
    assert to_multiset(
        clusters_df.filter("n_links > 0 OR class_id != doc_id")
    ) == to_multiset([(7, 7, 1), (3000, 7, 1)])
    assert texts_in_tiles == [2]


def test_clustering_handles_edge_case_rows_and_empty_input(spark):
    long_text = " ".join(words(150_000, 1))
    rows = [
        (1, long_text),
        (2, f"{long_text} end"),
        (3, "one text"),
        (3, "another text"),
        (None, "no id"),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows, clashing=["class_id", "size", "ngram", "text_id"])
    )
    assert to_multiset(clusters_df) == to_multiset([(1, 1, 1), (2, 1, 1), (3, 3, 0)])
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
