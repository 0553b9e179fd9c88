"""Tests for automata-based spelling variant matching against a brute-force comparison of synthetic words."""

import random
from itertools import combinations, product

import pytest

from tests.llm.corpus import documents
from tests.support import to_multiset, table
from tillhouse.llm import spelling
from tillhouse.llm.finite_state import Acceptor, find_one_edit_pairs
from tillhouse.llm.spelling import (
    count_words,
    group_variants,
    find_similar_word_pairs,
    extract_word_occurrences,
)

VOCABULARY_SCHEMA = "word string; n bigint"


def are_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_groups(counts, neighbours):
    """Return the expected `group_variants` rows, given each word's count and its neighbours at edit distance 1."""
    candidates = {
        word: min(others, key=lambda other: (-counts[other], other), default=None)
        for word, others in neighbours.items()
    }
    parents = {
        word: parent
        for word, parent in candidates.items()
        if parent and counts[parent] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def make_random_words(seed, count, alphabet="abé😀", max_length=7):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


def test_acceptor_has_one_state_per_suffix_set():
    words = make_random_words(1, 300)
    prefixes = {word[:end] for word in words for end in range(len(word) + 1)}
    suffix_sets = {
        frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
        for prefix in prefixes
    }
    assert len(Acceptor(words).arcs) == len(suffix_sets) < len(prefixes) / 2


@pytest.mark.parametrize("seed", range(6))
def test_composition_finds_each_one_edit_pair_once(seed):
    words = [""] * (seed % 2) + make_random_words(seed, 250, "abc"[: 1 + seed % 3])
    actual = sorted(
        tuple(sorted(pair)) for pair in find_one_edit_pairs(Acceptor(words))
    )
    assert actual == [
        (a, b)
        for a, b in combinations(range(len(words)), 2)
        if are_one_edit_apart(words[a], words[b])
    ]


@pytest.mark.parametrize("partition_words", [12, 10_000])
def test_variant_groups_are_independent_of_partition_size(spark, partition_words):
    rng = random.Random(3)
    counts = {
        word: rng.choice([1, 1, 1, 9, 10, 10, 100, 1000])
        for word in make_random_words(2, 600)
    }
    neighbours = {
        word: [other for other in counts if are_one_edit_apart(word, other)]
        for word in counts
    }
    groups_df = group_variants(
        table(spark, VOCABULARY_SCHEMA, counts.items()), partition_words=partition_words
    )
    assert to_multiset(groups_df) == to_multiset(expected_groups(counts, neighbours))


def test_splits_skewed_prefix_partition_without_losing_pairs(spark, as_on_large_data):
    words = ["overcrowd" + "".join(suffix) for suffix in product("abcd", repeat=4)] + [
        "ovrcrowdabcd",
        "xvercrowdaaaa",
    ]
    vocabulary = table(spark, VOCABULARY_SCHEMA, [(word, 2) for word in words])
    partition_sizes = to_multiset(
        spelling._partition_by_prefix(vocabulary, 60), "opening"
    )
    assert max(partition_sizes.values()) <= 60 and partition_sizes.total() < 9 * len(
        words
    )
    actual = [
        sorted(pair)
        for pair in find_similar_word_pairs(vocabulary, 60)
        .select("word", "other")
        .collect()
    ]
    assert to_multiset(actual) == to_multiset(
        [pair for pair in combinations(sorted(words), 2) if are_one_edit_apart(*pair)]
    )


def test_resolves_variants_to_root_and_breaks_ties_lexicographically(spark):
    chain = [("a" * length, 10**length) for length in range(1, 8)]
    tied = [("xy", 1), ("xy", 1), ("xé", 20), ("xz", 20)]
    invalid = [(None, 5), ("x", 0), ("xx", None)]
    groups_df = group_variants(
        table(spark, VOCABULARY_SCHEMA, chain + tied + invalid).selectExpr(
            "*", "0 AS other", "0 AS root"
        )
    )
    assert to_multiset(groups_df.filter("word < 'b'"), "root") == {("a" * 7,): 7}
    assert to_multiset(groups_df.filter("word > 'b'")) == to_multiset(
        [
            ("xy", "xz", "xz", 2, 2, 20),
            ("xz", None, "xz", 20, 2, None),
            ("xé", None, "xé", 20, 2, None),
        ]
    )


def test_handles_edge_case_documents(spark):
    long_word = "ab" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (None, "ÉCLAIRSö, Éclairsö7Éclairs short short"),
        *[(3, f"{long_word} {long_word[1:]}")] * 2,
    ]
    vocabulary = count_words(
        extract_word_occurrences(
            documents(spark, [*rows, (4, "filling " * 200_000)], ["word", "n"])
        )
    )
    expected = [
        ("Éclairsö", 2, 0),
        (long_word, 2, 1),
        (long_word[1:], 2, 1),
        ("filling", 200_000, 0),
    ]
    assert to_multiset(
        group_variants(vocabulary), "word", "n", "n_near"
    ) == to_multiset(expected)
    assert (
        group_variants(
            count_words(extract_word_occurrences(documents(spark, [])))
        ).collect()
        == []
    )
