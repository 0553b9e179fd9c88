"""Test bottom-k sketches and their estimates against exact shingle sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, words
from tests.support import to_multiset, final_plan, table
from tillhouse.llm.fingerprints import (
    BottomKSketcher,
    encode_sketch,
    compare_texts,
    fingerprint_documents,
    decode_sketch,
)

PAIRS_SCHEMA = "id int; text string; other string"


def get_shingles(text):
    tokens = (text or "").lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def compute_exact_metrics(left_text, right_text):
    left = get_shingles(left_text)
    right = get_shingles(right_text)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def make_overlapping_pairs(length, count):
    """Generate text pairs that range from identical to non-overlapping."""
    sources = [words(2 * length, seed) for seed in range(count)]
    offsets = np.linspace(0, length, count).astype(int)
    return [
        (i, " ".join(tokens[:length]), " ".join(tokens[offsets[i] :][:length]))
        for i, tokens in enumerate(sources)
    ]


def collect_estimates(spark, pairs):
    estimates_df = compare_texts(table(spark, PAIRS_SCHEMA, pairs), ["other"]).orderBy(
        "id"
    )
    return np.array(
        estimates_df.select("near_other", "within_other", "n_shingles").collect()
    )


def test_estimates_are_exact_for_short_texts(spark):
    pairs = make_overlapping_pairs(60, 20)
    assert collect_estimates(spark, pairs) == pytest.approx(
        np.array([compute_exact_metrics(*pair[1:]) for pair in pairs])
    )


def test_estimates_are_unbiased_and_within_error_bounds_for_long_texts(spark):
    pairs = make_overlapping_pairs(2000, 120)
    exact_metrics = np.array([compute_exact_metrics(*pair[1:]) for pair in pairs])
    errors = (collect_estimates(spark, pairs) - exact_metrics) / np.maximum(
        exact_metrics, 1
    )
    assert (np.abs(errors.mean(axis=0)) < [0.01, 0.01, 0.025]).all()
    assert (errors.std(axis=0) < 1.2 * np.array([0.5, 0.5, 1]) / np.sqrt(128)).all()


@pytest.mark.parametrize("shingle_words", [1, 5])
def test_sketch_is_independent_of_chunk_size(spark, shingle_words):
    texts = [" \n".join(words(count, count)) for count in (0, 1, 4, 5, 6, 3000)] + [
        "x" * 500 + " y",
        "a b " * 900,
    ]
    sketches = [
        BottomKSketcher(32, shingle_words, chunk_chars).sketch(F.col("text"))
        for chunk_chars in (1, 50, 10**6)
    ]
    assert all(
        row[0] == row[1] == row[2]
        for row in documents(spark, enumerate(texts)).select(*sketches).collect()
    )


def test_merged_sketches_match_full_text_sketch(spark, as_on_large_data):
    sketcher = BottomKSketcher()
    tokens = words(3004, 1)
    chunks = [
        (i, " ".join(tokens[start : start + 104]), None)
        for i, start in enumerate(range(0, 3000, 100))
    ]
    corpus_df = documents(
        spark,
        [
            *chunks,
            *chunks[:9],
            (50, " ".join(tokens), "whole"),
            (51, None, "whole"),
            (52, "", "none"),
        ],
    )
    merged_df = sketcher.merge_groups(
        corpus_df, ["source"], sketcher.sketch(F.col("text"))
    )
    sketches = dict(merged_df.collect())
    assert (
        sketches[None] == sketches["whole"]
        and len(sketches[None]) == 128
        and sketches["none"] == []
    )
    assert "128, Partial" in final_plan(merged_df)

    pair_df = table(
        spark, PAIRS_SCHEMA, [(1, " ".join(tokens[:1004]), " ".join(tokens[1000:]))]
    )
    merged_sketch = sketcher.merge(
        sketcher.sketch(F.col("text")), sketcher.sketch(F.col("other"))
    )
    assert (
        pair_df.select(merged_sketch.alias("both"))
        .select(decode_sketch(encode_sketch(F.col("both"))))
        .first()[0]
        == sketches["whole"]
    )


def test_excerpt_has_full_containment_but_low_jaccard_similarity(spark):
    tokens = words(20_000, 2)
    pairs = [
        (1, " ".join(tokens[:2000]), " ".join(tokens)),
        (2, " ".join(tokens[:5]), " ".join(tokens)),
    ]
    (jaccard, containment, _), (_, short_excerpt_containment, _) = collect_estimates(
        spark, pairs
    )
    assert jaccard < 0.2 and containment == 1 and short_excerpt_containment is None


def test_blank_texts_are_similar_only_to_each_other(spark):
    pairs = [
        (1, None, " \n"),
        (2, "", "word"),
        (3, "word", None),
        (4, "Two  WORDS", "two words"),
    ]
    assert collect_estimates(spark, pairs).tolist() == [
        [1, 1, 0],
        [0, 1, 0],
        [0, 0, 1],
        [1, 1, 1],
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(300_000))
    rows = [(1, long_text), (1, long_text), (None, None), (2, "0 " * 300_000)]
    corpus_df = documents(spark, rows, clashing=["sketch", "_0", "fingerprint"])
    fingerprints_df = fingerprint_documents(corpus_df)
    assert "Exchange" not in final_plan(fingerprints_df)
    first, second, empty, repetitive = fingerprints_df.collect()
    assert (
        first == second
        and len(first.fingerprint) == 16 * 128
        and first.n_shingles == pytest.approx(3e5, rel=0.3)
    )
    assert empty == (None, "", 0) and repetitive.n_shingles == 1
    actual = to_multiset(
        compare_texts(corpus_df, ["_0"]), "fingerprint", "sketch", "_0"
    )
    assert actual == to_multiset(
        fingerprints_df.selectExpr("fingerprint", "'mine'", "'mine'")
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []
